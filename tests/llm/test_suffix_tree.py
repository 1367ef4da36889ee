"""The suffix tree against a plain search for each byte's longest context."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from vacupan.llm import scoring


def _counts(texts: list[str]) -> pd.DataFrame:
    """Counts of all contexts, taken byte by byte."""
    rows = []
    for text in texts:
        data = b"\n" * scoring.DEPTH + "".join(f"{w} " for w in text.lower().split()).encode() + b"\n"
        for at in range(scoring.DEPTH, len(data)):
            for depth in range(scoring.DEPTH + 1):
                # The byte just before is the highest part of a context.
                rows.append((depth, int.from_bytes(data[at - depth:at][::-1], "big"), data[at]))
    frame = pd.DataFrame(rows, columns=["depth", "context", "next"])
    return frame.groupby(["depth", "context", "next"]).size().reset_index(name="count")


def test_score_uses_the_longest_retained_context():
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["abba", "Baa", "c", "abcab"], k=40)) for _ in range(50)]
    tree = scoring.SuffixTree(_counts(texts))
    assert len(tree.log10) > 20
    asked = ["", " \t", "abba  c", "Baa\nabcab xyz c", "é abba"]
    words, ends = tree.score(asked)
    want_words, want_ends = [], []
    for text in asked:
        data = b"\n" * scoring.DEPTH + "".join(f"{w} " for w in text.lower().split()).encode() + b"\n"
        total = 0.0
        for at in range(scoring.DEPTH, len(data)):
            node = 0
            for back in range(1, scoring.DEPTH + 1):
                below = tree.child[node, data[at - back]]
                if not below:
                    break
                node = below
            total += float(tree.log10[node, data[at]])
            if data[at] in b" \n":
                (want_ends if data[at] == 10 else want_words).append(total)
                total = 0.0
    assert words == pytest.approx(np.array(want_words), abs=1e-4)
    assert ends == pytest.approx(np.array(want_ends), abs=1e-4)
