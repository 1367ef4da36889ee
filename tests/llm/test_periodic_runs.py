"""Runs of repeated words against a search of every period at every place."""

from __future__ import annotations

import random

import numpy as np

from vacupan.llm.periodic_runs import find_runs, periodic_runs, run_report


def _all_runs(words) -> dict[tuple[int, int], int]:
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= 2 * period:
                runs.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return runs


def _sequences():
    rng = random.Random(5)
    for _ in range(600):
        words = rng.choices(range(rng.choice([1, 2, 3, 5, 30])), k=rng.randint(0, 300))
        for _ in range(rng.randint(0, 4) if len(words) > 30 else 0):
            period, first = rng.randint(1, 60), rng.randrange(len(words))
            for i in range(first + period, min(len(words), first + period * rng.randint(2, 6))):
                words[i] = words[i - period]
        yield words
    short, long = [0], [0, 1]
    while len(long) < 500:
        short, long = long, long + short
    yield long
    yield [i.bit_count() % 2 for i in range(512)]
    yield ([0] * 20 + [1]) * 12
    yield ([0] * 50 + [1]) * 8
    yield ([0, 1] * 20 + [2]) * 9


def test_every_run_is_found():
    for words in _sequences():
        assert find_runs(np.array(words, np.int64), len(words)) == _all_runs(words)


def test_runs_of_texts(spark):
    sequences = [s for s in _sequences()][-60:]
    texts = {i: " \t".join(f"é{word}" for word in words) for i, words in enumerate(sequences)}
    texts |= {1000: None, 1001: "", 1002: " \n ", 1003: "a\x1fb c " * 40}
    rows = [(i, text, "s", 1) for i, text in texts.items()] * 2
    docs = spark.createDataFrame(rows, "id int, body string, runs string, start int")
    found = periodic_runs(docs, "id", "body")
    got = found.collect()
    assert len(got) == 2 * len(texts)
    for row in got:
        words = (texts[row.id] or "").encode().split()
        runs = sorted((start, end - start, period) for (start, end), period in _all_runs(words).items()
                      if end - start >= 24)
        assert [tuple(run) for run in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
    for row in run_report(found, "id").collect():
        runs = next(r.runs for r in got if r.id == row.id)
        best = max(runs, key=lambda r: (r.length / r.period, -r.start, -r.period), default=None)
        assert row.n_runs == len(runs)
        assert (row.start, row.length, row.period) == (tuple(best) if best else (None,) * 3)
        assert row.exponent_milli == (best and 1000 * best.length // best.period)


def test_no_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert run_report(periodic_runs(empty)).count() == 0
