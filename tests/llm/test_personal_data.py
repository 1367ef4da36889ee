"""Base spans of personal data against the patterns written out, on odd texts."""

from __future__ import annotations

import hashlib
import random
import re

from vacupan.llm.personal_data import find_personal_data
from vacupan.llm.shingles import shingle_sets

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _holds(kind: str, match: re.Match) -> bool:
    digits = [int(c) for c in match[0] if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match[0].split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_base_spans(spark):
    # Made up for the test: random characters of the patterns, no real data.
    rng = random.Random(4)
    pieces = ["@", ".", "-", " ", "+", "(", ")", "a", "é", "0", "1", "42", "255", "256", "10.0.0.1", "4111 1111 1111 1111",
              "x.y@made-up.example", "+1 (555) 010-0000", "%", "_", "\n", "١"]
    texts = [None, "", *["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(1500)]]
    rows = [(i if i % 9 else None, text, 0) for i, text in enumerate(texts)]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, content int")).collect()
    want = []
    for doc_id, text, _ in rows:
        spans = [(*m.span(), kind) for kind, pattern in PATTERNS.items()
                 for m in re.finditer(pattern, text or "") if _holds(kind, m)]
        spans.sort(key=lambda span: (span[0], list(PATTERNS).index(span[2])))
        told = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        want.append((str(doc_id), *[sum(s[2] == kind for s in spans) for kind in PATTERNS],
                     hashlib.sha256(told.encode()).hexdigest()))
    assert sorted((str(r.doc_id), r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in got) == sorted(want)


def test_name_far_from_the_entity(spark):
    # Made up for the test: no such person or address exists.
    def far(i):
        return " ".join(f"and so{i}x{k} on" for k in range(40))
    rows = [(None if i else 0, f"Zorblatt wrote {far(i)} from{i} zed@made-up.example now{i}") for i in range(4)]
    rows += [(i, f"he wrote number {far(i)}") for i in range(10, 60)]
    # Near copies of one text prove nothing about its other words.
    rows += [(100 + i, f"Quuxley {far(999)} one@made-up.example changed{i}") for i in range(6)]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), with_text=True).collect()
    assert not [r for r in got if "Zorblatt" in r.clean_text]
    assert all(r.spans == "" for r in got if 10 <= (r.doc_id or 0) < 100)
    assert all("Quuxley" in r.clean_text and r.n_email == 1 for r in got if (r.doc_id or 0) >= 100)


def test_shingles_of_few_words():
    assert [len(found) for found in shingle_sets(["a b"])] == [1]
    assert [len(found) for found in shingle_sets(["", "a b c d e", "x"])] == [0, 1, 1]
