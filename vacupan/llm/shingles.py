"""Hashes of word shingles, computed for many texts at once."""

from __future__ import annotations

import numpy as np

from vacupan.llm.text import BLANKS

_WIDTH = 5
_BASE = 0x9E3779B97F4A7C15
_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_VALUES[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]
_BLANK = np.isin(np.arange(256), list(BLANKS.encode()))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(29))) * _MULTIPLIER
    return values ^ (values >> np.uint64(32))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` and where each text's words begin.

    A-Z count as a-z.  Word hashes are differences of running sums of a
    polynomial over the bytes of all texts.
    """
    encoded = [text.encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b"\n".join([b"", *encoded, b""]), np.uint8)
    blank = _BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
        _VALUES[data] * _powers(_BASE, len(data)))])
    inverse = _powers(pow(_BASE, -1, 1 << 64), len(data))
    hashes = _mixed((sums[ends] - sums[starts]) * inverse[starts])
    return hashes, np.searchsorted(starts, np.cumsum([1, *[len(e) + 1 for e in encoded]]))


def shingle_sets(texts: list[str], width: int = _WIDTH) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's runs of ``width`` words.

    A text with fewer words is one shingle; a text without words has none.
    """
    hashes, bounds = word_hashes(texts)
    runs = hashes.copy()
    for step in range(1, width):
        begun = max(len(runs) - step, 0)
        runs[:begun] = _mixed(runs[:begun]) + hashes[step:]
    runs = _mixed(runs)
    found = []
    for first, last in zip(bounds, bounds[1:]):
        if last - first >= width:
            found.append(np.unique(runs[first:last - width + 1]))
        elif last > first:
            whole = hashes[first:first + 1]
            for word in range(first + 1, last):
                whole = _mixed(whole) + hashes[word:word + 1]
            found.append(_mixed(whole + np.uint64(last - first)))
        else:
            found.append(np.empty(0, np.uint64))
    return found
