"""Runs of periodic words in whole texts, found with synchronising sets.

A run is a longest stretch of words in which words ``period`` places apart are
equal, at least three periods long.  Periods below ``DIRECT`` are found by
comparing the words with themselves at that distance.  For longer ones, the
texts are read at dyadic scales: at scale ``t``, places are selected by the
hashes of the ``t`` words that follow them, so that equal surroundings always
have their places selected alike.  Two near places with equal contexts propose
their distance as a period, which is then checked word by word.  A stretch
whose own period is tiny at some scale has no selected places there; such
stretches are runs that smaller scales have found already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacupan.llm.text import filled

# Least number of words in a reported run, and of periods in any run.
MIN_WORDS = 24
MIN_PERIODS = 3
# The first scale; it serves periods from three to six times its length.
FIRST_SCALE = 4
DIRECT = MIN_PERIODS * FIRST_SCALE
_NEVER = np.uint64(2 ** 64 - 1)
_FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _hashed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    value = left * _FACTORS[0] + (right ^ (right >> np.uint64(31))) * _FACTORS[1]
    value = (value ^ (value >> np.uint64(29))) * _FACTORS[0]
    return value ^ (value >> np.uint64(32))


def _equal_words(left: np.ndarray, right: np.ndarray) -> int:
    """How many first items of two arrays are equal."""
    done, step, most = 0, 64, min(len(left), len(right))
    while done < most:
        end = min(done + step, most)
        differ = left[done:end] != right[done:end]
        if differ.any():
            return done + int(differ.argmax())
        done, step = end, 4 * step
    return most


def _short_periods(codes: np.ndarray, longest: int) -> dict[tuple[int, int], int]:
    """Runs with a period below ``DIRECT``, as (start, end): period."""
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, min(DIRECT, longest // MIN_PERIODS + 1)):
        equal = np.zeros(len(codes) - period + 2, np.int8)
        equal[1:-1] = codes[period:] == codes[:-period]
        edges = np.flatnonzero(np.diff(equal))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= (MIN_PERIODS - 1) * period
        for start, end in zip(starts[long].tolist(), ends[long].tolist()):
            runs.setdefault((start, end + period), period)
    return runs


def _selected(hashes: np.ndarray, scale: int, runs: dict[tuple[int, int], int]) -> np.ndarray:
    """Places that their next ``2 * scale`` words select.

    ``hashes`` has one of the next ``scale`` words of each place.  A place is
    selected if the least hash from it to ``scale`` places further on stands
    at either end.  Windows inside runs of tiny period don't take part.
    """
    tiny = [(start, end - scale + 1) for (start, end), period in runs.items()
            if period * 3 <= scale <= end - start]
    if tiny:
        edges = np.zeros(len(hashes) + 1, np.int32)
        starts, ends = np.array(tiny).T
        np.add.at(edges, starts, 1)
        np.add.at(edges, ends, -1)
        hashes = np.where(np.cumsum(edges[:-1]) > 0, _NEVER, hashes)
    least, width = hashes, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    ahead = hashes[scale:]
    least = np.minimum(least[:len(ahead)], ahead)
    return np.flatnonzero(((least == hashes[:len(ahead)]) | (least == ahead)) & (least != _NEVER))


def _proposals(places: np.ndarray, contexts: np.ndarray, scale: int) -> np.ndarray:
    """Rows (period, place) for places with equal contexts that lie three to
    six scales apart, sorted."""
    order = np.argsort(contexts, kind="stable")
    places, contexts = places[order], contexts[order]
    found, first = [], np.arange(len(places))
    for ahead in range(1, len(places)):
        first = first[first < len(places) - ahead]
        apart = places[first + ahead] - places[first]
        near = (contexts[first] == contexts[first + ahead]) & (apart < 2 * MIN_PERIODS * scale)
        first, apart = first[near], apart[near]
        if not len(first):
            break
        wide = apart >= MIN_PERIODS * scale
        found.append(np.stack([apart[wide], places[first[wide]]], axis=1))
    pairs = np.concatenate(found) if found else np.empty((0, 2), np.int64)
    return pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]


def find_runs(codes: np.ndarray, longest: int) -> dict[tuple[int, int], int]:
    """All runs of at least three periods in ``codes``: (start, end) to period.

    Equal codes stand for equal words.  No run has more than ``longest`` words.
    The period is the smallest one of the run.
    """
    if len(codes) < MIN_PERIODS:
        return {}
    runs = _short_periods(codes, longest)
    hashes, width, scale = _hashed(codes.astype(np.uint64), codes.astype(np.uint64)), 1, FIRST_SCALE
    while MIN_PERIODS * scale * MIN_PERIODS <= longest:
        while width < scale:
            hashes = _hashed(hashes[:-width], hashes[width:])
            width *= 2
        contexts = _hashed(hashes[:-scale], hashes[scale:])
        places = _selected(hashes, scale, runs)
        places = places[places < len(contexts)]
        before, seen = 0, 0
        for period, place in _proposals(places, contexts[places], scale).tolist():
            if period != before:
                before, seen = period, 0
            if place < seen:
                continue
            start = place - _equal_words(codes[:place][::-1], codes[period:place + period][::-1])
            seen = place + _equal_words(codes[place:], codes[place + period:])
            if seen - start >= (MIN_PERIODS - 1) * period:
                runs.setdefault((start, seen + period), period)
        scale *= 2
    return runs


def _of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Sorted (start, length, period) of the reported runs of each text."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    sizes = np.frexp(lengths)[1]
    # Texts of like length are read as one, with a code of its own after each.
    for size in np.unique(sizes[lengths >= MIN_WORDS]):
        chosen = np.flatnonzero((sizes == size) & (lengths >= MIN_WORDS))
        words = [word for i in chosen for word in texts[i]]
        codes = dict(zip(words, range(len(words))))
        ends = np.cumsum(lengths[chosen])
        sequence = np.insert(np.fromiter(map(codes.__getitem__, words), np.int64, len(words)),
                             ends, -1 - np.arange(len(chosen)))
        starts = ends - lengths[chosen] + np.arange(len(chosen))
        runs = [(start, end, period) for (start, end), period in find_runs(
            sequence, int(lengths[chosen].max())).items() if end - start >= MIN_WORDS]
        owners = np.searchsorted(starts, [start for start, _, _ in runs], "right") - 1
        for owner, (start, end, period) in zip(owners.tolist(), runs):
            found[chosen[owner]].append((start - int(starts[owner]), end - start, period))
    return [sorted(own) for own in found]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, without those that a run repeats, joined by spaces."""
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of repeated words in each whole text, and the text without.

    Returns one row per input row: ``id_col``; ``runs``, the runs of at least
    24 words and three periods by start and period, each with ``start`` (a
    word's number), ``length`` and ``period`` in words; and ``collapsed``,
    the words joined by single spaces, of each run only its first period.
    NULL and empty texts have no runs and an empty ``collapsed``; repeated rows
    are reported each; an empty table gives no rows; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), filled(F.col(text_col)).cast("binary").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = [text.split() for text in part.column("text").to_pylist()]
                runs = _of_texts(texts)
                flat = np.array([run for own in runs for run in own], np.int64).reshape(-1, 3)
                yield pa.RecordBatch.from_arrays([
                    part.column("id"),
                    pa.ListArray.from_arrays(
                        np.cumsum([0, *map(len, runs)]).astype(np.int32),
                        pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)],
                                                   ["start", "length", "period"])),
                    pa.array(map(_collapsed, texts, runs), pa.binary())], ["id", "runs", "collapsed"])

    found = rows.mapInArrow(search, f"id {id_type}, runs array<struct<start: long, length: long, "
                            "period: long>>, collapsed binary")
    return found.select(F.col("id").alias(id_col), "runs", F.col("collapsed").cast("string").alias("collapsed"))


def run_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """A line per text of :func:`periodic_runs`: its runs in figures.

    ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (1000
    times length by period, rounded down) of the run with most periods, the
    first of equals; and SHA-256 sums of all runs (``start,length,period`` a
    line) and of the collapsed text.  Without a run the four are NULL.
    """
    def more(best, run):
        # Compared exactly: a/b > c/d where a*d > c*b.
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]),
                      run).otherwise(best)

    none = F.lit(None).cast(found.schema["runs"].dataType.elementType)
    lines = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(
        ",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return found.withColumn("best", F.aggregate("runs", none, more)).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
