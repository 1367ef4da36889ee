"""Pipeline stages on tables with repeated rows and rows without an id."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, n_chars int"


def _prose(name: str, count: int = 80) -> str:
    return " ".join(f"{name}{k}" for k in range(count))


def _left(spark, stage, rows, tmp_path, stored):
    docs = spark.createDataFrame([(i, text, source, len(text)) for i, text, source in rows], SCHEMA)
    if stored:
        docs.repartition(3).write.parquet(str(tmp_path / "docs"))
        docs = spark.read.parquet(str(tmp_path / "docs"))
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    return Counter((r.doc_id, r.text) for r in found.collect())


@pytest.mark.parametrize("stored", [True, False])
def test_quality_judges_each_row(spark, tmp_path, stored):
    good, bad = _prose("a"), "too short"
    rows = [(1, good, "h"), (1, good, "h"), (1, bad, "h"), (None, good, "h"), (None, bad, "h")]
    got = _left(spark, corpus_pipeline.keep_quality, rows, tmp_path, stored)
    assert got == {(1, good): 2, (None, good): 1}


@pytest.mark.parametrize("stored", [True, False])
def test_one_of_each_group_of_copies_stays(spark, tmp_path, stored):
    rows = [(1, "a", "h"), (1, "a", "h"), (2, "b", "h"), (3, "b", "h"), (3, "b", "h"), (3, "c", "h"),
            (None, "d", "h"), (None, "d", "h")]
    got = _left(spark, corpus_pipeline.drop_copies, rows, tmp_path, stored)
    assert got == {(1, "a"): 1, (3, "b"): 1, (3, "c"): 1, (None, "d"): 1}


@pytest.mark.parametrize("stored", [True, False])
def test_one_of_each_group_of_near_copies_stays(spark, tmp_path, stored):
    one, two, three = map(_prose, "abc")
    rows = [(5, one, "h"), (5, one, "h"), (4, one + " end", "h"), (4, two, "h"),
            (None, three, "h"), (None, three + " end", "h"), (None, three, "h")]
    got = _left(spark, corpus_pipeline.drop_near_copies, rows, tmp_path, stored)
    assert got[4, one + " end"] == got[4, two] == 1 and got.total() == 3


@pytest.mark.parametrize("stored", [True, False])
def test_mix_takes_rows_by_id_and_source(spark, tmp_path, stored):
    rows = [(i, _prose(f"x{i}"), source) for i in (None, *range(20)) for source in ("a", "b", "c", None)] * 2
    got = _left(spark, corpus_pipeline.mix, rows, tmp_path, stored)
    docs = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    taken = corpus_pipeline.mixing.mix_sources(docs, [5, 2, 1], budget=1.5).collect()
    wanted = Counter()
    for row in taken:
        wanted[row.doc_id] += row.copies
    found = Counter()
    for (number, _), times in got.items():
        found[number] += times
    assert found == +wanted


def test_encoding_keeps_every_row(spark):
    docs = spark.createDataFrame([(1, "a", "h", 1), (1, "a", "h", 1), (None, "b", "h", 1)], SCHEMA)
    got = Counter(r.doc_id for r in corpus_pipeline.encode(spark, docs, "").collect())
    assert got == {1: 2, None: 1}


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_any_other_column_and_no_rows(spark, stage):
    names = ["kept", "removed_lines", "__row", "row", "copies", "doc", "at", "file", "place", "time",
             "component_id", "number", "key", "size", "_metadata", "a.b"]
    rows = [(i, _prose(f"x{i}"), "h", *range(len(names))) for i in range(4)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    kept = {tuple(row) for row in found.collect()}
    assert kept and kept <= set(rows)
    assert stage(spark, docs.limit(0), "").count() == 0
