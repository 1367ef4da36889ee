"""Lake side on small, irregular files built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vacupan.operators.lake import (
    LakeInputError, check_date_columns, check_unique_names, data_fields,
    file_headers, lake_gold, landed_lines, silver_rows,
)

HEADER = ("id;data;hora;turno;fluxo;cozedor;temperatura;pressao_vacuo;brix;"
          "nivel;vazao_vapor;vazao_alimentacao;estado_batelada;pureza;"
          "condensado;id_raw")


def lines_df(spark, files: dict[str, list[str]]):
    rows = [(path, i + 1, line) for path, lines in files.items()
            for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no int, line string")


def _line(day, hora, turno, fl, co, brix, temp, id_raw, extra=None):
    values = [str(id_raw), day, hora, turno, str(fl), str(co), temp, "", brix,
              "", "", "", "1", "", "", str(id_raw)]
    if extra is not None:
        values.insert(2, extra)
    return ";".join(values)


FILES = {
    "x/data=2026-06-12/curated_2026-06-12.csv": [
        HEADER,
        _line("2026-06-12", "05:00:00", "C", 1, 1, "80.0", "60.0", 1),
        _line("2026-06-12", "06:00:00", "A", 1, 1, "81.0", "61.0", 2),
        _line("2026-06-12", "10:00:00", "A", 1, 1, "", "62.0", 3),
        _line("2026-06-12", "14:00:00", "A", 1, 1, "84.0", "64.0", 4),
        _line("2026-06-12", "14:00:30", "C", 1, 1, "86.0", "65.0", 5),
        _line("2026-06-12", "15:00:00", "B", 2, 6, "90.0", "70.0", 6) + "\r",
        _line("2026-06-12", "23:00:00", "C", 1, 1, "87.0", "66.0", 7),
    ],
    "x/data=2026-06-13/curated_2026-06-13.csv": [
        HEADER,
        _line("2026-06-13", "01:00:00", "C", 1, 1, "88.0", "67.0", 8),
    ],
    "x/notes.txt": ["not a csv"],
    "x/UPPER.CSV": [HEADER],
}


def test_gold_statistics_per_file_and_cooker(spark):
    landed = landed_lines(lines_df(spark, FILES))
    headers = file_headers(landed)
    silver = silver_rows(data_fields(landed, headers, normalized=True))
    gold = lake_gold(silver).collect()
    assert len(gold) == 8
    got = {(r.dia, r.cozedor, r.turno): (round(r.brix_media_cozedor, 3),
                                         round(r.brix_media_turno, 3),
                                         r.kpi_producao) for r in gold}
    assert got[(12, 1, "A")] == (83.6, 82.5, 5)
    assert got[(12, 1, "C")] == (83.6, 84.333, 5)
    assert got[(12, 6, "B")] == (90.0, 90.0, 1)
    assert got[(13, 1, "C")] == (88.0, 88.0, 1)


def test_irregular_headers_match_by_name(spark):
    files = {
        "a/reordered_2026-06-01.csv": [
            " ID ;Data;COZEDOR; Brix;Hora",
            "1;2026-06-01;3;81.5;01:00:00",
            "2;2026-06-01;;82.5;02:00:00",
        ],
        "a/with_ref_2026-06-02.csv": [
            "data;data_ref;cozedor;brix",
            "2026-06-02;;4;nan",
            "2026-06-02;2026-06-03;4;80",
        ],
    }
    landed = landed_lines(lines_df(spark, files))
    headers = file_headers(landed)
    cols = {r.source_file: r.columns for r in headers.collect()}
    assert cols["reordered_2026-06-01.csv"] == ["id", "data", "cozedor",
                                                "brix", "hora"]
    silver = silver_rows(data_fields(landed, headers, True)).collect()
    assert len(silver) == 3
    by_file = {}
    for r in silver:
        by_file.setdefault(r.source_file, []).append(r)
    first = by_file["reordered_2026-06-01.csv"][0]
    assert (first.cozedor, first.brix, first.hora, first.turno) == (
        3, 81.5, "01:00:00", None)
    refs = {(r.data_ref, r.brix != r.brix) for r in
            by_file["with_ref_2026-06-02.csv"]}
    assert refs == {(None, True), (dt.date(2026, 6, 3), False)}


def test_missing_date_column_and_bad_date_fail(spark):
    landed = landed_lines(lines_df(spark, {"b/x.csv": ["cozedor;brix",
                                                       "1;2"]}))
    with pytest.raises(LakeInputError, match="cozedor"):
        check_date_columns(file_headers(landed))
    bad = landed_lines(lines_df(spark, {"b/y.csv": ["data;cozedor",
                                                    "not-a-date;1"]}))
    with pytest.raises(Exception, match="not-a-date"):
        silver_rows(data_fields(bad, file_headers(bad), True)).collect()


def test_safe_name_collision_fails(spark):
    files = {"p/a b.csv": ["data;cozedor"], "q/a(b.csv": ["data;cozedor"]}
    with pytest.raises(LakeInputError, match="a_b.csv"):
        check_unique_names(file_headers(landed_lines(lines_df(spark, files))))


def test_normalize_and_drop_helpers(spark):
    from vacupan.operators.lake import drop_if_present, normalize_headers
    df = spark.createDataFrame([(1, "2026-06-01", 3)],
                               "` ID ` int, `Data ` string, COZEDOR int")
    out = drop_if_present(normalize_headers(df))
    assert out.columns == ["cozedor"]


def test_repeated_listing_rows_can_be_dropped(spark):
    files = {"r/a_2026-06-12.csv": [HEADER, _line("2026-06-12", "01:00:00",
                                                  "C", 1, 1, "80", "60", 1)]}
    rows = lines_df(spark, files)
    twice = rows.unionByName(rows.filter("line_no = 2"))
    assert landed_lines(twice).count() == 3
    assert landed_lines(twice, drop_copies=True).count() == 2


def test_each_line_is_split_once(spark):
    landed = landed_lines(lines_df(spark, FILES))
    rows = silver_rows(data_fields(landed, file_headers(landed), normalized=True))
    # Once for the data lines and once for the headers.
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("split(") == 2


def test_fields_found_by_the_reader_are_made_once(spark):
    landed = landed_lines(lines_df(spark, FILES)).select(
        "path", "source_file", "line_no", F.split("line", ";", -1).alias("values"))
    rows = silver_rows(data_fields(landed, file_headers(landed), normalized=True))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("split(") == 2
