"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import datetime as dt
from vacupan.plans import reports_frames as fr
from vacupan.plans.database import load_curated
from vacupan.session import scratch_path
from vacupan.sources.tables import read_curated


def plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_report_scans_read_only_needed_columns(spark, data_dir, capsys):
    root = f"{data_dir}/sf0.01"
    text = plan(fr.shift_kpis(spark, root).select("data", "qtd_registros"),
                capsys)
    assert ("ReadSchema: struct<timestamp_utc:timestamp_ntz,fluxo:int,"
            "cozedor:int>") in text
    assert "HashAggregate" in text and "partial_count" in text


def test_refresh_reads_only_touched_dates(spark, capsys):
    from vacupan.schemas import RAW_SCHEMA
    rows = [(i, dt.datetime(2026, 6, 1 + i % 5, 8, 0), 101, 1, 1, 60.0,
             -0.7, 80.0, 50.0, 10.0, 20.0, 2, 85.0, 12.0) for i in range(1, 30)]
    target = scratch_path(spark, "t-prune")
    load_curated(spark, spark.createDataFrame(rows, RAW_SCHEMA), target, None)
    curated = read_curated(spark, target)
    text = plan(curated.filter(curated.data.isin(dt.date(2026, 6, 2))),
                capsys)
    assert "PartitionFilters: [isnotnull(data" in text
