"""Relational round trip with NaN and NULL; batch KPIs against brute force."""

from __future__ import annotations

import datetime as dt
import math
import uuid

import pytest

from vacupan.operators.batches import batch_readings, batch_summary
from vacupan.plans.reports_process import cooker_day_summary
from vacupan.schemas import RAW_SCHEMA


def reading(minutes, state, steam, brix, cooker=1):
    ts = dt.datetime(2026, 6, 12, 23, 0) + dt.timedelta(minutes=minutes)
    return (minutes, ts, 101, 1, cooker, 60.0, -0.7, brix, 50.0, steam, 20.0,
            state, 85.0, 12.0)


def test_batches_cross_midnight_and_integrate_steam(spark):
    rows = [reading(0, 3, 10.0, 80.0), reading(30, 4, 10.0, 82.0),
            reading(60, 5, 10.0, 84.0),           # 00:00 next day
            reading(90, 0, 20.0, 70.0), reading(100, None, 20.0, 71.0),
            reading(110, 1, -999.0, 72.0), reading(120, 2, 20.0, 74.0),
            reading(120, 2, 20.0, 74.0)]          # a repeated copy
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    summary = {r.batch_no: r for r in batch_summary(batch_readings(
        raw)).collect()}
    assert sorted(summary) == [1, 2]
    first, second = summary[1], summary[2]
    assert first.readings == 3 and second.readings == 4
    assert math.isclose(first.active_hours, 1.0)
    assert math.isclose(first.steam_consumed, 10.0)
    assert (first.brix_start, first.brix_end) == (80.0, 84.0)
    # 30 minutes of steam at 20 in the second batch; the fault reading
    # leaves its two intervals out.
    assert math.isclose(second.steam_consumed, 20.0 * 10 / 60)
    assert math.isclose(second.active_hours, 0.5)


def test_cooker_days_count_batches_where_they_end(spark, tmp_path):
    rows = [reading(0, 3, 10.0, 80.0), reading(30, 5, 10.0, 84.0),  # 23:30
            reading(60, 0, 20.0, 70.0), reading(90, 5, 20.0, 75.0)]  # next day
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(str(tmp_path / "raw_readings.parquet"))
    days = cooker_day_summary(spark, str(tmp_path)).orderBy("data").collect()
    assert [r.batches for r in days] == [0, 1]
    assert days[0].mean_cycle_hours is None and days[0].steam_per_brix is None
    # 5 units of steam for 4 points of brix; the second batch still runs.
    assert (days[1].mean_cycle_hours, days[1].steam_per_brix) == (1.0, 1.25)


def _brute_force_batches(rows, max_gap_h=0.5):
    """Batch totals computed row by row in plain Python."""
    def ok(v):
        return (v is not None and v == v and abs(v) != float("inf")
                and v not in (-999.0, 3.0e38))
    first = {}
    for r in sorted(rows, key=lambda r: r["id"]):
        first.setdefault((r["cozedor"], r["timestamp_utc"]), r)
    out = {}
    by_cooker = {}
    for r in first.values():
        by_cooker.setdefault(r["cozedor"], []).append(r)
    for cooker, series in by_cooker.items():
        series.sort(key=lambda r: r["timestamp_utc"])
        batch, state, prev = 0, None, None
        for r in series:
            new_state = (r["estado_batelada"]
                         if r["estado_batelada"] is not None else state)
            starts = prev is None or (new_state is not None and state
                                      is not None and new_state < state)
            batch += 1 if starts else 0
            steam = r["vazao_vapor"] if ok(r["vazao_vapor"]) else None
            acc = out.setdefault((cooker, batch), [0, 0.0, 0.0])
            acc[0] += 1
            if not starts:
                dt_h = (r["timestamp_utc"] - prev[0]).total_seconds() / 3600
                if dt_h <= max_gap_h:
                    acc[1] += dt_h
                    if steam is not None and prev[1] is not None:
                        acc[2] += (steam + prev[1]) / 2 * dt_h
            state, prev = new_state, (r["timestamp_utc"], steam)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_batch_kpis_match_brute_force_on_real_readings(spark, data_dir, scale):
    from vacupan.sources.tables import read_table
    raw = read_table(spark, f"{data_dir}/{scale}", "raw_readings")
    want = _brute_force_batches([r.asDict() for r in raw.collect()])
    got = {(r.cozedor, r.batch_no): (r.readings, r.active_hours,
                                     r.steam_consumed or 0.0)
           for r in batch_summary(batch_readings(raw)).collect()}
    assert set(got) == set(want)
    for key, (n, hours, steam) in want.items():
        g = got[key]
        assert g[0] == n, key
        assert math.isclose(g[1], hours, rel_tol=1e-9, abs_tol=1e-9), key
        assert math.isclose(g[2], steam, rel_tol=1e-6, abs_tol=1e-6), key
