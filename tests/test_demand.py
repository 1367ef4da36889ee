"""Steam demand of all cookers on a few readings with known sums."""

from __future__ import annotations

import datetime as dt

import pytest

from vacupan.operators.demand import steam_demand

DAY = dt.date(2026, 6, 12)
COLUMNS = "id long, id_raw long, data date, hora string, fluxo int, cozedor int, vazao_vapor double"


def _demand(spark, readings, **options):
    rows = [(i, raw, DAY, hora, 1, cooker, flow)
            for i, (hora, cooker, flow, raw) in enumerate(readings)]
    found = steam_demand(spark.createDataFrame(rows, COLUMNS), **options).collect()
    return {r.hour.strftime("%d %H"): (r.mean_demand, r.peak_demand, r.peak_at.strftime("%d %H:%M"))
            for r in found}


def test_flows_overlap_and_end_at_the_next_reading_or_gap(spark):
    got = _demand(spark, [
        ("10:00:00", 1, 8.0, 1), ("10:30:00", 1, 4.0, 2),   # 4 until 11:30
        ("10:15:00", 2, 2.0, 3), ("10:45:00", 2, 2.0, 4),   # 2 until 11:45
        ("10:20:00", 2, -999.0, 5), ("10:20:00", 2, 3.0e38, 6), ("10:20:00", 2, float("nan"), 7),
        (None, 1, 50.0, 8)])
    assert got == {"12 10": (pytest.approx(6 + 1.5), 10.0, "12 10:15"),
                   "12 11": (pytest.approx(2 + 1.5), 6.0, "12 11:00")}


def test_highest_id_counts_at_one_moment_and_flow_passes_midnight(spark):
    got = _demand(spark, [("23:30:00", 1, 9.0, 1), ("23:30:00", 1, 6.0, 2), ("23:30:00", 1, 7.0, None)])
    assert got == {"12 23": (pytest.approx(3.0), 6.0, "12 23:30"),
                   "13 00": (pytest.approx(3.0), 6.0, "13 00:00")}


def test_gap_longer_or_shorter_than_an_hour(spark):
    readings = [("01:00:00", 1, 1.0, 1), ("05:30:00", 1, 3.0, 2)]
    short = _demand(spark, readings, max_gap=dt.timedelta(minutes=6))
    assert short == {"12 01": (pytest.approx(0.1), 1.0, "12 01:00"),
                     "12 05": (pytest.approx(0.3), 3.0, "12 05:30")}
    long = _demand(spark, readings, max_gap=dt.timedelta(hours=5))
    assert sorted(long) == [f"12 {hour:02}" for hour in range(1, 11)]
    assert long["12 05"] == (pytest.approx(2.0), 3.0, "12 05:30")


def test_no_readings_no_hours(spark):
    assert _demand(spark, [("01:00:00", 1, None, 1)]) == {}
