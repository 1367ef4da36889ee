"""Hand-sized cases for frames, curation, loads and the KPI refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from vacupan.operators.kpis import kpi_aggregates
from vacupan.plans.database import (
    drain_raw_to_curated, load_curated, rebuild_shift_kpis, refresh_shift_kpis,
)
from vacupan.schemas import (
    MissingColumnsError, RAW_SCHEMA, require_columns,
)
from vacupan.session import scratch_path
from vacupan.sources.tables import read_curated, read_kpis

FRAME_1 = bytes.fromhex(
    "42830000BF40000042B08000424800004148000041F00000000342AA000041340000")
FRAME_2 = bytes.fromhex(
    "3DCCCCCD000000003F80000042C800000000000000000000FFFF42B4000000000000")
T0 = dt.datetime(2026, 6, 12, 8, 0, 0)


# Eight readings; other measures NULL.
EIGHT = [
    (1, "2026-06-12 05:00:00", 101, 1, 1, 80.0, 60.0),
    (2, "2026-06-12 06:00:00", 101, 1, 1, 81.0, 61.0),
    (3, "2026-06-12 10:00:00", 101, 1, 1, None, 62.0),
    (4, "2026-06-12 14:00:00", 101, 1, 1, 84.0, 64.0),
    (5, "2026-06-12 14:00:30", 101, 1, 1, 86.0, 65.0),
    (6, "2026-06-12 15:00:00", 201, 2, 6, 90.0, 70.0),
    (7, "2026-06-12 23:00:00", 101, 1, 1, 87.0, 66.0),
    (8, "2026-06-13 01:00:00", 101, 1, 1, 88.0, 67.0),
]


def raw_rows(spark, rows):
    data = [(i, dt.datetime.fromisoformat(ts), db, fl, co, None, None, brix,
             None, None, None, None, None, None)
            for i, ts, db, fl, co, brix, _ in rows]
    df = spark.createDataFrame(data, RAW_SCHEMA)
    temps = {r[0]: r[6] for r in rows}
    mapping = F.create_map(*[x for k, v in temps.items()
                             for x in (F.lit(k), F.lit(v))])
    return df.withColumn("temperatura", mapping[F.col("id")].cast("double"))


def kpi_view(df):
    return {(str(r.data), r.turno, r.fluxo, r.cozedor):
            (r.qtd_registros, r.brix_medio, r.temperatura_media,
             r.ultimo_raw_id) for r in df.collect()}


EXPECTED_KPIS = {
    ("2026-06-12", "A", 1, 1): (3, 82.5, 62.333, 4),
    ("2026-06-12", "B", 2, 6): (1, 90.0, 70.0, 6),
    ("2026-06-12", "C", 1, 1): (3, 84.333, 63.667, 7),
    ("2026-06-13", "C", 1, 1): (1, 88.0, 67.0, 8),
}


def test_loads_in_batches_then_nothing(spark):
    raw = raw_rows(spark, EIGHT)
    target = scratch_path(spark, "t-load")
    counts = [load_curated(spark, raw, target, batch_size=3).rows_inserted
              for _ in range(4)]
    assert counts == [3, 3, 2, 0]
    curated = read_curated(spark, target)
    ids = [r.id for r in curated.collect()]
    assert len(set(ids)) == 8
    assert kpi_view(kpi_aggregates(curated)) == EXPECTED_KPIS


def test_drain_does_not_depend_on_batch_size(spark):
    raw = raw_rows(spark, EIGHT)
    views = []
    for size in (1, 5, None):
        target = scratch_path(spark, "t-drain")
        drain_raw_to_curated(spark, raw, target, batch_size=size)
        views.append(sorted(tuple(r)[1:] for r in read_curated(
            spark, target).collect()))
    assert views[0] == views[1] == views[2]


def test_low_id_skipped_until_mark_zero(spark):
    without_2 = [r for r in EIGHT if r[0] != 2]
    target = scratch_path(spark, "t-lowid")
    load_curated(spark, raw_rows(spark, without_2), target, batch_size=None)
    full = raw_rows(spark, EIGHT)
    assert load_curated(spark, full, target).rows_inserted == 0
    assert load_curated(spark, full, target, batch_size=None,
                        mark=0).rows_inserted == 1
    assert load_curated(spark, full, target, batch_size=None,
                        mark=0).rows_inserted == 0


def test_refresh_picks_up_late_row_and_keeps_other_groups(spark):
    now1, now2 = dt.datetime(2026, 6, 14, 0, 0), dt.datetime(2026, 6, 15)
    curated_path = scratch_path(spark, "t-cur")
    kpis = scratch_path(spark, "t-kpi")
    load_curated(spark, raw_rows(spark, EIGHT), curated_path, None)
    rebuild_shift_kpis(spark, read_curated(spark, curated_path), kpis, now1)
    late = EIGHT + [(9, "2026-06-12 07:00:00", 101, 1, 1, 87.0, 63.0)]
    load_curated(spark, raw_rows(spark, late), curated_path, None)
    result = refresh_shift_kpis(spark, read_curated(spark, curated_path),
                                kpis, now=now2)
    assert (result.groups_impacted, result.groups_removed) == (1, 1)
    rows = {(str(r.data), r.turno, r.cozedor): r
            for r in read_kpis(spark, kpis).collect()}
    a = rows[("2026-06-12", "A", 1)]
    assert (a.qtd_registros, a.brix_medio, a.temperatura_media,
            a.ultimo_raw_id) == (4, 84.0, 62.5, 9)
    assert a.data_processamento == now2
    assert rows[("2026-06-12", "C", 1)].data_processamento == now1
    again = refresh_shift_kpis(spark, read_curated(spark, curated_path), kpis)
    assert again.groups_impacted == 0


def test_group_cap_leaves_no_group_behind(spark):
    curated_path = scratch_path(spark, "t-cap")
    first_four = [r for r in EIGHT if r[0] <= 4]
    load_curated(spark, raw_rows(spark, first_four), curated_path, None)
    kpis = scratch_path(spark, "t-capk")
    result = refresh_shift_kpis(spark, read_curated(spark, curated_path),
                                kpis, max_groups=1)
    assert result.chunks == [1, 2]
    keys = {(r.turno, r.cozedor) for r in read_kpis(spark, kpis).collect()}
    assert keys == {("A", 1), ("C", 1)}


def test_required_columns_named_and_sorted(spark):
    raw = raw_rows(spark, EIGHT).drop("nivel", "brix")
    with pytest.raises(MissingColumnsError) as err:
        require_columns(raw, "raw_readings")
    assert err.value.missing == ["brix", "nivel"]
    assert "raw_readings" in str(err.value)
    renamed = raw_rows(spark, EIGHT).withColumnRenamed("db_number", "db")
    assert "db_number" in require_columns(renamed, "raw_readings").columns


def test_refresh_that_fails_after_a_chunk_is_redone(spark, monkeypatch):
    import vacupan.plans.database as jobs
    curated_path = scratch_path(spark, "t-fail")
    # A late reading with the highest id lands in the first group in key
    # order, so after the first chunk the target's own highest id would
    # hide every other group from a rerun.
    late = EIGHT + [(9, "2026-06-12 07:00:00", 101, 1, 1, 87.0, 63.0)]
    load_curated(spark, raw_rows(spark, late), curated_path, None)
    kpis = scratch_path(spark, "t-failk")
    rebuild_shift_kpis(spark, read_curated(spark, curated_path).filter(
        F.col("id_raw") <= 2), kpis)
    real, calls = jobs.replace_groups, []

    def fail_second(*args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("simulated executor loss")
        return real(*args, **kwargs)
    monkeypatch.setattr(jobs, "replace_groups", fail_second)
    with pytest.raises(RuntimeError):
        refresh_shift_kpis(spark, read_curated(spark, curated_path), kpis,
                           max_groups=1)
    monkeypatch.setattr(jobs, "replace_groups", real)
    refresh_shift_kpis(spark, read_curated(spark, curated_path), kpis,
                       max_groups=1)
    want = dict(EXPECTED_KPIS)
    want[("2026-06-12", "A", 1, 1)] = (4, 84.0, 62.5, 9)
    assert kpi_view(read_kpis(spark, kpis)) == want


def test_incremental_refresh_equals_full_recompute_for_any_split(spark):
    import random
    rng = random.Random(11)
    readings = []
    for i in range(1, 61):
        day = 12 + i % 3
        minute = rng.randint(0, 24 * 60 - 1)
        ts = f"2026-06-{day:02d} {minute // 60:02d}:{minute % 60:02d}:00"
        cooker = rng.choice([1, 2, 6])
        fluxo, db = (1, 100 + cooker) if cooker <= 5 else (2, 195 + cooker)
        brix = None if i % 9 == 0 else float(rng.randint(70, 90))
        readings.append((i, ts, db, fluxo, cooker, brix, float(i % 50)))
    for trial in range(2):
        cuts = sorted(rng.sample(range(1, 60), 3))
        curated_path = scratch_path(spark, "t-split")
        kpis = scratch_path(spark, "t-splitk")
        last = 0
        for cut in [*cuts, 60]:
            batch = readings[:cut]
            load_curated(spark, raw_rows(spark, batch), curated_path,
                         batch_size=rng.choice([5, None]))
            load_curated(spark, raw_rows(spark, batch), curated_path, None)
            refresh_shift_kpis(spark, read_curated(spark, curated_path), kpis)
            last = cut
        assert last == 60
        full = scratch_path(spark, "t-full")
        rebuild_shift_kpis(spark, read_curated(spark, curated_path), full)
        assert kpi_view(read_kpis(spark, kpis)) == kpi_view(read_kpis(
            spark, full)), trial
