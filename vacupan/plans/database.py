"""Database-side jobs: RAW -> CURATED loads and the shift-KPI refresh.

These are repeatable batch jobs.  A load appends the curated form of the
lowest pending RAW ids; a refresh recomputes every shift group touched by
CURATED rows above the KPI mark and replaces just those groups.  Each job
reads its targets' marks as single scalars; no data row reaches the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vacupan.operators.curate import GLOBAL, curate
from vacupan.operators.incremental import after_mark, batch_range, pending_rows
from vacupan.operators.kpis import (
    group_chunks, impacted_groups, shift_kpis, without_groups,
)
from vacupan.schemas import (
    CURATED_SCHEMA, KPI_COLUMNS, KPI_KEY, KPI_SCHEMA, require_columns,
)
from vacupan.sources.control import claim_numbers, last_number
from vacupan.sources.tables import (
    append_curated, highest_stored, overwrite_dates, overwrite_table,
    read_curated, read_kpis, read_mark, read_or_empty, staged, write_mark,
)

DEFAULT_BATCH_SIZE = 120_000
DEFAULT_MAX_GROUPS = 10_000
# Names of the stored progress marks beside each target.
LOAD_MARK, KPI_MARK = "load_mark", "kpi_mark"


@dataclass
class LoadResult:
    """What one RAW -> CURATED run did."""

    rows_inserted: int
    mark: int
    base_id: int


@dataclass
class RefreshResult:
    """What one shift-KPI refresh did."""

    groups_impacted: int = 0
    groups_removed: int = 0
    groups_inserted: int = 0
    mark: int = 0
    chunks: list[int] = field(default_factory=list)


# The numbers that new CURATED rows get as ids are claimed under this name.
CURATED_IDS = "ids"


def curated_mark(spark: SparkSession, target_path: str) -> int:
    """Highest id_raw in a CURATED table, 0 when empty."""
    return highest_stored(spark, target_path, CURATED_SCHEMA, ["id_raw"])[0]


def _highest_id(spark: SparkSession, target_path: str) -> int:
    return highest_stored(spark, target_path, CURATED_SCHEMA, ["id"])[0]


def claim_curated_ids(spark: SparkSession, target_path: str, count: int) -> int:
    """Claim ``count`` ids for new CURATED rows; the id before the first."""
    return claim_numbers(spark, target_path, CURATED_IDS, count,
                         lambda: _highest_id(spark, target_path))


def kpi_mark(target: DataFrame) -> int:
    """Highest ultimo_raw_id of a KPI table, 0 when empty."""
    row = target.agg(F.coalesce(F.max("ultimo_raw_id"), F.lit(0)).alias(
        "m")).first()
    return int(row["m"])


def load_curated(spark: SparkSession, raw: DataFrame, target_path: str,
                 batch_size: int | None = DEFAULT_BATCH_SIZE,
                 mark: int | None = None, numbering: str = GLOBAL
                 ) -> LoadResult:
    """Append the curated form of the lowest pending RAW ids to the target.

    Pending means an id above the mark (the target's highest ``id_raw``
    unless ``mark`` is given) that the target does not hold.  ``mark=0``
    reconciles: every RAW row the target lacks is loaded, including ids
    committed out of order.  ``batch_size=None`` takes all pending rows.
    New rows get ids from a range that no other load, stream or earlier run
    has used (see :mod:`vacupan.sources.control`).  With nothing pending
    nothing is written.

    The mark is stored beside the target after each append and read back
    by the next run; a target without a stored mark is adopted with its
    highest ``id_raw``.  An append that failed half-way therefore leaves
    the old mark, and the rerun loads whatever the target still lacks.
    """
    raw = require_columns(raw, "raw_readings")
    target = require_columns(read_curated(spark, target_path),
                             "curated_readings")
    stored = read_mark(spark, target_path, LOAD_MARK)
    adopted = stored is None
    if adopted:
        stored = curated_mark(spark, target_path)
    if mark is None:
        mark = stored
    pending = pending_rows(raw, target, mark)
    if batch_size is None:
        # All pending rows lie within the ids above the mark.
        low, high = (None, None) if pending.isEmpty() else after_mark(
            raw, "id", mark).agg(F.min("id"), F.max("id")).first()
        batch = pending
    else:
        low, high = batch_range(pending, batch_size)
        batch = pending.filter(F.col("id") <= F.lit(high))
    if high is None:
        return LoadResult(0, mark, last_number(
            spark, target_path, CURATED_IDS, lambda: _highest_id(spark, target_path)))
    base = claim_curated_ids(spark, target_path, high - low + 1)
    observed = Observation("load_curated")
    rows = curate(batch, numbering=numbering,
                  new_id=F.col("id") + F.lit(base - low + 1)).observe(
        observed, F.count(F.lit(1)).alias("rows"))
    if adopted:
        # Record the adopted mark before the first write to the target.
        write_mark(spark, target_path, LOAD_MARK, stored)
    append_curated(rows, target_path)
    write_mark(spark, target_path, LOAD_MARK, max(mark, stored, high))
    return LoadResult(int(observed.get["rows"]), mark, base)


def drain_raw_to_curated(spark: SparkSession, raw: DataFrame, target_path: str,
                         batch_size: int | None = DEFAULT_BATCH_SIZE
                         ) -> list[LoadResult]:
    """Repeat :func:`load_curated` until a run appends nothing."""
    runs = []
    while True:
        result = load_curated(spark, raw, target_path, batch_size)
        runs.append(result)
        if result.rows_inserted == 0:
            return runs


def replace_groups(spark: SparkSession, rows: DataFrame, target_path: str,
                   columns: list[str] | None = None, schema=KPI_SCHEMA,
                   dates: list | None = None,
                   max_groups: int | None = None) -> int:
    """Put ``rows`` in place of their groups' rows in a date-partitioned table.

    Only the dates present in ``rows`` are read and rewritten; other groups
    of those dates are carried over unchanged.  Returns how many stored
    rows were replaced, counted while the merged rows are staged.  When the
    caller bounds the number of groups (``max_groups``) their keys are
    broadcast directly; otherwise the key table's size is checked first.
    ``rows`` is computed once, however many steps read it.
    """
    columns = columns or KPI_COLUMNS
    with staged(spark, rows.select(*columns), "new-groups") as new:
        return _replace_staged(spark, new, target_path, columns, schema,
                               dates, max_groups)


def _replace_staged(spark: SparkSession, rows: DataFrame, target_path: str,
                    columns: list[str], schema, dates: list | None,
                    max_groups: int | None) -> int:
    if dates is None:
        dates = [r["data"] for r in rows.select("data").distinct().collect()]
    if not dates:
        return 0
    read, kept_count = Observation("read"), Observation("kept")
    current = read_or_empty(spark, target_path, schema).select(
        *columns).filter(F.col("data").isin(dates)).observe(
        read, F.count(F.lit(1)).alias("n"))
    keys = rows.select(*KPI_KEY)
    if max_groups is not None:
        kept = current.join(F.broadcast(keys), KPI_KEY, "left_anti")
    else:
        kept = without_groups(current, keys)
    merged = kept.observe(kept_count, F.count(F.lit(1)).alias("n")
                          ).unionByName(rows)
    with staged(spark, merged, "group-replace") as merged:
        overwrite_dates(merged, target_path, columns)
    return int(read.get["n"]) - int(kept_count.get["n"])


def refresh_shift_kpis(spark: SparkSession, curated: DataFrame,
                       target_path: str,
                       max_groups: int = DEFAULT_MAX_GROUPS,
                       mark: int | None = None, now=None) -> RefreshResult:
    """Recompute each shift group touched above the KPI mark and replace it.

    Groups are taken in key order in chunks of ``max_groups``; every chunk
    is processed, so a cap never leaves a group behind.  Each chunk reads
    only the CURATED and KPI partitions of its own dates.  Groups without a
    new row keep their KPI row exactly.  No impacted group: no write.

    The mark is stored beside the target once every chunk is written (a
    target without one is adopted with its highest ``ultimo_raw_id``), so a
    run that fails after some chunks redoes all of them on the next run.
    """
    curated = require_columns(curated, "curated_readings")
    target = require_columns(read_kpis(spark, target_path), "shift_kpi_target")
    stored = read_mark(spark, target_path, KPI_MARK)
    adopted = stored is None
    if adopted:
        stored = kpi_mark(target)
    if mark is None:
        mark = stored
    result = RefreshResult(mark=mark)
    impacted = impacted_groups(curated, mark).select(*KPI_KEY)
    chunks = group_chunks(impacted, max_groups).persist(
        StorageLevel.MEMORY_AND_DISK)
    result.groups_impacted = chunks.count()
    if result.groups_impacted == 0:
        chunks.unpersist()
        return result
    if adopted:
        # Record the adopted mark before the first write to the target.
        write_mark(spark, target_path, KPI_MARK, stored)
    for chunk in range(1, math.ceil(result.groups_impacted / max_groups) + 1):
        groups = chunks.filter(F.col("chunk") == chunk).select(*KPI_KEY)
        dates = [r["data"] for r in
                 groups.select("data").distinct().collect()]
        touched = curated.filter(F.col("data").isin(dates))
        # A chunk holds at most max_groups keys: a proven broadcast bound.
        fresh = shift_kpis(touched.join(F.broadcast(groups), KPI_KEY,
                                        "left_semi"), now)
        result.groups_removed += replace_groups(
            spark, fresh, target_path, dates=dates, max_groups=max_groups)
        result.chunks.append(chunk)
    result.groups_inserted = result.groups_impacted
    chunks.unpersist()
    write_mark(spark, target_path, KPI_MARK,
               max(mark, kpi_mark(read_kpis(spark, target_path))))
    return result


def rebuild_shift_kpis(spark: SparkSession, curated: DataFrame,
                       target_path: str, now=None) -> DataFrame:
    """Recompute the whole KPI table from every CURATED row and write it."""
    curated = require_columns(curated, "curated_readings")
    overwrite_table(shift_kpis(curated, now), target_path)
    rebuilt = read_kpis(spark, target_path)
    write_mark(spark, target_path, KPI_MARK, kpi_mark(rebuilt))
    return rebuilt
