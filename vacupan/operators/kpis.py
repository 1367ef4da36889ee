"""Shift KPIs: the per-group aggregate and the pieces of its incremental refresh.

A group is one (data, turno, fluxo, cozedor).  Its KPIs are the reading
count, the mean of each measure over values that are neither NULL nor NaN
(fault sentinels such as -999 count as values), rounded half away from zero
to 3 places, and the highest RAW id it includes.  The aggregate is a plain
``groupBy``: Spark combines partial aggregates map-side, so a cooker that
holds a third of the rows costs no more shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacupan.functions.numeric import clean_measure, processing_stamp, round3
from vacupan.operators.joins import checked_broadcast
from vacupan.operators.positions import with_positions
from vacupan.schemas import KPI_COLUMNS, KPI_KEY, MEAN_COLUMNS


def kpi_aggregates(rows: DataFrame, id_col: str = "id_raw",
                   key: list[str] | None = None) -> DataFrame:
    """Per group: ``qtd_registros``, rounded means and ``ultimo_raw_id``."""
    key = key or KPI_KEY
    return rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("qtd_registros"),
        *[round3(F.avg(clean_measure(m))).alias(out)
          for m, out in MEAN_COLUMNS.items()],
        F.max(id_col).cast("long").alias("ultimo_raw_id"))


def group_id(key: list[str] | None = None):
    """Surrogate id of a KPI row: a 64-bit hash of its group key."""
    return F.xxhash64(*(key or KPI_KEY))


def shift_kpis(curated: DataFrame, now=None) -> DataFrame:
    """KPI table rows (all 16 columns) for every group in ``curated``."""
    agg = kpi_aggregates(curated)
    return agg.select(group_id().alias("id"), *KPI_KEY, "qtd_registros",
                      *MEAN_COLUMNS.values(), "ultimo_raw_id",
                      processing_stamp(now).alias("data_processamento")
                      ).select(*KPI_COLUMNS)


def impacted_groups(curated: DataFrame, mark: int) -> DataFrame:
    """Groups holding a CURATED row above ``mark``, with ``new_rows``."""
    return (curated.filter(F.col("id_raw") > F.lit(mark))
            .groupBy(*KPI_KEY).agg(F.count(F.lit(1)).alias("new_rows")))


def rows_of_groups(curated: DataFrame, groups: DataFrame) -> DataFrame:
    """Every CURATED row, old and new, of the given groups."""
    keys = checked_broadcast(groups.select(*KPI_KEY))
    return curated.join(keys, on=KPI_KEY, how="left_semi")


def without_groups(kpis: DataFrame, groups: DataFrame) -> DataFrame:
    """KPI rows of groups not in ``groups``."""
    keys = checked_broadcast(groups.select(*KPI_KEY))
    return kpis.join(keys, on=KPI_KEY, how="left_anti")


def group_chunks(groups: DataFrame, max_groups: int) -> DataFrame:
    """Groups with ``position`` in key order and ``chunk`` of ``max_groups``."""
    ranked = with_positions(groups.select(*KPI_KEY), KPI_KEY)
    return ranked.withColumn(
        "chunk", F.ceil(F.col("position") / F.lit(max_groups)).cast("int"))


def kpi_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Classify each group as current, stale, missing or orphan.

    ``fresh`` is a recompute; a group only there is missing, a group only
    in ``stored`` is an orphan, and a group in both is stale when the
    count, last id or any mean differs (NULL equals NULL).
    """
    compared = ["qtd_registros", "ultimo_raw_id", *MEAN_COLUMNS.values()]
    s = stored.select(*KPI_KEY, *[F.col(c).alias(f"s_{c}") for c in compared],
                      F.lit(True).alias("s_here"))
    f = fresh.select(*KPI_KEY, *[F.col(c).alias(f"f_{c}") for c in compared],
                     F.lit(True).alias("f_here"))
    both = s.join(f, on=KPI_KEY, how="full_outer")
    same = None
    for c in compared:
        eq = F.col(f"s_{c}").eqNullSafe(F.col(f"f_{c}"))
        same = eq if same is None else same & eq
    status = (F.when(F.col("s_here").isNull(), F.lit("missing"))
              .when(F.col("f_here").isNull(), F.lit("orphan"))
              .when(same, F.lit("current"))
              .otherwise(F.lit("stale")))
    return both.select(*KPI_KEY, status.alias("status"),
                       F.col("s_qtd_registros").alias("stored_rows"),
                       F.col("f_qtd_registros").alias("actual_rows"))
