"""Monitoring reports: how late readings land and which KPIs faults distort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacupan.functions.clock import micros_between
from vacupan.functions.numeric import clean_measure
from vacupan.schemas import KPI_KEY, MEASURES
from vacupan.sources.tables import read_table

# The controller writes -999 or a huge number in place of a failed measure.
LOW_FAULT, HUGE_FAULT = -999.0, 1e38


def landing_lag(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from controller to store, per block and hour.

    A frame that landed several times counts once, with its first landing;
    the others are ``repeats``.  ``p95_lag`` is the smallest lag that at
    least 95 of 100 frames don't exceed.
    """
    frames = read_table(spark, root, "landed_frames").groupBy(
        "db_number", "timestamp_utc").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("copies"))
    lags = frames.select(
        "db_number", F.date_trunc("hour", "timestamp_utc").cast(
            "timestamp_ntz").alias("hour"), "copies",
        micros_between(F.col("timestamp_utc"), F.col("landed_at")).alias("lag"))
    hour = Window.partitionBy("db_number", "hour")
    ranked = lags.withColumn("rank", F.row_number().over(hour.orderBy("lag"))
                             ).withColumn("of", F.count(F.lit(1)).over(hour))
    enough = F.col("rank") * 100 >= F.col("of") * 95
    return ranked.groupBy("db_number", "hour").agg(
        F.count(F.lit(1)).alias("frames"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeats"),
        (F.avg("lag") / 1e6).alias("mean_lag"),
        (F.min(F.when(enough, F.col("lag"))) / 1e6).alias("p95_lag"),
        (F.max("lag") / 1e6).alias("max_lag"))


LANDING_LAG_SQL = """
WITH frames AS (
  SELECT db_number, timestamp_utc, count(*) AS copies,
         epoch_us(min(landed_at)) - epoch_us(timestamp_utc) AS lag
  FROM landed_frames GROUP BY db_number, timestamp_utc)
SELECT db_number, CAST(date_trunc('hour', timestamp_utc) AS TIMESTAMP) AS hour,
       count(*) AS frames, CAST(sum(copies) - count(*) AS BIGINT) AS repeats,
       avg(lag) / 1e6 AS mean_lag,
       list_sort(list(lag))[(count(*) * 95 + 99) // 100] / 1e6 AS p95_lag,
       max(lag) / 1e6 AS max_lag
FROM frames GROUP BY 1, 2
"""


def fault_distorted_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Shift means that fault codes distort, with the means without them.

    One row per shift group and measure that holds a fault.  All measures
    are aggregated in one pass, and only the groups are then unfolded.
    """
    found = []
    for name in MEASURES:
        value = clean_measure(name)
        fault = (value == LOW_FAULT) | (F.abs(value) >= HUGE_FAULT)
        found.append(F.struct(
            F.lit(name).alias("measure"), F.count(F.lit(1)).alias("readings"),
            F.count(F.when(fault, F.lit(1))).alias("faults"),
            F.avg(value).alias("mean_with_faults"),
            F.avg(F.when(~fault, value)).alias("mean_without_faults")))
    return read_table(spark, root, "curated_readings").groupBy(*KPI_KEY).agg(
        F.array(*found).alias("found")).select(
        *KPI_KEY, F.inline("found")).filter(F.col("faults") > 0)


def _fault_sql(name: str) -> str:
    fault = f"NOT isnan({name}) AND ({name} = -999 OR abs({name}) >= 1e38)"
    return f"""
SELECT data, turno, fluxo, cozedor, '{name}' AS measure, count(*) AS readings,
       count(*) FILTER ({fault}) AS faults,
       avg({name}) FILTER (NOT isnan({name})) AS mean_with_faults,
       avg({name}) FILTER (NOT isnan({name}) AND NOT ({fault}))
         AS mean_without_faults
FROM curated_readings GROUP BY data, turno, fluxo, cozedor
HAVING count(*) FILTER ({fault}) > 0"""


FAULT_DISTORTED_KPIS_SQL = " UNION ALL ".join(map(_fault_sql, MEASURES))
