"""Process KPIs per cooker and batch: steam consumption and efficiency.

Both come from the RAW readings through the batch segmentation in
:mod:`vacupan.operators.batches`.  Steam consumption integrates the steam
flow over each batch's active time (flow units x hours).  Efficiency relates
what a batch achieved - the rise in dissolved solids (brix) - to the time
and steam it took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacupan.functions.clock import micros_between, reading_time
from vacupan.operators.batches import (
    COMPLETE_STATE, DEFAULT_MAX_GAP_MINUTES, batch_readings, batch_summary,
    by_line_and_cooker, state_hours, valid_measure,
)
from vacupan.operators.demand import steam_demand
from vacupan.plans.runs import CONSOLIDATED_HISTORY_SQL, consolidated_history
from vacupan.sources.tables import read_table


def _batches(spark: SparkSession, root: str) -> DataFrame:
    return batch_summary(batch_readings(read_table(spark, root,
                                                   "raw_readings")))


def _complete() -> Column:
    return ((F.col("last_state") >= COMPLETE_STATE)
            & F.col("ended_at").isNotNull())


def steam_consumption_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Steam consumed per cooker and batch, with the batch's time span.

    ``complete`` tells whether the batch reached the last state code and
    another batch followed, so
    partial batches at the edges of the history can be told apart.
    """
    b = _batches(spark, root)
    return b.select(
        "batch_id", "cozedor", "batch_no", "batch_start", "batch_end", "readings",
        F.round("active_hours", 4).alias("active_hours"),
        F.round("steam_consumed", 4).alias("steam_consumed"),
        F.round(F.when(F.col("active_hours") > 0, F.col("steam_consumed")
                       / F.col("active_hours")), 4).alias("steam_rate"),
        _complete().alias("complete"))


def process_efficiency_kpi(spark: SparkSession, root: str) -> DataFrame:
    """Per cooker and batch: brix gain per hour and per unit of steam.

    ``brix_gain`` is the last valid brix of the batch minus the first;
    ``brix_per_hour`` and ``brix_per_steam`` divide it by the active hours
    and by the steam consumed.  NULL where a divisor is zero or missing.
    """
    b = _batches(spark, root)
    gain = F.col("brix_end") - F.col("brix_start")
    return b.select(
        "cozedor", "batch_no", "batch_start", "batch_end",
        F.round("brix_start", 3).alias("brix_start"),
        F.round("brix_end", 3).alias("brix_end"),
        F.round(gain, 3).alias("brix_gain"),
        F.round("active_hours", 4).alias("active_hours"),
        F.round(F.when(F.col("active_hours") > 0,
                       gain / F.col("active_hours")), 4).alias("brix_per_hour"),
        F.round(F.when(F.col("steam_consumed") > 0,
                       gain / F.col("steam_consumed")), 6).alias(
            "brix_per_steam"),
        F.round("pureza_media", 3).alias("pureza_media"),
        _complete().alias("complete"))


def cooker_day_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per cooker and day: batches completed, cycle hours, steam per brix.

    A complete batch counts on the day its successor starts.  Days with
    readings but no completed batch have 0 batches and NULL figures.
    ``steam_per_brix`` covers the batches with known steam and a brix gain.
    """
    gain = F.col("brix_end") - F.col("brix_start")
    useful = F.col("steam_consumed").isNotNull() & (gain > 0)
    done = _batches(spark, root).filter(_complete()).groupBy(
        F.to_date("ended_at").alias("data"), "cozedor").agg(
        F.count(F.lit(1)).alias("batches"),
        (F.avg(micros_between(F.col("batch_start"), F.col("ended_at")))
         / 3.6e9).alias("mean_cycle_hours"),
        (F.sum(F.when(useful, F.col("steam_consumed")))
         / F.sum(F.when(useful, gain))).alias("steam_per_brix"))
    days = read_table(spark, root, "raw_readings").select(
        F.to_date("timestamp_utc").alias("data"), "fluxo", "cozedor").distinct()
    return days.join(done, ["data", "cozedor"], "left").select(
        "data", "fluxo", "cozedor",
        F.coalesce("batches", F.lit(0)).cast("long").alias("batches"),
        "mean_cycle_hours", "steam_per_brix")


def batch_state_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours each complete batch spent in each state, beside what is typical."""
    readings = batch_readings(by_line_and_cooker(read_table(spark, root, "raw_readings")))
    return state_hours(readings).select(
        "batch_id", "cozedor.fluxo", "cozedor.cozedor",
        F.col("state").alias("estado_batelada"), "hours", "typical_hours")


def monthly_indicators(history: DataFrame) -> DataFrame:
    """Batches, cycle time, steam per brix and purity by month and level.

    Levels are each cooker, each line and the plant.  A complete batch counts
    in the month its successor starts in.  Sums are kept per cooker and month
    and added up from there, so no level reads the readings again.
    """
    last = F.lit(2**63 - 1)
    readings = history.select(
        F.coalesce("id_raw", last).alias("id"), "fluxo", "cozedor", "estado_batelada",
        "vazao_vapor", "brix", "nivel", "pureza",
        reading_time("data", "hora").alias("timestamp_utc")).filter(
        F.col("timestamp_utc").isNotNull())
    batches = batch_summary(batch_readings(by_line_and_cooker(readings))).filter(_complete())
    gain = F.col("brix_end") - F.col("brix_start")
    useful = F.col("steam_consumed").isNotNull() & (gain > 0)
    none, purity = F.lit(None).cast("double"), valid_measure("pureza")
    month = ["month", "fluxo", "cozedor"]
    of_readings = readings.groupBy(
        F.trunc("timestamp_utc", "month").alias("month"), "fluxo", "cozedor").agg(
        F.sum(purity).alias("purity"), F.count(purity).alias("purities"))
    of_batches = batches.groupBy(
        F.trunc("ended_at", "month").alias("month"), F.col("cozedor.fluxo").alias("fluxo"),
        F.col("cozedor.cozedor").alias("cozedor")).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum(micros_between(F.col("batch_start"), F.col("ended_at")) / 3.6e9).alias("hours"),
        F.sum(F.when(useful, F.col("steam_consumed"))).alias("steam"),
        F.sum(F.when(useful, gain)).alias("gain"))
    sums = of_readings.unionByName(of_batches, allowMissingColumns=True)
    level = F.when(F.grouping("fluxo") == 1, "plant").when(
        F.grouping("cozedor") == 1, "line").otherwise("cooker")
    count = F.coalesce(F.sum("batches"), F.lit(0))
    purities = F.sum("purities")
    return sums.groupingSets(
        [[F.col(c) for c in month[:n]] for n in (1, 2, 3)], *[F.col(c) for c in month]).agg(
        level.alias("level"), count.cast("long").alias("batches"),
        F.when(count > 0, F.sum("hours") / count).otherwise(none).alias("mean_cycle_hours"),
        (F.sum("steam") / F.sum("gain")).alias("steam_per_brix"),
        F.when(purities > 0, F.sum("purity") / purities).otherwise(none).alias("mean_purity")
    ).select("month", "level", "fluxo", "cozedor", "batches", "mean_cycle_hours",
             "steam_per_brix", "mean_purity")


def monthly_performance(spark: SparkSession, root: str) -> DataFrame:
    """Monthly indicators of cookers, lines and plant from the whole history."""
    return monthly_indicators(consolidated_history(spark, root))


def plant_steam_demand(spark: SparkSession, root: str) -> DataFrame:
    """Steam all cookers draw at once, by hour with its peak."""
    return steam_demand(read_table(spark, root, "curated_readings"))


def _known_sql(column: str) -> str:
    return (f"CASE WHEN isfinite({column}) AND {column} <> -999 "
            f"AND abs({column}) < 1e38 THEN {column} END")


# Batches of a relation "readings" (id, fluxo, cozedor, ts and measures).
_BATCHES = f"""
one AS (
  SELECT id, fluxo, cozedor, ts, CASE WHEN estado_batelada >= 0 THEN estado_batelada END AS code,
         {_known_sql('vazao_vapor')} AS steam, {_known_sql('brix')} AS brix
  FROM readings
  QUALIFY row_number() OVER (PARTITION BY fluxo, cozedor, ts ORDER BY id NULLS LAST) = 1),
states AS (
  SELECT *, last_value(code IGNORE NULLS) OVER w AS state, lag(ts) OVER w AS before,
         lag(steam) OVER w AS steam_before
  FROM one WINDOW w AS (PARTITION BY fluxo, cozedor ORDER BY ts)),
starts AS (
  SELECT *, before IS NULL OR coalesce(state < lag(state) OVER (
           PARTITION BY fluxo, cozedor ORDER BY ts), false) AS begins,
         epoch_us(ts - before) / 3.6e9 AS hours
  FROM states),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY fluxo, cozedor ORDER BY ts) AS batch_no
  FROM starts),
batches AS (
  SELECT fluxo, cozedor, batch_no, arg_min(id, ts) AS batch_id, min(ts) AS begun,
         max(state) AS last_state, arg_max(brix, ts) - arg_min(brix, ts) AS gain,
         sum(CASE WHEN NOT begins AND hours <= {DEFAULT_MAX_GAP_MINUTES / 60}
             THEN (steam + steam_before) / 2 * hours END) AS steam,
         lead(min(ts)) OVER (PARTITION BY fluxo, cozedor ORDER BY batch_no) AS ended
  FROM numbered GROUP BY fluxo, cozedor, batch_no),
complete AS (
  SELECT * FROM batches WHERE last_state >= {COMPLETE_STATE} AND ended IS NOT NULL)
"""

BATCH_STATE_HOURS_SQL = f"""
WITH readings AS (SELECT *, timestamp_utc AS ts FROM raw_readings), {_BATCHES},
known AS (
  SELECT c.batch_id, c.fluxo, c.cozedor, n.code, n.ts,
         CASE WHEN row_number() OVER w = 1 THEN c.begun ELSE n.ts END AS since,
         coalesce(lead(n.ts) OVER w, c.ended) AS until
  FROM complete c JOIN numbered n USING (fluxo, cozedor, batch_no)
  WHERE n.code IS NOT NULL WINDOW w AS (PARTITION BY c.batch_id ORDER BY n.ts)),
spent AS (
  SELECT batch_id, fluxo, cozedor, code AS estado_batelada,
         sum(epoch_us(until - since)) / 3.6e9 AS hours
  FROM known GROUP BY ALL)
SELECT *, median(hours) OVER (PARTITION BY fluxo, cozedor, estado_batelada) AS typical_hours
FROM spent
"""

MONTHLY_PERFORMANCE_SQL = f"""
WITH history AS ({CONSOLIDATED_HISTORY_SQL}),
readings AS (
  SELECT *, id_raw AS id, data + hora::TIME AS ts FROM history
  WHERE data IS NOT NULL AND hora IS NOT NULL), {_BATCHES},
levels AS (SELECT unnest(['cooker', 'line', 'plant']) AS level),
purity AS (
  SELECT date_trunc('month', ts)::DATE AS month, level,
         CASE WHEN level <> 'plant' THEN fluxo END AS fluxo,
         CASE WHEN level = 'cooker' THEN cozedor END AS cozedor,
         avg({_known_sql('pureza')}) AS mean_purity
  FROM readings, levels GROUP BY ALL),
done AS (
  SELECT date_trunc('month', ended)::DATE AS month, level,
         CASE WHEN level <> 'plant' THEN fluxo END AS fluxo,
         CASE WHEN level = 'cooker' THEN cozedor END AS cozedor,
         count(*) AS batches, avg(epoch_us(ended - begun)) / 3.6e9 AS mean_cycle_hours,
         sum(steam) FILTER (gain > 0) / sum(gain) FILTER (gain > 0 AND steam IS NOT NULL)
           AS steam_per_brix
  FROM complete, levels GROUP BY ALL)
SELECT p.month, p.level, p.fluxo, p.cozedor, coalesce(d.batches, 0) AS batches,
       d.mean_cycle_hours, d.steam_per_brix, p.mean_purity
FROM purity p LEFT JOIN done d ON p.month = d.month AND p.level = d.level
  AND p.fluxo IS NOT DISTINCT FROM d.fluxo AND p.cozedor IS NOT DISTINCT FROM d.cozedor
"""

# The demand at each moment is summed from all flows that cover it.
PLANT_STEAM_DEMAND_SQL = f"""
WITH known AS (
  SELECT fluxo, cozedor, data + hora::TIME AS since, {_known_sql('vazao_vapor')} AS flow
  FROM curated_readings WHERE flow IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fluxo, cozedor, since
                             ORDER BY id_raw DESC NULLS LAST, id DESC) = 1),
spans AS (
  SELECT *, least(since + INTERVAL 1 HOUR, coalesce(lead(since) OVER (
    PARTITION BY fluxo, cozedor ORDER BY since), since + INTERVAL 1 HOUR)) AS until
  FROM known),
hours AS (
  SELECT DISTINCT unnest(generate_series(date_trunc('hour', since),
    until - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour FROM spans),
means AS (
  SELECT hour, sum(flow * epoch_us(least(until, hour + INTERVAL 1 HOUR)
                                   - greatest(since, hour))) / 3.6e9 AS mean_demand
  FROM hours JOIN spans ON since < hour + INTERVAL 1 HOUR AND until > hour GROUP BY hour),
moments AS (
  SELECT hour AS moment FROM hours UNION SELECT since FROM spans UNION SELECT until FROM spans),
demands AS (
  SELECT moment, round(coalesce(sum(flow), 0), 9) AS demand
  FROM moments LEFT JOIN spans ON since <= moment AND moment < until GROUP BY moment)
SELECT hour, mean_demand, max(demand) AS peak_demand,
       arg_min(moment, (-demand, moment)) AS peak_at
FROM means JOIN demands ON date_trunc('hour', moment) = hour GROUP BY hour, mean_demand
"""
