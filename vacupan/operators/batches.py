"""Cooking batches of each cooker, found from the batch state code.

A cooker cycles its batch state code upward (0, 1, ..., 5) through one
cooking batch; a new batch begins where the code drops below the last known
code.  Readings are handled per cooker and day, a group whose size is
bounded by the sampling rate, never by the length of the history: windows
run inside each cooker-day, and the hand-over between days goes through a
small table of each cooker-day's last reading.  Repeated copies of one
reading (same cooker and stamp) count once: the copy with the lowest id.
A batch is known by the id of its first reading.  Negative state codes are
unknown, like NULL.

Fault sentinels and NaN are not process values: a measure is used only when
it is finite, not NaN and not one of the controller's fault codes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacupan.functions.clock import micros_between
from vacupan.operators.joins import join_on_keys
from vacupan.session import ensure_checkpoint_dir

# Controller fault codes written in place of a measure, as 32-bit floats.
FAULT_SENTINELS = [-999.0, 3.0e38]
# Readings further apart than this are not integrated across (offline).
DEFAULT_MAX_GAP_MINUTES = 30


# A batch that reached this state code went through all of its phases.
COMPLETE_STATE = 5


def by_line_and_cooker(readings: DataFrame) -> DataFrame:
    """``readings`` with line and cooker together as the cooker's name."""
    return readings.withColumn("cozedor", F.struct("fluxo", "cozedor"))


def valid_measure(col: str) -> Column:
    """The measure, or NULL when it is NaN, infinite or a fault code."""
    c = F.col(col)
    bad = (c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
           | c.cast("float").isin(
               [F.lit(code).cast("float") for code in FAULT_SENTINELS]))
    return F.when(~bad, c)


def _hours(later: Column, earlier: Column) -> Column:
    return micros_between(earlier, later) / 3.6e9


def batch_readings(raw: DataFrame, max_gap_minutes: int = DEFAULT_MAX_GAP_MINUTES
                   ) -> DataFrame:
    """Readings with ``batch_no`` (per cooker, from 1) and interval values.

    ``dt_h`` is the time since the previous reading of the same batch, in
    hours (0 across a batch start or a gap above ``max_gap_minutes``), and
    ``steam_int`` the steam flow integrated over it (trapezoid rule).
    """
    values = ["estado_batelada", "steam", "brix", "pureza", "nivel"]
    picked = F.min_by(F.struct(*values), "id")
    code = F.col("estado_batelada")
    r = (raw.select("id", "cozedor", "timestamp_utc",
                    F.when(code >= 0, code).alias("estado_batelada"),
                    valid_measure("vazao_vapor").alias("steam"),
                    valid_measure("brix").alias("brix"),
                    valid_measure("pureza").alias("pureza"),
                    valid_measure("nivel").alias("nivel"))
         .groupBy("cozedor", "timestamp_utc").agg(
             picked.alias("v"), F.min("id").alias("id"))
         .select("id", "cozedor", "timestamp_utc",
                 *[F.col(f"v.{c}").alias(c) for c in values])
         .withColumn("day", F.to_date("timestamp_utc")))
    in_day = Window.partitionBy("cozedor", "day").orderBy("timestamp_utc")
    upto = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ensure_checkpoint_dir(raw.sparkSession)
    # Checkpointed: the readings feed both the per-day tails and the main
    # path, and must not be deduplicated and windowed twice.
    r = (r.withColumn("state", F.last("estado_batelada", ignorenulls=True)
                      .over(upto))
         .withColumn("prev_ts", F.lag("timestamp_utc").over(in_day))
         .withColumn("prev_state", F.lag("state").over(in_day))
         .withColumn("prev_steam", F.lag("steam").over(in_day))
         .checkpoint(eager=True))
    # Hand-over between days: each cooker-day's last reading, paired with
    # the next day the cooker has readings on.
    tails = r.groupBy("cozedor", "day").agg(F.max_by(F.struct(
        "timestamp_utc", "state", "steam"), "timestamp_utc").alias("t"))
    by_cooker = Window.partitionBy("cozedor").orderBy("day")
    days_upto = by_cooker.rowsBetween(Window.unboundedPreceding,
                                      Window.currentRow)
    # The last known state carries over days whose states are all NULL.
    tails = tails.select(
        "cozedor", "day",
        F.struct(F.col("t.timestamp_utc").alias("timestamp_utc"),
                 F.last("t.state", ignorenulls=True).over(days_upto).alias(
                     "state"),
                 F.col("t.steam").alias("steam")).alias("tail"))
    tails = tails.select(
        "cozedor", "day", F.lag("tail").over(by_cooker).alias("before"),
        F.count(F.lit(1)).over(days_upto).alias("day_no"))
    r = join_on_keys(r, tails, ["cozedor", "day"])
    first = F.col("prev_ts").isNull()
    carried = F.col("before.state")
    prev_ts = F.when(first, F.col("before.timestamp_utc")).otherwise(
        F.col("prev_ts"))
    prev_state = F.when(first, carried).otherwise(
        F.coalesce(F.col("prev_state"), carried))
    prev_steam = F.when(first, F.col("before.steam")).otherwise(
        F.col("prev_steam"))
    state = F.coalesce(F.col("state"), carried)
    starts = prev_ts.isNull() | F.coalesce(state < prev_state, F.lit(False))
    gap_ok = _hours(F.col("timestamp_utc"), prev_ts) <= max_gap_minutes / 60
    dt_h = F.when(~starts & gap_ok, _hours(F.col("timestamp_utc"), prev_ts)
                  ).otherwise(F.lit(0.0))
    r = r.select("id", "cozedor", "day", "day_no", "timestamp_utc",
                 state.alias("state"), "steam", "brix", "pureza", "nivel",
                 starts.cast("int").alias("starts"), dt_h.alias("dt_h"),
                 F.when(~starts & gap_ok, (F.col("steam") + prev_steam) / 2
                        * _hours(F.col("timestamp_utc"), prev_ts)).alias(
                     "steam_int")).checkpoint(eager=True)
    # Batch number: starts before this day (small per-cooker-day table)
    # plus starts so far within the day.
    day_starts = r.groupBy("cozedor", "day").agg(F.sum("starts").alias("n"))
    day_starts = day_starts.select(
        "cozedor", "day", F.coalesce(F.sum("n").over(by_cooker.rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("before_day"))
    r = join_on_keys(r, day_starts, ["cozedor", "day"])
    return r.withColumn("batch_no", (F.col("before_day") + F.sum("starts").over(
        upto)).cast("long")).drop("before_day")


def batch_summary(readings: DataFrame) -> DataFrame:
    """One row per cooker and batch: span, steam, brix and purity figures.

    Batches are grouped on (cooker, batch_no), so a batch that crosses
    midnight is still one row; partial aggregation keeps a long batch from
    weighing on one task.  ``ended_at`` is the first reading of the cooker's
    next batch, NULL for a batch that is still running.
    """
    following = Window.partitionBy("cozedor").orderBy("batch_no")
    return readings.groupBy("cozedor", "batch_no").agg(
        F.min_by("id", "timestamp_utc").alias("batch_id"),
        F.min("timestamp_utc").alias("batch_start"),
        F.max("timestamp_utc").alias("batch_end"),
        F.count(F.lit(1)).alias("readings"),
        F.sum("dt_h").alias("active_hours"),
        F.sum("steam_int").alias("steam_consumed"),
        F.min_by("brix", F.when(F.col("brix").isNotNull(),
                                F.col("timestamp_utc"))).alias("brix_start"),
        F.max_by("brix", F.when(F.col("brix").isNotNull(),
                                F.col("timestamp_utc"))).alias("brix_end"),
        F.avg("pureza").alias("pureza_media"),
        F.max("state").alias("last_state")).withColumn(
        "ended_at", F.lead("batch_start").over(following))


def state_hours(readings: DataFrame) -> DataFrame:
    """Hours that each complete batch spent in each of its states.

    Codes only rise within a batch, so a state lasts from its first reading
    to that of the next state or batch, and only those first readings are
    compared.  Time before a batch's first known code counts for that code.
    ``typical_hours`` is the exact median over the cooker's complete batches.
    """
    firsts = readings.groupBy("cozedor", "batch_no", "state").agg(
        F.min("timestamp_utc").alias("since"),
        F.min_by("id", "timestamp_utc").alias("id"))
    batch = Window.partitionBy("cozedor", "batch_no")
    cooker = Window.partitionBy("cozedor")
    in_order = cooker.orderBy("batch_no", "state")
    complete = (F.col("last_state") >= COMPLETE_STATE) & (
        F.col("batch_no") < F.col("last_batch"))
    begun = F.when(F.col("state") == F.col("first_state"), F.col("batch_start")
                   ).otherwise(F.col("since"))
    spans = firsts.select(
        "*", F.min("since").over(batch).alias("batch_start"),
        F.min_by("id", "since").over(batch).alias("batch_id"),
        F.min("state").over(batch).alias("first_state"),
        F.max("state").over(batch).alias("last_state"),
        F.max("batch_no").over(cooker).alias("last_batch"),
        F.lead("since").over(in_order).alias("until"))
    hours = spans.filter(complete & F.col("state").isNotNull()).select(
        "batch_id", "cozedor", "state", _hours(F.col("until"), begun).alias("hours"))
    return hours.withColumn("typical_hours", F.median("hours").over(
        Window.partitionBy("cozedor", "state")))
