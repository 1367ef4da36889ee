"""What all cookers draw from the boilers at the same time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacupan.functions.clock import from_micros, reading_time, to_micros

HOUR = 3_600_000_000
NO_READING = -999.0
# Values of this size or more are fault codes.
FAULT_SIZE = 1e38
DEFAULT_MAX_GAP = dt.timedelta(hours=1)
# Sums of flows are rounded to this many places, so that equal demands tie.
PLACES = 9


def _known(flow: Column) -> Column:
    return (flow.isNotNull() & ~F.isnan(flow) & (flow != NO_READING)
            & (F.abs(flow) < FAULT_SIZE))


def flow_spans(curated: DataFrame, max_gap: dt.timedelta = DEFAULT_MAX_GAP
               ) -> DataFrame:
    """``flow`` of one cooker from ``since`` until ``until`` (microseconds).

    A reading counts until the cooker's next one, at most for ``max_gap``.
    Readings are therefore compared within short slots of time, each of which
    also knows the first reading of the slot after it; no task holds the
    history of a cooker.
    """
    gap = max_gap // dt.timedelta(microseconds=1)
    cooker = ["fluxo", "cozedor"]
    since = F.col("since")
    known = curated.filter(_known(F.col("vazao_vapor"))).select(
        *cooker, "vazao_vapor", "id_raw", "id",
        to_micros(reading_time("data", "hora")).alias("since")).filter(
        since.isNotNull()).withColumn("slot", F.floor(since / max(gap, HOUR)))
    readings = known.groupBy(*cooker, "slot", "since").agg(
        F.max_by("vazao_vapor", F.struct("id_raw", "id")).alias("flow"))
    following = known.groupBy(*cooker, "slot").agg(F.min("since").alias("since")).select(
        *cooker, (F.col("slot") - 1).alias("slot"), "since",
        F.lit(None).cast("double").alias("flow"))
    after = F.lead("since").over(Window.partitionBy(*cooker, "slot").orderBy("since"))
    return readings.unionByName(following).withColumn(
        "until", F.least(after, since + gap)).filter(F.col("flow").isNotNull())


def steam_demand(curated: DataFrame, max_gap: dt.timedelta = DEFAULT_MAX_GAP
                 ) -> DataFrame:
    """Mean and peak of the summed steam flow for each hour with a flow.

    Each span is cut at full hours and becomes a rise and a fall of the demand,
    which are summed up in order within their hour.
    """
    first, last = (F.floor(at / HOUR) for at in (F.col("since"), F.col("until") - 1))
    start, end = F.col("hour") * HOUR, (F.col("hour") + 1) * HOUR
    cut = flow_spans(curated, max_gap).select(
        "since", "until", "flow", F.explode(F.sequence(first, last)).alias("hour")).select(
        "hour", "flow", F.greatest("since", start).alias("since"),
        F.least("until", end).alias("until"))
    flow, none = F.col("flow"), F.lit(0.0)
    share = flow * (F.col("until") - F.col("since")) / HOUR

    def step(at: Column, change: Column, mean: Column) -> Column:
        return F.struct(at.alias("at"), change.alias("change"), mean.alias("mean"))

    # The hour's start is a moment of its own, also when nothing flows yet.
    steps = cut.select("hour", F.inline(F.array(
        step(start, none, share), step(F.col("since"), flow, none),
        step(F.col("until"), -flow, none)))).filter(F.col("at") < end)
    # Ordered by value, a sum takes in all steps of the same moment.
    upto = Window.partitionBy("hour").orderBy("at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return steps.withColumn("demand", F.round(F.sum("change").over(upto), PLACES)).groupBy(
        "hour").agg(
        F.sum("mean").alias("mean_demand"), F.max("demand").alias("peak_demand"),
        F.max_by("at", F.struct("demand", -F.col("at"))).alias("at")).select(
        from_micros(F.col("hour") * HOUR).alias("hour"), "mean_demand", "peak_demand",
        from_micros(F.col("at")).alias("peak_at"))
