"""A training mix that draws each source near a target number of words.

A document's hash places it in one of many equal buckets.  Words are summed
per source and bucket; the running total shows in which bucket a source's
budget runs out, and only that bucket is divided again.  Documents whose
hash lies below the threshold found are taken once more than the others, so
no sort of documents is needed, and a larger budget takes a superset of a
smaller one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacupan.llm.text import cut_lineage, word_count
from vacupan.operators.joins import checked_broadcast
from vacupan.sources.tables import read_table

BUCKET_BITS = 12
BUCKETS = 1 << BUCKET_BITS
# Times that the bucket at the threshold is divided; each divides by BUCKETS.
REFINEMENTS = 2


def source_targets(sizes: DataFrame, weights: list[float], budget: float,
                   most: float) -> DataFrame:
    """``target`` words for each row of ``sizes`` (source, source_size).

    Sources in code-point order, NULL last, take ``weights`` in turn and
    share ``budget`` times all words.  No target exceeds ``most`` times its
    source; what is cut off goes to the others by weight.  The sources that
    end at their limit are those with the least limit per weight, so running
    totals in that order settle all of them at once.  The table has one row
    per source.
    """
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]),
                   F.pmod(number, F.lit(len(weights))))
    ranked = sizes.withColumn("weight", weight).withColumn(
        "limit", F.col("source_size") * float(most)).withColumn(
        "full_at", F.col("limit") / F.col("weight"))
    order = Window.orderBy("full_at", F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rate = ((F.sum("source_size").over(everything) * float(budget)
             - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            / F.sum("weight").over(after))
    # The first source in this order that stays below its limit fixes the
    # words per weight for itself and all after it.
    shared = ranked.withColumn("rate", rate).withColumn(
        "common", F.min(F.when(F.col("rate") < F.col("full_at"), F.struct(
            "full_at", "rate"))).over(everything)["rate"])
    return shared.select("source", "source_size", F.least(
        "limit", F.coalesce(F.col("common") * F.col("weight"), "limit")).alias("target"))


def mix_sources(docs: DataFrame, weights: list[float], budget: float,
                most: float = 2.0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How often each document enters a mix with the given source weights.

    Returns one row per input row: ``id_col``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (see :func:`source_targets`), ``copies`` and
    ``taken`` (``size * copies``).  Copies differ by at most one within a
    source.  The words taken miss the target by at most half of the words
    that share the last threshold cell, usually one document.  NULL text has
    no words; a NULL source is a source of its own; rows with the same id
    are taken alike; an empty table gives no rows.
    """
    spread = F.xxhash64(F.col(id_col), F.lit("mix"))
    rows = cut_lineage(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"), spread.alias("spread")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, budget, most)
    rounds = F.when(F.col("source_size") == 0, 0.0).otherwise(
        F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size")))
    targets = cut_lineage(targets.withColumn("whole", F.floor(rounds + 1e-12)).withColumn(
        "left", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))))

    def bucket(level: int):
        """The row's bucket among those of the bucket chosen one level up."""
        return F.shiftright("spread", BUCKET_BITS * level).bitwiseAND(F.lit(BUCKETS - 1))

    # threshold: one row per source with the bucket reached on each level and
    # the words that are still to be taken from within it.
    threshold = targets.select(F.col("source").alias("of"), F.col("left").alias("budget_left"))
    reached: list[str] = []
    for level in range(REFINEMENTS + 1):
        at = f"bucket_{level}"
        inside = rows.join(checked_broadcast(threshold), F.col("source").eqNullSafe(F.col("of")))
        for upper, name in enumerate(reached):
            inside = inside.filter(bucket(upper) == F.col(name))
        sums = inside.groupBy("of", "budget_left", *reached, bucket(level).alias(at)).agg(
            F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("of").orderBy(at))
        # The first bucket that holds the budget's end; the last if none does.
        sums = sums.withColumn("upto", upto).withColumn("order", F.when(
            F.col("upto") >= F.col("budget_left"), F.col(at)).otherwise(2 * BUCKETS - F.col(at)))
        last = level == REFINEMENTS
        best = sums.groupBy("of").agg(F.min_by(F.struct(
            *reached, at, "words", (F.col("budget_left") - F.col("upto") + F.col("words")).alias(
                "budget_left")), "order").alias("cut"))
        threshold = cut_lineage(best.select(
            "of", *[F.col("cut")[c].alias(c) for c in (*reached, at)],
            F.col("cut")["budget_left"].alias("budget_left"),
            *([(F.col("cut")["budget_left"] * 2 >= F.col("cut")["words"]).alias("with_cell")]
              if last else [])))
        reached.append(at)

    cell = F.struct(*[bucket(i) for i in range(REFINEMENTS + 1)])
    cut = F.struct(*[F.col(name) for name in reached])
    below = (cell < cut) | ((cell == cut) & F.col("with_cell"))
    known = targets.join(threshold, F.col("source").eqNullSafe(F.col("of"))).withColumnRenamed(
        "source", "name").drop("of")
    extra = F.when((F.col("left") > 0) & below, 1).otherwise(0)
    mixed = rows.join(checked_broadcast(known), F.col("source").eqNullSafe(F.col("name")))
    copies = (F.col("whole") + extra).cast("int")
    return mixed.select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target",
        copies.alias("copies"), (F.col("size") * copies).cast("long").alias("taken"))


def weighted_mix(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed by the weights 5, 2, 1 to 150 % of their words."""
    mixed = mix_sources(read_table(spark, root, "documents"), [5, 2, 1], budget=1.5)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
