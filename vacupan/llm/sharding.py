"""Shards of near equal size, cut from the key order at sampled splitters.

A document's key is the hash of its text followed by the hash of its id, so
equal texts lie next to each other and a text with very many copies can
still be cut between ids.  A size-weighted sample of keys gives quantile
splitters, which deal the rows into ranges of similar size.  Running byte
totals inside each range, added to the exact totals of the ranges before it,
place every row on one line from 0 to the corpus size; equal stretches of
that line are the shards.  A range or a text that overfills a shard is
thereby subdivided.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacupan.llm.text import cut_lineage, filled
from vacupan.session import shuffle_partitions
from vacupan.sources.tables import read_table

# Bytes that a stored record needs besides its text.
RECORD_BYTES = 8
# Sampled keys per range; the sample's size depends on the ranges alone.
SAMPLES_PER_RANGE = 100
# Copies of one text stay in one shard up to this share of a shard's size.
KEPT_TOGETHER = 0.05

_LOW = 1 << 32


def sampled_splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Quantiles of ``key``, weighted by ``size``, as ascending splitters.

    Each row is drawn as often as its share of the sample, fractions being
    settled by its hash, so a rerun draws the same sample.  A splitter moves
    back to the first key of its text unless the text spans several ranges.
    """
    chance = F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    draws = F.floor(F.col("size") * F.lit(ranges * SAMPLES_PER_RANGE / total) + chance)
    sample = rows.select("key", draws.cast("int").alias("draws")).filter("draws > 0")
    quantiles = [i / ranges for i in range(1, ranges)]
    found = (sample.select("key", F.explode(F.sequence(F.lit(1), "draws")))
             .agg(F.percentile_approx("key", quantiles, 100 * ranges)).first()[0])
    found = found or []
    texts = [key >> 32 for key in found]
    return sorted({key if texts.count(text) > 1 else text << 32
                   for key, text in zip(found, texts)})


def range_of(key: Column, splitters: list[int]) -> Column:
    """How many ``splitters`` are at or below ``key``, found in two steps."""
    if not splitters:
        return F.lit(0)
    block = math.isqrt(len(splitters)) + 1
    heads = F.array(*[F.lit(s) for s in splitters[::block]])
    blocks = F.array(*[F.array(*[F.lit(s) for s in splitters[i:i + block]])
                       for i in range(0, len(splitters), block)])
    head = F.size(F.filter(heads, lambda s: s <= key))
    inside = F.size(F.filter(F.get(blocks, head - 1), lambda s: s <= key))
    return F.when(head == 0, 0).otherwise((head - 1) * block + inside)


def size_shards(docs: DataFrame, shards: int, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Deal documents into ``shards`` shards of near equal bytes.

    Returns one row per input row: ``id_col``, ``size`` (UTF-8 bytes of the
    text plus the record overhead), ``text_crc32``, ``shard`` and ``slot``,
    the row's gapless position in its shard.  NULL text counts as empty,
    repeated rows get slots of their own, an empty table gives no rows, and
    other columns are neither read nor returned.
    """
    text = filled(F.col(text_col))
    key = (F.shiftright(F.xxhash64(text), 32) * F.lit(_LOW)
           + F.xxhash64(F.col(id_col)).bitwiseAND(F.lit(_LOW - 1)))
    rows = cut_lineage(docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), key.alias("key")))
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranges = max(4 * shards, shuffle_partitions(docs.sparkSession))
    splitters = sampled_splitters(rows, total, ranges)
    rows = rows.withColumn("range", range_of(F.col("key"), splitters)).withColumn(
        "copies_of", F.shiftright("key", 32))

    # One row per range, so at most as many as there are splitters.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    bases = rows.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    bases = bases.select(
        "range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base_bytes"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base_rows"))

    order = Window.partitionBy("range").orderBy("copies_of", "key", "id", "text_crc32")
    text_rows = Window.partitionBy("range", "copies_of")
    placed = (rows.withColumn("upto", F.sum("size").over(order.rowsBetween(
                  Window.unboundedPreceding, Window.currentRow)))
              .withColumn("nth", F.row_number().over(order))
              .withColumn("text_bytes", F.sum("size").over(text_rows))
              .withColumn("text_upto", F.max("upto").over(text_rows))
              .join(F.broadcast(bases), "range"))
    together = F.col("text_bytes") <= KEPT_TOGETHER * total / shards
    middle = F.col("base_bytes") + F.when(
        together, F.col("text_upto") - F.col("text_bytes") / 2).otherwise(
        F.col("upto") - F.col("size") / 2)
    placed = placed.select(
        "id", "size", "text_crc32",
        F.least(F.lit(shards - 1), F.floor(middle * shards / total)).cast("int").alias("shard"),
        (F.col("base_rows") + F.col("nth") - 1).alias("place"))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first_place"))
    return placed.join(F.broadcast(firsts), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard",
        (F.col("place") - F.col("first_place")).cast("long").alias("slot"))


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards whose byte sizes are near equal."""
    sharded = size_shards(read_table(spark, root, "documents"), 24)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
