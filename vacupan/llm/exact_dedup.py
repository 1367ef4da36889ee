"""Exact duplicates, found by exchanging compressed fingerprints.

Each partition sorts the short fingerprints of its texts, codes the gaps
between them by Golomb's method and sends each owner the part in its range.
An owner answers every sender with a bitmap of the fingerprints that other
senders have too.  Only texts marked there, or repeated inside one
partition, are shuffled and compared byte by byte; all others are unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacupan.llm.text import cut_lineage, filled
from vacupan.operators.joins import checked_broadcast
from vacupan.session import shuffle_partitions
from vacupan.sources.tables import read_table

FINGERPRINT_BITS = 48


def golomb_encode(gaps: np.ndarray, bits: int) -> bytes:
    """Gaps coded with divisor ``2 ** bits``: unary quotients, then remainders."""
    stops = np.cumsum((gaps >> bits) + 1)
    unary = np.zeros(int(stops[-1]) if len(stops) else 0, np.uint8)
    unary[stops - 1] = 1
    rest = (gaps[:, None] >> np.arange(bits)) & 1
    return (np.int64(len(unary)).tobytes() + np.packbits(unary).tobytes()
            + np.packbits(rest.astype(np.uint8)).tobytes())


def golomb_decode(data: bytes, count: int, bits: int) -> np.ndarray:
    """The ``count`` gaps that :func:`golomb_encode` coded."""
    length = int(np.frombuffer(data, np.int64, 1)[0])
    packed = np.frombuffer(data, np.uint8, offset=8)
    unary = (length + 7) // 8
    stops = np.flatnonzero(np.unpackbits(packed[:unary], count=length))
    rest = np.unpackbits(packed[unary:], count=count * bits).reshape(count, bits).astype(np.int64)
    return (np.diff(stops, prepend=-1) - 1 << bits) + (rest << np.arange(bits)).sum(axis=1)


def _owners(prints: np.ndarray, owners: int) -> np.ndarray:
    return (prints >> 16) * owners >> FINGERPRINT_BITS - 16


def suspects(prints: DataFrame, owners: int) -> DataFrame:
    """Distinct ``print`` values that occur more than once in ``prints``.

    ``prints`` (sender, print) holds each sender in one partition.
    """
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for sender, rows in batch.groupby("sender")["print"]:
                found.setdefault(sender, []).append(rows.to_numpy())
        for sender, parts in found.items():
            own = np.unique(np.concatenate(parts))
            owner = _owners(own, owners)
            for to in np.unique(owner):
                part = own[owner == to]
                gaps = np.diff(part, prepend=part[0])
                bits = max(0, int(gaps.mean()).bit_length() - 1)
                yield pd.DataFrame({"owner": [to], "sender": [sender], "first": [part[0]],
                                    "count": [len(part)], "bits": [bits],
                                    "data": [golomb_encode(gaps, bits)]})

    def answer(letters: pd.DataFrame) -> pd.DataFrame:
        parts = [first + np.cumsum(golomb_decode(data, count, bits)) for first, data, count, bits
                 in zip(letters["first"], letters["data"], letters["count"], letters["bits"])]
        values, seen = np.unique(np.concatenate(parts), return_counts=True)
        shared = values[seen > 1]
        return pd.DataFrame({"owner": letters["owner"], "sender": letters["sender"], "bitmap": [
            np.packbits(np.isin(part, shared)).tobytes() for part in parts]})

    def mark(own: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        values, seen = np.unique(own["print"].to_numpy(), return_counts=True)
        owner, marked = _owners(values, owners), seen > 1
        for to, bitmap in zip(answers["owner"], answers["bitmap"]):
            there = np.flatnonzero(owner == to)
            marked[there] |= np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(there)) > 0
        return pd.DataFrame({"print": values[marked]})

    letters = prints.mapInPandas(
        send, "owner long, sender int, first long, count long, bits int, data binary")
    answers = letters.groupBy("owner").applyInPandas(answer, "owner long, sender int, bitmap binary")
    marked = prints.groupBy("sender").cogroup(answers.groupBy("sender")).applyInPandas(
        mark, "print long")
    return marked.distinct()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of equal texts that each row belongs to.

    Returns one row per input row: ``id_col``, ``keep_id`` (the largest id
    among equal texts), ``group_size``, ``kept`` (true for one row of each
    group, also if a row is repeated) and ``text_sha256``.  NULL text counts
    as empty.  Other columns are neither read nor returned.
    """
    def keyed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("sha", F.unhex(F.sha2("text", 256))).withColumn(
            "print", F.shiftrightunsigned(F.xxhash64("sha"), 64 - FINGERPRINT_BITS))

    texts = docs.select(F.col(id_col).alias("id"), filled(F.col(text_col)).alias("text"))
    rows = cut_lineage(keyed(texts).select(
        "id", "sha", "print", F.spark_partition_id().alias("sender"),
        F.monotonically_increasing_id().alias("row")))
    marked = cut_lineage(suspects(rows.select("sender", "print"),
                                  shuffle_partitions(docs.sparkSession)))
    # Byte by byte: each different text is a group of its own here.
    compared = keyed(texts).join(checked_broadcast(marked), "print", "left_semi").groupBy(
        "sha", "text").agg(F.count("*").alias("copies"))
    equal = compared.groupBy("sha").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("texts")).filter("copies > 1")
    equal = equal.select("sha", F.when(F.col("texts") == 1, F.col("copies")).otherwise(
        F.raise_error(F.lit("different texts have the same SHA-256"))).alias("group_size"))
    groups = rows.join(checked_broadcast(cut_lineage(equal)), "sha").groupBy("sha").agg(
        F.max(F.struct("id", "row")).alias("last"), F.first("group_size").alias("group_size"))
    found = rows.join(checked_broadcast(cut_lineage(groups)), "sha", "left")
    return found.select(
        F.col("id").alias(id_col), F.coalesce("last.id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("last.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of equal texts and the one that stays."""
    return exact_duplicates(read_table(spark, root, "documents"))
