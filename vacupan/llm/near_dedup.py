"""Near duplicates: texts whose sets of word shingles overlap by 80 % or more.

Equal sets are reduced to one representative first.  Two sets that overlap
enough share a shingle among the first fifth of either, in any common order;
shingles known to be frequent come last in ours, so that widespread passages
seldom bring texts together.  Texts that share such a shingle are partitioned
into groups around the text that shares the most.  For each group the union
of its shingles is stored; a text is compared with the members of a group
only if the union holds enough of the text's shingles.  Before any sets are
sent, short bitmaps rule out texts that merely share a passage.  The links
found are exact, and connected texts form a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from vacupan.llm.shingles import shingle_sets
from vacupan.llm.text import cut_lineage, filled
from vacupan.operators.joins import checked_broadcast
from vacupan.sources.tables import read_table

SIMILAR_PERCENT = 80
# One text in this many is read to learn which shingles are frequent.  That
# only shapes the order: any order finds the same links.
ORDER_SAMPLE = 16
FREQUENT_MAX = 1_000_000
# Shingles in a block of texts.  Larger groups are cut into blocks, and a task
# compares two of them.
BLOCK_SHINGLES = 8_000_000


def _needed(size: np.ndarray | int) -> np.ndarray | int:
    return (size * SIMILAR_PERCENT + 99) // 100


def frequent_shingles(texts: DataFrame) -> np.ndarray:
    """Shingles that several texts of the sample have, sorted; at most
    ``FREQUENT_MAX``, the most frequent first."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shingle_sets(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_pydict({"shingle": np.concatenate(found).view(np.int64)})

    sample = texts.filter(F.pmod(F.xxhash64("id"), F.lit(ORDER_SAMPLE)) == 0).select("text")
    counts = sample.mapInArrow(sets, "shingle long").groupBy("shingle").count().filter("count > 1")
    top = counts.orderBy(F.desc("count"), "shingle").limit(FREQUENT_MAX).select("shingle")
    return np.sort(top.toArrow()["shingle"].to_numpy().astype(np.int64).view(np.uint64))


def profiles(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``id``, ``size``, ``sign`` (hash of the set), ``prefix`` and ``bits``.

    ``bits`` has a bit for each residue of the shingles, set if an odd number
    of them has it.  Two texts' bits differ in at most as many places as
    their sets do.
    """
    last = texts.sparkSession.sparkContext.broadcast(frequent)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sizes, signs, prefixes, bits = [], [], [], []
                for found in shingle_sets(part.column("text").to_pylist()):
                    at = np.minimum(np.searchsorted(last.value, found), max(len(last.value) - 1, 0))
                    late = last.value[at] == found if len(last.value) else np.zeros(len(found), bool)
                    count = len(found) - _needed(len(found)) + 1 if len(found) else 0
                    prefixes.append(np.concatenate([found[~late], found[late]])[:count])
                    sizes.append(len(found))
                    width = max(64, 1 << len(found).bit_length())
                    places = (found & np.uint64(width - 1)).astype(np.int64)
                    bits.append(np.packbits(np.bincount(places, minlength=width) & 1).tobytes())
                    mixed = (found ^ (found >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
                    signs.append(found.sum().tobytes() + mixed.sum().tobytes())
                ends = np.cumsum([0, *map(len, prefixes)])
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array(sizes, pa.int64()), pa.array(signs, pa.binary()),
                    pa.LargeListArray.from_arrays(ends, np.concatenate(prefixes).view(np.int64)).cast(
                        pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                    ["id", "size", "sign", "prefix", "bits"])

    return texts.mapInArrow(
        profile, "id long, size long, sign binary, prefix array<long>, bits binary")


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (a, b).

    Every node points to the smallest label among its neighbours, then to
    that label's own label, until nothing changes.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).filter("a <> b").distinct()
    both = cut_lineage(both)
    labels = cut_lineage(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")))
    while True:
        near = both.join(labels.select(F.col("a").alias("b"), "label"), "b")
        nearest = near.groupBy("a").agg(F.min("label").alias("near"))
        moved = labels.join(nearest, "a").select(
            "a", F.col("label").alias("old"), F.least("label", "near").alias("to"))
        jump = labels.select(F.col("a").alias("to"), F.col("label").alias("further"))
        moved = cut_lineage(moved.join(jump, "to", "left").select(
            "a", "old", F.least("to", "further").alias("label")))
        if moved.filter("old <> label").isEmpty():
            return moved.select(F.col("a").alias("id"), "label")
        labels = moved.drop("old")


def _overlaps(query: np.ndarray, shingles: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Shingles that ``query`` shares with each text; ``shingles`` is sorted."""
    first = np.searchsorted(shingles, query)
    count = np.searchsorted(shingles, query, "right") - first
    places = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    return np.bincount(owner[places], minlength=texts)


def _folded(bits: np.ndarray, width: int) -> np.ndarray:
    """Bitmaps (one to a row) for ``width`` residues, in words of 64."""
    while bits.shape[1] > width:
        half = bits.shape[1] // 2
        bits = bits[:, :half] ^ bits[:, half:]
    return np.packbits(bits, axis=1).view(np.uint64)


def may_link(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows that ask and whose bitmaps allow a link with a member, and the
    members that they may link with."""
    rows = rows.reset_index(drop=True)
    ids, sizes = rows["id"].to_numpy(), rows["size"].to_numpy()
    member, asks = rows["member"].to_numpy(bool), rows["asks"].to_numpy(bool)
    width = rows["bits"].map(len).to_numpy() * 8
    bits = {w: np.unpackbits(np.frombuffer(b"".join(rows["bits"][width == w]), np.uint8)).reshape(-1, w)
            for w in np.unique(width)}
    found = np.zeros(len(rows), bool)
    for w, asking in bits.items():
        # Sets of similar size have bitmaps of the same or the next length.
        for other in (w // 2, w, w * 2):
            if other not in bits:
                continue
            there = np.flatnonzero((width == other) & member)
            known = _folded(bits[other][member[width == other]], min(w, other))
            queries = _folded(asking[asks[width == w]], min(w, other))
            for at, query in zip(np.flatnonzero((width == w) & asks), queries):
                apart = np.bitwise_count(known ^ query).sum(axis=1)
                near = (apart * (100 + SIMILAR_PERCENT)
                        <= (sizes[there] + sizes[at]) * (100 - SIMILAR_PERCENT)) & (ids[there] != ids[at])
                found[there[near]] = True
                found[at] |= near.any()
    return rows.loc[found, ["id", "group", "block", "against", "leads", "member", "asks"]]


def open_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Links (a, b) from the rows that ask to the members among ``rows``.

    Members that are linked with the first one are connected already, so
    one link to any of them is enough for each other text.
    """
    rows = rows.sort_values(["member", "leads", "id"], ascending=[False, False, True])
    ids, asks = rows["id"].to_numpy(), rows["asks"].to_numpy(bool)
    sets = [np.frombuffer(data, np.uint64) for data in rows["shingles"]]
    members = int(rows["member"].sum())
    sizes = np.array([len(s) for s in sets])
    shingles = np.concatenate(sets[:members]) if members else np.empty(0, np.uint64)
    order = np.argsort(shingles, kind="stable")
    owner, shingles = np.repeat(np.arange(members), sizes[:members])[order], shingles[order]
    union = np.unique(shingles)
    core = np.zeros(members, bool)
    links = []
    for at, query in enumerate(sets):
        if at and not asks[at] or at < members and core[at]:
            continue
        known = union[np.minimum(np.searchsorted(union, query), len(union) - 1)] == query
        if known.sum() < _needed(len(query)):
            continue
        shared = _overlaps(query, shingles, owner, members)
        near = shared * 100 >= SIMILAR_PERCENT * (sizes[:members] + len(query) - shared)
        if at == 0:
            core = near.copy()
            links += [(ids[0], other) for other in ids[:members][near]]
        else:
            through = np.flatnonzero(near & core)[:1]
            links += [(ids[at], ids[to]) for to in (*through, *np.flatnonzero(near & ~core))]
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Component of near duplicates of each row.

    Two texts link if they share at least 80 % of the distinct five-word
    shingles that either has, A-Z counted as a-z.  Returns one row per input
    row: ``id_col`` (an integer), ``n_shingles`` and ``component_id``, the
    smallest id reachable by links.  A text without words, or NULL, links
    with nothing.  Other columns are neither read nor returned.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), filled(F.col(text_col)).alias("text"))
    rows = cut_lineage(profiles(texts, frequent_shingles(texts)))
    sets = rows.filter("size > 0").groupBy("sign", "size").agg(F.min("id").alias("set_id"))
    sets = cut_lineage(sets)
    one = rows.join(sets.select(F.col("set_id").alias("id"), F.col("sign").alias("of")), "id").filter(
        F.col("of") == F.col("sign")).dropDuplicates(["id"])

    # Texts by shared shingle; the leader is the text that shares the most.
    uses = one.select("id", "size", F.size("prefix").alias("length"), F.explode("prefix").alias("shingle"))
    uses = uses.withColumn("users", F.count("*").over(Window.partitionBy("shingle"))).filter("users > 1")
    uses = cut_lineage(uses.drop("users"))
    ranks = uses.groupBy("id").agg(F.struct((-F.count("*") / F.first("length")).alias("alone"),
                                            F.col("id").alias("leader")).alias("rank"))
    ranked = uses.join(ranks, "id")
    leaders = ranked.groupBy("shingle").agg(F.min("rank").alias("best"))
    groups = cut_lineage(uses.join(leaders, "shingle").groupBy("id").agg(
        F.min("best")["leader"].alias("group"), F.first("size").alias("size")))
    spans = groups.groupBy("group").agg(
        F.min("size").alias("least"), F.max("size").alias("most"))
    there = uses.join(groups.select("id", "group"), "id").select("shingle", "group").distinct()
    visits = uses.join(there, "shingle").select("id", "size", "group").distinct()
    visits = visits.join(spans, "group").filter(
        (F.col("size") * 100 >= F.col("least") * SIMILAR_PERCENT)
        & (F.col("most") * 100 >= F.col("size") * SIMILAR_PERCENT))
    visits = cut_lineage(visits.join(groups.select("id", F.col("group").alias("own")), "id").select(
        "id", "size", "group", (F.col("own") == F.col("group")).alias("inside"),
        (F.col("id") == F.col("group")).alias("leads")))
    # Groups of one text that nothing else visits need no look.
    inner, total = F.sum(F.when(F.col("inside"), F.col("size")).otherwise(0)), F.sum("size")
    blocks = visits.groupBy("group").agg(
        F.ceil(inner / BLOCK_SHINGLES).cast("int").alias("inner"),
        F.when(total <= BLOCK_SHINGLES, 0).otherwise(
            F.ceil((total - inner) / BLOCK_SHINGLES)).cast("int").alias("outer"),
        F.count("*").alias("texts")).filter("texts > 1")
    # Each text is in one block: members in the first ones, others in those that
    # follow, or with the members if all fit.  Each block of members meets itself
    # and every later block; in a pair the texts of the later block ask.
    spread = F.xxhash64("id")
    visits = visits.join(blocks, "group").withColumn("home", F.when(
        F.col("inside"), F.pmod(spread, F.col("inner"))).when(F.col("outer") == 0, 0).otherwise(
        F.col("inner") + F.pmod(spread, F.greatest("outer", F.lit(1)))).cast("int"))
    last = F.col("inner") + F.when(F.col("inside"), F.col("outer")).otherwise(0) - 1
    visits = visits.withColumn("other", F.explode(F.sequence(F.lit(0), last))).select(
        "id", "group", "leads", F.least("home", "other").alias("block"),
        F.greatest("home", "other").alias("against"),
        (F.col("inside") & (F.col("home") <= F.col("other"))).alias("member"),
        (F.col("other") <= F.col("home")).alias("asks"))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(
                    [s.tobytes() for s in shingle_sets(part.column("text").to_pylist())],
                    pa.binary())], ["id", "shingles"])

    visits = cut_lineage(visits.join(one.select("id", "size", "bits"), "id").groupBy(
        "group", "block", "against").applyInPandas(
        may_link, "id long, group long, block int, against int, leads boolean, member boolean, asks boolean"))
    wanted = checked_broadcast(visits.select("id").distinct())
    opened = texts.join(wanted, "id", "left_semi").mapInArrow(sets_of, "id long, shingles binary")
    links = visits.join(opened, "id").groupBy(
        "group", "block", "against").applyInPandas(open_group, "a long, b long")
    found = components(links)
    named = sets.join(found.withColumnRenamed("id", "set_id"), "set_id", "left").select(
        F.col("sign").alias("of"), F.coalesce("label", "set_id").alias("component"))
    return rows.join(named, F.col("sign") == F.col("of"), "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its component of near duplicates."""
    return near_duplicates(read_table(spark, root, "documents"))
