"""Centroid clustering of vectors, exact in whole numbers.

Vectors are turned into integers and stored in chunks.  In each chunk, blocks
of neighbouring dimensions are replaced by a dictionary of their distinct
subvectors and a code per vector; nothing is lost by that.  A round computes
the distance from every centroid to each dictionary entry once and sums these
partial distances by code.  Sums for the new centroids are taken the same way,
from the number of times each entry occurs in a cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacupan.llm.text import cut_lineage
from vacupan.sources.tables import read_table

CHUNK_ROWS = 10_000
# Blocks are joined while their entries are at most this share of the vectors.
MOST_DISTINCT = 0.5
# Components below this keep the distance of 1,000 dimensions within 64 bits.
LARGEST = 2 ** 25
# In place of a dimension: the number of vectors, and their summed distance.
COUNT, DISTANCE = -1, -2


@dataclass
class Block:
    """Neighbouring dimensions of a chunk: distinct subvectors and codes."""

    first: int
    entries: np.ndarray
    codes: np.ndarray


def _joined(left: Block, right: Block) -> Block:
    both, codes = np.unique(left.codes.astype(np.int64) * len(right.entries) + right.codes, return_inverse=True)
    at_left, at_right = np.divmod(both, len(right.entries))
    return Block(left.first, np.hstack([left.entries[at_left], right.entries[at_right]]), codes)


def dictionary_blocks(vectors: np.ndarray) -> list[Block]:
    """``vectors`` as blocks, each as wide as its subvectors repeat enough."""
    blocks = []
    for first in range(vectors.shape[1]):
        entries, codes = np.unique(vectors[:, first], return_inverse=True)
        blocks.append(Block(first, entries[:, None], codes))
    joined = True
    while joined:
        joined, wider = False, []
        for block in blocks:
            if wider and wider[-1].entries.shape[1] == block.entries.shape[1]:
                both = _joined(wider[-1], block)
                if len(both.entries) <= MOST_DISTINCT * len(vectors):
                    wider[-1], joined = both, True
                    continue
            wider.append(block)
        blocks = wider
    return blocks


def nearest(blocks: list[Block], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equals, and the squared distance."""
    total = np.zeros((len(blocks[0].codes), len(centroids)), np.int64)
    for block in blocks:
        own = centroids[:, block.first:block.first + block.entries.shape[1]]
        table = np.stack([((block.entries - centroid) ** 2).sum(axis=1) for centroid in own], axis=1)
        total += table[block.codes]
    clusters = total.argmin(axis=1)
    return clusters, total[np.arange(len(total)), clusters]


def _sums(blocks: list[Block], centroids: np.ndarray) -> np.ndarray:
    """Rows (cluster, dimension, total), with ``COUNT`` and ``DISTANCE``."""
    clusters, distances = nearest(blocks, centroids)
    k = len(centroids)
    rows = [(COUNT, np.bincount(clusters, minlength=k))]
    summed = np.zeros(k, np.int64)
    np.add.at(summed, clusters, distances)
    rows.append((DISTANCE, summed))
    for block in blocks:
        times = np.bincount(clusters * len(block.entries) + block.codes, minlength=k * len(block.entries))
        totals = times.reshape(k, -1) @ block.entries
        rows += [(block.first + i, totals[:, i]) for i in range(totals.shape[1])]
    return np.concatenate([np.stack([np.arange(k), np.full(k, dimension), total], axis=1)
                           for dimension, total in rows])


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            part = batch.slice(start, CHUNK_ROWS)
            vectors = part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1)
            if np.abs(vectors).max() >= LARGEST:
                raise ValueError(f"vector components must stay below {LARGEST} after scaling")
            blocks = dictionary_blocks(vectors)
            columns = {
                "ids": part.column("id"),
                "firsts": pa.array([b.first for b in blocks], pa.int32()),
                "sizes": pa.array([len(b.entries) for b in blocks], pa.int32()),
                "entries": pa.array(np.concatenate([b.entries.ravel() for b in blocks]).astype(np.int32)),
                "codes": pa.array(np.concatenate([b.codes for b in blocks]).astype(np.int16))}
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns.values()],
                list(columns))


def _decoded(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.Array, list[Block]]]:
    """Ids and blocks of every stored chunk."""
    for batch in batches:
        for row in range(batch.num_rows):
            ids, *rest = [batch.column(name)[row].values for name in ("ids", "firsts", "sizes", "entries", "codes")]
            firsts, sizes, entries, codes = [values.to_numpy() for values in rest]
            widths = np.diff([*firsts, dimensions])
            entries = np.split(entries.astype(np.int64), np.cumsum(widths * sizes)[:-1])
            yield ids, [Block(int(first), own.reshape(-1, width), own_codes) for first, width, own, own_codes in zip(
                firsts, widths, entries, codes.astype(np.int64).reshape(len(firsts), -1))]


@dataclass
class Clustering:
    """``assigned``: id, ``cluster`` and squared ``distance`` of each vector.
    ``centroids``: ``cluster``, ``centroid`` (whole numbers), ``vectors`` and
    ``inertia``, the summed distance of its vectors.  ``inertia``: that of all."""

    assigned: DataFrame
    centroids: DataFrame
    inertia: int


def cluster_vectors(df: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int,
                    clusters: int, rounds: int, seed: int) -> Clustering:
    """Cluster the vectors of ``df`` in a fixed number of rounds.

    A component x becomes floor(``scale`` * x).  Vectors with another number of
    components, or with a NULL or non-finite one, are left out.  The first
    centroids are the vectors with the least SHA-256 sum of ``seed:id``; the
    order of the vectors decides between repeated ids, and NULL ids come last.
    With fewer vectors than ``clusters`` there are fewer clusters.  Each round
    assigns all vectors to the nearest centroid, the first of equals, and moves
    centroids to the rounded-down mean of their vectors; one without vectors
    stays.  Repeated rows count each; an empty table gives no rows; other
    columns are not read.  Scaled components of 2^25 and more raise an error,
    as distances would no longer be exact.
    """
    spark = df.sparkSession
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = df.filter((F.size(vector) == dimensions) & finite).select(
        F.col(id_col).alias("id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))
    id_type = rows.schema["id"].dataType.simpleString()
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, dimensions)
    if not first:
        return Clustering(
            spark.createDataFrame([], f"{id_col} {id_type}, cluster int, distance long"),
            spark.createDataFrame([], "cluster int, centroid array<long>, vectors long, inertia long"), 0)
    stored = cut_lineage(rows.mapInArrow(
        _encode, f"ids array<{id_type}>, firsts array<int>, sizes array<int>, entries array<int>, "
        "codes array<smallint>"))

    def totals(centroids: np.ndarray) -> dict[tuple[int, int], int]:
        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, blocks in _decoded(batches, dimensions):
                found = _sums(blocks, centroids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[:, i]) for i in range(3)], ["cluster", "dimension", "total"])
        # At most clusters * (dimensions + 2) rows reach the driver.
        return {(row[0], row[1]): int(row[2]) for row in stored.mapInArrow(
            sums, "cluster long, dimension long, total long").groupBy("cluster", "dimension").agg(
            F.sum(F.col("total").cast("decimal(38,0)"))).collect()}

    for _ in range(rounds):
        found = totals(centroids)
        for cluster in range(len(centroids)):
            if count := found[cluster, COUNT]:
                centroids[cluster] = [found[cluster, d] // count for d in range(dimensions)]
    found = totals(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, blocks in _decoded(batches, dimensions):
            cluster, distance = nearest(blocks, centroids)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])
    return Clustering(
        stored.mapInArrow(assign, f"id {id_type}, cluster int, distance long").withColumnRenamed("id", id_col),
        spark.createDataFrame([(i, centroid.tolist(), found[i, COUNT], found[i, DISTANCE])
                               for i, centroid in enumerate(centroids)],
                              "cluster int, centroid array<long>, vectors long, inertia long"),
        sum(found[i, DISTANCE] for i in range(len(centroids))))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding, with the spread of its cluster and of all."""
    found = cluster_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding",
                            dimensions=64, scale=1024, clusters=8, rounds=10, seed=3)
    centroids = found.centroids.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.lit(found.inertia).cast("long").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return found.assigned.join(F.broadcast(centroids), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
