"""Clusters of small vectors against the rounds written out in plain Python."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from vacupan.llm.clustering import cluster_vectors, dictionary_blocks, embedding_clusters


def _distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def _clustered(rows, dimensions, scale, clusters, rounds, seed):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v is not None and len(v) == dimensions
            and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:clusters]]

    def assign():
        return [min(range(len(centroids)), key=lambda c: (_distance(v, centroids[c]), c)) for _, v in kept]
    for _ in range(rounds):
        of = assign()
        for c in range(len(centroids)):
            if own := [v for (_, v), cluster in zip(kept, of) if cluster == c]:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((i, c, _distance(v, centroids[c])) for (i, v), c in zip(kept, assign())), centroids


def _rows():
    rng = random.Random(3)
    centres = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [float(np.float32(x + rng.choice([0, 0.01, -0.3]))) for x in rng.choice(centres)])
            for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(1000, 1100)] + rows[:7]
    return rows + [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [1.0] * 5 + [None]),
                   (2004, [float("nan")] * 6), (2005, [float("-inf")] + [0.0] * 5), (7, [0.5] * 6)]


@pytest.mark.parametrize("clusters,rounds", [(4, 5), (1, 1), (500, 2)])
def test_rounds_are_exact(spark, clusters, rounds):
    rows = _rows()
    df = spark.createDataFrame([(i, v, "x", 0) for i, v in rows],
                               "key long, vector array<float>, id string, cluster int").repartition(3)
    found = cluster_vectors(df, "key", "vector", 6, 1024, clusters, rounds, seed=3)
    want, centroids = _clustered(rows, 6, 1024, clusters, rounds, 3)
    assert sorted(map(tuple, found.assigned.collect())) == want
    for row in found.centroids.collect():
        own = [distance for _, cluster, distance in want if cluster == row.cluster]
        assert (row.centroid, row.vectors, row.inertia) == (centroids[row.cluster], len(own), sum(own))


def test_blocks_keep_every_component():
    rng = np.random.default_rng(1)
    vectors = np.hstack([rng.integers(0, 3, (200, 3)), rng.integers(-900, 900, (200, 4))])
    blocks = dictionary_blocks(vectors)
    assert np.array_equal(np.hstack([b.entries[b.codes] for b in blocks]), vectors)
    assert len(blocks) < vectors.shape[1]


def test_no_vectors_and_too_large_ones(spark):
    empty = spark.createDataFrame([], "k string, v array<double>")
    found = cluster_vectors(empty, "k", "v", 2, 1024, 8, 10, seed=3)
    assert found.assigned.columns == ["k", "cluster", "distance"]
    assert found.assigned.count() == found.centroids.count() == 0
    large = spark.createDataFrame([("a", [1e30, 0.0])], "k string, v array<double>")
    with pytest.raises(Exception, match="must stay below"):
        cluster_vectors(large, "k", "v", 2, 1024, 8, 10, seed=3)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clusters_of_the_embeddings(spark, data_dir, folder):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_dir}/{folder}/embeddings.parquet").collect()]
    want, centroids = _clustered(rows, 64, 1024, 8, 10, 3)
    got = embedding_clusters(spark, f"{data_dir}/{folder}").collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == want
    for row in got:
        assert row.inertia == sum(distance for _, _, distance in want)
        assert row.cluster_inertia == sum(distance for _, cluster, distance in want if cluster == row.cluster)
        assert row.centroid_sha256 == hashlib.sha256(
            ",".join(map(str, centroids[row.cluster])).encode()).hexdigest()
