"""The quality model on labels it has not seen, and on odd rows."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import functions as F

from vacupan.llm.additive_model import fit
from vacupan.llm.text_quality import document_scores, fit_quality, score_quality, text_features


def test_held_out_labels_are_predicted(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = document_scores(spark, root).collect()
    assert len(rows) == spark.read.parquet(f"{root}/documents.parquet").count()
    right = {0: [], 1: []}
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        if row.held_out and labels.get(row.doc_id) is not None:
            right[labels[row.doc_id]].append(row.predicted == labels[row.doc_id])
    assert np.mean(right[0]) > 0.95 and np.mean(right[1]) > 0.99


def test_features_are_shares():
    one, empty = text_features([b"AB cd 12 cd cd.\nx | y\nx | y", b""])
    assert np.isclose(one[0], 2 / 27) and np.isclose(one[2], 2 / 27)
    assert np.isclose(one[7], 2 / 27)
    assert np.isclose(one[-5], 7 / 11) and np.isclose(one[-2], 2 / 3)
    assert not empty[:-7].any() and np.isfinite(empty).all()


def test_pairs_learn_what_single_features_cannot():
    rng = np.random.default_rng(2)
    features = rng.random((4000, 4))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.5)).astype(float)
    model = fit(features[:3000], labels[:3000])
    assert np.mean((model.scores(features[3000:]) > 0.5) == labels[3000:]) > 0.95


def test_odd_rows(spark):
    rows = [(1, "good words here", 0), (1, "good words here", 0), (2, None, 0), (3, "", 0), (None, "# # #", 0),
            (4, "word " * 200_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int").withColumn("features", F.lit("clash"))
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, None), (3, 7), (None, 1), (4, 0), (99, 1)],
                                   "doc_id long, quality int")
    model = fit_quality(docs, labels)
    got = score_quality(docs, model).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in rows)
    assert all(0 <= r.score <= 1 for r in got)
    assert {round(r.score, 6) for r in score_quality(docs, fit_quality(docs, labels.limit(0))).collect()} == {0.5}
    assert score_quality(docs.limit(0), model).count() == 0
