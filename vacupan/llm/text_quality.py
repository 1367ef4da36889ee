"""A quality score per document, learnt from labelled ones.

A text is described by shares of kinds of characters, by how its words and
lines repeat and by its length; an additive model of these features gives the
score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacupan.llm.additive_model import AdditiveModel, fit
from vacupan.llm.text import filled
from vacupan.operators.joins import checked_broadcast
from vacupan.sources.tables import read_table

# Kinds of bytes whose share of a text counts.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n\r", b".,;:",
         b"!?", b"#*$%&|<>", b"()[]{}", b"-_/\\@+=~^", b"'\"`", bytes(range(128, 256))]
_KIND = np.full(256, len(KINDS))
for _number, _bytes in enumerate(KINDS):
    _KIND[list(_bytes)] = _number
OTHERS = ["words", "word_bytes", "distinct_words", "repeated_neighbours", "most_frequent", "distinct_lines",
          "line_words"]
# Labelled documents the model is fitted to, at most.
MAX_LABELLED = 20_000


def text_features(texts: list[bytes]) -> np.ndarray:
    """A row of features per text: shares of ``KINDS``, then ``OTHERS``."""
    found = np.zeros((len(texts), len(KINDS) + len(OTHERS)))
    for row, text in zip(found, texts):
        size = max(len(text), 1)
        kinds = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=len(KINDS) + 1)
        row[:len(KINDS)] = kinds[:len(KINDS)] / size
        words = text.split()
        n = max(len(words), 1)
        codes = dict(zip(words, range(len(words))))
        places = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
        lines = [line for line in text.split(b"\n") if line.strip()]
        row[len(KINDS):] = (
            np.log1p(len(words)), sum(map(len, words)) / n, len(codes) / n,
            np.count_nonzero(places[1:] == places[:-1]) / n, np.bincount(places, minlength=1).max() / n,
            len(set(lines)) / max(len(lines), 1), len(words) / max(len(lines), 1))
    return found


def _with_features(rows: DataFrame) -> DataFrame:
    """``id``, ``label`` and ``features`` of rows that have a ``text`` in bytes."""
    types = {name: rows.schema[name].dataType.simpleString() for name in ("id", "label")}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = text_features(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(
                list(features), pa.list_(pa.float64()))], ["id", "label", "features"])
    return rows.mapInArrow(describe, f"id {types['id']}, label {types['label']}, features array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_labelled: int = MAX_LABELLED) -> AdditiveModel:
    """A model of ``label_col`` (0 or 1) fitted to the texts of labelled documents.

    Uses the ``max_labelled`` labelled documents whose ids have the least
    hashes.  Labels other than 0 and 1, NULL ids and labels without a document
    are left out; of repeated documents one counts.  Without any labelled
    document every score is one half.
    """
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).filter(
        F.col("id").isNotNull() & F.col("label").isin(0, 1)).orderBy(F.xxhash64("id"), "id", "label").limit(max_labelled)
    rows = docs.select(F.col(id_col).alias("id"), filled(F.col(text_col)).cast("binary").alias("text")).join(
        checked_broadcast(chosen, max_labelled), "id")
    # One row per id: at most max_labelled rows of a few numbers each.
    found = _with_features(rows).groupBy("id").agg(F.min(F.struct("features", "label")).alias("row"))
    found = sorted((row["row"]["features"], row["row"]["label"]) for row in found.collect())
    width = len(KINDS) + len(OTHERS)
    return fit(np.array([features for features, _ in found]).reshape(-1, width),
               np.array([label for _, label in found], float))


def score_quality(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score``, from 0 to 1, of every whole text.

    NULL counts as the empty text, which is scored too; repeated rows are
    scored each; an empty table gives no rows; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), filled(F.col(text_col)).cast("binary").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = text_features(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.scores(features))], ["id", "score"])
    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double"
                           ).withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out.

    Documents scored 0.3 and more are predicted to be good.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    return score_quality(docs, fit_quality(docs, labels.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
