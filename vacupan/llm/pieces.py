"""SentencePiece ids of whole texts, and texts from ids.

The models read here merge pairs of pieces (BPE) and never join a word with
what stands before its space.  A text is therefore cut at single spaces, each
part is encoded on its own and the ids are put together; the result equals
that of encoding the whole text.  Giant texts are cut into chunks first,
which are spread over all tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacupan.llm.text import cut_lineage, filled
from vacupan.session import shuffle_partitions
from vacupan.sources.tables import read_table

CHUNK_CHARS = 200_000
MAX_PARTS = 500_000


class Codec:
    """Encodes and decodes with one model; remembers the ids of word parts."""

    loaded: dict[int, Codec] = {}

    def __init__(self, model: bytes) -> None:
        import sentencepiece
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.known: dict[str, bytes] = {}
        ids = range(self.model.get_piece_size())
        self.surface = [bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i)
                        else b"" if self.model.is_control(i)
                        else self.model.id_to_piece(i).replace("▁", " ").encode() for i in ids]

    @classmethod
    def of(cls, model: bytes) -> Codec:
        key = hash(model)
        if key not in cls.loaded:
            cls.loaded[key] = cls(model)
        return cls.loaded[key]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        # Runs of spaces form pieces of their own, so such texts stay whole.
        whole = [not t or t[0] == " " or t[-1] == " " or "  " in t or "▁" in t for t in texts]
        split = [None if w else t.split(" ") for w, t in zip(whole, texts)]
        parts = {part for own in split if own for part in own}
        new = list(parts.difference(self.known))
        if len(self.known) + len(new) > MAX_PARTS:
            self.known, new = {}, list(parts)
        self.known.update(zip(new, [np.array(ids, np.int32).tobytes()
                                    for ids in self.model.encode(new, num_threads=1)]))
        return [np.array(self.model.encode(text), np.int32) if own is None else np.frombuffer(
            b"".join(map(self.known.__getitem__, own)), np.int32) for text, own in zip(texts, split)]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for."""
        data = b"".join(map(self.surface.__getitem__, ids.tolist()))
        return data[data[:1] == b" ":].decode("utf-8", "replace")


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Piece ids of every whole text, and whether they give it back.

    Returns one row per input row: ``id_col``, ``ids``, ``n_pieces`` and
    ``round_trip``, false only where a text holds what the model cannot
    express.  NULL text counts as empty and has no ids; repeated rows are
    encoded each.  Other columns are not returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col(id_col).alias("id"), filled(F.col(text_col)).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.of(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                values = part.column("text").to_pylist()
                ids = codec.encode(values)
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    *[part.column(name) for name in part.schema.names if name != "text"],
                    pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                    pa.array([codec.decode(i) == text for i, text in zip(ids, values)])],
                    [*[name for name in part.schema.names if name != "text"], "ids", "round_trip"])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, row, text in zip(*[batch.column(c).to_pylist() for c in ("id", "row", "text")]):
                start, place = 0, 0
                while start < len(text):
                    # The next cut: a single space between two words.
                    cut = text.find(" ", start + CHUNK_CHARS)
                    while 0 <= cut < len(text) - 1 and " " in (text[cut - 1], text[cut + 1]):
                        cut = text.find(" ", cut + 1)
                    cut = len(text) if cut < 0 or cut == len(text) - 1 else cut
                    yield pa.RecordBatch.from_arrays([
                        pa.array([number], batch.schema.field("id").type), pa.array([row]),
                        pa.array([place]), pa.array([text[start:cut]])], ["id", "row", "place", "text"])
                    start, place = cut + 1, place + 1

    giant = F.length("text") > 2 * CHUNK_CHARS
    done = texts.filter(~giant).mapInArrow(encode, f"id {id_type}, ids array<int>, round_trip boolean")
    cut = texts.filter(giant).withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        chunks, f"id {id_type}, row long, place long, text string")
    cut = cut_lineage(cut).repartition(shuffle_partitions(docs.sparkSession), "row", "place")
    joined = cut.mapInArrow(
        encode, f"id {id_type}, row long, place long, ids array<int>, round_trip boolean").groupBy(
        "row").agg(F.first("id").alias("id"), F.flatten(F.transform(F.array_sort(F.collect_list(
            F.struct("place", "ids"))), lambda part: part["ids"])).alias("ids"),
        F.bool_and("round_trip").alias("round_trip"))
    return done.unionByName(joined.drop("row")).select(
        F.col("id").alias(id_col), "ids", F.size("ids").cast("long").alias("n_pieces"), "round_trip")


def read_model(tokenizer_dir: str | None = None) -> bytes:
    """The piece model in ``tokenizer_dir``, by default in ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_pieces(read_table(spark, root, "documents"), read_model())
