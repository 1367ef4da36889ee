"""Token files: flat unsigned integers and 64-bit document offsets.

Documents are dealt by ranges of their id and sorted, so that each task
writes one contiguous stretch of the corpus as three little-endian files:
``.ids`` (token ids, 16 bits wide if the vocabulary allows, else 32),
``.offsets`` (where each document starts in it, and the end) and ``.docs``
(document ids).  A running sum over the tasks' totals, one row per task,
gives the position of each stretch in the whole corpus.  Readers map the
files into memory and copy only the documents that they look at.

Each attempt of a task writes files with names of its own and reports them
when it is complete; files of failed attempts are never referred to.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vacupan.llm.text import cut_lineage, filled
from vacupan.llm.tokenizer import SPACE_RUN, Pieces, load_tokenizer
from vacupan.session import scratch_path, shuffle_partitions
from vacupan.sources.tables import read_table

_pieces: dict[int, tuple[Pieces, Pieces]] = {}


def _as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_texts(texts: list[str], definition: str) -> list[bytes]:
    """Token ids of each text as 32-bit little-endian integers."""
    key = hash(definition)
    tokenizer = load_tokenizer(definition)
    if key not in _pieces:
        _pieces[key] = (Pieces(tokenizer, "", _as_bytes), Pieces(tokenizer, " ", _as_bytes))
    first, later = _pieces[key]
    split = [None if SPACE_RUN.search(text) else text.split(" ") for text in texts]
    heads = first.learn(parts[0] for parts in split if parts)
    tails = later.learn(piece for parts in split if parts for piece in parts[1:])
    return [heads[parts[0]] + b"".join(map(tails.__getitem__, parts[1:])) if parts
            else _as_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
            for text, parts in zip(texts, split)]


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def _read(uri: str, kind: str) -> np.ndarray:
    """The numbers in a file, mapped into memory where the store allows it."""
    store, path = _open(uri)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r") if os.path.getsize(path) else np.empty(0, kind)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, append ``end_id`` and write files to ``folder``.

    Returns one row per group of files, in document order: ``part``,
    ``files`` (path without suffix), ``kind`` (number format), ``documents``,
    ``tokens`` and ``start``, the tokens of all parts before it.  Ids must be
    integers.  NULL text counts as empty, repeated ids stay side by side, and
    an empty table writes nothing.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer_json)
    size = load_tokenizer(tokenizer_json).get_vocab_size(with_added_tokens=True)
    kind = "<u2" if max(size, end_id + 1) <= 1 << 16 else "<u4"
    end = _as_bytes([end_id])
    rows = docs.select(F.col(id_col).cast("long").alias("id"), filled(F.col(text_col)).alias("text"))
    rows = rows.repartitionByRange(shuffle_partitions(spark), "id").sortWithinPartitions("id", "text")
    rows = rows.withColumn("part", F.spark_partition_id())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = _open(folder)
        store.create_dir(place, recursive=True)
        name, ids, offsets, part = uuid.uuid4().hex, [], [0], None
        with store.open_output_stream(f"{place}/{name}.ids") as out:
            for batch in batches:
                for start in range(0, batch.num_rows, 500):
                    rows = batch.slice(start, 500)
                    part = rows.column("part")[0].as_py()
                    ids.append(rows.column("id").to_numpy(zero_copy_only=False))
                    for encoded in encode_texts(rows.column("text").to_pylist(), definition.value):
                        tokens = np.frombuffer(encoded + end, "<u4")
                        out.write(tokens.astype(kind).tobytes())
                        offsets.append(offsets[-1] + len(tokens))
        if part is None:
            store.delete_file(f"{place}/{name}.ids")
            return
        for suffix, numbers in (("offsets", np.array(offsets, "<i8")),
                                ("docs", np.concatenate(ids).astype("<i8"))):
            with store.open_output_stream(f"{place}/{name}.{suffix}") as out:
                out.write(numbers.tobytes())
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "files": [f"{folder}/{name}"], "kind": [kind],
            "documents": [len(offsets) - 1], "tokens": [offsets[-1]]})

    written = cut_lineage(rows.mapInArrow(
        write, "part int, files string, kind string, documents long, tokens long"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of the files that :func:`write_token_files` returned.

    Returns ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the checksum of its ids as 32-bit
    little-endian integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids = _read(f"{row['files']}.ids", row["kind"])
            offsets = _read(f"{row['files']}.offsets", "<i8")
            docs = _read(f"{row['files']}.docs", "<i8")
            for at in range(0, len(docs), 10_000):
                ends = offsets[at:at + 10_001]
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": np.array(docs[at:at + 10_000]), "start": ends[:-1] + row["start"],
                    "n_tokens": np.diff(ends), "ids_crc32": pa.array(sums, pa.int64())})

    # One group of files to a task.
    parts = files.repartition(shuffle_partitions(files.sparkSession), "part")
    return parts.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, root: str,
                         tokenizer_dir: str | None = None) -> DataFrame:
    """All documents written to token files and read back from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    files = write_token_files(read_table(spark, root, "documents"),
                              scratch_path(spark, "tokens"), definition, end_id=0)
    return read_token_files(files)
