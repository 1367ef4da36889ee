"""Exact token counts for the prefixes of a text.

The tokenizer splits at white space, so the count for a prefix is the count
for the prefix one piece shorter plus the tokens of the last piece.  This
recurrence fills a table of prefix lengths and counts in one pass.  How many
tokens a text has and whether it fits a budget are then read from the table.
So is the piece in which a text must be cut; only that piece is looked at
character by character.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vacupan.llm.text import filled
from vacupan.llm.tokenizer import Pieces, load_tokenizer
from vacupan.sources.tables import read_table

_pieces: dict[int, Pieces] = {}


def prefix_table(text: str, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Lengths (characters) and token counts of the prefixes of ``text``.

    Prefixes end before a space or with the text; the first is empty.
    """
    parts = text.split(" ")
    known = pieces.learn(parts)
    lengths = np.zeros(len(parts) + 1, np.int64)
    counts = np.zeros(len(parts) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1, out=lengths[1:])
    lengths[1:] -= 1
    np.cumsum(np.fromiter(map(known.__getitem__, parts), np.int64, len(parts)), out=counts[1:])
    return lengths, counts


def fitting_prefix(text: str, lengths: np.ndarray, counts: np.ndarray, limit: int,
                   tokenizer, longest: int) -> int:
    """Characters in the longest prefix of ``text`` with at most ``limit`` tokens.

    A character more can lower a prefix's count, when it completes a token.
    The search therefore goes on until no prefix has fitted for the length of
    the ``longest`` token.
    """
    last = int(np.searchsorted(counts, limit, "right")) - 1
    if last == len(counts) - 1:
        return len(text)
    start = int(lengths[last]) + (last > 0)
    piece, room = text[start:lengths[last + 1]], limit - int(counts[last])

    def fits(end: int) -> bool:
        return len(tokenizer.encode(piece[:end], add_special_tokens=False).ids) <= room

    # Where the first token too many begins.
    guess = tokenizer.encode(piece, add_special_tokens=False).offsets[room][0]
    best, end = None, guess
    while end <= len(piece) and end - (guess if best is None else best) <= longest:
        if fits(end):
            best = end
        end += 1
    if best is None:
        best = next(end for end in range(guess - 1, -1, -1) if fits(end))
    return start + best


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count and token budget of every whole text.

    ``tokenizer_json`` is the definition of a tokenizer that discards white
    space.  Returns ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens``,
    ``over_limit`` (more than ``limit`` tokens) and ``fitting_chars``, the
    length of the longest prefix within the limit.  NULL text counts
    as empty; repeated rows are reported each; other columns are not read.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = docs.select(docs[id_col].alias("id"), filled(docs[text_col]).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition.value)
        if key not in _pieces:
            _pieces[key] = Pieces(load_tokenizer(definition.value), "", len)
        pieces = _pieces[key]
        longest = max(map(len, pieces.tokenizer.get_vocab()))
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = part.column("text").to_pylist()
                pieces.learn(piece for text in texts for piece in text.split(" "))
                totals, fitting = [], []
                for text in texts:
                    lengths, counts = prefix_table(text, pieces)
                    totals.append(int(counts[-1]))
                    fitting.append(fitting_prefix(
                        text, lengths, counts, limit, pieces.tokenizer, longest))
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array(totals, pa.int64()), pa.array([n > limit for n in totals]),
                    pa.array(fitting, pa.int64())],
                    ["id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"])

    return rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long, "
                           "over_limit boolean, fitting_chars long").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, root: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and which exceed a context of 2048."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    return count_tokens(read_table(spark, root, "documents"), definition, limit=2048)
