"""Text scores from a probabilistic suffix tree learned from the corpus.

The tree predicts a text byte by byte (words in lower case, one space
after each, then an end mark).  Every context of up to six bytes is
counted over all training texts.  A context is retained if its next-byte
distribution diverges from that of the context one byte shorter by more than
its extra parameters cost; each distribution is smoothed by the shorter one.
Scoring uses the longest retained context before each byte.

A context must make up a fixed share of all bytes, so there are at most
``DEPTH / MIN_SHARE`` of them however large the corpus is, and the tree can
be sent to every task.  What the corpus tells beyond that lies in the counts of
all its words: a word's probability is the mean of what the tree gives it
and of its share of the training tokens.  Common words' counts are sent to
every task, and all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacupan.llm.shingles import word_hashes
from vacupan.llm.text import BLANKS, cut_lineage, filled
from vacupan.sources.tables import read_table

DEPTH = 6
MIN_SHARE = 1e-5
END = ord("\n")
# Most frequent words whose counts every task gets; others are joined.
COMMON_WORDS = 1_000_000
# Texts handled at once: few enough for their arrays to stay in the cache.
SLICE = 125
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BLANK = np.isin(np.arange(256), list(BLANKS.encode()))
_GRAMS, _WORDS = 0, 1


def symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as bytes to predict, each followed by ``DEPTH`` end marks.

    Also returns where each text begins; its first end mark belongs to it
    and the others keep contexts from reaching into the next text.
    """
    parts = [text.encode("utf-8", "replace") + b" " for text in texts]
    data = np.frombuffer(b"\n" * DEPTH + (b"\n" * DEPTH).join([*parts, b""]), np.uint8)
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    inside = np.ones(len(data), bool)
    inside[:DEPTH] = False
    stops = DEPTH + np.cumsum([len(p) + DEPTH for p in parts], dtype=np.int64) - DEPTH
    inside[(stops[:, None] + np.arange(DEPTH)).ravel()] = False
    body = _LOWER[data[inside]]
    blank = _BLANK[body]
    # Of the blanks that follow a word, the first stays.
    keep = ~blank
    keep[1:] |= ~blank[:-1] & (owner[1:] == owner[:-1])
    body, owner = np.where(blank, ord(" "), body)[keep], owner[keep]
    lengths = np.bincount(owner, minlength=len(parts)) + DEPTH
    starts = DEPTH + np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    out = np.full(DEPTH + int(lengths.sum()), END, np.uint8)
    out[np.arange(len(body)) + DEPTH * (owner + 1)] = body
    return out, starts


def _places(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places of the bytes to predict: all of a text and its first end mark."""
    wanted = np.ones(len(data), bool)
    wanted[:DEPTH] = False
    ends = np.append(starts[1:], len(data)) - DEPTH
    wanted[(ends[:, None] + np.arange(1, DEPTH)).ravel()] = False
    return np.flatnonzero(wanted)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    key, count = key[order], count[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.empty(0, int)
    return key[first], np.add.reduceat(count, first) if len(key) else count


def corpus_counts(texts: DataFrame) -> DataFrame:
    """``kind``, ``key`` and ``count``: words by hash, and byte contexts.

    The key of a context holds its next byte lowest and the byte just before
    that highest, so shorter contexts are the higher parts of longer ones.
    """
    def contexts(part: list[str]) -> np.ndarray:
        data, starts = symbols(part)
        at = _places(data, starts)
        keys = data[at].astype(np.int64)
        for back in range(1, DEPTH + 1):
            keys |= data[at - back].astype(np.int64) << 8 * (DEPTH + 1 - back)
        return keys

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[list, list]] = {_GRAMS: ([], []), _WORDS: ([], [])}
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000).column("text").to_pylist()
                slices = [part[at:at + SLICE] for at in range(0, len(part), SLICE)]
                for kind, seen in ((_GRAMS, [contexts(own) for own in slices]),
                                   (_WORDS, [word_hashes(own)[0].view(np.int64) for own in slices])):
                    seen = np.concatenate(seen)
                    for kept, new in zip(found[kind], np.unique(seen, return_counts=True)):
                        kept.append(new)
                    if len(found[kind][0]) > 4:
                        merged = _summed(*found[kind])
                        found[kind] = ([merged[0]], [merged[1]])
        for kind, (keys, counts) in found.items():
            if keys:
                key, number = _summed(keys, counts)
                for start in range(0, len(key), 100_000):
                    part = slice(start, start + 100_000)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(key[part]), kind, np.int32)), pa.array(key[part]),
                        pa.array(number[part])], ["kind", "key", "count"])

    return texts.select("text").mapInArrow(count, "kind int, key long, count long").groupBy(
        "kind", "key").agg(F.sum("count").alias("count"))


def context_counts(grams: DataFrame, total: int) -> pd.DataFrame:
    """Counts by ``depth``, ``context`` and ``next`` of all frequent contexts."""
    depth = F.explode(F.sequence(F.lit(0), F.lit(DEPTH))).alias("depth")
    spread = grams.select("key", "count", depth).select(
        "depth", F.call_function("shiftright", F.col("key"), (F.lit(DEPTH + 1) - F.col("depth")) * 8
                                 ).alias("context"),
        F.col("key").bitwiseAND(F.lit(255)).alias("next"), "count")
    summed = spread.groupBy("depth", "context", "next").agg(F.sum("count").alias("count"))
    frequent = summed.groupBy("depth", "context").agg(F.sum("count").alias("seen")).filter(
        F.col("seen") >= MIN_SHARE * total)
    return summed.join(frequent.drop("seen"), ["depth", "context"]).toArrow().to_pandas()


class SuffixTree:
    """Retained contexts: ``child[node, byte before]`` and ``log10`` of the
    probability of each next byte at each node.  Node 0 is the empty context."""

    def __init__(self, counts: pd.DataFrame) -> None:
        contexts = [counts[counts["depth"] == d] for d in range(DEPTH + 1)]
        names, rows = [np.zeros(1, np.int64)], [np.zeros((1, 256))]
        np.add.at(rows[0][0], contexts[0]["next"].to_numpy(np.int64), contexts[0]["count"].to_numpy())
        parents = [np.zeros(1, np.int64)]
        keep = [np.ones(1, bool)]
        for level in contexts[1:]:
            name, place = np.unique(level["context"].to_numpy(np.int64), return_inverse=True)
            table = np.zeros((len(name), 256), np.float64)
            table[place, level["next"].to_numpy(np.int64)] = level["count"]
            parent = np.searchsorted(names[-1], name >> 8)
            seen = table.sum(axis=1, keepdims=True)
            above = rows[-1][parent]
            above = above / np.maximum(above.sum(axis=1, keepdims=True), 1)
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(table > 0, table * np.log(table / seen / above), 0).sum(axis=1)
            cost = (table > 0).sum(axis=1) * np.log(seen[:, 0]) / 2 if len(name) else gain
            keep.append(gain > cost)
            names.append(name), rows.append(table), parents.append(parent)
        for d in range(DEPTH, 1, -1):  # what lies between a kept context and the root stays
            keep[d - 1][parents[d][keep[d]]] = True
        size = sum(int(k.sum()) for k in keep)
        self.child = np.zeros((size, 256), np.int32)
        self.log10 = np.zeros((size, 256), np.float32)
        chance = (rows[0] + 1) / (rows[0].sum() + 256)
        self.log10[:1] = np.log10(chance)
        above_at, first = np.zeros(1, np.int64), 1
        for d in range(1, DEPTH + 1):
            kept = np.flatnonzero(keep[d])
            table, parent = rows[d][kept], parents[d][kept]
            kinds = (table > 0).sum(axis=1, keepdims=True)
            new = (table + kinds * chance[above_at[parent]]) / (table.sum(axis=1, keepdims=True) + kinds)
            nodes = np.arange(first, first + len(kept))
            above = above_at[parent] + (first_above if d > 1 else 0)
            self.child[above, names[d][kept] & 255] = nodes
            self.log10[nodes] = np.log10(new)
            above_at = np.zeros(len(names[d]), np.int64)
            above_at[kept] = np.arange(len(kept))
            chance, first_above, first = new, first, first + len(kept)
            if d == 1:
                self.second = first
        # Where the last two bytes lead: most contexts get that far.
        one = self.child[0]
        two = np.where(one[:, None] > 0, self.child[one], 0)
        self.pairs = np.where(two > 0, two, one[:, None]).ravel()

    def score(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``log10`` of the probability of each word, and of each text's end,
        after all that stands before it."""
        data, starts = symbols(texts)
        at = _places(data, starts)
        node = self.pairs.take(data[at - 1].astype(np.int32) << 8 | data[at - 2])
        open_at = np.flatnonzero(node >= self.second)
        deepest, place = node[open_at], at[open_at]
        for back in range(3, DEPTH + 1):
            below = self.child.ravel().take((deepest << 8) + data[place - back])
            found = np.flatnonzero(below)
            open_at, deepest, place = open_at[found], below[found], place[found]
            node[open_at] = deepest
        symbol = data[at]
        each = self.log10.ravel().take((node << 8) + symbol).astype(np.float64)
        last = np.flatnonzero((symbol == ord(" ")) | (symbol == END))
        tokens = np.add.reduceat(each, np.append(0, last[:-1] + 1)) if len(texts) else each
        ends = symbol[last] == END
        return tokens[~ends], tokens[ends]


def _mean_log10(tree: np.ndarray, share: np.ndarray | float) -> np.ndarray:
    """``log10`` of the mean of ``10 ** tree`` and ``share``."""
    with np.errstate(divide="ignore"):
        return np.logaddexp(tree * np.log(10), np.log(share)) / np.log(10) - np.log10(2)


_trees: dict[str, SuffixTree] = {}


def score_texts(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text with a model of the texts not ``held_out``.

    Returns one row per input row: ``id_col``, ``held_out``, ``n_tokens``
    (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (sum of ``log10`` word frequencies with
    one added to each count) and ``score`` (``log10`` probability by the
    suffix tree and the words' shares).  NULL text counts as empty; without training texts all
    bytes are equally likely.  Other columns are not returned.
    """
    texts = docs.select(F.col(id_col).alias("id"), filled(F.col(text_col)).alias("text"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"))
    spark = docs.sparkSession
    counts = cut_lineage(corpus_counts(texts.filter(~F.col("held_out"))))
    grams, words = (counts.filter(F.col("kind") == k).drop("kind") for k in (_GRAMS, _WORDS))
    sums = grams.agg(F.sum("count"), F.sum(F.when(
        F.col("key").bitwiseAND(F.lit(255)) == END, F.col("count")))).first()
    symbols_seen, ends = sums[0] or 0, sums[1] or 0
    tree = spark.sparkContext.broadcast(context_counts(grams, symbols_seen))
    by_count = words.groupBy("count").agg(F.count("*").alias("words"))
    kinds = by_count.agg(F.sum("words"), F.sum(F.col("words") * F.col("count"))).first()
    train_tokens = (kinds[1] or 0) + ends
    scale = float(np.log10(train_tokens + (kinds[0] or 0) + (ends > 0) + 1))
    # Lowest count at which all words of that count or more are few enough.
    least = np.inf
    room = COMMON_WORDS
    for row in by_count.filter("count > 1").orderBy(F.desc("count")).toLocalIterator():
        room -= row["words"]
        if room < 0:
            break
        least = row["count"]
    common = words.filter(F.col("count") >= F.lit(float(least))).toArrow().to_pandas().sort_values("key")
    common = spark.sparkContext.broadcast((common["key"].to_numpy(np.int64), common["count"].to_numpy()))
    model = str(id(tree)) + str(symbols_seen)
    end_share = ends / max(train_tokens, 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model not in _trees:
            _trees.clear()
            _trees[model] = SuffixTree(tree.value)
        keys, seen = common.value
        logs = np.log10(seen + 1.0)
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                values = part.column("text").to_pylist()
                hashes, bounds = word_hashes(values)
                hashes = hashes.view(np.int64)
                at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
                hit = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
                known = np.concatenate([[0], np.cumsum(hit)])
                gained = np.concatenate([[0.0], np.cumsum(np.where(
                    hit, logs[at], 0.0) if len(keys) else np.zeros(len(hashes)))])
                chances, end_chances = _trees[model].score(values)
                shares = np.where(hit, seen[at], 0) / train_tokens if len(keys) else np.zeros(len(hashes))
                scores = np.concatenate([[0.0], np.cumsum(_mean_log10(chances, shares))])
                rare = bounds - known[bounds]
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), part.column("held_out"), pa.array(np.diff(bounds) + 1),
                    pa.array(np.diff(known[bounds])), pa.array(np.diff(gained[bounds])),
                    pa.LargeListArray.from_arrays(rare, hashes[~hit]).cast(pa.list_(pa.int64())),
                    pa.LargeListArray.from_arrays(rare, chances[~hit]).cast(pa.list_(pa.float64())),
                    pa.array(np.diff(scores[bounds]) + _mean_log10(end_chances, end_share))],
                    ["id", "held_out", "n_tokens", "known", "logs", "key", "chance", "score"])

    id_type = texts.schema["id"].dataType.simpleString()
    scored = cut_lineage(texts.mapInArrow(
        score, f"id {id_type}, held_out boolean, n_tokens long, known long, logs double, "
        "key array<long>, chance array<double>, score double").withColumn(
        "row", F.monotonically_increasing_id()))
    # A rare word was scored as if unseen; its share lifts the score by this.
    ahead = F.log10(F.col("count") / F.lit(float(max(train_tokens, 1)))) - F.col("chance")
    lift = F.greatest(ahead, F.lit(0.0)) + F.log10(1 + F.pow(F.lit(10.0), -F.abs(ahead)))
    rare = scored.select("row", F.inline(F.arrays_zip("key", "chance"))).join(words, "key").groupBy(
        "row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1.0)).alias("more_logs"),
                   F.sum(lift).alias("lift"))
    end_log = float(np.log10(ends + 1))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + end_log
         - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("score") + F.coalesce("lift", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; one document in seven is kept from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return score_texts(read_table(spark, root, "documents"), fold == 2)
