"""Quality rules: text statistics, boilerplate lines and depleted documents.

Lines are compared by the hash of their trimmed, lower-case form.  A line
that many different documents of one host carry is boilerplate and is removed;
a document that is left with too little is rejected.  Copies and near copies
count as one document, so a page copied often doesn't turn its own text into
boilerplate.  They are known by what stands beside the line: of the runs of
three words there, those with the least and the greatest hash.  Near copies
nearly always have one of the two in common.  Where pages share several lines,
all lines that many rows carry are left out of this, unless little else remains.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacupan.llm.text import BLANKS, cut_lineage, filled, without, words
from vacupan.operators.joins import checked_broadcast
from vacupan.sources.tables import read_table

SYMBOL = "[#*$%&|<>]"
WINDOW = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
ENDS = ("least", "greatest")
# Different documents of a host that may carry a line before it is removed.
LINE_LIMIT = 20
# Near copies differ in less than this share of their characters.
OWN_SHARE = 0.25
# A document is depleted if less than this share of its characters remains.
MIN_LEFT = 0.3


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _windows(hashes: Column) -> Column:
    """Hashes of all runs of three neighbours in an array of word hashes."""
    count = F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))
    return F.transform(F.arrays_zip(*[
        F.slice(hashes, F.lit(j + 1), count).alias(f"word_{j}") for j in range(WINDOW)]),
        lambda window: F.xxhash64(window))


def _beside_equals(sorted_keys: Column, key: Callable[[Column], Column]) -> Column:
    """The items of a sorted array whose ``key`` a neighbour has too."""
    return F.filter(sorted_keys, lambda item, i: (key(item) == key(F.get(sorted_keys, i - 1)))
                    | (key(item) == key(F.get(sorted_keys, i + 1))))


def with_text_statistics(docs: DataFrame, text_col: str) -> DataFrame:
    """Add ``n_words``, ``n_chars``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` and ``lines``: for each line its
    ``hash``, ``chars``, and the ``least`` and ``greatest`` of its windows.
    ``ends`` has the two least of all lines, and the two greatest, with ``place``.

    A repeated word lies in a window of three words that occurs twice or
    more in the text.  Sorting plain longs, each a window's hash with its place
    as the lowest part, makes equal windows neighbours.  In long texts that
    leaves few bits of the hash, so what is found is compared again in full.
    """
    text = filled(F.col(text_col))
    # The set of blank characters as one trim argument cuts a line to its words.
    blanks = F.lit(BLANKS)
    df = docs.withColumn("all_lines", F.split(text, "\n"))
    df = df.withColumn("line_hashes", F.transform("all_lines", lambda line: F.transform(
        words(line), lambda word: F.xxhash64(word))))
    df = df.withColumn("hashes", F.flatten("line_hashes"))
    df = df.withColumn("n_words", F.size("hashes").cast("long")).withColumn("windows", _windows(F.col("hashes")))
    n = F.col("n_words")
    df = df.withColumn("places", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda window, i: _div(
            F.shiftrightunsigned(window, 2), n) * n + i))).otherwise(
        F.array().cast("array<bigint>")))
    df = df.withColumn("pairs", F.sort_array(F.transform(
        _beside_equals(F.col("places"), lambda item: _div(item, n)), lambda item: F.struct(
            F.get("windows", F.pmod(item, n).cast("int")).alias("window"), F.pmod(item, n).alias("place")))))
    df = df.withColumn("found", F.sort_array(F.transform(
        _beside_equals(F.col("pairs"), lambda pair: pair["window"]), lambda pair: pair["place"])))
    found = F.col("found")
    covered = F.aggregate(
        F.transform(found, lambda at, i: F.least(
            F.lit(WINDOW).cast("long"), F.coalesce(F.get(found, i + 1) - at, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda total, more: total + more)
    df = df.withColumn("line_ends", F.transform("line_hashes", lambda own: F.transform(
        F.array(_windows(own)), lambda found: F.struct(
            F.array_min(found).alias("least"), F.array_max(found).alias("greatest")))[0]))
    return (df.withColumn("n_chars", F.length(text))
            .withColumn("word_chars", F.length(without(text, BLANKS)).cast("long"))
            .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOL)).cast("long"))
            .withColumn("n_repeat_words", covered)
            .withColumn("full_lines", F.filter(
                "all_lines", lambda line: F.btrim(line, blanks) != ""))
            .withColumn("n_dup_lines", (F.size("full_lines") - F.size(
                F.array_distinct("full_lines"))).cast("long"))
            .withColumn("lines", F.transform("all_lines", lambda line, i: F.struct(
                F.xxhash64(F.lower(F.btrim(line, blanks))).alias("hash"),
                F.length(F.btrim(line, blanks)).alias("chars"),
                F.coalesce(F.get("line_ends", i)["least"], F.xxhash64(line)).alias("least"),
                F.coalesce(F.get("line_ends", i)["greatest"], F.xxhash64(line)).alias("greatest"))))
            .withColumn("ends", F.array(*[F.slice(F.sort_array(F.filter(F.transform(
                "lines", lambda line, i: F.when(line["chars"] > 0, F.struct(
                    line[end].alias("value"), i.alias("place")))), lambda line: line.isNotNull()),
                asc=end == "least"), 1, 2) for end in ENDS]))
            .drop("hashes", "windows", "places", "pairs", "found", "all_lines",
                  "full_lines", "line_hashes", "line_ends"))


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   host_col: str = "source", line_limit: int = LINE_LIMIT,
                   min_left: float = MIN_LEFT) -> DataFrame:
    """Statistics and verdict for every row of ``docs``.

    Returns ``id_col``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 50 words, or
    more than half of them repeated), ``removed_lines`` (places of
    boilerplate lines, from 0), ``removed_chars`` and ``kept``.  NULL or empty
    text fails the base rules; NULL hosts form one host; repeated rows are
    reported each; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"),
                       F.col(text_col).alias("text"))
    rows = cut_lineage(with_text_statistics(rows, "text").drop("text")
                       .withColumn("row", F.monotonically_increasing_id()))
    placed = rows.select("row", "host", "ends", F.posexplode("lines").alias("place", "line")).select(
        "row", "host", "place", "line.*", *[F.when(
            F.get(F.get("ends", F.lit(i)), F.lit(0))["place"] == F.col("place"), F.get(F.get("ends", F.lit(i)), F.lit(1))["value"])
            .otherwise(F.get(F.get("ends", F.lit(i)), F.lit(0))["value"]).alias(f"beside_{i}")
            for i in range(len(ENDS))]).filter("chars > 0")

    def marked(rows: DataFrame, lines: DataFrame) -> DataFrame:
        """``rows`` with ``often``, true for ``lines`` of their host, else NULL."""
        lines = cut_lineage(lines.select(F.col("host").alias("line_host"), F.col("hash").alias("line_hash"),
                                         F.lit(True).alias("often")))
        return rows.join(checked_broadcast(lines), (F.col("hash") == F.col("line_hash"))
                         & F.col("host").eqNullSafe(F.col("line_host")), "left").drop("line_host", "line_hash")

    often = placed.groupBy("host", "hash").agg(F.count("*").alias("rows")).filter(F.col("rows") > line_limit)
    lines = marked(placed, often)
    other = F.col("often").isNull()
    # What each row that carries such lines has besides all of them.
    own = lines.groupBy("row").agg(
        F.min(F.when(other, F.col("least"))).alias("own_0"),
        F.max(F.when(other, F.col("greatest"))).alias("own_1"),
        (F.sum(F.when(other, F.col("chars"))) >= OWN_SHARE * F.sum("chars")).alias("much"),
        F.count("often").alias("carried")).filter("carried > 0")
    carried = lines.filter("often").join(own, "row")
    carried = cut_lineage(carried.select("row", "host", "hash", "place", "chars", *[
        F.coalesce(F.when(F.col("much"), F.col(f"own_{i}")), F.col(f"beside_{i}"), F.lit(0)).alias(f"outside_{i}")
        for i in range(len(ENDS))]))
    # A document counts if it is the first with its window at both ends.
    firsts = [carried.groupBy("host", "hash", f"outside_{i}").agg(F.min("row").alias("row")).select(
        "host", "hash", "row", F.lit(i).alias("end")) for i in range(len(ENDS))]
    documents = firsts[0].union(firsts[1]).distinct().groupBy("host", "hash", "row").agg(
        F.count("*").alias("ends")).filter(F.col("ends") == len(ENDS))
    frequent = documents.groupBy("host", "hash").agg(F.count("*").alias("documents")).filter(
        F.col("documents") > line_limit)
    removed = marked(carried, frequent).filter("often")
    removed = removed.groupBy("row").agg(
        F.sort_array(F.collect_list("place")).alias("removed_lines"),
        F.sum("chars").alias("removed_chars"))
    report = rows.join(removed, "row", "left")
    gone = F.coalesce("removed_chars", F.lit(0)).cast("long")
    base = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    return report.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", base.alias("base_failed"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
        gone.alias("removed_chars"),
        (~base & (F.col("n_chars") - gone >= F.col("n_chars") * min_left)).alias("kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return quality_report(read_table(spark, root, "documents")).drop("removed_lines")
