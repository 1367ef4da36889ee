"""Personal data in texts, and words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
A word discloses such an entity if, across the corpus, the two occur together
so often that reading the word nearly tells the entity: little doubt is left,
in bits, of the entity's own information content.  Such words are generalised
or removed as well.

Evidence is taken from the whole texts that name an entity.  Of texts in which
it has the same surroundings one counts, equal texts count once, and near copies,
known by their least shingle, are no further evidence.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacupan.llm.shingles import shingle_sets
from vacupan.llm.text import cut_lineage, filled
from vacupan.operators.joins import checked_broadcast
from vacupan.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
# An entity with the same text this close to it stands in a copied passage.
AROUND = 80
# Least number of passages an entity must stand in to be disclosed by words.
MIN_PASSAGES = 3
# Bits of doubt about an entity that a word must leave to stay as it is, and
# to be generalised and not removed.
GENERALISE_BELOW, REMOVE_BELOW = 1.0, 0.25

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "".join(map(chr, (*range(48, 58), *range(65, 91), *range(97, 123)))) + "._%+-"
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NAME = re.compile(r"\w+")
# What stands between words in Spark's expressions, where \w is ASCII only.
_BETWEEN = r"[^\p{L}\p{N}_]+"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; the local part reaches back from its @."""
    done = 0
    for match in _DOMAIN.finditer(text):
        at = match.start()
        low = max(done, text.rfind("@", done, at) + 1)
        start = low + len(text[low:at].rstrip(_LOCAL))
        if start < at:
            done = match.end()
            yield start, done


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each entity by start, then in the order of KINDS."""
    found = [(a, b, "email") for a, b in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for match in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in match.groups()):
                found.append((*match.span(), "ip"))
        for match in _CARD.finditer(text):
            digits = re.sub("[ -]", "", match[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((*match.span(), "card"))
        for match in _PHONE.finditer(text) if "+" in text else ():
            if 10 <= sum(c in "0123456789" for c in match[0]) <= 15:
                found.append((*match.span(), "phone"))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def _passages(texts: DataFrame) -> DataFrame:
    """``entity``, ``passage`` (hash of its surroundings), ``content`` and
    ``least``, the text's least shingle, which near copies mostly share."""
    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, content in zip(batch.column("text").to_pylist(), batch.column("content").to_pylist()):
                spans = entities(text)
                least = shingle_sets([text])[0][:1].astype(np.int64).tolist() if spans else []
                for start, end, kind in spans:
                    near = text[max(0, start - AROUND):start] + "\n" + text[end:end + AROUND]
                    passage = hashlib.blake2b(near.encode("utf-8", "replace"), digest_size=8).hexdigest()
                    rows.append((f"{kind}:{text[start:end]}", passage, content, *least))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                    (pa.string(), pa.string(), pa.int64(), pa.int64()))],
                ["entity", "passage", "content", "least"])
    return texts.select("text", "content").mapInArrow(
        surroundings, "entity string, passage string, content long, least long")


def _words(text: str) -> Column:
    return F.explode(F.array_distinct(F.split(F.lower(text), _BETWEEN))).alias("term")


def disclosing_terms(texts: DataFrame) -> DataFrame:
    """Words that disclose an entity: ``content``, ``term`` and ``doubt`` for
    every text in which such a word occurs, whether or not the entity does.

    ``texts`` has ``text`` and ``content``, a hash of it.
    """
    spark = texts.sparkSession
    none = spark.createDataFrame([], "content long, term string, doubt double")
    found = cut_lineage(_passages(texts).groupBy("entity", "passage").agg(
        F.min(F.struct("content", "least")).alias("text")).select("entity", "text.*"))
    often = found.groupBy("entity").agg(F.count_distinct("least").alias("passages")).filter(
        F.col("passages") >= MIN_PASSAGES).select("entity")
    named = cut_lineage(found.join(checked_broadcast(often), "entity").select(
        "entity", "content", "least").distinct())
    if named.isEmpty():
        return none
    # Equal texts share one vote for each of their words.
    copies = cut_lineage(texts.groupBy("content").agg(F.count("*").alias("copies")))
    shared = checked_broadcast(copies.filter("copies > 1"))
    witnesses = texts.join(checked_broadcast(named.select("content").distinct()), "content", "left_semi")
    told = witnesses.select("content", _words("text")).distinct()
    pairs = cut_lineage(told.join(checked_broadcast(named), "content").groupBy("entity", "term").agg(
        F.count("*").alias("together"), F.count_distinct("least").alias("passages")).filter(
        (F.col("passages") >= MIN_PASSAGES) & ~F.col("term").rlike("^$|[0-9]")))
    vote = 1 / F.coalesce("copies", F.lit(1))
    counts = texts.join(shared, "content", "left").select(vote.alias("vote"), _words("text")).groupBy(
        "term").agg(F.round(F.sum("vote")).alias("texts"))
    # The information that a word carries about an entity is log(P(entity|word)
    # / P(entity)); what lacks to all of it is -log(P(entity|word)).
    doubt = F.log2(F.greatest("texts", "together") / F.col("together"))
    doubts = cut_lineage(counts.join(checked_broadcast(pairs), "term").groupBy("term").agg(
        F.min(doubt).alias("doubt")).filter(F.col("doubt") < GENERALISE_BELOW))
    if doubts.isEmpty():
        return none
    return texts.select("content", _words("text")).join(checked_broadcast(doubts), "term").distinct()


def sanitise(text: str, spans: list[tuple[int, int, str]], removed: set[str]) -> str:
    """``text`` with entities and disclosing words replaced by their kind;
    words in ``removed`` are left out."""
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            gone = kind == TERM and text[start:end].lower() in removed
            parts += [text[done:start], "" if gone else f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       with_text: bool = False) -> DataFrame:
    """Entities and disclosing words in every whole text.

    Returns one row per input row: ``id_col``, ``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``, ``base_sha256`` (of the entities' spans),
    ``spans`` (kind:start:end of all, in code points, comma-joined) and, if
    asked for, ``clean_text``.  NULL text counts as empty; repeated rows and
    rows with a NULL id are searched each; an empty table gives no rows.
    """
    text = filled(F.col(text_col))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("content"))
    terms = disclosing_terms(texts).groupBy("content").agg(
        F.collect_set("term").alias("terms"),
        F.collect_set(F.when(F.col("doubt") < REMOVE_BELOW, F.col("term"))).alias("removed"))
    rows = texts.join(checked_broadcast(cut_lineage(terms)), "content", "left").select(
        "id", "text", "terms", "removed")
    id_type = rows.schema["id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: dict[str, list] = {name: [] for name in (
                *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans", "clean_text")}
            for text, own, removed in zip(*[batch.column(c).to_pylist() for c in (
                    "text", "terms", "removed")]):
                spans = entities(text)
                told = ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)
                for kind in KINDS:
                    columns[f"n_{kind}"].append(sum(s[2] == kind for s in spans))
                columns["base_sha256"].append(hashlib.sha256(told.encode()).hexdigest())
                if own:
                    more = re.compile(r"(?<!\w)(?:" + "|".join(map(re.escape, sorted(own))) + r")(?!\w)", re.I)
                    spans = sorted([*spans, *[(*m.span(), TERM) for m in more.finditer(text)]],
                                   key=lambda s: (s[0], (*KINDS, TERM).index(s[2])))
                    told = ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)
                columns["spans"].append(told)
                columns["clean_text"].append(sanitise(text, spans, set(removed or ())) if with_text else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array(v, pa.int64() if name.startswith("n_") else pa.string())
                                       for name, v in columns.items()]], ["id", *columns])

    found = rows.mapInArrow(find, f"id {id_type}, " + ", ".join(f"n_{k} long" for k in KINDS)
                            + ", base_sha256 string, spans string, clean_text string")
    found = found.withColumnRenamed("id", id_col)
    return found if with_text else found.drop("clean_text")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, root, "documents"))
