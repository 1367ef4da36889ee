"""Documents to training tokens: filter, deduplicate, mix and encode.

Each stage reads what the one before it kept, written as Parquet in the
shared checkpoint folder.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacupan.llm import exact_dedup, mixing, near_dedup, pieces, quality
from vacupan.llm.text import cut_lineage
from vacupan.operators.joins import checked_broadcast, join_on_keys
from vacupan.session import scratch_path
from vacupan.sources.tables import read_table


def keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc``, a row of ``docs`` with all its columns, and ``row``, its number.

    The number stands for the row's place in its Parquet file, so it is the
    same whenever the row is read.  Rows that don't come straight from
    Parquet files are stored first.  Inside ``doc``, no column can clash with
    those that a stage adds.
    """
    try:
        direct = docs._jdf.queryExecution().analyzed().children().isEmpty()
        place = docs.select(F.struct("*").alias("doc"), docs.metadataColumn("_metadata").alias("at")).select(
            "doc", F.col("at.file_path").alias("file"), F.col("at.row_index").alias("place"))
    except AnalysisException:
        direct = False
    if not direct:
        path = scratch_path(spark, "rows")
        docs.write.parquet(path)
        return keyed(spark, spark.read.schema(docs.schema).parquet(path))
    names = sorted(row[0] for row in place.select("file").distinct().collect())
    files = spark.createDataFrame(list(enumerate(names)), "number long, file string")
    return place.join(checked_broadcast(files), "file").select(
        "doc", F.shiftleft("number", 40).bitwiseOR(F.col("place")).alias("row"))


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without boilerplate lines.

    NULL and empty texts fail the rules and go.  Repeated rows, and rows with
    a NULL or repeated id, are judged each.  An empty table stays empty.
    """
    rows = keyed(spark, docs)
    report = quality.quality_report(rows.select("row", "doc.text", "doc.source"), id_col="row")
    changes = report.filter(~F.col("kept") | (F.size("removed_lines") > 0)).select(
        "row", "kept", "removed_lines")
    found = rows.join(checked_broadcast(changes), "row", "left").filter(F.coalesce("kept", F.lit(True)))
    left = F.array_join(F.filter(F.split("doc.text", "\n"), lambda line, place: ~F.array_contains(
        "removed_lines", place)), "\n")
    text = F.when(F.size("removed_lines") > 0, left).otherwise(F.col("doc.text"))
    found = found.select(F.col("doc").withField("text", text).alias("doc"))
    if "n_chars" in docs.columns:
        found = found.select(F.col("doc").withField(
            "n_chars", F.length("doc.text").cast(docs.schema["n_chars"].dataType)).alias("doc"))
    return found.select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, that with the largest id.

    NULL counts as the empty text.  Of rows with the same id one stays, and a
    row with a NULL id only if no other has the text.
    """
    rows = keyed(spark, docs)
    named = rows.select(F.struct("doc.doc_id", "row").alias("key"), "doc.text")
    dropped = exact_dedup.exact_duplicates(named, id_col="key").filter(~F.col("kept")).select("key.row")
    return rows.join(checked_broadcast(dropped), "row", "left_anti").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component of near duplicates, that with the smallest id.

    Documents without words are nobody's duplicates and all stay.  Of rows with
    the same id one stays; a row with a NULL id comes last.
    """
    rows = keyed(spark, docs)
    found = near_dedup.near_duplicates(rows.select("row", "doc.text"), id_col="row").select("row", "component_id")
    found = cut_lineage(found.join(rows.select("row", "doc.doc_id"), "row"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = found.groupBy("component_id").agg(
        F.min(order)["row"].alias("first"), F.count("*").alias("texts")).filter("texts > 1")
    dropped = found.join(checked_broadcast(first), "component_id").filter(
        F.col("first") != F.col("row")).select("row")
    return rows.join(checked_broadcast(dropped), "row", "left_anti").select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The weighted mix; a document taken twice is there twice.

    Documents without a source form a source of their own.  Rows of one source
    with the same id are taken alike.
    """
    copies = mixing.mix_sources(docs.select("doc_id", "text", "source"), [5, 2, 1], budget=1.5)
    changed = copies.filter("copies <> 1").select("doc_id", "source", "copies").distinct()
    rows = docs.select(F.struct("*").alias("doc")).select("doc", "doc.doc_id", "doc.source")
    found = join_on_keys(rows, changed, ["doc_id", "source"], "left", null_safe=True).filter(
        F.coalesce("copies", F.lit(1)) > 0)
    times = F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1))))
    return found.select("doc", times.alias("time")).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of the mixed documents; NULL and empty texts have none."""
    return pieces.encode_pieces(docs, pieces.read_model())


STAGES = [
    ("quality rules", keep_quality),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources", mix),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's rows."""
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
