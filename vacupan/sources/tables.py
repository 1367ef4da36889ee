"""Parquet tables: RAW, CURATED and the shift KPIs.

CURATED and the KPI table are partitioned by ``data``, so a refresh reads
and rewrites only the dates it touches.  RAW is partitioned by ``load_batch``,
the run or micro-batch that appended it; replaying a batch rewrites its own
partition instead of appending twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vacupan.schemas import (
    CURATED_COLUMNS, CURATED_SCHEMA, KPI_COLUMNS, KPI_SCHEMA, RAW_COLUMNS,
    RAW_SCHEMA,
)
from vacupan.session import scratch_path
from vacupan.sources.control import read_state, replace_state
from vacupan.sources.files import delete_folder, path_exists

LOAD_BATCH = "load_batch"


def _with_field(schema: T.StructType, name: str) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(name, T.StringType())])


RAW_TABLE_SCHEMA = _with_field(RAW_SCHEMA, LOAD_BATCH)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType
                  ) -> DataFrame:
    """The table at ``path``, or an empty one if nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """RAW rows of a table written by :func:`append_raw`."""
    return read_or_empty(spark, path, RAW_TABLE_SCHEMA).select(*RAW_COLUMNS)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """CURATED rows; ``data`` is the partition column."""
    return read_or_empty(spark, path, CURATED_SCHEMA).select(*CURATED_COLUMNS)


def read_kpis(spark: SparkSession, path: str) -> DataFrame:
    """Shift-KPI rows; ``data`` is the partition column."""
    return read_or_empty(spark, path, KPI_SCHEMA).select(*KPI_COLUMNS)


def write_raw_batch(rows: DataFrame, path: str, batch: str) -> None:
    """Write one load batch of RAW rows, replacing that batch if present."""
    (rows.select(*RAW_COLUMNS).withColumn(LOAD_BATCH, F.lit(batch))
     .hint("rebalance").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(LOAD_BATCH).parquet(path))


def append_curated(rows: DataFrame, path: str) -> None:
    """Append CURATED rows, partitioned by date."""
    (rows.select(*CURATED_COLUMNS).hint("rebalance", "data")
     .write.mode("append").partitionBy("data").parquet(path))


def overwrite_dates(rows: DataFrame, path: str,
                    columns: list[str] | None = None) -> None:
    """Replace exactly the ``data`` partitions present in ``rows``."""
    rows = rows.select(*(columns or KPI_COLUMNS))
    (rows.hint("rebalance", "data").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("data").parquet(path))


def overwrite_table(rows: DataFrame, path: str,
                    columns: list[str] | None = None) -> None:
    """Write ``rows`` as the whole table at ``path``, partitioned by date."""
    rows = rows.select(*(columns or KPI_COLUMNS))
    (rows.hint("rebalance", "data").write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy("data").parquet(path))


def seed_table(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` as a new table at ``path`` (used to adopt a snapshot)."""
    (df.hint("rebalance", *partition_by).write.mode("errorifexists")
     .partitionBy(*partition_by).parquet(path))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of a folder that holds one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@contextmanager
def staged(spark: SparkSession, df: DataFrame, label: str
           ) -> Iterator[DataFrame]:
    """``df`` written to a new scratch folder and read back from there.

    Used before replacing partitions of a table the rows were computed
    from, so the overwrite never reads the files it replaces, and for rows
    that several steps need.  The folder is deleted on leaving the block,
    also after a failure.
    """
    path = scratch_path(spark, label)
    try:
        df.write.mode("errorifexists").parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        delete_folder(spark, path)


def highest_stored(spark: SparkSession, path: str, schema: T.StructType,
                   columns: list[str]) -> list[int]:
    """Highest values of whole-number columns of a Parquet table, 0 if empty.

    They are taken from the statistics in the files' footers: Spark answers
    such an aggregate without reading any rows when its newer Parquet source
    is in use, which is switched on for this one query.
    """
    if not path_exists(spark, path):
        return [0] * len(columns)
    settings = {"spark.sql.sources.useV1SourceList": "",
                "spark.sql.parquet.aggregatePushdown": "true"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        row = spark.read.schema(schema).parquet(path).agg(
            *[F.max(c) for c in columns]).first()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return [int(value or 0) for value in row]


def read_mark(spark: SparkSession, table_path: str, name: str) -> int | None:
    """A job's stored progress mark for the table, or None if never stored.

    Marks are written only after the job's data writes succeeded, so a run
    that failed half-way leaves the previous mark in place.
    """
    state = read_state(spark, table_path, name)
    return None if state is None else state["mark"]


def write_mark(spark: SparkSession, table_path: str, name: str, mark: int
               ) -> None:
    """Store a job's progress mark for the table (after its data writes)."""
    replace_state(spark, table_path, name, {"mark": int(mark)})
