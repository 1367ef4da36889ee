"""Frame and curation reports over a folder of tables (``<name>.parquet``).

Each function takes ``(spark, root)`` and returns a DataFrame; nothing is
written.  Tables used: ``plc_frames`` (controller blocks as read) and
``raw_readings`` (RAW).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacupan.functions.clock import DEFAULT_SHIFTS, GAPLESS_SHIFTS
from vacupan.operators import frames as fr
from vacupan.plans import sql_text as sql
from vacupan.operators.curate import LOCAL, curate, with_kpi_key
from vacupan.operators.kpis import kpi_aggregates
from vacupan.operators.positions import with_positions
from vacupan.schemas import RAW_COLUMNS, require_columns
from vacupan.sources.tables import read_table


def decode_frames(spark: SparkSession, root: str) -> DataFrame:
    """Readings decoded from every good frame, with line and cooker."""
    return fr.decode_frames(read_table(spark, root, "plc_frames"))


def rejected_frames(spark: SparkSession, root: str) -> DataFrame:
    """Frames that cannot become readings, each with its reason."""
    return fr.rejected_frames(read_table(spark, root, "plc_frames"))


def frame_quality_by_block(spark: SparkSession, root: str) -> DataFrame:
    """Per block and status: frames, first and last stamp."""
    return fr.frame_quality(read_table(spark, root, "plc_frames"))


def assign_raw_ids(spark: SparkSession, root: str) -> DataFrame:
    """Decoded good frames with consecutive ids after the highest RAW id.

    Ids follow (timestamp, block); exact copies take either place.
    """
    start = read_table(spark, root, "raw_readings").agg(
        F.coalesce(F.max("id"), F.lit(0))).first()[0]
    decoded = fr.decode_frames(read_table(spark, root, "plc_frames"))
    numbered = with_positions(decoded, ["timestamp_utc", "db_number"],
                              name="__pos")
    return numbered.withColumn(
        "id", (F.lit(int(start)) + F.col("__pos")).cast("long")).select(
        *RAW_COLUMNS)


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return require_columns(read_table(spark, root, "raw_readings"),
                           "raw_readings")


def curate_raw(spark: SparkSession, root: str) -> DataFrame:
    """Curated form of every RAW reading (cooker already plant-wide)."""
    return curate(_raw(spark, root))


def curate_raw_local_numbering(spark: SparkSession, root: str) -> DataFrame:
    """Curated form with line-local numbering: +5 on line 2."""
    return curate(_raw(spark, root), numbering=LOCAL)


def _raw_shift_kpis(spark: SparkSession, root: str, calendar) -> DataFrame:
    rows = with_kpi_key(_raw(spark, root), calendar)
    return kpi_aggregates(rows, id_col="id")


def shift_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per date, shift, line and cooker: count, means and last RAW id."""
    return _raw_shift_kpis(spark, root, DEFAULT_SHIFTS)


def shift_kpis_gapless(spark: SparkSession, root: str) -> DataFrame:
    """Shift KPIs with the minute after 14:00:00 counted in shift B."""
    return _raw_shift_kpis(spark, root, GAPLESS_SHIFTS)


# Reference SQL: what each report returns, over the tables as views.
DECODE_FRAMES_SQL = (
    f"SELECT {sql.decoded_columns()} FROM plc_frames WHERE {sql.GOOD_FRAME}")

REJECTED_FRAMES_SQL = """
SELECT timestamp_utc, db_number, CAST(octet_length(payload) AS INTEGER)
         AS payload_length,
       CASE WHEN db_number IS NULL OR db_number NOT IN
                 (101, 102, 103, 104, 105, 201, 202, 203, 204, 205)
            THEN 'unknown_block'
            WHEN payload IS NULL THEN 'null_payload'
            ELSE 'bad_length' END AS reason
FROM plc_frames
WHERE NOT coalesce(db_number IN (101, 102, 103, 104, 105, 201, 202, 203,
                                 204, 205), false)
   OR NOT coalesce(octet_length(payload) = 34, false)
"""

FRAME_QUALITY_BY_BLOCK_SQL = """
SELECT db_number, status, count(*) AS frames, min(timestamp_utc) AS first_ts,
       max(timestamp_utc) AS last_ts
FROM (SELECT db_number, timestamp_utc,
        CASE WHEN db_number IS NULL OR db_number NOT IN
                  (101, 102, 103, 104, 105, 201, 202, 203, 204, 205)
             THEN 'unknown_block'
             WHEN payload IS NULL THEN 'null_payload'
             WHEN octet_length(payload) <> 34 THEN 'bad_length'
             ELSE 'ok' END AS status
      FROM plc_frames)
GROUP BY db_number, status
"""

ASSIGN_RAW_IDS_SQL = f"""
SELECT (SELECT coalesce(max(id), 0) FROM raw_readings)
       + row_number() OVER (ORDER BY timestamp_utc, db_number) AS id, *
FROM (SELECT {sql.decoded_columns()} FROM plc_frames
      WHERE {sql.GOOD_FRAME})
"""

CURATE_RAW_SQL = f"SELECT {sql.curated_columns('r')} FROM raw_readings r"

CURATE_RAW_LOCAL_NUMBERING_SQL = (
    f"SELECT {sql.curated_columns('r', local=True)} FROM raw_readings r")

SHIFT_KPIS_SQL = f"""
SELECT CAST(timestamp_utc AS DATE) AS data, {sql.shift('timestamp_utc')}
         AS turno, fluxo, cozedor, {sql.kpi_select('id')}
FROM raw_readings GROUP BY ALL
"""

SHIFT_KPIS_GAPLESS_SQL = f"""
SELECT CAST(timestamp_utc AS DATE) AS data,
       {sql.shift('timestamp_utc', gapless=True)} AS turno, fluxo, cozedor,
       {sql.kpi_select('id')}
FROM raw_readings GROUP BY ALL
"""
