"""Reports on the incremental database-side targets (nothing is written).

Tables used: ``raw_readings`` (RAW), ``curated_readings`` (the CURATED
target) and ``shift_kpi_target`` (the shift-KPI target).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacupan.operators import incremental as inc
from vacupan.operators import kpis
from vacupan.operators.curate import with_kpi_key
from vacupan.operators.export import export_manifest as manifest_of
from vacupan.operators.joins import join_on_keys
from vacupan.operators.positions import with_positions
from vacupan.plans import sql_text as sql
from vacupan.plans.database import (
    DEFAULT_BATCH_SIZE, DEFAULT_MAX_GROUPS, kpi_mark, rebuild_shift_kpis as
    rebuild_job,
)
from vacupan.schemas import (
    COLUMN_ALIASES, KPI_KEY, MEAN_COLUMNS, MEASURES, REQUIRED_COLUMNS,
    require_columns,
)
from vacupan.session import scratch_path
from vacupan.sources.tables import read_table


def _tables(spark: SparkSession, root: str):
    raw = require_columns(read_table(spark, root, "raw_readings"),
                          "raw_readings")
    curated = require_columns(read_table(spark, root, "curated_readings"),
                              "curated_readings")
    target = require_columns(read_table(spark, root, "shift_kpi_target"),
                             "shift_kpi_target")
    return raw, curated, target


def _curated_mark(curated: DataFrame) -> int:
    return inc.mark_value(curated, "id_raw")


def high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """Progress marks of the CURATED and shift-KPI targets (0 when empty)."""
    _, curated, target = _tables(spark, root)
    return (inc.high_water_mark(curated, "id_raw")
            .select(F.lit("curated").alias("target"), "mark")
            .unionByName(inc.high_water_mark(target, "ultimo_raw_id")
                         .select(F.lit("shift_kpis").alias("target"), "mark")))


def pending_raw(spark: SparkSession, root: str) -> DataFrame:
    """RAW rows the next load would consider, ranked by id."""
    raw, curated, _ = _tables(spark, root)
    pending = inc.pending_rows(raw, curated, _curated_mark(curated))
    return with_positions(pending.select("id", "timestamp_utc", "cozedor"),
                          ["id"])


def next_raw_batch(spark: SparkSession, root: str,
                   batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """The lowest pending ids, at most ``batch_size`` of them, ranked."""
    raw, curated, _ = _tables(spark, root)
    pending = inc.pending_rows(raw, curated, _curated_mark(curated))
    batch = inc.next_batch(pending, batch_size).select("id")
    return with_positions(batch, ["id"]).withColumn(
        "position", F.col("position").cast("int"))


def skipped_raw_ids(spark: SparkSession, root: str) -> DataFrame:
    """RAW rows at or below the CURATED mark that CURATED lacks."""
    raw, curated, _ = _tables(spark, root)
    return inc.skipped_rows(raw, curated, _curated_mark(curated)).select(
        "id", "timestamp_utc", "db_number", "cozedor")


def schema_contract(spark: SparkSession, root: str) -> DataFrame:
    """Per table and required column: whether the table has it.

    Only table schemas are read.  RAW's block number may be named ``db``.
    """
    rows = []
    for table, required in REQUIRED_COLUMNS.items():
        present = set(read_table(spark, root, table).columns)
        aliases = COLUMN_ALIASES.get(table, {})
        for col in required:
            rows.append((table, col, col in present
                         or aliases.get(col) in present))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, present boolean")


# A reading's identity: one controller block is read once per stamp.
READING_IDENTITY = ["db_number", "timestamp_utc"]


def duplicate_raw_readings(spark: SparkSession, root: str) -> DataFrame:
    """RAW readings stored again under a later id.

    Two rows are the same reading when they come from the same block at the
    same stamp (a block is read once per stamp); their values may differ in
    the last digits.  Each later copy is listed with the lowest id of its
    reading and whether all its values equal that first copy's; such copies
    count twice in shift KPIs.  Copies are found by an aggregate (combined
    map-side) and a join back on the identity, so no group is gathered
    into one task.
    """
    raw, _, _ = _tables(spark, root)
    values = [*MEASURES, "estado_batelada"]
    first = F.min_by(F.struct(*values), "id")
    repeated = raw.groupBy(*READING_IDENTITY).agg(
        F.min("id").alias("first_id"), first.alias("first"),
        F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).drop("n")
    joined = join_on_keys(raw, repeated, READING_IDENTITY, null_safe=True)
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"first.{c}"))
    return joined.filter(F.col("id") > F.col("first_id")).select(
        "id", "first_id", "cozedor", "timestamp_utc",
        same.alias("same_values"))


def _impacted(curated: DataFrame, target: DataFrame) -> DataFrame:
    return kpis.impacted_groups(curated, kpi_mark(target))


def impacted_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups with CURATED rows above the KPI mark, and whether stored."""
    _, curated, target = _tables(spark, root)
    stored = target.select(*KPI_KEY).distinct().withColumn(
        "has_target_row", F.lit(True))
    joined = join_on_keys(_impacted(curated, target), stored, KPI_KEY,
                          how="left")
    return joined.select(*KPI_KEY, "new_rows", F.coalesce(
        "has_target_row", F.lit(False)).alias("has_target_row"))


def kpi_refresh_chunks(spark: SparkSession, root: str,
                       max_groups: int = DEFAULT_MAX_GROUPS) -> DataFrame:
    """Every impacted group with the chunk a capped refresh takes it in."""
    _, curated, target = _tables(spark, root)
    return kpis.group_chunks(_impacted(curated, target), max_groups).select(
        *KPI_KEY, "chunk")


def first_impacted_groups(spark: SparkSession, root: str,
                          max_groups: int = DEFAULT_MAX_GROUPS) -> DataFrame:
    """The first ``max_groups`` impacted groups in key order."""
    _, curated, target = _tables(spark, root)
    ranked = kpis.group_chunks(_impacted(curated, target), max_groups)
    return ranked.filter(F.col("chunk") == 1).select(
        *KPI_KEY, F.col("position").cast("int").alias("position"))


def impacted_group_rows(spark: SparkSession, root: str) -> DataFrame:
    """All CURATED rows, old and new, of the impacted groups."""
    _, curated, target = _tables(spark, root)
    return kpis.rows_of_groups(curated, _impacted(curated, target))


def kpi_rows_kept(spark: SparkSession, root: str) -> DataFrame:
    """KPI rows a refresh leaves untouched."""
    _, curated, target = _tables(spark, root)
    return kpis.without_groups(target, _impacted(curated, target))


def kpi_drift(spark: SparkSession, root: str) -> DataFrame:
    """Stored KPI rows against a recompute: current, stale, missing, orphan."""
    _, curated, target = _tables(spark, root)
    return kpis.kpi_drift(target, kpis.kpi_aggregates(curated))


def late_raw_readings(spark: SparkSession, root: str) -> DataFrame:
    """Pending RAW rows that fall into an already published shift group."""
    raw, curated, target = _tables(spark, root)
    pending = with_kpi_key(inc.pending_rows(raw, curated,
                                            _curated_mark(curated)))
    published = target.select(*KPI_KEY, F.to_date("data_processamento").alias(
        "__stamp_day"))
    joined = join_on_keys(pending.select("id", *KPI_KEY), published, KPI_KEY)
    return joined.select("id", *KPI_KEY, F.datediff(
        "__stamp_day", "data").cast("int").alias("lag_days"))


def export_manifest(spark: SparkSession, root: str, start=None, end=None
                    ) -> DataFrame:
    """Dates a CSV export would write and the rows of each date's file."""
    _, curated, _ = _tables(spark, root)
    return manifest_of(curated, start, end).select("data", "rows", "position")


def rebuild_shift_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the whole KPI table into a new target and read it back."""
    _, curated, _ = _tables(spark, root)
    return rebuild_job(spark, curated, scratch_path(spark, "kpi-rebuild"))


# Reference SQL: what each report returns, over the tables as views.
_CURATED_MARK = "(SELECT coalesce(max(id_raw), 0) FROM curated_readings)"
_KPI_MARK = "(SELECT coalesce(max(ultimo_raw_id), 0) FROM shift_kpi_target)"
_PENDING = f"""
SELECT r.* FROM raw_readings r
WHERE r.id > {_CURATED_MARK}
  AND NOT EXISTS (SELECT 1 FROM curated_readings c WHERE c.id_raw = r.id)"""
_IMPACTED = f"""
SELECT data, turno, fluxo, cozedor, count(*) AS new_rows
FROM curated_readings WHERE id_raw > {_KPI_MARK} GROUP BY ALL"""
_SAME_GROUP = ("t.data = g.data AND t.turno = g.turno AND t.fluxo = g.fluxo "
               "AND t.cozedor = g.cozedor")

HIGH_WATER_MARKS_SQL = f"""
SELECT 'curated' AS target, {_CURATED_MARK} AS mark
UNION ALL SELECT 'shift_kpis', {_KPI_MARK}
"""

PENDING_RAW_SQL = f"""
SELECT id, timestamp_utc, cozedor, row_number() OVER (ORDER BY id) AS position
FROM ({_PENDING})
"""

NEXT_RAW_BATCH_SQL = f"""
SELECT id, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position
FROM ({_PENDING}) QUALIFY position <= 120000
"""

SKIPPED_RAW_IDS_SQL = f"""
SELECT r.id, r.timestamp_utc, r.db_number, r.cozedor FROM raw_readings r
WHERE r.id <= {_CURATED_MARK}
  AND NOT EXISTS (SELECT 1 FROM curated_readings c WHERE c.id_raw = r.id)
"""

SCHEMA_CONTRACT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
    f"EXISTS (SELECT 1 FROM information_schema.columns i "
    f"WHERE i.table_name = '{table}' AND i.column_name IN "
    f"('{col}'{', ' + repr(COLUMN_ALIASES[table][col]) if col in COLUMN_ALIASES.get(table, {}) else ''})) AS present"
    for table, cols in REQUIRED_COLUMNS.items() for col in cols)

IMPACTED_GROUPS_SQL = f"""
SELECT g.*, EXISTS (SELECT 1 FROM shift_kpi_target t WHERE {_SAME_GROUP})
         AS has_target_row
FROM ({_IMPACTED}) g
"""

FIRST_IMPACTED_GROUPS_SQL = f"""
SELECT data, turno, fluxo, cozedor,
       CAST(row_number() OVER (ORDER BY data, turno, fluxo, cozedor)
            AS INTEGER) AS position
FROM ({_IMPACTED}) QUALIFY position <= 10000
"""

KPI_REFRESH_CHUNKS_SQL = f"""
SELECT data, turno, fluxo, cozedor,
       CAST(ceil(row_number() OVER (ORDER BY data, turno, fluxo, cozedor)
                 / 10000) AS INTEGER) AS chunk
FROM ({_IMPACTED})
"""

IMPACTED_GROUP_ROWS_SQL = f"""
SELECT t.* FROM curated_readings t
WHERE EXISTS (SELECT 1 FROM ({_IMPACTED}) g WHERE {_SAME_GROUP})
"""

KPI_ROWS_KEPT_SQL = f"""
SELECT t.* FROM shift_kpi_target t
WHERE NOT EXISTS (SELECT 1 FROM ({_IMPACTED}) g WHERE {_SAME_GROUP})
"""

KPI_DRIFT_SQL = f"""
WITH fresh AS (
  SELECT data, turno, fluxo, cozedor, {sql.kpi_select('id_raw')}
  FROM curated_readings GROUP BY ALL)
SELECT coalesce(s.data, f.data) AS data, coalesce(s.turno, f.turno) AS turno,
       coalesce(s.fluxo, f.fluxo) AS fluxo,
       coalesce(s.cozedor, f.cozedor) AS cozedor,
       CASE WHEN s.data IS NULL THEN 'missing'
            WHEN f.data IS NULL THEN 'orphan'
            WHEN s.qtd_registros IS NOT DISTINCT FROM f.qtd_registros
             AND s.ultimo_raw_id IS NOT DISTINCT FROM f.ultimo_raw_id
             AND {' AND '.join(f's.{c} IS NOT DISTINCT FROM f.{c}'
                               for c in MEAN_COLUMNS.values())}
            THEN 'current' ELSE 'stale' END AS status,
       s.qtd_registros AS stored_rows, f.qtd_registros AS actual_rows
FROM shift_kpi_target s FULL OUTER JOIN fresh f
  ON s.data = f.data AND s.turno = f.turno AND s.fluxo = f.fluxo
 AND s.cozedor = f.cozedor
"""

LATE_RAW_READINGS_SQL = f"""
SELECT p.id, p.data, p.turno, p.fluxo, p.cozedor,
       CAST(date_diff('day', p.data, CAST(t.data_processamento AS DATE))
            AS INTEGER) AS lag_days
FROM (SELECT id, CAST(timestamp_utc AS DATE) AS data,
             {sql.shift('timestamp_utc')} AS turno, fluxo, cozedor
      FROM ({_PENDING})) p
JOIN shift_kpi_target t
  ON t.data = p.data AND t.turno = p.turno AND t.fluxo = p.fluxo
 AND t.cozedor = p.cozedor
"""

EXPORT_MANIFEST_SQL = """
SELECT data, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY data) AS INTEGER) AS position
FROM curated_readings GROUP BY data
"""

_VALUES = [*MEASURES, "estado_batelada"]
DUPLICATE_RAW_READINGS_SQL = f"""
WITH g AS (SELECT db_number, timestamp_utc, min(id) AS first_id
           FROM raw_readings GROUP BY ALL HAVING count(*) > 1)
SELECT r.id, g.first_id, r.cozedor, r.timestamp_utc,
       {' AND '.join(f'r.{c} IS NOT DISTINCT FROM f.{c}' for c in _VALUES)}
         AS same_values
FROM raw_readings r
JOIN g ON r.db_number = g.db_number AND r.timestamp_utc = g.timestamp_utc
JOIN raw_readings f ON f.id = g.first_id
WHERE r.id > g.first_id
"""
