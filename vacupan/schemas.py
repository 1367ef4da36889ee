"""Table contracts: column names, Spark schemas and the required-column gate.

Column names are the plant's own (Portuguese) and form the data contract:
``cozedor`` cooker, ``fluxo`` production line, ``turno`` work shift,
``data``/``hora`` date and time of day, ``estado_batelada`` batch state code,
``qtd_registros`` reading count, ``ultimo_raw_id`` highest RAW id included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The eight process measures of a reading, in frame order.
MEASURES = [
    "temperatura", "pressao_vacuo", "brix", "nivel",
    "vazao_vapor", "vazao_alimentacao", "pureza", "condensado",
]

# Shift-KPI mean column for each measure, in the KPI table's order.
MEAN_COLUMNS = {
    "temperatura": "temperatura_media",
    "pressao_vacuo": "pressao_vacuo_media",
    "brix": "brix_medio",
    "nivel": "nivel_medio",
    "vazao_vapor": "vazao_vapor_media",
    "vazao_alimentacao": "vazao_alimentacao_media",
    "pureza": "pureza_media",
    "condensado": "condensado_medio",
}

# Grouping key of the shift KPIs.
KPI_KEY = ["data", "turno", "fluxo", "cozedor"]

FRAME_COLUMNS = ["timestamp_utc", "db_number", "payload"]

RAW_COLUMNS = [
    "id", "timestamp_utc", "db_number", "fluxo", "cozedor",
    "temperatura", "pressao_vacuo", "brix", "nivel", "vazao_vapor",
    "vazao_alimentacao", "estado_batelada", "pureza", "condensado",
]

CURATED_COLUMNS = [
    "id", "data", "hora", "turno", "fluxo", "cozedor",
    "temperatura", "pressao_vacuo", "brix", "nivel", "vazao_vapor",
    "vazao_alimentacao", "estado_batelada", "pureza", "condensado", "id_raw",
]

KPI_COLUMNS = [
    "id", "data", "turno", "fluxo", "cozedor", "qtd_registros",
    *MEAN_COLUMNS.values(), "ultimo_raw_id", "data_processamento",
]

SILVER_COLUMNS = [
    "hora", "turno", "fluxo", "cozedor", *MEASURES[:6], "estado_batelada",
    "pureza", "condensado", "id_raw", "data_ref", "ano", "mes", "dia",
    "source_file",
]

# Lake gold keeps these reading columns, in this order, when they exist.
# "pressao" is the name the lake job asks for; the readings call the
# column "pressao_vacuo", so pressure is left out unless a caller passes
# its own list.
GOLD_WANTED = ["ano", "mes", "dia", "hora", "turno", "cozedor", "brix",
               "temperatura", "pressao"]

GOLD_COLUMNS = ["ano", "mes", "dia", "hora", "turno", "cozedor", "brix",
                "temperatura", "brix_media_cozedor", "brix_media_turno",
                "kpi_producao"]


FRAME_SCHEMA = T.StructType([
    T.StructField("timestamp_utc", T.TimestampNTZType()),
    T.StructField("db_number", T.IntegerType()),
    T.StructField("payload", T.BinaryType()),
])

_D = T.DoubleType()
_MEASURE_FIELDS = {m: T.StructField(m, _D) for m in MEASURES}

RAW_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("timestamp_utc", T.TimestampNTZType()),
    T.StructField("db_number", T.IntegerType()),
    T.StructField("fluxo", T.IntegerType()),
    T.StructField("cozedor", T.IntegerType()),
    *[_MEASURE_FIELDS[m] for m in MEASURES[:6]],
    T.StructField("estado_batelada", T.IntegerType()),
    _MEASURE_FIELDS["pureza"], _MEASURE_FIELDS["condensado"],
])

CURATED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("data", T.DateType()),
    T.StructField("hora", T.StringType()),
    T.StructField("turno", T.StringType()),
    T.StructField("fluxo", T.IntegerType()),
    T.StructField("cozedor", T.IntegerType()),
    *[_MEASURE_FIELDS[m] for m in MEASURES[:6]],
    T.StructField("estado_batelada", T.IntegerType()),
    _MEASURE_FIELDS["pureza"], _MEASURE_FIELDS["condensado"],
    T.StructField("id_raw", T.LongType()),
])

KPI_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("data", T.DateType()),
    T.StructField("turno", T.StringType()),
    T.StructField("fluxo", T.IntegerType()),
    T.StructField("cozedor", T.IntegerType()),
    T.StructField("qtd_registros", T.LongType()),
    *[T.StructField(c, _D) for c in MEAN_COLUMNS.values()],
    T.StructField("ultimo_raw_id", T.LongType()),
    T.StructField("data_processamento", T.TimestampNTZType()),
])

SILVER_SCHEMA = T.StructType([
    T.StructField("hora", T.StringType()),
    T.StructField("turno", T.StringType()),
    T.StructField("fluxo", T.IntegerType()),
    T.StructField("cozedor", T.IntegerType()),
    *[_MEASURE_FIELDS[m] for m in MEASURES[:6]],
    T.StructField("estado_batelada", T.IntegerType()),
    _MEASURE_FIELDS["pureza"], _MEASURE_FIELDS["condensado"],
    T.StructField("id_raw", T.LongType()),
    T.StructField("data_ref", T.DateType()),
    T.StructField("ano", T.IntegerType()),
    T.StructField("mes", T.IntegerType()),
    T.StructField("dia", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
])

# Columns each database-side stage requires, by table.  RAW may carry the
# block number as "db" (the collector's own name) instead of "db_number".
REQUIRED_COLUMNS = {
    "raw_readings": RAW_COLUMNS,
    "curated_readings": CURATED_COLUMNS,
    "shift_kpi_target": KPI_COLUMNS,
}
COLUMN_ALIASES = {"raw_readings": {"db_number": "db"}}


class MissingColumnsError(ValueError):
    """A table lacks columns its stage requires."""

    def __init__(self, table: str, missing: list[str]):
        self.table = table
        self.missing = sorted(missing)
        super().__init__(
            f"table {table} is missing required columns: {self.missing}")


def missing_columns(columns: list[str], table: str,
                    required: list[str] | None = None) -> list[str]:
    """Required names absent from ``columns`` (case-sensitive), sorted."""
    required = REQUIRED_COLUMNS[table] if required is None else required
    present = set(columns)
    aliases = COLUMN_ALIASES.get(table, {})
    return sorted(c for c in required
                  if c not in present and aliases.get(c) not in present)


def require_columns(df: DataFrame, table: str,
                    required: list[str] | None = None) -> DataFrame:
    """Gate a stage on its table contract; extra columns and types pass.

    Raises :class:`MissingColumnsError` naming the table and the sorted
    missing names.  Runs no Spark job: only the schema is inspected.  A RAW
    table that names the block ``db`` is returned with it renamed.
    """
    missing = missing_columns(df.columns, table, required)
    if missing:
        raise MissingColumnsError(table, missing)
    for canonical, alias in COLUMN_ALIASES.get(table, {}).items():
        if canonical not in df.columns and alias in df.columns:
            df = df.withColumnRenamed(alias, canonical)
    return df

# Live shift KPIs kept straight from frames: no RAW ids are involved.
FRAME_KPI_COLUMNS = [*KPI_KEY, "qtd_registros", *MEAN_COLUMNS.values()]
FRAME_KPI_SCHEMA = T.StructType([
    f for f in KPI_SCHEMA.fields if f.name in FRAME_KPI_COLUMNS])
