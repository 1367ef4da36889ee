"""Lake-side transforms: landed text lines -> BRONZE fields -> SILVER -> gold.

Exported files arrive as text lines keyed by object path.  Each file carries
its own header, which may differ from file to file in case, surrounding
white space, order and optional columns, so values are matched to names per
file: the header table (one row per file) records where each wanted column
sits in that file, it is joined to the lines with a size-checked broadcast,
and each line is split once and read by those positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vacupan.functions.names import (
    date_in_name, gold_name, safe_name, silver_name,
)
from vacupan.functions.numeric import clean_measure
from vacupan.operators.joins import join_on_keys
from vacupan.schemas import GOLD_WANTED, MEASURES, SILVER_COLUMNS

SEP = ";"
LANDED_SUFFIX = ".csv"


class LakeInputError(ValueError):
    """Landed files that cannot be processed (name clash, no date column)."""


def _strip_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def landed_lines(lines: DataFrame, suffix: str = LANDED_SUFFIX,
                 drop_copies: bool = False) -> DataFrame:
    """Lines of files that land, with ``source_file`` and one trailing CR cut.

    Only paths ending in ``suffix`` (case-sensitive) land.  A listing holds
    each (path, line number) once; when one may repeat lines, pass
    ``drop_copies`` to keep one row per (path, line number), at the cost of
    a shuffle of every line.
    """
    landing = lines.filter(F.col("path").endswith(suffix))
    if drop_copies:
        landing = landing.dropDuplicates(["path", "line_no"])
    return (landing
            .select("path", safe_name("path").alias("source_file"),
                    F.col("line_no").cast("int").alias("line_no"),
                    _strip_cr(F.col("line")).alias("line")))


def normalize_name(name: Column) -> Column:
    """Header name trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def normalize_headers(df: DataFrame) -> DataFrame:
    """``df`` with its column names trimmed and lower-cased."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def drop_if_present(df: DataFrame, names: list[str] | None = None
                    ) -> DataFrame:
    """``df`` without the surrogate id and original date, where present."""
    names = ["id", "data"] if names is None else names
    return df.drop(*[c for c in names if c in df.columns])


# Normalised column names the SILVER rows are read from.
FIELD_NAMES = ["hora", "turno", "fluxo", "cozedor", *MEASURES,
               "estado_batelada", "id_raw", "data", "data_ref"]


def _position(name: str) -> str:
    return f"__at_{name}"


def _line_fields(landed: DataFrame) -> Column:
    """Fields of a landed line, or those its reader already found in it."""
    return F.col("values") if "values" in landed.columns else F.split("line", SEP, -1)


def file_headers(landed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per landed file: raw header names and normalised ``columns``.

    ``date_column`` is ``data_ref`` when the file has it, else ``data``,
    else NULL; ``has_turno`` tells whether shift is among the columns.
    ``__at_<name>`` holds the 1-based position of each wanted column in
    the file's header, 0 when the file lacks it; ``extra`` names more of them.
    """
    header = landed.filter(F.col("line_no") == 1)
    raw = _line_fields(landed)
    cols = F.transform(raw, normalize_name)
    out = header.select("path", "source_file", raw.alias("raw_names"),
                        cols.alias("columns"))
    out = out.select("*", *[F.array_position("columns", n).cast("int").alias(
        _position(n)) for n in [*FIELD_NAMES, *(extra or [])]])
    return out.withColumn(
        "date_column",
        F.when(F.array_contains("columns", "data_ref"), F.lit("data_ref"))
        .when(F.array_contains("columns", "data"), F.lit("data"))
        .otherwise(F.lit(None).cast("string"))
    ).withColumn("has_turno", F.array_contains("columns", "turno"))


def check_unique_names(landed_headers: DataFrame) -> None:
    """Fail when two landed paths share one safe name (they would overwrite)."""
    clashes = (landed_headers.groupBy("source_file")
               .agg(F.count_distinct("path").alias("paths"),
                    F.sort_array(F.collect_set("path")).alias("which"))
               .filter(F.col("paths") > 1).limit(20).collect())
    if clashes:
        detail = "; ".join(f"{r['source_file']}: {r['which']}" for r in clashes)
        raise LakeInputError(f"landed files share a safe name: {detail}")


def check_date_columns(headers: DataFrame) -> None:
    """Fail naming the columns found when a file has no date column."""
    bad = (headers.filter(F.col("date_column").isNull())
           .select("source_file", F.array_compact("columns").alias("columns"))
           .limit(20).collect())
    if bad:
        detail = "; ".join(f"{r['source_file']} has {list(r['columns'])}"
                           for r in bad)
        raise LakeInputError(
            f"no 'data_ref' or 'data' column in landed file(s): {detail}")


def _zip_map(names: Column, values: Column) -> Column:
    """Map of header name -> field at the same position (NULL if missing)."""
    return F.map_from_entries(F.transform(
        names, lambda n, i: F.struct(n.alias("key"),
                                     F.get(values, i).alias("value"))))


def data_fields(landed: DataFrame, headers: DataFrame, normalized: bool,
                extra: list[str] | None = None) -> DataFrame:
    """Data lines (after the header) with their fields matched to names.

    With ``normalized`` each line is split once into ``values`` and comes
    with the positions of the wanted columns in its file (read them with
    :func:`field`).  Otherwise ``fields`` maps the header names exactly as
    written to the line's values.  Values are never trimmed.  The text of
    each ``extra`` column comes along under its name, exactly as it is.
    """
    data = landed.filter(F.col("line_no") > 1)
    if not normalized:
        joined = join_on_keys(data, headers.select("source_file", "raw_names"),
                              ["source_file"])
        values = F.split(F.col("line"), SEP, -1)
        return joined.select("source_file", "line_no", _zip_map(
            F.col("raw_names"), values).alias("fields"))
    extra = extra or []
    positions = [_position(n) for n in [*FIELD_NAMES, *extra]]
    joined = join_on_keys(
        data, headers.select("source_file", "date_column", *positions),
        ["source_file"])
    # A line is split where its row is made. As a plain column, Spark would
    # put the split into every expression that reads a field.
    values = F.explode(F.array(_line_fields(landed))).alias("values")
    return joined.select("source_file", "line_no", "date_column", *positions, values).select(
        "*", *[_text(n).alias(n) for n in extra])


def _text(name: str) -> Column:
    return _text_at(F.col(_position(name)))


def _text_at(position: Column) -> Column:
    # Outside the array, as for a column that the file lacks, this is NULL.
    return F.get(F.col("values"), position - 1)


def _filled(position: Column) -> Column:
    return F.nullif(_text_at(position), F.lit(""))


def field(name: str) -> Column:
    """Text of column ``name`` in a line from :func:`data_fields`; '' is NULL."""
    return _filled(F.col(_position(name)))


def parse_date(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Date text to DATE; empty gives NULL and unparseable text fails."""
    parsed = F.to_date(text, fmt)
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(
        F.concat(F.lit("unparseable date text: "), text))).otherwise(parsed)


def silver_rows(fields: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed SILVER rows from normalised fields; rows without cooker drop out.

    ``data_ref`` comes from the file's ``data_ref`` column when it has one
    (even where that field is empty), else from ``data``.  Missing columns
    are NULL; ``nan`` parses as NaN.  Unparseable date text fails, also on
    rows that would drop out.  ``keep`` names extra columns to carry.
    """
    at = F.when(F.col("date_column") == "data_ref", F.col(_position("data_ref"))
                ).otherwise(F.col(_position("data")))
    date_text = _filled(at)
    # The date is checked in the filter itself: Spark moves filters forward,
    # so a later check would not see the rows without a cooker.
    unreadable = date_text.isNotNull() & F.try_to_date(date_text, "yyyy-MM-dd").isNull()
    known = F.when(unreadable, F.raise_error(F.concat(
        F.lit("unparseable date text: "), date_text)).cast("boolean")).otherwise(
        field("cozedor").cast("double").isNotNull())
    # Numbers are converted together, as one array made once per row: with code for
    # each of them the JVM gets a method too long to compile, which runs far slower.
    counts = ["fluxo", "cozedor", "estado_batelada"]
    numbers = [*counts, *MEASURES]
    typed = fields.filter(known).select(
        field("hora").alias("hora"),
        field("turno").alias("turno"),
        F.explode(F.array(F.array(*[field(n) for n in numbers]).cast("array<double>"))).alias(
            "numbers"),
        field("id_raw").cast("long").alias("id_raw"),
        parse_date(date_text).alias("data_ref"),
        "source_file", *(keep or []),
    ).select("*", *[F.col("numbers")[i].cast("int" if n in counts else "double").alias(n)
                    for i, n in enumerate(numbers)])
    return (typed.withColumn("ano", F.year("data_ref"))
            .withColumn("mes", F.month("data_ref"))
            .withColumn("dia", F.dayofmonth("data_ref"))
            .select(*SILVER_COLUMNS, *(keep or [])))


def dropped_lines(fields: DataFrame) -> DataFrame:
    """Data lines that carry no cooker number and never reach SILVER."""
    return fields.filter(field("cozedor").isNull()).select(
        "source_file", "line_no")


def file_names(landed_headers: DataFrame) -> DataFrame:
    """Names a landed file takes through the lake, and the date it carries."""
    return landed_headers.select(
        "path", "source_file",
        silver_name("source_file").alias("silver_name"),
        gold_name(silver_name("source_file")).alias("gold_name"),
        date_in_name("source_file").alias("file_date"))


def qualifying_files(source_file: Column, last_day, lookback_days: int = 0
                     ) -> Column:
    """Files dated after ``last_day - lookback_days``; undated files never."""
    floor = F.date_sub(F.lit(last_day).cast("date"), lookback_days)
    file_date = date_in_name(source_file)
    return file_date.isNotNull() & (file_date > floor)


_GRAIN = ["source_file", "cozedor", "turno", "ano", "mes", "dia"]


def lake_gold(silver: DataFrame, wanted: list[str] | None = None,
              carry: list[str] | None = None) -> DataFrame:
    """Readings with per-cooker brix statistics within each source file.

    ``brix_media_cozedor`` is the mean brix of the cooker in the file,
    ``brix_media_turno`` the same within the shift (NULL for a NULL shift),
    ``kpi_producao`` the number of brix values of the cooker on that day in
    the file (NULL for a NULL date).  Means and counts skip NULL and NaN.

    The statistics come from one partial aggregate at the finest grain
    (file, cooker, shift, day); the three scopes are summed over that small
    table (a handful of rows per file and cooker) and joined back to the
    readings.  A window over the readings themselves would put a hot cooker
    or file into a single task; this plan never does.  ``carry`` names
    extra columns to keep (the source file, for partitioned writes).
    """
    wanted = GOLD_WANTED if wanted is None else wanted
    keep = [c for c in wanted if c in silver.columns]
    rows = silver.withColumn("__brix", clean_measure("brix"))
    fine = rows.groupBy(*_GRAIN).agg(F.sum("__brix").alias("s"),
                                     F.count("__brix").alias("n"))
    cooker = Window.partitionBy("source_file", "cozedor")
    shift = Window.partitionBy("source_file", "cozedor", "turno")
    day = Window.partitionBy("source_file", "cozedor", "ano", "mes", "dia")
    stats = fine.select(
        *_GRAIN,
        F.sum("s").over(cooker).alias("sc"), F.sum("n").over(cooker).alias("nc"),
        F.sum("s").over(shift).alias("st"), F.sum("n").over(shift).alias("nt"),
        F.sum("n").over(day).alias("nd"))
    joined = join_on_keys(rows, stats, _GRAIN, null_safe=True)
    return joined.select(
        *keep, *(carry or []),
        _mean("sc", "nc").alias("brix_media_cozedor"),
        F.when(F.col("turno").isNotNull(), _mean("st", "nt")).alias(
            "brix_media_turno"),
        F.when(F.col("ano").isNotNull(), F.col("nd")).cast("long").alias(
            "kpi_producao"))


def _mean(total: str, count: str) -> Column:
    """total / count, NULL when there is no value."""
    return F.when(F.col(count) > 0, F.col(total) / F.col(count))
