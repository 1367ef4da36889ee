"""File-name expressions: base names, safe names and the date in a name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters allowed in a landed file name; any other becomes "_".
UNSAFE_CHARS = r"[^a-zA-Z0-9_.-]"
SAFE_NAME = r"^[a-zA-Z0-9_.-]*+\z"
# The first calendar date written as dddd-dd-dd in a name.
NAME_DATE = r"(\d{4}-\d{2}-\d{2})"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def base_name(path: Column | str) -> Column:
    """Text after the last "/"."""
    return F.substring_index(_c(path), "/", -1)


def safe_name(path: Column | str) -> Column:
    """Base name with every character outside [a-zA-Z0-9_.-] turned into _."""
    name = base_name(path)
    # Looking for characters to replace takes far longer than seeing that there are none.
    return F.when(name.rlike(SAFE_NAME), name).otherwise(
        F.regexp_replace(name, UNSAFE_CHARS, "_"))


def silver_name(source_file: Column | str) -> Column:
    """SILVER file name of a landed CSV: ".csv" becomes ".parquet"."""
    return F.replace(_c(source_file), F.lit(".csv"), F.lit(".parquet"))


def gold_name(silver: Column | str) -> Column:
    """Gold file name of a SILVER file: ".parquet" becomes "_gold.parquet"."""
    return F.replace(_c(silver), F.lit(".parquet"), F.lit("_gold.parquet"))


def date_in_name(name: Column | str) -> Column:
    """First dddd-dd-dd in the name as a date; NULL when there is none.

    An impossible date such as 2026-13-45 fails the query, as a file that
    claims a date it cannot hold is a naming error to fix, not to skip.
    """
    text = F.regexp_extract(_c(name), NAME_DATE, 1)
    return F.when(text == "", F.lit(None).cast("date")).otherwise(
        F.to_date(text, "yyyy-MM-dd"))
