"""Controller block numbers, production lines and cooker numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The controller blocks that are polled: line 1 cookers in 101-105 and
# line 2 cookers in 201-205.
GOOD_BLOCKS = [101, 102, 103, 104, 105, 201, 202, 203, 204, 205]

# Line 2 cookers are numbered after line 1's five.
LINE2_OFFSET = 5


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def block_line(db_number: Column | str) -> Column:
    """Line 1 for blocks below 200, else line 2."""
    return F.when(_c(db_number) < 200, F.lit(1)).otherwise(F.lit(2))


def block_cooker(db_number: Column | str) -> Column:
    """Plant-wide cooker number 1-10: block mod 100, plus 5 on line 2."""
    db = _c(db_number)
    return (db % 100 + F.when(db < 200, F.lit(0)).otherwise(
        F.lit(LINE2_OFFSET))).cast("int")


def global_cooker(fluxo: Column | str, cozedor: Column | str,
                  offset: int = LINE2_OFFSET) -> Column:
    """Renumber a line-local cooker plant-wide by adding ``offset`` on line 2."""
    return F.when(_c(fluxo) == 2, _c(cozedor) + F.lit(offset)).otherwise(
        _c(cozedor)).cast("int")
