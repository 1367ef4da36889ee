"""Joins against key tables whose size is checked before broadcasting.

Key tables (impacted groups, per-file headers, per-group statistics) are
usually tiny, but their size grows with the data.  They are broadcast only
after a bounded count proves them small; past the bound the join stays a
shuffle join, where adaptive execution can still split skewed keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest key table sent to every task: at most this many rows, and at most
# this many bytes by a conservative estimate of the row width.
BROADCAST_MAX_ROWS = 500_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024

# Bytes assumed per value when estimating a row's width.
_FIXED_WIDTH = 8
_TEXT_WIDTH = 32
_COLLECTION_ITEMS = 16


def estimated_row_bytes(schema: T.StructType) -> int:
    """A generous width estimate for one row of ``schema``."""
    def width(dtype: T.DataType) -> int:
        if isinstance(dtype, T.StructType):
            return sum(width(f.dataType) for f in dtype.fields)
        if isinstance(dtype, T.ArrayType):
            return _COLLECTION_ITEMS * width(dtype.elementType)
        if isinstance(dtype, T.MapType):
            return _COLLECTION_ITEMS * (width(dtype.keyType)
                                        + width(dtype.valueType))
        if isinstance(dtype, (T.StringType, T.BinaryType)):
            return _TEXT_WIDTH
        return _FIXED_WIDTH
    return max(width(schema), 1)


def checked_broadcast(small: DataFrame, max_rows: int | None = None
                      ) -> DataFrame:
    """``small`` with a broadcast hint if a bounded count proves it small.

    The bound is ``max_rows``, or else the rows that fit the byte budget at
    the estimated row width (never more than ``BROADCAST_MAX_ROWS``).  The
    count stops one row past the bound.  Key tables come from pruned scans
    or aggregates, so computing one again for the join is cheap, and
    nothing stays cached after the job (micro-batches would otherwise pile
    up cached tables).
    """
    if max_rows is None:
        max_rows = min(BROADCAST_MAX_ROWS, BROADCAST_MAX_BYTES
                       // estimated_row_bytes(small.schema))
    rows = small.limit(max_rows + 1).count()
    return F.broadcast(small) if rows <= max_rows else small


def join_on_keys(big: DataFrame, small: DataFrame, keys: list[str],
                 how: str = "inner", null_safe: bool = False,
                 max_rows: int | None = None) -> DataFrame:
    """Join ``big`` to a key table ``small`` on ``keys``.

    The key columns appear once in the result, taken from ``big``.  With
    ``null_safe`` a NULL key matches a NULL key, as a grouping does.
    """
    small = checked_broadcast(small, max_rows)
    if not null_safe:
        return big.join(small, on=keys, how=how)
    renamed = small.select(*[F.col(c).alias(f"__k_{c}") for c in keys],
                           *[c for c in small.columns if c not in keys])
    cond = reduce(lambda a, b: a & b,
                  [big[c].eqNullSafe(renamed[f"__k_{c}"]) for c in keys])
    joined = big.join(renamed, on=cond, how=how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"__k_{c}" for c in keys])
