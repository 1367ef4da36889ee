"""Date, time-of-day text and work-shift expressions for naive UTC stamps.

Shifts are compared on microseconds since midnight, so fractions of a
second fall on the right side of a bound (14:00:00.5 is after 14:00:00).
Dates and times come straight from the stored TIMESTAMP_NTZ value; no time
zone is applied.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_SECOND = 1_000_000


def _us(hh: int, mm: int, ss: int, frac_us: int = 0) -> int:
    return ((hh * 60 + mm) * 60 + ss) * _US_PER_SECOND + frac_us


@dataclass(frozen=True)
class ShiftCalendar:
    """Inclusive time-of-day ranges, in microseconds, for named shifts.

    A time that falls in no range gets ``other`` (the night shift), and so
    does a NULL time.
    """

    ranges: tuple[tuple[str, int, int], ...]
    other: str = "C"


# The plant's calendar: A from 06:00:00 to 14:00:00 and B from 14:01:00 to
# 22:00:00, both inclusive; everything else is C.  Times strictly between
# 14:00:00 and 14:01:00 therefore fall into C.
DEFAULT_SHIFTS = ShiftCalendar((
    ("A", _us(6, 0, 0), _us(14, 0, 0)),
    ("B", _us(14, 1, 0), _us(22, 0, 0)),
))

# A calendar without that gap: B starts right after 14:00:00.
GAPLESS_SHIFTS = ShiftCalendar((
    ("A", _us(6, 0, 0), _us(14, 0, 0)),
    ("B", _us(14, 0, 0, 1), _us(22, 0, 0)),
))


def micros_of_day(ts: Column | str) -> Column:
    """Microseconds since midnight of a TIMESTAMP_NTZ value."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    whole = F.hour(ts).cast("long") * 3600 + F.minute(ts) * 60
    return whole * _US_PER_SECOND + (
        F.date_part(F.lit("SECOND"), ts) * _US_PER_SECOND).cast("long")


def micros_between(earlier: Column, later: Column) -> Column:
    """Microseconds from one TIMESTAMP_NTZ value to another, in any zone."""
    days = F.datediff(F.to_date(later), F.to_date(earlier)).cast("long")
    return (days * 86_400 * _US_PER_SECOND + micros_of_day(later)
            - micros_of_day(earlier))


EPOCH = "1970-01-01 00:00:00"


def to_micros(ts: Column) -> Column:
    """Microseconds from the start of 1970 to a TIMESTAMP_NTZ value."""
    return micros_between(F.lit(EPOCH).cast("timestamp_ntz"), ts)


def from_micros(us: Column) -> Column:
    """The TIMESTAMP_NTZ value that :func:`to_micros` gives ``us`` for."""
    return F.lit(EPOCH).cast("timestamp_ntz") + us * F.expr(
        "INTERVAL '0.000001' SECOND")


def reading_time(date: Column | str, hora: Column | str) -> Column:
    """Date and time-of-day text as one stamp; NULL if either is missing."""
    return F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit(" "), hora).try_cast(
        "timestamp_ntz")


def reading_date(ts: Column | str) -> Column:
    """Calendar date of a naive UTC stamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(ts)


def shift_of(ts: Column | str, calendar: ShiftCalendar = DEFAULT_SHIFTS
             ) -> Column:
    """Work shift of a stamp under ``calendar``; NULL stamps get ``other``."""
    us = micros_of_day(ts)
    expr = None
    for name, lo, hi in calendar.ranges:
        cond = us.between(F.lit(lo), F.lit(hi))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(
            cond, F.lit(name))
    return expr.otherwise(F.lit(calendar.other))


def time_text(ts: Column | str) -> Column:
    """Time of day as ``HH:MM:SS``, plus ``.ffffff`` only when non-zero."""
    us = micros_of_day(ts)
    seconds = F.floor(us / _US_PER_SECOND).cast("long")
    frac = (us % _US_PER_SECOND).cast("long")
    hms = F.format_string(
        "%02d:%02d:%02d", (seconds / 3600).cast("long"),
        ((seconds % 3600) / 60).cast("long"), seconds % 60)
    return F.when(frac == 0, hms).otherwise(
        F.concat(hms, F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
