"""Column expressions built only from Spark's built-in functions.

Everything here returns a :class:`pyspark.sql.Column`, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from vacupan.functions.clock import (
    DEFAULT_SHIFTS, GAPLESS_SHIFTS, ShiftCalendar, micros_of_day, reading_date,
    shift_of, time_text,
)
from vacupan.functions.names import (
    base_name, date_in_name, gold_name, safe_name, silver_name,
)
from vacupan.functions.numeric import (
    clean_measure, float32_at, int16_at, processing_stamp, round3,
)
from vacupan.functions.units import (
    GOOD_BLOCKS, block_cooker, block_line, global_cooker,
)

__all__ = [
    "DEFAULT_SHIFTS", "GAPLESS_SHIFTS", "ShiftCalendar", "micros_of_day",
    "reading_date", "shift_of", "time_text", "base_name", "date_in_name",
    "gold_name", "safe_name", "silver_name", "clean_measure", "float32_at",
    "int16_at", "processing_stamp", "round3", "GOOD_BLOCKS", "block_cooker",
    "block_line", "global_cooker",
]
