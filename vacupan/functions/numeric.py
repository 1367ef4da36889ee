"""Numeric expressions: frame field decoding, NaN handling and rounding.

Frame payloads hold big-endian IEEE 754 float32 values and one int16.
Spark has no bit-cast from binary to float, so the fields are rebuilt from
their unsigned words with exact arithmetic: for a word ``u`` with exponent
``e = (u >> 23) & 255`` and mantissa ``m = u & 0x7FFFFF`` the value is
``±(m + 2^23) * 2^(e - 150)``, ``±m * 2^-149`` when ``e = 0``, and infinity
or NaN when ``e = 255``.  Powers of two are exact in double, so every
float32 widens exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _unsigned_word(payload: Column, offset: int, size: int) -> Column:
    """Unsigned big-endian integer of ``size`` bytes at ``offset``."""
    chunk = F.substring(payload, offset + 1, size)
    return F.conv(F.hex(chunk), 16, 10).cast("long")


def word_at(payload_hex: Column | str, offset: int, size: int) -> Column:
    """Unsigned word of ``size`` bytes at ``offset``, from the payload's hex."""
    text = F.substring(_c(payload_hex), 2 * offset + 1, 2 * size)
    return F.conv(text, 16, 10).cast("long")


def float32_at(payload: Column | str, offset: int) -> Column:
    """Big-endian float32 at ``offset`` of a binary column, as double."""
    return float32_of_word(_unsigned_word(_c(payload), offset, 4))


def float32_of_word(word: Column | str) -> Column:
    """The float32 whose bit pattern is the unsigned 32-bit ``word``.

    Takes a column reference so that the word is computed once per row
    even though the formula reads it several times.
    """
    u = _c(word)
    sign = F.lit(1.0) - F.shiftright(u, 31).cast("double") * F.lit(2.0)
    exponent = F.shiftright(u, 23).bitwiseAND(F.lit(255))
    mantissa = u.bitwiseAND(F.lit(0x7FFFFF))
    magnitude = (
        F.when(exponent == 0, mantissa * F.lit(2.0 ** -149))
        .when(exponent == 255, F.when(mantissa == 0, F.lit(float("inf")))
              .otherwise(F.lit(float("nan"))))
        .otherwise((mantissa + F.lit(1 << 23))
                   * F.pow(F.lit(2.0), exponent - 150)))
    # NaN stays NaN under the sign; -0.0 and -inf come out signed.
    return sign * magnitude


def int16_at(payload: Column | str, offset: int) -> Column:
    """Big-endian signed int16 at ``offset`` of a binary column."""
    return int16_of_word(_unsigned_word(_c(payload), offset, 2))


def int16_of_word(word: Column | str) -> Column:
    """Signed value of an unsigned 16-bit ``word``."""
    u = _c(word)
    return F.when(u >= 32768, u - 65536).otherwise(u).cast("int")


def clean_measure(col: Column | str) -> Column:
    """The value with NaN turned into NULL, so aggregates skip both."""
    c = _c(col)
    return F.nanvl(c, F.lit(None).cast("double"))


def round3(col: Column | str) -> Column:
    """Round to 3 places, halves away from zero."""
    return F.round(_c(col), 3)


def processing_stamp(now=None) -> Column:
    """Naive UTC stamp to the whole second: query time, or ``now`` if given.

    The current instant is converted to UTC wall-clock time explicitly, so
    the stamp does not depend on the session's time zone.
    """
    if now is not None:
        return F.lit(now).cast("timestamp_ntz")
    utc = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    return F.date_trunc("second", utc).cast("timestamp_ntz")
