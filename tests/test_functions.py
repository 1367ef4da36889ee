"""Column expressions: shift calendar, time text, frame fields, names."""

from __future__ import annotations

import datetime as dt
import random
import struct

from pyspark.sql import functions as F

from vacupan.functions import (
    GAPLESS_SHIFTS, block_cooker, block_line, date_in_name, float32_at,
    global_cooker, int16_at, safe_name, shift_of, time_text,
)


def _ts(text):
    return dt.datetime.fromisoformat(f"2026-06-12 {text}") if text else None


SHIFT_EDGES = {
    "A": ["06:00:00", "14:00:00"],
    "B": ["14:01:00", "22:00:00"],
    "C": ["00:00:00", "05:59:59.999999", "14:00:00.000001",
          "14:00:59.999999", "22:00:00.000001", "23:59:59.999999", None],
}


def test_shift_edges(spark):
    rows = [(shift, _ts(t)) for shift, times in SHIFT_EDGES.items()
            for t in times]
    df = spark.createDataFrame(rows, "want string, ts timestamp_ntz")
    got = df.select("want", shift_of("ts").alias("got")).collect()
    assert all(r["want"] == r["got"] for r in got), got


def test_gapless_calendar_puts_the_gap_minute_in_b(spark):
    df = spark.createDataFrame([(_ts("14:00:00.000001"),), (_ts("14:00:30"),),
                                (_ts("14:00:00"),)], "ts timestamp_ntz")
    got = [r[0] for r in df.select(shift_of("ts", GAPLESS_SHIFTS)).collect()]
    assert got == ["B", "B", "A"]


def test_time_text_keeps_fraction_only_when_non_zero(spark):
    df = spark.createDataFrame([(_ts("05:04:03"),), (_ts("14:00:00.5"),),
                                (_ts("23:59:59.000001"),)], "ts timestamp_ntz")
    got = [r[0] for r in df.select(time_text("ts")).collect()]
    assert got == ["05:04:03", "14:00:00.500000", "23:59:59.000001"]


def test_float32_decoding_matches_struct(spark):
    rng = random.Random(7)
    words = [0, 0x80000000, 0x00000001, 0x807FFFFF, 0x7F800000, 0xFF800000,
             0x7FC00000, 0x3DCCCCCD, 0x42830000, 0xBF400000, 0x7F7FFFFF]
    words += [rng.getrandbits(32) for _ in range(2000)]
    payloads = [(struct.pack(">I", w),) for w in words]
    df = spark.createDataFrame(payloads, "payload binary")
    got = [r[0] for r in df.select(float32_at("payload", 0)).collect()]
    for w, value in zip(words, got):
        want = struct.unpack(">f", struct.pack(">I", w))[0]
        if want != want:
            assert value != value
        else:
            assert value == want, hex(w)


def test_int16_decoding_matches_struct(spark):
    values = [0, 1, -1, 32767, -32768, 3, -2]
    df = spark.createDataFrame([(struct.pack(">h", v),) for v in values],
                               "payload binary")
    got = [r[0] for r in df.select(int16_at("payload", 0)).collect()]
    assert got == values


def test_block_numbering(spark):
    df = spark.createDataFrame([(b,) for b in (101, 105, 201, 205)],
                               "db int")
    got = df.select(block_line("db"), block_cooker("db")).collect()
    assert [tuple(r) for r in got] == [(1, 1), (1, 5), (2, 6), (2, 10)]
    local = spark.createDataFrame([(2, 5), (1, 5), (2, 10)], "f int, c int")
    assert [r[0] for r in local.select(global_cooker("f", "c")).collect()] \
        == [10, 5, 15]


def test_safe_names_and_dates(spark):
    df = spark.createDataFrame(
        [("x/y/a b_2026-06-12.csv",), ("nodate.csv",),
         ("m/curated 2026-04-28 (copy) e00.csv",)], "path string")
    got = df.select(safe_name("path").alias("s")).select(
        "s", date_in_name("s").alias("d")).collect()
    assert got[0]["s"] == "a_b_2026-06-12.csv"
    assert got[0]["d"] == dt.date(2026, 6, 12)
    assert got[1]["d"] is None
    assert got[2]["s"] == "curated_2026-04-28__copy__e00.csv"


def test_expressions_run_without_python(spark, capsys):
    df = spark.createDataFrame([(struct.pack(">f", 1.5) * 9,)],
                               "payload binary")
    df.select(float32_at("payload", 0), time_text(
        F.lit(_ts("01:02:03")))).explain()
    plan = capsys.readouterr().out
    assert "EvalPython" not in plan and "Project" in plan
