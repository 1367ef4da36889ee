"""Claimed numbers and state files, and the jobs that rely on them."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest

from vacupan.plans.database import load_curated
from vacupan.schemas import RAW_SCHEMA
from vacupan.sources import control


def test_numbers_are_claimed_once(spark, tmp_path):
    table = str(tmp_path / "table")
    assert control.last_number(spark, table, "ids", lambda: 7) == 7
    counts = [1 + i % 5 for i in range(16)]
    with ThreadPoolExecutor(4) as pool:
        starts = list(pool.map(lambda n: control.claim_numbers(spark, table, "ids", n, lambda: 100), counts))
    given = [start + i for start, n in zip(starts, counts) for i in range(1, n + 1)]
    assert sorted(given) == list(range(101, 101 + sum(counts)))
    assert control.claim_numbers(spark, table, "ids", 1) == 100 + sum(counts)


def test_stop_while_replacing_a_state_keeps_one(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    assert control.read_state(spark, table, "mark") is None
    control.replace_state(spark, table, "mark", {"mark": 1})

    def stop(*_, **__):
        raise RuntimeError("stopped between both steps")
    with monkeypatch.context() as patched:
        patched.setattr(control, "move_file", stop)
        with pytest.raises(RuntimeError):
            control.replace_state(spark, table, "mark", {"mark": 2})
    assert control.read_state(spark, table, "mark") == {"mark": 1}
    # A disk that removes the old file before it moves the new one in place.
    (tmp_path / "table/_control/mark.json").unlink()
    assert control.read_state(spark, table, "mark") == {"mark": 2}
    control.replace_state(spark, table, "mark", {"mark": 3})
    assert control.read_state(spark, table, "mark") == {"mark": 3}


def _raw(ids):
    stamp = dt.datetime(2026, 6, 12, 8)
    return [tuple({"id": i, "timestamp_utc": stamp, "db_number": 101, "fluxo": 1, "cozedor": 1}.get(f.name)
                  for f in RAW_SCHEMA.fields) for i in ids]
