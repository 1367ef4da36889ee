"""Small state files beside a table: progress marks and claimed numbers.

They are JSON files in the table's ``_control`` folder, which readers of the
table skip.  A state is replaced by writing the new one in full and moving it
over the old one, so a job that stops at any point leaves one of the two.

Numbers (row ids, write versions) are handed out in ranges.  A writer claims
one by creating a file named for where the range starts; the file system lets
only one writer create it, and the others go on behind that range.  So several
jobs and streams may append to a table and never use a number twice.  A local
disk checks and moves in two steps; there the writers of one process take turns.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from vacupan.sources.files import hadoop, move_file, write_text

CONTROL_DIR = "_control"
_turn = threading.Lock()


def _path(table: str, name: str) -> str:
    return f"{table.rstrip('/')}/{CONTROL_DIR}/{name}.json"


def read_state(spark: SparkSession, table: str, name: str) -> dict | None:
    """The state ``name`` of a table, or None if none was stored."""
    # The new state stands alone if a job stopped while it replaced the old one.
    for path in (_path(table, name), _path(table, f"{name}.next")):
        found, files = hadoop(spark, path)
        if files.exists(found):
            stream = files.open(found)
            try:
                return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            finally:
                stream.close()
    return None


def replace_state(spark: SparkSession, table: str, name: str, state: dict) -> None:
    """Store ``state`` in place of the one before it."""
    write_text(spark, _path(table, f"{name}.next"), json.dumps(state))
    move_file(spark, _path(table, f"{name}.next"), _path(table, name), replace=True)


def create_state(spark: SparkSession, table: str, name: str, state: dict) -> bool:
    """Store a first ``state``; False if another writer was faster."""
    own = _path(table, f"{name}.{uuid.uuid4().hex}")
    write_text(spark, own, json.dumps(state))
    try:
        with _turn:
            move_file(spark, own, _path(table, name), replace=False)
        return True
    except Py4JJavaError as error:
        if "FileAlreadyExists" not in error.java_exception.getClass().getName():
            raise
        found, files = hadoop(spark, own)
        files.delete(found, False)
        return False


def last_number(spark: SparkSession, table: str, kind: str, highest: Callable[[], int]) -> int:
    """A number that no stored row of ``kind`` exceeds.  Writes nothing.

    ``highest`` finds the highest number in use; it is only called for a table
    from which no range has been claimed yet.
    """
    state = read_state(spark, table, f"{kind}/newest")
    return highest() if state is None else state["before"]


def claim_numbers(spark: SparkSession, table: str, kind: str, count: int,
                  highest: Callable[[], int] = lambda: 0) -> int:
    """Claim ``count`` numbers of ``kind`` and return the one before them.

    They are above all numbers in use and all claimed before.  A claim whose
    job fails leaves a gap.
    """
    count = max(count, 1)
    if read_state(spark, table, f"{kind}/newest") is None:
        create_state(spark, table, f"{kind}/newest", {"before": highest()})
    # Every value stored there is the end of a claimed range, or the start.
    before = read_state(spark, table, f"{kind}/newest")["before"]
    taken = read_state(spark, table, f"{kind}/{before}")
    while taken or not create_state(spark, table, f"{kind}/{before}", {"count": count}):
        before += (taken or read_state(spark, table, f"{kind}/{before}"))["count"]
        taken = read_state(spark, table, f"{kind}/{before}")
    replace_state(spark, table, f"{kind}/newest", {"before": before + count})
    return before
