"""Column expressions shared by the corpus operators.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.  NULL text is treated as empty throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacupan.session import ensure_checkpoint_dir

BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def filled(text: Column) -> Column:
    """``text`` with NULL replaced by the empty text."""
    return F.coalesce(text, F.lit(""))


def without(text: Column, characters: str, by: str = "") -> Column:
    """``text`` with each of ``characters`` replaced by ``by``."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(by))
    return text


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array when there are none."""
    return F.array_remove(F.split(without(filled(text), BLANKS[1:], " "), " "), "")


def word_count(text: Column) -> Column:
    """Number of words, as a long."""
    return F.size(words(text)).cast("long")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` stored in the shared checkpoint folder and read from there.

    Later steps then see the same rows, also after executors are lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
