"""What the corpus operators share: text columns, row keys and stage tables.

A document is known by its id and its text. Tables may repeat an id, hold ids
that are null, or carry any further columns; ``identify`` reduces them to the
columns that an operator needs, under names that cannot clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def words(text: Column) -> Column:
    """The words of ``text`` between runs of white space, in order."""
    inner = F.btrim(text, F.lit(BLANKS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, BLANK_RUN))


def identify(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``_id``, ``_text`` (null becomes empty) and ``_row``, a fingerprint of the text.

    Rows that agree in ``_id`` and ``_row`` are copies of one document, and
    every copy gets the same result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).alias("_id"), F.xxhash64(text).alias("_row"), text.alias("_text"))


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on ``_id`` and ``_row``; null ids match each other."""
    return left["_id"].eqNullSafe(right["_id"]) & (left["_row"] == right["_row"])

