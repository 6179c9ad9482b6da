"""Conversions between typed records and cells, and row-shaped views of cells.

A mapping ``column -> (family, qualifier, kind)`` describes how a record
column is stored; ``kind`` is one of ``string``, ``long`` (8 bytes), ``int``
(4 bytes), ``float`` (shortest text) and ``double`` (text).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widecol.functions.binary import (
    bytes_to_int,
    bytes_to_long,
    int_to_bytes,
    long_to_bytes,
    utf8_bytes,
)
from widecol.functions.numbers import float_text
from widecol.functions.text import utf8_text


@dataclass(frozen=True)
class ColumnMapping:
    """Where and how one record column is stored."""

    column: str
    family: str
    qualifier: str
    kind: str = "string"


def encode_value(col: Column, kind: str) -> Column:
    """Record value -> stored bytes for ``kind``."""
    if kind == "long":
        return long_to_bytes(col)
    if kind == "int":
        return int_to_bytes(col)
    if kind == "float":
        return utf8_bytes(float_text(col))
    if kind == "double":
        return utf8_bytes(col.cast("double").cast("string"))
    return utf8_bytes(col.cast("string"))


def decode_value(col: Column, kind: str) -> Column:
    """Stored bytes -> record value for ``kind`` (null when malformed)."""
    if kind == "long":
        return bytes_to_long(col)
    if kind == "int":
        return bytes_to_int(col)
    if kind in ("float", "double"):
        return utf8_text(col).try_cast(kind)
    return utf8_text(col)


def records_to_cells(
    records: DataFrame,
    key: Column,
    mappings: list[ColumnMapping],
    table_name: str,
    ts: Column | None = None,
    seq: Column | None = None,
) -> DataFrame:
    """One cell per mapped, non-null record field, keyed by ``key`` (bytes).

    Implemented as a single ``stack`` (unpivot) over the encoded columns, so
    each record is read once and no join is needed.
    """
    n = len(mappings)
    args = []
    for m in mappings:
        args += [F.lit(m.family), F.lit(m.qualifier), encode_value(F.col(m.column), m.kind)]
    stacked = F.stack(F.lit(n), *args).alias("family", "qualifier", "value")
    out = records.select(
        F.lit(table_name).alias("table_name"),
        key.alias("row_key"),
        (ts if ts is not None else F.lit(0).cast("bigint")).alias("ts"),
        (seq if seq is not None else F.lit(0).cast("bigint")).alias("seq"),
        stacked,
    )
    return out.where(F.col("value").isNotNull()).select(
        "table_name", "row_key", "family", "qualifier", "ts", "seq", "value"
    )


def cells_to_records(newest: DataFrame, mappings: list[ColumnMapping], key_cols=("row_key",)) -> DataFrame:
    """One record per row from newest cells; an absent cell gives null.

    A conditional aggregate per mapped column (a pivot with known columns),
    so every row with any cell yields a record, mapped or not.
    """
    aggs = []
    for m in mappings:
        hit = (F.col("family") == m.family) & (F.col("qualifier") == m.qualifier)
        aggs.append(F.first(F.when(hit, F.col("value")), ignorenulls=True).alias(f"_b_{m.column}"))
    wide = newest.groupBy(*key_cols).agg(*aggs)
    return wide.select(
        *key_cols, *[decode_value(F.col(f"_b_{m.column}"), m.kind).alias(m.column) for m in mappings]
    )


def assemble_rows(newest: DataFrame) -> DataFrame:
    """Nest each row's newest cells into one list ordered by family, then qualifier."""
    cell = F.struct("family", "qualifier", "ts", "value")
    keys = [c for c in ("table_name", "row_key") if c in newest.columns]
    return newest.groupBy(*keys).agg(F.sort_array(F.collect_list(cell)).alias("cells")).select(
        *keys, F.size("cells").cast("bigint").alias("n_cells"), "cells"
    )


def assemble_row_maps(newest: DataFrame) -> DataFrame:
    """Nest each row's newest cells as a ``family -> qualifier -> value`` map."""
    keys = [c for c in ("table_name", "row_key") if c in newest.columns]
    per_family = newest.groupBy(*keys, "family").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("_q")
    )
    return per_family.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("family", "_q"))).alias("cells"))


def format_rows(newest: DataFrame, long_qualifiers: tuple[str, ...] = ("counter",)) -> DataFrame:
    """``key:(qualifier,value)(qualifier,value)...`` per row, cells in qualifier order.

    Values of ``long_qualifiers`` are read as 8-byte longs; any such value of
    another length makes the row's line null. Families are not shown.
    """
    is_long = F.col("qualifier").isin(list(long_qualifiers))
    text = F.when(is_long, bytes_to_long(F.col("value")).cast("string")).otherwise(utf8_text(F.col("value")))
    part = F.concat(F.lit("("), F.col("qualifier"), F.lit(","), F.coalesce(text, F.lit("")), F.lit(")"))
    cells = newest.select(
        "row_key",
        F.struct(F.encode(F.col("qualifier"), "UTF-8").alias("q"), F.col("family"), part.alias("p")).alias("c"),
        (is_long & (F.octet_length("value") != 8)).alias("_bad"),
    )
    rows = cells.groupBy("row_key").agg(
        F.sort_array(F.collect_list("c")).alias("_cells"), F.max(F.col("_bad").cast("int")).alias("_bad")
    )
    line = F.concat(utf8_text(F.col("row_key")), F.lit(":"), F.array_join(F.transform("_cells", lambda x: x["p"]), ""))
    return rows.select(
        utf8_text(F.col("row_key")).alias("row_key"), F.when(F.col("_bad") == 0, line).alias("line")
    )
