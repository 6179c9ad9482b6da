"""Keyed reads: ranges, point lookups, projections, value filters, batched gets.

Key, family and qualifier predicates are applied to the stored versions, so
they reach the Parquet scan. Value predicates compare newest versions only,
so they run after version resolution: an overwritten value must not match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widecol.operators.keys import group_apart
from widecol.operators.versions import COORDINATE, newest_cells, normalize_qualifier


def scan_range(cells: DataFrame, start: bytes | None = None, stop: bytes | None = None) -> DataFrame:
    """Versions with ``start <= row_key < stop`` (unsigned bytes); either bound optional."""
    out = cells
    if start is not None:
        out = out.where(F.col("row_key") >= F.lit(bytearray(start)))
    if stop is not None:
        out = out.where(F.col("row_key") < F.lit(bytearray(stop)))
    return out


def get_row(cells: DataFrame, row_key: bytes) -> DataFrame:
    """Newest cells of one row; empty when the key is absent."""
    return newest_cells(cells.where(F.col("row_key") == F.lit(bytearray(row_key))))


def project_columns(
    cells: DataFrame, families: list[str] = (), columns: list[tuple[str, str]] = ()
) -> DataFrame:
    """Keep whole ``families`` and single ``(family, qualifier)`` columns.

    Rows left with no cell simply have no output rows.
    """
    cond = F.lit(False)
    if families:
        cond = cond | F.col("family").isin(list(families))
    for fam, qual in columns:
        # A named qualifier is a plain equality, which Parquet can push; only
        # the empty qualifier also has to match stored nulls.
        q = F.col("qualifier") == qual if qual else F.coalesce(F.col("qualifier"), F.lit("")) == ""
        cond = cond | ((F.col("family") == fam) & q)
    return cells.where(cond)


def _tested_rows(newest: DataFrame, conditions: list[tuple[str, str, bytes]]) -> tuple[DataFrame, list[str]]:
    """Rows with a tested column; for condition i, ``_has{i}`` and ``_ok{i}`` say if the column exists and is equal."""
    row_keys = [c for c in ("table_name", "row_key") if c in newest.columns]
    tested = F.lit(False)
    aggs = []
    for i, (fam, qual, val) in enumerate(conditions):
        is_col = (F.col("family") == fam) & (F.col("qualifier") == qual)
        tested = tested | is_col
        aggs.append(F.max(is_col.cast("int")).alias(f"_has{i}"))
        aggs.append(F.max((is_col & (F.col("value") == F.lit(bytearray(val)))).cast("int")).alias(f"_ok{i}"))
    return group_apart(newest.where(tested), row_keys, *aggs), row_keys


def matching_rows(newest: DataFrame, conditions: list[tuple[str, str, bytes]]) -> DataFrame:
    """Keys of the rows that have every tested column, with the given bytes as its newest value."""
    flags, row_keys = _tested_rows(newest, conditions)
    passing = F.lit(True)
    for i in range(len(conditions)):
        passing = passing & (F.col(f"_has{i}") == 1) & (F.col(f"_ok{i}") == 1)
    return flags.where(passing).select(*row_keys)


def filter_by_values(
    newest: DataFrame,
    conditions: list[tuple[str, str, bytes]],
    filter_if_missing: bool = False,
) -> DataFrame:
    """Whole rows whose newest ``family:qualifier`` values equal the given bytes.

    ``newest`` holds newest cells (one per coordinate). All conditions must
    hold. A row lacking a tested column passes that condition unless
    ``filter_if_missing``. Only the tested coordinates are aggregated per
    row; the row set is then applied with a semi or anti join.
    """
    if filter_if_missing:
        keys = matching_rows(newest, conditions)
        return newest.join(keys, keys.columns, "left_semi")
    flags, row_keys = _tested_rows(newest, conditions)
    failing = F.lit(False)
    for i in range(len(conditions)):
        failing = failing | ((F.col(f"_has{i}") == 1) & (F.col(f"_ok{i}") == 0))
    keys = flags.where(failing).select(*row_keys)
    return newest.join(keys, row_keys, "left_anti")


def rows_of(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Cells of the rows named in ``keys`` (``table_name, row_key``), as a semi join.

    Repeated keys do no harm there, and without a step that removes them the
    join stays one that Spark can split where a row is very wide.
    """
    return cells.join(keys.select("table_name", "row_key"), ["table_name", "row_key"], "left_semi")


def bulk_get(requests: DataFrame, cells: DataFrame, apart: bool = False) -> DataFrame:
    """Newest cells of every requested row that exists, once per request.

    ``requests`` has ``request_id, table_name, row_key``; null keys and misses
    give no rows. Cells are first cut to the requested rows with a semi join,
    so version resolution only touches requested rows. With ``apart``, Spark
    can split these joins where a row is very wide; without it, cells that are
    stored bucketed by row key stay where they are.
    """
    req = requests.where(F.col("row_key").isNotNull())
    newest = newest_cells(rows_of(cells, req), apart=apart)
    return req.select("request_id", "table_name", "row_key").join(newest, ["table_name", "row_key"], "inner")


def multi_get(requests: DataFrame, cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One result per request, in request order, for batches of lookups.

    ``requests`` has ``batch_id, pos, table_name, row_key``. A batch holding a
    null key is rejected as a whole (second frame). Every other request gets
    ``found`` and ``cells`` (its row's number of coordinates; 0 on a miss).
    """
    bad = requests.groupBy("batch_id").agg(F.max(F.col("row_key").isNull().cast("int")).alias("_null"))
    bad = bad.where(F.col("_null") == 1).select("batch_id")
    good = requests.join(bad, "batch_id", "left_anti")
    wanted = good.select("table_name", "row_key")
    coordinates = normalize_qualifier(cells.join(wanted, ["table_name", "row_key"], "left_semi"))
    widths = group_apart(group_apart(coordinates, COORDINATE), ["table_name", "row_key"], F.count(F.lit(1)).alias("cells"))
    out = good.join(widths, ["table_name", "row_key"], "left").select(
        "batch_id",
        "pos",
        "table_name",
        "row_key",
        F.col("cells").isNotNull().alias("found"),
        F.coalesce(F.col("cells"), F.lit(0)).cast("bigint").alias("cells"),
    )
    rejected = requests.join(bad, "batch_id", "left_semi")
    return out, rejected
