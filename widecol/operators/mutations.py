"""Mutations: puts, counters, row deletes, family and column deletes.

Parquet files are immutable, so a mutation returns the new table state (or
the versions to append) as a DataFrame; callers write it to a new location
or append it next to the base table and resolve versions on read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widecol.functions.binary import bytes_to_long, long_to_bytes
from widecol.operators.keys import KeyFilter, group_apart
from widecol.operators.versions import (
    COORDINATE,
    newest_cells,
    normalize_qualifier,
    ordered_versions,
)
from widecol.sources.cells import CELL_COLUMNS


def bulk_put(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Upsert ``puts`` into ``cells``: newest cell of every coordinate afterwards.

    Other cells of a row stay; a rewrite is just a newer version.
    """
    return newest_cells(cells.select(*CELL_COLUMNS).unionByName(puts.select(*CELL_COLUMNS)))


def put_if_exists(puts: DataFrame, cells: DataFrame) -> DataFrame:
    """Puts whose row ``(table_name, row_key)`` already holds a stored cell.

    Only keys of rows that the puts may name leave the tasks that read ``cells``.
    """
    row = ["table_name", "row_key"]
    named = cells.where(KeyFilter(puts, row).may_hold())
    return puts.join(group_apart(named, row), row, "left_semi")


def put_changes(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Coordinates whose newest value a batch of puts changes, with old and new values.

    Only coordinates the puts touch can change, so the stored side is cut to
    those coordinates first. One aggregate then yields, per coordinate, the
    newest stored version (before) and the newest of stored and put versions
    (after).
    """
    p = normalize_qualifier(puts.select(*CELL_COLUMNS)).withColumn("_stored", F.lit(False))
    touched = p.select(*COORDINATE).distinct()
    base = (
        normalize_qualifier(cells.select(*CELL_COLUMNS))
        .join(touched, COORDINATE, "left_semi")
        .withColumn("_stored", F.lit(True))
    )
    version = F.struct("ts", "seq", "value")
    both = base.unionByName(p).groupBy(*COORDINATE).agg(
        F.max(F.when(F.col("_stored"), version)).alias("_before"), F.max(version).alias("_after")
    )
    old, new = F.col("_before.value"), F.col("_after.value")
    return both.where(old.isNull() | (old != new)).select(*COORDINATE, old.alias("old_value"), new.alias("new_value"))


@dataclass(frozen=True)
class CounterUpdate:
    """New counter versions, and counters that could not be updated."""

    totals: DataFrame
    rejects: DataFrame


def bulk_increment(cells: DataFrame, deltas: DataFrame) -> CounterUpdate:
    """Add deltas to 8-byte big-endian counters.

    ``deltas`` has ``delta_id, table_name, row_key, family, qualifier, delta,
    ts``; rows equal in ``delta_id`` apply once and null deltas are ignored.
    A missing counter starts at 0. A counter whose newest stored value is not
    8 bytes is rejected. Each total is a new version that sorts after the
    stored one: ``ts`` is the later of the stored ``ts`` and the newest delta,
    and ``seq`` steps past the stored ``seq`` when the ``ts`` ties.
    """
    d = (
        deltas.where(F.col("delta").isNotNull())
        .dropDuplicates(["delta_id"])
        .groupBy(*COORDINATE)
        .agg(
            F.sum("delta").alias("_sum"),
            F.count(F.lit(1)).alias("deltas"),
            F.max("ts").alias("_dts"),
        )
    )
    stored = newest_cells(normalize_qualifier(cells).join(d.select(*COORDINATE), COORDINATE, "left_semi"))
    j = d.join(stored, COORDINATE, "left")
    bad = F.col("value").isNotNull() & (F.octet_length("value") != 8)
    total = F.coalesce(bytes_to_long(F.col("value")), F.lit(0)) + F.col("_sum")
    new_ts = F.greatest(F.coalesce(F.col("ts"), F.col("_dts")), F.col("_dts"))
    new_seq = F.when(F.col("ts").isNotNull() & (F.col("ts") >= F.col("_dts")), F.col("seq") + 1).otherwise(F.lit(0))
    totals = j.where(~bad).select(
        *COORDINATE,
        new_ts.alias("ts"),
        new_seq.cast("bigint").alias("seq"),
        long_to_bytes(total).alias("value"),
        total.alias("total"),
        F.col("deltas").cast("bigint").alias("deltas"),
    )
    rejects = j.where(bad).select(*COORDINATE, "value", F.octet_length("value").alias("value_len"))
    return CounterUpdate(totals, rejects)


def bulk_delete(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Remove whole rows: every version of every cell of each requested row.

    Row deletes are requests with a null family; unknown keys and repeats
    change nothing. The result is every remaining distinct stored version.
    """
    rows = requests.where(F.col("family").isNull()).select("table_name", "row_key")
    kept = versions.join(rows, ["table_name", "row_key"], "left_anti")
    # Shuffling again by cell_id leaves Spark free to split the join where a row is very wide.
    return kept.dropDuplicates(["cell_id"])


def delete_cells(
    versions: DataFrame, requests: DataFrame, limits: DataFrame, max_limit: int
) -> DataFrame:
    """Family and column deletes applied after version retention.

    Each coordinate first keeps its newest N versions (N per table and family
    from ``limits``; 1 if absent). A family delete (null qualifier) removes
    every version of ``(table_name, row_key, family)``. Each distinct column
    delete removes the newest remaining version of its coordinate, so k
    deletes uncover version k+1 if the family retains it. Row deletes (null
    family) are not handled here. Returns every remaining version with
    ``version_rank`` renumbered from 1.

    Families that no request may name skip the joins with the requests.
    """
    lim = limits.select(
        "table_name", "family", F.greatest(F.col("max_versions"), F.lit(1)).alias("_keep")
    ).dropDuplicates(["table_name", "family"])

    def retained(part: DataFrame) -> DataFrame:
        ranked = ordered_versions(part, bound=max(1, max_limit)).join(lim, ["table_name", "family"], "left")
        return ranked.where(F.col("version_rank") <= F.coalesce(F.col("_keep"), F.lit(1))).drop("_keep")

    family = ["table_name", "row_key", "family"]
    reqs = requests.where(F.col("family").isNotNull()).dropDuplicates(["request_id"])
    family_deletes = group_apart(reqs.where(F.col("qualifier").isNull()), family)
    column_deletes = group_apart(reqs.where(F.col("qualifier").isNotNull()), COORDINATE, F.count(F.lit(1)).alias("_k"))
    named = KeyFilter(reqs, family).may_hold()
    deleted = F.coalesce(F.col("_k"), F.lit(0))
    left = (
        retained(versions.where(named))
        .join(column_deletes, COORDINATE, "left")
        .where(F.col("version_rank") > deleted)
        .withColumn("version_rank", F.col("version_rank") - deleted)
        .drop("_k")
        .join(family_deletes, family, "left_anti")
    )
    return retained(versions.where(~named)).unionByName(left)
