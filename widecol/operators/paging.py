"""Key-ordered paging and ranking without funnelling rows through one task.

``row_number()`` over an unpartitioned window (or a hot group) runs in a
single task. ``global_rank`` instead range-partitions on the ordering, numbers
rows inside each partition, and adds per-partition offsets computed from a
small table of partition counts. The numbered rows are checkpointed first so
the range bounds (sampled at run time) are fixed for every later step and
an executor loss recomputes the same numbering.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from widecol.operators.reads import filter_by_values
from widecol.operators.versions import latest_versions, newest_cells
from widecol.session import checkpoint_root, ship_package, stage, task_count

_LOCAL_BITS = (1 << 33) - 1


def global_rank(
    df: DataFrame,
    order_cols: list[str],
    group_cols: list[str] = (),
    num_partitions: int | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank_col``: 1-based position of each row by ``order_cols`` within its group.

    Rows must be distinct on ``group_cols + order_cols`` for the rank to be
    fully determined. A hot group is spread over many range partitions. Their
    number follows the number of rows unless ``num_partitions`` is given; then
    ``df`` is counted first and should be cheap to read, as stored tables are.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    group_cols, keys = list(group_cols), [*group_cols, *order_cols]
    n = num_partitions or task_count(df)
    numbered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS)))
        .checkpoint(eager=True)
    )
    stats = numbered.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    ranked = numbered.join(offsets, ["_pid", *group_cols], "inner")
    return ranked.withColumn(rank_col, F.col("_offset") + F.col("_local") - F.col("_first") + 1).drop(
        "_pid", "_local", "_first", "_offset"
    )


def page_of(rank: str, size: int) -> tuple:
    """Page number (1-based) and position in the page (1-based) of a 1-based rank."""
    r = F.col(rank) - 1
    return (F.floor(r / size) + 1).cast("int"), (r % size + 1).cast("int")


def page_index(row_keys: DataFrame, size: int = 10) -> DataFrame:
    """All pages of ``size`` rows at once: bounds, numbers, neighbours, running totals, has-next.

    ``row_keys`` holds distinct ``row_key`` values. has_next is exact: a
    page has a next page only when a later row exists.
    """
    page, _ = page_of("rank", size)
    ranked = global_rank(stage(row_keys.select("row_key"), "row-keys"), ["row_key"]).withColumn("page", page)
    pages = ranked.groupBy("page").agg(
        F.min("row_key").alias("first_key"), F.max("row_key").alias("last_key"), F.count(F.lit(1)).alias("_n")
    )
    later = pages.select((F.col("page") - 1).alias("page"), F.lit(True).alias("has_next"))
    p = F.col("page")
    return pages.join(later, "page", "left").select(
        p.cast("int").alias("page"),
        "first_key",
        "last_key",
        ((p - 1) * size + 1).cast("bigint").alias("first_row"),
        F.greatest(p - 1, F.lit(1)).cast("int").alias("prev_page"),
        (p + 1).cast("int").alias("next_page"),
        ((p - 1) * size + F.col("_n")).cast("bigint").alias("running_total"),
        F.coalesce(F.col("has_next"), F.lit(False)).alias("has_next"),
    )


def page_walk(row_keys: DataFrame, size: int = 10) -> DataFrame:
    """Every row key with its page and position, as a page-by-page walk from the start would find them."""
    page, pos = page_of("rank", size)
    ranked = global_rank(stage(row_keys.select("row_key"), "row-keys"), ["row_key"])
    return ranked.select("row_key", page.alias("page"), pos.alias("pos"))


def _smallest(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    kept = None
    for batch in batches:
        keys = batch.column(0) if kept is None else pa.concat_arrays([kept, batch.column(0)])
        kept = pc.unique(keys)
        kept = kept.take(pc.sort_indices(kept)[:size])
    if kept is not None:
        yield pa.RecordBatch.from_arrays([kept], ["row_key"])


def smallest_keys(rows: DataFrame, size: int) -> DataFrame:
    """The ``size`` smallest different row keys (unsigned bytes), of which each task passes on no more than ``size``."""
    ship_package(rows.sparkSession)
    keys = rows.select("row_key").mapInArrow(partial(_smallest, size=size), "row_key binary")
    return keys.distinct().orderBy("row_key").limit(size)


def scan_page(
    cells: DataFrame,
    cursor: bytes | None,
    size: int = 10,
    start: bytes | None = None,
    stop: bytes | None = None,
    conditions: list[tuple[str, str, bytes]] = (),
    filter_if_missing: bool = False,
    versions: int = 1,
) -> DataFrame:
    """The ``size`` rows after ``cursor`` (exclusive) with their newest cells, plus ``has_next``.

    ``start`` (inclusive) and ``stop`` (exclusive) bound the scan, for the
    first page of a range; ``conditions`` keep only rows whose newest values
    match (see ``filter_by_values``); ``versions`` > 1 returns up to that
    many versions per cell with ``ts`` and ``rank``. Only the ``size + 1``
    smallest qualifying keys leave each task (a top-k, not a sort of the
    table); those of the page are then broadcast to pick their cells.
    """
    after = cells if cursor is None else cells.where(F.col("row_key") > F.lit(bytearray(cursor)))
    if start is not None:
        after = after.where(F.col("row_key") >= F.lit(bytearray(start)))
    if stop is not None:
        after = after.where(F.col("row_key") < F.lit(bytearray(stop)))
    candidates = after
    if conditions:
        candidates = filter_by_values(newest_cells(after), list(conditions), filter_if_missing)
    head = smallest_keys(candidates, size + 1)
    head = head.withColumn("_i", F.row_number().over(Window.orderBy("row_key"))).withColumn(
        "has_next", F.max("_i").over(Window.partitionBy(F.lit(0))) > size
    )
    page = head.where(F.col("_i") <= size).select("row_key", "has_next")
    chosen = after.join(F.broadcast(page.select("row_key")), "row_key", "left_semi")
    if versions > 1:
        rows = latest_versions(chosen, versions).select("row_key", "family", "qualifier", "ts", "value", "rank")
    else:
        rows = newest_cells(chosen).select("row_key", "family", "qualifier", "value")
    return rows.join(F.broadcast(page), "row_key")


def first_row(newest_target: DataFrame, cells: DataFrame) -> DataFrame:
    """Newest cells of the lowest-keyed row among ``newest_target`` rows (empty if none)."""
    lowest = newest_target.agg(F.min("row_key").alias("row_key")).where(F.col("row_key").isNotNull())
    return newest_cells(cells.join(F.broadcast(lowest), "row_key", "left_semi"))
