"""Version resolution: newest cell per coordinate, top-N versions, retention.

A coordinate is ``(table_name, row_key, family, qualifier)``; a null
qualifier is the same coordinate as ``''``. The newest version has the
greatest ``(ts, seq)``, then the greatest value bytes, so results never
depend on task order.

Newest-per-coordinate is an aggregate (``max`` of a struct) rather than a
window: the partial aggregate runs before the shuffle, so re-sent copies and
hot coordinates collapse map-side. Top-N uses a ranking window whose filter
Spark turns into a partial ``WindowGroupLimit`` on both sides of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widecol.operators.keys import group_apart

COORDINATE = ["table_name", "row_key", "family", "qualifier"]


def coordinate_of(df: DataFrame) -> list[str]:
    """The coordinate columns present in ``df`` (``table_name`` is optional)."""
    return [c for c in COORDINATE if c in df.columns]


def normalize_qualifier(cells: DataFrame) -> DataFrame:
    """Null qualifier becomes ``''`` (the same coordinate)."""
    return cells.withColumn("qualifier", F.coalesce(F.col("qualifier"), F.lit("")))


def distinct_versions(cells: DataFrame) -> DataFrame:
    """Each stored version once: rows equal in ``cell_id`` are re-sent copies."""
    return cells.dropDuplicates(["cell_id"])


def newest_cells(cells: DataFrame, carry: tuple[str, ...] = (), apart: bool = False) -> DataFrame:
    """One row per coordinate with its newest ``ts``, ``seq`` and ``value``.

    ``carry`` names extra columns taken from the winning version. Copies do
    not need removing first: they cannot change a maximum. With ``apart``, a
    join by row key that made ``cells`` can be split where a row is very wide.
    """
    c = normalize_qualifier(cells)
    keys = coordinate_of(c)
    winner = F.max(F.struct("ts", "seq", "value", *carry)).alias("_newest")
    grouped = group_apart(c, keys, winner) if apart else c.groupBy(*keys).agg(winner)
    return grouped.select(
        *keys, *[F.col(f"_newest.{f}").alias(f) for f in ("ts", "seq", "value", *carry)]
    )


def _limit_literal(n: int) -> int:
    return 1 if n is None or n <= 0 else n


def latest_versions(cells: DataFrame, n: int = 1) -> DataFrame:
    """Newest ``n`` versions of every coordinate, with ``rank`` 1 = newest.

    Versions with equal ``ts`` collapse to the one with the greatest ``seq``
    (then value, then ``cell_id``); the rest rank by ``ts`` descending.
    ``n <= 0`` means 1.
    """
    return _ranked_versions(cells, F.lit(_limit_literal(n)), _limit_literal(n))


def retain_versions(cells: DataFrame, limits: DataFrame, max_limit: int) -> DataFrame:
    """Keep each coordinate's newest N versions, N per ``(table_name, family)``.

    ``limits`` has ``table_name, family, max_versions``; a missing family or a
    limit below 1 keeps one version. ``max_limit`` is the largest limit, used
    as a literal bound so the version cut happens before the shuffle too.
    """
    lim = limits.select(
        "table_name", "family", F.greatest(F.col("max_versions"), F.lit(1)).alias("_keep")
    ).dropDuplicates(["table_name", "family"])
    with_limit = cells.join(lim, ["table_name", "family"], "left").withColumn(
        "_keep", F.coalesce(F.col("_keep"), F.lit(1))
    )
    out = _ranked_versions(with_limit, F.col("_keep"), _limit_literal(max_limit))
    return out.drop("_keep")


def _ranked_versions(cells: DataFrame, keep: Column, bound: int) -> DataFrame:
    # Re-sent copies share their ts, so collapsing equal timestamps below
    # also removes them; no separate de-duplication shuffle is needed.
    c = normalize_qualifier(cells)
    keys = coordinate_of(c)
    by_ts = Window.partitionBy(*keys).orderBy(F.col("ts").desc())
    # dense_rank over ts alone lets Spark cut to `bound` timestamps per
    # coordinate map-side; ties on ts are settled in the same partitioning.
    ranked = c.withColumn("rank", F.dense_rank().over(by_ts)).where(F.col("rank") <= bound)
    within_ts = Window.partitionBy(*keys, "ts").orderBy(
        F.col("seq").desc(), F.col("value").desc(), F.col("cell_id").desc()
    )
    ranked = ranked.withColumn("_pick", F.row_number().over(within_ts))
    return ranked.where((F.col("_pick") == 1) & (F.col("rank") <= keep)).drop("_pick").withColumn(
        "rank", F.col("rank").cast("int")
    )


def ordered_versions(cells: DataFrame, bound: int | None = None) -> DataFrame:
    """Every distinct version with ``version_rank`` 1 = newest by (ts, seq, value).

    No collapsing of equal timestamps. With ``bound``, only ranks up to it are
    kept (cut map-side as well).
    """
    c = normalize_qualifier(cells)
    keys = coordinate_of(c)
    w = Window.partitionBy(*keys).orderBy(
        F.col("ts").desc(), F.col("seq").desc(), F.col("value").desc(), F.col("cell_id").desc()
    )
    # dense_rank gives re-sent copies one rank, so the version cut can run
    # map-side; the copies are then dropped inside the coordinate partitions.
    out = c.withColumn("version_rank", F.dense_rank().over(w))
    if bound is not None:
        out = out.where(F.col("version_rank") <= bound)
    return out.dropDuplicates([*keys, "cell_id"]).withColumn("version_rank", F.col("version_rank").cast("int"))
