"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from widecol.session import stage


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Re-hang neighbours on the smallest one of each vertex.

    With ``larger_only``, the larger neighbours of every vertex move to its
    smallest neighbour (or itself); otherwise its smaller neighbours and the
    vertex do. Both keep components as they are.
    """
    if larger_only:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = both.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = (
            edges.join(smallest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(smallest.select("u", F.col("m").alias("v")))
        )
    return moved.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``vertex`` and ``component``, the smallest vertex that it reaches, for every vertex with an edge.

    Vertices may be of any type with an order; edges with a null end are
    ignored. Each round moves edges towards the smallest vertices and writes
    them to the shared folder, until nothing moves. A vertex with many
    neighbours is only ever aggregated or joined, never gathered.
    """
    ends = edges.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x is not null and y is not null")
    loops = ends.where("x = y").select(F.col("x").alias("u")).distinct()
    current = stage(
        ends.where("x != y").select(F.greatest("x", "y").alias("u"), F.least("x", "y").alias("v")).distinct(), "edges"
    )
    mark = None
    while True:
        seen = current.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v") % 1_000_003).alias("s")).first()
        if tuple(seen) == mark:
            break
        mark = tuple(seen)
        current = stage(_towards_smallest(_towards_smallest(current, True), False), "edges")
    hung = current.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("vertex")).distinct()
    alone = loops.select(F.col("u").alias("vertex"))
    return hung.unionByName(
        roots.unionByName(alone).distinct().join(hung, "vertex", "left_anti").withColumn("component", F.col("vertex"))
    )
