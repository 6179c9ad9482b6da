"""Joins on row keys that stay fast when one row is very wide.

Adaptive execution splits a join where one key is heavy, but only if both sides
come straight from a shuffle and nothing above the join relies on how its rows
are spread. An aggregate by the same key on either side, or one above, rules
that out. ``group_apart`` aggregates so that a shuffle follows, and
``KeyFilter`` keeps rows that no key can match out of the shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_apart(df: DataFrame, keys: list[str], *aggregates: Column) -> DataFrame:
    """``df`` grouped by ``keys``, independent of how joins below or above it spread their rows.

    Grouping by the keys as one struct makes Spark shuffle the partial results
    by the whole struct, below a later join as well as above an earlier one.
    """
    key = F.struct(*keys).alias("_key")
    grouped = df.groupBy(key).agg(*aggregates) if aggregates else df.select(key).distinct()
    return grouped.select(*[F.col("_key")[k].alias(k) for k in keys], *[c for c in grouped.columns if c != "_key"])


class KeyFilter:
    """A Bloom filter of the keys in a frame: rows that it rules out match none of them.

    It has ``2 ** bits`` places (half a megabyte by default) and marks two for
    each key, so it rules out most rows for up to about a million keys; with
    many more it lets everything pass. It is built by one small aggregation and
    reaches the tasks as a constant.
    """

    def __init__(self, keys: DataFrame, columns: list[str], bits: int = 22):
        self.columns, self.bits = columns, bits
        spark = keys.sparkSession
        places = keys.select(F.explode(F.array(*self._places())).alias("place"))
        marked = places.groupBy(F.shiftright("place", 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("marks")
        )
        words = spark.range(1 << (bits - 6)).join(marked, F.col("id") == F.col("word"), "left")
        ordered = F.sort_array(F.collect_list(F.struct("id", F.coalesce("marks", F.lit(0)).alias("marks"))))
        self.words = words.agg(ordered["marks"].alias("words"))

    def _places(self) -> list[Column]:
        hashes = [F.xxhash64(F.lit(seed), *self.columns) for seed in (1, 2)]
        return [F.shiftrightunsigned(h, 64 - self.bits) for h in hashes]

    def may_hold(self) -> Column:
        """Whether a row's columns may equal one of the keys (always true if they do)."""
        words, held = self.words.scalar(), F.lit(True)
        for place in self._places():
            held = held & (F.getbit(F.get(words, F.shiftright(place, 6).cast("int")), place.bitwiseAND(F.lit(63)).cast("int")) == 1)
        return held
