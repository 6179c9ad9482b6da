"""Per-group list operations: batching, ordered concatenation, member reconciliation.

None of them gathers a whole group in one place unless the output is that
group's single value: batches come from a partitioned rank, concatenation
builds ordered chunks before joining them, and reconciliation is two
aggregations instead of a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widecol.operators.paging import global_rank


def batch_rows(df: DataFrame, group_cols: list[str], order_cols: list[str], n: int) -> DataFrame:
    """Adds ``batch_no``: consecutive batches of ``n`` rows per group in order, the last one shorter."""
    if n < 1:
        raise ValueError(f"batch size must be at least 1, got {n}")
    ranked = global_rank(df, order_cols, group_cols, rank_col="_k")
    return ranked.withColumn("batch_no", F.floor((F.col("_k") - 1) / n).cast("int")).drop("_k")


def group_concat(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value_col: str,
    sep: str = ",",
    null_text: str = "null",
    chunk: int = 1024,
) -> DataFrame:
    """Join each group's values in ``order_col`` order with ``sep``; null is written as ``null_text``.

    Values are first joined per block of ``chunk`` consecutive order values,
    then the blocks per group, so a very large group is assembled from many
    tasks' partial strings.
    """
    text = F.coalesce(F.col(value_col).cast("string"), F.lit(null_text))
    block = F.floor(F.col(order_col) / chunk).alias("_block")
    parts = df.groupBy(*group_cols, block).agg(
        F.sort_array(F.collect_list(F.struct(F.col(order_col).alias("o"), text.alias("t")))).alias("_items")
    )
    parts = parts.select(
        *group_cols, "_block", F.array_join(F.transform("_items", lambda x: x["t"]), sep).alias("_text")
    )
    whole = parts.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct(F.col("_block").alias("b"), F.col("_text").alias("t")))).alias("_p")
    )
    return whole.select(*group_cols, F.array_join(F.transform("_p", lambda x: x["t"]), sep).alias("members"))


def reconcile_members(df: DataFrame, list_col: str, side_col: str, member_col: str, left: str, right: str) -> DataFrame:
    """Per list: row counts of both sides and whether they hold the same members.

    Equal means both sides exist, have the same number of rows, and every
    member of each side occurs in the other; multiplicity and order do not
    matter beyond the size check, and a null member matches nothing.
    """
    per_member = df.groupBy(list_col, member_col).agg(
        F.count_if(F.col(side_col) == left).alias("_l"), F.count_if(F.col(side_col) == right).alias("_r")
    )
    matched = (F.col("_l") > 0) & (F.col("_r") > 0) & F.col(member_col).isNotNull()
    per_list = per_member.groupBy(list_col).agg(
        F.sum("_l").alias(f"{left}_size"),
        F.sum("_r").alias(f"{right}_size"),
        F.bool_and(matched).alias("_all"),
    )
    ls, rs = F.col(f"{left}_size"), F.col(f"{right}_size")
    return per_list.select(
        list_col,
        ls.cast("bigint").alias(f"{left}_size"),
        rs.cast("bigint").alias(f"{right}_size"),
        ((ls > 0) & (rs > 0) & (ls == rs) & F.col("_all")).alias("equal"),
    )
