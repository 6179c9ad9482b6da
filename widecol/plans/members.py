"""Access-list jobs over ``member_lists`` (primary and replica copies of named lists)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from widecol.operators import groups
from widecol.session import read_table

BATCH_SIZE = 4


def member_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both copies (primary, replica) of every access list, one row per member."""
    return read_table(spark, data_dir, "member_lists")


def batch_rows_job(spark: SparkSession, data_dir: str, n: int = BATCH_SIZE) -> DataFrame:
    """Each access list cut into consecutive batches of ``n`` members in list order."""
    rows = member_lists(spark, data_dir).select("entry_id", "list_name", "side", "pos")
    out = groups.batch_rows(rows, ["list_name", "side"], ["pos", "entry_id"], n)
    return out.select("entry_id", "list_name", "side", "batch_no")


def group_concat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each list's members joined with commas in list order (null written as 'null')."""
    return groups.group_concat(member_lists(spark, data_dir), ["list_name", "side"], "pos", "member")


def reconcile_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per list: sizes of the primary and replica copies and whether they hold the same members."""
    return groups.reconcile_members(member_lists(spark, data_dir), "list_name", "side", "member", "primary", "replica")


BATCH_ROWS_SQL = """
SELECT entry_id, list_name, side,
       ((row_number() OVER (PARTITION BY list_name, side ORDER BY pos, entry_id) - 1) // 4)::INT AS batch_no
FROM member_lists
"""

GROUP_CONCAT_SQL = """
SELECT list_name, side, string_agg(coalesce(member, 'null'), ',' ORDER BY pos) AS members
FROM member_lists GROUP BY ALL
"""

RECONCILE_MEMBERS_SQL = """
WITH m AS (SELECT list_name, member, count(*) FILTER (WHERE side = 'primary') AS l,
                  count(*) FILTER (WHERE side = 'replica') AS r
           FROM member_lists GROUP BY ALL)
SELECT list_name, sum(l)::BIGINT AS primary_size, sum(r)::BIGINT AS replica_size,
       sum(l) > 0 AND sum(r) > 0 AND sum(l) = sum(r) AND bool_and(l > 0 AND r > 0 AND member IS NOT NULL) AS equal
FROM m GROUP BY list_name
"""
