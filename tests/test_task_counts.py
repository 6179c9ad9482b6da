"""Numbers of tasks follow the data, and pages take few keys from each task. All rows are made up for the test."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from widecol import session
from widecol.functions.binary import PRESPLIT_KEYS
from widecol.operators import paging
from widecol.plans import layout
from widecol.sources.tables import families_of, write_key_ranges


def keyed(spark, n: int):
    return spark.range(n).select(
        F.encode(F.lpad(F.col("id").cast("string"), 9, "0"), "UTF-8").alias("row_key"), F.lit("f").alias("family"), F.lit("q").alias("qualifier"), "id"
    )


@pytest.mark.parametrize("rows, files", [(1000, 1), (10_000, 10)])
def test_ten_times_the_rows_take_ten_times_the_tasks(spark, scratch_dir, monkeypatch, rows, files):
    monkeypatch.setattr(session, "TASK_ROWS", 1000)
    cells = keyed(spark, rows).withColumn("range_id", F.lit(3))
    write_key_ranges(cells, f"{scratch_dir}/cells", cells)
    assert len(glob.glob(f"{scratch_dir}/cells/range_id=3/*.parquet")) == files
    ranked = paging.global_rank(keyed(spark, rows), ["row_key"])
    assert ranked.where("rank != id + 1").count() == 0 and ranked.count() == rows


def test_few_keys_leave_each_task(spark):
    rows = keyed(spark, 20_000).repartition(7)
    rows = rows.unionByName(rows.limit(50)).unionByName(rows.where("id = 3"))
    passed = rows.select("row_key").mapInArrow(lambda batches: paging._smallest(batches, 11), "row_key binary")
    counts = passed.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in counts) == 11
    keys = [bytes(r.row_key) for r in paging.smallest_keys(rows, 11).collect()]
    assert keys == [b"%09d" % i for i in range(11)]
    assert paging.smallest_keys(rows.limit(0), 11).count() == 0


def test_declared_split_keys_can_be_read_back(spark, sf001, scratch_dir):
    laid = layout.write_presplit(spark, sf001, out_dir=scratch_dir)
    declared = families_of(spark, scratch_dir).collect()
    assert {(r.table_name, r.family) for r in declared} == {tuple(r) for r in laid.select("table_name", "family").distinct().collect()}
    assert all(r.split_keys == list(PRESPLIT_KEYS) and r.max_versions >= 1 for r in declared) and declared
