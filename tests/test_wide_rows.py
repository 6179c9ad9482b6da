"""Joins on row keys are split where one row holds most cells. All cells are made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from widecol.operators import mutations, reads
from widecol.operators.keys import KeyFilter
from widecol.operators.versions import newest_cells

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}


@pytest.fixture(scope="module")
def tables(spark):
    """Cells and requests of which one row, b'hot', holds most."""
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    hot = F.col("id") % 10 < 8
    key = F.encode(F.when(hot, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id").cast("string"))), "UTF-8")
    cells = spark.range(0, 40000, 1, 8).select(
        F.col("id").alias("cell_id"),
        F.lit("t").alias("table_name"),
        key.alias("row_key"),
        F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("family"),
        F.concat(F.lit("q"), (F.col("id") % 20000).cast("string")).alias("qualifier"),
        F.col("id").alias("ts"),
        F.lit(0).cast("long").alias("seq"),
        F.encode(F.sha2(F.col("id").cast("string"), 256), "UTF-8").alias("value"),
    )
    requests = cells.select(
        F.col("cell_id").alias("request_id"), F.col("cell_id").alias("batch_id"), F.lit(0).alias("pos"), "table_name", "row_key", "family", "qualifier"
    )
    yield cells, requests
    for name in SETTINGS:
        spark.conf.unset(name)


def final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_split_wide_rows(tables):
    cells, requests = tables
    few = requests.where("request_id % 1000 in (0, 9)")
    assert "skew=true" in final_plan(reads.bulk_get(few, cells, apart=True).groupBy().count())
    results, _ = reads.multi_get(requests, cells)
    assert "skew=true" in final_plan(results)


def test_value_filters_split_wide_rows(tables):
    cells, _ = tables
    newest = newest_cells(cells)
    stored = hashlib.sha256(b"0").hexdigest().encode()
    assert "skew=true" in final_plan(reads.filter_by_values(newest, [("a", "q0", stored)], filter_if_missing=True))
    assert "skew=true" in final_plan(reads.filter_by_values(newest, [("a", "q0", b"other")]))


def test_conditional_puts_and_deletes_split_wide_rows(spark, tables):
    cells, requests = tables
    assert "skew=true" in final_plan(mutations.put_if_exists(cells, cells.where("cell_id % 7 = 0")))
    limits = spark.createDataFrame([("t", "a", 2)], "table_name string, family string, max_versions int")
    few = requests.where("request_id % 500 = 0").withColumn("qualifier", F.lit(None).cast("string"))
    assert "skew=true" in final_plan(mutations.delete_cells(cells, few, limits, 2))


def test_key_filter_loses_no_key_and_rules_out_most_others(spark):
    every = spark.range(50000).select(F.encode(F.col("id").cast("string"), "UTF-8").alias("row_key"), F.lit("t").alias("table_name"), "id")
    keys = every.where("id % 10 = 0").unionByName(every.where("id = 1").withColumn("row_key", F.lit(None).cast("binary")))
    passed = every.where(KeyFilter(keys, ["table_name", "row_key"]).may_hold())
    assert passed.where("id % 10 = 0").count() == 5000
    assert passed.count() < 5100
    assert every.where(KeyFilter(keys.limit(0), ["table_name", "row_key"]).may_hold()).count() == 0
