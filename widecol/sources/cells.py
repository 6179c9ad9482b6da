"""Readers for stored cell tables.

A stored table holds one row per written version:
``cell_id, table_name, row_key, family, qualifier, ts, seq, value``
(plus ``written_at`` when the landing time is known). Rows equal in
``cell_id`` are re-sent copies of one version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widecol.session import read_table

CELL_COLUMNS = ["table_name", "row_key", "family", "qualifier", "ts", "seq", "value"]
VERSION_COLUMNS = ["cell_id", *CELL_COLUMNS]

CELL_SCHEMA = (
    "table_name string, row_key binary, family string, qualifier string, "
    "ts bigint, seq bigint, value binary"
)


def read_cells(
    spark: SparkSession,
    data_dir: str,
    tables: list[str] | None = None,
    name: str = "cell_versions",
) -> DataFrame:
    """Stored versions of ``tables`` (all when None); the filter reaches the Parquet scan."""
    df = read_table(spark, data_dir, name)
    if tables:
        df = df.where(F.col("table_name").isin(tables))
    return df


def read_cells_catalog(spark: SparkSession, name: str, tables: list[str] | None = None) -> DataFrame:
    """Stored versions from catalog table ``name`` (for instance one saved bucketed by row key)."""
    df = spark.table(name)
    if tables:
        df = df.where(F.col("table_name").isin(tables))
    return df


def empty_cells(spark: SparkSession) -> DataFrame:
    """An empty cell frame with the standard schema."""
    return spark.createDataFrame([], CELL_SCHEMA)
