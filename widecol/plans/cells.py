"""Read and export jobs over the stored cell table (``cell_versions``).

Every job resolves versions the same way: per coordinate the newest version
is the greatest ``(ts, seq)``, then value bytes; re-sent copies count once;
a null qualifier is the coordinate ``''``. Key, family and qualifier filters
are applied to the stored versions so Parquet skips what it can.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widecol.functions.binary import hex_upper
from widecol.functions.text import utf8_text
from widecol.operators.reads import filter_by_values, get_row, project_columns, scan_range
from widecol.operators.versions import COORDINATE, distinct_versions, latest_versions, newest_cells
from widecol.session import output_dir
from widecol.sources.cells import VERSION_COLUMNS, read_cells
from widecol.sources.tables import snapshot_table as store_snapshot


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of every table with the newest version of each of its cells."""
    return newest_cells(read_cells(spark, data_dir)).select(*COORDINATE, "ts", "seq", "value")


def scan_range_job(
    spark: SparkSession, data_dir: str, table: str = "metrics", start: bytes = b"1", stop: bytes = b"2"
) -> DataFrame:
    """Newest cells of rows with ``start <= row_key < stop`` (unsigned bytes) in one table."""
    cells = scan_range(read_cells(spark, data_dir, [table]), start, stop)
    return newest_cells(cells).select("row_key", "family", "qualifier", "ts", "value")


def get_row_job(
    spark: SparkSession, data_dir: str, table: str = "profile", row_key: bytes = b"u000000000000"
) -> DataFrame:
    """Point lookup: the newest cells of one row (empty when absent)."""
    return get_row(read_cells(spark, data_dir, [table]), row_key).select("family", "qualifier", "ts", "value")


def project_columns_job(
    spark: SparkSession,
    data_dir: str,
    table: str = "profile",
    families: tuple[str, ...] = ("personal",),
    columns: tuple[tuple[str, str], ...] = (("professional", "dept"),),
) -> DataFrame:
    """Scan limited to whole families and single columns; rows with none of them vanish."""
    cells = project_columns(read_cells(spark, data_dir, [table]), list(families), list(columns))
    return newest_cells(cells).select("row_key", "family", "qualifier", "value")


def filter_by_value(
    spark: SparkSession,
    data_dir: str,
    table: str = "logs",
    column: tuple[str, str] = ("events", "severity"),
    value: bytes = b"7",
    filter_if_missing: bool = False,
) -> DataFrame:
    """Whole rows whose newest ``family:qualifier`` equals ``value``; rows lacking it pass by default."""
    newest = newest_cells(read_cells(spark, data_dir, [table]))
    kept = filter_by_values(newest, [(column[0], column[1], value)], filter_if_missing)
    return kept.select("row_key", "family", "qualifier", "value")


def filter_by_values_job(
    spark: SparkSession,
    data_dir: str,
    table: str = "logs",
    conditions: tuple[tuple[str, str, bytes], ...] = (("events", "severity", b"7"), ("events", "code", b"E0042")),
    filter_if_missing: bool = False,
) -> DataFrame:
    """Whole rows meeting every column-equals-value condition on newest versions."""
    newest = newest_cells(read_cells(spark, data_dir, [table]))
    return filter_by_values(newest, list(conditions), filter_if_missing).select("row_key", "family", "qualifier", "value")


def flatten_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every newest cell as readable text (UTF-8 with invalid bytes replaced)."""
    newest = newest_cells(read_cells(spark, data_dir))
    return newest.select(
        "table_name",
        utf8_text("row_key").alias("row_key"),
        "family",
        "qualifier",
        "ts",
        utf8_text("value").alias("value"),
    )


def hex_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every newest cell with key and value as upper-case hex text (loads back exactly)."""
    newest = newest_cells(read_cells(spark, data_dir))
    return newest.select(
        "table_name",
        hex_upper("row_key").alias("row_key_hex"),
        "family",
        "qualifier",
        hex_upper("value").alias("value_hex"),
    )


def latest_versions_job(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The newest ``n`` versions of every cell of every table, ranked 1..n."""
    out = latest_versions(read_cells(spark, data_dir), n)
    return out.select(*VERSION_COLUMNS, "rank")


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coordinate: versions, first and last timestamp, distinct values."""
    cells = read_cells(spark, data_dir).withColumn("qualifier", F.coalesce(F.col("qualifier"), F.lit("")))
    return cells.groupBy(*COORDINATE).agg(
        F.count_distinct("cell_id").alias("versions"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct("value").alias("distinct_values"),
    )


SNAPSHOT_INSTANT = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def snapshot_at(cells: DataFrame, instant: dt.datetime) -> DataFrame:
    """Every distinct stored version that had landed by ``instant`` (by ``written_at``)."""
    return distinct_versions(cells.where(F.col("written_at") <= F.lit(instant))).select(*VERSION_COLUMNS)


def snapshot_table(
    spark: SparkSession,
    data_dir: str,
    instant: dt.datetime = SNAPSHOT_INSTANT,
    name: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Store a named point-in-time copy of the cell table and return it."""
    root = root or output_dir(spark, "snapshots")
    name = name or f"cells_{instant.strftime('%Y%m%d_%H%M%S')}_{root.rsplit('-', 1)[-1]}"
    return store_snapshot(spark, snapshot_at(read_cells(spark, data_dir), instant), name, root)


def invalid_counters(spark: SparkSession, data_dir: str, table: str = "metrics") -> DataFrame:
    """Counter cells whose newest stored value is not an 8-byte long."""
    cells = read_cells(spark, data_dir, [table]).where(F.col("qualifier") == "counter")
    newest = newest_cells(cells)
    return newest.where(F.octet_length("value") != 8).select(
        "row_key", "family", "value", F.octet_length("value").alias("value_len")
    )


# Checks in SQL over the raw table.
NEWEST_SQL = """
WITH newest AS (
  SELECT table_name, row_key, family, coalesce(qualifier, '') AS qualifier, ts, seq, value, cell_id
  FROM cell_versions
  QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, coalesce(qualifier, '')
                             ORDER BY ts DESC, seq DESC, value DESC) = 1)
"""

SCAN_TABLE_SQL = NEWEST_SQL + "SELECT table_name, row_key, family, qualifier, ts, seq, value FROM newest"

SCAN_RANGE_SQL = NEWEST_SQL + """
SELECT row_key, family, qualifier, ts, value FROM newest
WHERE table_name = 'metrics' AND row_key >= '1'::BLOB AND row_key < '2'::BLOB
"""

GET_ROW_SQL = NEWEST_SQL + """
SELECT family, qualifier, ts, value FROM newest
WHERE table_name = 'profile' AND row_key = 'u000000000000'::BLOB
"""

PROJECT_COLUMNS_SQL = NEWEST_SQL + """
SELECT row_key, family, qualifier, value FROM newest
WHERE table_name = 'profile' AND (family = 'personal' OR (family = 'professional' AND qualifier = 'dept'))
"""

FILTER_BY_VALUE_SQL = NEWEST_SQL + """
SELECT row_key, family, qualifier, value FROM newest n
WHERE table_name = 'logs' AND NOT EXISTS (
  SELECT 1 FROM newest t WHERE t.table_name = 'logs' AND t.row_key = n.row_key
    AND t.family = 'events' AND t.qualifier = 'severity' AND t.value <> '7'::BLOB)
"""

FILTER_BY_VALUES_SQL = NEWEST_SQL + """
SELECT row_key, family, qualifier, value FROM newest n
WHERE table_name = 'logs' AND NOT EXISTS (
  SELECT 1 FROM newest t WHERE t.table_name = 'logs' AND t.row_key = n.row_key AND t.family = 'events'
    AND ((t.qualifier = 'severity' AND t.value <> '7'::BLOB) OR (t.qualifier = 'code' AND t.value <> 'E0042'::BLOB)))
"""

HEX_COLUMNS_SQL = NEWEST_SQL + """
SELECT table_name, upper(hex(row_key)), family, qualifier, upper(hex(value)) FROM newest
"""

LATEST_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT cell_id, table_name, row_key, family, coalesce(qualifier, '') AS qualifier, ts, seq, value
           FROM cell_versions),
c AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier, ts
                                                 ORDER BY seq DESC, value DESC, cell_id DESC) = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY ts DESC) AS rank FROM c)
SELECT cell_id, table_name, row_key, family, qualifier, ts, seq, value, rank::INT FROM r WHERE rank <= 3
"""

VERSION_HISTORY_SQL = """
SELECT table_name, row_key, family, coalesce(qualifier, '') AS qualifier, count(DISTINCT cell_id) AS versions,
       min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT value) AS distinct_values
FROM cell_versions GROUP BY ALL
"""

SNAPSHOT_TABLE_SQL = """
SELECT DISTINCT cell_id, table_name, row_key, family, qualifier, ts, seq, value FROM cell_versions
WHERE written_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00'
"""

INVALID_COUNTERS_SQL = NEWEST_SQL + """
SELECT row_key, family, value, octet_length(value)::INT AS value_len FROM newest
WHERE table_name = 'metrics' AND qualifier = 'counter' AND octet_length(value) <> 8
"""
