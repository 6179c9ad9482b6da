"""Customer price log -> price band -> ``customer`` cell table -> records.

The log is pipe-delimited ``id|customcode|code|price``. Lines with fewer than
four fields or a price that is not a finite number are quarantined. Records
with ``110 <= price <= 500`` are stored as cells keyed by ``id`` in families
``column1``..``column4`` and read back as records; when an id repeats, the
line with the greatest ``line_id`` is the newest version (its ``seq``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widecol.functions.binary import utf8_bytes
from widecol.operators.records import ColumnMapping, cells_to_records, records_to_cells
from widecol.operators.versions import newest_cells
from widecol.session import output_dir, read_table
from widecol.sources.lines import Parsed, parse_delimited
from widecol.sources.tables import append_cells, create_table, read_cells_table

FIELDS = ["id", "customcode", "code", "price"]
PRICE_LOW, PRICE_HIGH = 110.0, 500.0
CUSTOMER_TABLE = "customer"
CUSTOMER_COLUMNS = [
    ColumnMapping("id", "column1", "id"),
    ColumnMapping("customcode", "column2", "customcode"),
    ColumnMapping("code", "column3", "code"),
    ColumnMapping("price", "column4", "price", "double"),
]


def parse_customer_log(lines: DataFrame) -> Parsed:
    """Split lines on '|' under the four-field schema; price must be a finite number."""
    return parse_delimited(lines, "|", FIELDS, numeric={"price": "double"})


def in_band(records: DataFrame, low: float = PRICE_LOW, high: float = PRICE_HIGH) -> DataFrame:
    """Records with ``low <= price <= high`` (inclusive): the SQL step of the pipeline.

    The records frame is passed to ``spark.sql`` directly, so no temporary
    view is registered in the session.
    """
    return records.sparkSession.sql(
        "SELECT * FROM {records} WHERE price >= {low} AND price <= {high}", records=records, low=low, high=high
    )


def customer_cells(records: DataFrame) -> DataFrame:
    """Records as cells of ``customer`` keyed by id; ``seq`` is the line id."""
    return records_to_cells(
        records, utf8_bytes(F.col("id")), CUSTOMER_COLUMNS, CUSTOMER_TABLE, ts=F.lit(0).cast("bigint"),
        seq=F.col("line_id"),
    )


def read_customers(cells: DataFrame) -> DataFrame:
    """Newest customer cells back to ``id, customcode, code, price`` records."""
    rec = cells_to_records(newest_cells(cells), CUSTOMER_COLUMNS)
    return rec.select("id", "customcode", "code", "price")


def price_band_etl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the customer log, keep the price band, store it as cells, read it back.

    Writes ``quarantine/`` (rejected lines) and ``tables/customer`` under
    ``out_dir``; returns the records read back from the stored table.
    """
    out = out_dir or output_dir(spark, "price_band_etl")
    parsed = parse_customer_log(read_table(spark, data_dir, "customer_log"))
    parsed.rejects.write.mode("errorifexists").parquet(f"{out}/quarantine/customer_log")
    table_dir = create_table(spark, f"{out}/tables/{CUSTOMER_TABLE}", CUSTOMER_TABLE, [m.family for m in CUSTOMER_COLUMNS])
    append_cells(customer_cells(in_band(parsed.records)), table_dir)
    return read_customers(read_cells_table(spark, table_dir))


def customer_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer log lines that cannot become records, with the reason ('fields' or 'price')."""
    return parse_customer_log(read_table(spark, data_dir, "customer_log")).rejects.select(
        "line_id", "value", "reason"
    )


def customer_code_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer code: number of in-band customers and their average, lowest and highest price.

    Uses the same records the flagship stores (one per id, newest line wins),
    computed without the round trip through the table.
    """
    records = in_band(parse_customer_log(read_table(spark, data_dir, "customer_log")).records)
    latest = records.groupBy("id").agg(F.max_by(F.struct("customcode", "price"), F.col("line_id")).alias("r"))
    return latest.groupBy(F.col("r.customcode").alias("customcode")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("r.price").alias("avg_price"),
        F.min("r.price").alias("min_price"),
        F.max("r.price").alias("max_price"),
    )


# The same questions in SQL over the raw log, for checking the jobs above.
_CUSTOMER_RECORDS_SQL = r"""
WITH split AS (
  SELECT line_id, value,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, '\|+$', '') = '' THEN []
              ELSE string_split(regexp_replace(value, '\|+$', ''), '|') END AS f
  FROM customer_log),
fields AS (
  SELECT line_id, value, len(f) AS n, f[1] AS id, f[2] AS customcode, f[3] AS code,
         regexp_replace(f[4], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS price_text
  FROM split),
typed AS (
  SELECT *, CASE WHEN regexp_full_match(price_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN TRY_CAST(price_text AS DOUBLE) END AS price
  FROM fields)
"""

PRICE_BAND_ETL_SQL = _CUSTOMER_RECORDS_SQL + """
SELECT id, arg_max(customcode, line_id) AS customcode, arg_max(code, line_id) AS code,
       arg_max(price, line_id) AS price
FROM typed
WHERE n >= 4 AND isfinite(price) AND price BETWEEN 110 AND 500
GROUP BY id
"""

CUSTOMER_LOG_REJECTS_SQL = _CUSTOMER_RECORDS_SQL + """
SELECT line_id, value, CASE WHEN n < 4 THEN 'fields' ELSE 'price' END AS reason
FROM typed
WHERE n < 4 OR price IS NULL OR NOT isfinite(price)
"""

CUSTOMER_CODE_STATS_SQL = "WITH records AS (" + _CUSTOMER_RECORDS_SQL + """
SELECT id, arg_max(customcode, line_id) AS customcode, arg_max(price, line_id) AS price
FROM typed
WHERE n >= 4 AND isfinite(price) AND price BETWEEN 110 AND 500
GROUP BY id)
SELECT customcode, count(*) AS n, avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM records GROUP BY customcode
"""
