"""Structured Streaming jobs: upserts, counters, log triage, running counts, price band.

Every job takes a streaming DataFrame (file, Kafka or any other source with
the input table's columns) and an output folder, starts a query with a
checkpoint under that folder, and returns the ``StreamingQuery``. A matching
``read_*`` function turns the output folder into the job's current result.
Stopping and restarting with the same folder resumes from the checkpoint:
no input is lost and none is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from widecol.functions.binary import bytes_to_long, long_to_bytes
from widecol.operators import tokens as tok
from widecol.operators.versions import COORDINATE, newest_cells, normalize_qualifier
from widecol.plans.customers import customer_cells, in_band, parse_customer_log, read_customers
from widecol.sources.cells import CELL_COLUMNS
from widecol.sources.lines import parse_cell_lines
from widecol.sources.tables import create_table
from widecol.streaming.sinks import (
    foreach_batch,
    latest_by_key,
    read_batches,
    start,
    write_batch,
    write_once,
    write_text_batch,
)

PUT_SCHEMA = "line_id bigint, arrived_at timestamp, source_file string, value string"
DELTA_SCHEMA = (
    "delta_id bigint, table_name string, row_key binary, family string, qualifier string, "
    "delta bigint, ts bigint, batch_no int"
)
APP_LOG_SCHEMA = "line_id bigint, host string, logged_at timestamp, value string"
CUSTOMER_LOG_SCHEMA = "line_id bigint, source_file string, value string"
_CELLS = "table_name string, row_key binary, family string, qualifier string, ts bigint, seq bigint, value binary"


# Streaming upsert of put lines.


def start_bulk_put(lines: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse put lines per micro-batch; valid cells go to ``puts/``, invalid lines to ``quarantine/``.

    Streamed cells are kept apart from the base table and merged on read.
    """
    parsed = parse_cell_lines(lines)
    both = parsed.records.select(
        F.lit(None).cast("string").alias("reason"), F.lit(None).cast("string").alias("line"), *CELL_COLUMNS
    ).unionByName(
        parsed.rejects.select(
            "reason",
            F.col("value").alias("line"),
            *[F.lit(None).cast(t).alias(c) for c, t in zip(CELL_COLUMNS, ["string", "binary", "string", "string", "bigint", "bigint", "binary"])],
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("reason").isNull()).select(*CELL_COLUMNS), f"{out_dir}/puts", batch_id)
        write_batch(batch.where(F.col("reason").isNotNull()).select("reason", "line"), f"{out_dir}/quarantine", batch_id)

    return start(foreach_batch(both, handle), f"{out_dir}/checkpoint", trigger)


def read_bulk_put(spark: SparkSession, out_dir: str, base: DataFrame) -> DataFrame:
    """Newest cell of every coordinate over the base table and all streamed puts."""
    puts = read_batches(spark, f"{out_dir}/puts", _CELLS).drop("batch_id")
    return newest_cells(base.select(*CELL_COLUMNS).unionByName(puts)).select(*COORDINATE, "ts", "seq", "value")


# Streaming counters.


def start_counter_increment(
    deltas: DataFrame, stored: DataFrame, out_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Apply counter deltas exactly once and write each new total as a newer version.

    Re-sent deltas (same ``delta_id``) are dropped by the stream's own
    de-duplication state, so a copy arriving in a later batch or after a
    restart is ignored; running sums per counter live in the aggregation
    state. Each batch joins the changed sums with the stored counters (a
    static table) and appends new 8-byte versions under ``versions/``;
    counters stored in another width go to ``quarantine/``.
    """
    sums = (
        deltas.where(F.col("delta").isNotNull())
        .dropDuplicates(["delta_id"])
        .groupBy(*COORDINATE)
        .agg(F.sum("delta").alias("_sum"), F.count(F.lit(1)).alias("deltas"), F.max("ts").alias("_dts"))
    )
    spark = deltas.sparkSession
    base_dir = f"{out_dir}/stored_counters"
    # The stored counters are resolved once per query (kept across restarts),
    # so a micro-batch reads one compact row per counter instead of the table.
    write_once(newest_cells(normalize_qualifier(stored)), base_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        base = spark.read.parquet(base_dir)
        j = batch.join(base, COORDINATE, "left")
        bad = F.col("value").isNotNull() & (F.octet_length("value") != 8)
        total = F.coalesce(bytes_to_long(F.col("value")), F.lit(0)) + F.col("_sum")
        versions = j.where(~bad).select(
            *COORDINATE,
            F.greatest(F.coalesce(F.col("ts"), F.col("_dts")), F.col("_dts")).alias("ts"),
            # Where the stored timestamp wins, the new version has to step past the stored one.
            (F.when(F.col("ts") >= F.col("_dts"), F.col("seq") + 1).otherwise(0) + batch_id).cast("bigint").alias("seq"),
            long_to_bytes(total).alias("value"),
            F.col("deltas").cast("bigint").alias("deltas"),
        )
        write_batch(versions, f"{out_dir}/versions", batch_id)
        rejects = j.where(bad).select(*COORDINATE, "value", F.octet_length("value").alias("value_len"))
        write_batch(rejects, f"{out_dir}/quarantine", batch_id)

    return start(foreach_batch(sums, handle, "update"), f"{out_dir}/checkpoint", trigger)


def read_counter_increment(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each touched counter's latest total and the number of distinct deltas applied."""
    versions = read_batches(spark, f"{out_dir}/versions", f"{_CELLS}, deltas bigint")
    last = latest_by_key(versions, COORDINATE)
    return last.select("row_key", "family", "qualifier", bytes_to_long("value").alias("total"), "deltas")


# Streaming log triage and running counts.


def start_bad_log_lines(logs: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append ERROR and WARN lines (a line with both twice) to a text folder as they arrive.

    ``text/`` holds the lines; ``rows/`` the same rows with line id and level.
    """
    bad = tok.bad_log_lines(logs)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_text_batch(batch.select("value"), f"{out_dir}/text", batch_id)
        write_batch(batch, f"{out_dir}/rows", batch_id)

    return start(foreach_batch(bad, handle), f"{out_dir}/checkpoint", trigger)


def read_bad_log_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every ERROR/WARN row written so far (``line_id, matched, value``)."""
    return read_batches(spark, f"{out_dir}/rows", "line_id bigint, matched string, value string").drop("batch_id")


def _start_running_counts(counts: DataFrame, out_dir: str, trigger: dict | None) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/updates", batch_id)

    return start(foreach_batch(counts, handle, "update"), f"{out_dir}/checkpoint", trigger)


def start_word_count(logs: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Running word counts; each batch appends the counts it changed."""
    return _start_running_counts(tok.count_tokens(tok.words(logs), "word"), out_dir, trigger)


def read_word_count(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest running count of every word."""
    return latest_by_key(read_batches(spark, f"{out_dir}/updates", "word string, n bigint"), ["word"])


def start_log_level_counts(logs: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Running line counts per UTC day and level.

    No watermark: a line arriving late for its day still counts toward that
    day. The state holds one counter per (day, level), so it stays small.
    """
    counts = logs.groupBy(tok.utc_day("logged_at").alias("day"), tok.log_level().alias("level")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return _start_running_counts(counts, out_dir, trigger)


def read_log_level_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest running count per (day, level)."""
    updates = read_batches(spark, f"{out_dir}/updates", "day date, level string, n bigint")
    return latest_by_key(updates, ["day", "level"])


# Streaming price band.


def start_price_band(lines: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse customer log lines as they arrive; upsert in-band records as cells keyed by id.

    Cells go to the ``customer`` table under ``tables/customer``, rejected
    lines to ``quarantine/``.
    """
    spark = lines.sparkSession
    table_dir = create_table(spark, f"{out_dir}/tables/customer", "customer", ["column1", "column2", "column3", "column4"])
    parsed = parse_customer_log(lines)
    cells = customer_cells(in_band(parsed.records))
    tagged = cells.select(F.lit(None).cast("string").alias("reason"), F.lit(None).cast("string").alias("line"), *CELL_COLUMNS)
    rejects = parsed.rejects.select(
        "reason", F.col("value").alias("line"),
        *[F.lit(None).cast(t).alias(c) for c, t in zip(CELL_COLUMNS, ["string", "binary", "string", "string", "bigint", "bigint", "binary"])],
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where(F.col("reason").isNull()).select(*CELL_COLUMNS), f"{table_dir}/cells", batch_id)
        write_batch(batch.where(F.col("reason").isNotNull()).select("reason", "line"), f"{out_dir}/quarantine", batch_id)

    return start(foreach_batch(tagged.unionByName(rejects), handle), f"{out_dir}/checkpoint", trigger)


def read_price_band(spark: SparkSession, out_dir: str) -> DataFrame:
    """The customer records read back from the streamed cells (newest line per id wins)."""
    cells = read_batches(spark, f"{out_dir}/tables/customer/cells", _CELLS).drop("batch_id")
    return read_customers(cells)
