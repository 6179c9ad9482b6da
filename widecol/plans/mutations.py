"""Mutation jobs: puts, conditional puts, counters, deletes, retention, batched gets.

Stored tables are never rewritten in place. Puts and counter totals are
appended next to the base table and resolved on read; deletes and retention
write the new table state to a new location. Invalid input lines and
counters that cannot be updated are written to a quarantine folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widecol.functions.binary import bytes_to_long
from widecol.operators import mutations as ops
from widecol.operators.reads import bulk_get, matching_rows, multi_get, rows_of
from widecol.operators.versions import COORDINATE, newest_cells, retain_versions
from widecol.session import output_dir, read_table
from widecol.sources.cells import CELL_COLUMNS, VERSION_COLUMNS, read_cells
from widecol.sources.lines import Parsed, parse_cell_lines
from widecol.sources.tables import append_cells, read_cells_table, write_cells

PUT_TABLES = ["profile", "metrics"]


def parse_put_lines(spark: SparkSession, data_dir: str) -> Parsed:
    """Put lines -> cells of ``profile`` ('u' keys) or ``metrics`` (the rest), plus rejects."""
    return parse_cell_lines(read_table(spark, data_dir, "put_lines"))


def _limits(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Per-family version limits and the largest one (a single number from a small settings table)."""
    settings = read_table(spark, data_dir, "family_settings")
    top = settings.agg(F.max(F.greatest(F.col("max_versions"), F.lit(1)))).first()[0]
    return settings, int(top or 1)


def bulk_put_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse put lines, append valid puts beside the stored table, return the newest cells.

    Invalid lines go to ``quarantine/put_lines``. A failed write fails the job.
    """
    out = out_dir or output_dir(spark, "bulk_put")
    parsed = parse_put_lines(spark, data_dir)
    parsed.rejects.write.mode("errorifexists").parquet(f"{out}/quarantine/put_lines")
    append_cells(parsed.records.withColumnRenamed("line_id", "cell_id"), f"{out}/puts")
    puts = read_cells_table(spark, f"{out}/puts")
    stored = read_cells(spark, data_dir, PUT_TABLES)
    return ops.bulk_put(stored, puts).select(*COORDINATE, "ts", "seq", "value")


def put_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put lines that cannot become cells, with the reason.

    'fields' when the line has neither 4 nor 6 fields, 'empty_key' when the
    row key is empty, 'version' when a six-field line's ts or seq is not a
    base-10 integer.
    """
    return parse_put_lines(spark, data_dir).rejects.select("line_id", "value", "reason")


def put_if_exists_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply put lines only to rows that already exist; return the applied puts."""
    out = out_dir or output_dir(spark, "put_if_exists")
    puts = parse_put_lines(spark, data_dir).records
    applied = ops.put_if_exists(puts, read_cells(spark, data_dir, PUT_TABLES))
    append_cells(applied.withColumnRenamed("line_id", "cell_id"), f"{out}/puts")
    back = read_cells_table(spark, f"{out}/puts").withColumnRenamed("cell_id", "line_id")
    return back.select("line_id", *CELL_COLUMNS)


def put_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose newest value a batch of put lines changes, with old and new values."""
    puts = parse_put_lines(spark, data_dir).records
    return ops.put_changes(read_cells(spark, data_dir, PUT_TABLES), puts)


def bulk_increment_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add counter deltas to 8-byte counters; write each total as a newer version.

    Counters stored in another width are quarantined. Returns the totals
    read back from the written versions.
    """
    out = out_dir or output_dir(spark, "bulk_increment")
    deltas = read_table(spark, data_dir, "counter_deltas")
    update = ops.bulk_increment(read_cells(spark, data_dir, ["metrics"]), deltas)
    update.rejects.write.mode("errorifexists").parquet(f"{out}/quarantine/counters")
    update.totals.select(*CELL_COLUMNS, "deltas").sortWithinPartitions("row_key").write.mode(
        "errorifexists"
    ).parquet(f"{out}/counters")
    back = spark.read.parquet(f"{out}/counters")
    return back.select(
        "row_key", "family", "qualifier", bytes_to_long("value").alias("total"), "deltas"
    )


def bulk_delete_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove whole rows named by row-delete requests; the new state goes to a new location."""
    out = out_dir or output_dir(spark, "bulk_delete")
    state = ops.bulk_delete(read_cells(spark, data_dir), read_table(spark, data_dir, "delete_requests"))
    write_cells(state.select(*VERSION_COLUMNS), out)
    return read_cells_table(spark, out).select(*VERSION_COLUMNS)


def delete_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete requests whose target does not exist, so they change nothing.

    A row delete (family null) misses when the row has no cell, a family
    delete (qualifier null) when the row has no cell in that family, a column
    delete when that coordinate has no version. Re-sent copies count once.
    Stored cells are first cut to the requested rows, so the three existence
    checks run on a small set.
    """
    requests = read_table(spark, data_dir, "delete_requests").dropDuplicates(["request_id"])
    kind = (
        F.when(F.col("family").isNull(), F.lit("row"))
        .when(F.col("qualifier").isNull(), F.lit("family"))
        .otherwise(F.lit("column"))
    )
    requests = requests.withColumn("kind", kind)
    touched = rows_of(read_cells(spark, data_dir), requests).select(
        "table_name", "row_key", "family", F.coalesce(F.col("qualifier"), F.lit("")).alias("qualifier")
    )
    row_keys, fam_keys = ["table_name", "row_key"], ["table_name", "row_key", "family"]
    misses = [
        requests.where(F.col("kind") == "row").join(touched.select(*row_keys).distinct(), row_keys, "left_anti"),
        requests.where(F.col("kind") == "family").join(touched.select(*fam_keys).distinct(), fam_keys, "left_anti"),
        requests.where(F.col("kind") == "column").join(touched.distinct(), COORDINATE, "left_anti"),
    ]
    out = misses[0].unionByName(misses[1]).unionByName(misses[2])
    return out.select("request_id", "table_name", "row_key", "family", "qualifier", "kind")


def delete_cells_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Retention, then family and column deletes; returns the newest surviving cell per coordinate."""
    out = out_dir or output_dir(spark, "delete_cells")
    limits, top = _limits(spark, data_dir)
    state = ops.delete_cells(
        read_cells(spark, data_dir), read_table(spark, data_dir, "delete_requests"), limits, top
    )
    write_cells(state.select(*VERSION_COLUMNS, "version_rank"), out)
    back = read_cells_table(spark, out, extra=("version_rank",))
    return back.where(F.col("version_rank") == 1).select(*COORDINATE, "ts", "seq", "value")


def retain_versions_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep each family's newest N versions of every cell; the limits are stored with the table."""
    out = out_dir or output_dir(spark, "retain_versions")
    limits, top = _limits(spark, data_dir)
    limits.dropDuplicates(["table_name", "family"]).write.mode("errorifexists").parquet(f"{out}/families")
    kept = retain_versions(read_cells(spark, data_dir), limits, top)
    write_cells(kept.select(*VERSION_COLUMNS, "rank"), out)
    return read_cells_table(spark, out, extra=("rank",)).select(*VERSION_COLUMNS, "rank")


def delete_by_values_job(
    spark: SparkSession,
    data_dir: str,
    table: str = "logs",
    conditions: tuple[tuple[str, str, bytes], ...] = (("events", "severity", b"7"), ("events", "code", b"E0042")),
    out_dir: str | None = None,
) -> DataFrame:
    """Delete whole rows whose newest values meet every column-equals-value condition.

    Rows lacking a tested column are kept (nothing to match). The matching
    row keys become row-delete requests; the table's remaining distinct
    versions are written to a new location and returned.
    """
    out = out_dir or output_dir(spark, "delete_by_values")
    stored = read_cells(spark, data_dir, [table])
    matching = matching_rows(newest_cells(stored), list(conditions))
    requests = matching.withColumn("family", F.lit(None).cast("string"))
    write_cells(ops.bulk_delete(stored, requests).select(*VERSION_COLUMNS), out)
    return read_cells_table(spark, out).select(*VERSION_COLUMNS)


def bulk_get_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest cells of every requested row that exists, once per request."""
    requests = read_table(spark, data_dir, "key_requests")
    out = bulk_get(requests, read_cells(spark, data_dir), apart=True)
    return out.select("request_id", "table_name", "row_key", "family", "qualifier", "value")


def multi_get_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One result per request, per batch; batches holding a null key are rejected."""
    out = out_dir or output_dir(spark, "multi_get")
    results, rejected = multi_get(read_table(spark, data_dir, "key_requests"), read_cells(spark, data_dir))
    rejected.write.mode("errorifexists").parquet(f"{out}/quarantine/batches")
    return results


# Checks in SQL over the raw tables.
_PUTS_SQL = r"""
WITH split AS (
  SELECT line_id, arrived_at, value,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ',+$', '') = '' THEN []
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM put_lines),
puts AS (
  SELECT line_id, CASE WHEN starts_with(f[1], 'u') THEN 'profile' ELSE 'metrics' END AS table_name,
         encode(f[1]) AS row_key, f[2] AS family, f[3] AS qualifier,
         CASE WHEN len(f) = 6 THEN TRY_CAST(f[5] AS BIGINT) ELSE epoch_ms(arrived_at) END AS ts,
         CASE WHEN len(f) = 6 THEN TRY_CAST(f[6] AS BIGINT) ELSE line_id END AS seq,
         encode(f[4]) AS value
  FROM split
  WHERE f[1] <> '' AND (len(f) = 4 OR (len(f) = 6 AND regexp_full_match(f[5], '[+-]?[0-9]+')
                                        AND regexp_full_match(f[6], '[+-]?[0-9]+')))),
stored AS (
  SELECT table_name, row_key, family, coalesce(qualifier, '') AS qualifier, ts, seq, value FROM cell_versions
  WHERE table_name IN ('profile', 'metrics'))
"""

BULK_PUT_SQL = _PUTS_SQL + """
SELECT table_name, row_key, family, qualifier, ts, seq, value
FROM (SELECT * FROM stored UNION ALL SELECT table_name, row_key, family, qualifier, ts, seq, value FROM puts)
QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY ts DESC, seq DESC, value DESC) = 1
"""

PUT_IF_EXISTS_SQL = _PUTS_SQL + """
SELECT line_id, table_name, row_key, family, qualifier, ts, seq, value FROM puts p
WHERE EXISTS (SELECT 1 FROM stored s WHERE s.table_name = p.table_name AND s.row_key = p.row_key)
"""

PUT_CHANGES_SQL = _PUTS_SQL + """,
before AS (SELECT table_name, row_key, family, qualifier, value FROM stored
  QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY ts DESC, seq DESC, value DESC) = 1),
after AS (SELECT table_name, row_key, family, qualifier, value
  FROM (SELECT * FROM stored UNION ALL SELECT table_name, row_key, family, coalesce(qualifier, ''), ts, seq, value FROM puts)
  QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY ts DESC, seq DESC, value DESC) = 1)
SELECT a.table_name, a.row_key, a.family, a.qualifier, b.value AS old_value, a.value AS new_value
FROM after a LEFT JOIN before b USING (table_name, row_key, family, qualifier)
WHERE b.value IS NULL OR b.value <> a.value
"""

BULK_INCREMENT_SQL = """
WITH d AS (SELECT DISTINCT delta_id, table_name, row_key, family, qualifier, delta FROM counter_deltas WHERE delta IS NOT NULL),
s AS (SELECT table_name, row_key, family, qualifier, sum(delta) AS s, count(*) AS n FROM d GROUP BY ALL),
stored AS (SELECT table_name, row_key, family, coalesce(qualifier, '') AS qualifier, value FROM cell_versions
  QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, coalesce(qualifier, '')
                             ORDER BY ts DESC, seq DESC, value DESC) = 1),
j AS (SELECT s.*, t.value, ('0x' || hex(t.value))::UBIGINT::HUGEINT AS u
      FROM s LEFT JOIN stored t USING (table_name, row_key, family, qualifier))
SELECT row_key, family, qualifier,
       (coalesce(CASE WHEN u >= 9223372036854775808 THEN u - 18446744073709551616 ELSE u END, 0) + s)::BIGINT AS total,
       n AS deltas
FROM j WHERE value IS NULL OR octet_length(value) = 8
"""

BULK_DELETE_SQL = """
SELECT DISTINCT cell_id, table_name, row_key, family, qualifier, ts, seq, value FROM cell_versions c
WHERE NOT EXISTS (SELECT 1 FROM delete_requests r
                  WHERE r.family IS NULL AND r.table_name = c.table_name AND r.row_key = c.row_key)
"""

DELETE_CELLS_SQL = """
WITH v AS (SELECT DISTINCT cell_id, table_name, row_key, family, coalesce(qualifier, '') AS qualifier, ts, seq, value
           FROM cell_versions),
lim AS (SELECT table_name, family, max(greatest(max_versions, 1)) AS n FROM family_settings GROUP BY ALL),
r AS (SELECT v.*, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                                     ORDER BY ts DESC, seq DESC, value DESC, cell_id DESC) AS rk FROM v),
kept AS (SELECT r.* FROM r LEFT JOIN lim USING (table_name, family) WHERE rk <= coalesce(lim.n, 1)),
reqs AS (SELECT DISTINCT request_id, table_name, row_key, family, qualifier FROM delete_requests WHERE family IS NOT NULL),
fam AS (SELECT DISTINCT table_name, row_key, family FROM reqs WHERE qualifier IS NULL),
col AS (SELECT table_name, row_key, family, qualifier, count(*) AS k FROM reqs WHERE qualifier IS NOT NULL GROUP BY ALL)
SELECT kept.table_name, kept.row_key, kept.family, kept.qualifier, ts, seq, value
FROM kept LEFT JOIN col USING (table_name, row_key, family, qualifier)
WHERE rk = coalesce(k, 0) + 1
  AND NOT EXISTS (SELECT 1 FROM fam WHERE fam.table_name = kept.table_name AND fam.row_key = kept.row_key
                  AND fam.family = kept.family)
"""

RETAIN_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT cell_id, table_name, row_key, family, coalesce(qualifier, '') AS qualifier, ts, seq, value
           FROM cell_versions),
lim AS (SELECT table_name, family, max(greatest(max_versions, 1)) AS n FROM family_settings GROUP BY ALL),
c AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier, ts
                                                 ORDER BY seq DESC, value DESC, cell_id DESC) = 1),
r AS (SELECT c.*, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY ts DESC) AS rank FROM c)
SELECT cell_id, r.table_name, row_key, r.family, qualifier, ts, seq, value, rank::INT
FROM r LEFT JOIN lim USING (table_name, family) WHERE rank <= coalesce(lim.n, 1)
"""

BULK_GET_SQL = """
WITH newest AS (
  SELECT table_name, row_key, family, coalesce(qualifier, '') AS qualifier, value FROM cell_versions
  QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, coalesce(qualifier, '')
                             ORDER BY ts DESC, seq DESC, value DESC) = 1)
SELECT k.request_id, k.table_name, k.row_key, n.family, n.qualifier, n.value
FROM key_requests k JOIN newest n ON n.table_name = k.table_name AND n.row_key = k.row_key
"""

MULTI_GET_SQL = """
WITH bad AS (SELECT DISTINCT batch_id FROM key_requests WHERE row_key IS NULL),
w AS (SELECT table_name, row_key, count(DISTINCT family || chr(0) || coalesce(qualifier, '')) AS n
      FROM cell_versions GROUP BY ALL)
SELECT k.batch_id, k.pos, k.table_name, k.row_key, w.n IS NOT NULL AS found, coalesce(w.n, 0) AS cells
FROM key_requests k LEFT JOIN w USING (table_name, row_key)
WHERE k.batch_id NOT IN (SELECT batch_id FROM bad)
"""

DELETE_BY_VALUES_SQL = """
WITH newest AS (
  SELECT row_key, family, coalesce(qualifier, '') AS qualifier, value FROM cell_versions WHERE table_name = 'logs'
  QUALIFY row_number() OVER (PARTITION BY row_key, family, coalesce(qualifier, '') ORDER BY ts DESC, seq DESC, value DESC) = 1),
m AS (SELECT row_key FROM newest GROUP BY row_key
      HAVING bool_or(family = 'events' AND qualifier = 'severity' AND value = '7'::BLOB)
         AND bool_or(family = 'events' AND qualifier = 'code' AND value = 'E0042'::BLOB))
SELECT DISTINCT cell_id, table_name, row_key, family, qualifier, ts, seq, value FROM cell_versions
WHERE table_name = 'logs' AND row_key NOT IN (SELECT row_key FROM m)
"""

PUT_LINE_REJECTS_SQL = r"""
WITH split AS (
  SELECT line_id, value,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ',+$', '') = '' THEN []
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM put_lines)
SELECT line_id, value,
       CASE WHEN len(f) NOT IN (4, 6) THEN 'fields'
            WHEN f[1] = '' THEN 'empty_key'
            ELSE 'version' END AS reason
FROM split
WHERE len(f) NOT IN (4, 6) OR f[1] = ''
   OR (len(f) = 6 AND NOT (regexp_full_match(f[5], '[+-]?[0-9]+') AND regexp_full_match(f[6], '[+-]?[0-9]+')
                           AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL AND TRY_CAST(f[6] AS BIGINT) IS NOT NULL))
"""

DELETE_MISSES_SQL = """
WITH r AS (SELECT DISTINCT request_id, table_name, row_key, family, qualifier,
                  CASE WHEN family IS NULL THEN 'row' WHEN qualifier IS NULL THEN 'family' ELSE 'column' END AS kind
           FROM delete_requests)
SELECT request_id, table_name, row_key, family, qualifier, kind FROM r
WHERE NOT EXISTS (SELECT 1 FROM cell_versions c WHERE c.table_name = r.table_name AND c.row_key = r.row_key
                    AND (r.family IS NULL
                         OR (c.family = r.family AND (r.qualifier IS NULL OR coalesce(c.qualifier, '') = r.qualifier))))
"""
