"""Key-range layouts: salted keys, a 16-range pre-split table, data-drawn ranges.

A key range is the Parquet counterpart of a region: one folder per range,
files inside sorted by row key, so range scans prune whole folders and
row-group statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from widecol.functions.binary import PRESPLIT_KEYS, md5_prefix_salt, range_id
from widecol.operators.versions import COORDINATE, newest_cells
from widecol.operators.ranges import plan_ranges, sample_keys
from widecol.session import checkpoint_root, output_dir, read_table
from widecol.sources.cells import read_cells
from widecol.sources.tables import save_families, write_key_ranges

RANGED_PARTS = 64


def table_split_keys(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One row ``(table_name, split_keys)``: the declared split keys of a table's families."""
    settings = read_table(spark, data_dir, "family_settings").where(F.col("table_name") == table)
    return settings.groupBy("table_name").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("split_keys")))).alias("split_keys")
    )


def _read_ranges(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def salt_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct row of every table with its MD5-salted key."""
    rows = read_cells(spark, data_dir).select("table_name", "row_key").distinct()
    return rows.select("table_name", "row_key", md5_prefix_salt("row_key").alias("salted_key"))


def salted_presplit_load(
    spark: SparkSession, data_dir: str, table: str = "logs", out_dir: str | None = None
) -> DataFrame:
    """Load a table's newest cells into its pre-split ranges under salted keys.

    The split keys come from the table's family settings; the settings row is
    joined (it is one row per table), so nothing is collected. The table is
    declared with its families and split keys, then written one folder per
    range, sorted by the salted key.
    """
    out = out_dir or output_dir(spark, "salted_presplit_load")
    stored = read_cells(spark, data_dir, [table])
    newest = newest_cells(stored)
    splits = table_split_keys(spark, data_dir, table)
    salted = newest.join(splits, "table_name").select(
        md5_prefix_salt("row_key").alias("row_key"),
        F.col("row_key").alias("original_key"),
        "family",
        "qualifier",
        "value",
        "split_keys",
    )
    salted = salted.withColumn("range_id", range_id(F.col("row_key"), F.col("split_keys")).cast("int")).drop(
        "split_keys"
    )
    settings = read_table(spark, data_dir, "family_settings").where(F.col("table_name") == table)
    save_families(settings.dropDuplicates(["table_name", "family"]), out)
    write_key_ranges(salted, f"{out}/cells", stored)
    back = _read_ranges(spark, f"{out}/cells", salted.schema)
    return back.select("row_key", "original_key", "range_id", "family", "qualifier", "value")


def write_presplit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every table's newest cells in 16 fixed ranges cut at '1'..'9', 'A'..'F'; one folder per range.

    The declaration stored with them (see ``families_of``) names every family
    that holds cells, with its version limit and these split keys.
    """
    out = out_dir or output_dir(spark, "write_presplit")
    stored = read_cells(spark, data_dir)
    newest = newest_cells(stored).select(*COORDINATE, "value")
    laid = newest.withColumn("range_id", range_id(F.col("row_key"), PRESPLIT_KEYS).cast("int"))
    write_key_ranges(laid, f"{out}/cells", stored)
    back = _read_ranges(spark, f"{out}/cells", laid.schema)
    family = ["table_name", "family"]
    limits = read_table(spark, data_dir, "family_settings").select(*family, "max_versions", "min_versions")
    declared = back.select(*family).distinct().join(limits.dropDuplicates(family), family, "left")
    save_families(
        declared.select(
            *family,
            F.coalesce("max_versions", F.lit(1)).alias("max_versions"),
            F.coalesce("min_versions", F.lit(0)).alias("min_versions"),
            F.array(*map(F.lit, PRESPLIT_KEYS)).alias("split_keys"),
        ),
        out,
    )
    return back.select(*COORDINATE, "value", "range_id")


def write_ranged(
    spark: SparkSession, data_dir: str, parts: int = RANGED_PARTS, out_dir: str | None = None
) -> DataFrame:
    """All newest cells in at most ``parts`` contiguous key ranges with bounds drawn from the data.

    Newest cells are checkpointed once (lineage cut, reused for the sample
    and the write). Split keys come from a bounded sample weighted by cells,
    so a range holds about total/parts cells and a very heavy key gets a
    range of its own; a key never spans two ranges. Each range is written to
    its own folder, sorted by key, in as many files as its cells need; the
    result summarises the ranges.
    """
    out = out_dir or output_dir(spark, "write_ranged")
    checkpoint_root(spark)
    newest = newest_cells(read_cells(spark, data_dir)).select(*COORDINATE, "value").checkpoint(eager=True)
    plan = plan_ranges(sample_keys(newest, parts), parts)
    laid = newest.withColumn("range_id", plan.range_of(F.col("row_key")).cast("int"))
    write_key_ranges(laid, f"{out}/cells", newest)
    back = _read_ranges(spark, f"{out}/cells", laid.schema)
    return back.groupBy("range_id").agg(
        F.min("row_key").alias("lower_key"), F.max("row_key").alias("upper_key"), F.count(F.lit(1)).alias("cells")
    )


def range_balance(spark: SparkSession, data_dir: str, table: str = "logs") -> DataFrame:
    """Cells per pre-split range with plain keys and with salted keys (all ranges, zeros included)."""
    newest = newest_cells(read_cells(spark, data_dir, [table]))
    splits = table_split_keys(spark, data_dir, table)
    keyed = newest.join(splits, "table_name").select(
        range_id(F.col("row_key"), F.col("split_keys")).alias("plain"),
        range_id(md5_prefix_salt("row_key"), F.col("split_keys")).alias("salted"),
    )
    plain = keyed.groupBy(F.col("plain").alias("range_id")).agg(F.count(F.lit(1)).alias("plain_cells"))
    salted = keyed.groupBy(F.col("salted").alias("range_id")).agg(F.count(F.lit(1)).alias("salted_cells"))
    n_ranges = splits.select((F.size("split_keys") + 1).alias("n"))
    ids = n_ranges.select(F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("range_id"))
    return (
        ids.join(plain, "range_id", "left")
        .join(salted, "range_id", "left")
        .select(
            F.col("range_id").cast("int"),
            F.coalesce("plain_cells", F.lit(0)).cast("bigint").alias("plain_cells"),
            F.coalesce("salted_cells", F.lit(0)).cast("bigint").alias("salted_cells"),
        )
    )


def _range_sql(expr: str) -> str:
    return " + ".join(f"(CASE WHEN '{k}'::BLOB <= {expr} THEN 1 ELSE 0 END)" for k in PRESPLIT_KEYS)


_NEWEST_SQL = """
WITH newest AS (
  SELECT table_name, row_key, family, coalesce(qualifier, '') AS qualifier, ts, seq, value FROM cell_versions
  QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, coalesce(qualifier, '')
                             ORDER BY ts DESC, seq DESC, value DESC) = 1)
"""

_SALT_SQL = "(encode(upper(substr(md5(row_key), 1, 8)) || '_') || row_key)"

SALT_KEYS_SQL = f"SELECT DISTINCT table_name, row_key, {_SALT_SQL} AS salted_key FROM cell_versions"

SALTED_PRESPLIT_LOAD_SQL = _NEWEST_SQL + f"""
SELECT {_SALT_SQL} AS row_key, row_key AS original_key, ({_range_sql(_SALT_SQL)})::INT AS range_id,
       family, qualifier, value
FROM newest WHERE table_name = 'logs'
"""

WRITE_PRESPLIT_SQL = _NEWEST_SQL + f"""
SELECT table_name, row_key, family, qualifier, value, ({_range_sql('row_key')})::INT AS range_id FROM newest
"""

RANGE_BALANCE_SQL = _NEWEST_SQL + f""",
k AS (SELECT ({_range_sql('row_key')}) AS plain, ({_range_sql(_SALT_SQL)}) AS salted FROM newest WHERE table_name = 'logs')
SELECT r::INT AS range_id, (SELECT count(*) FROM k WHERE plain = r) AS plain_cells,
       (SELECT count(*) FROM k WHERE salted = r) AS salted_cells
FROM range(16) t(r)
"""
