"""Cell tables on Parquet: create, append, read, lay out by key range, snapshot.

A table is a folder holding ``cells/`` (versions, partitioned by family so a
family projection is a partition filter) and ``families/`` (the declared
families with their version limits and split keys). Writes go through
Spark's file committer, so a failed task or a lost executor is retried and a
failed job raises instead of leaving a partial table behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from widecol.session import task_count
from widecol.sources.cells import CELL_COLUMNS

FAMILY_SCHEMA = "table_name string, family string, max_versions int, min_versions int, split_keys array<string>"


def create_table(
    spark: SparkSession,
    table_dir: str,
    table_name: str,
    families: list[str],
    max_versions: dict[str, int] | None = None,
    split_keys: list[str] | None = None,
    replace: bool = False,
) -> str:
    """Declare a table and its families.

    Without ``replace`` an existing table is left as it is (no-op); with it,
    the declaration is rewritten. Returns ``table_dir``.
    """
    max_versions = max_versions or {}
    rows = [(table_name, f, int(max_versions.get(f, 1)), 0, list(split_keys or [])) for f in families]
    spark.createDataFrame(rows, FAMILY_SCHEMA).coalesce(1).write.mode("overwrite" if replace else "ignore").parquet(
        f"{table_dir}/families"
    )
    return table_dir


def save_families(families: DataFrame, table_dir: str) -> None:
    """Store the declared families of a table, of which there are few."""
    families.coalesce(1).write.mode("errorifexists").parquet(f"{table_dir}/families")


def families_of(spark: SparkSession, table_dir: str) -> DataFrame:
    """The declared families of a table (its settings)."""
    return spark.read.parquet(f"{table_dir}/families")


def append_cells(cells: DataFrame, table_dir: str, sort: bool = True) -> None:
    """Append versions to a table; rows are sorted by key within each file."""
    out = cells.select(*[c for c in ["cell_id", *CELL_COLUMNS] if c in cells.columns])
    if sort:
        out = out.sortWithinPartitions("family", "row_key", "qualifier")
    out.write.mode("append").partitionBy("family").parquet(f"{table_dir}/cells")


def write_cells(cells: DataFrame, table_dir: str) -> None:
    """Write a whole new table state to ``table_dir/cells`` (fails if one is already there)."""
    cells.sortWithinPartitions("family", "row_key").write.mode("errorifexists").partitionBy("family").parquet(
        f"{table_dir}/cells"
    )


def read_cells_table(spark: SparkSession, table_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """All stored versions of a table (plus any ``extra`` stored columns).

    The family partition column is read as text whatever its values look
    like, so a family named '007' stays '007'.
    """
    path = f"{table_dir}/cells"
    inferred = spark.read.parquet(path).schema
    schema = StructType(
        [StructField(f.name, StringType(), True) if f.name == "family" else f for f in inferred.fields]
    )
    df = spark.read.schema(schema).parquet(path)
    # An empty family is stored in the folder for nulls; a family is never null.
    df = df.withColumn("family", F.coalesce("family", F.lit("")))
    return df.select(*[c for c in ["cell_id", *CELL_COLUMNS, *extra] if c in df.columns])


def write_key_ranges(cells: DataFrame, path: str, stored: DataFrame, range_col: str = "range_id") -> None:
    """Store cells as one folder per key range, each file sorted by row key.

    A range partitioning on ``(range, row_key, family, qualifier)`` spreads a
    large range over several tasks, and even a single very wide row over
    several files, while keeping the files of a range non-overlapping and
    sorted. The number of tasks follows the number of rows in ``stored``, the
    table that ``cells`` come from, which is cheap to count.
    """
    keys = [range_col, "row_key", "family", "qualifier"]
    (
        cells.repartitionByRange(task_count(stored), *keys)
        .sortWithinPartitions(*keys)
        .write.mode("errorifexists")
        .partitionBy(range_col)
        .parquet(path)
    )


def save_table(df: DataFrame, name: str, replace: bool = False) -> None:
    """Save ``df`` as catalog table ``name`` (``db.table`` allowed).

    Without ``replace`` an existing table is left unchanged; with it, the
    table is dropped and written again.
    """
    df.write.mode("overwrite" if replace else "ignore").format("parquet").saveAsTable(name)


def save_bucketed_cells(cells: DataFrame, name: str, buckets: int) -> None:
    """Save cells as catalog table ``name`` bucketed and sorted by ``(table_name, row_key)``.

    Grouping by coordinate and joining on the row key then need no shuffle
    of the stored side: newest-version resolution runs bucket by bucket, and
    a key set joined to the table is the only side that moves.
    """
    (
        cells.write.mode("errorifexists")
        .format("parquet")
        .bucketBy(buckets, "table_name", "row_key")
        .sortBy("table_name", "row_key")
        .saveAsTable(name)
    )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a catalog table; a missing table is not an error."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether catalog table ``name`` exists."""
    return spark.catalog.tableExists(name)


def list_tables(spark: SparkSession, database: str | None = None) -> list[str]:
    """Names of the non-temporary tables of a database (the current one by default)."""
    return sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)


# Snapshots live in the session catalog: a named managed table per copy,
# inside one database whose location is under the shared output folder.
SNAPSHOT_DATABASE = "widecol_snapshots"


def _snapshot_db(spark: SparkSession, root: str) -> str:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {SNAPSHOT_DATABASE} LOCATION '{root}/snapshots'")
    return SNAPSHOT_DATABASE


def _check_name(name: str) -> str:
    if not name or not name.replace("_", "a").isalnum():
        raise ValueError(f"snapshot names are letters, digits and '_': {name!r}")
    return name


def snapshot_table(spark: SparkSession, cells: DataFrame, name: str, root: str) -> DataFrame:
    """Store ``cells`` as the snapshot ``name`` (a distributed copy); returns it."""
    db = _snapshot_db(spark, root)
    cells.write.mode("errorifexists").format("parquet").saveAsTable(f"{db}.{_check_name(name)}")
    return spark.table(f"{db}.{name}")


def list_snapshots(spark: SparkSession, pattern: str, root: str) -> list[str]:
    """Snapshot names fully matching the regular expression; blank lists all."""
    db = _snapshot_db(spark, root)
    names = spark.sql(f"SHOW TABLES IN {db}").where(~F.col("isTemporary"))
    if pattern.strip():
        names = names.where(F.col("tableName").rlike(f"^(?:{pattern})$"))
    return sorted(r.tableName for r in names.select("tableName").collect())


def delete_snapshot(spark: SparkSession, name: str, root: str) -> None:
    """Drop one snapshot by name (no-op if it does not exist)."""
    db = _snapshot_db(spark, root)
    spark.sql(f"DROP TABLE IF EXISTS {db}.{_check_name(name)}")


def delete_snapshots(spark: SparkSession, pattern: str, root: str) -> list[str]:
    """Drop every snapshot whose name fully matches ``pattern``; a blank pattern is refused."""
    if not pattern or not pattern.strip():
        raise ValueError("refusing to delete snapshots with a blank pattern")
    names = list_snapshots(spark, pattern, root)
    for n in names:
        delete_snapshot(spark, n, root)
    return names
