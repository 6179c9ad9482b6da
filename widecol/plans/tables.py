"""Table administration jobs: life cycle of stored tables, and moving cells to a new family."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widecol.operators.versions import distinct_versions, latest_versions, normalize_qualifier
from widecol.plans.layout import table_split_keys
from widecol.session import output_dir, read_table
from widecol.sources.cells import VERSION_COLUMNS, read_cells
from widecol.sources.store import TableStore
from widecol.sources.tables import read_cells_table, write_cells


def load_declared(spark: SparkSession, data_dir: str, store: TableStore, quarantine: str) -> None:
    """Create every table of the family settings and load its cells; cells of others go to ``quarantine``."""
    declared = read_table(spark, data_dir, "family_settings").select("table_name", "family").distinct()
    tables: dict[str, list[str]] = {}
    for row in declared.collect():
        tables.setdefault(row["table_name"], []).append(row["family"])
    for name, families in tables.items():
        store.create(name, families)
        store.load(name, distinct_versions(read_cells(spark, data_dir, [name]).where(F.col("family").isin(families))))
    undeclared = read_cells(spark, data_dir).join(declared, ["table_name", "family"], "left_anti")
    undeclared.write.mode("errorifexists").parquet(quarantine)


def table_lifecycle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create and load the declared tables, then create one again, replace one and drop one twice; list the rest.

    Creating ``logs`` again changes nothing, ``metrics`` is replaced by an empty
    table with other families, and ``account`` goes.
    """
    out = out_dir or output_dir(spark, "table_lifecycle")
    store = TableStore(spark, f"widecol_{uuid.uuid4().hex}", f"{out}/tables")
    load_declared(spark, data_dir, store, f"{out}/quarantine/cells")
    store.create("logs", ["other"])
    store.replace("metrics", ["column1", "column2", "column3", "column4"])
    store.drop("account")
    store.drop("account")
    return store.overview()


def add_family(
    spark: SparkSession,
    data_dir: str,
    table: str = "profile",
    family: str = "column12",
    source: str = "prefs",
    max_versions: int = 9,
    out_dir: str | None = None,
) -> DataFrame:
    """Add ``family`` to a table and move the versions of family ``source`` into it.

    The new family keeps the newest ``max_versions`` versions of each cell; all
    others keep what they have. The declaration and the new state go to a new folder.
    """
    out = out_dir or output_dir(spark, "add_family")
    settings = read_table(spark, data_dir, "family_settings").where(F.col("table_name") == table)
    added = spark.createDataFrame(
        [(table, family, max_versions, 1)], "table_name string, family string, max_versions int, min_versions int"
    ).join(table_split_keys(spark, data_dir, table), "table_name", "left")
    others = settings.where(F.col("family") != family).dropDuplicates(["family"])
    others.unionByName(added).write.mode("errorifexists").parquet(f"{out}/families")

    cells = read_cells(spark, data_dir, [table])
    moves = F.col("family").isin(source, family)
    moved = latest_versions(cells.where(moves).withColumn("family", F.lit(family)), max_versions)
    stay = normalize_qualifier(distinct_versions(cells.where(~moves)))
    write_cells(stay.select(*VERSION_COLUMNS).unionByName(moved.select(*VERSION_COLUMNS)), out)
    return read_cells_table(spark, out).select("cell_id", "row_key", "family", "qualifier", "ts", "seq", "value")


TABLE_LIFECYCLE_SQL = """
WITH d AS (SELECT DISTINCT table_name, family FROM family_settings WHERE table_name <> 'account'),
f AS (SELECT table_name, CASE WHEN table_name = 'metrics' THEN ['column1', 'column2', 'column3', 'column4']
                              ELSE list(family ORDER BY encode(family)) END AS families FROM d GROUP BY table_name),
c AS (SELECT table_name, count(DISTINCT row_key) AS n, count(DISTINCT cell_id) AS v
      FROM cell_versions JOIN d USING (table_name, family) WHERE table_name <> 'metrics' GROUP BY table_name)
SELECT table_name, families, coalesce(n, 0) AS row_count, coalesce(v, 0) AS versions FROM f LEFT JOIN c USING (table_name)
"""

ADD_FAMILY_SQL = """
WITH v AS (SELECT DISTINCT cell_id, row_key, CASE WHEN family = 'prefs' THEN 'column12' ELSE family END AS family,
                  coalesce(qualifier, '') AS qualifier, ts, seq, value FROM cell_versions WHERE table_name = 'profile'),
c AS (SELECT * FROM v WHERE family = 'column12'
      QUALIFY row_number() OVER (PARTITION BY row_key, qualifier, ts ORDER BY seq DESC, value DESC, cell_id DESC) = 1)
SELECT * FROM v WHERE family <> 'column12'
UNION ALL
(SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY ts DESC) <= 9)
"""
