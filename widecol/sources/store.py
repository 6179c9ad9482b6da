"""Named cell tables in a catalog database: create, load, replace, drop, list."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELLS = "cell_id BIGINT, row_key BINARY, family STRING, qualifier STRING, ts BIGINT, seq BIGINT, value BINARY"
OVERVIEW = "table_name string, families array<string>, row_count bigint, versions bigint"


class TableStore:
    """Cell tables of one database, which is created at ``location`` if it is absent.

    Each is a managed catalog table, so Spark deletes its files when it is
    dropped. Catalog names ignore case and allow few characters; table names do
    neither and are kept in hex. The declared families are a table property.
    """

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark, self.database = spark, database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")

    def _entry(self, name: str) -> str:
        return f"{self.database}.t_{name.encode().hex()}"

    def names(self) -> list[str]:
        """Names of all tables, in byte order."""
        found = self.spark.catalog.listTables(self.database)
        names = [bytes.fromhex(t.name[2:]).decode() for t in found if not t.isTemporary]
        return sorted(names, key=str.encode)

    def create(self, name: str, families: list[str]) -> None:
        """Create an empty table with ``families``; an existing one stays as it is."""
        declared = json.dumps(sorted(set(families), key=str.encode)).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._entry(name)} ({CELLS}) USING parquet TBLPROPERTIES ('families' = '{declared}')"
        )

    def drop(self, name: str) -> None:
        """Drop a table with its cells; a missing one is no error."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._entry(name)}")

    def replace(self, name: str, families: list[str]) -> None:
        """Drop a table with its cells and create it anew, empty."""
        self.drop(name)
        self.create(name, families)

    def families(self, name: str) -> list[str]:
        """The declared families of a table, in byte order."""
        return json.loads(self.spark.sql(f"SHOW TBLPROPERTIES {self._entry(name)} ('families')").first()["value"])

    def load(self, name: str, cells: DataFrame) -> None:
        """Append versions to a table."""
        columns = self.spark.table(self._entry(name)).columns
        cells.select(*columns).write.insertInto(self._entry(name))

    def read(self, name: str) -> DataFrame:
        """All stored versions of a table."""
        return self.spark.table(self._entry(name))

    def overview(self) -> DataFrame:
        """One row per table: its name and families, and how many rows and versions it holds."""

        def counted(name: str) -> DataFrame:
            return (
                self.read(name)
                .agg(F.count_distinct("row_key").alias("row_count"), F.count(F.lit(1)).alias("versions"))
                .select(
                    F.lit(name).alias("table_name"),
                    F.array(*[F.lit(f) for f in self.families(name)]).cast("array<string>").alias("families"),
                    "row_count",
                    "versions",
                )
            )

        return reduce(DataFrame.unionByName, map(counted, self.names()), self.spark.createDataFrame([], OVERVIEW))
