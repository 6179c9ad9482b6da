"""Row-shaped views of stored cells: typed records, formatted lines, nested rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widecol.functions.binary import bytes_to_int
from widecol.functions.numbers import parse_integer
from widecol.functions.text import utf8_text
from widecol.operators.records import ColumnMapping, assemble_rows, cells_to_records, format_rows
from widecol.operators.versions import newest_cells
from widecol.sources.cells import read_cells

# Columns of a profile record and the cells they come from.
PROFILE_COLUMNS = [
    ColumnMapping("name", "personal", "name"),
    ColumnMapping("city", "personal", "city"),
    ColumnMapping("email", "personal", "email"),
    ColumnMapping("phone", "personal", "phone"),
    ColumnMapping("birthday", "personal", "birthday"),
    ColumnMapping("designation", "professional", "designation"),
    ColumnMapping("salary", "professional", "salary"),
    ColumnMapping("dept", "professional", "dept"),
    ColumnMapping("manager", "professional", "manager"),
]

ACCOUNT_COLUMNS = [ColumnMapping("name", "cf", "name"), ColumnMapping("age", "cf", "age", "int")]


def profile_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed record per profile row; absent cells give null, salary is an integer."""
    rec = cells_to_records(newest_cells(read_cells(spark, data_dir, ["profile"])), PROFILE_COLUMNS)
    return rec.select(
        utf8_text("row_key").alias("row_key"),
        *[
            parse_integer(F.col(m.column), "bigint", trim=False).alias(m.column) if m.column == "salary" else F.col(m.column)
            for m in PROFILE_COLUMNS
        ],
    )


def account_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account rows keyed by 4-byte integers, as ``id, name, age`` (age a 4-byte integer)."""
    cells = read_cells(spark, data_dir, ["account"]).where(F.octet_length("row_key") == 4)
    rec = cells_to_records(newest_cells(cells), ACCOUNT_COLUMNS)
    return rec.select(bytes_to_int("row_key").alias("id"), "name", "age")


def format_rows_job(spark: SparkSession, data_dir: str, table: str = "metrics") -> DataFrame:
    """Each row of a counter table as ``key:(qualifier,value)...`` with counters read as longs."""
    return format_rows(newest_cells(read_cells(spark, data_dir, [table])))


def assemble_rows_job(spark: SparkSession, data_dir: str, table: str = "profile") -> DataFrame:
    """Each row's newest cells nested into one list ordered by family, then qualifier."""
    return assemble_rows(newest_cells(read_cells(spark, data_dir, [table])).drop("table_name", "seq"))


_NEWEST_SQL = """
WITH newest AS (
  SELECT table_name, row_key, family, coalesce(qualifier, '') AS qualifier, ts, seq, value FROM cell_versions
  QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, coalesce(qualifier, '')
                             ORDER BY ts DESC, seq DESC, value DESC) = 1)
"""

PROFILE_RECORDS_SQL = _NEWEST_SQL + """
SELECT decode(row_key) AS row_key,
  decode(max(value) FILTER (WHERE family = 'personal' AND qualifier = 'name')) AS name,
  decode(max(value) FILTER (WHERE family = 'personal' AND qualifier = 'city')) AS city,
  decode(max(value) FILTER (WHERE family = 'personal' AND qualifier = 'email')) AS email,
  decode(max(value) FILTER (WHERE family = 'personal' AND qualifier = 'phone')) AS phone,
  decode(max(value) FILTER (WHERE family = 'personal' AND qualifier = 'birthday')) AS birthday,
  decode(max(value) FILTER (WHERE family = 'professional' AND qualifier = 'designation')) AS designation,
  CASE WHEN regexp_full_match(decode(max(value) FILTER (WHERE family = 'professional' AND qualifier = 'salary')), '[+-]?[0-9]+')
       THEN TRY_CAST(decode(max(value) FILTER (WHERE family = 'professional' AND qualifier = 'salary')) AS BIGINT) END AS salary,
  decode(max(value) FILTER (WHERE family = 'professional' AND qualifier = 'dept')) AS dept,
  decode(max(value) FILTER (WHERE family = 'professional' AND qualifier = 'manager')) AS manager
FROM newest WHERE table_name = 'profile' GROUP BY row_key
"""

ACCOUNT_RECORDS_SQL = _NEWEST_SQL + """,
a AS (SELECT row_key, max(value) FILTER (WHERE family = 'cf' AND qualifier = 'name') AS name,
             max(value) FILTER (WHERE family = 'cf' AND qualifier = 'age') AS age
      FROM newest WHERE table_name = 'account' AND octet_length(row_key) = 4 GROUP BY row_key),
u AS (SELECT ('0x' || hex(row_key))::UBIGINT::BIGINT AS k, decode(name) AS name,
             CASE WHEN octet_length(age) = 4 THEN ('0x' || hex(age))::UBIGINT::BIGINT END AS g FROM a)
SELECT (CASE WHEN k >= 2147483648 THEN k - 4294967296 ELSE k END)::INT AS id, name,
       (CASE WHEN g >= 2147483648 THEN g - 4294967296 ELSE g END)::INT AS age FROM u
"""

FORMAT_ROWS_SQL = _NEWEST_SQL + """,
c AS (SELECT row_key, family, qualifier,
             CASE WHEN qualifier = 'counter' THEN
               CASE WHEN octet_length(value) = 8 THEN
                 (CASE WHEN ('0x' || hex(value))::UBIGINT::HUGEINT >= 9223372036854775808
                       THEN ('0x' || hex(value))::UBIGINT::HUGEINT - 18446744073709551616
                       ELSE ('0x' || hex(value))::UBIGINT::HUGEINT END)::BIGINT::VARCHAR END
             ELSE decode(value) END AS txt,
             qualifier = 'counter' AND octet_length(value) <> 8 AS bad
      FROM newest WHERE table_name = 'metrics')
SELECT decode(row_key) AS row_key,
       CASE WHEN bool_or(bad) THEN NULL
            ELSE decode(row_key) || ':' || string_agg('(' || qualifier || ',' || txt || ')', '' ORDER BY qualifier, family) END AS line
FROM c GROUP BY row_key
"""

ASSEMBLE_ROWS_SQL = _NEWEST_SQL + """
SELECT row_key, count(*) AS n_cells,
       list({'family': family, 'qualifier': qualifier, 'ts': ts, 'value': value} ORDER BY family, qualifier) AS cells
FROM newest WHERE table_name = 'profile' GROUP BY row_key
"""
