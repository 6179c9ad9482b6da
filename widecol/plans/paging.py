"""Paging jobs: first matching row, next page after a cursor, page index, full walk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widecol.operators import paging
from widecol.operators.reads import filter_by_values
from widecol.operators.versions import newest_cells
from widecol.session import stage
from widecol.sources.cells import read_cells

PAGE_SIZE = 10


def first_row_job(
    spark: SparkSession,
    data_dir: str,
    table: str = "profile",
    column: tuple[str, str] = ("personal", "city"),
    value: bytes = b"Pingarjor",
) -> DataFrame:
    """Lowest-keyed row whose newest ``family:qualifier`` equals ``value``, with all its newest cells.

    Rows without the column fail the filter.
    """
    cells = read_cells(spark, data_dir, [table])
    target = newest_cells(cells.where((F.col("family") == column[0]) & (F.col("qualifier") == column[1])))
    target = target.where(F.col("value") == F.lit(bytearray(value)))
    return paging.first_row(target, cells).select("row_key", "family", "qualifier", "value")


def scan_page_job(
    spark: SparkSession, data_dir: str, table: str = "metrics", cursor: bytes = b"5", size: int = PAGE_SIZE
) -> DataFrame:
    """The next page of ``size`` rows strictly after ``cursor``, newest cells, with has_next."""
    return paging.scan_page(read_cells(spark, data_dir, [table]), cursor, size)


def scan_versions_page(
    spark: SparkSession,
    data_dir: str,
    table: str = "metrics",
    cursor: bytes = b"5",
    size: int = PAGE_SIZE,
    versions: int = 3,
) -> DataFrame:
    """The next page of ``size`` rows after ``cursor`` with up to ``versions`` ranked versions per cell."""
    return paging.scan_page(read_cells(spark, data_dir, [table]), cursor, size, versions=versions)


def page_index_job(spark: SparkSession, data_dir: str, table: str = "profile", size: int = PAGE_SIZE) -> DataFrame:
    """Index of every page of ``size`` rows of a table, computed at once."""
    keys = read_cells(spark, data_dir, [table]).select("row_key").distinct()
    return paging.page_index(keys, size)


def page_walk_job(spark: SparkSession, data_dir: str, table: str = "metrics", size: int = PAGE_SIZE) -> DataFrame:
    """Each row key of a table with the page and position a page-by-page walk gives it."""
    keys = read_cells(spark, data_dir, [table]).select("row_key").distinct()
    return paging.page_walk(keys, size)


def search_pages(
    spark: SparkSession,
    data_dir: str,
    table: str = "logs",
    start: bytes = b"h05",
    stop: bytes = b"h12",
    conditions: tuple[tuple[str, str, bytes], ...] = (("events", "severity", b"7"),),
    size: int = PAGE_SIZE,
) -> DataFrame:
    """All pages of a search: rows with ``start`` <= key < ``stop`` that meet the conditions, with their newest cells.

    Rows lacking a tested column match. Only matching rows take up places.
    """
    key = F.col("row_key")
    cells = read_cells(spark, data_dir, [table]).where((key >= F.lit(bytearray(start))) & (key < F.lit(bytearray(stop))))
    matching = filter_by_values(newest_cells(cells), list(conditions), filter_if_missing=False)
    found = stage(matching.select("row_key", "family", "qualifier", "value"), "search-results")
    pages = paging.page_walk(found.select("row_key").distinct(), size)
    last = pages.agg(F.max("page")).first()[0] or 0
    return found.join(pages, "row_key").select(
        "page", "pos", "row_key", "family", "qualifier", "value", (F.col("page") < last).alias("has_next")
    )


_NEWEST_SQL = """
WITH newest AS (
  SELECT table_name, row_key, family, coalesce(qualifier, '') AS qualifier, ts, seq, value FROM cell_versions
  QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, coalesce(qualifier, '')
                             ORDER BY ts DESC, seq DESC, value DESC) = 1)
"""

FIRST_ROW_SQL = _NEWEST_SQL + """
SELECT row_key, family, qualifier, value FROM newest
WHERE table_name = 'profile' AND row_key = (
  SELECT min(row_key) FROM newest WHERE table_name = 'profile' AND family = 'personal' AND qualifier = 'city'
    AND value = 'Pingarjor'::BLOB)
"""

SCAN_PAGE_SQL = _NEWEST_SQL + """,
k AS (SELECT DISTINCT row_key FROM newest WHERE table_name = 'metrics' AND row_key > '5'::BLOB),
top AS (SELECT row_key, row_number() OVER (ORDER BY row_key) AS i FROM k ORDER BY row_key LIMIT 11)
SELECT n.row_key, family, qualifier, value, (SELECT count(*) FROM top) > 10 AS has_next
FROM newest n JOIN top USING (row_key) WHERE n.table_name = 'metrics' AND top.i <= 10
"""

PAGE_INDEX_SQL = """
WITH k AS (SELECT DISTINCT row_key FROM cell_versions WHERE table_name = 'profile'),
r AS (SELECT row_key, row_number() OVER (ORDER BY row_key) AS rn FROM k),
p AS (SELECT ((rn - 1) // 10 + 1)::INT AS page, min(row_key) AS first_key, max(row_key) AS last_key,
             max(rn) AS last_rn FROM r GROUP BY 1)
SELECT page, first_key, last_key, ((page - 1) * 10 + 1)::BIGINT AS first_row, greatest(page - 1, 1)::INT AS prev_page,
       (page + 1)::INT AS next_page, last_rn::BIGINT AS running_total, last_rn < (SELECT count(*) FROM k) AS has_next
FROM p
"""

PAGE_WALK_SQL = """
WITH k AS (SELECT DISTINCT row_key FROM cell_versions WHERE table_name = 'metrics'),
r AS (SELECT row_key, row_number() OVER (ORDER BY row_key) AS rn FROM k)
SELECT row_key, ((rn - 1) // 10 + 1)::INT AS page, ((rn - 1) % 10 + 1)::INT AS pos FROM r
"""

SCAN_VERSIONS_PAGE_SQL = """
WITH v AS (SELECT DISTINCT cell_id, row_key, family, coalesce(qualifier, '') AS qualifier, ts, seq, value
           FROM cell_versions WHERE table_name = 'metrics' AND row_key > '5'::BLOB),
top AS (SELECT row_key, row_number() OVER (ORDER BY row_key) AS i FROM (SELECT DISTINCT row_key FROM v)
        ORDER BY row_key LIMIT 11),
c AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier, ts
                                                 ORDER BY seq DESC, value DESC, cell_id DESC) = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) AS rank FROM c)
SELECT r.row_key, family, qualifier, ts, value, rank::INT AS rank, (SELECT count(*) FROM top) > 10 AS has_next
FROM r JOIN top USING (row_key) WHERE top.i <= 10 AND rank <= 3
"""

SEARCH_PAGES_SQL = _NEWEST_SQL + """,
hit AS (SELECT row_key FROM newest WHERE table_name = 'logs' AND row_key >= 'h05'::BLOB AND row_key < 'h12'::BLOB
        GROUP BY row_key
        HAVING coalesce(bool_and(value = '7'::BLOB) FILTER (WHERE family = 'events' AND qualifier = 'severity'), true)),
n AS (SELECT row_key, row_number() OVER (ORDER BY row_key) - 1 AS i, count(*) OVER () AS total FROM hit)
SELECT (i // 10 + 1)::INT AS page, (i % 10 + 1)::INT AS pos, row_key, family, qualifier, value,
       (i // 10 + 1) * 10 < total AS has_next
FROM newest JOIN n USING (row_key) WHERE table_name = 'logs'
"""
