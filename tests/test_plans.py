"""Physical plans: key filters reach the scan, no Python runs per row, no unbounded single-task steps."""

from __future__ import annotations

import re

import pytest

from widecol.plans import cells, members, rows


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_point_and_range_filters_reach_parquet(spark, sf01):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = executed(cells.get_row_job(spark, sf01))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(row_key", plan), plan
    plan = executed(cells.scan_range_job(spark, sf01))
    assert "GreaterThanOrEqual(row_key" in plan and "LessThan(row_key" in plan
    plan = executed(cells.project_columns_job(spark, sf01))
    assert re.search(r"PushedFilters: \[[^\]]*Or\(", plan), plan


def test_version_limit_is_cut_before_the_shuffle(spark, sf01):
    plan = executed(cells.latest_versions_job(spark, sf01))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_bucketed_cells_resolve_and_join_without_moving_the_table(spark, sf01, scratch_dir):
    from widecol.operators.reads import bulk_get
    from widecol.operators.versions import newest_cells
    from widecol.sources.cells import read_cells, read_cells_catalog
    from widecol.sources.tables import save_bucketed_cells
    from widecol.session import read_table

    spark.sql(f"CREATE DATABASE IF NOT EXISTS bucketed LOCATION '{scratch_dir}/db'")
    save_bucketed_cells(read_cells(spark, sf01), "bucketed.cells", 8)
    stored = read_cells_catalog(spark, "bucketed.cells")
    assert "Exchange" not in executed(newest_cells(stored))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        requests = read_table(spark, sf01, "key_requests")
        got = bulk_get(requests, stored)
        plan = executed(got)
        scans = [line for line in plan.splitlines() if "FileScan" in line and "bucketed.cells" in line]
        assert scans and all("Bucketed: true" in line for line in scans)
        assert plan.count("Exchange") == 2, plan
        want = bulk_get(requests, read_cells(spark, sf01))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
