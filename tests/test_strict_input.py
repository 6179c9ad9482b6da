"""Input at the edge of what is valid: line breaks after numbers, empty families, many heavy keys."""

from __future__ import annotations

import bisect
import datetime

from pyspark.sql import functions as F

from widecol.functions.network import ipv4_to_long
from widecol.functions.numbers import parse_integer
from widecol.operators.ranges import plan_ranges
from widecol.sources.lines import parse_cell_lines
from widecol.sources.tables import append_cells, read_cells_table


def test_a_line_break_after_a_number_is_no_number(spark):
    one = spark.range(1)
    got = one.select(
        ipv4_to_long(F.lit("1.2.3.4\n")).alias("ip"),
        ipv4_to_long(F.lit("1.2.3.4")).alias("good"),
        parse_integer(F.lit("5\n"), trim=False).alias("n"),
    ).first()
    assert got["ip"] is None and got["good"] == 16909060 and got["n"] is None


def test_put_lines_with_empty_family_and_trailing_break(spark, scratch_dir):
    at = datetime.datetime(2026, 1, 1)
    lines = spark.createDataFrame(
        [(1, at, "a", "u1,,q,v"), (2, at, "a", "k,f,q,v,5,7\r")],
        "line_id bigint, arrived_at timestamp, source_file string, value string",
    )
    parsed = parse_cell_lines(lines)
    assert [r.line_id for r in parsed.rejects.collect()] == [2]
    append_cells(parsed.records, scratch_dir)
    assert [r.family for r in read_cells_table(spark, scratch_dir).collect()] == [""]


def test_keys_just_under_a_share_do_not_meet_in_one_range():
    sample = [f"h{i:02d}".encode() for i in range(40) for _ in range(90)]
    sample += [f"k{i:05d}".encode() for i in range(2800)]
    plan = plan_ranges(sample, 64)
    held = [0] * (len(plan.split_keys) + 1)
    for key in sample:
        held[bisect.bisect_right(plan.split_keys, key)] += 1
    assert len(held) <= 64 and max(held) <= 1.5 * len(sample) / 64
