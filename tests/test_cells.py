"""Cell-table operators on small hand-built tables, including the awkward cases.

All rows, names and values here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from widecol.functions.binary import (
    bytes_to_int,
    bytes_to_long,
    hex_to_bytes,
    int_to_bytes,
    long_to_bytes,
    md5_prefix_salt,
    range_id,
)
from widecol.operators import mutations, paging, reads
from widecol.operators.groups import batch_rows, group_concat, reconcile_members
from widecol.operators.records import format_rows
from widecol.operators.versions import latest_versions, newest_cells
from widecol.sources.tables import delete_snapshots, list_snapshots, snapshot_table

SCHEMA = (
    "cell_id bigint, table_name string, row_key binary, family string, qualifier string, "
    "ts bigint, seq bigint, value binary"
)


def cells(spark, rows, table="t"):
    """rows: (key, family, qualifier, value, ts[, seq]) with text keys and values."""
    out = []
    for i, r in enumerate(rows):
        key, fam, qual, val, ts = r[:5]
        seq = r[5] if len(r) > 5 else 0
        v = val if isinstance(val, (bytes, bytearray)) else val.encode()
        out.append((i, table, bytearray(key.encode()), fam, qual, ts, seq, bytearray(v)))
    return spark.createDataFrame(out, SCHEMA)


def as_dict(df, key="row_key"):
    got = {}
    for r in df.collect():
        got.setdefault(bytes(r[key]).decode(), {})[(r.family, r.qualifier)] = bytes(r.value).decode("utf-8", "replace")
    return got


def puts_of(spark, lines, ts=1):
    rows = [(bytearray(k.encode()), f, q, bytearray(v.encode())) for k, f, q, v in lines]
    df = spark.createDataFrame(rows, "row_key binary, family string, qualifier string, value binary")
    return df.select(F.lit("t1").alias("table_name"), "*", F.lit(ts).cast("bigint").alias("ts"), F.lit(0).cast("bigint").alias("seq"))


def test_put_increment_format(spark):
    empty = cells(spark, [], "t1")
    state = mutations.bulk_put(empty, puts_of(spark, [(str(i), "c", "a", str(i)) for i in range(1, 6)]))
    deltas = spark.createDataFrame(
        [(i, "t1", bytearray(str(i).encode()), "c", "counter", i, 5) for i in range(1, 6)],
        "delta_id bigint, table_name string, row_key binary, family string, qualifier string, delta bigint, ts bigint",
    )
    first = mutations.bulk_increment(state, deltas).totals
    state = state.unionByName(first.select(*state.columns))
    line = {r.row_key: r.line for r in format_rows(newest_cells(state)).collect()}
    assert line["3"] == "3:(a,3)(counter,3)"
    again = deltas.withColumn("delta_id", F.col("delta_id") + 10)
    second = mutations.bulk_increment(state, again).totals
    state = state.unionByName(second.select(*state.columns))
    line = {r.row_key: r.line for r in format_rows(newest_cells(state)).collect()}
    assert line["3"] == "3:(a,3)(counter,6)"
    # re-sent copies of a delta apply once; null deltas are ignored
    copies = deltas.unionByName(deltas).unionByName(deltas.withColumn("delta", F.lit(None)).withColumn("delta_id", F.lit(99)))
    totals = {bytes(r.row_key).decode(): (r.total, r.deltas) for r in mutations.bulk_increment(empty, copies).totals.collect()}
    assert totals["3"] == (3, 1)


def test_counter_width_and_overflow_rules(spark):
    stored = cells(spark, [("7", "c", "counter", b"\x00\x00\x00\x05", 1)], "t1")
    deltas = spark.createDataFrame(
        [(1, "t1", bytearray(b"7"), "c", "counter", 1, 5)],
        "delta_id bigint, table_name string, row_key binary, family string, qualifier string, delta bigint, ts bigint",
    )
    upd = mutations.bulk_increment(stored, deltas)
    assert upd.totals.count() == 0
    assert [r.value_len for r in upd.rejects.collect()] == [4]


def test_format_rows_bad_counter_and_bytes(spark):
    t = cells(spark, [("1", "c", "counter", b"\x00\x01", 1), ("2", "c", "a", b"\xff", 1), ("2", "c", "", "x", 1)])
    line = {r.row_key: r.line for r in format_rows(newest_cells(t)).collect()}
    assert line["1"] is None
    assert line["2"] == "2:(,x)(a,�)"


def test_pages_of_two(spark):
    t = cells(spark, [(str(i), "c", "a", str(i), 1) for i in range(1, 6)])
    keys = t.select("row_key").distinct()
    idx = {r.page: r for r in paging.page_index(keys, 2).collect()}
    assert [bytes(idx[p].first_key) for p in (1, 2, 3)] == [b"1", b"3", b"5"]
    assert [idx[p].running_total for p in (1, 2, 3)] == [2, 4, 5]
    assert [idx[p].has_next for p in (1, 2, 3)] == [True, True, False]
    four = cells(spark, [(str(i), "c", "a", str(i), 1) for i in range(1, 5)]).select("row_key").distinct()
    idx = {r.page: r for r in paging.page_index(four, 2).collect()}
    assert idx[2].has_next is False and idx[2].prev_page == 1 and idx[1].prev_page == 1
    page = paging.scan_page(t, b"2", 2).collect()
    assert sorted(bytes(r.row_key) for r in page) == [b"3", b"4"] and all(r.has_next for r in page)
    assert paging.scan_page(t, b"5", 2).count() == 0
    first = paging.scan_page(t, None, 2, start=b"2", stop=b"4").collect()
    assert sorted(bytes(r.row_key) for r in first) == [b"2", b"3"] and not any(r.has_next for r in first)
    odd = paging.scan_page(t, None, 2, conditions=[("c", "a", b"3")]).collect()
    assert [bytes(r.row_key) for r in odd] == [b"3"]


def test_page_with_versions(spark):
    t = cells(spark, [("1", "c", "a", "old", 1), ("1", "c", "a", "new", 2), ("2", "c", "a", "x", 1)])
    got = sorted((bytes(r.row_key), r.rank, bytes(r.value)) for r in paging.scan_page(t, None, 1, versions=2).collect())
    assert got == [(b"1", 1, b"new"), (b"1", 2, b"old")]


def test_global_rank_with_hot_group(spark):
    rows = [("hot", i) for i in range(500)] + [(f"g{j}", i) for j in range(20) for i in range(j + 1)]
    df = spark.createDataFrame(rows, "g string, pos int")
    got = {(r.g, r.pos): r.rank for r in paging.global_rank(df, ["pos"], ["g"], num_partitions=7).collect()}
    assert all(rank == pos + 1 for (g, pos), rank in got.items())
    assert len(got) == len(rows)


def test_delete_rows(spark):
    t = cells(spark, [(str(i), "c", "a", str(i), 1) for i in range(1, 6)])
    req = spark.createDataFrame(
        [(i, "t", bytearray(str(i).encode()), None, None) for i in range(1, 6)] + [(9, "t", bytearray(b"nope"), None, None)],
        "request_id bigint, table_name string, row_key binary, family string, qualifier string",
    )
    assert mutations.bulk_delete(t, req).count() == 0


T_TABLE = [
    ("row-0001", "f1", "a", "fffaaa", 1),
    ("row-0001", "f2", "b", "fffbbb", 1),
    ("row-0001", "f3", "c", "fffccc", 1),
    ("row-0002", "f1", "a", "eeeeee", 1),
]


def test_value_filters(spark):
    newest = newest_cells(cells(spark, T_TABLE))
    one = reads.filter_by_values(newest, [("f1", "a", b"eeeeee")])
    assert set(as_dict(one)) == {"row-0002"}
    both = reads.filter_by_values(newest, [("f1", "a", b"fffaaa"), ("f3", "c", b"fffccc")])
    assert as_dict(both) == {"row-0001": {("f1", "a"): "fffaaa", ("f2", "b"): "fffbbb", ("f3", "c"): "fffccc"}}
    missing = reads.filter_by_values(newest, [("f3", "c", b"fffccc")])
    assert set(as_dict(missing)) == {"row-0001", "row-0002"}
    strict = reads.filter_by_values(newest, [("f3", "c", b"fffccc")], filter_if_missing=True)
    assert set(as_dict(strict)) == {"row-0001"}


def test_old_value_does_not_match(spark):
    t = cells(spark, [("r", "f", "q", "7", 1), ("r", "f", "q", "8", 2)])
    assert reads.filter_by_values(newest_cells(t), [("f", "q", b"7")]).count() == 0


def test_deletes_reach_only_the_named_column_and_family(spark):
    """Two boats share a family; one loses a column, the other the whole family."""
    t = cells(
        spark,
        [(boat, fam, q, f"{boat}-{fam}-{q}", 5) for boat in ("kestrel", "tern") for fam in ("hull", "log") for q in ("length", "paint")],
    )
    limits = spark.createDataFrame([], "table_name string, family string, max_versions int")
    req = spark.createDataFrame(
        [(7, "t", bytearray(b"kestrel"), "hull", "paint"), (8, "t", bytearray(b"tern"), "log", None), (8, "t", bytearray(b"tern"), "log", None)],
        "request_id bigint, table_name string, row_key binary, family string, qualifier string",
    )
    left = as_dict(mutations.delete_cells(t, req, limits, 1))
    assert {row: set(columns) for row, columns in left.items()} == {
        "kestrel": {("hull", "length"), ("log", "length"), ("log", "paint")},
        "tern": {("hull", "length"), ("hull", "paint")},
    }


@pytest.mark.parametrize("keep,expected", [(2, "old"), (1, None)])
def test_column_delete_uncovers_retained_version(spark, keep, expected):
    t = cells(spark, [("r", "f", "q", "old", 1), ("r", "f", "q", "new", 2)])
    limits = spark.createDataFrame([("t", "f", keep)], "table_name string, family string, max_versions int")
    req = spark.createDataFrame(
        [(1, "t", bytearray(b"r"), "f", "q")], "request_id bigint, table_name string, row_key binary, family string, qualifier string"
    )
    left = mutations.delete_cells(t, req, limits, 2).where(F.col("version_rank") == 1).collect()
    assert [bytes(r.value).decode() for r in left] == ([expected] if expected else [])


def test_versions_tie_break_and_collapse(spark):
    t = cells(spark, [("r", "f", "q", "a", 5, 1), ("r", "f", "q", "b", 5, 2), ("r", "f", None, "c", 4), ("r", "f", "q", "d", 3)])
    newest = as_dict(newest_cells(t))
    assert newest["r"][("f", "q")] == "b" and newest["r"][("f", "")] == "c"
    ranked = sorted((r.rank, bytes(r.value)) for r in latest_versions(t, 3).where(F.col("qualifier") == "q").collect())
    assert ranked == [(1, b"b"), (2, b"d")]


@pytest.mark.parametrize(
    "start, stop, expected",
    [(b"\x05", b"\x90", [b"\x05", b"\x05\x00", b"\x7f"]), (b"\x7f\x00", None, [b"\x90", b"\xff"]), (None, b"\x05", [b""]), (b"\xff\x01", None, [])],
)
def test_ranges_compare_keys_as_unsigned_bytes(spark, start, stop, expected):
    keys = [b"\xff", b"\x05", b"", b"\x90", b"\x7f", b"\x05\x00"]
    t = spark.createDataFrame([(bytearray(k),) for k in keys], "row_key binary")
    assert sorted(bytes(r.row_key) for r in reads.scan_range(t, start, stop).collect()) == expected


def test_lookup_of_an_absent_row_is_empty(spark):
    t = cells(spark, [("plum", "f", "q", "v", 1), ("plum2", "f", "q", "v", 1)])
    assert reads.get_row(t, b"plu").count() == 0
    assert set(as_dict(reads.get_row(t, b"plum"))) == {"plum"}


def test_multi_get_keeps_request_order_and_misses(spark):
    t = cells(spark, [(str(i), "c", "a", str(i), 1) for i in range(1, 6)])
    req = spark.createDataFrame(
        [(1, 0, "t", bytearray(b"2")), (1, 1, "t", bytearray(b"9")), (1, 2, "t", bytearray(b"2")), (2, 0, "t", None)],
        "batch_id bigint, pos int, table_name string, row_key binary",
    )
    res, rejected = reads.multi_get(req, t)
    assert [(r.pos, r.found, r.cells) for r in res.orderBy("pos").collect()] == [(0, True, 1), (1, False, 0), (2, True, 1)]
    assert [r.batch_id for r in rejected.collect()] == [2]


def test_number_encodings(spark):
    df = spark.createDataFrame([(-2, -2), (5, 2**31 - 1)], "l bigint, i int")
    r = df.select(
        F.hex(long_to_bytes("l")).alias("lh"), F.hex(int_to_bytes("i")).alias("ih"),
        bytes_to_long(long_to_bytes("l")).alias("lb"), bytes_to_int(int_to_bytes("i")).alias("ib"),
    ).collect()
    assert (r[0].lh, r[0].ih, r[0].lb, r[0].ib) == ("FFFFFFFFFFFFFFFE", "FFFFFFFE", -2, -2)
    assert (r[1].lb, r[1].ib) == (5, 2**31 - 1)


def test_salt_and_ranges(spark):
    df = spark.createDataFrame([(bytearray(b"rowKey"),)], "k binary")
    assert bytes(df.select(md5_prefix_salt("k")).first()[0]) == b"F3C433CD_rowKey"
    keys = spark.createDataFrame([(bytearray(k),) for k in [b"0", b"1", b"9x", b"A", b"F", b"u1", b"h2"]], "k binary")
    got = {bytes(r.k): r.r for r in keys.select("k", range_id("k", ["1", "2", "3", "4", "5", "6", "7", "8", "9", "A", "B", "C", "D", "E", "F"]).alias("r")).collect()}
    assert got == {b"0": 0, b"1": 1, b"9x": 9, b"A": 10, b"F": 15, b"u1": 15, b"h2": 15}


def test_hex_round_trip_and_errors(spark):
    df = spark.createDataFrame([(bytearray(b"\x00\xffab"),), (bytearray(b""),)], "v binary")
    back = df.select(hex_to_bytes(F.hex("v")).alias("b")).collect()
    assert [bytes(r.b) for r in back] == [b"\x00\xffab", b""]
    with pytest.raises(Exception):
        spark.createDataFrame([("ABC",)], "h string").select(hex_to_bytes("h")).collect()
    with pytest.raises(Exception):
        spark.createDataFrame([("ZZ",)], "h string").select(hex_to_bytes("h")).collect()


def test_reconcile_members(spark):
    rows = [("x", "primary", m) for m in "aab"] + [("x", "replica", m) for m in "abb"]
    rows += [("y", "primary", m) for m in "ab"] + [("y", "replica", m) for m in "aab"]
    rows += [("z", "primary", "a"), ("w", "primary", None), ("w", "replica", None)]
    df = spark.createDataFrame(rows, "list_name string, side string, member string")
    got = {r.list_name: (r.primary_size, r.replica_size, r.equal) for r in reconcile_members(df, "list_name", "side", "member", "primary", "replica").collect()}
    assert got == {"x": (3, 3, True), "y": (2, 3, False), "z": (1, 0, False), "w": (1, 1, False)}


def test_group_concat_and_batches(spark):
    rows = [("l", i, None if i == 2 else f"m{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "list_name string, pos int, member string")
    got = group_concat(df, ["list_name"], "pos", "member", chunk=100).first().members
    assert got == ",".join("null" if i == 2 else f"m{i}" for i in range(3000))
    b = {r.pos: r.batch_no for r in batch_rows(df, ["list_name"], ["pos"], 4).collect()}
    assert all(b[p] == p // 4 for p in range(3000))
    with pytest.raises(ValueError):
        batch_rows(df, ["list_name"], ["pos"], 0)


def test_snapshots(spark, scratch_dir):
    t = cells(spark, [("r", "f", "q", "v", 1)])
    snapshot_table(spark, t, "snap_a", scratch_dir)
    snapshot_table(spark, t, "snap_b", scratch_dir)
    snapshot_table(spark, t, "other", scratch_dir)
    assert list_snapshots(spark, "snap_.*", scratch_dir) == ["snap_a", "snap_b"]
    assert list_snapshots(spark, "snap", scratch_dir) == []
    with pytest.raises(ValueError):
        delete_snapshots(spark, "  ", scratch_dir)
    assert delete_snapshots(spark, "snap_a", scratch_dir) == ["snap_a"]
    assert list_snapshots(spark, "", scratch_dir) == ["other", "snap_b"]
    delete_snapshots(spark, ".*", scratch_dir)


def test_plan_ranges_isolates_heavy_key():
    import bisect

    from widecol.operators.ranges import plan_ranges

    # one key holds a third of the sample; the rest is spread thinly
    sample = [b"m-hot"] * 3000 + [f"k{i:05d}".encode() for i in range(6000)]
    plan = plan_ranges(sample, 64)
    assert len(plan.split_keys) + 1 <= 64
    sizes = {}
    for k in sample:
        r = bisect.bisect_right(plan.split_keys, k)
        sizes.setdefault(r, set()).add(k)
    weights = {r: sum(1 for k in sample if bisect.bisect_right(plan.split_keys, k) == r) for r in sizes}
    hot = bisect.bisect_right(plan.split_keys, b"m-hot")
    assert sizes[hot] == {b"m-hot"} and plan.heavy[hot] > 1
    assert all(w <= 1.5 * len(sample) / 64 for r, w in weights.items() if r != hot)


def test_catalog_tables_and_text_lines(spark, scratch_dir):
    from widecol.sources.files import read_text_lines, write_lines
    from widecol.sources.tables import drop_table, list_tables, save_table, table_exists

    spark.sql(f"CREATE DATABASE IF NOT EXISTS t_ops LOCATION '{scratch_dir}/db'")
    first = spark.createDataFrame([("1", "aa"), ("2", "bb")], "key string, value string")
    save_table(first, "t_ops.pairs")
    save_table(spark.createDataFrame([("9", "zz")], "key string, value string"), "t_ops.pairs")
    assert table_exists(spark, "t_ops.pairs") and spark.table("t_ops.pairs").count() == 2
    save_table(spark.createDataFrame([("9", "zz")], "key string, value string"), "t_ops.pairs", replace=True)
    assert [r.key for r in spark.table("t_ops.pairs").collect()] == ["9"]
    assert list_tables(spark, "t_ops") == ["pairs"]
    drop_table(spark, "t_ops.pairs")
    drop_table(spark, "t_ops.pairs")
    assert not table_exists(spark, "t_ops.pairs")
    write_lines(first, f"{scratch_dir}/pairs", ["key", "value"])
    assert sorted(r.value for r in read_text_lines(spark, f"{scratch_dir}/pairs").collect()) == ["1 aa", "2 bb"]


def test_row_maps(spark):
    from widecol.operators.records import assemble_row_maps

    t = cells(spark, [("r", "f1", "a", "x", 1), ("r", "f1", "b", "y", 1), ("r", "f2", "c", "z", 1), ("r", "f1", "a", "w", 2)])
    got = assemble_row_maps(newest_cells(t)).first().cells
    assert {f: {q: bytes(v) for q, v in m.items()} for f, m in got.items()} == {"f1": {"a": b"w", "b": b"y"}, "f2": {"c": b"z"}}


def test_command_line_runs_a_job(spark, sf001, scratch_dir):
    from widecol.__main__ import main
    from widecol.plans import JOBS

    assert main(["word_count", sf001, f"{scratch_dir}/wc"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/wc").count() == JOBS["word_count"](spark, sf001).count()
