"""Property tests: mutation sequences against a dictionary model, pages against the scan,
results against input partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from widecol.operators import mutations, paging
from widecol.operators.versions import newest_cells

SCHEMA = (
    "cell_id bigint, table_name string, row_key binary, family string, qualifier string, "
    "ts bigint, seq bigint, value binary"
)

keys = st.sampled_from([b"a", b"b", b"\x80", b"\x7f", b"10", b"2"])
quals = st.sampled_from(["q", "", None, "r"])
versions = st.lists(
    st.tuples(keys, st.sampled_from(["f", "g"]), quals, st.integers(0, 3), st.integers(0, 2), st.binary(max_size=3)),
    min_size=1,
    max_size=40,
)


def frame(spark, rows):
    data = [(i, "t", bytearray(k), f, q, ts, seq, bytearray(v)) for i, (k, f, q, ts, seq, v) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def model_newest(rows):
    best = {}
    for k, f, q, ts, seq, v in rows:
        coord = (k, f, q or "")
        if coord not in best or (ts, seq, v) > best[coord]:
            best[coord] = (ts, seq, v)
    return best


@settings(max_examples=25, deadline=None)
@given(versions, versions)
def test_puts_match_dictionary_model(spark, stored, puts):
    state = mutations.bulk_put(frame(spark, stored), frame(spark, puts))
    got = {(bytes(r.row_key), r.family, r.qualifier): (r.ts, r.seq, bytes(r.value)) for r in state.collect()}
    assert got == model_newest(stored + puts)


@settings(max_examples=15, deadline=None)
@given(versions, st.integers(1, 5))
def test_results_ignore_partitioning(spark, rows, parts):
    df = frame(spark, rows)
    a = sorted(map(tuple, newest_cells(df).collect()))
    b = sorted(map(tuple, newest_cells(df.repartition(parts)).collect()))
    c = sorted(map(tuple, newest_cells(df.coalesce(1)).collect()))
    assert a == b == c


@settings(max_examples=10, deadline=None)
@given(st.sets(st.binary(min_size=1, max_size=3), min_size=1, max_size=60), st.integers(1, 7))
def test_pages_cover_the_scan_in_order(spark, key_set, size):
    df = spark.createDataFrame([(bytearray(k),) for k in key_set], "row_key binary")
    walk = sorted((r.page, r.pos, bytes(r.row_key)) for r in paging.page_walk(df, size).collect())
    assert [k for _, _, k in walk] == sorted(key_set)
    assert all(p == i // size + 1 and pos == i % size + 1 for i, (p, pos, _) in enumerate(walk))
    index = {r.page: r for r in paging.page_index(df, size).collect()}
    assert max(index) == (len(key_set) - 1) // size + 1
    assert index[max(index)].running_total == len(key_set) and not index[max(index)].has_next


def test_row_delete_then_scan_matches_model(spark):
    rows = [(b"a", "f", "q", 1, 0, b"x"), (b"b", "f", "q", 1, 0, b"y"), (b"b", "g", None, 2, 0, b"z")]
    req = spark.createDataFrame(
        [(1, "t", bytearray(b"b"), None, None), (2, "t", bytearray(b"b"), None, None)],
        "request_id bigint, table_name string, row_key binary, family string, qualifier string",
    )
    stored = frame(spark, rows)
    left = mutations.bulk_delete(stored.unionByName(stored), req)
    assert sorted(bytes(r.row_key) for r in left.collect()) == [b"a"]
    assert left.where(F.col("cell_id") == 0).count() == 1
