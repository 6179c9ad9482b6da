"""Text parsing, triage and landing files on small hand-built inputs; estimate bounds on real tables."""

from __future__ import annotations

import collections

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from widecol.functions.text import java_split, split_lines, strip_non_characters
from widecol.operators import tokens as tok
from widecol.plans import layout, logs
from widecol.plans.customers import in_band, parse_customer_log
from widecol.sources.files import decoded_lines, folder_contents
from widecol.sources.lines import parse_cell_lines, parse_named_records


def test_java_split(spark):
    df = spark.createDataFrame([("a,,b,,",), (",,",), ("",), (None,), ("a, ,",)], "v string")
    got = [r.s for r in df.select(java_split("v", ",").alias("s")).collect()]
    assert got == [["a", "", "b"], [], [""], None, ["a", " "]]
    words = spark.createDataFrame([("   ",), ("x  y ",), ("a\tb",)], "value string")
    assert [r.word for r in tok.words(words).collect()] == ["x", "", "y", "a\tb"]


def test_split_lines(spark):
    df = spark.createDataFrame([("a\r\nb\n",), ("",), ("\n",), ("a\rb",), ("x\n\n",)], "t string")
    got = [r.s for r in df.select(split_lines("t").alias("s")).collect()]
    assert got == [["a", "b"], [], [""], ["a\rb"], ["x", ""]]


def test_price_band_edges(spark):
    # customer lines made up for the test, including deliberately broken ones
    lines = ["C1|c|k|109.99", "C2|c|k|110", "C3|c|k|500", "C4|c|k|500.01", "C5|c|k|abc", "C6|c|k| 1e2 ",
             "C7|c|k|NaN", "C8|c|k|12,5", "C9|c|k|", "C10|c|k", "", "C11|c|k|200|extra", "C12|c|k|1d", "C13|c|k|1e400"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id bigint, value string")
    parsed = parse_customer_log(df)
    kept = {r.id: r.price for r in in_band(parsed.records).collect()}
    assert kept == {"C2": 110.0, "C3": 500.0, "C11": 200.0}
    rejects = {r.line_id: r.reason for r in parsed.rejects.collect()}
    # "C9|c|k|" loses its trailing empty field, so it has three fields
    assert rejects == {4: "price", 6: "price", 7: "price", 8: "fields", 9: "fields", 10: "fields", 12: "price", 13: "price"}


def test_put_line_rules(spark):
    lines = ["u1,p,n,v", "7,c,a,1,100,2", "7,c,a,1,x,2", ",c,a,1", "7,c,a", "u2,p,n,v,,", "7,c,a,1,5,6,"]
    df = spark.createDataFrame(
        [(i, l) for i, l in enumerate(lines)], "line_id bigint, value string"
    ).withColumn("arrived_at", F.lit("2026-01-01 00:00:01").cast("timestamp"))
    p = parse_cell_lines(df)
    got = {r.line_id: (r.table_name, r.ts, r.seq) for r in p.records.collect()}
    assert got == {0: ("profile", 1767225601000, 0), 1: ("metrics", 100, 2), 5: ("profile", 1767225601000, 5), 6: ("metrics", 5, 6)}
    assert {r.line_id for r in p.rejects.collect()} == {2, 3, 4}


def test_bad_log_lines_union_all(spark):
    df = spark.createDataFrame(list(enumerate(["ERROR a", "WARN b", "WARN ERROR c", "error d", "WARNING e"])), "line_id bigint, value string")
    got = sorted((r.line_id, r.matched) for r in tok.bad_log_lines(df).collect())
    assert got == [(0, "ERROR"), (1, "WARN"), (2, "ERROR"), (2, "WARN"), (4, "WARN")]


def test_named_records_field_count(spark):
    df = spark.createDataFrame([(1, "a,b"), (2, "a,b,c")], "line_id bigint, value string")
    p = parse_named_records(df, ["x", "y", "z"])
    assert [r.line_id for r in p.records.collect()] == [2]
    assert [(r.line_id, r.n_fields) for r in p.rejects.collect()] == [(1, 2)]
    dup = parse_named_records(df, ["x", "y", "x"]).records.first()
    assert (dup.x, dup.y) == ("c", "b")


def test_sanitize(spark):
    text = "a\u0000\tb\u007f﷐﷑﷯￿\U0001F600\u000b"
    df = spark.createDataFrame([(text,)], "v string")
    r = df.select(strip_non_characters("v").alias("c")).first()
    assert r.c == "a\tb\u007f﷐﷯\U0001F600"


def test_gb2312_and_folders(spark):
    # landing files made up for the test, one with a deliberately invalid UTF-8 byte
    rows = [
        ("hdfs://nn/landing/cn-legacy/2026-01-01/a.txt", bytearray(b"\xd6\xd0\xce\xc4,x\r\n,,\n")),
        ("hdfs://nn/landing/cn-legacy/2026-01-01/_SUCCESS", bytearray(b"")),
        ("hdfs://nn/landing/events/2026-01-02/late/b.txt", bytearray(b"deep")),
        ("hdfs://nn/landing/events/2026-01-02/c.txt", bytearray(b"ok\xff")),
        ("hdfs://nn/landing/events/2026-01-02/empty.txt", bytearray(b"")),
    ]
    files = spark.createDataFrame(rows, "path string, content binary")
    lines = decoded_lines(files.where(F.col("path").contains("cn-legacy") & ~F.col("path").contains("/_")), "GB2312")
    assert [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()] == [(1, "中文,x"), (2, ",,")]
    counts = {r.token: r.n for r in tok.count_tokens(tok.tokenize(lines, ",", "line", "token")).collect()}
    assert counts == {"中文": 1, "x": 1}
    got = {r.path.rsplit("/", 1)[1]: (r.folder.rsplit("/", 1)[1], r.content) for r in folder_contents(files).collect()}
    assert got == {
        "a.txt": ("2026-01-01", bytes(rows[0][1]).decode("utf-8", "replace")),
        "c.txt": ("2026-01-02", "ok\ufffd"),
    }


def test_write_ranged_laws(spark, sf01, scratch_dir):
    ranges = layout.write_ranged(spark, sf01, out_dir=scratch_dir).orderBy("range_id").collect()
    total = spark.read.parquet(f"{scratch_dir}/cells").count()
    assert sum(r.cells for r in ranges) == total and len(ranges) <= 64
    for a, b in zip(ranges, ranges[1:]):
        assert bytes(a.upper_key) < bytes(b.lower_key)
    for r in ranges:
        assert r.cells <= 1.5 * total / 64 or r.lower_key == r.upper_key, r


def _words(sf_dir):
    c = collections.Counter()
    for v in pq.read_table(f"{sf_dir}/app_log.parquet", columns=["value"]).column(0).to_pylist():
        if v == "":
            ws = [""]
        else:
            ws = v.split(" ")
            while ws and ws[-1] == "":
                ws.pop()
        c.update(ws)
    return c


def test_distinct_word_estimate(spark, sf01):
    exact = len(_words(sf01))
    est = logs.approx_distinct_words(spark, sf01).first()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_top_words(spark, sf01):
    c = _words(sf01)
    total = sum(c.values())
    top = logs.approx_top_words(spark, sf01).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 21))
    for r in top:
        assert abs(r.n_est - c[r.word]) <= 0.001 * total
    twentieth = sorted(c.values(), reverse=True)[19]
    must = {w for w, n in c.items() if n > twentieth + 0.002 * total}
    assert must <= {r.word for r in top}


def test_strict_parsing(spark):
    import pytest

    good = spark.createDataFrame([(1, "C1|c|k|120")], "line_id bigint, value string")
    assert parse_customer_log(good).strict().count() == 1
    bad = spark.createDataFrame([(1, "C1|c|k|120"), (2, "C2|c")], "line_id bigint, value string")
    with pytest.raises(ValueError):
        parse_customer_log(bad).strict()


def _java_split(s: str, sep: str) -> list[str]:
    """Model of String.split with a single-character separator: trailing empty strings removed."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_java_split_matches_model(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=200, deadline=None)
    @given(st.lists(st.text(alphabet="a|, \t\n", max_size=8), min_size=1, max_size=25))
    def check(values):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
        got = {r.i: (r.p, r.c) for r in df.select("i", java_split("v", "\\|").alias("p"), java_split("v", ",").alias("c")).collect()}
        for i, v in enumerate(values):
            assert got[i] == (_java_split(v, "|"), _java_split(v, ",")), v

    check()
