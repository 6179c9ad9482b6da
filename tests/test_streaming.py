"""Streaming jobs: restarts from the checkpoint and replayed micro-batches leave the batch result.

Inputs are small landing folders built by the tests; the log lines and
put lines below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from widecol.operators import tokens as tok
from widecol.operators.mutations import bulk_increment, bulk_put
from widecol.sources.lines import parse_cell_lines
from widecol.streaming import jobs, sinks
from widecol.streaming.sinks import file_stream

ONCE = {"availableNow": True}


def land(spark, folder, rows, schema, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}")


def run(query):
    query.awaitTermination()


def replay_last_batch(out_dir):
    """Forget that the last micro-batch finished, as after a crash before its commit."""
    commits = f"{out_dir}/checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    crc = f"{commits}/.{last}.crc"
    if os.path.exists(crc):
        os.remove(crc)


LOGS = [
    "2026-01-01 00:00:00,000 ERROR [t] a - boom",
    "2026-01-01 00:00:01,000 WARN [t] b - WARN and ERROR",
    "2026-01-02 00:00:01,000 INFO [t] c - fine  spaced ",
    "",
    "error lower case",
]


def log_rows(start):
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    return [(start + i, "h1", base + dt.timedelta(hours=start + i), v) for i, v in enumerate(LOGS)]


def test_log_streams_restart_and_replay(spark, scratch_dir):
    landing, out_words, out_bad, out_levels = (f"{scratch_dir}/{n}" for n in ("in", "w", "b", "l"))
    land(spark, landing, log_rows(0), jobs.APP_LOG_SCHEMA, "f1")
    land(spark, landing, log_rows(10), jobs.APP_LOG_SCHEMA, "f2")

    def src():
        return file_stream(spark, f"{landing}/*", jobs.APP_LOG_SCHEMA, 1)

    def start_all():
        run(jobs.start_word_count(src(), out_words, ONCE))
        run(jobs.start_bad_log_lines(src(), out_bad, ONCE))
        run(jobs.start_log_level_counts(src(), out_levels, ONCE))

    start_all()
    land(spark, landing, log_rows(20), jobs.APP_LOG_SCHEMA, "f3")
    start_all()
    for out in (out_words, out_bad, out_levels):
        replay_last_batch(out)
    start_all()

    all_logs = spark.createDataFrame(log_rows(0) + log_rows(10) + log_rows(20), jobs.APP_LOG_SCHEMA)
    want_words = {r.word: r.n for r in tok.count_tokens(tok.words(all_logs), "word").collect()}
    assert {r.word: r.n for r in jobs.read_word_count(spark, out_words).collect()} == want_words
    want_bad = sorted((r.line_id, r.matched) for r in tok.bad_log_lines(all_logs).collect())
    got_bad = sorted((r.line_id, r.matched) for r in jobs.read_bad_log_lines(spark, out_bad).collect())
    assert got_bad == want_bad
    text_lines = spark.read.text(f"{out_bad}/text").count()
    assert text_lines == len(want_bad)
    want_levels = {
        (r.day, r.level): r.n
        for r in all_logs.groupBy(tok.utc_day("logged_at").alias("day"), tok.log_level().alias("level")).count()
        .withColumnRenamed("count", "n").collect()
    }
    assert {(r.day, r.level): r.n for r in jobs.read_log_level_counts(spark, out_levels).collect()} == want_levels


PUTS = ["u1,p,name,ann", "u1,p,name,bob,5,1", "7,c,a,x", "bad", "u2,p,city,Oslo,3,3", "u1,p,name,cy,5,0"]


def put_rows(start):
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    return [(start + i, base + dt.timedelta(minutes=start + i), "f", v) for i, v in enumerate(PUTS)]


def test_put_stream_matches_batch(spark, scratch_dir):
    landing, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    base = spark.createDataFrame(
        [("profile", bytearray(b"u1"), "p", "name", 4, 9, bytearray(b"old")), ("metrics", bytearray(b"9"), "c", "a", 1, 1, bytearray(b"z"))],
        "table_name string, row_key binary, family string, qualifier string, ts bigint, seq bigint, value binary",
    )
    land(spark, landing, put_rows(0), jobs.PUT_SCHEMA, "f1")
    run(jobs.start_bulk_put(file_stream(spark, f"{landing}/*", jobs.PUT_SCHEMA, 1), out, ONCE))
    land(spark, landing, put_rows(100), jobs.PUT_SCHEMA, "f2")
    replay_last_batch(out)
    run(jobs.start_bulk_put(file_stream(spark, f"{landing}/*", jobs.PUT_SCHEMA, 1), out, ONCE))
    lines = spark.createDataFrame(put_rows(0) + put_rows(100), jobs.PUT_SCHEMA)
    want = bulk_put(base, parse_cell_lines(lines).records).collect()
    got = jobs.read_bulk_put(spark, out, base).collect()

    def key(r):
        return (r.table_name, bytes(r.row_key), r.family, r.qualifier, r.ts, r.seq, bytes(r.value))

    assert sorted(map(key, got)) == sorted(map(key, want))
    assert spark.read.parquet(f"{out}/puts").count() == 2 * 5


def test_counter_stream_applies_each_delta_once(spark, scratch_dir):
    landing, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    stored = spark.createDataFrame(
        [("metrics", bytearray(b"0"), "c", "counter", 1, 1, bytearray((100).to_bytes(8, "big"))),
         ("metrics", bytearray(b"1"), "c", "counter", 1, 1, bytearray(b"\x00\x01"))],
        "table_name string, row_key binary, family string, qualifier string, ts bigint, seq bigint, value binary",
    )

    def rows(ids):
        return [(i, "metrics", bytearray(str(i % 3).encode()), "c", "counter", i, 10 + i, 1) for i in ids]

    land(spark, landing, rows([1, 2, 3, 4]), jobs.DELTA_SCHEMA, "f1")
    run(jobs.start_counter_increment(file_stream(spark, f"{landing}/*", jobs.DELTA_SCHEMA, 1), stored, out, ONCE))
    land(spark, landing, rows([3, 4, 5]) + [(6, "metrics", bytearray(b"0"), "c", "counter", None, 1, 2)], jobs.DELTA_SCHEMA, "f2")
    replay_last_batch(out)
    run(jobs.start_counter_increment(file_stream(spark, f"{landing}/*", jobs.DELTA_SCHEMA, 1), stored, out, ONCE))
    got = {bytes(r.row_key): (r.total, r.deltas) for r in jobs.read_counter_increment(spark, out).collect()}
    all_deltas = spark.createDataFrame(rows([1, 2, 3, 4, 3, 4, 5]), jobs.DELTA_SCHEMA)
    want = {bytes(r.row_key): (r.total, r.deltas) for r in bulk_increment(stored, all_deltas).totals.collect()}
    assert got == want == {b"0": (103, 1), b"2": (7, 2)}


@pytest.mark.parametrize("trigger", [None])
def test_default_trigger_is_one_second(trigger):
    from widecol.streaming.sinks import DEFAULT_TRIGGER

    assert DEFAULT_TRIGGER == {"processingTime": "1 second"}


def test_folders_of_finished_batches_stay_few(spark, scratch_dir, monkeypatch):
    """Each batch is written twice, as after a crash before its commit; broken-off batches are not read."""
    monkeypatch.setattr(sinks, "FAN", 3)
    folder = f"{scratch_dir}/rows"
    assert sinks.read_batches(spark, folder, "n bigint").count() == 0
    for batch in range(29):
        rows = spark.range(batch * 10, batch * 10 + batch % 3).withColumnRenamed("id", "n")
        for _ in range(2):
            sinks.write_batch(rows, folder, batch)
        if batch in (1, 7, 8, 9, 17, 26, 28):
            got = sorted(tuple(r) for r in sinks.read_batches(spark, folder, "n bigint").collect())
            assert got == [(b * 10 + i, b) for b in range(batch + 1) for i in range(b % 3)]
    assert len(glob.glob(f"{folder}/level=*/slot=*")) <= 3 * 3 + 1
    spark.range(5).withColumnRenamed("id", "n").withColumn("batch_id", F.lit(29)).write.parquet(f"{folder}/level=0/slot=2", mode="overwrite")
    assert sinks.read_batches(spark, folder, "n bigint").where("batch_id = 29").count() == 0


def test_a_table_is_written_once(spark, scratch_dir):
    for rows in (3, 5):
        sinks.write_once(spark.range(rows), f"{scratch_dir}/once")
    assert spark.read.parquet(f"{scratch_dir}/once").count() == 3
