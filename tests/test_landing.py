"""Landing-zone jobs against Python's own decoding of the captured files, over whole tables."""

from __future__ import annotations

import collections
import os
import re

import pyarrow.parquet as pq
import pytest

from widecol.plans import landing
from widecol.sources.files import decoded_lines, read_numbered_lines


def _split_tokens(line: str) -> list[str]:
    if line == "":
        return [""]
    tokens = line.split(",")
    while tokens and tokens[-1] == "":
        tokens.pop()
    return tokens


def _cut(body: str, text: str) -> list[str]:
    """Lines of ``body`` (the text without its final break); a CR before a break is dropped."""
    parts = body.split("\n")
    out = []
    for i, part in enumerate(parts):
        ends_in_break = i < len(parts) - 1 or text.endswith("\n")
        out.append(part[:-1] if ends_in_break and part.endswith("\r") else part)
    return out


@pytest.fixture(scope="module", params=["sf01", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def files(tables):
    return pq.read_table(f"{tables}/raw_files.parquet").to_pylist()


def test_legacy_lines_and_tokens(spark, tables, files):
    lines, counts = [], collections.Counter()
    for f in files:
        name = f["path"].rsplit("/", 1)[1]
        if name.startswith(("_", ".")) or "/landing/cn-legacy/" not in f["path"]:
            continue
        for i, line in enumerate(_cut_text(f["content"].decode("gb2312", errors="replace"))):
            lines.append((f["path"], i + 1, line))
            counts.update(_split_tokens(line))
    got = sorted(tuple(r) for r in landing.legacy_lines(spark, tables).collect())
    assert got == sorted(lines)
    assert {r.token: r.n for r in landing.charset_token_count(spark, tables).collect()} == dict(counts)
    assert landing.distinct_tokens(spark, tables).first()[0] == len(counts)


def _cut_text(text: str) -> list[str]:
    if text == "":
        return []
    return _cut(text[:-1] if text.endswith("\n") else text, text)


def test_date_folders(spark, tables, files):
    want = {}
    for f in files:
        folder, name = f["path"].rsplit("/", 1)
        if name.startswith(("_", ".")) or not f["content"]:
            continue
        if re.search(r"/landing/[^/]+/\d{4}-\d{2}-\d{2}$", folder):
            want[f["path"]] = (folder, f["content"].decode("utf-8", errors="replace"))
    got = {r.path: (r.folder, r.content) for r in landing.read_directory(spark, tables).collect()}
    assert got == want


@pytest.fixture()
def small_splits(spark):
    """Files above a few kilobytes are cut into many splits."""
    settings = {"spark.sql.files.maxPartitionBytes": "5000", "spark.sql.files.openCostInBytes": "10"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_numbered_lines_of_split_files(spark, small_splits, scratch_dir):
    """The files are made up for the test; breaks of all kinds fall on any byte of a split."""
    long = [f"{i} {'x' * (i % 61)}" for i in range(9000)]
    files = {
        "in/long.txt": "\r\n".join(long).encode(),
        "in/deep/er/short.txt": "one\r\ntwo\rthree\n\n ümlaut ,, \n".encode(),
        "in/bad.txt": b"\xef\xbb\xbfmark\n\xff bad\n\n",
        "in/empty.txt": b"",
        "in/_marker": b"no line",
    }
    for name, content in files.items():
        os.makedirs(os.path.dirname(f"{scratch_dir}/{name}"), exist_ok=True)
        with open(f"{scratch_dir}/{name}", "wb") as f:
            f.write(content)
    want = {
        "long.txt": long,
        "short.txt": ["one", "two", "three", "", " ümlaut ,, "],
        "bad.txt": ["mark", "\ufffd bad", ""],
    }
    got = collections.defaultdict(dict)
    for r in read_numbered_lines(spark, f"{scratch_dir}/in").collect():
        assert got[r.path.rsplit("/", 1)[1]].setdefault(r.line_no, r.line) == r.line
    assert {name: [lines[i] for i in sorted(lines)] for name, lines in got.items()} == want
    assert all(sorted(lines) == list(range(1, len(lines) + 1)) for lines in got.values())


def test_one_malformed_file_does_not_stop_the_others(spark):
    """The bytes are corrupted on purpose."""
    contents = ["好\n".encode("gb2312"), b"\xff\xffab\n\x81", b""]
    rows = [(f"p{i}", bytearray(c)) for i, c in enumerate(contents)]
    lines = decoded_lines(spark.createDataFrame(rows, "path string, content binary"), "GB2312")
    want = [("p0", 1, "好"), ("p1", 1, "\ufffd\ufffdab"), ("p1", 2, "\ufffd")]
    assert sorted(tuple(r) for r in lines.collect()) == want
