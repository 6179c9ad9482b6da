"""Audit-line jobs against a plain-Python model of the same rules, over whole tables."""

from __future__ import annotations

import hashlib
import re
import struct

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from widecol.functions.text import quoted_fields
from widecol.operators.cleaning import decrypt_hex
from widecol.plans import audit

WS = " \t\n\x0b\x0c\r"


def split_quoted(line: str, delim: str = ",", quote: str = "'") -> list[str]:
    """Character-by-character model: quotes open anywhere and are dropped, a quote
    after a backslash inside quotes is literal, delimiters inside quotes are literal."""
    fields, cur, inside = [], [], False
    for i, ch in enumerate(line):
        if ch == quote:
            if not inside:
                inside = True
            elif i > 0 and line[i - 1] == "\\":
                cur.append(ch)
            else:
                inside = False
            continue
        if ch == delim and not inside:
            fields.append("".join(cur))
            cur = []
            continue
        cur.append(ch)
    fields.append("".join(cur))
    return fields


def test_documented_example(spark):
    line = ",'ab\\'c',bcd,,'ce\\',d','ce,c','bcd',"
    got = spark.createDataFrame([(line,)], "value string").select(quoted_fields("value")).first()[0]
    assert got == ["", "ab\\'c", "bcd", "", "ce\\',d", "ce,c", "bcd", ""]
    assert got == split_quoted(line)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="a,'\\ ", max_size=12), min_size=1, max_size=20))
def test_quoted_split_matches_model(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, value string")
    got = {r.i: r.f for r in df.select("i", quoted_fields("value").alias("f")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == split_quoted(s), s


def _int(text: str, bits: int):
    t = text.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def _float(text: str):
    t = text.strip(WS)
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(np.float32(float(t)))


def _ip(text: str):
    if text.strip(WS) == "":
        return 0
    if not re.fullmatch(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", text):
        return None
    a, b, c, d = (int(x) for x in text.split("."))
    v = a * 2**24 + b * 2**16 + c * 2**8 + d
    return v if v < 2**63 else None


def _mac(text: str):
    if text.strip(WS) == "":
        return 0
    h = text.strip(WS).replace(":", "").replace("-", "")
    if not re.fullmatch(r"[0-9A-Fa-f]+", h) or int(h, 16) >= 2**48:
        return None
    return int(h, 16)


@pytest.fixture(scope="module", params=["sf01", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def model(tables):
    rows = pq.read_table(f"{tables}/audit_lines.parquet").to_pylist()
    out = {}
    for r in rows:
        out[r["line_id"]] = (r["value"], split_quoted(r["value"]))
    return out


def test_parse_quoted_and_rejects(spark, tables, model):
    got = {r.line_id: r.fields for r in audit.parse_quoted_job(spark, tables).collect()}
    assert got == {k: f for k, (_, f) in model.items()}
    rej = {r.line_id: (r.value, r.n_fields) for r in audit.audit_rejects(spark, tables).collect()}
    assert rej == {k: (v, len(f)) for k, (v, f) in model.items() if len(f) != 18}


def test_ingest_types(spark, tables, model, scratch_dir):
    got = {r.line_id: r for r in audit.audit_ingest(spark, tables, out_dir=scratch_dir).collect()}
    want = {k: f for k, (_, f) in model.items() if len(f) == 18}
    assert set(got) == set(want)
    for k, f in want.items():
        r = got[k]
        for name, text in zip(audit.AUDIT_FIELDS, f):
            kind = audit.type_of_name(name)
            exp = {"bigint": lambda t: _int(t, 64), "int": lambda t: _int(t, 32), "float": _float}.get(kind, str)(text)
            val = r[name]
            if kind == "float" and val is not None:
                val = float(np.float32(val))
            assert val == exp, (k, name, text, val, exp)


def test_to_cells(spark, tables, model, scratch_dir):
    got = {
        (bytes(r.row_key), r.family, r.qualifier): bytes(r.value)
        for r in audit.audit_to_cells(spark, tables, out_dir=scratch_dir).collect()
    }
    want = {}
    for k, (_, f) in model.items():
        if len(f) != 18:
            continue
        for name, text in zip(audit.AUDIT_FIELDS, f):
            kind = audit.type_of_name(name)
            if kind == "bigint":
                v = _int(text, 64)
                b = None if v is None else struct.pack(">q", v)
            elif kind == "int":
                v = _int(text, 32)
                b = None if v is None else struct.pack(">i", v)
            elif kind == "float":
                v = _float(text)
                b = None if v is None else np.format_float_positional(np.float32(v), unique=True, trim="0").encode()
            else:
                b = text.encode("utf-8")
            if b is not None:
                want[(str(k).encode(), "f", name.lower())] = b
    assert got == want


def test_addresses(spark, tables, model):
    ips = {r.line_id: (r.src_ip, r.ip_long, r.ip_text) for r in audit.normalize_ipv4(spark, tables).collect()}
    macs = {r.line_id: (r.src_mac, r.mac_long, r.mac_text) for r in audit.normalize_mac(spark, tables).collect()}
    for k, (_, f) in model.items():
        if len(f) != 18:
            continue
        ip = _ip(f[13])
        text = None if ip is None else ".".join(str(x) for x in (ip >> 24, (ip >> 16) & 255, (ip >> 8) & 255, ip & 255))
        assert ips[k] == (f[13], ip, text), f[13]
        mac = _mac(f[14])
        mtext = None if mac is None else ":".join(f"{mac:012x}"[i : i + 2] for i in range(0, 12, 2))
        assert macs[k] == (f[14], mac, mtext), f[14]


def test_address_examples(spark):
    from widecol.functions.network import ipv4_to_long, long_to_mac, mac_to_long

    df = spark.createDataFrame([("192.168.21.97", "00:50:56:bc:00:02")], "ip string, mac string")
    r = df.select(ipv4_to_long("ip"), mac_to_long("mac"), long_to_mac(mac_to_long("mac"))).first()
    assert tuple(r) == (3232240993, 345052545026, "00:50:56:bc:00:02")


def test_fingerprints(spark, tables, model):
    got = {r.line_id: tuple(r)[1:] for r in audit.fingerprint_columns(spark, tables).collect()}
    for k, (v, _) in model.items():
        md5 = hashlib.md5(v.encode()).hexdigest()
        assert got[k] == (md5.upper(), md5.lstrip("0") or "0", hashlib.sha1(v.encode()).hexdigest())
    short = spark.createDataFrame([("a",)], "v string").select(F.regexp_replace(F.md5("v"), "^0+(?=.)", "")).first()[0]
    assert short == "cc175b9c0f1b6a831c399e269772661"


def test_encryption_round_trip(spark, tables, model):
    enc = audit.encrypt_columns(spark, tables)
    back = enc.select(
        "line_id",
        decrypt_hex("user_name_enc", audit.DEFAULT_KEY).alias("u"),
        decrypt_hex("phone_enc", audit.DEFAULT_KEY).alias("p"),
        # a wrong key, made up for the test
        decrypt_hex("phone_enc", b"fedcba9876543210").alias("wrong"),
        "user_name_enc",
    ).collect()
    want = {k: (f[15], f[16]) for k, (_, f) in model.items() if len(f) == 18}
    assert {r.line_id: (r.u, r.p) for r in back} == want
    assert all(r.wrong is None for r in back)
    assert all(r.user_name_enc == r.user_name_enc.upper() for r in back)


def test_float_text_is_shortest_with_ties_to_even(spark):
    from widecol.functions.numbers import float_text

    # exact ties at the shortest length, large and tiny magnitudes, negatives
    values = [59407.8125, 3203915.25, 0.5, 1.0, 95.67, -2.5e-7, 1e10, 1.4e-45, 3.4e38, 123456789.0, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "x float")
    got = [r.t for r in df.select(float_text("x").alias("t")).collect()]
    want = [np.format_float_positional(np.float32(v), unique=True, trim="0") for v in values]
    assert got == want


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_reply_threads_match_merged_groups(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    records = audit.audit_ingest(spark, data_dir).select("accessid", "replyaccessid").collect()
    group = {r.accessid: {r.accessid} for r in records if r.accessid is not None}
    for r in records:
        one, other = group.get(r.accessid), group.get(r.replyaccessid)
        if one and other and one is not other:
            one |= other
            group |= dict.fromkeys(other, one)
    got = audit.reply_threads(spark, data_dir).collect()
    assert sorted(tuple(r) for r in got) == sorted((i, min(g), len(g)) for i, g in group.items())
