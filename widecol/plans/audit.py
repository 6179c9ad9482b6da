"""Audit-line jobs: quote-aware parsing, typed records, cells, digests, addresses, encryption.

Audit lines are comma-separated with ``'`` as the quote and 18 named fields.
Lines with another field count are quarantined; the rest become typed
records whose types follow the column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widecol.functions.binary import utf8_bytes
from widecol.functions.digests import md5_short, md5_upper, sha1_hex
from widecol.functions.network import ipv4_to_long, long_to_ipv4, long_to_mac, mac_to_long
from widecol.operators.cleaning import encrypt_hex, type_by_name, type_of_name
from widecol.operators.graph import connected_components
from widecol.operators.records import ColumnMapping, records_to_cells
from widecol.session import output_dir, read_table, stage
from widecol.sources.lines import Parsed, parse_named_records, parse_quoted
from widecol.sources.tables import append_cells, create_table, read_cells_table

AUDIT_FIELDS = [
    "accessid", "replyaccessid", "c4", "effectrow", "shgid", "apptypeid", "srcid", "datafrom",
    "policyalertgrade", "code", "level", "cost", "resultflag", "src_ip", "src_mac", "user_name",
    "phone", "message",
]
AUDIT_TABLE = "audit"
AUDIT_FAMILY = "f"
# Default AES-128 key (16 ASCII bytes); pass a real key in production.
DEFAULT_KEY = b"0123456789abcdef"
_KIND = {"bigint": "long", "int": "int", "float": "float", "string": "string"}


def audit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw audit lines."""
    return read_table(spark, data_dir, "audit_lines")


def split_audit(spark: SparkSession, data_dir: str) -> Parsed:
    """18-field audit lines as named text records; other lines rejected with their field count."""
    return parse_named_records(audit_lines(spark, data_dir), AUDIT_FIELDS)


def typed_audit(records: DataFrame) -> DataFrame:
    """Audit text records typed by column name."""
    return type_by_name(records, AUDIT_FIELDS)


def parse_quoted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every audit line split into fields with quote-aware rules (any field count)."""
    return parse_quoted(audit_lines(spark, data_dir)).select("line_id", "fields")


def audit_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit lines whose quote-aware field count is not 18, with the count."""
    return split_audit(spark, data_dir).rejects


def audit_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, quarantine and type audit lines; write the records and read them back."""
    out = out_dir or output_dir(spark, "audit_ingest")
    parsed = split_audit(spark, data_dir)
    parsed.rejects.write.mode("errorifexists").parquet(f"{out}/quarantine/audit_lines")
    typed_audit(parsed.records).write.mode("errorifexists").parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records").select("line_id", *AUDIT_FIELDS)


AUDIT_COLUMNS = [ColumnMapping(c, AUDIT_FAMILY, c.lower(), _KIND[type_of_name(c)]) for c in AUDIT_FIELDS]


def audit_to_cells(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed audit records as cells of table ``audit`` keyed by line id; null fields give no cell."""
    out = out_dir or output_dir(spark, "audit_to_cells")
    records = typed_audit(split_audit(spark, data_dir).records)
    cells = records_to_cells(records, utf8_bytes(F.col("line_id").cast("string")), AUDIT_COLUMNS, AUDIT_TABLE)
    table_dir = create_table(spark, f"{out}/tables/{AUDIT_TABLE}", AUDIT_TABLE, [AUDIT_FAMILY])
    append_cells(cells, table_dir)
    return read_cells_table(spark, table_dir).select("row_key", "family", "qualifier", "value")


def fingerprint_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every audit line: upper-case MD5, MD5 without leading zeros, SHA-1."""
    return audit_lines(spark, data_dir).select(
        "line_id", md5_upper("value").alias("md5_upper"), md5_short("value").alias("md5_short"),
        sha1_hex("value").alias("sha1"),
    )


def normalize_ipv4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit source addresses as a long and back as dotted text."""
    rec = split_audit(spark, data_dir).records.select("line_id", "src_ip")
    ip = ipv4_to_long("src_ip")
    return rec.select("line_id", "src_ip", ip.alias("ip_long"), long_to_ipv4(ip).alias("ip_text"))


def normalize_mac(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit MAC addresses as a long and as lower-case colon-separated text."""
    rec = split_audit(spark, data_dir).records.select("line_id", "src_mac")
    mac = mac_to_long("src_mac")
    return rec.select("line_id", "src_mac", mac.alias("mac_long"), long_to_mac(mac).alias("mac_text"))


def encrypt_columns(spark: SparkSession, data_dir: str, key: bytes = DEFAULT_KEY) -> DataFrame:
    """Personal audit fields encrypted with AES-GCM under ``key``, as upper-case hex."""
    rec = split_audit(spark, data_dir).records
    return rec.select(
        "line_id", encrypt_hex("user_name", key).alias("user_name_enc"), encrypt_hex("phone", key).alias("phone_enc")
    )


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit records grouped into threads: ``accessid``, the smallest one of its thread, and the thread's size.

    Records are joined by replies, directly or through others. Replies to no
    known record join nothing; records without an accessid are ignored.
    """
    records = typed_audit(split_audit(spark, data_dir).records).where("accessid is not null")
    replies = stage(records.select("accessid", "replyaccessid").distinct(), "replies")
    nodes = replies.select("accessid").distinct()
    links = replies.where("accessid != replyaccessid").join(nodes.withColumnRenamed("accessid", "replyaccessid"), "replyaccessid")
    threads = connected_components(links, "accessid", "replyaccessid")
    placed = nodes.join(threads, F.col("accessid") == F.col("vertex"), "left").select(
        "accessid", F.coalesce("component", "accessid").alias("thread_id")
    )
    sizes = placed.groupBy("thread_id").agg(F.count(F.lit(1)).alias("members"))
    return placed.join(sizes, "thread_id").select("accessid", "thread_id", "members")


FINGERPRINT_COLUMNS_SQL = """
SELECT line_id, upper(md5(value)) AS md5_upper,
       CASE WHEN ltrim(md5(value), '0') = '' THEN '0' ELSE ltrim(md5(value), '0') END AS md5_short,
       sha1(value) AS sha1
FROM audit_lines
"""

# The quote-aware split in SQL without look-behind: inside quotes a run of
# backslashes followed by a quote is a literal quote.
_QUOTED_SECTION_SQL = r"'(?:[^'\\]|\\+'|\\+[^'\\]|\\+$)*'?"
_SPLIT_SQL = (
    "WITH split AS (SELECT line_id, value, list_transform(regexp_extract_all(',' || value, $$,((?:[^,']|"
    + _QUOTED_SECTION_SQL
    + r")*)$$, 1), lambda x: regexp_replace(x, $$'((?:[^'\\]|\\+'|\\+[^'\\]|\\+$)*)'?$$, '\1', 'g')) AS fields"
    + " FROM audit_lines)\n"
)

PARSE_QUOTED_SQL = _SPLIT_SQL + "SELECT line_id, fields FROM split"

AUDIT_REJECTS_SQL = _SPLIT_SQL + "SELECT line_id, value, len(fields)::INT AS n_fields FROM split WHERE len(fields) <> 18"

NORMALIZE_IPV4_SQL = _SPLIT_SQL + r""",
r AS (SELECT line_id, fields[14] AS src_ip FROM split WHERE len(fields) = 18),
p AS (SELECT line_id, src_ip,
             CASE WHEN regexp_full_match(src_ip, '[ \t\n\x0B\f\r]*') THEN 0
                  WHEN regexp_full_match(src_ip, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+') THEN
                    TRY_CAST(TRY_CAST(split_part(src_ip, '.', 1) AS HUGEINT) * 16777216
                             + TRY_CAST(split_part(src_ip, '.', 2) AS HUGEINT) * 65536
                             + TRY_CAST(split_part(src_ip, '.', 3) AS HUGEINT) * 256
                             + TRY_CAST(split_part(src_ip, '.', 4) AS HUGEINT) AS BIGINT) END AS ip_long
      FROM r)
SELECT line_id, src_ip, ip_long,
       CASE WHEN ip_long IS NOT NULL THEN concat_ws('.', (ip_long >> 24)::VARCHAR, ((ip_long >> 16) % 256)::VARCHAR,
                                                   ((ip_long >> 8) % 256)::VARCHAR, (ip_long % 256)::VARCHAR) END AS ip_text
FROM p
"""

NORMALIZE_MAC_SQL = _SPLIT_SQL + r""",
r AS (SELECT line_id, fields[15] AS src_mac FROM split WHERE len(fields) = 18),
h AS (SELECT line_id, src_mac,
             regexp_replace(regexp_replace(src_mac, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[:-]', '', 'g') AS h
      FROM r),
m AS (SELECT line_id, src_mac,
             CASE WHEN regexp_full_match(src_mac, '[ \t\n\x0B\f\r]*') THEN 0
                  WHEN regexp_full_match(h, '[0-9A-Fa-f]+') AND length(ltrim(h, '0')) <= 12
                    THEN ('0x' || CASE WHEN ltrim(h, '0') = '' THEN '0' ELSE ltrim(h, '0') END)::BIGINT END AS mac_long
      FROM h),
t AS (SELECT *, lower(lpad(hex(mac_long), 12, '0')) AS d FROM m)
SELECT line_id, src_mac, mac_long,
       CASE WHEN mac_long IS NOT NULL THEN concat_ws(':', d[1:2], d[3:4], d[5:6], d[7:8], d[9:10], d[11:12]) END AS mac_text
FROM t
"""


def _typed_sql(name: str, i: int) -> str:
    trimmed = rf"regexp_replace(fields[{i}], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')"
    kind = type_of_name(name)
    if kind in ("bigint", "int"):
        sql_type = "BIGINT" if kind == "bigint" else "INTEGER"
        return rf"CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+') THEN TRY_CAST({trimmed} AS {sql_type}) END AS {name}"
    if kind == "float":
        pattern = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
        return rf"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN TRY_CAST({trimmed} AS FLOAT) END AS {name}"
    return f"fields[{i}] AS {name}"


AUDIT_INGEST_SQL = (
    _SPLIT_SQL
    + "SELECT line_id, "
    + ", ".join(_typed_sql(n, i + 1) for i, n in enumerate(AUDIT_FIELDS))
    + " FROM split WHERE len(fields) = 18"
)
