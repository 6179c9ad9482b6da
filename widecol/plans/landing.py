"""Landing-zone jobs: legacy-charset transcoding, token counts, date-folder reads.

Input is the captured landing zone (``raw_files``: one row per file with its
bytes), the same shape Spark's ``binaryFile`` reader gives for a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widecol.functions.text import java_split
from widecol.operators import tokens as tok
from widecol.session import output_dir, read_table
from widecol.sources.files import decoded_lines, files_under, folder_contents, write_lines

LEGACY_AREA = "/landing/cn-legacy/"
LEGACY_CHARSET = "GB2312"


def legacy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the GB2312 landing files, decoded to Unicode."""
    files = files_under(read_table(spark, data_dir, "raw_files"), LEGACY_AREA)
    return decoded_lines(files, LEGACY_CHARSET)


def transcode_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """GB2312 landing files as numbered Unicode lines, also written as a UTF-8 text folder."""
    out = out_dir or output_dir(spark, "transcode_text")
    lines = legacy_lines(spark, data_dir)
    lines.select("line").write.mode("errorifexists").option("encoding", "UTF-8").text(f"{out}/lines")
    return lines


def charset_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each comma-separated token of the decoded GB2312 files."""
    lines = legacy_lines(spark, data_dir)
    return tok.count_tokens(tok.tokenize(lines, tok.COMMA, "line", "token"))


def distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct comma-separated tokens of the decoded GB2312 files."""
    lines = legacy_lines(spark, data_dir)
    tokens = tok.tokenize(lines, tok.COMMA, "line", "token")
    return tokens.agg(F.count_distinct("token").alias("distinct_tokens"))


def read_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path and whole UTF-8 text of every non-empty data file directly inside a landing date folder."""
    return folder_contents(read_table(spark, data_dir, "raw_files"))


def pair_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Key and value of each space-separated line, saved as text lines ``key value``.

    Further fields are ignored. Lines with fewer than two fields go to
    ``quarantine/key_value_lines``; empty fields at the end do not count.
    """
    out = out_dir or output_dir(spark, "pair_lines")
    split = read_table(spark, data_dir, "key_value_lines").select("line_id", "value", java_split("value", " ").alias("fields"))
    rejects = split.where(F.size("fields") < 2).select("line_id", "value")
    rejects.write.mode("errorifexists").parquet(f"{out}/quarantine/key_value_lines")
    pairs = split.where(F.size("fields") >= 2).select(
        "line_id", F.get("fields", F.lit(0)).alias("key"), F.get("fields", F.lit(1)).alias("value")
    )
    write_lines(pairs, f"{out}/pairs", ["key", "value"])
    return pairs.withColumn("line", F.concat_ws(" ", "key", "value"))


PAIR_LINES_SQL = """
WITH s AS (SELECT line_id, CASE WHEN regexp_replace(value, ' +$', '') = '' THEN []
                                ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS f FROM key_value_lines)
SELECT line_id, f[1] AS key, f[2] AS value, f[1] || ' ' || f[2] AS line FROM s WHERE len(f) >= 2
"""
