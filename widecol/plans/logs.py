"""Application log jobs: word counts, keyword tokens, triage, cleaning, daily levels, top hosts.

Each ``app_log`` value is one line, even when it holds line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widecol.functions.text import REMOVED_CODE_POINTS, strip_non_characters
from widecol.operators import tokens as tok
from widecol.session import output_dir, read_table

# Configuration tags counted by keyword_count (case-sensitive substrings).
KEYWORDS = ["<name>", "<property>", "<IF>"]


def app_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The application log lines."""
    return read_table(spark, data_dir, "app_log")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every space-separated word (case-sensitive, the empty word included)."""
    return tok.count_tokens(tok.words(app_log(spark, data_dir)), "word")


def keyword_count(spark: SparkSession, data_dir: str, keywords: list[str] = KEYWORDS) -> DataFrame:
    """Occurrences of white-space-separated tokens containing any keyword."""
    tokens = tok.whitespace_tokens(app_log(spark, data_dir))
    return tok.count_tokens(tok.keyword_tokens(tokens, keywords))


def bad_log_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """ERROR lines united with WARN lines (a line with both twice), saved as a text folder."""
    out = out_dir or output_dir(spark, "bad_log_lines")
    bad = tok.bad_log_lines(app_log(spark, data_dir))
    bad.select("value").write.mode("errorifexists").text(f"{out}/bad_lines")
    return bad


def sanitize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log line without control characters and non-characters, with the number removed."""
    logs = app_log(spark, data_dir)
    clean = strip_non_characters("value")
    return logs.select(
        "line_id", clean.alias("clean"), (F.char_length("value") - F.char_length(clean)).cast("int").alias("removed")
    )


def log_level_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per UTC day and level (INFO, DEBUG, WARN, ERROR, else OTHER)."""
    logs = app_log(spark, data_dir)
    return logs.groupBy(tok.utc_day("logged_at").alias("day"), tok.log_level().alias("level")).agg(
        F.count(F.lit(1)).alias("n")
    )


def error_hosts_top(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` hosts with the most lines containing 'ERROR' (ties by host name)."""
    logs = app_log(spark, data_dir).where(F.col("host").isNotNull() & F.col("value").contains("ERROR"))
    counts = logs.groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("host")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc("host"))).cast("int").alias("rank"), "host", "n"
    )


def write_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts saved as text lines 'WORD: n'; returns the written lines."""
    out = out_dir or output_dir(spark, "write_text")
    counts = word_count(spark, data_dir)
    lines = counts.select(F.concat(F.col("word"), F.lit(": "), F.col("n").cast("string")).alias("line"))
    lines.write.mode("errorifexists").text(f"{out}/word_counts")
    return lines


def approx_distinct_words(spark: SparkSession, data_dir: str, lg_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of the number of distinct words.

    A mergeable HLL sketch with 2**``lg_k`` buckets (relative standard error
    about 1.04 / 2**(lg_k/2), 0.4% at the default), built per partition
    and merged, so only sketches cross the shuffle. Sketches skip empty
    strings, so words are sketched with a letter before them.
    """
    words = tok.words(app_log(spark, data_dir))
    return words.agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("w"), "word"), lg_k)).alias("distinct_words"))


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words with their counts.

    Counts come from the partially aggregated word count, so they are exact;
    the top-k is taken per partition and merged (no global sort).
    """
    counts = word_count(spark, data_dir)
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word"))).cast("int").alias("rank"),
        "word",
        F.col("n").alias("n_est"),
    )


_WORDS_SQL = """
WITH s AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ' +$', '') = '' THEN []
              ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS w
  FROM app_log),
words AS (SELECT unnest(w) AS word FROM s)
"""

WORD_COUNT_SQL = _WORDS_SQL + "SELECT word, count(*) AS n FROM words GROUP BY word"

WRITE_TEXT_SQL = _WORDS_SQL + "SELECT word || ': ' || count(*) AS line FROM words GROUP BY word"

KEYWORD_COUNT_SQL = r"""
WITH s AS (
  SELECT CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') = '' THEN []
              ELSE regexp_split_to_array(regexp_replace(value, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS w
  FROM app_log),
t AS (SELECT unnest(w) AS token FROM s)
SELECT token, count(*) AS n FROM t
WHERE contains(token, '<name>') OR contains(token, '<property>') OR contains(token, '<IF>')
GROUP BY token
"""

BAD_LOG_LINES_SQL = """
SELECT line_id, 'ERROR' AS matched, value FROM app_log WHERE contains(value, 'ERROR')
UNION ALL
SELECT line_id, 'WARN' AS matched, value FROM app_log WHERE contains(value, 'WARN')
"""

SANITIZE_TEXT_SQL = f"""
SELECT line_id, regexp_replace(value, '{REMOVED_CODE_POINTS}', '', 'g') AS clean,
       (length(value) - length(regexp_replace(value, '{REMOVED_CODE_POINTS}', '', 'g')))::INT AS removed
FROM app_log
"""

LOG_LEVEL_DAILY_SQL = """
SELECT logged_at::DATE AS day,
       CASE WHEN string_split(value, ' ')[3] IN ('INFO', 'DEBUG', 'WARN', 'ERROR') THEN string_split(value, ' ')[3]
            ELSE 'OTHER' END AS level,
       count(*) AS n
FROM app_log GROUP BY ALL
"""

ERROR_HOSTS_TOP_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, host))::INT AS rank, host, count(*) AS n
FROM app_log WHERE host IS NOT NULL AND contains(value, 'ERROR')
GROUP BY host ORDER BY count(*) DESC, host LIMIT 5
"""

APPROX_TOP_WORDS_SQL = _WORDS_SQL + """
SELECT (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS rank, word, count(*) AS n_est
FROM words GROUP BY word ORDER BY count(*) DESC, word LIMIT 20
"""
