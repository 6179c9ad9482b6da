"""Tokens and log triage over text lines.

Counting is a ``groupBy().count()``: a partial hash aggregate runs before
the shuffle, so a hot word costs one row per map task, not one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widecol.functions.text import WHITESPACE_CLASS, contains_any, java_split

SPACE = " "
COMMA = ","


def tokenize(lines: DataFrame, delimiter_regex: str, value_col: str = "value", out_col: str = "token") -> DataFrame:
    """One row per token (Java split semantics: inner empty tokens kept, trailing dropped)."""
    return lines.select(F.explode(java_split(F.col(value_col), delimiter_regex)).alias(out_col))


def count_tokens(tokens: DataFrame, token_col: str = "token", count_col: str = "n") -> DataFrame:
    """Occurrences per distinct token; case-sensitive, no cleaning."""
    return tokens.groupBy(token_col).agg(F.count(F.lit(1)).alias(count_col))


def words(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Words split on the single space character."""
    return tokenize(lines, SPACE, value_col, "word")


def whitespace_tokens(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Tokens split on single white-space characters (space, tab, LF, CR, FF, VT)."""
    return tokenize(lines, WHITESPACE_CLASS, value_col, "token")


def keyword_tokens(tokens: DataFrame, keywords: list[str], token_col: str = "token") -> DataFrame:
    """Tokens that contain any keyword (case-sensitive substring)."""
    return tokens.where(contains_any(F.col(token_col), keywords))


def bad_log_lines(lines: DataFrame, levels: tuple[str, ...] = ("ERROR", "WARN")) -> DataFrame:
    """Lines holding each level, united: a line holding two levels appears twice."""
    held = F.filter(F.array(*[F.lit(level) for level in levels]), lambda level: F.contains(F.col("value"), level))
    return lines.select("line_id", F.explode(held).alias("matched"), "value")


LEVELS = ["INFO", "DEBUG", "WARN", "ERROR"]


def log_level(value_col: str = "value"):
    """Third space-separated field when it is a known level, else 'OTHER'."""
    third = F.get(F.split(F.col(value_col), " ", -1), 2)
    return F.when(third.isin(LEVELS), third).otherwise(F.lit("OTHER"))


def utc_day(ts_col: str):
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int"))
