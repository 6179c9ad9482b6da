"""Digests of text columns, over their UTF-8 bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def md5_upper(col: Column | str) -> Column:
    """32-digit MD5 hex, upper case."""
    return F.upper(F.md5(_c(col)))


def md5_short(col: Column | str) -> Column:
    """MD5 hex in lower case without leading zeros (an all-zero digest gives '0')."""
    return F.regexp_replace(F.md5(_c(col)), "^0+(?=.)", "")


def sha1_hex(col: Column | str) -> Column:
    """40-digit SHA-1 hex, lower case."""
    return F.sha1(_c(col))
