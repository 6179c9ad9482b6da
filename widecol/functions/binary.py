"""Byte encodings of keys and values.

Stored keys and values are raw bytes. Numbers use fixed-width big-endian
two's complement, so they compare the way the store compares bytes.
Everything is expressed with hex/conv/unhex so it stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utf8_bytes(col: Column | str) -> Column:
    """The UTF-8 bytes of a string."""
    return F.encode(_c(col), "UTF-8")


def long_to_bytes(col: Column | str) -> Column:
    """A BIGINT as 8 bytes, big-endian two's complement (-2 -> FFFFFFFFFFFFFFFE)."""
    return F.unhex(F.lpad(F.hex(_c(col).cast("bigint")), 16, "0"))


def int_to_bytes(col: Column | str) -> Column:
    """An INT as 4 bytes, big-endian two's complement (-2 -> FFFFFFFE)."""
    full = F.lpad(F.hex(_c(col).cast("bigint")), 16, "0")
    return F.unhex(F.substring(full, 9, 8))


def bytes_to_long(col: Column | str) -> Column:
    """Read exactly 8 bytes as a signed big-endian long; any other length gives null."""
    c = _c(col)
    signed = F.conv(F.hex(c), 16, -10).cast("bigint")
    return F.when(F.octet_length(c) == 8, signed)


def bytes_to_int(col: Column | str) -> Column:
    """Read exactly 4 bytes as a signed big-endian int; any other length gives null."""
    c = _c(col)
    unsigned = F.conv(F.hex(c), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return F.when(F.octet_length(c) == 4, signed.cast("int"))


def hex_upper(col: Column | str) -> Column:
    """Bytes as upper-case hex, two digits per byte; empty bytes give ''."""
    return F.hex(_c(col))


def hex_to_bytes(col: Column | str) -> Column:
    """Load upper- or lower-case hex back to bytes.

    Odd length or a non-hex character raises an error instead of being
    padded or turned into null.
    """
    c = _c(col)
    ok = (F.length(c) % 2 == 0) & c.rlike(r"^[0-9A-Fa-f]*\z")
    return F.when(c.isNull(), F.lit(None).cast("binary")).when(ok, F.unhex(c)).otherwise(
        F.raise_error(F.concat(F.lit("not an even-length hex string: "), c)).cast("binary")
    )


def md5_prefix_salt(key: Column | str) -> Column:
    """Salted key: first 8 upper-case hex digits of MD5(key), '_', then the key bytes."""
    k = _c(key)
    prefix = F.upper(F.substring(F.md5(k), 1, 8))
    return F.concat(F.encode(F.concat(prefix, F.lit("_")), "UTF-8"), k)


# Split keys of the pre-split layout: '1'..'9' then 'A'..'F' (16 ranges).
PRESPLIT_KEYS = ["1", "2", "3", "4", "5", "6", "7", "8", "9", "A", "B", "C", "D", "E", "F"]


def range_id(key: Column | str, split_keys: list[str | bytes] | Column) -> Column:
    """Number of split keys ``<=`` the key, comparing unsigned bytes.

    With n split keys the result is 0..n. ``split_keys`` is a literal list
    (text is compared as its UTF-8 bytes) or an ``array<string>`` column.
    """
    k = _c(key)
    if isinstance(split_keys, Column):
        return F.aggregate(
            split_keys,
            F.lit(0),
            lambda acc, s: acc + F.when(F.encode(s, "UTF-8") <= k, 1).otherwise(0),
        )
    out = F.lit(0)
    for s in split_keys:
        b = s.encode("utf-8") if isinstance(s, str) else bytes(s)
        out = out + F.when(F.lit(bytearray(b)) <= k, 1).otherwise(0)
    return out
