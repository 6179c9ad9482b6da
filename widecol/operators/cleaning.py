"""Table-wide cleaning: types from column names, digests, address normalisation, encryption.

Each helper rewrites chosen columns of a whole table with built-in
expressions, so it runs in the same code-generated stage as the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widecol.functions.numbers import parse_float, parse_integer

# Default column-name lists for typing an all-text table; names match
# case-insensitively and any other column stays text.
LONG_NAMES = ["accessid", "replyaccessid", "c4"]
INT_NAMES = ["effectrow", "shgid", "apptypeid", "srcid", "datafrom", "policyalertgrade"]
FLOAT_NAMES = ["code", "level", "cost", "resultflag"]


def type_of_name(
    name: str,
    long_names: list[str] = LONG_NAMES,
    int_names: list[str] = INT_NAMES,
    float_names: list[str] = FLOAT_NAMES,
) -> str:
    """``bigint``, ``int``, ``float`` or ``string`` for a column name."""
    n = name.lower()
    if n in long_names:
        return "bigint"
    if n in int_names:
        return "int"
    if n in float_names:
        return "float"
    return "string"


def type_by_name(df: DataFrame, columns: list[str], keep_as_text: tuple[str, ...] = (), **lists) -> DataFrame:
    """Cast text ``columns`` to the type their names call for; unparsable or empty numbers become null.

    ``keep_as_text`` lists names (case-sensitive) that stay text whatever
    their name says. Other columns of ``df`` pass through unchanged.
    """
    out = []
    for c in df.columns:
        kind = "string" if c not in columns or c in keep_as_text else type_of_name(c, **lists)
        if kind in ("bigint", "int"):
            out.append(parse_integer(F.col(c), kind).alias(c))
        elif kind == "float":
            out.append(parse_float(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def encrypt_hex(col: Column | str, key: bytes) -> Column:
    """AES-GCM encryption of the UTF-8 bytes, as upper-case hex (random IV, so not fixed)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.hex(F.aes_encrypt(F.encode(c, "UTF-8"), F.lit(bytearray(key)), F.lit("GCM")))


def decrypt_hex(col: Column | str, key: bytes) -> Column:
    """Inverse of ``encrypt_hex``; a value that fails to decrypt gives null."""
    c = F.col(col) if isinstance(col, str) else col
    raw = F.when(c.rlike("^([0-9A-Fa-f]{2})*$"), F.unhex(c))
    return F.try_aes_decrypt(raw, F.lit(bytearray(key)), F.lit("GCM")).cast("string")
