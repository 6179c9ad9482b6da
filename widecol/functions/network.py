"""IPv4 and MAC address conversions between text and BIGINT."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from widecol.functions.text import WHITESPACE_CLASS, trim_whitespace


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _blank(c: Column) -> Column:
    return c.rlike(f"^{WHITESPACE_CLASS}*$")


def ipv4_to_long(col: Column | str) -> Column:
    """Dotted IPv4 text to a BIGINT: a*2^24 + b*2^16 + c*2^8 + d.

    Blank text gives 0. The text must be four dot-separated base-10 integers
    and nothing else; octets are not range-checked (300.1.2.3 is accepted).
    Anything else, or a value past BIGINT, gives null.
    """
    c = _c(col)
    parts = F.split(c, "\\.", -1)
    octet = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    value = octet[3]
    for shift, o in ((8, octet[2]), (16, octet[1]), (24, octet[0])):
        value = F.try_add(value, F.try_multiply(o, F.lit(1 << shift)))
    return (
        F.when(c.isNull(), F.lit(None).cast("bigint"))
        .when(_blank(c), F.lit(0).cast("bigint"))
        .when(c.rlike(r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+\z"), value)
    )


def long_to_ipv4(col: Column | str) -> Column:
    """BIGINT to dotted text: (v >> 24), then bits 16-23, 8-15 and 0-7."""
    v = _c(col)
    text = F.concat_ws(
        ".",
        F.shiftright(v, 24).cast("string"),
        (F.shiftright(v, 16) % 256).cast("string"),
        (F.shiftright(v, 8) % 256).cast("string"),
        (v % 256).cast("string"),
    )
    return F.when(v.isNotNull(), text)


def mac_to_long(col: Column | str) -> Column:
    """MAC text with ':', '-' or no separators, either case, to a BIGINT.

    Blank gives 0. After trimming and removing separators the rest must be
    hexadecimal and fit in 48 bits, else null.
    """
    c = _c(col)
    digits = F.translate(trim_whitespace(c), ":-", "")
    significant = F.regexp_replace(digits, "^0+", "")
    ok = digits.rlike(r"^[0-9A-Fa-f]+\z") & (F.length(significant) <= 12)
    return (
        F.when(c.isNull(), F.lit(None).cast("bigint"))
        .when(_blank(c), F.lit(0).cast("bigint"))
        .when(ok, F.conv(digits, 16, 10).cast("bigint"))
    )


def long_to_mac(col: Column | str) -> Column:
    """BIGINT (48 bits) to 12 lower-case hex digits in colon-separated pairs."""
    v = _c(col)
    digits = F.lpad(F.lower(F.hex(v)), 12, "0")
    return F.when(v.isNotNull(), F.regexp_replace(digits, "(..)(?!$)", "$1:"))
