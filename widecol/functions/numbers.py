"""Strict number parsing from text.

Spark's casts accept forms a log producer never means as numbers ('1d',
'NaN', 'Infinity', hex floats). These helpers validate the text with a regular
expression first, then cast with ``try_cast`` so overflow gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from widecol.functions.text import trim_whitespace

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_finite_double(col: Column | str) -> Column:
    """Decimal or scientific text, trimmed of white space, as a finite DOUBLE; else null.

    '1e7' parses; 'NaN', '', 'abc', '12,5' and '1e400' (infinite) do not.
    """
    t = trim_whitespace(_c(col))
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def parse_integer(col: Column | str, type_name: str = "bigint", trim: bool = True) -> Column:
    """Optional sign and digits as an integer type; out of range or anything else gives null."""
    t = trim_whitespace(_c(col)) if trim else _c(col)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name))


def parse_float(col: Column | str, type_name: str = "float") -> Column:
    """Decimal or exponent text (white space around allowed) as FLOAT; else null."""
    t = trim_whitespace(_c(col))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(type_name))


_SCI = "^(-?)([0-9])(?:\\.([0-9]+))?e([+-]?[0-9]+)$"


def _positional(sci_text: Column) -> Column:
    """``d.ddde+XX`` text in positional form with at least one digit after the point."""
    sign = F.regexp_extract(sci_text, _SCI, 1)
    digits = F.regexp_replace(
        F.concat(F.regexp_extract(sci_text, _SCI, 2), F.regexp_extract(sci_text, _SCI, 3)), "0+$", ""
    )
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    point = F.regexp_extract(sci_text, _SCI, 4).try_cast("int") + 1
    n = F.length(digits)
    big = F.concat(
        F.when(n <= point, F.rpad(digits, point, "0")).otherwise(digits.substr(F.lit(1), point)),
        F.lit("."),
        F.when(n <= point, F.lit("0")).otherwise(digits.substr(point + 1, n)),
    )
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    return F.when(sci_text.rlike(_SCI), F.concat(sign, F.when(point > 0, big).otherwise(small)))


def _even_on_tie(x: Column) -> Column:
    """Given ``x.s`` (shortest ``%.Ne`` text, rounded half-up) and ``x.l`` (the same value with 30
    digits), step an odd last digit down when the dropped digits are exactly one half."""
    s, l = x["s"], x["l"]
    digits = F.concat(F.regexp_extract(s, _SCI, 2), F.regexp_extract(s, _SCI, 3))
    n = F.length(digits)
    long_digits = F.concat(F.regexp_extract(l, _SCI, 2), F.regexp_extract(l, _SCI, 3))
    same_exponent = F.regexp_extract(s, _SCI, 4).try_cast("int") == F.regexp_extract(l, _SCI, 4).try_cast("int")
    last = digits.substr(n, F.lit(1)).try_cast("int")
    tie = same_exponent & long_digits.substr(n + 1, F.lit(40)).rlike("^50*$") & (last % 2 == 1)
    stepped = F.concat(digits.substr(F.lit(1), n - 1), (last - 1).cast("string"))
    even = F.concat(
        F.regexp_extract(s, _SCI, 1),
        stepped.substr(F.lit(1), F.lit(1)),
        F.when(n > 1, F.concat(F.lit("."), stepped.substr(F.lit(2), n))).otherwise(F.lit("")),
        F.lit("e"),
        F.regexp_extract(s, _SCI, 4),
    )
    return F.when(tie, even).otherwise(s)


def float_text(col: Column | str) -> Column:
    """Shortest decimal text that reads back to the same FLOAT, e.g. 1.0, 95.67.

    Tries 1 to 9 significant digits (``%.Ne``, stopping at the first that
    reads back to the same single-precision value), breaks an exact tie
    towards the even digit, and writes the result in positional form with at
    least one digit after the point ('10000000000.0', '0.00015'). NaN and
    infinities keep their JVM text.
    """
    f = _c(col).cast("float")
    d = f.cast("double")
    tries = [F.format_string(f"%.{p}e", d) for p in range(9)]
    shortest = F.coalesce(*[F.when(t.try_cast("float") == f, t) for t in tries])
    both = F.struct(shortest.alias("s"), F.format_string("%.30e", d).alias("l"))
    # Each transform binds its input once, so the text is not re-derived at
    # every place the next step refers to it.
    text = F.get(F.transform(F.transform(F.array(both), _even_on_tie), _positional), 0)
    return F.when(f.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(text, f.cast("string")))
