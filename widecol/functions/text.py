"""Column expressions for splitting and cleaning text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, LF, vertical tab, form feed, CR.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# Quote-aware field, applied to ',' + line: a run of plain characters or
# quoted sections (a quote after a backslash inside quotes is literal and an
# unclosed quote runs to the end). Group 1 is the raw field.
_QUOTED_FIELD = ",((?:[^,']++|'(?:[^']++|(?<=\\\\)')*+'?)*+)"
# One quoted section of a raw field; its quotes are dropped.
_QUOTED_SECTION = "'((?:[^']++|(?<=\\\\)')*+)'?"


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def java_split(col: Column | str, delimiter_regex: str) -> Column:
    """Split like ``String.split(regex)``: inner empty fields kept, trailing ones dropped.

    ``''`` gives ``['']``; a value made only of delimiters gives ``[]``;
    null gives null. ``delimiter_regex`` is a Java regular expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.regexp_replace(c, f"(?:{delimiter_regex})+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", _empty_strings())
        .otherwise(F.split(stripped, delimiter_regex, -1))
    )


def split_lines(text: Column | str) -> Column:
    """Cut text into lines at LF, dropping a CR just before an LF.

    A final line break does not start an extra line and empty text has no
    lines, as a line reader sees a file.
    """
    c = F.col(text) if isinstance(text, str) else text
    body = F.regexp_replace(c, "\\r?\\n\\z", "")
    return F.when(c == "", _empty_strings()).otherwise(F.split(body, "\\r?\\n", -1))


def quoted_fields(line: Column | str) -> Column:
    """Quote-aware split of a comma-separated line with ``'`` as the quote.

    A quote opens anywhere and is dropped; inside quotes a comma is literal
    and a quote after a backslash is literal (the backslash stays); the next
    other quote closes; an unclosed quote runs to the end; the last field is
    always emitted. Empty fields are ``''``.
    """
    c = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_QUOTED_FIELD), 1)
    return F.transform(raw, lambda f: F.regexp_replace(f, _QUOTED_SECTION, "$1"))


def contains_any(col: Column | str, needles: list[str]) -> Column:
    """True when the value holds any of ``needles`` (case-sensitive substrings)."""
    c = F.col(col) if isinstance(col, str) else col
    out = F.lit(False)
    for n in needles:
        out = out | c.contains(n)
    return out


def trim_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing Java white space (``\\s``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\\z", "")


# Code points removed by sanitize: C0 controls except TAB, LF and CR, and
# the non-characters U+FDD1..U+FDEE, U+FFFE, U+FFFF. U+FDD0, U+FDEF and
# supplementary characters stay.
REMOVED_CODE_POINTS = "[\\x{0000}-\\x{0008}\\x{000B}\\x{000C}\\x{000E}-\\x{001F}\\x{FDD1}-\\x{FDEE}\\x{FFFE}\\x{FFFF}]"


def strip_non_characters(col: Column | str) -> Column:
    """Remove control characters and non-characters (see ``REMOVED_CODE_POINTS``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, REMOVED_CODE_POINTS, "")


def utf8_text(binary: Column | str) -> Column:
    """Decode bytes as UTF-8, each invalid sequence replaced by U+FFFD."""
    c = F.col(binary) if isinstance(binary, str) else binary
    return F.make_valid_utf8(c.cast("string"))
