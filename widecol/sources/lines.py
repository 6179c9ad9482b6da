"""Parsers that turn text lines into records, cells or field lists.

Each parser returns the parsed frame together with a rejects frame (the
quarantine) holding the original line and a reason, so one bad line never
fails a whole load. Splitting follows Java's ``String.split``: inner empty
fields are kept and trailing ones dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widecol.functions.binary import utf8_bytes
from widecol.functions.numbers import parse_finite_double
from widecol.functions.text import java_split, quoted_fields


def parse_once(df: DataFrame, keep: list[str], parsed: dict[str, Column]) -> DataFrame:
    """Compute ``parsed`` columns once per row, next to the ``keep`` columns.

    Catalyst pushes a filter on derived columns below the projection by
    substituting their definitions, so a filter on a parse result would
    re-run the parse (and run it before any repartition). Emitting the
    results through a one-element ``inline`` makes them generator output,
    which filters cannot be rewritten through.
    """
    fields = F.struct(*[c.alias(n) for n, c in parsed.items()])
    return df.select(*keep, F.inline(F.array(fields)))


@dataclass(frozen=True)
class Parsed:
    """Records that parsed, and the quarantined lines that did not."""

    records: DataFrame
    rejects: DataFrame

    def strict(self) -> DataFrame:
        """The records, or an error if any line was rejected (strict loads).

        Runs one short job over the rejects (it stops at the first one).
        """
        if not self.rejects.isEmpty():
            raise ValueError("input holds lines that do not parse; see the rejects frame")
        return self.records


def parse_delimited(
    lines: DataFrame,
    delimiter: str,
    names: list[str],
    numeric: dict[str, str] | None = None,
    value_col: str = "value",
    keep: tuple[str, ...] = ("line_id",),
) -> Parsed:
    """Lines to records by position under a fixed schema of ``names``.

    A line needs at least ``len(names)`` fields; extra fields are ignored and
    text fields are kept as they are. ``numeric`` maps a field name to a parse
    type (``'double'`` is a finite decimal or scientific number, trimmed).
    Rejects carry ``reason`` 'fields' (too few) or the name of the first
    field that did not parse.
    """
    numeric = numeric or {}
    regex = "\\" + delimiter if delimiter in "|.^$*+?()[]{}\\" else delimiter
    df = parse_once(lines, [*keep, value_col], {"_parts": java_split(F.col(value_col), regex)})
    fields = {n: F.get(F.col("_parts"), i) for i, n in enumerate(names)}
    parsed = {
        n: (parse_finite_double(fields[n]) if numeric.get(n) == "double" else fields[n]) for n in names
    }
    df = parse_once(df, [*keep, value_col, "_parts"], parsed)
    reason: Column = F.when(F.size("_parts") < len(names), F.lit("fields"))
    for n in names:
        if n in numeric:
            reason = reason.when(F.col(n).isNull(), F.lit(n))
    df = df.select(*keep, value_col, *names, reason.alias("reason"))
    records = df.where(F.col("reason").isNull()).drop("reason", value_col)
    rejects = df.where(F.col("reason").isNotNull()).select(*keep, value_col, "reason")
    return Parsed(records, rejects)


def parse_cell_lines(
    lines: DataFrame,
    table_of_key: Column | None = None,
    default_ts: Column | None = None,
    default_seq: Column | None = None,
) -> Parsed:
    """``row,family,qualifier,value[,ts,seq]`` lines to cells.

    Valid lines have exactly 4 fields, or 6 with base-10 integer ``ts`` (ms)
    and ``seq``, and a non-empty row key; nothing is trimmed. Four-field
    lines take ``default_ts`` / ``default_seq`` (by default the arrival time
    in ms and the line id). ``table_of_key`` picks the target table from the
    row key text (by default: keys starting with 'u' go to ``profile``,
    the rest to ``metrics``). Keys and values are stored as UTF-8 bytes.
    """
    p = F.col("_p")
    n = F.size(p)
    row = F.get(p, 0)
    ts6 = F.when(F.get(p, 4).rlike(r"^[+-]?[0-9]+\z"), F.get(p, 4).try_cast("bigint"))
    seq6 = F.when(F.get(p, 5).rlike(r"^[+-]?[0-9]+\z"), F.get(p, 5).try_cast("bigint"))
    default_ts = default_ts if default_ts is not None else F.unix_millis(F.col("arrived_at"))
    default_seq = default_seq if default_seq is not None else F.col("line_id")
    table_of_key = (
        table_of_key
        if table_of_key is not None
        else F.when(row.startswith("u"), F.lit("profile")).otherwise(F.lit("metrics"))
    )
    reason = (
        F.when(~n.isin(4, 6), F.lit("fields"))
        .when(row == "", F.lit("empty_key"))
        .when((n == 6) & (ts6.isNull() | seq6.isNull()), F.lit("version"))
    )
    df = parse_once(lines, lines.columns, {"_p": java_split(F.col("value"), ",")}).withColumn("reason", reason)
    records = df.where(F.col("reason").isNull()).select(
        "line_id",
        table_of_key.alias("table_name"),
        utf8_bytes(row).alias("row_key"),
        F.get(p, 1).alias("family"),
        F.get(p, 2).alias("qualifier"),
        F.when(n == 6, ts6).otherwise(default_ts).alias("ts"),
        F.when(n == 6, seq6).otherwise(default_seq).alias("seq"),
        utf8_bytes(F.get(p, 3)).alias("value"),
    )
    rejects = df.where(F.col("reason").isNotNull()).select("line_id", "value", "reason")
    return Parsed(records, rejects)


def parse_quoted(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``fields``: the quote-aware split of each line (any field count)."""
    return lines.withColumn("fields", quoted_fields(F.col(value_col)))


def parse_named_records(
    lines: DataFrame,
    names: list[str],
    value_col: str = "value",
    keep: tuple[str, ...] = ("line_id",),
) -> Parsed:
    """Quote-aware lines to records with named string columns.

    A line whose field count is not ``len(names)`` is rejected with its
    count (``n_fields``). A repeated name keeps the last field of that name.
    """
    last_index = {n: i for i, n in enumerate(names)}
    df = parse_once(lines, [*keep, value_col], {"_f": quoted_fields(F.col(value_col))})
    df = df.withColumn("n_fields", F.size("_f").cast("int"))
    ok = F.col("n_fields") == len(names)
    records = df.where(ok).select(
        *keep, *[F.get(F.col("_f"), i).alias(n) for n, i in last_index.items()]
    )
    rejects = df.where(~ok).select(*keep, value_col, "n_fields")
    return Parsed(records, rejects)
