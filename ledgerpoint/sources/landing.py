"""Delivered text files, one row per line: kinds, layouts, parsing, checks.

A landing table holds ``(file_path, line_no, line)``.  A file's *kind* comes
from its name (the text after the last ``/``), case-sensitively:
``customers`` if it contains ``customers.txt`` (so ``customers.txt.bak``
too), else ``transactions`` for ``transactions.txt``, else ``points`` for
``points.txt``; other files have no kind and are ignored by the loaders.

Lines are headerless and comma-separated without quoting.  One trailing
carriage return is dropped before splitting.  Two loaders exist:

* *lenient* (``parse_lines``): every line becomes a row; a field that does
  not parse is NULL, missing fields are NULL, extra fields are ignored;
* *checked* (``classify_lines``, ``well_formed_rows``, ``quarantine``,
  ``load_strict``): a line is well-formed when it has exactly the layout's
  number of fields and every numeric field is a strict number of its type.

All of it is built-in expressions applied row by row: no shuffle, no Python
per row, and the work splits with the input like any scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerpoint.functions import text as tx

# Field layouts per kind, in file order: (column, type) with type one of
# "long" (BIGINT), "int" (INT), "money" (DECIMAL(12,2)) or "text".
LAYOUTS: dict[str, list[tuple[str, str]]] = {
    "customers": [("cust_id", "long"), ("name", "text"), ("age", "int"),
                  ("gender", "text"), ("country_code", "int"), ("salary", "money")],
    "transactions": [("trans_id", "long"), ("cust_id", "long"), ("total", "money"),
                     ("num_items", "int"), ("description", "text")],
    "points": [("x", "long"), ("y", "long")],
}

# File-name markers in the order they decide the kind.
KIND_MARKERS = [("customers", "customers.txt"), ("transactions", "transactions.txt"),
                ("points", "points.txt")]

_PARSERS = {"long": tx.parse_long, "int": tx.parse_int, "money": tx.parse_money}


def file_kind(name: Column) -> Column:
    """Kind of a file from its name; NULL when no marker occurs in it."""
    expr = None
    for kind, marker in KIND_MARKERS:
        cond = name.contains(marker)
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr


def with_kind(lines: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``kind`` to landing lines."""
    name = tx.file_name(F.col("file_path"))
    return lines.withColumn("file_name", name).withColumn("kind", file_kind(name))


def _fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_text", tx.drop_one_trailing_cr(F.col("line"))) \
                .withColumn("_fields", tx.split_fields(F.col("_text")))


def _typed_columns(kind: str, lenient: bool) -> list[Column]:
    cols = []
    for i, (name, kind_of_field) in enumerate(LAYOUTS[kind]):
        token = tx.field(F.col("_fields"), i)
        if kind_of_field == "text":
            value = tx.empty_as_null(token) if lenient else token
        else:
            value = _PARSERS[kind_of_field](token)
        cols.append(value.alias(name))
    return cols


def lines_of_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Lines of files of one kind, with ``file_name`` added."""
    return with_kind(lines).where(F.col("kind") == kind)


def lines_of_files_named(lines: DataFrame, names: list[str]) -> DataFrame:
    """Lines of files whose name equals one of ``names`` exactly."""
    return lines.where(tx.file_name(F.col("file_path")).isin(names))


def parse_lines(lines: DataFrame, kind: str) -> DataFrame:
    """Lenient typed load: one row per line of the given rows, typed as ``kind``.

    The caller chooses the lines (see ``lines_of_kind``); every one becomes
    a row.  Empty fields and fields that are not strict numbers are NULL.
    """
    return _fields(lines).select("file_path", "line_no", *_typed_columns(kind, lenient=True))


def parse_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Lenient typed load of every line of every file of ``kind``."""
    return parse_lines(lines_of_kind(lines, kind), kind)


def _reason(kind: str) -> Column:
    """Why a line of ``kind`` is malformed, or NULL when it is well-formed."""
    layout = LAYOUTS[kind]
    fields = F.col("_fields")
    text = F.col("_text")
    n = F.size(fields)
    expr = F.when(text == "", F.lit("blank line")) \
        .when(text.startswith("\ufeff"), F.lit("byte-order mark")) \
        .when(n != len(layout),
              F.concat(F.lit(f"expected {len(layout)} fields, found "), n.cast("string")))
    for i, (name, kind_of_field) in enumerate(layout):
        if kind_of_field == "text":
            continue
        token = tx.field(fields, i)
        bad = ~token.rlike(tx.MONEY_FIELD) if kind_of_field == "money" else _PARSERS[kind_of_field](token).isNull()
        expr = expr.when(bad, F.lit(f"{name} is not a valid {kind_of_field}"))
    return expr


def flag_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``file_name``, ``kind`` and ``reason``; the reason is
    NULL for well-formed lines and for lines of files without a kind."""
    with_fields = _fields(with_kind(lines))
    kind = F.col("kind")
    reason = F.when(kind == "customers", _reason("customers")) \
        .when(kind == "transactions", _reason("transactions")) \
        .when(kind == "points", _reason("points"))
    return with_fields.select("file_path", "line_no", "file_name", "kind", "line",
                              reason.alias("reason"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line of a file with a kind: ``file_path, line_no, kind, line,
    reason, well_formed`` (reason NULL when well-formed)."""
    return flag_lines(lines).where(F.col("kind").isNotNull()) \
        .select("file_path", "line_no", "kind", "line", "reason",
                F.col("reason").isNull().alias("well_formed"))


def quarantine(lines: DataFrame) -> DataFrame:
    """Malformed lines of files with a kind, each with the reason."""
    return classify_lines(lines).where(~F.col("well_formed")) \
        .select("file_path", "line_no", "kind", "line", "reason")


def well_formed_rows(lines: DataFrame, kind: str) -> DataFrame:
    """Typed rows of the well-formed lines of files of ``kind``.

    Text fields are exactly as in the line (an empty field stays empty).
    """
    rows = _fields(lines_of_kind(lines, kind)).withColumn("_reason", _reason(kind))
    return rows.where(F.col("_reason").isNull()) \
        .select("file_path", "line_no", *_typed_columns(kind, lenient=False))


def load_strict(lines: DataFrame, kind: str, with_line: bool = False) -> DataFrame:
    """Typed rows of every line of files of ``kind``, refusing bad input.

    The check is part of the plan: every row depends on the first malformed
    line of the whole input, found by an aggregation of its own.  If there is
    one, the job fails with its file and line number before it gives any row,
    also under a limit.  ``with_line`` keeps the text of the line, too.
    """
    rows = _fields(lines_of_kind(lines, kind))
    place = F.concat(F.lit(f"malformed {kind} line "), F.col("file_path"), F.lit(":"),
                     F.col("line_no").cast("string"), F.lit(" ("), F.col("_reason"), F.lit(")"))
    fault = rows.withColumn("_reason", _reason(kind)).where(F.col("_reason").isNotNull()) \
        .agg(F.min_by(place, F.struct("file_path", "line_no"))).scalar()
    checked = rows.where(F.when(fault.isNull(), F.lit(True)).otherwise(F.raise_error(fault).cast("boolean")))
    return checked.select("file_path", "line_no", *_typed_columns(kind, lenient=False), *(["line"] if with_line else []))


def select_lines_by_file_name(lines: DataFrame, part: str) -> DataFrame:
    """Lines of files whose name contains ``part`` (case-sensitive), tagged
    with the file name.  Folder names never match."""
    if not part:
        raise ValueError("part must be a non-empty string")
    name = tx.file_name(F.col("file_path"))
    return lines.where(name.contains(part)) \
        .select("file_path", "line_no", name.alias("file_name"), "line")
