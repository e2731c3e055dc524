"""Column expressions for delimited text: splitting, strict numbers, rendering.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation; no Python runs per row.

Number tokens are strict: an optional ``-`` and ASCII digits (money may add
``.`` and one or two digits), and the value must fit the target type.
Spaces, ``+``, exponents, separators inside the number or a byte-order mark
make the token invalid.  ``\\z`` anchors at the true end of the text; ``$``
would also accept a trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TOKEN = r"^-?[0-9]+\z"
MONEY_TOKEN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# A delivered amount has at most ten digits before the point, leading zeros included.
MONEY_FIELD = r"^-?[0-9]{1,10}(\.[0-9]{1,2})?\z"


def file_name(path: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(path, "/", -1)


def drop_one_trailing_cr(line: Column) -> Column:
    """Remove a single carriage return at the end of a line, if present."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split on every comma, keeping empty and trailing fields (no quoting)."""
    return F.split(line, ",", -1)


def field(fields: Column, index: int) -> Column:
    """The 0-based ``index``-th field, or NULL when the line is shorter."""
    return F.get(fields, index)


def _checked(token: Column, pattern: str, spark_type: T.DataType) -> Column:
    return F.when(token.rlike(pattern), token.try_cast(spark_type))


def parse_long(token: Column) -> Column:
    """Strict BIGINT: NULL unless the token is ``-?digits`` fitting BIGINT."""
    return _checked(token, INTEGER_TOKEN, T.LongType())


def parse_int(token: Column) -> Column:
    """Strict INT: NULL unless the token is ``-?digits`` fitting INT."""
    return _checked(token, INTEGER_TOKEN, T.IntegerType())


def parse_money(token: Column) -> Column:
    """Strict DECIMAL(12,2): ``-?digits`` with optional ``.d`` or ``.dd``."""
    return _checked(token, MONEY_TOKEN, T.DecimalType(12, 2))


def empty_as_null(token: Column) -> Column:
    """Text field as stored, except that an empty field becomes NULL."""
    return F.when(token != "", token)


def as_text(value: Column) -> Column:
    """Plain decimal text of a number; NULL becomes an empty field.

    Decimals keep their scale (``-12.50``, ``0.00``), integers carry no
    padding, so the field count of a joined line never shifts.
    """
    return F.coalesce(value.cast("string"), F.lit(""))


def join_fields(*values: Column, sep: str = ",") -> Column:
    """Join already-rendered fields; NULLs are rendered empty first."""
    return F.concat_ws(sep, *[F.coalesce(v, F.lit("")) for v in values])


def key_value_line(keys: list[Column], values: list[Column],
                   value_prefix: str = "") -> Column:
    """``key<TAB>value`` with comma-joined parts, Hadoop text-output style."""
    key = join_fields(*[as_text(k) for k in keys])
    value = join_fields(*[as_text(v) for v in values])
    return F.concat(key, F.lit("\t" + value_prefix), value)
