"""Column expressions for positional text records.

Everything here is a plain Spark column expression, so parsing stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.schemas import LAYOUTS, RecordLayout

# An optional sign followed by ASCII digits, anchored at the very start and end of
# the text. ``\z`` rather than ``$``: Java's ``$`` also matches before a final
# carriage return or line feed, which would let "5\r" through.
STRICT_INT_PATTERN = r"\A[+-]?[0-9]+\z"

BYTE_ORDER_MARK = "\ufeff"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: str | Column) -> Column:
    """Split a line at every comma. No quoting; empty fields, trailing ones too, are kept."""
    return F.split(_col(line), ",", -1)


def field_count(fields: str | Column) -> Column:
    """Number of fields of a split line. An empty line has one (empty) field."""
    return F.size(_col(fields))


def _sql_name(c: str | Column) -> str:
    if not isinstance(c, str):
        raise TypeError("expected a column name")
    return "`" + c.replace("`", "``") + "`"


def strict_int_sql(text: str) -> str:
    """SQL for :func:`strict_int` over the SQL expression ``text``."""
    return f"CASE WHEN {text} RLIKE r'{STRICT_INT_PATTERN}' THEN try_cast({text} AS INT) END"


def strict_int(text: str | Column) -> Column:
    """Parse text as a 32-bit integer, or NULL.

    Accepts an optional ``+``/``-`` and ASCII digits only: blanks, inner or outer
    spaces, decimals, words and values outside the 32-bit range give NULL.
    """
    t = _col(text)
    return F.when(t.rlike(STRICT_INT_PATTERN), t.try_cast("int"))


# The rules below are built as SQL text and handed to Spark in one parse each:
# building them call by call through the Python API costs a round trip per node.


def record_kind_sql(n_fields: str) -> str:
    whens = " ".join(f"WHEN {n_fields} = {lay.n_fields} THEN '{lay.kind}'" for lay in LAYOUTS)
    return f"CASE {whens} END"


def record_kind(n_fields: str | Column) -> Column:
    """Record kind implied by a field count: 'accident', 'vehicle', 'casualty' or NULL."""
    if isinstance(n_fields, str):
        return F.expr(record_kind_sql(_sql_name(n_fields)))
    n = n_fields
    expr = None
    for layout in LAYOUTS:
        expr = (F.when(n == layout.n_fields, F.lit(layout.kind)) if expr is None
                else expr.when(n == layout.n_fields, F.lit(layout.kind)))
    return expr


def ints_valid_sql(fields: str, layout: RecordLayout) -> str:
    """SQL: every integer position of ``layout`` in array ``fields`` holds a strict 32-bit integer."""
    return " AND ".join(f"({strict_int_sql(f'get({fields}, {i})')}) IS NOT NULL"
                        for i in layout.int_positions)


def accepted_sql(fields: str, layout: RecordLayout) -> str:
    return f"(size({fields}) = {layout.n_fields} AND {ints_valid_sql(fields, layout)})"


def accepted(fields: str, layout: RecordLayout) -> Column:
    """True when the split ``fields`` form a valid record of ``layout``."""
    return F.expr(accepted_sql(_sql_name(fields), layout))


def reject_reason(fields: str) -> Column:
    """Why a split line fits no record layout: 'field_count', 'bad_integer' or NULL when it fits.

    A wrong field count wins over a bad integer.
    """
    f = _sql_name(fields)
    whens = " ".join(
        f"WHEN size({f}) = {lay.n_fields} THEN CASE WHEN NOT ({ints_valid_sql(f, lay)}) "
        "THEN 'bad_integer' END" for lay in LAYOUTS)
    return F.expr(f"CASE {whens} ELSE 'field_count' END")


def typed_fields(fields: str, layout: RecordLayout) -> list[Column]:
    """Columns of one record, in layout order: integer positions parsed, the rest as exact text."""
    f = _sql_name(fields)
    out = []
    for i, name in enumerate(layout.columns):
        v = f"get({f}, {i})"
        out.append(f"{strict_int_sql(v) if i in layout.int_positions else v} AS `{name}`")
    return [F.expr(e) for e in out]


def counter_key(road_type: str | Column, speed_limit: str | Column) -> Column:
    """Counter key ``<road_type>_<speed_limit>``; a NULL part is written as empty text."""
    def part(c: Column) -> Column:
        return F.coalesce(_col(c).cast("string"), F.lit(""))

    return F.concat(part(road_type), F.lit("_"), part(speed_limit))


def strip_byte_order_mark(text: str | Column) -> Column:
    """Remove one leading byte-order mark."""
    return F.regexp_replace(_col(text), "^" + BYTE_ORDER_MARK, "")


def normalize_header_name(raw: str | Column) -> Column:
    """Turn a raw header name into a table column name.

    ``-`` becomes ``_``; ``(``, ``)`` and ``?`` are dropped; the name is lower-cased;
    a leading ``1st_``/``2nd_`` is spelled ``first_``/``second_``; and
    ``engine_capacity_cc`` is shortened to ``engine_capacity``. A byte-order mark and
    a line-ending carriage return are not part of the name.
    """
    c = strip_byte_order_mark(raw)
    c = F.regexp_replace(c, "[\r\n]+$", "")
    c = F.lower(F.regexp_replace(F.regexp_replace(c, "-", "_"), r"[()?]", ""))
    c = F.regexp_replace(c, "^1st_", "first_")
    c = F.regexp_replace(c, "^2nd_", "second_")
    return F.when(c == "engine_capacity_cc", F.lit("engine_capacity")).otherwise(c)
