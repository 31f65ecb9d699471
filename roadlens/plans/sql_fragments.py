"""DuckDB SQL fragments for the statements of what the jobs return.

The statements run over the same Parquet tables registered as views. These helpers
spell the line rules (split at every comma, strict 32-bit integers, field count
decides the kind) and the key-hash split once, so each job's statement can be
written beside the job from the record layouts.
"""

from __future__ import annotations

from roadlens.operators.joins import joined_columns
from roadlens.schemas import CASUALTY_VEHICLE_REFERENCE, LAYOUTS, VEHICLE_COLUMNS, RecordLayout

FIELDS = "string_split(value, ',')"


def int_ok(f: str, pos: int) -> str:
    """Field ``pos`` (zero-based) of list ``f`` is an optional sign and digits within 32 bits."""
    return (f"(coalesce(regexp_full_match({f}[{pos + 1}], '[+-]?[0-9]+'), false) "
            f"AND try_cast({f}[{pos + 1}] AS INTEGER) IS NOT NULL)")


def accepted(f: str, layout: RecordLayout) -> str:
    checks = " AND ".join(int_ok(f, p) for p in layout.int_positions)
    return f"(len({f}) = {layout.n_fields} AND {checks})"


def kind(f: str) -> str:
    whens = " ".join(f"WHEN len({f}) = {lay.n_fields} THEN '{lay.kind}'" for lay in LAYOUTS)
    return f"(CASE {whens} END)"


def reason(f: str) -> str:
    whens = " ".join(
        f"WHEN len({f}) = {lay.n_fields} THEN CASE WHEN NOT ({' AND '.join(int_ok(f, p) for p in lay.int_positions)}) "
        f"THEN 'bad_integer' END" for lay in LAYOUTS)
    return f"(CASE {whens} ELSE 'field_count' END)"


def typed(f: str, layout: RecordLayout) -> str:
    cols = []
    for i, name in enumerate(layout.columns):
        if i in layout.int_positions:
            cols.append(f"CAST({f}[{i + 1}] AS INTEGER) AS {name}")
        else:
            cols.append(f"{f}[{i + 1}] AS {name}")
    return ", ".join(cols)


def parsed(table: str, layout: RecordLayout, keep: str = "line_id") -> str:
    """Typed records of one kind from a lines table, as a subquery."""
    return (f"(SELECT {keep}, {typed('f', layout)} FROM (SELECT *, {FIELDS} AS f FROM {table}) "
            f"WHERE {accepted('f', layout)})")


def key_side(key: str, fraction: float = 0.75, seed: int = 1) -> str:
    """'train' when the first 32 bits of md5('<seed>:<key>') fall below ``fraction`` of 2^32."""
    return (f"(CASE WHEN CAST('0x' || substr(md5('{seed}:' || {key}), 1, 8) AS BIGINT) / 4294967296.0 "
            f"< {fraction} THEN 'train' ELSE 'test' END)")


def joined(a: str, v: str, c: str) -> str:
    """The severity join of three record relations, in the joined column order."""
    vehicle_only = set(VEHICLE_COLUMNS[1:])
    cols = []
    for col in joined_columns():
        if col == "accident_index":
            cols.append("a.accident_index")
        elif col == "accident_severity":
            cols.append("a.accident_severity")
        elif col == CASUALTY_VEHICLE_REFERENCE:
            cols.append(f"c.vehicle_reference AS {CASUALTY_VEHICLE_REFERENCE}")
        elif col in vehicle_only:
            cols.append(f"v.{col}")
        else:
            cols.append(f"c.{col}")
    return (f"SELECT {', '.join(cols)} FROM {a} a JOIN {v} v ON a.accident_index = v.accident_index "
            f"JOIN {c} c ON a.accident_index = c.accident_index")

