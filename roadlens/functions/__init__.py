"""Column expressions: field splitting, strict integer parsing, record routing, key building."""

from roadlens.functions.fields import (
    counter_key,
    field_count,
    normalize_header_name,
    record_kind,
    reject_reason,
    split_fields,
    strict_int,
    strip_byte_order_mark,
    typed_fields,
)

__all__ = [
    "counter_key",
    "field_count",
    "normalize_header_name",
    "record_kind",
    "reject_reason",
    "split_fields",
    "strict_int",
    "strip_byte_order_mark",
    "typed_fields",
]
