"""Line-level checks of the positional extract: field counts, integer fields, header names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadlens.functions.fields import (
    field_count,
    normalize_header_name,
    record_kind,
    split_fields,
    strict_int,
    strip_byte_order_mark,
)
from roadlens.schemas import LAYOUTS


def route_by_arity(lines: DataFrame) -> DataFrame:
    """Per line: ``line_id``, ``n_fields`` and ``record_kind`` (NULL for an unknown count)."""
    n = field_count(split_fields("value"))
    return lines.select("line_id", n.alias("n_fields"), record_kind(n).alias("record_kind"))


def field_count_profile(lines: DataFrame) -> DataFrame:
    """Lines per (record_folder, n_fields); the folder is the path part after the first '/'."""
    folder = F.split(F.col("file_name"), "/", -1).getItem(1)
    return (lines.select(folder.alias("record_folder"),
                         field_count(split_fields("value")).alias("n_fields"))
            .groupBy("record_folder", "n_fields")
            .agg(F.count(F.lit(1)).alias("n_lines")))


def bad_integer_counts(lines: DataFrame) -> DataFrame:
    """Per record kind and integer position: lines of that kind checked and lines failing.

    One aggregation pass computes every (kind, position) count as a conditional sum,
    so all rows appear even when a count is zero and no explode multiplies the input.
    """
    fields = split_fields("value")
    n = field_count(fields)
    f = lines.select(fields.alias("f"), n.alias("n"))
    aggs = []
    rows = []
    for layout in LAYOUTS:
        is_kind = F.col("n") == layout.n_fields
        aggs.append(F.count(F.when(is_kind, 1)).alias(f"{layout.kind}__n"))
        for pos in layout.int_positions:
            bad = is_kind & strict_int(F.get(F.col("f"), pos)).isNull()
            aggs.append(F.count(F.when(bad, 1)).alias(f"{layout.kind}__{pos}"))
            rows.append((layout.kind, pos))
    wide = f.agg(*aggs)
    stack = ", ".join(
        f"'{kind}', {pos}, `{kind}__n`, `{kind}__{pos}`" for kind, pos in rows
    )
    return wide.selectExpr(
        f"stack({len(rows)}, {stack}) AS (record_kind, position, n_checked, n_bad)"
    ).select("record_kind", F.col("position").cast("int"),
             F.col("n_checked").cast("bigint"), F.col("n_bad").cast("bigint"))


def header_names(lines: DataFrame) -> DataFrame:
    """Raw header names found in the lines, with the table column name each one maps to.

    A header line is one whose first field, after a byte-order mark, is ``Accident_Index``;
    its field count gives its record kind. Fails when two names of one header map to the
    same column name.
    """
    fields = split_fields("value")
    first = strip_byte_order_mark(F.get(fields, 0))
    kind = record_kind(field_count(fields))
    headers = (lines.where(first == "Accident_Index")
               .select("line_id", kind.alias("record_kind"), F.posexplode(fields).alias("position", "raw"))
               .where(F.col("record_kind").isNotNull()))
    named = headers.select(
        "line_id", "record_kind", F.col("position").cast("int").alias("position"),
        F.regexp_replace(strip_byte_order_mark(F.col("raw")), "[\r\n]+$", "").alias("raw_name"),
        normalize_header_name(F.col("raw")).alias("column_name"),
    )
    # A header whose names collide cannot be mapped onto one table; refuse it.
    same_name = Window.partitionBy("line_id", "column_name")
    checked = named.withColumn(
        "column_name",
        F.when(F.count(F.lit(1)).over(same_name) > 1,
               F.raise_error(F.concat(F.lit("header names collide on "), F.col("column_name"))))
        .otherwise(F.col("column_name")),
    )
    return checked.select("record_kind", "position", "raw_name", "column_name").distinct()
