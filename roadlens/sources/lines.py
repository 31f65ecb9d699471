"""Positional text records: scanning lines, routing them by field count and typing them.

A line is split at every comma, without quoting. Its field count decides its kind
(32 accident, 23 vehicle, 16 casualty); its integer positions must hold strict
32-bit integers. Lines that fail go to a rejects table with the reason instead of
failing the job. All of it is column expressions over the line column, so a scan
of billions of lines is one map-only stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.fields import (
    accepted,
    accepted_sql,
    field_count,
    record_kind,
    reject_reason,
    split_fields,
    strict_int_sql,
    typed_fields,
)
from roadlens.schemas import LAYOUTS, RecordLayout

FIELDS = "_fields"


def scan_text_lines(spark: SparkSession, path: str, any_line_end: bool = False) -> DataFrame:
    """One row per line of the text files at ``path``: ``file_name`` and ``value``.

    Nothing is skipped, not even a header line; line breaks are not part of the value. Lines end
    at a line feed; with ``any_line_end`` also at a carriage return, alone or before a line feed.
    ``file_name`` is the path of the file, or the partition's name in a folder partitioned by ``file_name``.
    """
    files = spark.read if any_line_end else spark.read.option("lineSep", "\n")
    lines = files.text(path)
    name = F.col("file_name").cast("string") if "file_name" in lines.columns else F.col("_metadata.file_path")
    return lines.select(name.alias("file_name"), "value")


def with_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add the split fields of each line as a temporary array column, splitting each line once.

    A plain projection of ``split(value)`` would be inlined by the optimizer into the
    record filter and every field access after it, splitting each line many times.
    The array comes instead from a one-element generator, whose output later
    expressions can only reference, so every line is split exactly once. The
    generator keeps one row per line (a NULL line gives NULL fields).
    """
    return lines.select("*", F.explode(F.array(split_fields(value))).alias(FIELDS))


def route_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``n_fields``, ``record_kind`` and ``reason`` (NULL when the line is a valid record)."""
    f = with_fields(lines, value)
    return (f.withColumn("n_fields", field_count(FIELDS))
             .withColumn("record_kind", record_kind("n_fields"))
             .withColumn("reason", reject_reason(FIELDS))
             .drop(FIELDS))


def parse_records(lines: DataFrame, layout: RecordLayout, keep: tuple[str, ...] = ("line_id",),
                  value: str = "value") -> DataFrame:
    """Typed records of one kind from a frame of lines.

    Keeps the columns named in ``keep`` in front of the record fields. Integer
    positions become INT, every other field stays the exact text ('' when empty,
    never NULL). A repeated line gives one record per copy.
    """
    f = with_fields(lines, value)
    return (f.where(accepted(FIELDS, layout))
             .select(*[F.col(c) for c in keep], *typed_fields(FIELDS, layout)))


def rejected_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "file_name", "line_no"),
                   value: str = "value") -> DataFrame:
    """Lines that fit no layout, with ``reason`` 'field_count' or 'bad_integer'."""
    f = with_fields(lines, value).withColumn("reason", reject_reason(FIELDS))
    return f.where(F.col("reason").isNotNull()).select(*keep, value, "reason")


OUTCOME = "outcome"
REJECTED = "rejected"


def routed_records(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "file_name", "line_no"),
                   value: str = "value") -> DataFrame:
    """Every line once, typed by its own layout: one pass for all record kinds and rejects.

    ``outcome`` is the record kind of an accepted line or 'rejected'. The fields of
    every layout are columns (shared names such as ``accident_index`` once), filled
    only for lines of that kind; a rejected line keeps its ``value`` and ``reason``.
    Written partitioned by ``outcome``, this gives each kind's typed table and the
    rejects from a single scan and a single split of every line.
    """
    f = with_fields(lines, value)
    kind = ("CASE " + " ".join(f"WHEN {accepted_sql(FIELDS, lay)} THEN '{lay.kind}'" for lay in LAYOUTS)
            + f" ELSE '{REJECTED}' END")
    routed = f.select("*", F.expr(kind).alias(OUTCOME))
    fields: dict[str, list[tuple[RecordLayout, int]]] = {}
    for lay in LAYOUTS:
        for i, name in enumerate(lay.columns):
            fields.setdefault(name, []).append((lay, i))
    cols = [F.col(c) for c in keep]
    for name, where in fields.items():
        cases = " ".join(
            f"WHEN {OUTCOME} = '{lay.kind}' THEN "
            f"{strict_int_sql(f'get({FIELDS}, {i})') if i in lay.int_positions else f'get({FIELDS}, {i})'}"
            for lay, i in where)
        dtype = "INT" if where[0][1] in where[0][0].int_positions else "STRING"
        cols.append(F.expr(f"CAST(CASE {cases} END AS {dtype})").alias(name))
    reason = reject_reason(FIELDS)
    cols += [F.when(F.col(OUTCOME) == REJECTED, F.col(value)).alias(value),
             F.when(F.col(OUTCOME) == REJECTED, reason).alias("reason"), F.col(OUTCOME)]
    return routed.select(*cols)


def records_of(routed: DataFrame, layout: RecordLayout, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The typed records of one kind from a routed table (partition and column pruned)."""
    return routed.where(F.col(OUTCOME) == layout.kind).select(*keep, *layout.columns)


def rejects_of(routed: DataFrame, keep: tuple[str, ...] = ("line_id", "file_name", "line_no"),
               value: str = "value") -> DataFrame:
    """The rejected lines of a routed table with their reason."""
    return routed.where(F.col(OUTCOME) == REJECTED).select(*keep, value, "reason")

