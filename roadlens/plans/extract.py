"""Jobs over the positional extract: load it into typed tables and check its lines.

``load_extract`` is the loading job: one map-only pass turns lines into typed
accident, vehicle and casualty tables and a rejects table (partitions of one
written table), with an explicit schema, replaced (never appended to) on a rerun.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.routing import (
    bad_integer_counts,
    field_count_profile,
    header_names,
    route_by_arity,
)
from roadlens.plans import sql_fragments as sql
from roadlens.schemas import ACCIDENT, CASUALTY, LAYOUTS, TABLE_BY_KIND, VEHICLE
from roadlens.session import input_tag, open_writers, work_path
from roadlens.sources.lines import (
    OUTCOME,
    REJECTED,
    parse_records,
    records_of,
    rejected_lines,
    rejects_of,
    routed_records,
)
from roadlens.sources.tables import extract_lines

REJECTS = "rejects"
PROVENANCE = ("line_id", "file_name")
RECORDS = "records"


def load_extract(lines: DataFrame, out_dir: str) -> str:
    """Write every line of ``lines``, typed by its own layout, below ``out_dir``; return the path.

    One scan and one split of every line produce all outputs: the table is partitioned
    by outcome, so the typed accidents, vehicles and casualties and the rejected lines
    are its partitions (see :func:`extract_tables`). The schema is explicit, and a rerun
    replaces the table. ``lines`` needs ``file_name`` and ``value``, as a scan of text files
    gives them; ``line_id`` and ``line_no`` are kept where it has them and NULL otherwise.
    """
    path = posixpath.join(out_dir, RECORDS)
    numbers = [F.col(c) if c in lines.columns else F.lit(None).cast("bigint").alias(c) for c in ("line_id", "line_no")]
    with open_writers(lines.sparkSession, len(LAYOUTS) + 1):
        (routed_records(lines.select("file_name", "value", *numbers))
         .write.mode("overwrite").partitionBy(OUTCOME).parquet(path))
    return path


def extract_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The typed record tables ('accidents', 'vehicles', 'casualties') and 'rejects' of a load.

    Each reads only its own partition and its own columns; typed tables keep
    ``line_id`` and ``file_name`` in front of the record fields.
    """
    routed = spark.read.parquet(path)
    tables = {TABLE_BY_KIND[lay.kind]: records_of(routed, lay, keep=PROVENANCE) for lay in LAYOUTS}
    tables[REJECTS] = rejects_of(routed)
    return tables


def file_report(spark: SparkSession, path: str) -> DataFrame:
    """Per file: all lines, accepted lines of each kind and rejected lines by reason.

    Built from the written table (its ``file_name``, outcome and reason only), so the
    counts describe exactly what was stored.
    """
    routed = spark.read.parquet(path)
    outcome = F.when(F.col(OUTCOME) == REJECTED, F.col("reason")).otherwise(F.col(OUTCOME))
    names = {"accident": "n_accidents", "vehicle": "n_vehicles", "casualty": "n_casualties",
             "field_count": "n_field_count", "bad_integer": "n_bad_integer"}
    return (routed.select("file_name", outcome.alias("o")).groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 *[F.count(F.when(F.col("o") == k, 1)).alias(n) for k, n in names.items()]))


def extract_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the positional extract into typed tables and rejects, and report per file."""
    return file_report(spark, load_extract(extract_lines(spark, data_dir), work_path(spark, "extract", input_tag(data_dir))))


def accident_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract line that is a valid accident record, typed, with its line_id."""
    return parse_records(extract_lines(spark, data_dir), ACCIDENT)


def vehicle_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract line that is a valid vehicle record, typed, with its line_id."""
    return parse_records(extract_lines(spark, data_dir), VEHICLE)


def casualty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract line that is a valid casualty record, typed, with its line_id."""
    return parse_records(extract_lines(spark, data_dir), CASUALTY)


def extract_line_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field count and implied record kind of every extract line."""
    return route_by_arity(extract_lines(spark, data_dir))


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines that fit no record layout, with the reason."""
    return rejected_lines(extract_lines(spark, data_dir))


def extract_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines per record folder and field count."""
    return field_count_profile(extract_lines(spark, data_dir))


def extract_bad_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines failing strict integer parsing, per record kind and integer position."""
    return bad_integer_counts(extract_lines(spark, data_dir))


def extract_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw header names in the extract files mapped to table column names."""
    return header_names(extract_lines(spark, data_dir))


# DuckDB SQL stating what the jobs above return, over the same tables registered as
# views under their names. Tests compare each job with its statement.

_LINES = f"(SELECT *, {sql.FIELDS} AS f FROM extract_lines)"

ACCIDENT_LINES_SQL = f"SELECT * FROM {sql.parsed('extract_lines', ACCIDENT)}"
VEHICLE_LINES_SQL = f"SELECT * FROM {sql.parsed('extract_lines', VEHICLE)}"
CASUALTY_LINES_SQL = f"SELECT * FROM {sql.parsed('extract_lines', CASUALTY)}"

LINE_KINDS_SQL = (f"SELECT line_id, CAST(len(f) AS INTEGER) AS n_fields, {sql.kind('f')} AS record_kind "
                  f"FROM {_LINES}")

MALFORMED_LINES_SQL = (
    f"SELECT line_id, file_name, line_no, value, reason FROM "
    f"(SELECT *, {sql.reason('f')} AS reason FROM {_LINES}) WHERE reason IS NOT NULL")

FIELD_COUNTS_SQL = (
    "SELECT string_split(file_name, '/')[2] AS record_folder, CAST(len(f) AS INTEGER) AS n_fields, "
    f"CAST(count(*) AS BIGINT) AS n_lines FROM {_LINES} GROUP BY 1, 2")

BAD_INTEGERS_SQL = " UNION ALL ".join(
    f"SELECT '{lay.kind}' AS record_kind, {pos} AS position, "
    f"CAST(count(*) FILTER (WHERE len(f) = {lay.n_fields}) AS BIGINT) AS n_checked, "
    f"CAST(count(*) FILTER (WHERE len(f) = {lay.n_fields} AND NOT {sql.int_ok('f', pos)}) AS BIGINT) AS n_bad "
    f"FROM {_LINES}"
    for lay in LAYOUTS for pos in lay.int_positions)

FILE_REPORT_SQL = (
    "SELECT file_name, CAST(count(*) AS BIGINT) AS n_lines, "
    + ", ".join(f"CAST(count(*) FILTER (WHERE outcome = '{o}') AS BIGINT) AS n_{n}"
                for o, n in (("accident", "accidents"), ("vehicle", "vehicles"), ("casualty", "casualties"),
                             ("field_count", "field_count"), ("bad_integer", "bad_integer")))
    + f" FROM (SELECT file_name, coalesce({sql.reason('f')}, {sql.kind('f')}) AS outcome FROM {_LINES}) "
    "GROUP BY file_name")

_BOM = "'^' || chr(65279)"
HEADER_NAMES_SQL = f"""
SELECT DISTINCT record_kind, position, raw_name,
  CASE WHEN n = 'engine_capacity_cc' THEN 'engine_capacity' ELSE n END AS column_name
FROM (
  SELECT record_kind, position, raw_name,
    regexp_replace(regexp_replace(lower(regexp_replace(regexp_replace(raw_name, '-', '_', 'g'),
      '[()?]', '', 'g')), '^1st_', 'first_'), '^2nd_', 'second_') AS n
  FROM (
    SELECT record_kind, position,
      regexp_replace(regexp_replace(raw, {_BOM}, ''), '[\\r\\n]+$', '') AS raw_name
    FROM (
      SELECT {sql.kind('f')} AS record_kind, CAST(generate_subscripts(f, 1) - 1 AS INTEGER) AS position,
        unnest(f) AS raw
      FROM {_LINES} WHERE regexp_replace(f[1], {_BOM}, '') = 'Accident_Index'
    ) WHERE record_kind IS NOT NULL
  )
)"""
