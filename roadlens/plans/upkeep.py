"""Jobs that keep something current while the feed arrives: record versions, statistics, predictions, few files.

Like the jobs in :mod:`roadlens.plans.stream`, each drains the feed and reports the result, resumes from
its checkpoint when it runs again, and has a class or function in ``roadlens.streaming`` that runs on for good.
"""

from __future__ import annotations

import posixpath

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.plans import sql_fragments as sql
from roadlens.plans.regression import severity_tree, tree_path
from roadlens.plans.stream import FEED_ONCE, STORED, feed_stream, ingest
from roadlens.schemas import ACCIDENT, LAYOUTS, SEVERITY_STUDY, TABLE_BY_KIND
from roadlens.session import input_tag, work_path
from roadlens.sources.tables import read_if_written, read_written, table_path
from roadlens.streaming.feed import read_table_lines
from roadlens.streaming.ingest import Source, once
from roadlens.streaming.scoring import score_lines
from roadlens.streaming.statistics import COLUMNS, TableStatistics
from roadlens.streaming.versions import KEYS, CurrentRecords


def all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the extract and then of the feed as one stream, each delivery once."""
    extract = Source(read_table_lines(spark, data_dir, "extract_lines"), "extract", ()).delivered()
    return once(Source(feed_stream(spark, data_dir)).delivered()).unionByName(extract)


def _folder(spark: SparkSession, data_dir: str, job: str, *tables: str) -> str:
    return work_path(spark, "stream", job, input_tag(*[table_path(data_dir, t) for t in tables]))


def current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of every accident, vehicle and casualty record, and how many versions arrived."""
    root = _folder(spark, data_dir, "current", "extract_lines", "feed_lines")
    records = CurrentRecords(spark, posixpath.join(root, "changes"))
    records.start(all_lines(spark, data_dir), posixpath.join(root, "checkpoint"))
    return records.read()


def stream_describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, range and quartiles of every integer column of the stored records after the whole feed."""
    root = _folder(spark, data_dir, "statistics", "extract_lines", "feed_lines")
    statistics = TableStatistics(spark, posixpath.join(root, "totals"))
    statistics.start(all_lines(spark, data_dir), posixpath.join(root, "checkpoint"))
    return statistics.read()


def score_feed_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted severity of every accident of the feed, by the regression tree that is fitted once and stored.

    How many accidents have no prediction, for a code that can't be read, is stored beside the predictions.
    """
    root = _folder(spark, data_dir, "severity", "accident_records", "feed_lines")
    # The summary of the tree is written after the tree, so it marks a complete one.
    summary = posixpath.join(root, "tree_summary")
    if read_if_written(spark, summary, "depth int") is None:
        report = severity_tree(spark, data_dir)
        PipelineModel.load(tree_path(spark, data_dir, SEVERITY_STUDY)).write().overwrite().save(posixpath.join(root, "tree"))
        report.write.parquet(summary)
    model = PipelineModel.load(posixpath.join(root, "tree"))
    lines = feed_stream(spark, data_dir).select("line_id", "value").dropDuplicates(["line_id"])
    path = posixpath.join(root, "predictions")
    score_lines(lines, model, SEVERITY_STUDY, path, posixpath.join(root, "checkpoint"))
    scored = read_written(spark, path, "line_id bigint, accident_index string, accident_severity int, prediction double")
    (scored.agg(F.count("*").alias("n_accidents"), F.count_if(F.col("prediction").isNull()).alias("n_without_prediction"))
     .write.mode("overwrite").parquet(posixpath.join(root, "report")))
    return scored


def compact_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the small files of the stored record tables after the whole feed; rows, files and bytes per table."""
    store = ingest(spark, data_dir)
    before = store.record_files()
    store.compact()
    after = store.record_files()
    files = spark.createDataFrame([(name, before[name][0], *after[name]) for name in before],
                                  "table_name string, n_files_before bigint, n_files_after bigint, n_bytes bigint")
    return store.table_sizes().join(F.broadcast(files), "table_name").select(
        "table_name", "n_rows", "n_files_before", "n_files_after", "n_bytes")


# DuckDB SQL stating the results over the same tables registered as views.


def _key_field(i: int) -> str:
    return (f"translate(trim(regexp_replace(f[{i}], '^\\x{{FEFF}}', ''), ' '), "
            "'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')")


_LINES = f"(SELECT 0 AS age, line_id, value FROM extract_lines UNION ALL SELECT 1, line_id, value FROM {FEED_ONCE})"

CURRENT_RECORDS_SQL = f"""
WITH records AS (
  SELECT {sql.kind('f')} AS record_kind, f, age, line_id, value FROM (SELECT *, {sql.FIELDS} AS f FROM {_LINES})
  WHERE {sql.reason('f')} IS NULL),
keyed AS (
  SELECT record_kind, {_key_field(1)} AS accident_index,
    CASE WHEN record_kind <> 'accident' THEN {_key_field(2)} END AS vehicle_reference,
    CASE WHEN record_kind = 'casualty' THEN {_key_field(3)} END AS casualty_reference, age, line_id, value
  FROM records)
SELECT {', '.join(KEYS)}, CAST(count(*) AS BIGINT) AS n_versions, last(value ORDER BY age, line_id) AS value
FROM keyed GROUP BY ALL"""

EXACT_STATISTICS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS n, avg({column}) AS mean, "
    f"stddev_samp({column}) AS std, CAST(min({column}) AS DOUBLE) AS min, CAST(max({column}) AS DOUBLE) AS max "
    f"FROM {STORED[lay.kind]}"
    for lay in LAYOUTS for table, column in COLUMNS if table == TABLE_BY_KIND[lay.kind])

_CODES = ", ".join(f"CASE WHEN regexp_full_match(CAST({c} AS VARCHAR), '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END AS {c}"
                   for c in SEVERITY_STUDY.features)
FEED_ACCIDENTS_SQL = (f"SELECT line_id, accident_index, accident_severity, {_CODES} "
                      f"FROM {sql.parsed(FEED_ONCE, ACCIDENT)}")
