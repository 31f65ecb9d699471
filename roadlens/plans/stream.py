"""Streaming jobs over the record feed, each drained to its end and reported as a table.

The feed is read as a stream of Parquet files (``feed_lines.parquet`` in the data
folder, which is one file or a folder of files). Each job keeps its stored tables and its checkpoint below the shared work
folder, in a place specific to its inputs, so running it again resumes from the
checkpoint and finds the same final tables. To keep running with a five-second trigger
instead, start ``ingest`` or a function of ``streaming.sinks`` with ``available_now=False``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.plans import sql_fragments as sql
from roadlens.schemas import ACCIDENT, LAYOUTS
from roadlens.session import input_tag, work_path
from roadlens.sources.tables import FEED_LINES_SCHEMA, extract_lines, read_written, table_path
from roadlens.streaming.feed import read_table_lines
from roadlens.streaming.ingest import FeedStore, Source
from roadlens.streaming.sinks import StreamCounter, archive_lines, archive_routes, preview_batches


def feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed of ``data_dir`` as a stream of lines."""
    return read_table_lines(spark, data_dir, "feed_lines")


def ingest(spark: SparkSession, data_dir: str, available_now: bool = True) -> FeedStore:
    """Load the extract once, then grow the stored tables and join from the whole feed.

    With ``available_now=False`` the stream keeps running every five seconds; its query
    is ``store.query`` (await or stop it there).
    """
    return ingest_sources(spark, data_dir, feed_stream(spark, data_dir), name=table_path(data_dir, "feed_lines"),
                          available_now=available_now)


def ingest_sources(spark: SparkSession, data_dir: str, *sources: Source | DataFrame, name: str,
                   available_now: bool = True) -> FeedStore:
    """Load the extract once, then grow the stored tables and join from any number of live sources.

    ``name`` stands for the sources: a later call with the same name goes on where the last one stopped. If the files of
    the extract have changed since, the tables are built anew, from the new extract and all that the sources still have.
    """
    extract = extract_lines(spark, data_dir)
    files = extract.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.expr("bit_xor(xxhash64(file_path, file_size, file_modification_time))")).first()[0]
    root = work_path(spark, "stream", "records", input_tag(table_path(data_dir, "extract_lines"), str(state), name))
    store = FeedStore(spark, posixpath.join(root, "tables"))
    store.bootstrap_once(extract)
    store.start(*sources, checkpoint=posixpath.join(root, "checkpoint"), available_now=available_now)
    return store


def feed_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each stored table after the whole feed: records, rejects and the severity join."""
    return ingest(spark, data_dir).table_sizes()


def stream_append_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored records per kind and origin (extract or feed) after the whole feed."""
    return ingest(spark, data_dir).kind_origin_counts()


def stream_grow_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident training set after the whole feed: rows per key and origin."""
    return ingest(spark, data_dir).training_counts()


def stream_join_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The severity join over loaded plus streamed records, maintained batch by batch."""
    return ingest(spark, data_dir).joined()


def stream_dataset_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test sizes of the accident and joined sets after the whole feed."""
    return ingest(spark, data_dir).sizes()


def stream_route_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record kind or reject reason of every distinct streamed line."""
    root = work_path(spark, "stream", "routes", input_tag(table_path(data_dir, "feed_lines")))
    path = posixpath.join(root, "lines")
    archive_routes(feed_stream(spark, data_dir), path, posixpath.join(root, "checkpoint"))
    return read_written(spark, path, "line_id bigint, record_kind string, reason string")


SEVERITY_INVOLVEMENT_QUERY = """
WITH keys AS (SELECT DISTINCT accident_severity, accident_index FROM accident)
SELECT accident_severity, sum(a) AS n_accidents, sum(v) AS n_vehicles, sum(c) AS n_casualties
FROM (SELECT accident_severity, 1 AS a, 0 AS v, 0 AS c FROM accident
      UNION ALL SELECT accident_severity, 0, 1, 0 FROM vehicle JOIN keys USING (accident_index)
      UNION ALL SELECT accident_severity, 0, 0, 1 FROM casualty JOIN keys USING (accident_index))
GROUP BY accident_severity"""


def query_stored_tables(spark: SparkSession, data_dir: str, query: str = SEVERITY_INVOLVEMENT_QUERY) -> DataFrame:
    """Answer a SQL query over the stored ``accident``, ``vehicle`` and ``casualty`` tables after the whole feed.

    By default it counts the records involved per accident severity.
    """
    ingest(spark, data_dir).register_views()
    return spark.sql(query)


def stream_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered feed line, unchanged, archived from the stream."""
    root = work_path(spark, "stream", "lines", input_tag(table_path(data_dir, "feed_lines")))
    path = posixpath.join(root, "lines")
    archive_lines(feed_stream(spark, data_dir), path, posixpath.join(root, "checkpoint"))
    return read_written(spark, path, FEED_LINES_SCHEMA)


def stream_road_speed_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted streamed accidents per road-type/speed-limit key, from the durable counter."""
    root = work_path(spark, "stream", "counter", input_tag(table_path(data_dir, "feed_lines")))
    counter = StreamCounter(spark, root)
    counter.start(feed_stream(spark, data_dir), posixpath.join(root, "checkpoint"))
    return counter.totals()


def stream_console_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five parsed lines of each micro-batch, printed and kept."""
    root = work_path(spark, "stream", "preview", input_tag(table_path(data_dir, "feed_lines")))
    path = posixpath.join(root, "rows")
    preview_batches(feed_stream(spark, data_dir), path, posixpath.join(root, "checkpoint"))
    return read_written(spark, path, "line_id bigint, record_kind string, reason string, value string, batch_id bigint")


# DuckDB SQL stating the final results of the jobs above, over the same tables
# registered as views under their names: a stream that has read the whole feed equals the
# batch computation over the extract plus the de-duplicated feed.

FEED_ONCE = "(SELECT DISTINCT line_id, value FROM feed_lines)"
STORED = {
    lay.kind: (f"(SELECT 'extract' AS origin, * FROM {sql.parsed('extract_lines', lay)} "
               f"UNION ALL SELECT 'feed' AS origin, * FROM {sql.parsed(FEED_ONCE, lay)})")
    for lay in LAYOUTS
}
_REJECTS = (f"(SELECT line_id FROM (SELECT {sql.reason('f')} AS reason, line_id FROM "
            f"(SELECT *, {sql.FIELDS} AS f FROM extract_lines)) WHERE reason IS NOT NULL "
            f"UNION ALL SELECT line_id FROM (SELECT {sql.reason('f')} AS reason, line_id FROM "
            f"(SELECT *, {sql.FIELDS} AS f FROM {FEED_ONCE})) WHERE reason IS NOT NULL)")

STREAM_JOIN_SQL = sql.joined(STORED["accident"], STORED["vehicle"], STORED["casualty"])

INGEST_TABLE_SIZES_SQL = f"""
SELECT 'accidents' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM {STORED['accident']}
UNION ALL SELECT 'vehicles', CAST(count(*) AS BIGINT) FROM {STORED['vehicle']}
UNION ALL SELECT 'casualties', CAST(count(*) AS BIGINT) FROM {STORED['casualty']}
UNION ALL SELECT 'rejects', CAST(count(*) AS BIGINT) FROM {_REJECTS}
UNION ALL SELECT 'joined', CAST(count(*) AS BIGINT) FROM ({STREAM_JOIN_SQL})"""

STORED_KIND_ORIGIN_SQL = " UNION ALL ".join(
    f"SELECT '{lay.kind}' AS record_kind, '{o}' AS origin, "
    f"CAST(count(*) FILTER (WHERE origin = '{o}') AS BIGINT) AS n_rows FROM {STORED[lay.kind]}"
    for lay in LAYOUTS for o in ("extract", "feed"))

_SIDE = sql.key_side("accident_index")
TRAINING_COUNTS_SQL = (
    f"SELECT accident_index, origin, CAST(count(*) AS BIGINT) AS n_rows FROM {STORED['accident']} "
    f"WHERE origin = 'feed' OR {_SIDE} = 'train' GROUP BY accident_index, origin")

STREAM_SIZES_SQL = f"""
WITH a AS {STORED['accident']},
test_keys AS (SELECT DISTINCT accident_index FROM a WHERE origin = 'extract' AND {_SIDE} = 'test'),
j AS ({STREAM_JOIN_SQL})
SELECT 'accident_train' AS dataset,
  CAST(count(*) FILTER (WHERE origin = 'feed' OR {_SIDE} = 'train') AS BIGINT) AS n_rows FROM a
UNION ALL SELECT 'accident_test',
  CAST(count(*) FILTER (WHERE origin = 'extract' AND {_SIDE} = 'test') AS BIGINT) FROM a
UNION ALL SELECT 'joined_test', CAST(count(*) AS BIGINT) FROM j
  WHERE accident_index IN (SELECT accident_index FROM test_keys)
UNION ALL SELECT 'joined_train', CAST(count(*) AS BIGINT) FROM j
  WHERE accident_index NOT IN (SELECT accident_index FROM test_keys)"""

FEED_ROUTES_SQL = (
    f"SELECT line_id, CASE WHEN reason IS NULL THEN kind END AS record_kind, reason FROM "
    f"(SELECT line_id, {sql.kind('f')} AS kind, {sql.reason('f')} AS reason FROM "
    f"(SELECT *, {sql.FIELDS} AS f FROM {FEED_ONCE}))")

STREAM_COUNTER_SQL = (
    "SELECT road_type || '_' || CAST(speed_limit AS VARCHAR) AS counter_key, CAST(count(*) AS BIGINT) AS total "
    f"FROM {sql.parsed(FEED_ONCE, ACCIDENT)} GROUP BY 1")

SEVERITY_INVOLVEMENT_SQL = f"""
WITH a AS {STORED['accident']}, v AS {STORED['vehicle']}, c AS {STORED['casualty']},
s AS (SELECT accident_severity, count(*) AS n FROM a GROUP BY 1)
SELECT accident_severity, CAST(n AS BIGINT) AS n_accidents,
  (SELECT count(*) FROM v WHERE accident_index IN (
     SELECT accident_index FROM a WHERE a.accident_severity = s.accident_severity)) AS n_vehicles,
  (SELECT count(*) FROM c WHERE accident_index IN (
     SELECT accident_index FROM a WHERE a.accident_severity = s.accident_severity)) AS n_casualties
FROM s"""
