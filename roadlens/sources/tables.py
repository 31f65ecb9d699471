"""Reading the stored tables: one Parquet dataset per table below a data folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# Schema of the positional extract: one row per text line of a file.
EXTRACT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("value", T.StringType(), False),
])

# Schema of the record feed: one row per delivered line.
FEED_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("value", T.StringType(), True),
])

# Schema of the logged counter increments.
COUNTER_INCREMENTS_SCHEMA = T.StructType([
    T.StructField("increment_id", T.LongType(), True),
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("counter_key", T.StringType(), True),
    T.StructField("amount", T.IntegerType(), True),
    T.StructField("sent_at", T.TimestampType(), True),
])


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before anything was written there.

    Any other failure is raised, so a store that can't be read never passes for an empty one.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, empty before anything was written there."""
    table = read_if_written(spark, path, schema)
    return spark.createDataFrame([], schema) if table is None else table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def accident_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accident_records")


def vehicle_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_records")


def casualty_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "casualty_records")


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extract_lines")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def counter_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "counter_increments")
