"""Preparing the modelling sets from the positional extract, and appending streamed accidents.

``prepare_model_sets`` is the batch half of the ingest: it loads the extract into
typed tables (quarantining bad lines), stores the severity join, and stores the
75/25 accident and joined train/test sets, each written once with its side as a
partition column so a set is a partition, not a second pass.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.joins import join_severity
from roadlens.operators.rows import append_rows
from roadlens.operators.sampling import with_key_side
from roadlens.plans.extract import extract_tables, load_extract
from roadlens.plans import sql_fragments as sql
from roadlens.schemas import ACCIDENT, LAYOUTS
from roadlens.session import input_tag, run_jobs, work_path
from roadlens.sources.lines import parse_records
from roadlens.sources.tables import extract_lines, feed_lines

SPLIT_FRACTION = 0.75
SPLIT_SEED = 1


def prepare_sets(spark: SparkSession, lines: DataFrame, out_dir: str,
                 fraction: float = SPLIT_FRACTION, seed: int = SPLIT_SEED) -> DataFrame:
    """Load, join and split; returns the four set sizes read from the stored sets."""
    typed = extract_tables(spark, load_extract(lines, posixpath.join(out_dir, "typed")))
    acc, veh, cas = typed["accidents"], typed["vehicles"], typed["casualties"]
    joined_path = posixpath.join(out_dir, "joined")
    acc_path = posixpath.join(out_dir, "accident_sets")
    run_jobs(
        lambda: (with_key_side(join_severity(acc, veh, cas), fraction, seed)
                 .write.mode("overwrite").partitionBy("split").parquet(joined_path)),
        lambda: (with_key_side(acc.drop("file_name"), fraction, seed)
                 .write.mode("overwrite").partitionBy("split").parquet(acc_path)),
    )
    joined = spark.read.parquet(joined_path).select(F.concat(F.lit("joined_"), F.col("split")).alias("dataset"))
    accs = spark.read.parquet(acc_path).select(F.concat(F.lit("accident_"), F.col("split")).alias("dataset"))
    counted = joined.unionByName(accs).groupBy("dataset").agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame(
        [(n,) for n in ("joined_train", "joined_test", "accident_train", "accident_test")], "dataset string")
    return (names.join(counted, "dataset", "left")
            .select("dataset", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows")))


def prepare_model_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the positional extract, store the join and the 75/25 sets, and report the four sizes."""
    return prepare_sets(spark, extract_lines(spark, data_dir), work_path(spark, "model_sets", input_tag(data_dir)))


def append_accident_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents of the extract followed by those of the feed, all duplicates kept but re-deliveries.

    A feed row delivered twice under one line_id is one line, and its copies are
    identical, so they parse to identical records; the de-duplication runs after
    parsing, so only accepted accident lines are shuffled for it.
    """
    extract = parse_records(extract_lines(spark, data_dir), ACCIDENT).withColumn("origin", F.lit("extract"))
    feed = (parse_records(feed_lines(spark, data_dir), ACCIDENT)
            .distinct().withColumn("origin", F.lit("feed")))
    cols = ["origin", "line_id", *ACCIDENT.columns]
    return append_rows(extract.select(*cols), feed.select(*cols))


# DuckDB SQL stating what the jobs above return, over the same tables registered as
# views under their names. Tests compare each job with its statement.

_EXTRACT = {lay.kind: sql.parsed("extract_lines", lay) for lay in LAYOUTS}

MODEL_SET_SIZES_SQL = f"""
WITH a AS (SELECT * FROM {_EXTRACT['accident']}),
v AS (SELECT * FROM {_EXTRACT['vehicle']}),
c AS (SELECT * FROM {_EXTRACT['casualty']}),
j AS ({sql.joined('a', 'v', 'c')}),
s AS (SELECT 'joined_' || {sql.key_side('accident_index')} AS dataset FROM j
      UNION ALL SELECT 'accident_' || {sql.key_side('accident_index')} FROM a),
names AS (SELECT * FROM (VALUES ('joined_train'), ('joined_test'), ('accident_train'), ('accident_test')) t(dataset))
SELECT names.dataset, CAST(count(s.dataset) AS BIGINT) AS n_rows
FROM names LEFT JOIN s ON names.dataset = s.dataset GROUP BY names.dataset"""

APPENDED_ACCIDENTS_SQL = (
    f"SELECT 'extract' AS origin, * FROM {_EXTRACT['accident']} UNION ALL "
    f"SELECT 'feed' AS origin, * FROM {sql.parsed('(SELECT DISTINCT line_id, value FROM feed_lines)', ACCIDENT)}")
