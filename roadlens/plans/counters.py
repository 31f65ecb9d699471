"""Counter jobs: apply the increment log to the durable store, look keys up, count accidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.fields import counter_key
from roadlens.operators.counters import CounterStore, lookup, totals_of
from roadlens.session import input_tag, work_path
from roadlens.sources.tables import accident_records, counter_increments


def road_speed_counter_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the logged increments to the durable road-type/speed-limit counter; return its totals."""
    store = CounterStore(spark, work_path(spark, "counters", "road_speed", input_tag(data_dir)))
    store.apply(counter_increments(spark, data_dir))
    return store.totals()


def counter_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter totals for every road-type/speed-limit key of the accidents and of the log."""
    incs = counter_increments(spark, data_dir)
    keys = (accident_records(spark, data_dir)
            .select(counter_key("road_type", "speed_limit").alias("counter_key"))
            .unionByName(incs.select(F.col("counter_key"))))
    return lookup(keys, totals_of(incs))


# DuckDB SQL stating what the jobs above return, over the same tables registered as
# views under their names. Tests compare each job with its statement.

COUNTER_TOTALS_SQL = (
    "SELECT counter_key, CAST(sum(amount) AS BIGINT) AS total FROM "
    "(SELECT DISTINCT increment_id, counter_key, amount FROM counter_increments) GROUP BY counter_key")

COUNTER_LOOKUP_SQL = f"""
WITH t AS ({COUNTER_TOTALS_SQL}),
k AS (SELECT DISTINCT counter_key FROM (
  SELECT coalesce(CAST(road_type AS VARCHAR), '') || '_' || coalesce(CAST(speed_limit AS VARCHAR), '')
    AS counter_key FROM accident_records
  UNION ALL SELECT counter_key FROM counter_increments))
SELECT k.counter_key, CAST(coalesce(t.total, 0) AS BIGINT) AS total
FROM k LEFT JOIN t ON k.counter_key = t.counter_key"""
