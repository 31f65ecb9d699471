"""Durable accident counters keyed by '<road_type>_<speed_limit>'.

Increments arrive in batches; a batch may arrive in parts, and any part may be replayed.
The store keeps every increment once, by its id, so a replay adds nothing and a later part
adds only what is new. A key's total is the sum over its increments; a key never seen reads as 0.
Each apply only appends, so one that fails half-way can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.sources.tables import read_if_written

INCREMENT_SCHEMA = "increment_id bigint, batch_id bigint, counter_key string, amount int"


def batch_totals(increments: DataFrame) -> DataFrame:
    """Sum of amounts per (batch_id, counter_key) over distinct increment ids.

    Rows with the same increment_id are identical copies, so removing repeated rows
    of (increment_id, batch_id, counter_key, amount) keeps each increment once; as a
    keyed hash aggregate it partially de-duplicates before the shuffle. That shuffle
    is on all four columns, so it spreads evenly even when one key holds most
    increments; the sum is then partially aggregated per task, so the hot key never
    lands whole in one task.
    """
    return (increments.select("increment_id", "batch_id", "counter_key", "amount").distinct()
            .groupBy("batch_id", "counter_key")
            .agg(F.sum(F.col("amount").cast("bigint")).alias("total")))


class CounterStore:
    """The increments applied so far, as Parquet files under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _applied(self) -> DataFrame | None:
        return read_if_written(self.spark, self.path, INCREMENT_SCHEMA)

    def apply(self, increments: DataFrame) -> None:
        """Add the increments whose ids are not stored yet."""
        new = increments.select("increment_id", "batch_id", "counter_key", "amount").distinct()
        applied = self._applied()
        if applied is not None:
            new = new.join(applied.select("increment_id"), "increment_id", "left_anti")
        new.write.mode("append").parquet(self.path)

    def totals(self) -> DataFrame:
        """One row per counter_key with its total (BIGINT)."""
        applied = self._applied()
        if applied is None:
            return self.spark.createDataFrame([], "counter_key string, total bigint")
        return applied.groupBy("counter_key").agg(F.sum(F.col("amount").cast("bigint")).alias("total"))


def totals_of(increments: DataFrame) -> DataFrame:
    """Counter totals straight from a log of increments, distinct increment ids only."""
    return (batch_totals(increments).groupBy("counter_key")
            .agg(F.sum("total").cast("bigint").alias("total")))


def lookup(keys: DataFrame, totals: DataFrame) -> DataFrame:
    """Total for every distinct key in ``keys``; a key with no increments gives 0.

    The totals table has one row per counter key (a few dozen), but its size is
    not assumed: the join is left to the planner, which broadcasts it when small.
    """
    return (keys.select("counter_key").distinct()
            .join(totals, "counter_key", "left")
            .select("counter_key", F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total")))
