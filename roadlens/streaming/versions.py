"""One current version of every record while repeats and corrections arrive.

Spark keeps the newest line and the number of versions of each record key in its checkpointed aggregation
state. Each micro-batch stores the keys that it changed, with their totals so far, in its own ``batch_id``
partition; a replayed batch rewrites the same rows. The current records are the last change of every key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.fields import field_count, record_kind, reject_reason, strip_byte_order_mark
from roadlens.sources.lines import FIELDS, with_fields
from roadlens.sources.tables import read_if_written
from roadlens.streaming.feed import run_to_end, use_disk_state_store
from roadlens.streaming.ingest import BATCH, ORIGIN

KEYS = ("record_kind", "accident_index", "vehicle_reference", "casualty_reference")
CHANGES_SCHEMA = ", ".join(f"{c} string" for c in KEYS) + f", n_versions bigint, value string, {BATCH} bigint"
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def key_text(field: Column) -> Column:
    """A key field as it is compared: no leading byte-order mark, no surrounding spaces, ASCII letters in upper case."""
    return F.translate(F.trim(strip_byte_order_mark(field)), LOWER, UPPER)


def versions(lines: DataFrame) -> DataFrame:
    """``(keys, n_versions, value)`` per record of lines with ``origin``, ``line_id`` and ``value``; rejected lines count for nothing.

    A streamed line is newer than any line of the extract. Within either, the greater ``line_id`` is newer, and lines
    without one are the oldest. Works on streams and on plain tables alike.
    """
    kind, part = F.col("record_kind"), lambda i: key_text(F.get(FIELDS, F.lit(i)))
    records = (with_fields(lines).where(reject_reason(FIELDS).isNull()).withColumn("n_fields", field_count(FIELDS))
               .withColumn("record_kind", record_kind("n_fields")))
    keyed = records.select(
        kind, part(0).alias("accident_index"), F.when(kind != "accident", part(1)).alias("vehicle_reference"),
        F.when(kind == "casualty", part(2)).alias("casualty_reference"),
        F.struct((F.col(ORIGIN) != "extract").alias("streamed"), "line_id", "value").alias("version"))
    return keyed.groupBy(*KEYS).agg(F.count("*").alias("n_versions"), F.max("version").alias("newest")).select(
        *KEYS, "n_versions", F.col("newest.value").alias("value"))


class CurrentRecords:
    """The current accidents, vehicles and casualties, stored below ``path`` as changes per micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _write(self, changed: DataFrame, batch_id: int) -> None:
        (changed.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(self.path))

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = True):
        """Follow a stream of lines, each delivered once."""
        use_disk_state_store(self.spark)
        return run_to_end(versions(lines).writeStream.outputMode("update").foreachBatch(self._write), checkpoint, available_now)

    def read(self) -> DataFrame:
        """One row per record: its key, how many versions arrived, and the newest one's whole line."""
        changes = read_if_written(self.spark, self.path, CHANGES_SCHEMA)
        if changes is None:
            changes = self.spark.createDataFrame([], CHANGES_SCHEMA)
        last = F.max_by(F.struct("n_versions", "value"), BATCH).alias("last")
        return changes.groupBy(*KEYS).agg(last).select(*KEYS, "last.n_versions", "last.value")
