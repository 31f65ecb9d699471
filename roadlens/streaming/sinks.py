"""Other streaming jobs over the feed: raw line archive, line routes, road-type/speed counter, console preview."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.schemas import ACCIDENT
from roadlens.sources.lines import parse_records, route_lines
from roadlens.sources.tables import read_if_written
from roadlens.streaming.feed import run_to_end, use_disk_state_store

SNAPSHOT = "snapshot"
SLOT = "slot"
TOTALS_SCHEMA = f"counter_key string, total bigint, {SNAPSHOT} bigint, {SLOT} int"


def archive_lines(feed: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Append every delivered line, unchanged, to a Parquet folder (the file sink is exactly-once)."""
    writer = feed.select("line_id", "received_at", "value").writeStream.format("parquet").option("path", path)
    return run_to_end(writer, checkpoint, available_now)


def archive_routes(feed: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Append the record kind of every different line, or why it is none, to a Parquet folder.

    It reads the feed alone: no record is stored or joined.
    """
    use_disk_state_store(feed.sparkSession)
    routed = route_lines(feed.select("line_id", "value").dropDuplicates(["line_id"])).select(
        "line_id", F.when(F.col("reason").isNull(), F.col("record_kind")).alias("record_kind"), "reason")
    return run_to_end(routed.writeStream.format("parquet").option("path", path), checkpoint, available_now)


def road_speed_keys(lines: DataFrame) -> DataFrame:
    """Counter key of every accepted accident line: road-type text, '_', parsed speed limit."""
    recs = parse_records(lines, ACCIDENT, keep=())
    return recs.select(F.concat(F.col("road_type"), F.lit("_"),
                                F.col("speed_limit").cast("string")).alias("counter_key"))


class StreamCounter:
    """Accidents per road-type/speed-limit key, kept current from the feed.

    Spark keeps the running counts in its checkpointed aggregation state (one entry
    per key). Each micro-batch writes the full table of totals, tagged with its batch
    id, into one of two alternating slots (batch id modulo 2), overwriting only that
    slot: a replayed batch rewrites the same slot with the same totals, the newest
    complete totals are never the ones being written, and storage stays at two small
    snapshots however long the stream runs. Readers take the newest snapshot.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = posixpath.join(root, "totals")

    def _write(self, totals: DataFrame, batch_id: int) -> None:
        (totals.select("counter_key", F.col("total").cast("bigint"))
         .withColumn(SNAPSHOT, F.lit(batch_id).cast("bigint"))
         .withColumn(SLOT, F.lit(batch_id % 2))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(SLOT).parquet(self.path))

    def start(self, feed: DataFrame, checkpoint: str, available_now: bool = True):
        use_disk_state_store(self.spark)
        counts = (road_speed_keys(feed.select("line_id", "value").dropDuplicates(["line_id"]))
                  .groupBy("counter_key").agg(F.count(F.lit(1)).alias("total")))
        writer = counts.writeStream.outputMode("complete").foreachBatch(self._write)
        return run_to_end(writer, checkpoint, available_now)

    def totals(self) -> DataFrame:
        df = read_if_written(self.spark, self.path, TOTALS_SCHEMA)
        if df is None:
            return self.spark.createDataFrame([], "counter_key string, total bigint")
        latest = df.agg(F.max(SNAPSHOT)).first()[0]
        return (df.where((F.col(SLOT) == latest % 2) & (F.col(SNAPSHOT) == F.lit(latest)))
                .select("counter_key", "total"))


def preview_batches(feed: DataFrame, path: str, checkpoint: str, n: int = 5,
                    available_now: bool = True, to_console: bool = True):
    """Print the first ``n`` parsed lines of each micro-batch, and keep them under ``path``."""
    parsed = route_lines(feed.select("line_id", "value")).select("line_id", "record_kind", "reason", "value")

    def show(batch: DataFrame, batch_id: int) -> None:
        first = batch.orderBy("line_id").limit(n).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if to_console:
            first.show(n, truncate=60)
        (first.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))

    return run_to_end(parsed.writeStream.foreachBatch(show), checkpoint, available_now)
