"""Feed sources: the record feed as an unbounded stream of text lines.

In production the feed comes from a socket or from message topics; files landing
in a folder are the same stream with replayable offsets, and are what the jobs
and tests drive. Every source yields the line as ``value``. Files identify it by ``line_id``, messages by their
topic, partition and offset, and a socket does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.sources.tables import FEED_LINES_SCHEMA, table_path

TRIGGER_INTERVAL = "5 seconds"

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB on local disk rather than in executor memory.

    The feed jobs remember every line id they have seen, so their state grows with the
    feed. Applies to queries started afterwards (a restarted query keeps the store its
    checkpoint was made with); a provider chosen explicitly by the caller is left alone.
    """
    if spark.conf.get(STATE_STORE_CONF, IN_MEMORY_STATE_STORE) == IN_MEMORY_STATE_STORE:
        spark.conf.set(STATE_STORE_CONF, DISK_STATE_STORE)


def read_feed_files(spark: SparkSession, path: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet feed files under ``path`` (optionally only names matching ``file_glob``).

    Each new file is read once; the checkpoint of the consuming query records which
    files each micro-batch took, so a restart resumes where it stopped.
    """
    r = spark.readStream.schema(FEED_LINES_SCHEMA)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(path)


def read_table_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the lines of the table ``name`` of ``data_dir``, whether it is one Parquet file or a folder of them."""
    # Spark streams from a folder or a pattern, not from a single file. This pattern matches the table's own path only.
    return read_feed_files(spark, f"{table_path(data_dir, name)[:-1]}[t]")


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket (no replay: for demonstrations, not for exactly-once jobs)."""
    return (spark.readStream.format("socket").option("host", host).option("port", port).load()
            .select(F.lit(None).cast("bigint").alias("line_id"), "value"))


def read_kafka_messages(spark: SparkSession, bootstrap_servers: str, topics: str,
                        starting_offsets: str = "earliest") -> DataFrame:
    """Messages of a comma-separated list of topics (needs the Kafka connector on the classpath)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topics)
            .option("startingOffsets", starting_offsets)
            .load())


def subscribed(messages: DataFrame, topics: str) -> DataFrame:
    """The messages of a comma-separated list of topics, which is what a subscription to them delivers."""
    return messages.where(F.col("topic").isin([t.strip() for t in topics.split(",") if t.strip()]))


def decode_messages(messages: DataFrame, topics: str | None = None) -> DataFrame:
    """``topic`` and the message ``value`` decoded from UTF-8 bytes to text, byte for byte.

    With ``topics`` (comma-separated), keeps only messages of those topics.
    """
    out = messages if topics is None else subscribed(messages, topics)
    return out.select(F.col("topic").cast("string").alias("topic"),
                      F.col("value").cast("string").alias("value"))


def run_to_end(writer, checkpoint: str, available_now: bool = True,
               interval: str = TRIGGER_INTERVAL, state_partitions: int | None = None):
    """Start a stream writer with its checkpoint; drain what is available, or run every ``interval``.

    With ``available_now`` the query processes everything present and stops, which
    is how a scheduled run or a test drains the feed; otherwise it runs until stopped.

    A new query fixes its number of state partitions for good at its first start.
    They default to one per core of the cluster (its default parallelism) rather than
    the session's batch shuffle setting: every micro-batch commits every state
    partition, so far more partitions than cores only adds commits. A restarted query
    keeps the number its checkpoint was made with.
    """
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    parts = state_partitions or spark.sparkContext.defaultParallelism
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    # The query copies the session settings when it starts, so the setting is only
    # needed around start().
    spark.conf.set(key, str(parts))
    try:
        q = w.start()
    finally:
        spark.conf.set(key, previous)
    if available_now:
        q.awaitTermination()
    return q
