"""Growing the record tables, their severity join and the set sizes from live sources.

The stored tables start from the positional extract (stored as batch -1) and gain
partitions per micro-batch:

* ``records``: every line once, routed and typed in a single pass and partitioned by
  outcome and batch; its partitions are the ``accidents``, ``vehicles`` and
  ``casualties`` tables (typed records with ``line_id`` and ``origin``, 'extract' or
  the name of their source), the ``rejects`` (lines that fit no layout, with the reason) and
  ``joined`` (the rows of the accident severity join that the batch completes);
* ``sizes``: the batch's additions to the train/test set sizes.

Files, message topics and sockets feed one streaming query, each with the columns that identify a delivery.
Repeated deliveries are dropped by Spark's checkpointed de-duplication state, and every batch
overwrites only its own ``batch_id`` partitions, so a replayed batch rewrites the same files.

The join keeps the records of every accident, those of the extract included, as one entry in Spark's
state on disk, and a record that arrives meets those that are there already. No batch reads
records that earlier ones stored. As partners may come years later, the state is never cut.

Micro-batches leave many small files. ``compact`` copies the record tables of all finished batches into a new version
with few files, and makes it known by one small file that is written last. Readers take the newest known version and the
batches after it. No file that a reader may hold is changed or removed.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.operators.joins import join_arrivals, joined_columns
from roadlens.operators.sampling import key_side
from roadlens.schemas import CASUALTY_VEHICLE_REFERENCE, KEY, LAYOUTS, TABLE_BY_KIND
from roadlens.session import open_writers, run_jobs
from roadlens.sources.lines import OUTCOME, REJECTED, routed_records
from roadlens.sources.tables import read_if_written

EXTRACT_BATCH = -1
RECORDS = "records"
JOINED = "joined"
BATCH = "batch_id"
ORIGIN = "origin"
SPLIT_FRACTION = 0.75
SPLIT_SEED = 1
LAYOUT_BY_TABLE = {TABLE_BY_KIND[lay.kind]: lay for lay in LAYOUTS}
COMPACTED = "compacted"
FILE_BYTES = 256 * 2**20
"""Aim for the size of compacted files."""


@dataclass(frozen=True)
class Source:
    """A stream of lines in the column ``value``, as text or as UTF-8 bytes.

    ``origin`` names the source, or is a column that does, such as the topic of a message. ``delivery`` has the columns
    that identify a delivery within it, so that a repeated one is stored once. A line without them, or with a null in one,
    can't be told from others and is always stored; a socket has such lines only.
    """

    lines: DataFrame
    origin: str | Column = "feed"
    delivery: Sequence[str] = ("line_id",)

    def delivered(self) -> DataFrame:
        """``(origin, delivery, line_id, value)`` per line, with one text for all columns that identify it."""
        parts = [F.col(c).cast("string") for c in self.delivery if c in self.lines.columns]
        known = len(parts) == len(self.delivery) > 0
        # A null in any part makes the whole text null.
        key = F.concat(*[x for p in parts for x in (p, F.lit(":"))]) if known else F.lit(None).cast("string")
        line_id = F.col("line_id") if "line_id" in self.lines.columns else F.lit(None)
        origin = F.lit(self.origin) if isinstance(self.origin, str) else self.origin
        return self.lines.select(origin.alias(ORIGIN), key.alias("delivery"), line_id.cast("bigint").alias("line_id"),
                                 F.col("value").cast("string").alias("value"))


def once(rows: DataFrame) -> DataFrame:
    """Drop repeated deliveries; rows without a delivery key all stay."""
    keyed = rows.where("delivery is not null").dropDuplicates([ORIGIN, "delivery"])
    return keyed.unionByName(rows.where("delivery is null"))


class FeedStore:
    """The stored tables of one ingest, below ``root``."""

    def __init__(self, spark: SparkSession, root: str, fraction: float = SPLIT_FRACTION,
                 seed: int = SPLIT_SEED):
        self.spark = spark
        self.root = root
        self.fraction = fraction
        self.seed = seed
        self.query = None

    # ------------------------------------------------------------------ storage

    def path(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def _schema(self, name: str) -> T.StructType:
        if name == RECORDS:
            empty = self.spark.createDataFrame([], "line_id bigint, value string")
            routed = routed_records(empty, keep=("line_id",)).withColumn(ORIGIN, F.lit("").cast("string"))
            fields = [f for f in routed.schema.fields if f.name != OUTCOME]
            fields += [T.StructField(CASUALTY_VEHICLE_REFERENCE, T.StringType()), T.StructField(OUTCOME, T.StringType())]
        elif name == "sizes":
            fields = [T.StructField("dataset", T.StringType()), T.StructField("n_rows", T.LongType())]
        else:
            raise KeyError(name)
        return T.StructType(list(fields) + [T.StructField(BATCH, T.LongType())])

    def _read_stored(self, name: str) -> DataFrame:
        schema = self._schema(name)
        stored = read_if_written(self.spark, self.path(name), schema)
        return self.spark.createDataFrame([], schema) if stored is None else stored

    def read(self, name: str) -> DataFrame:
        """A stored table with its ``batch_id`` column (empty before anything was written).

        The record tables and the rejects are partitions of one routed table; each is
        read with its own partition and columns only.
        """
        if name in LAYOUT_BY_TABLE:
            parts = [part.select(*self._record_columns(name)) for part in self._record_files(name)]
            return reduce(DataFrame.unionByName, parts)
        if name == "rejects":
            return (self._read_stored(RECORDS).where(F.col(OUTCOME) == REJECTED)
                    .select("line_id", ORIGIN, "value", "reason", BATCH))
        if name == JOINED:
            return self._read_stored(RECORDS).where(F.col(OUTCOME) == JOINED).select(*joined_columns(), BATCH)
        return self._read_stored(name)

    def _record_columns(self, name: str) -> list[str]:
        return ["line_id", ORIGIN, *LAYOUT_BY_TABLE[name].columns, BATCH]

    def _batches(self, name: str) -> DataFrame:
        """A record table as the batches wrote it."""
        return self._read_stored(RECORDS).where(F.col(OUTCOME) == LAYOUT_BY_TABLE[name].kind)

    def _record_files(self, name: str) -> list[DataFrame]:
        """What a reader of a record table opens: its newest compacted version, if there is one, and the batches after it."""
        version = self.compacted_version()
        if version is None:
            return [self._batches(name)]
        fields = self._schema(RECORDS)
        schema = T.StructType([fields[c] for c in self._record_columns(name)])
        compacted = self.spark.read.schema(schema).parquet(posixpath.join(self.path(COMPACTED), version.folder, name))
        return [compacted, self._batches(name).where(F.col(BATCH) > version.last_batch)]

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        (df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(self.path(name)))

    def has_batch(self, batch_id: int) -> bool:
        return self._read_stored("sizes").where(F.col(BATCH) == batch_id).limit(1).count() > 0

    # ------------------------------------------------------------------ batches

    def _store_rows(self, rows: DataFrame, batch_id: int) -> None:
        """Write all tables of a batch in one pass; only the partitions of this batch are replaced."""
        with open_writers(rows.sparkSession, len(LAYOUTS) + 2):
            (rows.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(OUTCOME, BATCH).parquet(self.path(RECORDS)))

    def _sizes(self, batch_id: int) -> None:
        """Write what the batch adds to the four set sizes, from its own partitions.

        Every streamed accident joins the training set. The keys of the test set are fixed by the extract.
        """
        now = F.col(BATCH) == batch_id
        test = self.spark.read.schema(f"{KEY} string").parquet(self.path("test_keys")).withColumn("is_test", F.lit(True))
        joined = self.read(JOINED).where(now).groupBy(KEY).agg(F.count(F.lit(1)).alias("n")).join(test, KEY, "left").select(
            F.when(F.col("is_test"), "joined_test").otherwise("joined_train").alias("dataset"), "n")
        side = key_side(KEY, self.fraction, self.seed) if batch_id == EXTRACT_BATCH else F.lit("train")
        added = self._batches("accidents").where(now).select(F.concat(F.lit("accident_"), side).alias("dataset"), F.lit(1).alias("n"))
        names = self.spark.createDataFrame(
            [(n,) for n in ("joined_train", "joined_test", "accident_train", "accident_test")], "dataset string")
        counted = joined.unionByName(added).groupBy("dataset").agg(F.sum("n").alias("n"))
        self._write(names.join(counted, "dataset", "left").select(
            "dataset", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows")), "sizes", batch_id)

    def bootstrap(self, extract_lines: DataFrame) -> None:
        """Store the extract as batch -1: typed tables, rejects, the test set and sizes. The stream joins it."""
        self._store_rows(routed_records(extract_lines.select("line_id", "value"), keep=("line_id",))
                         .withColumn(ORIGIN, F.lit("extract")), EXTRACT_BATCH)
        # The test set is fixed here, once; the stream never adds to it.
        test = (self._batches("accidents").where(F.col(BATCH) == EXTRACT_BATCH).select(*self._record_columns("accidents")).drop(BATCH)
                .where(key_side(KEY, self.fraction, self.seed) == "test"))
        run_jobs(lambda: test.write.mode("overwrite").parquet(self.path("test_accidents")),
                 lambda: test.select(KEY).distinct().write.mode("overwrite").parquet(self.path("test_keys")))
        # The sizes are written last: their presence marks a complete load.
        self._sizes(EXTRACT_BATCH)

    def bootstrap_once(self, extract_lines: DataFrame) -> None:
        if not self.has_batch(EXTRACT_BATCH):
            self.bootstrap(extract_lines)

    def extract_records(self, kind: str, files_per_trigger: int = 1000) -> DataFrame:
        """The extract's records of a kind as a stream, so that the join knows them. Their partition never changes."""
        schema = T.StructType([f for f in self._schema(RECORDS).fields if f.name not in (OUTCOME, BATCH)])
        path = posixpath.join(self.path(RECORDS), f"{OUTCOME}={kind}", f"{BATCH}={EXTRACT_BATCH}")
        if read_if_written(self.spark, path, schema) is None:  # no record of this kind
            self.spark.createDataFrame([], schema).write.parquet(path)
        return self.spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(path)

    def new_rows(self, lines: DataFrame, extract: dict[str, DataFrame]) -> DataFrame:
        """All rows that delivered lines add to the stored tables, each with its ``outcome``.

        ``extract`` has the extract's records per kind. Works on streams and on plain tables alike.
        """
        routed = routed_records(once(lines), keep=("line_id", ORIGIN))
        records = routed.where(F.col(OUTCOME) != REJECTED).drop("line_id", ORIGIN, "value", "reason")
        for lay in LAYOUTS:
            own = extract[lay.kind].select(*lay.columns, F.lit(lay.kind).alias(OUTCOME))
            records = records.unionByName(own, allowMissingColumns=True)
        joined = join_arrivals(records, OUTCOME).withColumn(OUTCOME, F.lit(JOINED))
        return routed.unionByName(joined, allowMissingColumns=True)

    def process_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Store the new rows of a micro-batch. They are computed once, by the one write."""
        self._store_rows(rows, batch_id)
        self._sizes(batch_id)

    # ------------------------------------------------------------------ stream

    def start(self, *sources: Source | DataFrame, checkpoint: str, available_now: bool = True, interval: str = "5 seconds"):
        """Run the ingest over one or more sources as one streaming query, and return it.

        A plain stream is a source with ``line_id``. The query's checkpoint belongs to these sources, in this order.
        """
        from roadlens.streaming.feed import run_to_end, use_disk_state_store

        use_disk_state_store(self.spark)
        feeds = [s if isinstance(s, Source) else Source(s) for s in sources]
        lines = reduce(DataFrame.unionByName, [f.delivered() for f in feeds])
        rows = self.new_rows(lines, {lay.kind: self.extract_records(lay.kind) for lay in LAYOUTS})
        self.query = run_to_end(rows.writeStream.outputMode("update").foreachBatch(self.process_batch), checkpoint, available_now, interval)
        return self.query

    # ------------------------------------------------------------------ compaction

    def compacted_version(self) -> Row | None:
        """The newest complete version of the compacted record tables: its ``folder`` and the ``last_batch`` in it."""
        known = read_if_written(self.spark, self.path("versions"), "version bigint, folder string, last_batch bigint")
        return None if known is None else known.orderBy(F.desc("version")).first()

    def record_files(self) -> dict[str, tuple[int, int]]:
        """Number and bytes of the data files that a reader of each record table opens."""
        if read_if_written(self.spark, self.path(RECORDS), self._schema(RECORDS)) is None:
            return dict.fromkeys(LAYOUT_BY_TABLE, (0, 0))
        files = [part.select(F.lit(name).alias("name"), "_metadata.file_path", "_metadata.file_size")
                 for name in LAYOUT_BY_TABLE for part in self._record_files(name)]
        counts = reduce(DataFrame.unionByName, files).distinct().groupBy("name").agg(F.count("*"), F.sum("file_size")).collect()
        return dict.fromkeys(LAYOUT_BY_TABLE, (0, 0)) | {name: (n, size) for name, n, size in counts}

    def compact(self) -> None:
        """Merge the small files of the record tables, if there are any, while the ingest may go on.

        A run that stops midway leaves files that no reader looks at. Replaced files stay where they are, for readers that
        still use them and for a batch that is replayed.
        """
        files = self.record_files()
        wanted = {name: min(n, 1 + size // FILE_BYTES) for name, (n, size) in files.items()}
        if all(n == wanted[name] for name, (n, _) in files.items()):
            return
        # A batch is finished when its sizes are there, as these are written last.
        last = self._read_stored("sizes").agg(F.max(BATCH)).first()[0]
        if last is None:
            return
        version = self.compacted_version()
        number, folder = 1 if version is None else version.version + 1, uuid4().hex

        def writer(name: str):
            rows = self.read(name).where(F.col(BATCH) <= last)
            return lambda: rows.coalesce(max(1, wanted[name])).write.parquet(posixpath.join(self.path(COMPACTED), folder, name))

        run_jobs(*[writer(name) for name in LAYOUT_BY_TABLE])
        (self.spark.createDataFrame([(number, folder, last)], "version bigint, folder string, last_batch bigint").coalesce(1)
         .write.mode("append").parquet(self.path("versions")))

    # ------------------------------------------------------------------ views

    def register_views(self, prefix: str = "") -> None:
        """Make the stored records queryable in SQL as ``accident``, ``vehicle`` and ``casualty``.

        A query sees what is stored when the views are registered; register them again to see later batches.
        """
        for lay in LAYOUTS:
            self.read(TABLE_BY_KIND[lay.kind]).drop(BATCH).createOrReplaceTempView(prefix + lay.kind)

    def table_sizes(self) -> DataFrame:
        parts = [self.read(n).select(F.lit(n).alias("table_name"))
                 for n in ("accidents", "vehicles", "casualties", "rejects", "joined")]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        counted = out.groupBy("table_name").agg(F.count(F.lit(1)).alias("n"))
        names = self.spark.createDataFrame(
            [(n,) for n in ("accidents", "vehicles", "casualties", "rejects", "joined")], "table_name string")
        return (names.join(counted, "table_name", "left")
                .select("table_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows")))

    def source_report(self, origins: Sequence[str]) -> DataFrame:
        """Stored records per kind and rejected lines of each of the named origins."""
        names = self.spark.createDataFrame([(o,) for o in origins], f"{ORIGIN} string")
        counts = self._read_stored(RECORDS).groupBy(ORIGIN).agg(*[
            F.count(F.when(F.col(OUTCOME) == kind, 1)).alias(f"n_{table}")
            for kind, table in [*TABLE_BY_KIND.items(), (REJECTED, REJECTED)]])
        columns = [c for c in counts.columns if c != ORIGIN]
        return names.join(counts, ORIGIN, "left").select(
            F.col(ORIGIN).alias("source"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in columns])

    def kind_origin_counts(self) -> DataFrame:
        parts = [self.read(TABLE_BY_KIND[lay.kind]).select(F.lit(lay.kind).alias("record_kind"), ORIGIN)
                 for lay in LAYOUTS]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        sums = out.agg(*[F.count(F.when((F.col("record_kind") == lay.kind) & (F.col(ORIGIN) == o), 1))
                         .alias(f"{lay.kind}__{o}") for lay in LAYOUTS for o in ("extract", "feed")])
        body = ", ".join(f"'{lay.kind}', '{o}', `{lay.kind}__{o}`" for lay in LAYOUTS for o in ("extract", "feed"))
        return sums.selectExpr(f"stack(6, {body}) AS (record_kind, origin, n_rows)").select(
            "record_kind", "origin", F.col("n_rows").cast("bigint"))

    def training_accidents(self) -> DataFrame:
        side = key_side(KEY, self.fraction, self.seed)
        acc = self.read("accidents")
        return acc.where((F.col(ORIGIN) == "feed") | (side == "train")).drop(BATCH)

    def training_counts(self) -> DataFrame:
        return (self.training_accidents().groupBy(KEY, ORIGIN)
                .agg(F.count(F.lit(1)).alias("n_rows")))

    def joined(self) -> DataFrame:
        return self.read("joined").drop(BATCH)

    def sizes(self) -> DataFrame:
        return (self.read("sizes").groupBy("dataset")
                .agg(F.sum("n_rows").cast("bigint").alias("n_rows")))
