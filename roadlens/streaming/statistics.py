"""Summary statistics of growing record tables, brought up to date with every micro-batch.

A micro-batch reads its own records only. It is summed up in one row per integer column: count, mean, squared
deviations, smallest and largest value, and a quantile sketch of bounded size. These rows are merged with
the totals before the batch. The new totals go to one of two slots in turn, so a replayed
batch starts from the same totals again, and storage stays the same size however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.schemas import LAYOUTS, TABLE_BY_KIND
from roadlens.sources.lines import OUTCOME, routed_records
from roadlens.sources.tables import read_if_written
from roadlens.streaming.feed import run_to_end, use_disk_state_store
from roadlens.streaming.sinks import SLOT, SNAPSHOT

SKETCH_SIZE = 1600
"""Larger sketches are more exact: with this size ranks are off by about 0.2% of the rows."""
COLUMNS = [(TABLE_BY_KIND[lay.kind], lay.columns[i]) for lay in LAYOUTS for i in lay.int_positions]
TOTALS = "table_name string, column_name string, n bigint, mean double, squares double, low int, high int, sketch binary"
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def summed_up(records: DataFrame) -> DataFrame:
    """One row of totals per integer column that has values in routed records."""
    tables = []
    for lay in LAYOUTS:
        names = [lay.columns[i] for i in lay.int_positions]
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("x")) for c in names])
        tables.append(F.when(F.col(OUTCOME) == lay.kind, F.struct(F.lit(TABLE_BY_KIND[lay.kind]).alias("table_name"), pairs.alias("pairs"))))
    values = records.select(F.coalesce(*tables).alias("t")).select("t.table_name", F.inline("t.pairs"))
    return values.where("x is not null").groupBy("table_name", "column_name").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), (F.var_pop("x") * F.count("x")).alias("squares"),
        F.min("x").alias("low"), F.max("x").alias("high"), F.kll_sketch_agg_bigint(F.col("x").cast("bigint"), SKETCH_SIZE).alias("sketch"))


def merged(a: DataFrame, b: DataFrame) -> DataFrame:
    """The totals of two separate sets of records together."""
    keys = ["table_name", "column_name"]
    both = a.alias("a").join(b.alias("b"), keys, "full")
    n = F.col("a.n") + F.col("b.n")
    apart = F.col("b.mean") - F.col("a.mean")
    joint = {"n": n, "mean": F.col("a.mean") + apart * F.col("b.n") / n,
             "squares": F.col("a.squares") + F.col("b.squares") + apart * apart * F.col("a.n") * F.col("b.n") / n,
             "sketch": F.kll_sketch_merge_bigint("a.sketch", "b.sketch")}
    one = {c: F.coalesce(f"a.{c}", f"b.{c}") for c in joint}
    alone = F.col("a.n").isNull() | F.col("b.n").isNull()
    columns = {c: F.when(alone, one[c]).otherwise(joint[c]) for c in joint}
    columns |= {"low": F.least("a.low", "b.low"), "high": F.greatest("a.high", "b.high")}
    return both.select(*keys, *[columns[c].alias(c) for c in ("n", "mean", "squares", "low", "high", "sketch")])


class TableStatistics:
    """Statistics of the integer columns of accidents, vehicles and casualties, stored below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _totals(self, before: int | None = None) -> DataFrame:
        """The newest stored totals, or the newest from before a batch."""
        stored = read_if_written(self.spark, self.path, f"{TOTALS}, {SNAPSHOT} bigint, {SLOT} int")
        if stored is not None:
            known = stored if before is None else stored.where(F.col(SNAPSHOT) < before)
            last = known.agg(F.max(SNAPSHOT)).first()[0]
            if last is not None:
                return known.where((F.col(SLOT) == last % 2) & (F.col(SNAPSHOT) == last)).drop(SNAPSHOT, SLOT)
        return self.spark.createDataFrame([], TOTALS)

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Add the routed records of a micro-batch to the totals."""
        (merged(self._totals(before=batch_id), summed_up(records)).coalesce(1)
         .withColumn(SNAPSHOT, F.lit(batch_id).cast("bigint")).withColumn(SLOT, F.lit(batch_id % 2))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(SLOT).parquet(self.path))

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = True):
        """Follow a stream of lines, each delivered once."""
        use_disk_state_store(self.spark)
        return run_to_end(routed_records(lines, keep=()).writeStream.foreachBatch(self.add), checkpoint, available_now)

    def read(self) -> DataFrame:
        """Per table and column ``n``, mean, sample deviation, minimum, quartiles and maximum.

        Quartiles are values of the column with a rank that is off by less than 1% of the rows; all else is exact. A
        column without values has ``n`` 0 and nulls.
        """
        names = self.spark.createDataFrame(COLUMNS, "table_name string, column_name string")
        cuts = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("double").alias(name) for name, q in QUARTILES.items()]
        return names.join(self._totals(), ["table_name", "column_name"], "left").select(
            "table_name", "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean",
            F.when(F.col("n") > 1, F.sqrt(F.col("squares") / (F.col("n") - 1))).alias("std"),
            F.col("low").cast("double").alias("min"), *cuts, F.col("high").cast("double").alias("max"))
