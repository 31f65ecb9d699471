"""Refitting the severity tree as streamed accidents join the training set."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.fields import strict_int
from roadlens.plans.regression import fit_tree, null_report, usable_rows
from roadlens.plans.stream import ingest
from roadlens.schemas import SEVERITY_STUDY, Study
from roadlens.streaming.ingest import ORIGIN


def coded(records: DataFrame, study: Study) -> DataFrame:
    """Label and features of stored records as integers; text that is no 32-bit integer becomes NULL."""
    types = dict(records.dtypes)
    return records.select(*[strict_int(c).alias(c) if types[c] == "string" else F.col(c)
                            for c in (study.label, *study.features)])


def retrained_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the severity tree fitted before and after the feed, on the same held-out accidents.

    'initial' learns from the extract's training accidents, 'grown' also from the streamed ones. Beside the stored
    records it keeps both models, their predictions, and the number of rows left out for a missing or unreadable code.
    """
    study, store = SEVERITY_STUDY, ingest(spark, data_dir)
    grown = store.training_accidents()
    sets = {"initial": grown.where(F.col(ORIGIN) == "extract"), "grown": grown}
    held_out = usable_rows(coded(spark.read.parquet(store.path("test_accidents")), study), study)
    out = posixpath.join(store.root, "retrained")
    for name, records in sets.items():
        rows = coded(records, study)
        null_report(rows, study).write.mode("overwrite").parquet(posixpath.join(out, "null_report", f"training_set={name}"))
        train = usable_rows(rows, study).persist()
        try:
            model = fit_tree(study, train)
            model.write().overwrite().save(posixpath.join(out, "models", name))
            both = train.withColumn("side", F.lit("train")).unionByName(held_out.withColumn("side", F.lit("test")))
            (model.transform(both).select("side", "label", "prediction")
             .write.mode("overwrite").parquet(posixpath.join(out, "predictions", f"training_set={name}")))
        finally:
            train.unpersist()
    sides = ("train", "test")
    error = F.pow(F.col("label") - F.col("prediction"), 2)
    return spark.read.parquet(posixpath.join(out, "predictions")).groupBy("training_set").agg(
        *[F.count(F.when(F.col("side") == s, 1)).alias(f"n_{s}") for s in sides],
        *[F.sqrt(F.avg(F.when(F.col("side") == s, error))).alias(f"{s}_rmse") for s in sides])
