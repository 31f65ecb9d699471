"""A regression study on a caller's own header CSV, divided by groups of rows.

The rows of one group, such as all vehicle-casualty pairs of an accident, have much in common. So whole groups go to the
training or the test side, and also to one side when settings are tuned; else the errors would look too small.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.operators.sampling import key_side
from roadlens.plans.regression import BUCKET, BUCKETS, fit_linear, fit_tree, null_report, tune_linear, usable_rows
from roadlens.schemas import KEY, Study
from roadlens.session import input_tag, run_jobs, work_path
from roadlens.sources.csv import read_csv_inferred


def read_study_rows(spark: SparkSession, path: str, label: str, features: Sequence[str], group: str) -> DataFrame:
    """The rows of a header CSV with inferred types.

    Fails if the file lacks one of the named columns, or if the label or a feature is no number.
    """
    rows = read_csv_inferred(spark, path)
    missing = [c for c in (label, *features, group) if c not in rows.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    text = [c for c in (label, *features) if not isinstance(rows.schema[c].dataType, T.NumericType)]
    if text:
        raise ValueError(f"not a column of numbers: {', '.join(text)}")
    return rows


def study_csv(spark: SparkSession, path: str, label: str, features: Sequence[str], *, group: str = KEY,
              fraction: float = 0.75, seed: int = 1) -> DataFrame:
    """Fit the tree, the linear model and the tuned linear model, and compare their errors on both sides.

    Returns ``(model, label_scale, train_rmse, test_rmse)``. The tuned model predicts the square root of the label; its
    row for the label itself squares the predictions. A negative label fails the job. Rows with a null label or feature are left out
    and counted. Predictions, the tuning report and these counts are stored below :func:`results_path`.
    """
    rows = read_study_rows(spark, path, label, features, group)
    study = Study("csv", path, label, tuple(features))
    out = results_path(spark, path, label, features)
    bucket = F.pmod(F.xxhash64(F.col(group)), F.lit(BUCKETS)).alias(BUCKET)
    usable = usable_rows(rows, study, bucket, key_side(group, fraction, seed).alias("_side")).persist(StorageLevel.MEMORY_AND_DISK)
    train = usable.where("_side = 'train'").drop("_side")
    try:
        tree, linear, tuned = run_jobs(lambda: fit_tree(study, train), lambda: fit_linear(study, train),
                                       lambda: tune_linear(study, train, spark))
        scored = {
            "tree": tree.transform(usable).select("_side", "label", "prediction"),
            "linear": linear.transform(usable).select("_side", "label", "prediction"),
            "tuned": tuned.model.transform(usable).select("_side", "label", "label1", "prediction"),
        }

        def stored(df: DataFrame, *name: str):
            return lambda: df.withColumnsRenamed({"_side": "side"}).write.mode("overwrite").parquet(posixpath.join(out, *name))

        run_jobs(stored(null_report(rows, study), "null_report"), stored(tuned.report, "tuning_report"),
                 *[stored(df, "predictions", name) for name, df in scored.items()])
    finally:
        usable.unpersist()

    # Every error is computed from the stored predictions.
    def errors(model: str, scale: str, target: str, guess: str) -> DataFrame:
        wrong = F.pow(F.expr(target) - F.expr(guess), 2)
        sides = [F.sqrt(F.avg(F.when(F.col("side") == s, wrong))).alias(f"{s}_rmse") for s in ("train", "test")]
        return spark.read.parquet(posixpath.join(out, "predictions", model)).agg(*sides).select(
            F.lit(model).alias("model"), F.lit(scale).alias("label_scale"), "train_rmse", "test_rmse")

    return (errors("tree", "label", "label", "prediction").unionByName(errors("linear", "label", "label", "prediction"))
            .unionByName(errors("tuned", "sqrt_label", "label1", "prediction"))
            .unionByName(errors("tuned", "label", "label", "prediction * prediction")))


def results_path(spark: SparkSession, path: str, label: str, features: Sequence[str]) -> str:
    """Where a study of these columns of a file stores its results."""
    return work_path(spark, "studies", f"csv-{input_tag(path, label, *features)}")
