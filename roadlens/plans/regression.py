"""Regression studies: predict a coded outcome from coded conditions with ``pyspark.ml``.

A study takes the rows whose label and features are all present, splits them
90/10 by a seeded row hash (repeatable under any partitioning), and fits

* a regression tree (variance impurity, depth at most 15, 64 bins, at least ten
  training rows per leaf),
* an elastic-net linear model (penalty 0.3, mixing 0.8, at most 20 iterations),
* the same linear model tuned over 18 settings on the square-root label, choosing
  by RMSE on a fixed 80/20 division of the training rows and refitting the winner.

Codes, including -1, are used as plain numbers.

The elastic-net penalty is stated on coefficients of features scaled to unit
sample standard deviation: ``reg * (mix * |w'|_1 + (1 - mix) / 2 * |w'|_2^2)``.
Spark's solver scales its L2 term by the label's standard deviation and uses
population deviations, so :func:`spark_penalty` converts the stated penalty into
the equivalent Spark settings for the rows being fitted.
"""

from __future__ import annotations

import math
import posixpath
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.schemas import (
    CASUALTY_CLASS_STUDY,
    SEVERITY_STUDY,
    TUNING_ELASTIC_NET,
    TUNING_MAX_ITER,
    TUNING_REG,
    Study,
)
from roadlens.session import input_tag, run_jobs, work_path
from roadlens.sources.tables import read_table

SPLIT_SEED = 12
TRAIN_FRACTION = 0.9
VALIDATION_SEED = 7
VALIDATION_TRAIN_RATIO = 0.8
TREE_DEPTH = 15
TREE_BINS = 64
TREE_SEED = 12
# Fewest training rows a tree node may hold. With single-row leaves a depth-15 tree
# memorises noise on small inputs and predicts held-out rows worse than the mean does;
# ten rows per leaf keeps held-out error below that of the mean at every input size.
TREE_MIN_ROWS = 10
LINEAR_REG = 0.3
# Records are divided by buckets of their key.
RECORD_KEYS = ("accident_index", "vehicle_reference", "casualty_reference")
BUCKET, BUCKETS = "record_bucket", 1 << 16
LINEAR_MIX = 0.8
LINEAR_ITER = 20
# Tuning fits run side by side as concurrent Spark jobs, at most this many at once.
TUNING_PARALLELISM = 6


# ----------------------------------------------------------------------------- data


def usable_rows(df: DataFrame, study: Study, *more: Column) -> DataFrame:
    """Label and features as DOUBLE, and ``more``, keeping only rows where label and features are present."""
    cols = [study.label, *study.features]
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return df.where(present).select(
        F.col(study.label).cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in study.features], *more,
    )


def record_bucket(df: DataFrame) -> Column:
    """One of ``BUCKETS`` buckets for a record, by a hash of its key.

    Many records have the same label and features, so a hash of those would send them all to one side.
    """
    keys = [c for c in RECORD_KEYS if c in df.columns]
    return F.pmod(F.xxhash64(*(keys or df.columns)), F.lit(BUCKETS)).alias(BUCKET)


def fitted_side(df: DataFrame, fraction: float, seed: int) -> Column:
    """'train' or 'test' per bucket, cut where the share of training rows comes nearest to ``fraction``.

    At most ``BUCKETS`` counts reach the driver, however many rows there are.
    """
    place = F.pmod(F.xxhash64(F.lit(seed), F.col(BUCKET)), F.lit(1 << 31))
    counts = df.groupBy(place.alias("place")).agg(F.count(F.lit(1)).alias("n")).orderBy("place").collect()
    total = sum(r.n for r in counts)
    cut, best, seen = -1, fraction * total, 0
    for row in counts:
        seen += row.n
        if abs(seen - fraction * total) < best:
            cut, best = row.place, abs(seen - fraction * total)
    return F.when(place <= cut, "train").otherwise("test")


def null_report(df: DataFrame, study: Study) -> DataFrame:
    """Rows read, rows usable and rows left out because a label or feature is NULL."""
    present = F.lit(True)
    for c in [study.label, *study.features]:
        present = present & F.col(c).isNotNull()
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.count(F.when(present, 1)).alias("n_usable")).select(
        F.lit(study.name).alias("study"), "n_rows", "n_usable",
        (F.col("n_rows") - F.col("n_usable")).alias("n_left_out"))


def assembler(study: Study) -> VectorAssembler:
    """Packs the study's features, in order, into ``features``; a NULL feature is an error."""
    return VectorAssembler(inputCols=list(study.features), outputCol="features", handleInvalid="error")


def assembled(df: DataFrame, study: Study) -> DataFrame:
    """One row per usable row: ``label`` and ``features`` as an array of DOUBLE."""
    v = assembler(study).transform(usable_rows(df, study))
    return v.select("label", vector_to_array("features").alias("features"))


def split(usable: DataFrame, fraction: float = TRAIN_FRACTION,
          seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """90/10 train/test division of rows that carry their :func:`record_bucket`."""
    side = fitted_side(usable, fraction, seed)
    return usable.where(side == "train"), usable.where(side == "test")


@dataclass
class StudyData:
    """Usable rows of a study, split and cached for the repeated passes of model fitting."""

    study: Study
    train: DataFrame
    test: DataFrame

    def release(self) -> None:
        self.train.unpersist()
        self.test.unpersist()


def prepare(df: DataFrame, study: Study) -> StudyData:
    usable = usable_rows(df, study, record_bucket(df))
    train, test = split(usable)
    level = StorageLevel.MEMORY_AND_DISK
    return StudyData(study, train.persist(level), test.persist(level))


# ----------------------------------------------------------------------------- models


def rmse(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    """Root mean squared error, as one distributed aggregate."""
    return RegressionEvaluator(labelCol=label, predictionCol=prediction,
                               metricName="rmse").evaluate(predictions)


def fit_tree(study: Study, train: DataFrame):
    """Pipeline of the assembler and a regression tree (variance impurity, depth 15, 64 bins)."""
    tree = DecisionTreeRegressor(labelCol="label", featuresCol="features", maxDepth=TREE_DEPTH,
                                 maxBins=TREE_BINS, impurity="variance",
                                 minInstancesPerNode=TREE_MIN_ROWS, seed=TREE_SEED)
    return Pipeline(stages=[assembler(study), tree]).fit(train)


def spark_penalty(reg: float, mix: float, label_std: float, n: int) -> tuple[float, float]:
    """Spark (regParam, elasticNetParam) equal to the stated elastic-net penalty.

    The stated L1 weight is ``reg * mix`` and the L2 weight ``reg * (1 - mix)``, both
    on coefficients scaled by sample deviations. Spark penalises coefficients scaled by
    population deviations (a factor ``c = sqrt(n / (n - 1))`` smaller) and divides its
    L2 weight by the label's population deviation.
    """
    c = math.sqrt(n / (n - 1)) if n > 1 else 1.0
    l1 = reg * mix * c
    l2 = reg * (1.0 - mix) * c * c * (label_std if label_std > 0 else 1.0)
    total = l1 + l2
    return total, (l1 / total if total > 0 else 0.0)


def _label_stats(df: DataFrame, label: str) -> tuple[float, int]:
    row = df.agg(F.stddev_pop(label), F.count(F.lit(1))).first()
    return float(row[0] or 0.0), int(row[1])


def linear_model(label: str, reg: float, mix: float, max_iter: int, label_std: float,
                 n: int) -> LinearRegression:
    s_reg, s_mix = spark_penalty(reg, mix, label_std, n)
    return LinearRegression(featuresCol="features", labelCol=label, fitIntercept=True,
                            standardization=True, solver="normal", maxIter=max_iter,
                            regParam=s_reg, elasticNetParam=s_mix)


def fit_linear(study: Study, train: DataFrame, reg: float = LINEAR_REG, mix: float = LINEAR_MIX,
               max_iter: int = LINEAR_ITER):
    """Pipeline of the assembler and the elastic-net linear model on ``label``."""
    std, n = _label_stats(train, "label")
    return Pipeline(stages=[assembler(study), linear_model("label", reg, mix, max_iter, std, n)]).fit(train)


def sqrt_stage() -> SQLTransformer:
    """Adds ``label1``, the square root of ``label``; a negative label fails the job."""
    return SQLTransformer(statement=(
        "SELECT *, CASE WHEN label < 0 THEN raise_error('negative label for square root') "
        "ELSE SQRT(label) END AS label1 FROM __THIS__"))


def tuning_grid() -> list[tuple[float, float, int]]:
    return [(m, r, it) for m in TUNING_ELASTIC_NET for r in TUNING_REG for it in TUNING_MAX_ITER]


@dataclass
class Tuned:
    report: DataFrame
    model: object
    best: tuple[float, float, int]
    best_rmse: float


def tune_linear(study: Study, train: DataFrame, spark: SparkSession) -> Tuned:
    """Fit every setting on 80% of ``train``, score on the other 20% by RMSE of ``label1``.

    The division is a seeded row hash, the same for all settings; the lowest RMSE wins
    and is refit on all of ``train``.
    """
    prep = Pipeline(stages=[assembler(study), sqrt_stage()]).fit(train)
    rows = prep.transform(train).select("features", "label", "label1", BUCKET)
    with_side = rows.withColumn("_side", fitted_side(rows, VALIDATION_TRAIN_RATIO, VALIDATION_SEED))
    level = StorageLevel.MEMORY_AND_DISK
    fit_part = with_side.where(F.col("_side") == "train").drop("_side").persist(level)
    val_part = with_side.where(F.col("_side") == "test").drop("_side").persist(level)
    grid = tuning_grid()
    try:
        std, n = _label_stats(fit_part, "label1")

        def fitter(mix: float, reg: float, it: int):
            return lambda: linear_model("label1", reg, mix, it, std, n).fit(fit_part)

        # The settings are independent fits over the same cached rows: run them as
        # concurrent jobs, then score every model in one pass over the validation rows.
        models = run_jobs(*[fitter(*g) for g in grid], max_workers=TUNING_PARALLELISM)
        scored = val_part
        for i, model in enumerate(models):
            scored = model.copy({model.predictionCol: f"p{i}"}).transform(scored)
        errors = scored.agg(*[F.sqrt(F.avg((F.col("label1") - F.col(f"p{i}")) ** 2)).alias(f"e{i}")
                              for i in range(len(models))]).first()
        results = [(mix, reg, it, float(errors[i])) for i, (mix, reg, it) in enumerate(grid)]
    finally:
        fit_part.unpersist()
        val_part.unpersist()
    best = min(results, key=lambda r: r[3])
    std_all, n_all = _label_stats(rows, "label1")
    final = Pipeline(stages=[assembler(study), sqrt_stage(),
                             linear_model("label1", best[1], best[0], best[2], std_all, n_all)]).fit(train)
    report = spark.createDataFrame(
        [(float(m), float(r), int(it), float(s), (m, r, it) == best[:3]) for m, r, it, s in results],
        "elastic_net_param double, reg_param double, max_iter int, validation_rmse double, is_best boolean",
    )
    return Tuned(report, final, best[:3], best[3])


# ----------------------------------------------------------------------------- jobs


def _records(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    """The study's table; how many of its rows are left out for a NULL is stored beside the study's results."""
    df = read_table(spark, data_dir, study.table)
    null_report(df, study).write.mode("overwrite").parquet(work_path(spark, "studies", study.name, input_tag(data_dir), "null_report"))
    return df


def _data(spark: SparkSession, data_dir: str, study: Study) -> StudyData:
    return prepare(_records(spark, data_dir, study), study)


def tree_path(spark: SparkSession, data_dir: str, study: Study) -> str:
    """Where the study's fitted regression tree is stored."""
    return work_path(spark, "studies", study.name, input_tag(data_dir), "tree_model")


def tree_summary(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    """Fit the regression tree, store it, and report depth, leaves and train/test RMSE."""
    d = _data(spark, data_dir, study)
    try:
        model = fit_tree(study, d.train)
        model.write().overwrite().save(tree_path(spark, data_dir, study))
        tree = model.stages[-1]
        train_rmse = rmse(model.transform(d.train))
        test_rmse = rmse(model.transform(d.test))
    finally:
        d.release()
    return spark.createDataFrame(
        [(int(tree.depth), int((tree.numNodes + 1) // 2), float(train_rmse), float(test_rmse))],
        "depth int, n_leaves int, train_rmse double, test_rmse double")


def linear_coefficients(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    """Fit the elastic-net model and report each feature's coefficient and the intercept."""
    d = _data(spark, data_dir, study)
    try:
        lr = fit_linear(study, d.train).stages[-1]
    finally:
        d.release()
    rows = [(name, float(w)) for name, w in zip(study.features, lr.coefficients.toArray())]
    rows.append(("intercept", float(lr.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def _tuned_scores(tuned: Tuned, test: DataFrame) -> tuple[DataFrame, float, float]:
    pred = tuned.model.transform(test)
    on_sqrt = rmse(pred, label="label1")
    on_label = rmse(pred.withColumn("prediction_squared", F.col("prediction") * F.col("prediction")),
                    prediction="prediction_squared")
    return pred, on_sqrt, on_label


def tuned_linear(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    """Tune the linear model on the square-root label and score the winner on held-out rows."""
    d = _data(spark, data_dir, study)
    try:
        tuned = tune_linear(study, d.train, spark)
        _, on_sqrt, on_label = _tuned_scores(tuned, d.test)
    finally:
        d.release()
    mix, reg, it = tuned.best
    return spark.createDataFrame(
        [(float(mix), float(reg), int(it), float(tuned.best_rmse), float(on_sqrt), float(on_label))],
        "elastic_net_param double, reg_param double, max_iter int, validation_rmse double, "
        "test_rmse_sqrt double, test_rmse_label double")


def tuning_report(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    """Every tuning setting with its validation RMSE and the winner marked."""
    d = _data(spark, data_dir, study)
    try:
        report = tune_linear(study, d.train, spark).report
    finally:
        d.release()
    return report


def compare_models(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    """Run the whole study; store predictions, the tuning report and the NULL report.

    Returns test RMSE per (model, label_scale): tree and linear on the label, the
    tuned model on the square-root label and, with predictions squared, on the label.
    """
    out = work_path(spark, "studies", study.name, input_tag(data_dir))
    d = _data(spark, data_dir, study)
    try:
        tree, lin, tuned = run_jobs(lambda: fit_tree(study, d.train), lambda: fit_linear(study, d.train),
                                    lambda: tune_linear(study, d.train, spark))
        tuned_pred = tuned.model.transform(d.test).select(
            "label", "label1", "prediction", (F.col("prediction") * F.col("prediction")).alias("prediction_squared"))
        preds = {
            "tree": tree.transform(d.test).select("label", "prediction"),
            "linear": lin.transform(d.test).select("label", "prediction"),
            "tuned": tuned_pred,
        }
        paths = {name: posixpath.join(out, "predictions", name) for name in preds}

        def writer(name: str):
            return lambda: preds[name].write.mode("overwrite").parquet(paths[name])

        run_jobs(lambda: tuned.report.write.mode("overwrite").parquet(posixpath.join(out, "tuning_report")),
                 *[writer(name) for name in preds])
    finally:
        d.release()
    # Every RMSE is computed from the stored predictions.
    stored = {name: spark.read.parquet(p) for name, p in paths.items()}
    rows = [("tree", "label", rmse(stored["tree"])), ("linear", "label", rmse(stored["linear"])),
            ("tuned", "sqrt_label", rmse(stored["tuned"], label="label1")),
            ("tuned", "label", rmse(stored["tuned"], prediction="prediction_squared"))]
    return spark.createDataFrame([(m, s, float(v)) for m, s, v in rows],
                                 "model string, label_scale string, rmse double")


def severity_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident severity study: test RMSE of the tree, linear and tuned linear models."""
    return compare_models(spark, data_dir, SEVERITY_STUDY)


def casualty_class_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casualty class study: test RMSE of the tree, linear and tuned linear models."""
    return compare_models(spark, data_dir, CASUALTY_CLASS_STUDY)


def severity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity label and its 16 features packed per usable accident row."""
    return assembled(_records(spark, data_dir, SEVERITY_STUDY), SEVERITY_STUDY)


def casualty_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casualty-class label and its 5 features packed per usable casualty row."""
    return assembled(_records(spark, data_dir, CASUALTY_CLASS_STUDY), CASUALTY_CLASS_STUDY)


def severity_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-15 regression tree for accident severity: depth, leaves, train and test RMSE."""
    return tree_summary(spark, data_dir, SEVERITY_STUDY)


def casualty_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-15 regression tree for casualty class: depth, leaves, train and test RMSE."""
    return tree_summary(spark, data_dir, CASUALTY_CLASS_STUDY)


def severity_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net coefficients for accident severity."""
    return linear_coefficients(spark, data_dir, SEVERITY_STUDY)


def casualty_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net coefficients for casualty class."""
    return linear_coefficients(spark, data_dir, CASUALTY_CLASS_STUDY)


def severity_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned linear model for accident severity on the square-root label."""
    return tuned_linear(spark, data_dir, SEVERITY_STUDY)


def casualty_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned linear model for casualty class on the square-root label."""
    return tuned_linear(spark, data_dir, CASUALTY_CLASS_STUDY)


def severity_tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 18 tuning settings for accident severity with validation RMSE and the winner."""
    return tuning_report(spark, data_dir, SEVERITY_STUDY)


def casualty_tuning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 18 tuning settings for casualty class with validation RMSE and the winner."""
    return tuning_report(spark, data_dir, CASUALTY_CLASS_STUDY)
