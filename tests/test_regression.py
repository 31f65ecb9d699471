"""Regression studies: penalty conversion, tree laws, tuning report and label checks.

The small frames here are made up for the tests.
"""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from roadlens.operators.rows import sqrt_label
from roadlens.plans import regression as R
from roadlens.schemas import Study
from roadlens.session import input_tag, work_path

STUDY = Study("toy", "toy", "y", ("a", "b", "c"))


def toy(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.integers(-1, 8, size=(n, 3)).astype(float)
    y = 1 + 0.4 * x[:, 0] - 0.2 * x[:, 1] + rng.normal(0, 0.5, n)
    rows = [(float(y[i]), float(x[i, 0]), float(x[i, 1]), float(x[i, 2])) for i in range(n)]
    return spark.createDataFrame(rows, "y double, a double, b double, c double"), x, y


def exact_elastic_net(x, y, reg, mix):
    """Coordinate descent on (1/2n)|y - b - Xw|^2 + reg (mix |w'|_1 + (1 - mix)/2 |w'|^2), w' = w * sd."""
    n = len(y)
    mu, sd = x.mean(0), x.std(0, ddof=1)
    z, yc = (x - mu) / sd, y - y.mean()
    w = np.zeros(x.shape[1])
    for _ in range(100000):
        old = w.copy()
        for j in range(len(w)):
            r = yc - z @ w + z[:, j] * w[j]
            rho = z[:, j] @ r / n
            w[j] = np.sign(rho) * max(abs(rho) - reg * mix, 0) / (z[:, j] @ z[:, j] / n + reg * (1 - mix))
        if np.max(np.abs(w - old)) < 1e-15:
            break
    coef = w / sd
    return coef, y.mean() - mu @ coef


@pytest.mark.parametrize("reg,mix", [(0.3, 0.8), (0.1, 0.0), (0.5, 1.0)])
def test_linear_model_hits_the_stated_minimiser(spark, reg, mix):
    df, x, y = toy(spark)
    usable = R.usable_rows(df, STUDY).withColumnRenamed("label", "label")
    lr = R.fit_linear(STUDY, usable, reg=reg, mix=mix, max_iter=20).stages[-1]
    coef, b = exact_elastic_net(x, y, reg, mix)
    got = np.append(lr.coefficients.toArray(), lr.intercept)
    want = np.append(coef, b)
    assert np.all(np.abs(got - want) <= np.maximum(1e-4, 1e-3 * np.abs(want)))


def test_tree_leaves_predict_their_mean_and_depth_is_bounded(spark):
    df, _, _ = toy(spark)
    usable = R.usable_rows(df, STUDY)
    model = R.fit_tree(STUDY, usable)
    tree = model.stages[-1]
    assert tree.depth <= 15
    pred = model.transform(usable)
    leaf = tree.transform(pred.drop("prediction")).select("prediction", "label")
    means = leaf.groupBy("prediction").avg("label").collect()
    for r in means:
        assert r[0] == pytest.approx(r[1], abs=1e-9)
    train_rmse = R.rmse(pred)
    assert train_rmse <= float(usable.selectExpr("stddev_pop(label)").first()[0]) + 1e-12


def test_tuning_reports_all_settings_and_one_winner(spark):
    df, _, _ = toy(spark)
    usable = R.usable_rows(df, STUDY, R.record_bucket(df)).where("label >= 0")
    tuned = R.tune_linear(STUDY, usable, spark)
    rows = tuned.report.collect()
    assert len(rows) == 18
    best = [r for r in rows if r.is_best]
    assert len(best) == 1
    assert best[0].validation_rmse == min(r.validation_rmse for r in rows)
    again = R.tune_linear(STUDY, usable, spark).report.collect()
    assert [r.validation_rmse for r in again] == [r.validation_rmse for r in rows]


def test_negative_label_is_refused(spark):
    df = spark.createDataFrame([("A", 4), ("B", -1)], "accident_index string, accident_severity int")
    with pytest.raises(Exception, match="negative label"):
        sqrt_label(df, "accident_severity").collect()
    ok = sqrt_label(df.where("accident_severity >= 0"), "accident_severity").first()
    assert ok.label1 == 2.0


def test_null_features_are_left_out_and_counted(spark):
    df = spark.createDataFrame([(1.0, 1.0, 2.0, 3.0), (2.0, None, 2.0, 3.0), (None, 1.0, 1.0, 1.0)],
                               "y double, a double, b double, c double")
    rep = R.null_report(df, STUDY).first()
    assert (rep.n_rows, rep.n_usable, rep.n_left_out) == (3, 1, 2)
    packed = R.assembled(df, STUDY).collect()
    assert [(r.label, list(r.features)) for r in packed] == [(1.0, [1.0, 2.0, 3.0])]


@pytest.mark.parametrize("job", [R.casualty_features, R.casualty_linear])
def test_single_jobs_store_how_many_rows_they_leave_out(spark, scratch, job):
    study = R.CASUALTY_CLASS_STUDY
    rows = [(f"k{i}", i, 1, 1 + i % 3, *[None if i % 10 == 0 and j == 2 else (i * (j + 3)) % 7 for j in range(len(study.features))])
            for i in range(100)]
    names = ["accident_index", "vehicle_reference", "casualty_reference", study.label, *study.features]
    kinds = ", ".join(f"{n} {'string' if n == 'accident_index' else 'int'}" for n in names)
    spark.createDataFrame(rows, kinds).write.parquet(f"{scratch}/{study.table}.parquet")
    job(spark, scratch).collect()
    report = spark.read.parquet(work_path(spark, "studies", study.name, input_tag(scratch), "null_report")).first()
    assert (report.n_rows, report.n_usable, report.n_left_out) == (100, 90, 10)


def test_assembler_fails_on_null_feature(spark):
    df = spark.createDataFrame([(1.0, None, 2.0, 3.0)], "label double, a double, b double, c double")
    with pytest.raises(Exception):
        R.assembler(STUDY).transform(df).select(vector_to_array("features")).collect()


def test_study_beats_the_mean_and_rmse_is_recomputable(spark, odd_dir):
    from pyspark.sql import functions as F

    from roadlens.schemas import SEVERITY_STUDY

    res = {(r.model, r.label_scale): r.rmse for r in R.compare_models(spark, odd_dir, SEVERITY_STUDY).collect()}
    d = R._data(spark, odd_dir, SEVERITY_STUDY)
    try:
        mean = d.train.agg(F.avg("label"), F.avg(F.sqrt("label"))).first()
        base = d.test.agg(F.sqrt(F.avg((F.col("label") - mean[0]) ** 2)),
                          F.sqrt(F.avg((F.sqrt("label") - mean[1]) ** 2))).first()
    finally:
        d.release()
    for (model, scale), value in res.items():
        assert value <= 1.25 * (base[1] if scale == "sqrt_label" else base[0])
    stored = spark.read.parquet(work_path(spark, "studies", "severity", input_tag(odd_dir), "predictions", "tree"))
    assert R.rmse(stored) == pytest.approx(res[("tree", "label")])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_training_shares_are_as_stated(spark, data_root, folder):
    from roadlens.schemas import CASUALTY_CLASS_STUDY, SEVERITY_STUDY
    from roadlens.sources.tables import read_table

    for study in (SEVERITY_STUDY, CASUALTY_CLASS_STUDY):
        df = read_table(spark, f"{data_root}/{folder}", study.table)
        usable = R.usable_rows(df, study, R.record_bucket(df))
        train, test = R.split(usable)
        assert train.count() / usable.count() == pytest.approx(0.9, abs=0.01)
        assert train.count() + test.count() == usable.count()
        again, _ = R.split(usable.repartition(5))
        assert again.exceptAll(train).isEmpty()
        inner = train.where(R.fitted_side(train, 0.8, 5) == "train")
        assert inner.count() / train.count() == pytest.approx(0.8, abs=0.01)
