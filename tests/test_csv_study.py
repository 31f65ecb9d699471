"""The study of a caller's own CSV, on rows made up here."""

import random

import numpy as np
import pytest

from roadlens.plans.csv_study import results_path, study_csv

FEATURES = ["speed", "age"]


@pytest.fixture(scope="module")
def csv(tmp_path_factory) -> str:
    rng = random.Random(1)
    lines = ["accident_index,severity,speed,age,name"]
    for key in range(300):
        severity = rng.choice([1, 2, 3, 3, 3])
        for _ in range(rng.randint(1, 6)):
            speed = rng.choice(["", 10 * severity + rng.randint(0, 5)]) if key % 20 == 0 else 10 * severity + rng.randint(0, 5)
            lines.append(f"k{key},{severity},{speed},{rng.randint(-1, 90)},text")
    path = tmp_path_factory.mktemp("study") / "rows.csv"
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def test_errors_follow_from_the_stored_predictions(spark, csv):
    got = {(r.model, r.label_scale): (r.train_rmse, r.test_rmse) for r in study_csv(spark, csv, "severity", FEATURES).collect()}
    assert set(got) == {("tree", "label"), ("linear", "label"), ("tuned", "sqrt_label"), ("tuned", "label")}
    out = results_path(spark, csv, "severity", FEATURES)
    for (model, scale), errors in got.items():
        rows = spark.read.parquet(f"{out}/predictions/{model}").toPandas()
        target = rows.label1 if scale == "sqrt_label" else rows.label
        guess = rows.prediction ** 2 if (model, scale) == ("tuned", "label") else rows.prediction
        for side, error in zip(("train", "test"), errors, strict=True):
            here = rows.side == side
            assert np.sqrt(np.mean((target - guess)[here] ** 2)) == pytest.approx(error)
        if (model, scale) != ("tuned", "label"):
            assert errors[0] <= target[rows.side == "train"].std(ddof=0) + 1e-9
    report = spark.read.parquet(f"{out}/null_report").first()
    empty = sum(",," in line for line in open(csv))
    assert report.n_left_out == empty > 0 and report.n_usable == len(rows)
    assert spark.read.parquet(f"{out}/tuning_report").where("is_best").count() == 1


def test_no_group_is_on_both_sides(spark, csv):
    # The key itself is a feature here, so the stored sides can be compared by group.
    text = open(csv).read().replace("\nk", "\n")
    path = csv.replace("rows", "numbered")
    with open(path, "w") as file:
        file.write(text)
    study_csv(spark, path, "severity", ["age", "accident_index"]).collect()
    lines = [line.split(",") for line in text.splitlines()[1:]]
    rows = spark.read.parquet(f"{results_path(spark, path, 'severity', ['age', 'accident_index'])}/predictions/linear")
    sides = {r.side: r.n for r in rows.groupBy("side").agg({"*": "count"}).toDF("side", "n").collect()}
    from roadlens.operators.sampling import key_side
    keys = spark.createDataFrame([(line[0],) for line in lines], "accident_index string")
    want = {r.side: r["count"] for r in keys.select(key_side().alias("side")).groupBy("side").count().collect()}
    assert sides == want and len(want) == 2


@pytest.mark.parametrize(("label", "features"), [("none", FEATURES), ("severity", ["speed", "none"]), ("severity", ["name"])])
def test_unknown_columns_and_text_are_refused(spark, csv, label, features):
    with pytest.raises(ValueError, match="none|name"):
        study_csv(spark, csv, label, features)


def test_a_negative_label_is_refused(spark, csv):
    with pytest.raises(Exception, match="negative label"):
        study_csv(spark, csv, "age", ["severity"])
