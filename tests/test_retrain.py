"""Refitting on the grown training set, and the row split behind the studies."""

import duckdb
import numpy as np

from roadlens.plans import retrain, stream, tables


def test_retraining_keeps_the_held_out_rows_and_its_errors_can_be_recomputed(spark, small_dir):
    got = {r.training_set: r for r in retrain.retrained_severity(spark, small_dir).collect()}
    assert set(got) == {"initial", "grown"}
    assert got["initial"].n_test == got["grown"].n_test > 0
    assert got["grown"].n_train > got["initial"].n_train > 0
    root = stream.ingest(spark, small_dir).path("retrained")
    for name, row in got.items():
        rows = duckdb.sql(f"SELECT side, label, prediction FROM '{root}/predictions/training_set={name}/*.parquet'").df()
        for side, n, rmse in (("train", row.n_train, row.train_rmse), ("test", row.n_test, row.test_rmse)):
            part = rows[rows.side == side]
            assert len(part) == n
            assert np.isclose(np.sqrt(np.mean((part.label - part.prediction) ** 2)), rmse)
        assert row.train_rmse <= rows[rows.side == "train"].label.std(ddof=0) + 1e-9


def test_modelling_rows_keep_every_row_and_column(spark, odd_dir):
    rows = tables.modelling_rows(spark, odd_dir)
    source = spark.read.parquet(f"{odd_dir}/accident_records.parquet")
    assert rows.drop("split").exceptAll(source).isEmpty() and rows.count() == source.count()
    again = tables.modelling_rows(spark, odd_dir).repartition(7, "date")
    assert again.exceptAll(rows).isEmpty()
    share = rows.where("split = 'train'").count() / rows.count()
    assert abs(share - 0.9) <= 3 / rows.count() ** 0.5
