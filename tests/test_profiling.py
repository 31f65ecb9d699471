"""Profiling statistics against hand-computed and pandas results."""

import numpy as np
import pandas as pd
import pytest

from roadlens.operators import profiling
from roadlens.sources.tables import vehicle_records


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "x int")
    r = profiling.describe(df).first()
    assert r.n == 4 and r.mean == 2.5 and r.min == 1.0 and r.max == 4.0
    assert r.std == pytest.approx(1.290994, abs=1e-6)
    assert (r.p25, r.p50, r.p75) == (1.75, 2.5, 3.25)


def test_describe_all_null_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x int")
    r = profiling.describe(df).first()
    assert r.n == 0 and r.mean is None and r.std is None and r.p50 is None


def test_constant_column_has_null_correlation_and_one_bin(spark):
    df = spark.createDataFrame([(1, 5, 1), (1, 6, 2), (1, 7, 3)], "c int, y int, z int")
    r = {(x.column_a, x.column_b): x.r for x in profiling.correlations(df).collect()}
    assert r[("c", "y")] is None and r[("c", "c")] is None
    assert r[("y", "z")] == pytest.approx(1.0)
    h = profiling.histograms(profiling.joint_counts(df, ["c"]), ["c"]).collect()
    assert [(x.bin, x.n_rows) for x in h] == [(1, 3)]


def test_histogram_puts_maximum_in_last_bin(spark):
    df = spark.createDataFrame([(v,) for v in (0, 1, 5, 10, 10)], "x int")
    h = {x.bin: x.n_rows for x in profiling.histograms(profiling.joint_counts(df, ["x"]), ["x"]).collect()}
    assert h == {1: 1, 2: 1, 6: 1, 10: 2}


def test_against_pandas(spark, small_dir):
    df = vehicle_records(spark, small_dir)
    pdf = df.toPandas()
    cols = profiling.numeric_columns(df, 2)
    ours = {(r.column_a, r.column_b): r.r for r in profiling.correlations(df, cols).collect()}
    theirs = pdf[cols].astype("float64").corr()
    for a in cols:
        for b in cols:
            t = theirs.loc[a, b]
            o = ours[(a, b)]
            if pd.isna(t):
                assert o is None
            else:
                assert o == pytest.approx(t, abs=1e-9)
    d = {r.column_name: r for r in profiling.describe(df).collect()}
    desc = pdf[profiling.numeric_columns(df)].astype("float64").describe()
    for c in desc.columns:
        assert d[c].n == desc.loc["count", c]
        assert d[c].mean == pytest.approx(desc.loc["mean", c])
        assert d[c].p25 == pytest.approx(desc.loc["25%", c])
        assert d[c].p75 == pytest.approx(desc.loc["75%", c])
    nulls = {r.column_name: r.n_null for r in profiling.null_map(df).collect()}
    assert nulls == {c: int(v) for c, v in pdf.isnull().sum().items()}


def test_approximate_quartiles_are_values_near_the_rank(spark, small_dir):
    df = vehicle_records(spark, small_dir)
    approx = {r.column_name: r for r in profiling.describe(df, approximate=True).collect()}
    pdf = df.toPandas()
    for c in ("age_of_driver", "engine_capacity"):
        vals = np.sort(pdf[c].dropna().to_numpy())
        n = len(vals)
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = getattr(approx[c], name)
            assert v in set(vals)
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right") - 1
            target = q * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_quartiles_do_not_depend_on_partitioning(spark, small_dir):
    df = vehicle_records(spark, small_dir)
    one = {r.column_name: r for r in profiling.describe(df.coalesce(1)).collect()}
    many = {r.column_name: r for r in profiling.describe(df.repartition(7)).collect()}
    assert one.keys() == many.keys()
    for name, r in one.items():
        assert (r.p25, r.p50, r.p75) == (many[name].p25, many[name].p50, many[name].p75)
