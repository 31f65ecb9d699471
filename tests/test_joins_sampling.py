"""The severity join, its pre-aggregated counts and the deterministic splits.

Records here are made up for the tests.
"""

import math

from pyspark.sql import functions as F

from roadlens.operators import joins, sampling
from roadlens.operators.association import cramers_v
from roadlens.schemas import ACCIDENT_COLUMNS, CASUALTY_COLUMNS, VEHICLE_COLUMNS
from roadlens.sources.tables import accident_records, casualty_records, vehicle_records


def table(spark, columns, rows):
    cols = ", ".join(f"{c} {'string' if c == 'accident_index' else 'int'}" for c in columns)
    full = [tuple(r.get(c) for c in columns) for r in rows]
    return spark.createDataFrame(full, cols)


def test_two_vehicles_three_casualties_give_six_rows(spark):
    a = table(spark, ["accident_index", "accident_severity"], [{"accident_index": "A", "accident_severity": 2},
                                                               {"accident_index": "B", "accident_severity": 3}])
    v = table(spark, VEHICLE_COLUMNS, [{"accident_index": "A", "vehicle_reference": i} for i in (1, 2)]
              + [{"accident_index": "C", "vehicle_reference": 1}])
    c = table(spark, CASUALTY_COLUMNS, [{"accident_index": "A", "vehicle_reference": 1, "casualty_reference": i}
                                        for i in (1, 2, 3)])
    j = joins.join_severity(a, v, c)
    assert j.count() == 6
    assert len(j.columns) == 39 and len(set(j.columns)) == 39
    assert "casualty_vehicle_reference" in j.columns
    pairs = {r.accident_severity: r.n_pairs for r in joins.severity_pair_counts(a, v, c).collect()}
    assert pairs == {2: 6}


def test_keys_compare_as_exact_text(spark):
    a = table(spark, ["accident_index", "accident_severity"], [{"accident_index": "a1", "accident_severity": 1}])
    v = table(spark, VEHICLE_COLUMNS, [{"accident_index": "A1"}, {"accident_index": "a1 "}])
    c = table(spark, CASUALTY_COLUMNS, [{"accident_index": "a1"}])
    assert joins.join_severity(a, v, c).count() == 0


def test_pre_aggregated_counts_equal_the_join(spark, small_dir):
    a, v, c = (accident_records(spark, small_dir), vehicle_records(spark, small_dir),
               casualty_records(spark, small_dir))
    brute = {r[0]: r[1] for r in joins.join_severity(a, v, c).groupBy("accident_severity").count().collect()}
    fast = {r.accident_severity: r.n_pairs for r in joins.severity_pair_counts(a, v, c).collect()}
    assert brute == fast
    sizes = {r.dataset: r.n_rows for r in joins.split_sizes(a, v, c).collect()}
    assert sizes["joined_train"] + sizes["joined_test"] == joins.join_severity(a, v, c).count()
    assert sizes["accident_train"] + sizes["accident_test"] == a.count()


def test_key_split_is_disjoint_complete_and_stable(spark, small_dir):
    a = accident_records(spark, small_dir)
    train, test = sampling.split_by_key(a)
    keys_tr = {r[0] for r in train.select("accident_index").distinct().collect()}
    keys_te = {r[0] for r in test.select("accident_index").distinct().collect()}
    assert not keys_tr & keys_te
    assert train.count() + test.count() == a.count()
    k = len(keys_tr | keys_te)
    assert abs(len(keys_tr) / k - 0.75) <= max(0.01, 3 / math.sqrt(k))
    tr2, _ = sampling.split_by_key(a.repartition(7, "date"))
    assert {r[0] for r in tr2.select("accident_index").distinct().collect()} == keys_tr


def test_row_split_is_repeatable_under_repartitioning(spark, small_dir):
    a = accident_records(spark, small_dir)
    tr, te = sampling.split_rows(a, 0.9, 12)
    n = a.count()
    assert tr.count() + te.count() == n
    assert abs(tr.count() / n - 0.9) <= max(0.01, 3 / math.sqrt(n))
    tr2, _ = sampling.split_rows(a.repartition(5), 0.9, 12)
    key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ACCIDENT_COLUMNS])
    assert (sorted(r[0] for r in tr.select(key).collect()) == sorted(r[0] for r in tr2.select(key).collect()))


def test_strata_give_the_asked_number_of_rows_in_any_partitioning(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/accident_records.parquet")
    sizes = {r.accident_severity: r["count"] for r in rows.where("accident_severity is not null").groupBy("accident_severity").count().collect()}
    for asked in (None, 1, 40, 10**6):
        drawn = sampling.sample_per_stratum(rows, "accident_severity", asked)
        got = {r.accident_severity: r["count"] for r in drawn.groupBy("accident_severity").count().collect()}
        assert got == {k: min(n, asked or min(sizes.values())) for k, n in sizes.items()}
        assert drawn.exceptAll(rows).isEmpty() and drawn.columns == rows.columns
        again = sampling.sample_per_stratum(rows.repartition(7, "date"), "accident_severity", asked)
        assert drawn.exceptAll(again).isEmpty()
    other = sampling.sample_per_stratum(rows, "accident_severity", 40, seed=2)
    assert not other.exceptAll(sampling.sample_per_stratum(rows, "accident_severity", 40)).isEmpty()


def test_many_equal_rows_are_drawn_in_proportion(spark):
    # Two thirds of a stratum are one row, made up for the test.
    same = spark.range(4000).select(F.lit("x").alias("s"), F.lit(0).cast("long").alias("v"))
    rows = same.union(spark.range(1, 2001).select(F.lit("x").alias("s"), F.col("id").alias("v")))
    drawn = sampling.sample_per_stratum(rows, "s", 1500)
    assert drawn.count() == 1500 and abs(drawn.where("v = 0").count() - 1000) < 100


def test_association_ignores_names_and_finds_nothing_in_noise(spark):
    rows = spark.range(6000).select(
        (F.col("id") % 3).alias("s"), (F.col("id") % 3 * 7 + 1).alias("same"), F.pmod(F.xxhash64("id"), F.lit(5)).alias("noise"),
        F.lit(1).alias("fixed"), F.lit(None).cast("int").alias("none"))
    got = {r.column_name: (r.n_rows, r.cramers_v) for r in cramers_v(rows, ["same", "noise", "fixed", "none"], "s").collect()}
    assert got["same"][1] > 0.9999 and got["noise"][1] < 0.05
    assert got["fixed"] == (6000, None) and got["none"] == (0, None)
