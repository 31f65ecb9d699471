"""Joining accidents to their vehicles and casualties.

The joined table pairs every vehicle of an accident with every casualty of the
same accident (vehicle_reference is deliberately not matched), carrying the
accident's severity. Both joins use the one key ``accident_index``, so Spark
hash-partitions each input once and reuses that partitioning for the second join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.operators.sampling import key_side
from roadlens.schemas import (
    ACCIDENT,
    CASUALTY,
    CASUALTY_COLUMNS,
    CASUALTY_VEHICLE_REFERENCE,
    KEY,
    LAYOUTS,
    VEHICLE,
    VEHICLE_COLUMNS,
)


def joined_columns() -> list[str]:
    """Column order of the severity join."""
    return ([KEY, "accident_severity"] + list(VEHICLE_COLUMNS[1:])
            + [CASUALTY_VEHICLE_REFERENCE] + list(CASUALTY_COLUMNS[2:]))


def join_severity(accidents: DataFrame, vehicles: DataFrame, casualties: DataFrame,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """Attach accident severity to every vehicle-casualty pair of the same accident.

    An accident with v vehicles and c casualties gives v x c rows; repeated rows
    multiply, and keys missing from any table give nothing. Keys compare as exact text.
    Columns named in ``carry`` are passed through from whichever input has them.
    """
    def extra(df: DataFrame) -> list[str]:
        return [x for x in carry if x in df.columns]

    a = accidents.select(KEY, "accident_severity", *extra(accidents))
    v = vehicles.select(*VEHICLE_COLUMNS, *extra(vehicles))
    c = casualties.select(
        KEY, F.col("vehicle_reference").alias(CASUALTY_VEHICLE_REFERENCE), *CASUALTY_COLUMNS[2:],
        *extra(casualties),
    )
    return a.join(v, KEY).join(c, KEY).select(*joined_columns(), *carry)


def join_arrivals(records: DataFrame, kind: str) -> DataFrame:
    """The rows of ``join_severity`` that newly arrived records complete, from a stream with the records of all kinds.

    The column ``kind`` tells them apart. Spark keeps one list per kind and accident in its state, so a micro-batch reads and writes one
    entry for each accident it touches, however many records that has. Each record carries the time of its micro-batch, which a
    replay repeats; rows of which no part is new were given before. A plain table is one micro-batch.
    """
    def held(name: str, *columns: str) -> Column:
        return F.collect_list(F.when(F.col(kind) == name, F.struct("at", *columns))).alias(name)

    lists = records.where(F.col(KEY).isNotNull()).withColumn("at", F.current_timestamp()).groupBy(KEY).agg(
        held(ACCIDENT.kind, "accident_severity"), held(VEHICLE.kind, *VEHICLE_COLUMNS[1:]), held(CASUALTY.kind, *CASUALTY_COLUMNS[1:]))
    rows = lists.where(" and ".join(f"size({lay.kind}) > 0" for lay in LAYOUTS))
    for lay in LAYOUTS:
        rows = rows.withColumn(lay.kind, F.explode(lay.kind))
    return rows.where(" or ".join(f"{lay.kind}.at = current_timestamp()" for lay in LAYOUTS)).select(
        KEY, "accident.accident_severity", *[f"vehicle.{c}" for c in VEHICLE_COLUMNS[1:]],
        F.col("casualty.vehicle_reference").alias(CASUALTY_VEHICLE_REFERENCE), *[f"casualty.{c}" for c in CASUALTY_COLUMNS[2:]])


def join_wide(accidents: DataFrame, vehicles: DataFrame, casualties: DataFrame) -> DataFrame:
    """The same join keeping every accident column: vehicle columns, then accident, then casualty."""
    acc_cols = [c for c in accidents.columns if c != KEY]
    v = vehicles.select(*VEHICLE_COLUMNS)
    a = accidents.select(KEY, *acc_cols)
    c = casualties.select(
        KEY, F.col("vehicle_reference").alias(CASUALTY_VEHICLE_REFERENCE), *CASUALTY_COLUMNS[2:]
    )
    return v.join(a, KEY).join(c, KEY)


def key_counts(df: DataFrame, name: str) -> DataFrame:
    """Rows per accident_index, pre-aggregated before any shuffle of the rows themselves."""
    return df.groupBy(KEY).agg(F.count(F.lit(1)).alias(name))


def pair_counts_by_key(accidents: DataFrame, vehicles: DataFrame, casualties: DataFrame) -> DataFrame:
    """Joined-row counts per (accident_index, accident_severity), without building the join.

    The join has n_a x n_v x n_c rows per key, where n_a counts the accident rows of a
    severity. Counting each table per key first (with map-side partial aggregation)
    shuffles one row per key and table instead of every record, and never
    materialises the v x c fan-out of a pile-up.
    """
    # Partitioning the accidents by key once serves both the per-(key, severity) count and
    # the join on key; keys are nearly unique, so a map-side count would save nothing.
    a = (accidents.select(KEY, "accident_severity").repartition(KEY)
         .groupBy(KEY, "accident_severity").agg(F.count(F.lit(1)).alias("n_a")))
    v = key_counts(vehicles, "n_v")
    c = key_counts(casualties, "n_c")
    return (a.join(v, KEY).join(c, KEY)
            .select(KEY, "accident_severity",
                    (F.col("n_a") * F.col("n_v") * F.col("n_c")).alias("n_pairs")))


def severity_pair_counts(accidents: DataFrame, vehicles: DataFrame, casualties: DataFrame) -> DataFrame:
    """Vehicle-casualty pairs per accident severity (NULL is a severity of its own)."""
    return (pair_counts_by_key(accidents, vehicles, casualties)
            .groupBy("accident_severity")
            .agg(F.sum("n_pairs").cast("bigint").alias("n_pairs")))


def split_sizes(accidents: DataFrame, vehicles: DataFrame, casualties: DataFrame,
                fraction: float = 0.75, seed: int = 1) -> DataFrame:
    """Sizes of the joined and accident train/test sets, both split by accident_index.

    Works on per-key counts: the joined size of a key is n_a x n_v x n_c, so the
    fan-out is never built. The four rows always appear.
    """
    a = key_counts(accidents, "n_a")
    v = key_counts(vehicles, "n_v")
    c = key_counts(casualties, "n_c")
    side = key_side(KEY, fraction, seed)
    # One row per accident key with its joined size; left joins keep accidents
    # without vehicles or casualties (joined size 0), so each table is read and
    # shuffled once for both sizes.
    per_key = (a.join(v, KEY, "left").join(c, KEY, "left")
               .select(side.alias("split"), F.col("n_a"),
                       (F.col("n_a") * F.coalesce(F.col("n_v"), F.lit(0))
                        * F.coalesce(F.col("n_c"), F.lit(0))).alias("n_j")))
    sums = per_key.agg(*[
        F.coalesce(F.sum(F.when(F.col("split") == s, F.col(n))), F.lit(0)).cast("bigint").alias(f"{t}_{s}")
        for t, n in (("joined", "n_j"), ("accident", "n_a")) for s in ("train", "test")
    ])
    return sums.selectExpr(
        "stack(4, 'joined_train', joined_train, 'joined_test', joined_test, "
        "'accident_train', accident_train, 'accident_test', accident_test) AS (dataset, n_rows)"
    )


def reconcile(accidents: DataFrame, vehicles: DataFrame, casualties: DataFrame) -> DataFrame:
    """Per ``accident_index`` of any table its different records, and whether they fit together.

    Rows equal in all columns are one record. A stray casualty names no vehicle, or one that the accident does
    not have. ``counts_agree`` compares the numbers that the accident reports with the different vehicle and casualty
    references; it is NULL without an accident record, and false if its records contradict each other.

    Each table is reduced to one row per key before the three are put together, so no row fan-out arises.
    """
    found = vehicles.select(KEY, F.col("vehicle_reference").alias("_ref")).where("_ref is not null").distinct()
    people = casualties.distinct().select(KEY, "vehicle_reference", "casualty_reference")
    own = found.withColumnRenamed(KEY, "_key").withColumn("_found", F.lit(True))
    people = people.join(own, (F.col(KEY) == F.col("_key")) & (F.col("vehicle_reference") == F.col("_ref")), "left")
    reported = ("number_of_vehicles", "number_of_casualties")
    n = F.count(F.lit(1))
    a = accidents.distinct().groupBy(KEY).agg(
        n.alias("n_accidents"),
        # The reported number if all records give the same one, otherwise NULL.
        *[F.when((F.min(c) == F.max(c)) & (F.count(c) == n), F.min(c)).alias(c) for c in reported])
    v = vehicles.distinct().groupBy(KEY).agg(n.alias("n_vehicles"), F.count_distinct("vehicle_reference").alias("_vehicles"))
    c = people.groupBy(KEY).agg(n.alias("n_casualties"), F.count(F.when(F.col("_found").isNull(), 1)).alias("n_stray_casualties"),
                                F.count_distinct("casualty_reference").alias("_people"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    agree = (F.col(reported[0]) == zero("_vehicles")) & (F.col(reported[1]) == zero("_people"))
    counts = ("n_accidents", "n_vehicles", "n_casualties", "n_stray_casualties")
    return a.join(v, KEY, "full").join(c, KEY, "full").select(
        KEY, *[zero(name).alias(name) for name in counts],
        F.when(F.col("n_accidents").isNotNull(), F.coalesce(agree, F.lit(False))).alias("counts_agree"))
