"""Jobs over the analysis extract: joins, splits, previews and counter keys.

Each job takes the session and the folder holding the tables and returns a DataFrame.
Jobs that must keep their sets (the splits) write them below the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.fields import counter_key
from roadlens.operators import association, joins, rows, sampling
from roadlens.plans import sql_fragments as sql
from roadlens.schemas import ACCIDENT_COLUMNS, CASUALTY_COLUMNS, KEY, SEVERITY_STUDY, VEHICLE_COLUMNS
from roadlens.session import input_tag, work_path
from roadlens.sources.csv import inferred_types, read_csv_inferred, write_header_csv
from roadlens.sources.tables import accident_records, casualty_records, vehicle_records

SPLIT_FRACTION = 0.75
SPLIT_SEED = 1


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (accident_records(spark, data_dir), vehicle_records(spark, data_dir),
            casualty_records(spark, data_dir))


def severity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident severity attached to every vehicle-casualty pair of the same accident."""
    return joins.join_severity(*_tables(spark, data_dir))


def wide_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle-casualty pair of an accident with all the accident's columns."""
    return joins.join_wide(*_tables(spark, data_dir))


def severity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle-casualty pairs per accident severity."""
    return joins.severity_pair_counts(*_tables(spark, data_dir))


def dataset_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test sizes of the joined table and of the accident table under the 75/25 split."""
    return joins.split_sizes(*_tables(spark, data_dir), SPLIT_FRACTION, SPLIT_SEED)


def _store_split(df: DataFrame, path: str, fraction: float, seed: int) -> DataFrame:
    """Write ``df`` with its side as a partition column; return the stored table."""
    (sampling.with_key_side(df, fraction, seed)
     .write.mode("overwrite").partitionBy("split").parquet(path))
    return df.sparkSession.read.parquet(path)


def sampled_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident rows split 75/25 by accident; stores both sets, reports rows per key and side."""
    stored = _store_split(accident_records(spark, data_dir), work_path(spark, "samples", "accidents", input_tag(data_dir)),
                          SPLIT_FRACTION, SPLIT_SEED)
    return stored.groupBy(KEY, "split").agg(F.count(F.lit(1)).alias("n_rows"))


def sampled_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined severity rows split 75/25 by accident; stores both sets, reports rows per key and side."""
    stored = _store_split(joins.join_severity(*_tables(spark, data_dir)),
                          work_path(spark, "samples", "joined", input_tag(data_dir)), SPLIT_FRACTION, SPLIT_SEED)
    return stored.groupBy(KEY, "split").agg(F.count(F.lit(1)).alias("n_rows"))


def modelling_rows(spark: SparkSession, data_dir: str, seed: int = 12) -> DataFrame:
    """Every accident row with its side of the 90/10 modelling split, by a seeded hash of the row."""
    df = accident_records(spark, data_dir)
    return df.withColumn("split", sampling.row_side(df, 0.9, seed))


def modelling_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident rows per side of the 90/10 modelling split."""
    return modelling_rows(spark, data_dir).groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))


def balanced_severity(spark: SparkSession, data_dir: str, rows: int | None = None, seed: int = 1) -> DataFrame:
    """Equally many accidents of every severity, by default as many as the rarest one has."""
    return sampling.sample_per_stratum(accident_records(spark, data_dir), "accident_severity", rows, seed)


def severity_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each coded condition, vehicle and casualty attribute goes with the severity of the accident."""
    accidents, vehicles, casualties = _tables(spark, data_dir)
    label, keys = SEVERITY_STUDY.label, {KEY, "vehicle_reference", "casualty_reference", "casualty_severity"}
    severity = accidents.where(F.col(label).isNotNull()).select(KEY, label)
    found = association.cramers_v(accidents, SEVERITY_STUDY.features, label).withColumn("table_name", F.lit("accidents"))
    for name, part in ("vehicles", vehicles), ("casualties", casualties):
        columns = [c for c in part.columns if c not in keys]
        found = found.unionByName(association.cramers_v(part.join(severity, KEY), columns, label).withColumn("table_name", F.lit(name)))
    return found.select("table_name", "column_name", "n_rows", "cramers_v")


def reconciled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the vehicles and casualties of each accident exist, belong together and match its reported numbers."""
    return joins.reconcile(*_tables(spark, data_dir))


def accident_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five accident rows in key order, ranked 1 to 5."""
    return rows.preview_rows(accident_records(spark, data_dir), 5)


def first_accident(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accident row with the smallest accident_index."""
    return rows.first_by_key(accident_records(spark, data_dir))


def severity_sqrt_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident severity as ``label`` with its square root as ``label1``."""
    return rows.sqrt_label(accident_records(spark, data_dir), "accident_severity", keep=(KEY,))


def road_speed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident records per '<road_type>_<speed_limit>' key."""
    a = accident_records(spark, data_dir)
    return (a.select(counter_key("road_type", "speed_limit").alias("counter_key"))
            .groupBy("counter_key").agg(F.count(F.lit(1)).alias("n_accidents")))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accident table as header CSV, read it back with inference, report each column's type.

    Fails when the read-back row count differs from the table's.
    """
    df = accident_records(spark, data_dir)
    path = work_path(spark, "csv", "accidents", input_tag(data_dir))
    write_header_csv(df, path)
    back = read_csv_inferred(spark, path)
    n_in, n_back = df.count(), back.count()
    if n_in != n_back:
        raise RuntimeError(f"CSV round trip changed the row count: {n_in} -> {n_back}")
    return inferred_types(back)


# DuckDB SQL stating what the jobs above return, over the same tables registered as
# views under their names. Tests compare each job with its statement.

SEVERITY_JOIN_SQL = sql.joined("accident_records", "vehicle_records", "casualty_records")

WIDE_JOIN_SQL = (
    "SELECT v.accident_index, "
    + ", ".join(f"v.{c}" for c in VEHICLE_COLUMNS[1:]) + ", "
    + ", ".join(f"a.{c}" for c in ACCIDENT_COLUMNS[1:])
    + ", c.vehicle_reference AS casualty_vehicle_reference, "
    + ", ".join(f"c.{c}" for c in CASUALTY_COLUMNS[2:])
    + " FROM vehicle_records v JOIN accident_records a ON v.accident_index = a.accident_index "
    "JOIN casualty_records c ON v.accident_index = c.accident_index")

SEVERITY_PAIR_COUNTS_SQL = (
    f"SELECT accident_severity, CAST(count(*) AS BIGINT) AS n_pairs FROM ({SEVERITY_JOIN_SQL}) "
    "GROUP BY accident_severity")

DATASET_SIZES_SQL = f"""
WITH j AS ({SEVERITY_JOIN_SQL}),
s AS (SELECT 'joined_' || {sql.key_side('accident_index')} AS dataset FROM j
      UNION ALL SELECT 'accident_' || {sql.key_side('accident_index')} FROM accident_records),
names AS (SELECT * FROM (VALUES ('joined_train'), ('joined_test'), ('accident_train'), ('accident_test')) t(dataset))
SELECT names.dataset, CAST(count(s.dataset) AS BIGINT) AS n_rows
FROM names LEFT JOIN s ON names.dataset = s.dataset GROUP BY names.dataset"""

SAMPLED_ACCIDENTS_SQL = (
    f"SELECT accident_index, {sql.key_side('accident_index')} AS split, CAST(count(*) AS BIGINT) AS n_rows "
    "FROM accident_records GROUP BY accident_index")

SAMPLED_JOINED_SQL = (
    f"SELECT accident_index, {sql.key_side('accident_index')} AS split, CAST(count(*) AS BIGINT) AS n_rows "
    f"FROM ({SEVERITY_JOIN_SQL}) GROUP BY accident_index")

RECONCILED_SQL = """
WITH a AS (SELECT DISTINCT * FROM accident_records), v AS (SELECT DISTINCT * FROM vehicle_records),
c AS (SELECT DISTINCT * FROM casualty_records),
k AS (SELECT accident_index FROM a UNION SELECT accident_index FROM v UNION SELECT accident_index FROM c),
nv AS (SELECT accident_index, count(*) AS n, count(DISTINCT vehicle_reference) AS refs FROM v GROUP BY 1),
nc AS (SELECT accident_index, count(*) AS n, count(DISTINCT casualty_reference) AS refs,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.accident_index = c.accident_index
                                            AND v.vehicle_reference = c.vehicle_reference)) AS stray
       FROM c GROUP BY 1),
na AS (SELECT a.accident_index, count(*) AS n,
         bool_and(coalesce(number_of_vehicles = coalesce(nv.refs, 0), false)
                  AND coalesce(number_of_casualties = coalesce(nc.refs, 0), false)) AS agree
       FROM a LEFT JOIN nv ON a.accident_index = nv.accident_index
       LEFT JOIN nc ON a.accident_index = nc.accident_index GROUP BY 1)
SELECT k.accident_index, CAST(coalesce(na.n, 0) AS BIGINT) AS n_accidents, CAST(coalesce(nv.n, 0) AS BIGINT) AS n_vehicles,
  CAST(coalesce(nc.n, 0) AS BIGINT) AS n_casualties, CAST(coalesce(nc.stray, 0) AS BIGINT) AS n_stray_casualties,
  na.agree AS counts_agree
FROM k LEFT JOIN na ON k.accident_index = na.accident_index LEFT JOIN nv ON k.accident_index = nv.accident_index
LEFT JOIN nc ON k.accident_index = nc.accident_index"""

_ORDER_ALL = ", ".join(f"{c} ASC NULLS FIRST" for c in ACCIDENT_COLUMNS)
ACCIDENT_PREVIEW_SQL = (
    f"SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY {_ORDER_ALL}) AS INTEGER) AS rank, * "
    "FROM accident_records) WHERE rank <= 5")

SQRT_LABEL_SQL = ("SELECT accident_index, CAST(accident_severity AS DOUBLE) AS label, "
                  "sqrt(CAST(accident_severity AS DOUBLE)) AS label1 FROM accident_records")

ROAD_SPEED_COUNTS_SQL = (
    "SELECT coalesce(CAST(road_type AS VARCHAR), '') || '_' || coalesce(CAST(speed_limit AS VARCHAR), '') "
    "AS counter_key, CAST(count(*) AS BIGINT) AS n_accidents FROM accident_records GROUP BY 1")

INFERRED_TYPES_SQL = (
    "SELECT CAST(row_number() OVER () - 1 AS INTEGER) AS position, column_name, "
    "CASE column_type WHEN 'VARCHAR' THEN 'STRING' WHEN 'INTEGER' THEN 'INT' ELSE column_type END "
    "AS inferred_type FROM (DESCRIBE accident_records)")

_MEASURED = [
    *[("accidents", c, "accident_records") for c in SEVERITY_STUDY.features],
    *[(t, c, f"{r} JOIN (SELECT accident_index, accident_severity FROM accident_records) USING (accident_index)")
      for t, r, columns in (("vehicles", "vehicle_records", VEHICLE_COLUMNS), ("casualties", "casualty_records", CASUALTY_COLUMNS))
      for c in columns if c not in (KEY, "vehicle_reference", "casualty_reference", "casualty_severity")],
]
SEVERITY_FACTORS_SQL = f"""
WITH rows AS ({" UNION ALL ".join(
    f"SELECT '{t}' AS t, '{c}' AS c, CAST({c} AS VARCHAR) AS v, accident_severity AS s FROM {source}" for t, c, source in _MEASURED)}),
cells AS (SELECT t, c, v, s, count(*)::DOUBLE AS o FROM rows WHERE v IS NOT NULL AND s IS NOT NULL GROUP BY ALL),
r AS (SELECT t, c, v, sum(o) AS nv FROM cells GROUP BY ALL), k AS (SELECT t, c, s, sum(o) AS ns FROM cells GROUP BY ALL),
n AS (SELECT t, c, sum(nv) AS n, count(*) - 1 AS a FROM r GROUP BY ALL), m AS (SELECT t, c, count(*) - 1 AS b FROM k GROUP BY ALL),
x AS (SELECT t, c, any_value(n) AS n, any_value(a) AS a, any_value(b) AS b, sum((coalesce(o, 0) - nv * ns / n) ** 2 / (nv * ns / n)) AS x
      FROM r JOIN k USING (t, c) JOIN n USING (t, c) JOIN m USING (t, c) LEFT JOIN cells USING (t, c, v, s) GROUP BY t, c)
SELECT t AS table_name, c AS column_name, CAST(coalesce(n, 0) AS BIGINT) AS n_rows,
  CASE WHEN n > 1 AND least(a - a * a / (n - 1), b - b * b / (n - 1)) > 0
    THEN sqrt(greatest(0, x / n - a * b / (n - 1)) / least(a - a * a / (n - 1), b - b * b / (n - 1))) END AS cramers_v
FROM (SELECT DISTINCT t, c FROM rows) LEFT JOIN x USING (t, c)"""
