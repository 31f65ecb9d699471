"""Profiling jobs for the accident, vehicle and casualty tables.

``profile_table`` is the full profile of one table: the long statistics table it
returns, plus a five-row preview and (for accidents) the histograms and pair
distributions of ten columns, written below the shared work folder.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import profiling
from roadlens.operators.rows import preview_rows
from roadlens.schemas import (
    ACCIDENT_COLUMNS,
    ANALYSIS_DOUBLE_COLUMNS,
    ANALYSIS_TEXT_COLUMNS,
    CASUALTY_COLUMNS,
    PROFILE_COLUMNS,
    SEVERITY_STUDY,
    VEHICLE_COLUMNS,
)
from roadlens.session import input_tag, run_jobs, work_path
from roadlens.sources.tables import accident_records, casualty_records, vehicle_records

# The first two columns (the key and the next one) are left out of correlations.
CORR_START = 2


def profile_table(df: DataFrame, out_dir: str | None = None,
                  distribution_columns: tuple[str, ...] = ()) -> DataFrame:
    """Long profile of ``df``; with ``out_dir``, also write its preview and distributions there."""
    if out_dir is not None:
        jobs = [lambda: preview_rows(df, 5).write.mode("overwrite").parquet(posixpath.join(out_dir, "preview"))]
        joint = None
        if distribution_columns:
            joint = profiling.joint_counts(df, distribution_columns).persist()
            jobs += [
                lambda: profiling.histograms(joint, distribution_columns).write.mode("overwrite").parquet(
                    posixpath.join(out_dir, "histograms")),
                lambda: profiling.pair_distributions(joint, distribution_columns).write.mode("overwrite").parquet(
                    posixpath.join(out_dir, "pairs")),
            ]
        try:
            run_jobs(*jobs)
        finally:
            if joint is not None:
                joint.unpersist()
    return profiling.profile_long(df, CORR_START)


def profile_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents profile: statistics, missing values, correlations; preview and distributions stored."""
    return profile_table(accident_records(spark, data_dir), work_path(spark, "profile", "accidents", input_tag(data_dir)),
                         PROFILE_COLUMNS)


def profile_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles profile: statistics, missing values, correlations; preview stored."""
    return profile_table(vehicle_records(spark, data_dir), work_path(spark, "profile", "vehicles", input_tag(data_dir)))


def profile_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casualties profile: statistics, missing values, correlations; preview stored."""
    return profile_table(casualty_records(spark, data_dir), work_path(spark, "profile", "casualties", input_tag(data_dir)))


def describe_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the accident table's numeric columns."""
    return profiling.describe(accident_records(spark, data_dir))


def describe_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the vehicle table's numeric columns."""
    return profiling.describe(vehicle_records(spark, data_dir))


def describe_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the casualty table's numeric columns."""
    return profiling.describe(casualty_records(spark, data_dir))


def describe_vehicles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle summary statistics with sketch-based quartiles, for very large inputs."""
    return profiling.describe(vehicle_records(spark, data_dir), approximate=True)


def null_map_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the accident table."""
    return profiling.null_map(accident_records(spark, data_dir))


def null_map_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the vehicle table."""
    return profiling.null_map(vehicle_records(spark, data_dir))


def null_map_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the casualty table."""
    return profiling.null_map(casualty_records(spark, data_dir))


def null_map_bands(spark: SparkSession, data_dir: str, band: Column | None = None) -> DataFrame:
    """Missing values per column and band of rows in the three tables, to see where values are missing.

    By default a band holds the accidents that one police force recorded in a year, the first six signs of the key.
    """
    band = F.substring("accident_index", 1, 6) if band is None else band
    tables = {"accidents": accident_records, "vehicles": vehicle_records, "casualties": casualty_records}
    maps = [profiling.null_map(read(spark, data_dir), band).select(F.lit(name).alias("table_name"), "*")
            for name, read in tables.items()]
    return maps[0].unionByName(maps[1]).unionByName(maps[2])


def correlate_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the accident table's numeric columns from the third column on."""
    df = accident_records(spark, data_dir)
    return profiling.correlations(df, profiling.numeric_columns(df, CORR_START))


def correlate_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the vehicle table's numeric columns from the third column on."""
    df = vehicle_records(spark, data_dir)
    return profiling.correlations(df, profiling.numeric_columns(df, CORR_START))


def correlate_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of the casualty table's numeric columns from the third column on."""
    df = casualty_records(spark, data_dir)
    return profiling.correlations(df, profiling.numeric_columns(df, CORR_START))


def accident_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin equal-width histograms of ten accident columns."""
    joint = profiling.joint_counts(accident_records(spark, data_dir), PROFILE_COLUMNS)
    return profiling.histograms(joint, PROFILE_COLUMNS)


def accident_pair_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint value counts of each pair of ten accident columns."""
    joint = profiling.joint_counts(accident_records(spark, data_dir), PROFILE_COLUMNS)
    return profiling.pair_distributions(joint, PROFILE_COLUMNS)


def severity_by_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents and their severity mix per value of each coded road and weather condition."""
    return profiling.severity_by_condition(accident_records(spark, data_dir), SEVERITY_STUDY.features)


# DuckDB SQL stating what the jobs above return, over the same tables registered as
# views under their names. Tests compare each job with its statement.


def _numeric(columns: tuple[str, ...], start: int = 0) -> list[str]:
    return [c for c in columns[start:] if c not in ANALYSIS_TEXT_COLUMNS]


def _describe_sql(table: str, columns: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, avg({c}) AS mean, "
        f"stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, "
        f"quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max "
        f"FROM {table}" for c in _numeric(columns))


def _null_map_sql(table: str, columns: tuple[str, ...], band: str = "'all'") -> str:
    def missing(c: str) -> str:
        return f"{c} IS NULL OR isnan({c})" if c in ANALYSIS_DOUBLE_COLUMNS else f"{c} IS NULL"
    groups = "" if band == "'all'" else " GROUP BY 1"
    return " UNION ALL ".join(
        f"SELECT {band} AS band, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {missing(c)}) AS BIGINT) "
        f"AS n_null, CAST(count(*) AS BIGINT) AS n_rows FROM {table}{groups}" for c in columns)


def _corr_sql(table: str, columns: tuple[str, ...]) -> str:
    cols = _numeric(columns, CORR_START)
    casts = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols)
    return f"""
WITH t AS (SELECT row_number() OVER () AS rid, {casts} FROM {table}),
u AS (SELECT rid, name, v FROM t UNPIVOT (v FOR name IN ({', '.join(cols)})))
SELECT x.name AS column_a, y.name AS column_b,
  CASE WHEN isnan(corr(x.v, y.v)) THEN NULL
       WHEN x.name = y.name AND corr(x.v, y.v) IS NOT NULL THEN 1.0 ELSE corr(x.v, y.v) END AS r
FROM u x JOIN u y ON x.rid = y.rid GROUP BY x.name, y.name"""


def _profile_sql(table: str, columns: tuple[str, ...]) -> str:
    stats = ", ".join(f"('{s}', {s})" for s in ("n", "mean", "std", "min", "p25", "p50", "p75", "max"))
    return f"""
SELECT 'describe' AS section, column_name AS column_a, CAST(NULL AS VARCHAR) AS column_b, statistic,
  CAST(value AS DOUBLE) AS value
FROM ({_describe_sql(table, columns)}) d,
  LATERAL (SELECT * FROM (VALUES {stats}) s(statistic, value))
UNION ALL
SELECT 'nulls', column_name, NULL, statistic, CAST(value AS DOUBLE)
FROM ({_null_map_sql(table, columns)}) m,
  LATERAL (SELECT * FROM (VALUES ('n_null', n_null), ('n_rows', n_rows)) s(statistic, value))
UNION ALL
SELECT 'corr', column_a, column_b, 'r', r FROM ({_corr_sql(table, columns)})"""


_TEN = ", ".join(PROFILE_COLUMNS)

HISTOGRAMS_SQL = f"""
WITH u AS (SELECT column_name, CAST(v AS DOUBLE) AS v FROM
  (SELECT {_TEN} FROM accident_records) UNPIVOT (v FOR column_name IN ({_TEN}))),
r AS (SELECT column_name, min(v) AS lo, max(v) AS hi FROM u GROUP BY column_name),
b AS (SELECT u.column_name, lo, hi,
  CASE WHEN hi = lo THEN 1 ELSE least(10, 1 + CAST(floor(10 * (v - lo) / (hi - lo)) AS INTEGER)) END AS bin
  FROM u JOIN r ON u.column_name = r.column_name)
SELECT column_name, CAST(bin AS INTEGER) AS bin, lo + (bin - 1) * ((hi - lo) / 10) AS bin_low,
  CASE WHEN hi = lo THEN lo ELSE lo + bin * ((hi - lo) / 10) END AS bin_high,
  CAST(count(*) AS BIGINT) AS n_rows
FROM b GROUP BY column_name, bin, lo, hi"""

PAIR_DISTRIBUTIONS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS column_x, '{b}' AS column_y, CAST({a} AS INTEGER) AS x, CAST({b} AS INTEGER) AS y, "
    f"CAST(count(*) AS BIGINT) AS n_rows FROM accident_records WHERE {a} IS NOT NULL AND {b} IS NOT NULL "
    f"GROUP BY {a}, {b}"
    for i, a in enumerate(PROFILE_COLUMNS) for b in PROFILE_COLUMNS[i + 1:])

DESCRIBE_ACCIDENTS_SQL = _describe_sql("accident_records", ACCIDENT_COLUMNS)
DESCRIBE_VEHICLES_SQL = _describe_sql("vehicle_records", VEHICLE_COLUMNS)
DESCRIBE_CASUALTIES_SQL = _describe_sql("casualty_records", CASUALTY_COLUMNS)
NULL_MAP_ACCIDENTS_SQL = _null_map_sql("accident_records", ACCIDENT_COLUMNS)
NULL_MAP_VEHICLES_SQL = _null_map_sql("vehicle_records", VEHICLE_COLUMNS)
NULL_MAP_CASUALTIES_SQL = _null_map_sql("casualty_records", CASUALTY_COLUMNS)
NULL_MAP_BANDS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, * FROM ({_null_map_sql(table, columns, 'substr(accident_index, 1, 6)')})"
    for name, table, columns in (("accidents", "accident_records", ACCIDENT_COLUMNS),
                                 ("vehicles", "vehicle_records", VEHICLE_COLUMNS),
                                 ("casualties", "casualty_records", CASUALTY_COLUMNS)))
CORRELATE_ACCIDENTS_SQL = _corr_sql("accident_records", ACCIDENT_COLUMNS)
CORRELATE_VEHICLES_SQL = _corr_sql("vehicle_records", VEHICLE_COLUMNS)
CORRELATE_CASUALTIES_SQL = _corr_sql("casualty_records", CASUALTY_COLUMNS)
PROFILE_ACCIDENTS_SQL = _profile_sql("accident_records", ACCIDENT_COLUMNS)
PROFILE_VEHICLES_SQL = _profile_sql("vehicle_records", VEHICLE_COLUMNS)
PROFILE_CASUALTIES_SQL = _profile_sql("casualty_records", CASUALTY_COLUMNS)

SEVERITY_BY_CONDITIONS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS condition, CAST({c} AS INTEGER) AS value, CAST(count(*) AS BIGINT) AS n_accidents, "
    "CAST(count(*) FILTER (WHERE accident_severity = 1) AS BIGINT) AS n_fatal, "
    "CAST(count(*) FILTER (WHERE accident_severity = 2) AS BIGINT) AS n_serious, "
    "CAST(count(*) FILTER (WHERE accident_severity = 3) AS BIGINT) AS n_slight, "
    "count(*) FILTER (WHERE accident_severity IN (1, 2)) / count(*) AS severe_share "
    f"FROM accident_records GROUP BY {c}" for c in SEVERITY_STUDY.features)
