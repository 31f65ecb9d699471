"""Jobs against the DuckDB statements of what they return, on the smallest tables."""

import math

import duckdb
import pytest

from roadlens.plans import counters, extract, prepare, profile, stream, tables

TABLES = ("accident_records", "vehicle_records", "casualty_records", "extract_lines", "feed_lines",
          "counter_increments")

CASES = [
    (tables.severity_join, tables.SEVERITY_JOIN_SQL),
    (tables.wide_join, tables.WIDE_JOIN_SQL),
    (tables.dataset_sizes, tables.DATASET_SIZES_SQL),
    (tables.sampled_accidents, tables.SAMPLED_ACCIDENTS_SQL),
    (tables.accident_preview, tables.ACCIDENT_PREVIEW_SQL),
    (tables.road_speed_counts, tables.ROAD_SPEED_COUNTS_SQL),
    (extract.extract_file_report, extract.FILE_REPORT_SQL),
    (extract.extract_bad_integers, extract.BAD_INTEGERS_SQL),
    (extract.extract_header_names, extract.HEADER_NAMES_SQL),
    (prepare.append_accident_lines, prepare.APPENDED_ACCIDENTS_SQL),
    (counters.counter_lookup, counters.COUNTER_LOOKUP_SQL),
    (profile.describe_accidents, profile.DESCRIBE_ACCIDENTS_SQL),
    (profile.correlate_vehicles, profile.CORRELATE_VEHICLES_SQL),
    (profile.accident_histograms, profile.HISTOGRAMS_SQL),
    (profile.accident_pair_distributions, profile.PAIR_DISTRIBUTIONS_SQL),
    (profile.null_map_bands, profile.NULL_MAP_BANDS_SQL),
    (tables.reconciled_records, tables.RECONCILED_SQL),
    (stream.query_stored_tables, stream.SEVERITY_INVOLVEMENT_SQL),
    (profile.severity_by_conditions, profile.SEVERITY_BY_CONDITIONS_SQL),
]


def canon(rows):
    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        return v
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("job,statement", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_statement(spark, odd_dir, job, statement):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{odd_dir}/{t}.parquet'")
    assert canon(job(spark, odd_dir).collect()) == canon(con.sql(statement).fetchall())
