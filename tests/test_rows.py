"""Previews, smallest key, appends, projections and SQL over views.

Rows here are made up for the tests.
"""

import pytest

from roadlens.operators import rows
from roadlens.sources.tables import accident_records


def test_preview_orders_by_key_then_columns(spark):
    df = spark.createDataFrame([("B", 1), ("A", 2), ("A", None), ("C", 0), ("A", 1), ("D", 5), ("E", 6)],
                               "accident_index string, x int")
    got = [(r.rank, r.accident_index, r.x) for r in rows.preview_rows(df, 5).collect()]
    assert got == [(1, "A", None), (2, "A", 1), (3, "A", 2), (4, "B", 1), (5, "C", 0)]


def test_first_by_key_uses_binary_order(spark):
    df = spark.createDataFrame([("b",), ("B",), ("a",)], "accident_index string")
    assert rows.first_by_key(df).first().accident_index == "B"


def test_append_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    assert rows.append_rows(a, a, a.select("v", "k")).count() == 3


def test_projections_and_label(spark, small_dir):
    df = accident_records(spark, small_dir)
    assert rows.project_by_position(df, 2).columns == df.columns[2:]
    assert rows.project_columns(df, ["speed_limit", "accident_index"]).columns == ["speed_limit", "accident_index"]
    assert "label" in rows.rename_label(df, "accident_severity").columns
    with pytest.raises(ValueError):
        rows.rename_label(df, "no_such_column")


def test_sql_over_view_sees_appended_rows(spark):
    a = spark.createDataFrame([("A", 3)], "accident_index string, accident_severity int")
    q = "SELECT accident_index, accident_severity FROM accident"
    assert rows.sql_over_view(a, "accident", q).count() == 1
    grown = rows.append_rows(a, spark.createDataFrame([("B", 1)], a.schema))
    assert rows.sql_over_view(grown, "accident", q).count() == 2
