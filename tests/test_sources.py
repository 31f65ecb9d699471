"""Text-line scans and header CSV round trips.

Files here are written by the tests from made-up rows.
"""

import os

import pytest
from pyspark.sql.utils import AnalysisException

from roadlens.plans.extract import extract_tables, load_extract
from roadlens.sources.csv import inferred_types, read_csv_inferred, write_header_csv
from roadlens.sources.lines import scan_text_lines
from roadlens.sources.tables import accident_records, extract_lines, read_if_written


def test_text_scan_keeps_every_line(spark, scratch):
    path = os.path.join(scratch, "201501_000.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("Accident_Index,Vehicle_Reference\n\na,1,\r\nlast")
    rows = scan_text_lines(spark, path).collect()
    assert [r.value for r in rows] == ["Accident_Index,Vehicle_Reference", "", "a,1,\r", "last"]
    assert all(r.file_name.endswith("201501_000.csv") for r in rows)


def test_text_files_load_like_the_stored_lines(spark, small_dir, scratch):
    lines = extract_lines(spark, small_dir)
    lines.select("value").write.text(os.path.join(scratch, "in"))
    scanned = scan_text_lines(spark, os.path.join(scratch, "in"))
    from_files = extract_tables(spark, load_extract(scanned, os.path.join(scratch, "a")))
    from_table = extract_tables(spark, load_extract(lines, os.path.join(scratch, "b")))
    for name, table in from_table.items():
        columns = [c for c in table.columns if c not in ("line_id", "line_no", "file_name")]
        got, want = from_files[name].select(columns), table.select(columns)
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).isEmpty()


def test_only_a_missing_table_reads_as_not_written(spark, scratch):
    assert read_if_written(spark, os.path.join(scratch, "none"), "a int") is None
    spark.range(3).write.parquet(os.path.join(scratch, "some"))
    with pytest.raises(AnalysisException):
        read_if_written(spark, os.path.join(scratch, "some"), "id bigint, id bigint")


def test_csv_round_trip_infers_the_table_schema(spark, small_dir, scratch):
    df = accident_records(spark, small_dir)
    write_header_csv(df, os.path.join(scratch, "acc"))
    back = read_csv_inferred(spark, os.path.join(scratch, "acc"))
    assert back.count() == df.count()
    got = [(r.column_name, r.inferred_type) for r in inferred_types(back).collect()]
    want = [(f.name, f.dataType.simpleString().upper()) for f in df.schema.fields]
    assert got == want


def test_csv_header_names_normalise(spark, scratch):
    path = os.path.join(scratch, "veh.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Accident_Index,1st_Point_of_Impact,Engine_Capacity_(CC),Was_Vehicle_Left_Hand_Drive?\n"
                "A1,1,1200,1\nA2,,,2\n")
    df = read_csv_inferred(spark, path, normalize_names=True)
    assert df.columns == ["accident_index", "first_point_of_impact", "engine_capacity",
                          "was_vehicle_left_hand_drive"]
    assert dict(df.dtypes)["engine_capacity"] == "int"
    assert df.where("engine_capacity IS NULL").count() == 1


def test_lines_may_end_in_carriage_returns(spark, scratch):
    path = os.path.join(scratch, "file_name=a%2Fb.csv")
    os.makedirs(path)
    with open(os.path.join(path, "part.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("﻿one\r\ntwo\rthree\n\nlast")
    rows = scan_text_lines(spark, scratch, any_line_end=True).collect()
    assert [tuple(r) for r in rows] == [("a/b.csv", v) for v in ("one", "two", "three", "", "last")]
