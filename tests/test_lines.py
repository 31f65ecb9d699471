"""Typing positional lines, rejecting bad ones and the per-file load report.

All lines here are made up for the tests.
"""

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from roadlens.operators.routing import bad_integer_counts, field_count_profile, header_names
from roadlens.plans.extract import extract_tables, file_report, load_extract
from roadlens.schemas import ACCIDENT, ACCIDENT_COLUMNS, CASUALTY, VEHICLE
from roadlens.session import WRITERS_CONF
from roadlens.sources.lines import parse_records, records_of, rejected_lines, rejects_of, routed_records
from roadlens.sources.tables import extract_lines


def accident_line(key="201501000AAAA", severity="3", last="E01000001", **over):
    fields = [key, "100", "200", "-1.000000", "51.000000", "1", severity, "2", "1", "01/01/2015", "5",
              "08:30", "10", "E10000001", "3", "0", "6", "30", "0", "-1", "-1", "0", "0", "0", "1",
              "1", "2", "0", "0", "1", "1", last]
    for pos, v in over.items():
        fields[int(pos[1:])] = v
    return ",".join(fields)


def vehicle_line(key="201501000AAAA", ref="1"):
    return ",".join([key, ref] + ["1"] * 13 + ["34", "6", "1200", "1", "5", "3", "1", "3"])


def casualty_line(key="201501000AAAA", ref="1", cas="1"):
    return ",".join([key, ref, cas] + ["1", "1", "40", "7", "3"] + ["0"] * 5 + ["9", "1", "5"])


def lines_df(spark, values, file_name="in/accidents/201501_000.csv"):
    rows = [(i, file_name, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, value string")


def test_each_position_lands_under_its_name(spark):
    over = {f"p{i}": f"v{i}" for i in range(26, 32) if i not in ACCIDENT.int_positions}
    row = parse_records(lines_df(spark, [accident_line(**over)]), ACCIDENT).first()
    for i in range(26, 32):
        assert row[ACCIDENT_COLUMNS[i]] == f"v{i}"


def test_empty_last_field_is_kept_as_empty_text(spark):
    row = parse_records(lines_df(spark, [accident_line(last="")]), ACCIDENT).first()
    assert row["lsoa_of_accident_location"] == ""


def test_field_count_and_bad_integer_rejects(spark):
    acc = accident_line()
    values = ["", ",".join(["x"] * 15), ",".join(["x"] * 31), acc + ",extra",
              # a quoted comma makes 17 fields
              casualty_line().replace(",1,1,40", ',"1,1",1,40', 1),
              ",".join(ACCIDENT_COLUMNS),
              accident_line(severity="3.0"), accident_line(severity=" 3"), accident_line(severity="NULL"),
              accident_line(severity="2147483648"), accident_line(severity=""),
              accident_line(severity="+5"), accident_line(severity="007"), accident_line(severity="-1")]
    rej = {r.line_id: r.reason for r in rejected_lines(lines_df(spark, values)).collect()}
    assert rej == {0: "field_count", 1: "field_count", 2: "field_count", 3: "field_count",
                   4: "field_count", 5: "bad_integer", 6: "bad_integer", 7: "bad_integer",
                   8: "bad_integer", 9: "bad_integer", 10: "bad_integer"}
    ok = {r.line_id: r.accident_severity for r in parse_records(lines_df(spark, values), ACCIDENT).collect()}
    assert ok == {11: 5, 12: 7, 13: -1}


def test_text_fields_stay_exact(spark):
    values = ["\ufeff" + accident_line(last="E01000001\r"), accident_line(key=" 201501000aaaa ")]
    rows = parse_records(lines_df(spark, values), ACCIDENT).orderBy("line_id").collect()
    assert rows[0].accident_index.startswith("\ufeff")
    assert rows[0].lsoa_of_accident_location.endswith("\r")
    assert rows[1].accident_index == " 201501000aaaa "


def test_repeated_line_gives_repeated_records(spark):
    rows = parse_records(lines_df(spark, [vehicle_line(), vehicle_line()]), VEHICLE).collect()
    assert len(rows) == 2


def test_load_report_adds_up(spark, scratch):
    values = [accident_line(), vehicle_line(), casualty_line(), "", accident_line(severity="x")]
    path = load_extract(lines_df(spark, values), scratch)
    rep = file_report(spark, path).first()
    assert (rep.n_lines, rep.n_accidents, rep.n_vehicles, rep.n_casualties, rep.n_field_count,
            rep.n_bad_integer) == (5, 1, 1, 1, 1, 1)
    # Rerunning replaces the outputs instead of adding to them.
    path = load_extract(lines_df(spark, values), scratch)
    tables = extract_tables(spark, path)
    assert tables["accidents"].count() == 1
    assert tables["rejects"].count() == 2
    typed = tables["casualties"].schema
    assert typed["casualty_imd_decile"].dataType.simpleString() == "int"
    assert typed["casualty_class"].dataType.simpleString() == "string"


def test_bad_integer_counts_have_all_positions(spark):
    values = [accident_line(p17="x"), casualty_line()]
    got = {(r.record_kind, r.position): (r.n_checked, r.n_bad)
           for r in bad_integer_counts(lines_df(spark, values)).collect()}
    assert len(got) == 11
    assert got[("accident", 17)] == (1, 1)
    assert got[("accident", 6)] == (1, 0)
    assert got[("vehicle", 15)] == (0, 0)
    assert got[("casualty", 15)] == (1, 0)


def test_field_count_profile_by_folder(spark):
    df = lines_df(spark, [accident_line(), accident_line(), ""])
    got = {(r.record_folder, r.n_fields): r.n_lines for r in field_count_profile(df).collect()}
    assert got == {("accidents", 32): 2, ("accidents", 1): 1}


def test_header_names_map_to_columns(spark):
    header = ("Accident_Index,Vehicle_Reference,Casualty_Reference,Casualty_Class,Sex_of_Casualty,"
              "Age_of_Casualty,Age_Band_of_Casualty,Casualty_Severity,Pedestrian_Location,"
              "Pedestrian_Movement,Car_Passenger,Bus_or_Coach_Passenger,Pedestrian_Road_Maintenance_Worker,"
              "Casualty_Type,Casualty_Home_Area_Type,Casualty_IMD_Decile")
    df = lines_df(spark, ["\ufeff" + header, header + "\r", casualty_line()])
    got = sorted((r.position, r.column_name) for r in header_names(df).collect())
    assert [c for _, c in got] == list(CASUALTY.columns)


def test_colliding_header_names_fail(spark):
    header = ",".join(["Accident_Index"] + ["Casualty_Class"] * 15)
    df = lines_df(spark, [header])
    try:
        header_names(df).collect()
    except Exception as e:
        assert "collide" in str(e)
    else:
        raise AssertionError("colliding header names were accepted")


def test_nothing_but_value_is_needed(spark):
    df = lines_df(spark, [accident_line()]).select("line_id", F.col("value"))
    assert parse_records(df, ACCIDENT).count() == 1


def test_routed_records_equal_the_per_kind_parse(spark):
    values = [accident_line(), vehicle_line(), casualty_line(), "", accident_line(severity="x"),
              vehicle_line(ref="2"), casualty_line(cas="2")]
    lines = lines_df(spark, values)
    routed = routed_records(lines)
    for layout in (ACCIDENT, VEHICLE, CASUALTY):
        want = sorted(map(tuple, parse_records(lines, layout).collect()))
        got = sorted(map(tuple, records_of(routed, layout).collect()))
        assert got == want
    assert sorted(map(tuple, rejects_of(routed).collect())) == sorted(map(tuple, rejected_lines(lines).collect()))


def test_a_load_keeps_a_file_open_per_outcome(spark, small_dir, scratch, monkeypatch):
    write, seen = DataFrameWriter.parquet, []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *a, **k: (seen.append(spark.conf.get(WRITERS_CONF)), write(*a, **k)))
    load_extract(extract_lines(spark, small_dir), scratch)
    # With fewer, a task sorts all its rows by outcome first, in memory that grows with the file.
    assert [int(n) for n in seen] == [4] and int(spark.conf.get(WRITERS_CONF)) < 4
