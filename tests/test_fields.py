"""Field splitting, strict integers and routing by field count."""

from pyspark.sql import functions as F

from roadlens.functions.fields import (
    counter_key,
    field_count,
    normalize_header_name,
    record_kind,
    split_fields,
    strict_int,
)


def test_strict_int_accepts_sign_and_digits_only(spark):
    cases = {"+5": 5, "-1": -1, "007": 7, "2147483647": 2147483647, "-2147483648": -2147483648,
             "": None, " 3": None, "1 ": None, "3.0": None, "NULL": None, "N/A": None,
             "2147483648": None, "5\r": None, "１２": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", strict_int("s").alias("v")).collect()}
    assert got == cases


def test_split_keeps_trailing_empty_fields(spark):
    df = spark.createDataFrame([("",), ("a,b,",), (",",), ("a",)], "v string")
    got = {r.v: r.n for r in df.select("v", field_count(split_fields("v")).alias("n")).collect()}
    assert got == {"": 1, "a,b,": 3, ",": 2, "a": 1}


def test_record_kind_by_count(spark):
    df = spark.createDataFrame([(n,) for n in (15, 16, 23, 31, 32, 33)], "n int")
    got = {r.n: r.k for r in df.select("n", record_kind(F.col("n")).alias("k")).collect()}
    assert got == {15: None, 16: "casualty", 23: "vehicle", 31: None, 32: "accident", 33: None}


def test_counter_key_writes_null_as_empty(spark):
    df = spark.createDataFrame([(6, 30), (6, None), (-1, 20)], "r int, s int")
    got = [r.k for r in df.select(counter_key("r", "s").alias("k")).collect()]
    assert got == ["6_30", "6_", "-1_20"]


def test_header_names_normalise(spark):
    raw = ["1st_Point_of_Impact", "Engine_Capacity_(CC)", "Was_Vehicle_Left_Hand_Drive?",
           "\ufeffAccident_Index", "Pedestrian_Crossing-Human_Control", "2nd_Road_Class",
           "Vehicle_IMD_Decile\r", "Local_Authority_(District)"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r.n for r in df.select(normalize_header_name("raw").alias("n")).collect()]
    assert got == ["first_point_of_impact", "engine_capacity", "was_vehicle_left_hand_drive",
                   "accident_index", "pedestrian_crossing_human_control", "second_road_class",
                   "vehicle_imd_decile", "local_authority_district"]
