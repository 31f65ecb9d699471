"""Loading a header CSV against a plain parser, on rows made up for the test."""

import random
import re

import pytest
from pyspark.sql import types as T

from roadlens.sources.csv_table import load_csv_table, load_report, rejected_rows

SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.IntegerType()), T.StructField("x", T.DoubleType())])


def fields(row: str) -> list[str]:
    out, at = [], 0
    while True:
        quoted = re.compile(r'"((?:[^"]|"")*)"(?=,|\Z)').match(row, at)
        if quoted:
            out.append(quoted[1].replace('""', '"'))
            at = quoted.end()
        else:
            end = row.find(",", at) if "," in row[at:] else len(row)
            out.append(row[at:end])
            at = end
        if at == len(row):
            return out
        at += 1


def expected(row: str) -> tuple | str:
    own = fields(row)
    if len(own) != 3:
        return "field_count"
    x, name, n = own
    if n and not (re.fullmatch("[+-]?[0-9]+", n, re.A) and -2**31 <= int(n) < 2**31):
        return "bad_value"
    if x and not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", x, re.A):
        return "bad_value"
    return (name or None, int(n) if n else None, float(x) if x else None)


def test_rows_match_a_plain_parser(spark, scratch):
    rng = random.Random(5)
    parts = ['"', '""', ",", "a", "é", " ", "\\", "1", "-3", "+2", ".5", "1.", "2147483648", "1e5", ".", '"a,b"', '"x""y"', "٣"]
    rows = ["1.5,name,3", ",,", "x,name,n", '1,"a,b",2', '1,"a"b,2', '1," a ",2', "   ", ",\"\",", "x,name,n"]
    rows += ["".join(rng.choices(parts, k=rng.randint(1, 7))) for _ in range(500)]
    rows += [",".join(rng.choices(parts, k=3)) for _ in range(500)]
    ends = ["\n", "\r\n", "\r", "\n\n"]
    # The header has the columns in another order than the table.
    with open(f"{scratch}/rows.csv", "w", newline="", encoding="utf-8") as file:
        file.write("﻿x,name,n\n" + "".join(row + rng.choice(ends) for row in rows))
    loaded = load_csv_table(spark, f"{scratch}/rows.csv", SCHEMA, f"{scratch}/out")
    assert loaded.schema == SCHEMA
    want = [expected(row) for row in rows]
    assert sorted((tuple(r) for r in loaded.collect()), key=repr) == sorted((w for w in want if isinstance(w, tuple)), key=repr)
    rejects = sorted((r.row, r.reason) for r in rejected_rows(spark, SCHEMA, f"{scratch}/out").collect())
    assert rejects == sorted((row, w) for row, w in zip(rows, want, strict=True) if isinstance(w, str))
    report = {r.outcome: r.n_rows for r in load_report(spark, SCHEMA, f"{scratch}/out").collect()}
    assert sum(report.values()) == len(rows) and len(report) == 3


@pytest.mark.parametrize("text", ["x,name\n1,2\n", ""])
def test_a_header_that_lacks_a_column_is_refused(spark, scratch, text):
    with open(f"{scratch}/rows.csv", "w") as file:
        file.write(text)
    with pytest.raises(ValueError, match="lacks"):
        load_csv_table(spark, f"{scratch}/rows.csv", SCHEMA, f"{scratch}/out")
