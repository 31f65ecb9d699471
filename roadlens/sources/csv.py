"""Header CSV files: writing a table as CSV and reading CSV back with inferred types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.functions.fields import normalize_header_name


def write_header_csv(df: DataFrame, path: str, decimals: int = 6) -> None:
    """Write ``df`` as CSV with a header; NULL is an empty field, doubles carry ``decimals`` places."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(f.name)
            cols.append(F.when(c.isNotNull(), F.format_string(f"%.{decimals}f", c)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    (df.select(*cols).write.mode("overwrite").option("header", True)
     .option("nullValue", "").option("emptyValue", "").csv(path))


def read_csv_inferred(spark: SparkSession, path: str, normalize_names: bool = False) -> DataFrame:
    """Read header CSV with type inference: INT, then BIGINT, DOUBLE, else STRING per column.

    Empty fields are NULL. Dates such as 01/02/2015 and times such as 08:30 stay text.
    With ``normalize_names`` the header names are mapped to table column names.
    """
    # Pinned date and timestamp patterns keep inference from reading times of day
    # such as 08:30 or day-first dates as timestamps.
    df = (spark.read.option("header", True).option("inferSchema", True)
          .option("preferDate", False).option("dateFormat", "yyyy-MM-dd")
          .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss")
          .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss")
          .option("nullValue", "").csv(path))
    if normalize_names:
        names = [r[0] for r in spark.createDataFrame([(c,) for c in df.columns], "c string")
                 .select(normalize_header_name(F.col("c"))).collect()]
        if len(set(names)) != len(names):
            raise ValueError(f"header names collide after normalisation: {names}")
        df = df.toDF(*names)
    return df


def inferred_types(df: DataFrame) -> DataFrame:
    """Position, name and Spark SQL type name of each column of ``df``."""
    spark = df.sparkSession
    rows = [(i, f.name, f.dataType.simpleString().upper()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, inferred_type string")
