"""Loading a header CSV into a typed table, with damaged rows stored apart.

Spark's own CSV reader fills up short rows, cuts long ones and turns unreadable values into NULL. Here every
row either fits the table or is kept as text with the reason.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.functions.fields import strict_int, strip_byte_order_mark
from roadlens.sources.tables import read_if_written

# A field after a comma: wholly in double quotes, with inner ones doubled, or plain up to the next comma.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*)'
QUOTED = r'\A"[^"]*+(?:""[^"]*+)*+"\z'
DECIMAL = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)\z"
ACCEPTED = "accepted"


def csv_fields(line: Column) -> Column:
    """The fields of a CSV row. Quotes around a whole field are dropped and doubled ones in it halved; others stay."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
    inner = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(fields, lambda f: F.when(f.rlike(QUOTED), inner(f)).otherwise(f))


def load_csv_table(spark: SparkSession, path: str, schema: T.StructType, out: str) -> DataFrame:
    """Load a CSV file, or a folder of files with the same header, into a table with ``schema``, stored below ``out``.

    A line feed, a carriage return or both end a row, and empty rows are skipped. Columns go by the names in the header, and
    a header without one of them is refused. Empty fields are NULL. An INT takes an optional sign and ASCII digits within
    32 bits, a DOUBLE also one point, and a STRING the exact text. A row with too few or too many fields is rejected as
    'field_count', one with an unreadable number as 'bad_value'; see :func:`rejected_rows` and :func:`load_report`.
    """
    lines = spark.read.text(path).where("value <> ''").withColumn("file", F.col("_metadata.file_path"))
    first = lines.where("_metadata.file_block_start = 0").first()
    names = first and spark.createDataFrame([(first.value,)], "value string").select(
        csv_fields(strip_byte_order_mark("value"))).first()[0]
    missing = [c for c in schema.fieldNames() if c not in (names or [])]
    if missing:
        raise ValueError(f"the header of {path} lacks {', '.join(missing)}")
    # Each file has its header once. A row that repeats it is a damaged row; which of the equal ones goes makes no difference.
    is_header = F.col("value") == first.value
    order = Window.partitionBy("file").orderBy(F.monotonically_increasing_id())
    repeated = lines.where(is_header).withColumn("place", F.row_number().over(order)).where("place > 1").drop("place")
    rows = lines.where(~is_header).unionByName(repeated)
    # The one-element generator lets the optimizer split each row once.
    rows = rows.select("value", F.explode(F.array(csv_fields(F.col("value")))).alias("fields"))

    def typed(field: T.StructField) -> tuple[Column, Column]:
        text = F.get("fields", F.lit(names.index(field.name)))
        text = F.when(text != "", text)
        if isinstance(field.dataType, T.StringType):
            return text, F.lit(False)
        if isinstance(field.dataType, T.DoubleType):
            value = F.when(text.rlike(DECIMAL), text.try_cast("double"))
        else:
            value = strict_int(text)
        return value, text.isNotNull() & value.isNull()

    columns = {f.name: typed(f) for f in schema.fields}
    bad = F.lit(False)
    for _, wrong in columns.values():
        bad = bad | wrong
    outcome = F.when(F.size("fields") != len(names), "field_count").when(bad, "bad_value").otherwise(ACCEPTED)
    routed = rows.select("*", outcome.alias("outcome"))
    fits = F.col("outcome") == ACCEPTED
    (routed.select(*[F.when(fits, value).alias(name) for name, (value, _) in columns.items()],
                   F.when(~fits, F.col("value")).alias("_row"), "outcome")
     .write.mode("overwrite").partitionBy("outcome").parquet(_routed(out)))
    return _stored(spark, schema, out).where(fits).select(*schema.fieldNames())


def rejected_rows(spark: SparkSession, schema: T.StructType, out: str) -> DataFrame:
    """The damaged rows of a load: ``row``, its text, and ``reason``."""
    return _stored(spark, schema, out).where(F.col("outcome") != ACCEPTED).select(F.col("_row").alias("row"), F.col("outcome").alias("reason"))


def load_report(spark: SparkSession, schema: T.StructType, out: str) -> DataFrame:
    """Rows of a load per ``outcome``: 'accepted', 'field_count' or 'bad_value'."""
    return _stored(spark, schema, out).groupBy("outcome").agg(F.count(F.lit(1)).alias("n_rows"))


def _routed(out: str) -> str:
    return posixpath.join(out, "rows")


def _stored(spark: SparkSession, schema: T.StructType, out: str) -> DataFrame:
    stored = T.StructType([*schema.fields, T.StructField("_row", T.StringType()), T.StructField("outcome", T.StringType())])
    found = read_if_written(spark, _routed(out), stored)
    return spark.createDataFrame([], stored) if found is None else found
