"""How strongly coded columns go with an outcome."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cramers_v(rows: DataFrame, columns: Sequence[str], outcome: str) -> DataFrame:
    """Cramér's V of each column with ``outcome``, corrected for chance: ``(column_name, n_rows, cramers_v)``.

    Values are categories without an order. Rows with a NULL value or outcome don't count. The result is NULL below two rows, and
    where a column or the outcome has too few values to vary. Rows are counted per column, value and outcome in one pass,
    before anything is shuffled; all later steps work on these counts.
    """
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    cells = (rows.where(F.col(outcome).isNotNull())
             .select(F.col(outcome).alias("outcome"), F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, value)"))
             .where("value IS NOT NULL").groupBy("column_name", "value", "outcome").agg(F.count(F.lit(1)).alias("n")))
    by_value = cells.groupBy("column_name", "value").agg(F.sum("n").alias("n_value"))
    by_outcome = cells.groupBy("column_name", "outcome").agg(F.sum("n").alias("n_outcome"))
    shares = cells.join(by_value, ["column_name", "value"]).join(by_outcome, ["column_name", "outcome"])
    # The sum of (observed - expected)^2 / expected over all cells, empty ones included, divided by the number of rows.
    excess = shares.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), (F.sum(F.col("n") / F.col("n_value") * F.col("n") / F.col("n_outcome")) - 1).alias("x"))
    sizes = (by_value.groupBy("column_name").agg((F.count(F.lit(1)) - 1).alias("a"))
             .join(by_outcome.groupBy("column_name").agg((F.count(F.lit(1)) - 1).alias("b")), "column_name"))
    more = F.when(F.col("n_rows") > 1, F.col("n_rows") - 1)
    spread = F.least(F.col("a") - F.col("a") ** 2 / more, F.col("b") - F.col("b") ** 2 / more)
    v = F.sqrt(F.greatest(F.lit(0.0), F.col("x") - F.col("a") * F.col("b") / more) / F.when(spread > 0, spread))
    names = rows.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(excess.join(sizes, "column_name"), "column_name", "left").select(
        "column_name", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.when(v.isNotNull(), F.least(v, F.lit(1.0))).alias("cramers_v"))
