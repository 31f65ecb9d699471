"""Row-level operators: previews, smallest key, appends and the square-root label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadlens.schemas import KEY


def preview_rows(df: DataFrame, n: int = 5, key: str = KEY) -> DataFrame:
    """The first ``n`` rows in key order, ties broken by the other columns in order, NULLs first.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a merge of
    n rows per partition, so nothing but the top rows ever moves.
    """
    order = [F.col(key).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in df.columns if c != key]
    top = df.orderBy(*order).limit(n)
    # The ranking window sees only the n rows left after the limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


def first_by_key(df: DataFrame, key: str = KEY) -> DataFrame:
    """The row with the smallest key in binary string order (one of them on a tie)."""
    return df.where(F.col(key).isNotNull()).orderBy(F.col(key).asc()).limit(1)


def append_rows(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name: every row of every frame, duplicates kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def sqrt_label(df: DataFrame, label: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``label`` as DOUBLE plus ``label1``, its square root. NULL stays NULL; a negative label fails."""
    y = F.col(label).cast("double")
    root = F.when(y < 0, F.raise_error(F.concat(F.lit("negative label for square root: "),
                                                  y.cast("string")))).otherwise(F.sqrt(y))
    return df.select(*keep, y.alias("label"), root.cast("double").alias("label1"))


def project_columns(df: DataFrame, names: list[str] | tuple[str, ...]) -> DataFrame:
    """Keep the named columns, in the given order; an unknown name is an error."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    return df.select(*names)


def project_by_position(df: DataFrame, start: int, stop: int | None = None) -> DataFrame:
    """Keep the columns from position ``start`` (zero-based) up to ``stop``."""
    return df.select(*df.columns[start:stop])


def rename_label(df: DataFrame, name: str, label: str = "label") -> DataFrame:
    """Rename the target column to ``label``; unlike ``withColumnRenamed``, a missing column fails."""
    if name not in df.columns:
        raise ValueError(f"label column {name!r} is not in the table")
    return df.withColumnRenamed(name, label)


def sql_over_view(df: DataFrame, name: str, query: str) -> DataFrame:
    """Register ``df`` as temporary view ``name`` and run ``query`` against it.

    Registering a grown table again under the same name makes later queries see the
    added rows, which is how appended records reach SQL users.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)

