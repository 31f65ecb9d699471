"""Deterministic train/test splits.

Native sampling depends on how rows happen to be partitioned, so a repartition
moves rows between sides. These splits instead hash a key (or the whole row)
with a seed: the side of a row is a pure function of its content, the same in
every run, on every partitioning and in any engine that has MD5. No shuffle is
needed; the split is a filter evaluated where the row already is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.schemas import KEY

TRAIN = "train"
TEST = "test"
TWO_TO_32 = 4294967296.0


def unit_hash(seed: int, *cols: str | Column) -> Column:
    """A number in [0, 1) from the first 32 bits of ``md5('<seed>:<value>')``.

    With several columns the value is their text joined by U+001F, NULL written as U+0000.
    """
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                        F.lit("\u0000")) for c in cols]
    text = parts[0] if len(parts) == 1 else F.concat_ws("\u001f", *parts)
    digest = F.md5(F.concat(F.lit(f"{seed}:"), text))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_TO_32)


def key_side(key: str | Column = KEY, fraction: float = 0.75, seed: int = 1) -> Column:
    """'train' when the key's hash falls below ``fraction``, else 'test'."""
    return F.when(unit_hash(seed, key) < F.lit(fraction), F.lit(TRAIN)).otherwise(F.lit(TEST))


def split_by_key(df: DataFrame, fraction: float = 0.75, seed: int = 1,
                 key: str = KEY) -> tuple[DataFrame, DataFrame]:
    """Disjoint train and test sets with each key wholly on one side."""
    side = key_side(key, fraction, seed)
    return df.where(side == TRAIN), df.where(side == TEST)


def with_key_side(df: DataFrame, fraction: float = 0.75, seed: int = 1, key: str = KEY,
                  name: str = "split") -> DataFrame:
    return df.withColumn(name, key_side(key, fraction, seed))


def row_unit_hash(seed: int, *cols: str) -> Column:
    """A number in [0, 1) from a seeded 64-bit xxHash of the row's columns (JVM-native, cheap)."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]).bitwiseAND(F.lit(0xFFFFFFFF))
    return h.cast("double") / F.lit(TWO_TO_32)


def row_side(df: DataFrame, fraction: float = 0.9, seed: int = 12) -> Column:
    """'train' or 'test' for a row, from a hash of all its columns; identical rows go together."""
    return F.when(row_unit_hash(seed, *df.columns) < F.lit(fraction), F.lit(TRAIN)).otherwise(F.lit(TEST))


def split_rows(df: DataFrame, fraction: float = 0.9, seed: int = 12) -> tuple[DataFrame, DataFrame]:
    """Disjoint row-level train and test sets, repeatable for a seed under any partitioning."""
    side = row_side(df, fraction, seed)
    return df.where(side == TRAIN), df.where(side == TEST)


def sample_per_stratum(df: DataFrame, stratum: str, rows: int | None = None, seed: int = 1) -> DataFrame:
    """Draw exactly ``rows`` rows of each value of ``stratum``, at random and without replacement.

    By default as many as the rarest value has; a value with fewer rows gives all of them. Rows with a NULL there take no
    part. Every row has a hash of its content, its number among equal rows and the seed, and those with the smallest hashes are drawn:
    the same rows in any order and partitioning. ``df`` must not have columns ``_copy``, ``_bucket`` and ``_place``.

    The hashes are counted in 65,536 buckets per value. Only rows in the bucket where the sample ends are ranked, so no
    task sorts a whole stratum.
    """
    columns = df.columns
    copies = df.where(F.col(stratum).isNotNull()).groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = copies.select(*columns, F.explode(F.expr("sequence(1L, _copies)")).alias("_copy"))
    place = F.xxhash64(F.lit(seed), *columns, "_copy")
    placed = numbered.withColumn("_place", place).withColumn("_bucket", F.shiftrightunsigned(F.col("_place"), 48))
    order = Window.partitionBy(stratum)
    counts = placed.groupBy(stratum, "_bucket").agg(F.count(F.lit(1)).alias("n"))
    if rows is None:
        rows = counts.groupBy(stratum).agg(F.sum("n").alias("n")).agg(F.coalesce(F.min("n"), F.lit(0))).first()[0]
    # How many rows of each bucket belong to the sample: all, some of the last one, or none.
    wanted = counts.select(stratum, "_bucket", "n", (F.lit(rows) - F.sum("n").over(
        order.orderBy("_bucket")) + F.col("n")).alias("_wanted")).where("_wanted > 0")
    found = placed.join(wanted, [stratum, "_bucket"])
    last = found.where("_wanted < n").withColumn("_rank", F.row_number().over(
        Window.partitionBy(stratum, "_bucket").orderBy(F.shiftleft("_place", 16), *columns, "_copy")))
    return found.where("_wanted >= n").select(*columns).unionByName(last.where("_rank <= _wanted").select(*columns))
