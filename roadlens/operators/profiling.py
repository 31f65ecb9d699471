"""Table profiling: summary statistics, missing values, correlations and distributions.

Every statistic is computed as a distributed aggregate with map-side combining;
only fixed-size results (one row per column, or per column pair) ever reach the
driver or a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from roadlens.session import ensure_checkpoint_dir

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)

DESCRIBE_STATS = ("n", "mean", "std", "min", "p25", "p50", "p75", "max")


def numeric_columns(df: DataFrame, start: int = 0) -> list[str]:
    """Names of numeric columns, in table order, from position ``start`` on."""
    return [f.name for f in df.schema.fields[start:] if isinstance(f.dataType, NUMERIC_TYPES)]


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType))


def _present(df: DataFrame, c: str) -> Column:
    """The column as DOUBLE, with NaN treated as missing."""
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v) if _is_float(df, c) else v


def _stack(wide: DataFrame, rows: Sequence[tuple[str, ...]], out: str) -> DataFrame:
    """Turn a one-row frame into rows; each tuple lists SQL expressions for one output row."""
    body = ", ".join(", ".join(r) for r in rows)
    return wide.selectExpr(f"stack({len(rows)}, {body}) AS ({out})")


def _q(name: str) -> str:
    return "'" + name.replace("'", "\\'") + "'"


QUARTILES = (0.25, 0.5, 0.75)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, v, c): how often each non-missing value occurs in each column.

    Rows are unpivoted and counted with map-side combining, so a coded column
    shrinks to a handful of rows per task before anything is shuffled.
    """
    stack = ", ".join(f"{_q(c)}, CAST(`{c}` AS DOUBLE)" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, v)")
    return (long.where(F.col("v").isNotNull() & ~F.isnan("v"))
            .groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("c")))


def exact_quantiles(counts: DataFrame, probs: Sequence[float] = QUARTILES) -> DataFrame:
    """(column_name, p, q): exact interpolated quantiles from value counts, without one task per column.

    The counts are range-partitioned by (column, value) and checkpointed, which fixes
    each row's partition. Per-partition totals (partitions x columns rows) give each
    partition's starting rank; a running sum inside each partition then gives every
    value's rank interval, and the values at the two ranks around each quantile are
    picked out with a join against one small row per (column, quantile).
    """
    spark = counts.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (counts.repartitionByRange(parts, "column_name", "v")
              .withColumn("pid", F.spark_partition_id()).checkpoint())
    totals = ranged.groupBy("column_name", "pid").agg(F.sum("c").alias("pc"))
    before = Window.partitionBy("column_name").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("column_name", "pid", F.coalesce(F.sum("pc").over(before), F.lit(0)).alias("off"))
    inside = Window.partitionBy("column_name", "pid").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    ranks = (ranged.join(F.broadcast(offsets), ["column_name", "pid"])
             .select("column_name", "v", (F.col("off") + F.sum("c").over(inside)).alias("end"), "c"))
    n = totals.groupBy("column_name").agg(F.sum("pc").alias("n"))
    targets = n.select("column_name", F.explode(F.array(*[F.lit(p) for p in probs])).alias("p"), "n")
    h = (F.col("n") - 1) * F.col("p")
    targets = targets.select("column_name", "p", F.floor(h).alias("lo"), F.ceil(h).alias("hi"),
                             (h - F.floor(h)).alias("frac"))
    start = F.col("end") - F.col("c")
    hit_lo = (start <= F.col("lo")) & (F.col("lo") < F.col("end"))
    hit_hi = (start <= F.col("hi")) & (F.col("hi") < F.col("end"))
    picked = ranks.join(F.broadcast(targets), "column_name").where(hit_lo | hit_hi)
    return (picked.groupBy("column_name", "p")
            .agg(F.max(F.when(hit_lo, F.col("v"))).alias("v_lo"), F.max(F.when(hit_hi, F.col("v"))).alias("v_hi"),
                 F.first("frac").alias("frac"))
            .select("column_name", "p",
                    (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("q")))


DESCRIBE_SCHEMA = ("column_name string, n bigint, mean double, std double, min double, p25 double, "
                   "p50 double, p75 double, max double")


def describe(df: DataFrame, columns: Sequence[str] | None = None, approximate: bool = False,
             accuracy: int = 10000) -> DataFrame:
    """Per numeric column: n, mean, sample std, min, quartiles (linear interpolation), max.

    Exact statistics read the rows once, into value counts per (column, value) with
    map-side combining; the moments, the range and the quartiles
    (:func:`exact_quantiles`) are then aggregates of that much smaller table, and the
    result (one row per column) is assembled on the driver. ``approximate=True``
    instead computes everything in one pass over the rows, quartiles from fixed-size
    sketches with rank error at most n / ``accuracy``.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    if approximate:
        aggs = []
        for i, c in enumerate(cols):
            v = _present(df, c)
            aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"),
                     F.stddev_samp(v).alias(f"std{i}"), F.min(v).alias(f"min{i}"),
                     F.percentile_approx(v, list(QUARTILES), accuracy).alias(f"q{i}"),
                     F.max(v).alias(f"max{i}")]
        rows = [(_q(c), f"n{i}", f"mean{i}", f"std{i}", f"min{i}",
                 f"q{i}[0]", f"q{i}[1]", f"q{i}[2]", f"max{i}") for i, c in enumerate(cols)]
        out = _stack(df.agg(*aggs), rows, "column_name, n, mean, std, min, p25, p50, p75, max")
        return out.select("column_name", F.col("n").cast("bigint").alias("n"),
                          *[F.col(s).cast("double").alias(s) for s in DESCRIBE_STATS[1:]])

    spark = df.sparkSession
    counts = value_counts(df, cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first = {r.column_name: r for r in counts.groupBy("column_name").agg(
            F.sum("c").alias("n"), F.sum(F.col("v") * F.col("c")).alias("sv"),
            F.min("v").alias("lo"), F.max("v").alias("hi")).collect()}
        means = spark.createDataFrame([(c, r.sv / r.n) for c, r in first.items()] or [("", 0.0)],
                                      "column_name string, mean double")
        # Sum of squared deviations from the exact mean: a second pass, over the counts only.
        ss = {r.column_name: r.ss for r in counts.join(F.broadcast(means), "column_name")
              .groupBy("column_name").agg(F.sum(F.col("c") * (F.col("v") - F.col("mean")) ** 2).alias("ss"))
              .collect()}
        quart = {(r.column_name, r.p): r.q for r in
                 exact_quantiles(counts).collect()}
    finally:
        counts.unpersist()
    rows = []
    for c in cols:
        r = first.get(c)
        if r is None:
            rows.append((c, 0, None, None, None, None, None, None, None))
            continue
        std = math.sqrt(ss[c] / (r.n - 1)) if r.n > 1 else None
        rows.append((c, int(r.n), r.sv / r.n, std, r.lo, *[quart.get((c, p)) for p in QUARTILES], r.hi))
    return spark.createDataFrame(rows, DESCRIBE_SCHEMA)


def null_map(df: DataFrame, band: Column | None = None) -> DataFrame:
    """Missing values per column (NULL, or NaN in a floating column) with the row count.

    With ``band``, an expression over the columns, rows are counted per value of it; otherwise 'all' is the only band.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(df.columns):
        missing = F.col(c).isNull()
        if _is_float(df, c):
            missing = missing | F.isnan(F.col(c))
        aggs.append(F.count(F.when(missing, 1)).alias(f"m{i}"))
    if band is None:
        wide = df.agg(*aggs).withColumn("band", F.lit("all"))
    else:
        wide = df.groupBy(band.alias("band")).agg(*aggs)
    rows = [("band", _q(c), f"m{i}", "n_rows") for i, c in enumerate(df.columns)]
    out = _stack(wide, rows, "band, column_name, n_null, n_rows")
    return out.select("band", "column_name", F.col("n_null").cast("bigint"),
                      F.col("n_rows").cast("bigint"))


def _comoment_partials(k: int, shift: np.ndarray):
    """Per-partition pairwise-complete sums of shifted values, for every column pair.

    For mask M (value present) and shifted values X (0 where missing), the sums over
    rows where both i and j are present are matrix products: n = M'M, sx = X'M,
    sy = M'X, sxx = (X*X)'M, syy = M'(X*X), sxy = X'X. Each Arrow batch costs a few
    k x k matrix products; each partition emits k*k rows of partial sums.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros((k, k))
        sx = np.zeros((k, k))
        sxx = np.zeros((k, k))
        sxy = np.zeros((k, k))
        seen = False
        for pdf in batches:
            if pdf.empty:
                continue
            seen = True
            x = pdf.to_numpy(dtype=np.float64) - shift
            m = ~np.isnan(x)
            x = np.where(m, x, 0.0)
            mf = m.astype(np.float64)
            n += mf.T @ mf
            sx += x.T @ mf
            sxx += (x * x).T @ mf
            sxy += x.T @ x
        if not seen:
            return
        ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({
            "i": ii.ravel().astype(np.int32), "j": jj.ravel().astype(np.int32),
            "n": n.ravel(), "sx": sx.ravel(), "sy": sx.T.ravel(),
            "sxx": sxx.ravel(), "syy": sxx.T.ravel(), "sxy": sxy.ravel(),
        })
    return run


PARTIAL_SCHEMA = ("i int, j int, n double, sx double, sy double, sxx double, syy double, "
                  "sxy double")


def correlations(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson's r for every ordered pair of numeric columns, over rows where both are present.

    r is NULL when fewer than two rows have both values or either column is constant
    over them. Values are shifted by their column means (one cheap aggregate) before
    the sums, which keeps the one-pass formula numerically stable. The partial sums
    come from an Arrow-batched pass per partition and are added up by Spark.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    k = len(cols)
    vals = df.select(*[_present(df, c).alias(f"c{i}") for i, c in enumerate(cols)])
    means_row = vals.agg(*[F.avg(f"c{i}").alias(f"c{i}") for i in range(k)]).first()
    shift = np.array([0.0 if means_row[i] is None else float(means_row[i]) for i in range(k)])
    partial = vals.mapInPandas(_comoment_partials(k, shift), PARTIAL_SCHEMA)
    s = partial.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in
                                        ("n", "sx", "sy", "sxx", "syy", "sxy")])
    n = F.col("n")
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    vy = F.col("syy") - F.col("sy") * F.col("sy") / n
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    # A variance that is only rounding noise relative to its sum of squares means a
    # constant column over these rows.
    flat = (vx <= F.lit(1e-12) * F.col("sxx")) | (vy <= F.lit(1e-12) * F.col("syy"))
    r = F.when((n >= 2) & ~flat,
               F.when(F.col("i") == F.col("j"), F.lit(1.0))
               .otherwise(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cxy / F.sqrt(vx * vy)))))
    names = F.array(*[F.lit(c) for c in cols])
    return s.select(F.element_at(names, F.col("i") + 1).alias("column_a"),
                    F.element_at(names, F.col("j") + 1).alias("column_b"),
                    r.cast("double").alias("r"))


def joint_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per distinct combination of ``columns``, as ``n``.

    Histograms and pair distributions are both marginals of this table, so one
    partially-aggregated pass over the rows serves both.
    """
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))


def histograms(joint: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width histograms of ``columns`` from a joint-count table.

    Over non-NULL values, min..max is cut into ``bins`` bins numbered from 1; the
    maximum falls in the last bin and a constant column has everything in bin 1.
    """
    stack = ", ".join(f"{_q(c)}, CAST(`{c}` AS DOUBLE)" for c in columns)
    values = (joint.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, v)", "n")
              .where(F.col("v").isNotNull())
              .groupBy("column_name", "v").agg(F.sum("n").alias("n")))
    # Bounds per column: one row per profiled column, so the broadcast is bounded by
    # the column list, not by the data.
    bounds = values.groupBy("column_name").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    ranged = values.join(F.broadcast(bounds), "column_name")
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.lit(bins), (F.lit(1) + F.floor(F.lit(bins) * (F.col("v") - F.col("lo"))
                                                  / (F.col("hi") - F.col("lo")))).cast("int")))
    binned = ranged.select("column_name", b.cast("int").alias("bin"), "n", "lo", "hi", width.alias("w"))
    return (binned.groupBy("column_name", "bin")
            .agg(F.first("lo").alias("lo"), F.first("w").alias("w"), F.sum("n").alias("n_rows"))
            .select("column_name", "bin",
                    (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_low"),
                    F.when(F.col("w") == 0, F.col("lo"))
                    .otherwise(F.col("lo") + F.col("bin") * F.col("w")).alias("bin_high"),
                    F.col("n_rows").cast("bigint")))


def pair_distributions(joint: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Joint value counts of every pair of ``columns`` (x before y), from a joint-count table."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    structs = F.array(*[
        F.struct(F.lit(a).alias("column_x"), F.lit(b).alias("column_y"),
                 F.col(a).cast("int").alias("x"), F.col(b).cast("int").alias("y"))
        for a, b in pairs
    ])
    exploded = joint.select(F.inline(structs), "n")
    return (exploded.where(F.col("x").isNotNull() & F.col("y").isNotNull())
            .groupBy("column_x", "column_y", "x", "y")
            .agg(F.sum("n").cast("bigint").alias("n_rows")))


def profile_long(df: DataFrame, corr_start: int = 2) -> DataFrame:
    """Describe, missing-value and correlation sections as one long table.

    Rows (section, column_a, column_b, statistic, value); correlations cover the
    numeric columns from position ``corr_start`` on.
    """
    d = describe(df)
    stack = ", ".join(f"'{s}', CAST(`{s}` AS DOUBLE)" for s in DESCRIBE_STATS)
    desc = d.selectExpr("'describe' AS section", "column_name AS column_a",
                        "CAST(NULL AS STRING) AS column_b",
                        f"stack({len(DESCRIBE_STATS)}, {stack}) AS (statistic, value)")
    nm = null_map(df)
    nulls = nm.selectExpr("'nulls' AS section", "column_name AS column_a",
                          "CAST(NULL AS STRING) AS column_b",
                          "stack(2, 'n_null', CAST(n_null AS DOUBLE), 'n_rows', CAST(n_rows AS DOUBLE))"
                          " AS (statistic, value)")
    cr = correlations(df, numeric_columns(df, corr_start))
    corr = cr.selectExpr("'corr' AS section", "column_a", "column_b", "'r' AS statistic",
                         "r AS value")
    return desc.unionByName(nulls).unionByName(corr)


def severity_by_condition(df: DataFrame, conditions: Sequence[str], severity: str = "accident_severity") -> DataFrame:
    """Accidents per value of each condition column, split by severity (1 fatal, 2 serious, 3 slight).

    One pass: the condition columns are unpivoted and counted with map-side combining,
    so a hot value is pre-aggregated in every task. NULL is a value of its own.
    """
    stack = ", ".join(f"{_q(c)}, CAST(`{c}` AS INT)" for c in conditions)
    long = df.selectExpr(f"stack({len(conditions)}, {stack}) AS (condition, value)", f"`{severity}` AS s")
    sev = F.col("s")
    return (long.groupBy("condition", "value")
            .agg(F.count(F.lit(1)).alias("n_accidents"),
                 F.count(F.when(sev == 1, 1)).alias("n_fatal"),
                 F.count(F.when(sev == 2, 1)).alias("n_serious"),
                 F.count(F.when(sev == 3, 1)).alias("n_slight"))
            .select("condition", "value", "n_accidents", "n_fatal", "n_serious", "n_slight",
                    ((F.col("n_fatal") + F.col("n_serious")) / F.col("n_accidents")).alias("severe_share")))

