"""Connected components of a link table, as repeated joins on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Return ``(id, component)``: for every id in ``links (a, b)`` the smallest id it is connected to.

    Each step hooks every id to the smallest id next to it, first for larger neighbours,
    then for smaller ones, until the links form stars. Minima are aggregated before
    the shuffle, so a star with very many ids stays spread over the tasks, and every
    step is written to the shared folder. Links with a null end or two equal ends say nothing.
    """
    edges = (links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .where("a is not null and b is not null and a <> b").distinct())
    edges = stored(edges, "links")
    state = _state(edges)
    while True:
        both = edges.union(edges.select("low", "high")).toDF("id", "other")
        least = both.groupBy("id").agg(F.min("other").alias("least"))
        least = least.select("id", F.least("id", "least").alias("least"))
        hooked = (both.where("other > id").join(least, "id")
                  .select(F.col("other").alias("high"), F.col("least").alias("low")))
        least = hooked.groupBy("high").agg(F.min("low").alias("least"))
        ends = F.array(F.struct(F.col("low").alias("high"), F.col("least").alias("low")),
                       F.struct(F.col("high").alias("high"), F.col("least").alias("low")))
        edges = stored(hooked.distinct().join(least, "high").select(F.explode(ends).alias("e"))
                       .select("e.*").where("high <> low").distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    low = edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(low)


def _state(edges: DataFrame) -> tuple:
    """Count and checksum of the links, to see whether a step changed them."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first())
