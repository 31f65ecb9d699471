"""Near-duplicate embeddings by cells of random directions and blocked cosine products.

Random directions divide the unit sphere into cells, one around each end of each direction, and a vector belongs to the
nearest. Two similar vectors mostly share a cell, but a border can part them. So there are several independent divisions, as many
as it takes that a pair at the threshold is parted in all of them with a chance of one in a million. This holds for every pair,
whatever the data. Within a cell, vectors are compared in blocks of bounded size.
A vector has one row per division, and their number hardly depends on the size of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.llm.components import components
from roadlens.llm.storage import dropped_shuffles, stored

BLOCK = 8192
"""Rows of a block; a task holds two blocks at a time."""
DIRECTIONS = 1024
"""The most directions of a division. Cells of very large tables are compared in more blocks instead."""


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *,
                 cosine: float = 0.95, cell_rows: int = 4096, missed: float = 1e-6) -> DataFrame:
    """Link vectors with a cosine of at least ``cosine``, computed in double precision.

    Returns one row per input row: ``(id_col, n_links, component_id, kept)``, where ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest id reachable over links, and ``kept`` marks it.
    Vectors that are null, empty or zero, or hold a null or non-finite number, link with nothing, as do rows without an id.
    Vectors of different lengths are compared as if the shorter one ended in zeros. Ids should be unique.

    Up to ``cell_rows`` different vectors are all compared with each other. In larger tables, cells have about so many vectors,
    and a pair exactly at the threshold is missed with a chance of ``missed``, a closer one with less.
    """
    kind = np.float32 if vectors.schema[vector_col].dataType == T.ArrayType(T.FloatType()) else np.float64
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    norm = "aggregate(v, 0D, (s, x) -> s + x * x)"
    sound = rows.where("id is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    # Equal vectors are compared once and counted as often as they occur.
    units = stored(sound.where(f"{norm} > 0").groupBy("v").agg(F.min("id").alias("rep"), F.count("*").alias("copies")),
                   "vectors")
    n, size = units.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(1))).first()
    directions = min(DIRECTIONS, -(-n // (2 * cell_rows))) if n > cell_rows else 0
    divisions = _divisions(directions, cosine, missed)

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(divisions * max(1, 2 * directions), np.int64)
        for _, _, cells in _celled(parts, size, directions, divisions):
            counts += np.bincount(cells.ravel(), minlength=len(counts))
        yield pd.DataFrame({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    with dropped_shuffles(units.sparkSession):
        sizes = units.select("v").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    blocks = np.ones(divisions * max(1, 2 * directions), np.int64)
    blocks[sizes.cell] = -(-sizes.n // BLOCK)

    def place(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row per division for each vector. In a large cell, the block of a vector meets each block."""
        for part, x, cells in _celled(parts, size, directions, divisions):
            whole = pd.DataFrame({"id": part.rep, "copies": part.copies, "cells": [c.tobytes() for c in cells],
                                  "v": [v.tobytes() for v in x.astype(kind)]})
            for cell in cells.T:
                own = part["hash"].to_numpy() % blocks[cell]
                for other in range(blocks[cell].max()):
                    meets = blocks[cell] > other
                    yield whole.assign(cell=cell, a=np.minimum(own, other), b=np.maximum(own, other), own=own)[meets]

    placed = (units.withColumn("hash", F.expr("xxhash64(rep) & 9223372036854775807"))
              .mapInPandas(place, "cell int, a int, b int, own int, id long, copies long, cells binary, v binary"))
    met = stored(placed.groupBy("cell", "a", "b").applyInPandas(
        lambda key, part: _compare(key, part, cosine, kind), "id long, other long, n long"), "met")
    linked = met.where("other is null").groupBy("id").agg(F.sum("n").alias("n"))
    classes = components(met.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    found = (units.select(F.col("v").alias("unit"), "rep", "copies").join(linked.withColumnRenamed("id", "rep"), "rep", "left")
             .join(classes.withColumnRenamed("id", "rep"), "rep", "left"))
    n_links = F.coalesce("n", F.lit(0)) + F.col("copies") - 1
    return (rows.join(found, F.expr("v = unit and id is not null"), "left")
            .select(F.col("id").alias(id_col), F.coalesce(n_links, F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "rep", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """The vectors as rows of ``size`` numbers; shorter ones end in zeros."""
    x = np.zeros((len(vectors), size))
    for i, v in enumerate(vectors):
        x[i, : len(v)] = v
    return x


def _units(x: np.ndarray) -> np.ndarray:
    """The rows with length 1, in double precision."""
    x = x / np.abs(x).max(axis=1, keepdims=True).astype(np.float64)  # so that squares stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _divisions(directions: int, cosine: float, missed: float) -> int:
    """How many divisions it takes that a pair at the threshold shares no cell with a chance of ``missed`` at most."""
    if not directions:
        return 1
    # Along random directions, the products of two unit vectors are normal numbers correlated by their cosine.
    r = np.random.default_rng(0)
    trials = 4_000_000 // directions if directions > 100 else 40_000
    x, z = r.standard_normal((2, trials, directions), np.float32)
    y = cosine * x + np.sqrt(1 - cosine**2) * z
    home = np.abs(x).argmax(axis=1)
    at = np.arange(trials), home
    share = np.mean((np.abs(y).argmax(axis=1) == home) & (x[at] * y[at] > 0))
    share -= 2 * np.sqrt(share * (1 - share) / trials)
    return int(np.ceil(np.log(missed) / np.log(1 - share)))


def _celled(parts: Iterator[pd.DataFrame], size: int, directions: int, divisions: int) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Each part with its vectors as a matrix and the cell of its vectors in every division. The directions are the same in every task."""
    r = np.random.default_rng(1)
    axes = [r.standard_normal((size, directions), np.float32) for _ in range(divisions)]
    for part in parts:
        if not len(part):
            continue
        x, cells = _matrix(part.v, size), np.zeros((len(part), divisions), np.int32)
        if directions:
            units = _units(x).astype(np.float32)
            for d, axis in enumerate(axes):
                along = units @ axis
                home = np.abs(along).argmax(axis=1)
                cells[:, d] = 2 * (d * directions + home) + (along[np.arange(len(part)), home] < 0)
        yield part, x, cells


def _compare(key: tuple, part: pd.DataFrame, cosine: float, kind: type) -> pd.DataFrame:
    """Links within a block or between two: their number per vector, and links enough to connect all that are linked here.

    A pair that shares cells of several divisions is linked in the first of them only.
    """
    mine, theirs = part[part.own == key[1]], part[part.own == key[2]]
    if not len(mine) or not len(theirs):
        return pd.DataFrame({"id": [], "other": [], "n": []}).astype({"id": "int64", "other": "Int64", "n": "int64"})
    x, y = (_units(np.frombuffer(b"".join(p.v), kind).reshape(len(p), -1)) for p in (mine, theirs))
    cells, others_cells = (np.frombuffer(b"".join(p.cells), np.int32).reshape(len(p), -1) for p in (mine, theirs))
    ids, others = mine.id.to_numpy(), theirs.id.to_numpy()
    copies, others_copies = mine.copies.to_numpy(), theirs.copies.to_numpy()
    first = int(np.flatnonzero(cells[0] == key[0])[0])
    group = np.arange(len(y))  # vectors of the block that are known to be connected
    counts, others_counts, links = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64), []
    for lo in range(0, len(x), 256):
        near = x[lo: lo + 256] @ y.T >= cosine
        i, j = np.nonzero(near)
        new = ids[lo + i] != others[j]
        for d in range(first):
            new &= cells[lo + i, d] != others_cells[j, d]
        i, j = i[new], j[new]
        np.add.at(counts, lo + i, others_copies[j])
        if key[1] != key[2]:
            np.add.at(others_counts, j, copies[lo + i])
        for at in np.split(np.arange(len(i)), np.flatnonzero(np.diff(i)) + 1) if len(i) else []:
            groups, heads = np.unique(group[j[at]], return_index=True)
            links += [(ids[lo + i[at[0]]], others[j[at[h]]]) for h in heads]
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
    counted = pd.DataFrame({"id": np.concatenate([ids, others]), "n": np.concatenate([counts, others_counts])})
    links = pd.DataFrame(links, columns=["id", "other"])
    return pd.concat([counted[counted.n > 0], links.assign(n=0)]).astype(
        {"id": "int64", "other": "Int64", "n": "int64"})[["id", "other", "n"]]
