"""Intermediate tables on the shared folder, and filters of bounded size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.words import mix
from roadlens.session import work_path

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
FILTER_BITS = 1 << 23
BLOCK = 1 << 16
"""Cells of a sketch that are merged together."""


@contextmanager
def dropped_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made here leave little behind and hold little.

    Spark removes their shuffle files at their end, not when the driver happens to collect its garbage, and hands
    texts to Python 4 MB at a time instead of 64, as a batch is held several times over on its way.
    """
    wanted = {CLEANUP: "true", BATCH_BYTES: "4m"}
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    Later steps start from the files, so a lost executor repeats only the step at hand.
    """
    path = work_path(df.sparkSession, "llm", f"{label}-{uuid.uuid4().hex}")
    with dropped_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_for_now(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``stored``, for a table that nothing reads afterwards: at the end its rows give way to none, to free the disk."""
    path = work_path(df.sparkSession, "llm", f"{label}-{uuid.uuid4().hex}")
    with dropped_shuffles(df.sparkSession):
        df.write.parquet(path)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        df.limit(0).write.mode("overwrite").parquet(path)


def bitmap(slots: DataFrame, size: int = FILTER_BITS) -> np.ndarray:
    """A bitmap of ``size`` bits (1 MB by default) with a bit set for every ``slot``, however many there are."""
    with dropped_shuffles(slots.sparkSession):
        rows = (slots.groupBy((F.col("slot") / 64).cast("int").alias("word"))
                .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toArrow())
    bits = np.zeros(size // 64, np.int64)
    bits[np.asarray(rows["word"])] = np.asarray(rows["bits"])
    return bits


def filter_size(keys: int, most: int = 1 << 27) -> int:
    """Bits for a bitmap of so many keys, at least 16 for each, up to ``most`` (16 MB by default)."""
    return min(most, 1 << max(16, (16 * keys).bit_length()))


def is_set(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether the bit of each slot is set."""
    return (bits[slots >> 6] >> (slots & 63)) & 1 == 1


def id_slot(column: str) -> Column:
    """The slot of an id. Different ids can share one, so whatever passes a filter still has to be joined."""
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)).alias("slot")


def sketch_cells(values: np.ndarray, row: int, bits: int) -> np.ndarray:
    """The cell of each value in a row of a count-min sketch with ``2 ** bits`` cells, 16 bits or more."""
    return (mix(values + np.uint64(row + 1)) >> np.uint64(64 - bits)).astype(np.int64)


def cell_bitmaps(values: DataFrame, cells: Callable[[pa.Array], Iterator[list[np.ndarray]]], bits: int, rows: int = 1, least: int = 1,
                 limit: int = 4_000_000) -> list[np.ndarray]:
    """For each row of ``cells``, a bitmap of ``2 ** bits`` bits with the cells that count ``least`` (one or two) or more.

    ``values`` has one column. Every task holds the cells of up to ``limit`` values at a time, in four bytes each, so ``bits``
    is 32 at most. They are merged by adding them, block by block.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [[] for _ in range(rows)], 0
        for batch in batches:
            for found in cells(batch.column(0)):
                for r in range(rows):
                    held[r].append(found[r].astype(np.uint32))
                size += len(found[0])
                if size > limit:
                    yield from blocks(held)
                    size = 0
        if size:
            yield from blocks(held)

    def blocks(held: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        """Empties ``held`` into the sorted cells of each block; a cell counted twice or more is listed twice."""
        for r in range(rows):
            cells = np.concatenate(held[r])
            held[r].clear()
            cells.sort()
            cells = cells[np.concatenate([[True, True], cells[2:] != cells[:-2]])[: len(cells)]]
            block = cells // BLOCK
            heads = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
            parts = np.split((cells % BLOCK).astype(np.uint16), heads[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(parts), r, np.int32)), pa.array(block[heads].astype(np.int32)),
                 pa.array([p.tobytes() for p in parts], pa.binary())], ["row", "block", "cells"])

    def merge(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(BLOCK, np.int64)
        for cells in part.cells:
            np.add.at(counts, np.frombuffer(cells, np.uint16), 1)
        return pd.DataFrame({"row": [key[0]], "block": [key[1]],
                             "bits": [np.packbits(counts >= least, bitorder="little").tobytes()]})

    merged = (values.mapInArrow(partial, "row int, block int, cells binary")
              .groupBy("row", "block").applyInPandas(merge, "row int, block int, bits binary"))
    bitmaps = [np.zeros((1 << bits) // 8, np.uint8) for _ in range(rows)]
    with dropped_shuffles(values.sparkSession):
        found = merged.toArrow()
    for row, block, part in zip(*found.columns, strict=True):
        at = block.as_py() * BLOCK // 8
        bitmaps[row.as_py()][at: at + BLOCK // 8] = np.frombuffer(part.as_buffer(), np.uint8)
    return bitmaps


def repeated_cells(texts: DataFrame, values: Callable[[pa.Array], Iterator[np.ndarray]], bits: int, rows: int = 2,
                   limit: int = 4_000_000) -> list[np.ndarray]:
    """For each row of a count-min sketch over all ``values`` of the column ``text``, a bitmap of the cells that count two or more."""
    return cell_bitmaps(texts.select("text"), lambda t: ([sketch_cells(found, r, bits) for r in range(rows)] for found in values(t)),
                        bits, rows, 2, limit)


def counts_twice(bitmaps: list[np.ndarray], values: np.ndarray, bits: int) -> np.ndarray:
    """Whether each value may have been counted twice or more; never false for one that was."""
    cells = (sketch_cells(values, r, bits) for r in range(len(bitmaps)))
    return np.logical_and.reduce([(b[c >> 3] >> (c & 7).astype(np.uint8)) & 1 == 1 for b, c in zip(bitmaps, cells, strict=True)])


def packed(parts: np.ndarray, columns: dict[str, np.ndarray], batch_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """One row for each of the ``parts`` that values belong to, with the bytes of its values in every column.

    Spark then moves and sorts a few long rows instead of many short ones.
    """
    order = np.argsort(parts, kind="stable")
    parts = parts[order]
    heads = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]])[: len(parts)])
    bounds = np.append(heads, len(parts))
    arrays = [pa.array(parts[heads].astype(np.int32))]
    for values in columns.values():
        offsets = (bounds * (values.nbytes // max(1, len(values)))).astype(np.int32)
        arrays.append(pa.Array.from_buffers(pa.binary(), len(heads), [None, pa.py_buffer(offsets), pa.py_buffer(values[order])]))
    whole = pa.RecordBatch.from_arrays(arrays, ["part", *columns])
    step = max(1, batch_bytes * len(heads) // max(1, sum(v.nbytes for v in columns.values())))
    for i in range(0, len(heads), step):
        yield whole.slice(i, step)


def unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The values of a column of ``packed`` rows, one row after the other."""
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_buffer(), kind) for x in column)])
