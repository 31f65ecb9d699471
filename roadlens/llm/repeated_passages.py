"""Removal of passages that repeat across documents, behind a count-min prefilter.

A passage repeats if a window of consecutive words also starts in a document with a
smaller id. Looking every window up would shuffle one row per word. Instead, every window is
represented by its anchor, the run of half its length with the smallest hash inside it: equal
windows have equal anchors, and neighbouring windows mostly share one. Count-min sketches
of the anchors, one per partition, are merged by adding them; the merged sketch never
counts too few. Only windows whose anchor is estimated to repeat are grouped exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.storage import bitmap, counts_twice, id_slot, is_set, repeated_cells, stored
from roadlens.llm.words import SPACED, mix, rolling, signed, slices, split_words


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                              window: int = 50, max_sketch_bits: int = 30) -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller id.

    Words are runs of characters other than ASCII white space. Returns one row per input row: ``(id_col,
    kept_text, n_words, n_removed)``, with the kept words joined by single spaces; a null text has no words.
    Windows are judged on the input. Rows without an id neither lose words nor make others lose
    them, and rows that share an id do not affect each other.

    The sketch has about eight cells per anchor, at most ``2 ** max_sketch_bits``. One bit
    per cell and row reaches the tasks, so at most 256 MB by default. With more anchors than that, more
    windows are grouped exactly; the result stays the same.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("version", F.xxhash64("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = int(np.clip(np.ceil(np.log2(size / (3 * window) * 8 + 1)), 16, max_sketch_bits))
    repeated = docs.sparkSession.sparkContext.broadcast(
        repeated_cells(rows.where("id is not null"), lambda texts: _anchors(texts, window), bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, words, anchors, fits in _windows(batch.column("text"), window):
                fits = fits & counts_twice(repeated.value, anchors, bits)
                at = np.flatnonzero(fits)
                values, text = words.windows(window)[0][at], words.text[at]
                take = pa.array(lo + text)
                yield pa.RecordBatch.from_arrays(
                    [signed(values), pa.array((mix(words.hash[at] ^ rolling(words.hash, window - 1)[at])
                                               >> np.uint64(33)).astype(np.int32)),
                     batch.column("id").take(take), batch.column("version").take(take),
                     pa.array((at - words.first[text]).astype(np.int32))],
                    ["window", "more", "id", "version", "start"])

    found = stored(rows.where("id is not null").mapInArrow(
        candidates, "window long, more int, id long, version long, start int"), "windows")
    firsts = (found.groupBy("window", "more").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .where("first < last").drop("last"))
    covered = stored(found.join(firsts, ["window", "more"]).where("id > first")
               .groupBy("id", "version").agg(F.collect_set("start").alias("starts")), "covered")
    # Only documents that may lose words are sent to a join; the others stay where they are.
    losing = bitmap(covered.select(id_slot("id")))

    def picked(batches: Iterator[pa.RecordBatch], wanted: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = is_set(losing, np.asarray(batch.column("slot"))) == wanted
            yield batch.filter(pa.array(some)).select(["id", "version", "text"])

    # Each text passes through one Python worker per task: those that stay are picked and rewritten in the same step.
    slotted = rows.select("id", "version", "text", id_slot("id"))
    kept = "id long, kept_text string, n_words long, n_removed long"
    changed = (slotted.mapInArrow(lambda batches: picked(batches, True), "id long, version long, text string")
               .join(covered, ["id", "version"], "left").select("id", "text", "starts")
               .mapInArrow(lambda batches: _remove(batches, window), kept))
    unchanged = slotted.mapInArrow(lambda batches: _remove(picked(batches, False), window), kept)
    return changed.unionByName(unchanged).withColumnRenamed("id", id_col)


def passage_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of words, of removed words, and the SHA-256 of what is kept."""
    return without_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def _windows(texts: pa.Array, window: int) -> Iterator[tuple]:
    """Per slice of texts: the rows, the words, the anchor of the window at each word, and whether it fits."""
    part = max(1, window // 2)
    for lo, hi, data, offsets in slices(texts):
        words = split_words(data, offsets, SPACED)
        _, fits = words.windows(window)
        if not len(fits):
            continue
        # The smallest of window - part + 1 neighbouring values, by doubling the reach.
        least, reach, span = rolling(words.hash, part), 1, window - part + 1
        while reach < span:
            step = min(reach, span - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        yield lo, hi, words, least, fits


def _anchors(texts: pa.Array, window: int) -> Iterator[np.ndarray]:
    """The anchors of all windows; one text counts once per run of windows with the same anchor."""
    for _, _, words, anchors, fits in _windows(texts, window):
        text, new = words.text[: len(anchors)], fits.copy()
        new[1:] &= (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
        yield anchors[new]


def _remove(batches: Iterator[pa.RecordBatch], window: int, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Leave out the words covered by windows at the given ``starts``, if there are any, for so many texts at a time."""
    for whole in batches:
        for at in range(0, whole.num_rows, rows):
            batch = whole.slice(at, rows)
            kept, totals, gone = [], [], []
            lists = batch.column("starts") if "starts" in batch.schema.names else [None] * batch.num_rows
            for text, starts in zip(batch.column("text").cast(pa.binary()), lists, strict=True):
                words = (text.as_py() or b"").split()  # bytes split at ASCII white space only
                totals.append(len(words))
                if starts is not None and starts.is_valid:
                    starts, change = np.asarray(starts.values), np.zeros(len(words) + 1, np.int64)
                    change[starts] += 1
                    change[starts + window] -= 1
                    words = [w for w, c in zip(words, np.cumsum(change[:-1]).tolist(), strict=True) if not c]
                gone.append(totals[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.binary()).view(pa.string()), pa.array(totals, pa.int64()), pa.array(gone, pa.int64())],
                ["id", "kept_text", "n_words", "n_removed"])
