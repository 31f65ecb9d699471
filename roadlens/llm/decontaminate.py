"""Benchmark decontamination by a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words, and a document that holds
a window holds all of its words. So it is enough to look for the first word of a window
when its words are ordered by rarity in the corpus. The place of that word in the window
bounds where the window can start, and the length of the document bounds where it can end.
What is left is verified by joining on the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.storage import FILTER_BITS, bitmap, is_set, stored
from roadlens.llm.words import ALPHANUMERIC_LOWER, mix, rolling, signed, slices, split_words

def contamination(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = 13) -> DataFrame:
    """Find the benchmark items of which ``window`` consecutive words occur in a document.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. An item of
    fewer words is one window; an item without words, or without an id, is never found. Returns one row per
    input row: ``(id_col, n_words, n_hit, items)``, where ``n_hit`` counts the words inside any occurrence
    and ``items`` holds the ids found. A null text has no words. Rows are judged one by one, also where they share an id.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    windows = stored(items.where("item is not null").mapInPandas(
        lambda parts: _item_windows(parts, window),
        "item %s, window long, length int, place int, word long, slot long" % items.schema["item"].dataType.simpleString()),
        "items")
    vocabulary = bitmap(windows.select("slot"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    frequency = (rows.select("text").mapInArrow(lambda b: _frequencies(b, vocabulary), "slot long, n long")
                 .groupBy("slot").agg(F.sum("n").alias("n")))
    # The rarest word of each window, at its first place. A word that no document has rules the window out.
    rare = (windows.join(frequency, "slot", "left").groupBy("window", "length")
            .agg(F.expr("min_by(struct(word, place), struct(coalesce(n, 0) as n, word, place))").alias("rare"))
            .select("length", "rare.*"))
    rare = stored(rare, "prefixes")
    lengths = [r.length for r in rare.select("length").distinct().collect()]
    starts = {n: bitmap(rare.where(F.col("length") == n).mapInArrow(_place_slots, "slot long")) for n in lengths}
    words = bitmap(rare.select(F.shiftrightunsigned("word", 64 - SLOT_BITS).alias("slot")))
    found = stored(rows.mapInArrow(
        lambda b: _occurrences(b, words, starts),
        "id %s, n_words long, hits array<struct<window: long, start: int, length: int>>"
        % rows.schema["id"].dataType.simpleString()).withColumn("row", F.monotonically_increasing_id()), "occurrences")
    covered = """aggregate(array_sort(collect_set(struct(start, length))), struct(0 as end, 0L as n), (seen, x) -> struct(
        greatest(seen.end, x.start + x.length) as end,
        seen.n + greatest(0, x.start + x.length - greatest(seen.end, x.start)) as n), seen -> seen.n)"""
    hits = (found.select("row", F.inline("hits"))
            .join(windows.select("window", "length", "item").distinct(), ["window", "length"])
            .groupBy("row").agg(F.expr(covered).alias("n_hit"), F.collect_set("item").alias("items")))
    return (found.drop("hits").join(hits, "row", "left")
            .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items")))


def judged(found: DataFrame, percent: int = 5) -> DataFrame:
    """Add ``contaminated``: at least ``percent`` of the words, and at least one, are hit."""
    return found.withColumn("contaminated", F.expr(f"n_hit > 0 and 100 * n_hit >= {percent} * n_words"))


def contamination_digests(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document the words, hits and number of items, a SHA-256 of the item ids, and the verdict."""
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return judged(contamination(docs, benchmark)).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), "contaminated")


SLOT_BITS = FILTER_BITS.bit_length() - 1


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _item_windows(parts: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """One row per word of every window of the items."""
    for part in parts:
        for item, text in zip(part["item"], part["text"], strict=True):
            data = np.frombuffer((text or "").encode(), np.uint8)
            words = split_words(data, np.array([0, len(data)]), ALPHANUMERIC_LOWER).hash
            length = min(size, len(words))
            if not length:
                continue
            hashes = rolling(words, length)
            start, place = (x.ravel() for x in np.indices((len(hashes), length)))
            word = words[start + place]
            yield pd.DataFrame({"item": [item] * len(word), "window": hashes[start].view(np.int64), "length": length,
                                "place": place, "word": word.view(np.int64), "slot": _slots(word)})


def _frequencies(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often the words of the benchmark occur in a partition of the corpus."""
    counts = np.zeros(FILTER_BITS, np.int32)
    for batch in batches:
        for _, _, data, offsets in slices(batch.column("text")):
            slots = _slots(split_words(data, offsets, ALPHANUMERIC_LOWER).hash)
            values, n = np.unique(slots[is_set(vocabulary, slots)], return_counts=True)
            counts[values] += n.astype(np.int32)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen].astype(np.int64))], ["slot", "n"])


def _at_place(words: np.ndarray, place: np.ndarray | int) -> np.ndarray:
    """The slot of a word at a place of a window."""
    return _slots(mix(words + np.uint64(1) + np.asarray(place).astype(np.uint64)))


def _place_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = _at_place(np.asarray(batch.column("word")).view(np.uint64), np.asarray(batch.column("place")))
        yield pa.RecordBatch.from_arrays([pa.array(slots)], ["slot"])


def _occurrences(batches: Iterator[pa.RecordBatch], rare: np.ndarray,
                 starts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Per document its number of words, and the windows that a rare word at its place suggests."""
    for batch in batches:
        for lo, hi, data, offsets in slices(batch.column("text")):
            words = split_words(data, offsets, ALPHANUMERIC_LOWER)
            at = np.flatnonzero(is_set(rare, _slots(words.hash)))
            begin = np.repeat(words.first[:-1], np.diff(words.first))[at]
            end = np.repeat(words.first[1:], np.diff(words.first))[at]
            hits = []
            for length, places in starts.items():
                own = [at[is_set(places, _at_place(words.hash[at], p)) & (at - p >= begin) & (at - p + length <= end)] - p
                       for p in range(length)]
                start = np.unique(np.concatenate(own))
                if len(start):
                    hits.append((start, rolling(words.hash, length)[start], np.full(len(start), length, np.int32)))
            start, window, length = (np.concatenate(x) for x in zip(*hits, strict=True)) if hits else (
                np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int32))
            order = np.argsort(start, kind="stable")
            start, window, length = start[order], window[order], length[order]
            text = np.searchsorted(words.first, start, side="right") - 1
            ends = np.searchsorted(start, words.first).astype(np.int32)
            found = pa.StructArray.from_arrays(
                [signed(window), pa.array((start - words.first[text]).astype(np.int32)), pa.array(length)],
                ["window", "start", "length"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(lo, hi - lo), pa.array(np.diff(words.first)),
                 pa.ListArray.from_arrays(pa.array(ends), found)], ["id", "n_words", "hits"])
