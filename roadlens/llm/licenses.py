"""License notices in texts, by phrases and by an exact set-similarity join.

The words of each notice form a set, and so do the words of each block of a text. A block meets a notice if it holds
a given share of the notice's words. Words are ordered by how often the corpus has them, the rarest first: a block and a notice
that share enough words then share one among their first few, so only these are joined. Pairs whose first shared word
stands so late that too few words are left are dropped, and the others are counted in full.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.storage import stored
from roadlens.llm.words import ALPHANUMERIC_LOWER, Words, slices, split_words

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
"""Words that name a license wherever they stand one after the other."""

# The opening words of common license notices, as their publishers state them.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
               "http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
             "Public License as published by the Free Software Foundation"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
            "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/"),
    ("unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                  "publish, use, compile, sell, or distribute this software"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, percent: int = 80,
                    phrases: dict[str, str] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """Find phrases that name a license, and blocks with at least ``percent`` of 100 different words of a notice.

    Words are runs of ASCII letters, digits and characters beyond ASCII, in lower case (A-Z only). Blocks are twice as long as
    the longest notice and overlap by half, so every whole notice lies within one. Returns one row per input row: ``(id_col,
    n_words, n_phrases, first_word, last_word, phrase_labels, labels, score)``: where the first and the last phrase begin, counted in
    words from 0 (null without any), the labels of the phrases and those of phrases and notices, sorted, and the largest
    share of a notice found, which is 1 for a phrase. A null text is empty; rows with equal ids are judged apart.

    The notices are few, so every task holds their words.
    """
    sets = [_words([text])[0] for _, text in notices]
    vocabulary = _ordered(docs, text_col, np.unique(np.concatenate([np.zeros(0, np.uint64), *(s.hash for s in sets)])))
    ranks = [np.flatnonzero(np.isin(vocabulary, s.hash)).tolist() for s in sets]
    needed = [ceil(len(r) * percent / 100) for r in ranks]
    half = max((len(s.hash) for s in sets), default=1)
    fewest = min(needed, default=1)
    named = [(_words([p])[0].hash, label) for p, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in slices(batch.column("text")):
                words = split_words(data, offsets, ALPHANUMERIC_LOWER)
                places = [_places(words, phrase) for phrase, _ in named]
                texts, starts = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*places, ([], []), strict=True))
                first, last = np.full(hi - lo, half + len(words.hash)), np.full(hi - lo, -1)
                np.minimum.at(first, texts.astype(np.int64), starts.astype(np.int64))
                np.maximum.at(last, texts.astype(np.int64), starts.astype(np.int64))
                labels = [sorted({label for (text, _), (_, label) in zip(places, named, strict=True) if (text == t).any()})
                          if last[t] >= 0 else [] for t in range(hi - lo)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(lo, hi - lo), pa.array(np.diff(words.first)),
                     pa.array(np.bincount(texts.astype(np.int64), minlength=hi - lo)), pa.array(first, mask=last < 0),
                     pa.array(last, mask=last < 0), pa.array(labels, pa.list_(pa.string())),
                     _blocks(words, vocabulary, half, fewest)],
                    ["id", "n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "blocks"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    scanned = stored(rows.mapInArrow(scan, f"id {kind}, n_words long, n_phrases long, first_word long, last_word long, "
                                           "phrase_labels array<string>, blocks array<array<int>>")
                     .withColumn("row", F.monotonically_increasing_id()), "notices")
    table = docs.sparkSession.createDataFrame(
        [(i, notices[i][0], ranks[i], len(ranks[i]), needed[i]) for i in range(len(notices))],
        "notice int, label string, ranks array<int>, size int, needed int")
    prefix = table.select("*", F.posexplode(F.expr("slice(ranks, 1, size - needed + 1)")).alias("i", "rank"))
    blocks = scanned.where(F.size("blocks") > 0).select("row", F.posexplode("blocks").alias("block", "words"))
    heads = blocks.select("*", F.size("words").alias("n"),
                          F.posexplode(F.slice("words", 1, F.size("words") - fewest + 1)).alias("j", "rank"))
    # By the first word that both have, at most the rest of the shorter one can still be shared.
    able = (F.col("n") >= F.col("needed")) & (1 + F.least(F.col("size") - F.col("i"), F.col("n") - F.col("j")) - 1 >= F.col("needed"))
    pairs = heads.join(F.broadcast(prefix), "rank").where(able).select("row", "block", "label", "notice", "words", "ranks", "size", "needed")
    shared = F.size(F.array_intersect("words", "ranks"))
    found = (pairs.dropDuplicates(["row", "block", "notice"]).where(shared >= F.col("needed"))
             .groupBy("row").agg(F.collect_set("label").alias("more"), F.max(shared / F.col("size")).alias("share")))
    return scanned.drop("blocks").join(found, "row", "left").select(
        F.col("id").alias(id_col), "n_words", "n_phrases", "first_word", "last_word", "phrase_labels",
        F.array_sort(F.array_union("phrase_labels", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_phrases") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def license_report(docs: DataFrame) -> DataFrame:
    """License labels of every document, as comma-joined text."""
    return license_notices(docs).select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def _words(texts: list[str]) -> list[Words]:
    return [split_words(data, offsets, ALPHANUMERIC_LOWER) for _, _, data, offsets in slices(pa.array(texts, pa.string()))]


def _ordered(docs: DataFrame, text_col: str, hashes: np.ndarray) -> np.ndarray:
    """The given words by the number of times all texts have them, the rarest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(hashes), np.int64)
        for batch in batches:
            for _, _, data, offsets in slices(batch.column("text")):
                at = _index(hashes, split_words(data, offsets, ALPHANUMERIC_LOWER).hash)
                total += np.bincount(at[at >= 0], minlength=len(hashes))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(hashes))), pa.array(total)], ["i", "n"])

    counts = np.zeros(len(hashes), np.int64)
    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "i long, n long").groupBy("i").agg(F.sum("n").alias("n"))
    for row in rows.collect():
        counts[row.i] = row.n
    return hashes[np.lexsort((hashes, counts))]


def _index(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value stands in an ascending list; -1 if it does not."""
    if not len(ordered):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[at] == values, at, -1)


def _places(words: Words, phrase: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts and the word numbers at which a phrase begins."""
    at = np.flatnonzero(words.hash[: max(0, len(words.hash) - len(phrase) + 1)] == phrase[0])
    for i in range(1, len(phrase)):
        at = at[words.hash[at + i] == phrase[i]]
    text = np.searchsorted(words.first, at, side="right") - 1
    inside = at + len(phrase) <= words.first[text + 1]
    return text[inside], (at - words.first[text])[inside]


def _blocks(words: Words, vocabulary: np.ndarray, half: int, fewest: int) -> pa.Array:
    """Per text the blocks with at least ``fewest`` different words of the notices, as their ranks in ascending order."""
    order = np.argsort(vocabulary)
    at = _index(vocabulary[order], words.hash)
    known = np.flatnonzero(at >= 0)
    rank, text = order[at[known]], words.text[known]
    part = (known - words.first[text]) // half
    # Blocks are numbered through all texts; block k of a text has its parts k and k + 1.
    begin = words.first // half + np.arange(len(words.first))
    block = begin[text] + part
    earlier = part > 0
    keys = np.unique(np.concatenate([block, block[earlier] - 1]) * len(vocabulary) + np.concatenate([rank, rank[earlier]]))
    block, rank = np.divmod(keys, max(1, len(vocabulary)))
    heads = np.flatnonzero(np.diff(block, prepend=-1))
    sizes = np.diff(np.append(heads, len(block)))
    full = sizes >= fewest
    rank = rank[np.repeat(full, sizes)]
    inner = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes[full]]).astype(np.int32)), pa.array(rank.astype(np.int32)))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(block[heads][full], begin).astype(np.int32)), inner)
