"""Stretches of a text in which the same words recur with a fixed period.

A run is a stretch with a smallest period that no neighbouring word extends. Every run has a Lyndon root: a whole
period that is smaller than all of its own suffixes, under the order of words or under the reverse order. The first phase
of Baier's suffix sorter groups the suffixes of a text by the longest Lyndon word that they begin with, so its groups
are the Lyndon array, made once for each order. Where neighbouring roots of one group follow each other, comparing the words one
period apart, to the left and to the right, gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.words import SPACED, Words, slices, split_words

RUNS = "array<struct<start:long,length:long,period:long>>"


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                  least: int = 6, exponent: int = 4) -> DataFrame:
    """Find every run of at least ``least`` words that holds its period at least ``exponent`` times (2 or more).

    Words are runs of characters other than ASCII white space, numbered from 0. Returns one row per input row: ``(id_col,
    n_words, runs, collapsed)``. ``runs`` lists start, length and period by start, then period. ``collapsed`` has the words joined by
    single spaces, without those that any run contains after its first period. A null or empty text has no words and no
    runs. Rows are judged one by one, so repeated ids and rows make no difference.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, offsets in slices(batch.column("text")):
                words = split_words(data, offsets, SPACED)
                found = text_runs(words, least, exponent)
                keep = np.ones(len(words.hash), bool)
                for text, start, length, period in found:
                    begin = words.first[text] + start
                    keep[begin + period: begin + length] = False
                counts = np.bincount(found[:, 0], minlength=hi - lo) if len(found) else np.zeros(hi - lo, np.int64)
                runs = pa.StructArray.from_arrays([pa.array(c) for c in found[:, 1:].T], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(lo, hi - lo), pa.array(np.diff(words.first)),
                     pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]).astype(np.int32)), runs), _joined(data, words, keep)],
                    ["id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(search, f"id {kind}, n_words long, runs {RUNS}, collapsed string")
            .withColumnRenamed("id", id_col))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first counts, then the one with the shorter period.
    """
    found = periodic_runs(docs)
    order = """array_sort(runs, (a, b) -> CASE
        WHEN a.length * b.period <> b.length * a.period THEN IF(a.length * b.period > b.length * a.period, -1, 1)
        WHEN a.start <> b.start THEN IF(a.start < b.start, -1, 1) ELSE IF(a.period < b.period, -1, 1) END)"""
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    best = F.when(F.size("runs") > 0, F.expr(order).getItem(0))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def text_runs(words: Words, least: int, exponent: int) -> np.ndarray:
    """The runs of each text of a slice, as rows ``(text, start, length, period)`` in ascending order."""
    found = set()
    for text, lo, hi in _stretches(words, least, exponent):
        a, b = words.first[text], words.first[text + 1]
        own = words.hash[a:b]
        _, ranks = np.unique(own[lo:hi], return_inverse=True)
        for order in (ranks, ranks.max() - ranks):
            for at, period in _roots(*lyndon_groups(order), exponent - 1):
                start, end = _extended(own, lo + at, period)
                if end - start >= max(least, exponent * period):
                    found.add((text, start, end - start, period))
    return np.array(sorted((t, s, p, n) for t, s, n, p in found), np.int64).reshape(-1, 4)[:, [0, 1, 3, 2]]


def lyndon_groups(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position the length of the longest Lyndon word that begins there, and a number that equal ones share.

    This is phase one of Baier's suffix sorter. Suffixes start in one group per word. The groups are taken from the greatest to the
    smallest: the nearest smaller suffix before each member continues with the word of the group, so it moves to a group just above
    its own, the higher the more members follow it.
    """
    order = np.argsort(ranks, kind="stable")
    heads = np.flatnonzero(np.diff(ranks[order], prepend=-1))
    members = [part.tolist() for part in np.split(order + 1, heads[1:])]
    group = [-1, *(np.searchsorted(ranks[order][heads], ranks)).tolist()]  # position 0 stands for the begin of the text
    sizes = [len(m) for m in members]
    lengths = [1] * len(members)
    below = list(range(-1, len(members) - 1))
    above = [*range(1, len(members)), -1]
    smaller = list(range(len(ranks) + 1))  # leads to the nearest position on the left whose suffix is not done
    at = len(members) - 1
    while at >= 0:
        now = [i for i in members[at] if group[i] == at]
        for i in now:
            smaller[i] = i - 1
        followers: dict[int, int] = {}
        for i in now:
            j = i - 1
            while smaller[j] != j:
                smaller[j] = j = smaller[smaller[j]]
            if j:
                followers[j] = followers.get(j, 0) + 1
        length, moved = lengths[at], {}
        for j, n in sorted(followers.items(), key=lambda x: -x[1]) if len(followers) > 1 else followers.items():
            old = group[j]
            if sizes[old] == 1 and (old, n) not in moved:
                lengths[old] += n * length  # the only one left takes its group along
                continue
            new = moved.get((old, n))
            if new is None:
                new = moved[old, n] = len(members)
                members.append([])
                sizes.append(0)
                lengths.append(lengths[old] + n * length)
                below.append(old)
                above.append(above[old])
                below[above[old]] = new
                above[old] = new
            group[j] = new
            members[new].append(j)
            sizes[new] += 1
            sizes[old] -= 1
        at = below[at]
    group = np.array(group[1:], np.int64)
    return np.array(lengths, np.int64)[group], group


def _roots(lengths: np.ndarray, group: np.ndarray, times: int) -> Iterator[tuple[int, int]]:
    """Where a Lyndon word stands ``times`` times in a row, the first place of each such row, and its length."""
    n = len(lengths)
    after = np.arange(n) + lengths
    again = (after < n) & (group[np.minimum(after, n - 1)] == group)
    first = np.ones(n, bool)
    first[after[again]] = False
    at = np.flatnonzero(first)
    place = at
    for _ in range(times - 1):
        good = again[place]
        at, place = at[good], after[place[good]]
    yield from zip(at.tolist(), lengths[at].tolist(), strict=True)


def _extended(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """Start and end of the stretch around ``at`` in which words one period apart are equal."""
    right = _agreement(words[at:], words[at + period:])
    left = _agreement(words[:at][::-1], words[: at + period][::-1])
    return at - left, at + period + right


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """The length of the longest common beginning, looking at few words more than that."""
    n, done, step = min(len(a), len(b)), 0, 16
    while done < n:
        differ = np.flatnonzero(a[done: min(n, done + step)] != b[done: min(n, done + step)])
        if len(differ):
            return done + int(differ[0])
        done, step = min(n, done + step), step * 2
    return n


def _stretches(words: Words, least: int, exponent: int, passes: int = 8) -> Iterator[tuple[int, int, int]]:
    """Parts ``(text, first word, last word)`` of texts outside which no word belongs to a run.

    After the first period of a run, every word occurred at most a period before, and this part is at least
    ``exponent - 1`` periods long. So a word does not count if its last occurrence is farther away than the stretch of
    repeated words around it allows. More passes leave out more, never a run.
    """
    n, text = len(words.hash), words.text
    order = np.argsort(words.hash, kind="stable")
    same = (words.hash[order[1:]] == words.hash[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    apart = np.full(n, n + 1)
    apart[order[1:][same]] = (order[1:] - order[:-1])[same]
    good = apart <= n
    for _ in range(passes):
        begin, end = _edges(good)
        size = end - begin
        allowed = np.where(size * exponent >= least * (exponent - 1), size // (exponent - 1), 0)
        at = np.flatnonzero(good)
        gone = at[apart[at] > np.repeat(allowed, size)]
        if not len(gone):
            break
        good[gone] = False
    begin, end = _edges(good)
    begin = np.maximum(begin - (end - begin) // (exponent - 1), words.first[text[begin]])
    inside = np.zeros(n + 1, np.int64)
    np.add.at(inside, begin, 1)
    np.add.at(inside, end, -1)
    inside = np.cumsum(inside[:-1]) > 0
    # Stretches that touch are one, save across two texts.
    begin, end = _edges(inside)
    for lo, hi in zip(begin.tolist(), end.tolist(), strict=True):
        for t in range(text[lo], text[hi - 1] + 1):
            a, b = int(words.first[t]), int(words.first[t + 1])
            if max(lo, a) < min(hi, b):
                yield t, max(lo, a) - a, min(hi, b) - a


def _edges(good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the stretches of true values begin and end."""
    edges = np.flatnonzero(np.diff(good.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def _joined(data: np.ndarray, words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    start, end, text = words.start[keep], words.end[keep], words.text[keep]
    more = np.append(text[1:] == text[:-1], False)[: len(text)]
    data, change = data.copy(), np.zeros(len(data) + 1, np.int8)
    data[end[more]] = 0x20  # a word that is not the last of its text has white space behind it
    change[start] += 1
    change[end + more] -= 1
    sizes = np.zeros(len(words.first) - 1, np.int64)
    np.add.at(sizes, text, end + more - start)
    return pa.StringArray.from_buffers(
        len(sizes), pa.py_buffer(np.cumsum([0, *sizes]).astype(np.int32)), pa.py_buffer(data[np.cumsum(change[:-1]) > 0]))
