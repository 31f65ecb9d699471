"""Scoring of texts by a probabilistic suffix tree over words.

The root of the tree predicts the next word from word counts alone. A context, one or more preceding
words, gets a state of its own if its next words diverge from what the next shorter suffix
predicts, by more than so few occurrences would by chance. Each state keeps the discounted shares of its frequent next words and leaves
the rest to its parent, so every state is a distribution. A text is scored with the
longest suffix that has a state at every word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.storage import (
    cell_bitmaps,
    counts_twice,
    filter_size,
    is_set,
    packed,
    repeated_cells,
    stored,
    stored_for_now,
    unpacked,
)
from roadlens.llm.words import SPACED_LOWER, mix, signed, slices, split_words

END = np.uint64(0x5851F42D4C957F2D)
"""Stands for the end of a text, which is counted and predicted like a word."""
BATCH_ROWS = 1 << 16
PARTS = 16
"""Runs held for counting are counted in so many parts, a power of two, as sorting them needs several times their memory."""
PART_RUNS = 1 << 20
"""About so many runs are brought together at a time, to be counted or looked up."""


@dataclass(frozen=True)
class TreeSettings:
    """What the tree keeps of the training text.

    ``depth``: most words of a context. Every context and next word needs two occurrences.
    ``common``: the share of all tokens from which every task holds what a run of words adds to a score; rarer ones are looked up by a join.
    ``divergence``: relative entropy in nats that a context needs against its parent, summed over its occurrences.
    """

    depth: int = 2
    common: float = 2.0**-21
    divergence: float = 20.0
    discount: float = 0.5


@dataclass
class SuffixTree:
    """``runs`` has what each run of words adds to a score, in one or more rows, ``states`` the next words of the states of each depth.

    A state gives a listed next word its share and ``rest`` times the parent's probability, and any other word only the latter. So the
    log probability of a text is a sum over its runs of words: of ``base`` for single words, and of ``value`` for what states change.
    """

    runs: DataFrame
    tokens: int
    distinct: int
    settings: TreeSettings
    states: list[DataFrame] = field(default_factory=list)


def _tokens(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per slice of texts the rows, the token hashes with an end after each text, and where each text begins."""
    for lo, hi, data, offsets in slices(texts):
        words = split_words(data, offsets, SPACED_LOWER)
        yield lo, hi, np.insert(words.hash, words.first[1:], END), words.first + np.arange(hi - lo + 1)


def _key(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """The key of a run of words, from those of the run without its last and without its first word."""
    return mix(context * np.uint64(0x9E3779B97F4A7C15) + shorter)


def _runs(tokens: np.ndarray, first: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length where its runs end, their keys, and the keys without the last and without the first word.

    A single word has the context 0 and its hash in place of a shorter run.
    """
    place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    keys = tokens
    for length in range(1, longest + 1):
        shorter, context = keys, np.zeros_like(keys) if length == 1 else np.concatenate([keys[:1], keys[:-1]])
        keys = _key(context, shorter)
        at = np.flatnonzero(place >= length - 1)
        yield at, keys[at], context[at], shorter[at]


def _slots(runs: DataFrame, count: int) -> np.ndarray:
    """A bitmap with two bits for each value of the column ``key``, sized for ``count`` keys up to 32 MB."""
    size = filter_size(count, most=1 << 28)

    def places(keys: pa.Array) -> Iterator[list[np.ndarray]]:
        keys = np.asarray(keys).view(np.uint64)
        yield [np.concatenate([keys, keys >> np.uint64(32)]) & np.uint64(size - 1)]

    return cell_bitmaps(runs.select("key"), places, size.bit_length() - 1)[0].view(np.int64)


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in a bitmap; never false for one that is."""
    last = np.uint64(64 * len(bits) - 1)
    found = is_set(bits, (keys & last).astype(np.int64))
    found[found] = is_set(bits, (keys[found] >> np.uint64(32) & last).astype(np.int64))
    return found


def _parts(spark: SparkSession, runs: int) -> int:
    """How many parts runs are dealt into, a power of two: enough for ``runs``, and about one for each shuffle partition."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(1 << 16, max(PARTS, 1 << (runs // PART_RUNS).bit_length(), 1 << partitions.bit_length() - 1))


def _part(context: np.ndarray, shorter: np.ndarray, parts: int) -> np.ndarray:
    """The part of each run. Both sides may be the same word, so different bits of them are taken."""
    return ((context >> np.uint64(32) ^ shorter) & np.uint64(parts - 1)).astype(np.uint16)


def _grouped(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each different key the place of one of its occurrences, and their number or total weight."""
    order = np.argsort(keys)
    keys = keys[order]
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    if weights is None:
        return order[heads], np.diff(np.append(heads, len(keys)))
    return order[heads], np.add.reduceat(weights[order], heads)


def _tally(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """``(context, shorter, n)`` of the held runs, counted part by part.

    Batches are small, as Spark holds a whole one outside its heap.
    """
    for part in range(PARTS):
        chosen = [(context[own], shorter[own]) for context, shorter in held
                  for own in [_part(context, shorter, PARTS) == part]]
        context, shorter = (np.concatenate(x) for x in zip(*chosen, strict=True))
        at, n = _grouped(_key(context, shorter))
        for i in range(0, len(at), BATCH_ROWS):
            rows = at[i: i + BATCH_ROWS]
            yield pa.RecordBatch.from_arrays(
                [signed(context[rows]), signed(shorter[rows]), pa.array(n[i: i + BATCH_ROWS].astype(np.int64))], ["context", "shorter", "n"])


def _counted(texts: DataFrame, length: int, known: np.ndarray | None = None, tokens: int = 0, limit: int = 2_000_000) -> DataFrame:
    """``(key, n)`` of each word, or ``(context, shorter, n)`` of each run of ``length`` words, counted first for up to ``limit`` at a time.

    ``known`` is a bitmap of the runs that are one word shorter; then a run with a part outside it is left out, and so is one
    that occurs once, mostly before it is shuffled: a sketch for ``tokens`` runs tells which may occur more often.
    """

    def runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for _, _, tokens, first in _tokens(texts):
            *_, (_, keys, context, shorter) = _runs(tokens, first, length)
            if known is not None:
                good = _passes(known, context) & _passes(known, shorter)
                keys, context, shorter = keys[good], context[good], shorter[good]
            yield keys, context, shorter

    bits = int(np.clip(2 * tokens, 1 << 16, 1 << 28)).bit_length() - 1
    repeated = None if known is None else repeated_cells(texts, lambda t: (keys for keys, *_ in runs(t)), bits, rows=1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for keys, context, shorter in runs(batch.column("text")):
                if repeated is not None:
                    good = counts_twice(repeated, keys, bits)
                    context, shorter = context[good], shorter[good]
                held.append((context, shorter))
                size += len(context)
                if size > limit:
                    yield from _tally(held)
                    held, size = [], 0
        if held:
            yield from _tally(held)

    # The two sides tell a run from all others, so its own key is neither shuffled nor stored.
    parts = _parts(texts.sparkSession, tokens)
    kind = "key long, n long" if known is None else "context long, shorter long, n long"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in count(batches):
            context, shorter = (np.asarray(batch[c]).view(np.uint64) for c in ("context", "shorter"))
            yield from packed(_part(context, shorter, parts),
                              {"context": context, "shorter": shorter, "n": np.asarray(batch["n"]).astype(np.uint32)})

    def merge(part: pa.Table) -> pa.Table:
        context, shorter, n = unpacked(part["context"], np.uint64), unpacked(part["shorter"], np.uint64), unpacked(part["n"], np.uint32)
        keys = _key(context, shorter)
        at, n = _grouped(keys, n.astype(np.int64))
        if known is None:
            return pa.table({"key": signed(keys[at]), "n": n})
        at, n = at[n > 1], n[n > 1]
        return pa.table({"context": signed(context[at]), "shorter": signed(shorter[at]), "n": n})

    return (texts.select("text").mapInArrow(deal, "part int, context binary, shorter binary, n binary")
            .groupBy("part").applyInArrow(merge, kind))


def _keyed(runs: DataFrame) -> DataFrame:
    """``runs`` with the ``key`` of each in place of ``shorter``."""

    def with_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.asarray(batch.column(c)).view(np.uint64) for c in ("context", "shorter")]
            rest = [c for c in batch.schema.names if c != "shorter"]
            yield pa.RecordBatch.from_arrays([signed(_key(*parts)), *(batch.column(c) for c in rest)], ["key", *rest])

    kept = [f"{name} {kind}" for name, kind in runs.dtypes if name != "shorter"]
    return runs.mapInArrow(with_key, ", ".join(["key long", *kept]))


def learn(texts: DataFrame, settings: TreeSettings = TreeSettings()) -> SuffixTree:
    """Count all words of the column ``text`` and grow the tree. A null text is empty."""
    words = stored(_counted(texts, 1), "words")
    total, distinct, frequent = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") > 1)).first()
    none = F.lit(None).cast("double")
    runs = [words.select("key", "n", F.log10(F.col("n") + 1).alias("base"), F.lit(0.0).alias("value"))]
    states = []
    known = words.where("n > 1").select("key", "n", ((F.col("n") + 1) / F.lit(float(total + distinct + 1))).alias("chance"))
    for depth in range(1, settings.depth + 1):
        with ExitStack() as own:
            # A run that occurs twice has parts that do so too, so the join loses no row.
            # Counts are stored before the join, so that the shuffle files of both never lie on disk together.
            with stored_for_now(_counted(texts, depth + 1, _slots(known, frequent), total), "counted") as counted:
                found = own.enter_context(stored_for_now(_keyed(
                    counted.join(known.select(F.col("key").alias("shorter"), F.col("chance").alias("parent")), "shorter")), "runs"))
            # The divergence of a context is a sum over its next words, to which the count of the context itself is added later.
            seen = F.col("n") - settings.discount
            sums = found.groupBy("context").agg(F.sum(seen).alias("seen"), F.sum(seen * F.log(seen / F.col("parent"))).alias("gain"),
                                                F.sum("parent").alias("parents"))
            size = F.col("size")
            rest, left = 1 - F.col("seen") / size, F.greatest(1 - F.col("parents"), F.lit(1e-12))
            # What a state leaves to its parent diverges by the change of its total share.
            gain = F.col("gain") - F.col("seen") * F.log(size) + size * rest * F.log(rest / left)
            kept = stored(sums.join(known.select(F.col("key").alias("context"), F.col("n").alias("size")), "context")
                          .where(gain >= settings.divergence).select("context", rest.alias("rest"), "size"), "states")
            share, rest = seen / size, F.col("rest")
            chance = share + rest * F.col("parent")
            value = F.log10(chance / F.col("parent") / rest).alias("value")
            if depth < settings.depth:
                frequent = found.count()
                known = stored(found.join(kept, "context", "left").select(
                    "key", "context", "n", F.coalesce(chance, "parent").alias("chance"), value), "listed")
                listed = known.where("value IS NOT NULL")
            else:
                listed = stored(found.join(kept, "context").select("key", "context", "n", value), "listed")
        states.append(listed.join(kept, "context").select("context", share.alias("share"), "rest"))
        runs += [kept.select(F.col("context").alias("key"), F.col("size").alias("n"), none.alias("base"), F.log10("rest").alias("value")),
                 listed.select("key", "n", none.alias("base"), "value")]
    return SuffixTree(reduce(DataFrame.unionByName, runs), total, distinct, settings, states)


def score(docs: DataFrame, tree: SuffixTree, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text, its end included.

    Returns one row per input row: ``(id_col, n_tokens, n_known, train_tokens, base_score, score)``; ``n_known``
    counts tokens seen in training, and ``base_score`` is what the root alone gives. A null text is empty.
    """
    scale = math.log10(tree.tokens + tree.distinct + 1)
    usual = F.col("n") >= tree.settings.common * tree.tokens
    # Only words have a base, and it is never 0.
    others = tree.runs.where(~usual).select("key", F.coalesce("base", F.lit(0.0)).alias("base"), "value")
    count = others.count()
    parts = _parts(docs.sparkSession, count)
    common = tree.runs.where(usual).groupBy("key").agg(F.max("base").alias("base"), F.sum("value").alias("value")).toPandas()
    shared = docs.sparkSession.sparkContext.broadcast((
        pd.Index(common.key.to_numpy(np.int64).view(np.uint64)), common.base.notna().to_numpy(np.int64),
        common.base.fillna(0).to_numpy(float), common.value.to_numpy(float), _slots(others, count)))
    longest = tree.settings.depth + 1

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, and packed rows with the runs that have to be looked up and the texts they are from."""
        index, is_word, bases, values, others = shared.value
        held, size = [], 0
        for batch in batches:
            numbers, ids = np.asarray(batch.column("row")), batch.column("id")
            for lo, hi, tokens, first in _tokens(batch.column("text")):
                known, base, value = np.zeros(len(tokens), np.int64), np.zeros(len(tokens)), np.zeros(len(tokens))
                row = numbers[lo:hi]
                rows = np.repeat(row, np.diff(first))
                for at, keys, _, _ in _runs(tokens, first, longest):
                    i = index.get_indexer(keys)
                    hit, found = at[i >= 0], i[i >= 0]
                    known[hit] += is_word[found]
                    base[hit] += bases[found]
                    value[hit] += values[found]
                    at, keys = at[i < 0], keys[i < 0]
                    open_ = _passes(others, keys)
                    held.append((keys[open_], rows[at[open_]]))
                    size += len(held[-1][0])
                heads = first[:-1]
                base = np.add.reduceat(base, heads) - scale * np.diff(first)
                none = pa.nulls(hi - lo, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array((row % parts).astype(np.int32)), pa.array(row), ids.slice(lo, hi - lo), pa.array(np.diff(first)),
                     pa.array(np.add.reduceat(known, heads)), pa.array(base), pa.array(base + np.add.reduceat(value, heads)), none, none], dealt)
                if size > PART_RUNS:
                    yield from lookups(held, ids.type)
                    held, size = [], 0
        if size:
            yield from lookups(held, ids.type)

    def lookups(held: list[tuple[np.ndarray, np.ndarray]], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        keys, rows = (np.concatenate(x) for x in zip(*held, strict=True))
        # Texts are numbered from the first one held, in as few bytes as that takes.
        start = rows.min()
        rows = (rows - start).astype(np.min_scalar_type(int(rows.max() - start)))
        for batch in packed((keys & np.uint64(parts - 1)).astype(np.uint16), {"keys": keys, "more": rows}):
            none = [pa.nulls(len(batch), t) for t in (id_type, pa.int64(), pa.int64(), pa.float64(), pa.float64())]
            yield pa.RecordBatch.from_arrays([batch["part"], pa.array(np.full(len(batch), start)), *none, batch["keys"], batch["more"]], dealt)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The runs of the tree as packed rows."""
        held, size = [], 0
        for batch in batches:
            held.append([np.asarray(batch[c]) for c in ("key", "base", "value")])
            size += len(batch)
            if size > PART_RUNS:
                yield from pack(held)
                held, size = [], 0
        if size:
            yield from pack(held)

    def pack(held: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        keys, base, value = (np.concatenate(x) for x in zip(*held, strict=True))
        return packed((keys & (parts - 1)).astype(np.uint16), {"keys": keys, "more": np.stack([base, value], axis=1)})

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows of texts as they are, and what the runs of each part add to a text. The tree's runs of a part come first."""
        current, tree_runs, index = None, [], None
        for batch in batches:
            whole = batch.filter(pc.is_null(batch["keys"]))
            yield whole.select(rated)
            for part, start, keys, more in zip(*(batch.filter(pc.is_valid(batch["keys"]))[c] for c in ("part", "row", "keys", "more")), strict=True):
                if part != current:
                    current, tree_runs, index = part, [], None
                keys = np.frombuffer(keys.as_buffer(), np.uint64)
                if not start.is_valid:
                    tree_runs.append((keys.copy(), np.frombuffer(more.as_buffer(), float).reshape(-1, 2).copy()))
                    continue
                if index is None:
                    # A state and the next word of another state can be the same run.
                    found, adds = (np.concatenate([none, *x]) for none, x in zip(
                        (np.zeros(0, np.uint64), np.zeros((0, 2))), list(zip(*tree_runs, strict=True)) or ((), ()), strict=True))
                    at, adds = _grouped(found, adds)
                    index, bases, values, tree_runs = pd.Index(found[at]), adds[:, 0], adds[:, 1], []
                i = index.get_indexer(keys)
                rows = np.frombuffer(more.as_buffer(), f"u{len(more.as_buffer()) // len(keys)}")[i >= 0]
                i = i[i >= 0]
                at = np.flatnonzero(np.bincount(rows))
                known, base, value = (np.bincount(rows, x[i])[at] for x in (bases > 0, bases, values))
                none = [pa.nulls(len(at), t) for t in (batch["id"].type, pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at + start.as_py()), *none, pa.array(known.astype(np.int64)), pa.array(base), pa.array(base + value)], rated)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    rated = ["row", "id", "n_tokens", "n_known", "base", "score"]
    flat = f"row long, id {kind}, n_tokens long, n_known long, base double, score double"
    # With the keys of runs, ``more`` has the number of the text for each, or for those of the tree their base and value.
    dealt = ["part", *rated, "keys", "more"]
    texts = rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(rate, f"part int, {flat}, keys binary, more binary")
    runs = others.mapInArrow(deal, "part int, keys binary, more binary")
    added = (texts.unionByName(runs, allowMissingColumns=True).repartition("part")
             .sortWithinPartitions("part", F.col("row").asc_nulls_first()).mapInArrow(look_up, flat))
    scores = stored(added.groupBy("row").agg(
        F.first("id", ignorenulls=True).alias("id"), F.max("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.sum("base").alias("base_score"), F.sum("score").alias("score")), "scores")
    return scores.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(tree.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def held_out(id_col: str, folds: int = 7, fold: int = 2) -> Column:
    """Whether a row belongs to the fold that is kept from training; rows without an id do not."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def held_out_scores(docs: DataFrame) -> DataFrame:
    """Learn from the documents outside one fold of ``doc_id`` and score all of them."""
    tree = learn(docs.where(~held_out("doc_id")).select("text"))
    scores = score(docs, tree)
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), *scores.columns[1:])
