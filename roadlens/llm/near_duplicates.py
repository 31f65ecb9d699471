"""Near-duplicate documents by a chosen-path set similarity join.

Every document becomes the set of its word shingles and a short sketch of minwise
tokens. Independent trees branch the documents: at each node a few groups of sketch
positions are chosen, and documents that agree on such a group meet in a child node.
Small nodes are compared exhaustively. A larger node first compares its documents with
one pivot; once the confirmed links are followed, the documents of its largest component belong
together already, so only the others remain. If they are few they are compared with the whole node, otherwise the
node branches again. Every link that counts is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.components import components
from roadlens.llm.storage import bitmap, id_slot, is_set, stored
from roadlens.llm.words import SPACED_LOWER, Words, mix, rolling, signed, slices, split_words

POSITIONS = 64
"""Minwise tokens per sketch, each kept as 16 bits."""
BLOCK = 2048
"""Documents of a block of a crowded node; a task holds two blocks at a time."""


@dataclass(frozen=True)
class Trees:
    """How documents branch.

    A child node is reached by agreeing on ``tokens`` sketch positions; every node offers
    ``branches`` such groups. A pair of similarity 0.8 meets at the first level of a tree with a chance of
    0.97, so three trees miss about one in 47,000 of the pairs at the threshold there, and
    fewer of the closer ones. Nodes of up to ``small`` documents are compared exhaustively,
    and so are larger ones if at most ``loose`` documents are outside their largest component; after ``depth``
    branchings every node is.
    """

    trees: int = 3
    branches: int = 5
    tokens: int = 3
    small: int = 64
    loose: int = 4096
    depth: int = 2


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                    shingle_words: int = 5, percent: int = 80, trees: Trees = Trees()) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Words are split at ASCII white space after lower-casing A-Z. A text with fewer than
    ``shingle_words`` words has one shingle, the whole sequence; a null text or one without words
    has none, and links with nothing. Returns one row per input row: ``(id_col, n_shingles,
    component_id, kept)``. ``component_id`` is the smallest id reachable over links, and ``kept``
    marks that document. Rows that share an id are versions of one document: a link of one
    counts for all. A row without an id links with nothing and is kept.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(rows.mapInArrow(
        lambda batches: _sketches(batches, shingle_words),
        "id long, n_shingles long, set_high long, set_low long, sketch binary"), "sketches")
    key = ["set_high", "set_low", "n_shingles"]
    # Equal sets share one representative; the trees see each set once.
    sets = stored(sketches.where("n_shingles > 0 and id is not null")
                  .groupBy(*key).agg(F.min("id").alias("rep"), F.first("sketch").alias("sketch")), "sets")
    links = _links(rows, sets.select(F.col("rep").alias("id"), "sketch"), shingle_words, percent, trees)
    same = sketches.where("n_shingles > 0").join(sets.select(*key, "rep"), key).where("id <> rep")
    # Copies only need their own representative, unless their id also stands for another set.
    several = sketches.groupBy("id").agg(F.count_distinct(*key).alias("n")).where("n > 1").select("id")
    links = links.unionByName(same.join(several, "id").select(F.col("id").alias("a"), F.col("rep").alias("b")))
    found = components(links)
    classes = (sets.join(found, F.col("rep") == F.col("id"), "left")
               .select(*key, F.coalesce("component", "rep").alias("component")))
    return (sketches.join(classes, key, "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def _shingles(words: Words, size: int) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, in ascending order."""
    hashes = rolling(words.hash, size) if len(words.hash) >= size else np.zeros(0, np.uint64)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= size:
            own = np.sort(hashes[a: b - size + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            out.append(rolling(words.hash[a:b], int(b - a)) if b > a else words.hash[a:b])
    return out


def _sketches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Per text: set size, a 128-bit digest of the set, and its minwise tokens."""
    factors = mix(np.arange(1, POSITIONS + 1, dtype=np.uint64)) | np.uint64(1)
    shifts = mix(np.arange(1001, POSITIONS + 1001, dtype=np.uint64))
    for batch in batches:
        for lo, hi, data, offsets in slices(batch.column("text")):
            sets = _shingles(split_words(data, offsets, SPACED_LOWER), size)
            counts = np.array([len(s) for s in sets])
            full = np.flatnonzero(counts)
            tokens = np.zeros((hi - lo, POSITIONS), np.uint16)
            digest = np.zeros((2, hi - lo), np.uint64)
            if len(full):
                values = np.concatenate(sets)
                heads = (np.cumsum(counts) - counts)[full]
                for i in range(POSITIONS):
                    least = np.minimum.reduceat(values * factors[i] + shifts[i], heads)
                    tokens[full, i] = mix(least) >> np.uint64(48)
                for i in range(2):
                    digest[i, full] = np.add.reduceat(mix(values + np.uint64(i + 7)), heads)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(lo, hi - lo), pa.array(counts), signed(digest[0]), signed(digest[1]),
                 pa.array([t.tobytes() for t in tokens], pa.binary())],
                ["id", "n_shingles", "set_high", "set_low", "sketch"])


def _tokens(column: pa.Array) -> np.ndarray:
    """A column of sketches as a matrix."""
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, np.uint16).reshape(-1, POSITIONS)


def _branch(batches: Iterator[pa.RecordBatch], trees: Trees, level: int) -> Iterator[pa.RecordBatch]:
    """Send every document of a node to the child nodes that its tokens choose.

    At the first level all groups of all trees have positions of their own, as far as there are enough, so a pair has
    independent chances to meet.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        node = np.asarray(batch.column("node")).view(np.uint64)
        tokens, at = _tokens(batch.column("sketch")), np.arange(batch.num_rows)
        children = []
        for branch in range(trees.branches):
            child = mix(node + np.uint64((branch + 1) * 0x9E3779B97F4A7C15 % 2**64))
            # The positions depend on the node alone, so all its documents are split alike.
            if level == 1:
                place, step = (~node * np.uint64(trees.branches) + np.uint64(branch)) * np.uint64(trees.tokens), np.uint64(1)
            else:
                place, step = child % np.uint64(POSITIONS), np.uint64(1) + (child >> np.uint64(32)) % np.uint64(15)
            for i in range(trees.tokens):
                chosen = (place + np.uint64(i) * step) % np.uint64(POSITIONS)
                child = mix(child + tokens[at, chosen.astype(np.int64)] + np.uint64(i))
            children.append(child)
        take = pa.array(np.tile(at, trees.branches))
        yield pa.RecordBatch.from_arrays(
            [signed(np.concatenate(children)), *(batch.column(c).take(take) for c in ("id", "own", "sketch"))],
            ["node", "id", "own", "sketch"])


def _least_agreement(percent: int) -> int:
    """Equal sketch positions below which a pair can't reach the similarity, save for about one in 10**4 at the threshold."""
    p = percent / 100
    return max(1, int(POSITIONS * p - 4 * (POSITIONS * p * (1 - p)) ** 0.5))


def _probe(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Compare each document with the few listed beside it; yield the promising pairs that are not connected yet."""
    for batch in batches:
        lists = batch.column("others")
        counts = np.diff(np.asarray(lists.offsets))
        if not counts.sum():
            continue
        own, others = _tokens(batch.column("sketch")), lists.flatten()
        theirs, ids = _tokens(others.field("sketch")), np.asarray(others.field("id"))
        mine = np.asarray(batch.column("id"))
        groups, other_groups = np.asarray(batch.column("own")), np.asarray(others.field("own"))
        row = np.repeat(np.arange(batch.num_rows), counts)
        for lo in range(0, len(row), 1 << 16):
            part = slice(lo, lo + (1 << 16))
            good = (own[row[part]] == theirs[part]).sum(axis=1) >= least
            good &= groups[row[part]] != other_groups[part]
            yield pa.RecordBatch.from_arrays([pa.array(mine[row[part]][good]), pa.array(ids[part][good])], ["a", "b"])


def _within(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Compare all documents of each small node; yield the promising pairs that are not connected yet."""
    for batch in batches:
        members = batch.column("members")
        counts = np.diff(np.asarray(members.offsets))
        if not counts.sum():
            continue
        tokens, ids = _tokens(members.flatten().field("sketch")), np.asarray(members.flatten().field("id"))
        own = np.asarray(members.flatten().field("own"))
        left = np.repeat(np.cumsum(counts), counts) - np.arange(len(ids))  # documents of the node from here on
        for step in range(1, int(counts.max())):
            first = np.flatnonzero(left > step)
            first = first[own[first] != own[first + step]]
            for part in np.array_split(first, len(first) // (1 << 16) + 1):
                good = part[(tokens[part] == tokens[part + step]).sum(axis=1) >= least]
                yield pa.RecordBatch.from_arrays([pa.array(ids[good]), pa.array(ids[good + step])], ["a", "b"])


def _links(rows: DataFrame, sets: DataFrame, size: int, percent: int, trees: Trees) -> DataFrame:
    """Confirmed links ``(a, b)`` between different sets, enough of them to connect all that are linked."""
    least = _least_agreement(percent)
    roots = F.explode(F.array(*[F.lit(-1 - t).cast("long") for t in range(trees.trees)]))
    nodes, document = sets.select(roots.alias("node"), "id", F.col("id").alias("own"), "sketch"), F.struct("id", "own", "sketch")
    links = known = None
    for level in range(1, trees.depth + 1):
        children = nodes.select("node", "id", "own", "sketch").mapInArrow(
            lambda batches, level=level: _branch(batches, trees, level), "node long, id long, own long, sketch binary")
        sizes = (children.groupBy("node").agg(F.count("*").alias("n"), F.min("id").alias("pivot"))
                 .where("n > 1"))
        members = stored(children.join(sizes, "node"), "nodes")
        large = members.where(F.col("n") > trees.small)
        found = (members.where(F.col("n") <= trees.small).groupBy("node").agg(F.collect_list(document).alias("members"))
                 .select("members").mapInArrow(lambda b: _within(b, least), "a long, b long"))
        pivots = large.where("id = pivot").select("node", F.array(document).alias("others")).distinct()
        found = found.unionByName(_beside(large.join(pivots, "node"), least))
        links, known = _confirmed(rows, found, links, known, size, percent)
        # Documents of the largest component of a node need no more links to each other.
        large = stored(large.drop("own").join(known.toDF("id", "found"), "id", "left")
                       .select("node", "id", F.coalesce("found", "id").alias("own"), "sketch"), "crowded")
        common = (large.groupBy("node", "own").agg(F.count("*").alias("n"))
                  .groupBy("node").agg(F.expr("max_by(own, struct(n, own))").alias("common")))
        loose = stored(large.join(common, "node").where("own <> common").drop("common"), "loose")
        if loose.isEmpty():
            return links
        counts = (large.groupBy("node").agg(F.count("*").alias("n"))
                  .join(loose.groupBy("node").agg(F.count("*").alias("n_loose")), "node"))
        settled = counts if level == trees.depth else counts.where(F.col("n_loose") <= trees.loose)
        links = links.unionByName(_in_blocks(rows, large, loose, settled, least, size, percent))
        nodes = stored(large.join(counts.where(F.col("n_loose") > trees.loose), "node", "left_semi"), "open")
        if nodes.isEmpty():
            break
    return links


def _beside(rows: DataFrame, least: int) -> DataFrame:
    return rows.select("id", "own", "sketch", "others").mapInArrow(lambda b: _probe(b, least), "a long, b long")


def _in_blocks(rows: DataFrame, large: DataFrame, loose: DataFrame, counts: DataFrame, least: int,
               size: int, percent: int) -> DataFrame:
    """Links of the loose documents of each node with all of its documents, compared in blocks of bounded size.

    The blocks hold the full sets, so pairs that are not similar enough never leave them. A loose
    document needs one link to a component.
    """
    key, columns = ["node", "a", "b"], ["id", "own", "sketch", "shingles"]
    some = stored(large.join(counts, "node"), "settled")
    sets = stored(_full_sets(rows, some.select("id"), size), "shingles")
    blocks, portions = (F.ceil(F.col(n) / BLOCK).cast("int") for n in ("n", "n_loose"))
    mine = (some.withColumn("a", F.pmod(F.xxhash64("id"), blocks).cast("int"))
            .withColumn("b", F.explode(F.sequence(F.lit(0), portions - 1))).join(sets, "id"))
    theirs = (loose.join(counts, "node").withColumn("b", F.pmod(F.xxhash64("id"), portions).cast("int"))
              .withColumn("a", F.explode(F.sequence(F.lit(0), blocks - 1))).join(sets, "id"))

    def compare(mine: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(mine) and len(theirs):
            left, right = (np.frombuffer(b"".join(p.sketch), np.uint16).reshape(len(p), -1) for p in (mine, theirs))
            ids, own, shingles = mine.id.to_numpy(), mine.own.to_numpy(), mine.shingles.to_numpy()
            for i, (other, group, its) in enumerate(zip(theirs.id, theirs.own, theirs.shingles, strict=True)):
                near = np.flatnonzero((own != group) & ((left == right[i]).sum(axis=1) >= least))
                if not len(near):
                    continue
                its, sizes = np.sort(its), np.array([len(shingles[k]) for k in near])
                flat = np.concatenate(shingles[near])
                hits = its[np.minimum(np.searchsorted(its, flat), len(its) - 1)] == flat
                shared = np.add.reduceat(hits.astype(np.int64), np.cumsum(sizes) - sizes)
                near = near[100 * shared >= percent * (sizes + len(its) - shared)]
                found += [(ids[near[k]], other) for k in np.unique(own[near], return_index=True)[1]]
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    return stored(mine.select(*key, *columns).toDF(*key, *columns).groupBy(*key)
                  .cogroup(theirs.select(*key, *columns).toDF(*key, *columns).groupBy(*key))
                  .applyInPandas(compare, "a long, b long").distinct(), "confirmed")


def _confirmed(rows: DataFrame, pairs: DataFrame, links: DataFrame | None, known: DataFrame | None,
               size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """``links`` with those of ``pairs`` that are similar enough and connect something new, and the components.

    A group of near copies has very many pairs, of which few are needed. So each document
    is checked against its smallest partner first, and the other pairs only where their
    documents are still apart.
    """
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    if known is not None:
        more = _similar(rows, stored(_apart(pairs, known), "pairs"), size, percent)
    else:
        pairs = stored(pairs, "pairs")
        links = _similar(rows, pairs.groupBy("b").agg(F.min("a").alias("a")), size, percent)
        more = _similar(rows, _apart(pairs, components(links)), size, percent)
    links = links.unionByName(more)
    return links, components(links)


def _apart(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """The pairs whose documents are in different components."""
    return (pairs.join(known.toDF("a", "left"), "a", "left").join(known.toDF("b", "right"), "b", "left")
            .where(F.coalesce("left", "a") != F.coalesce("right", "b")).select("a", "b"))


def _similar(rows: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    pairs = stored(pairs, "pairs")
    sets = _full_sets(rows, pairs.select(F.explode(F.array("a", "b")).alias("id")), size)
    both = (pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
            .withColumn("shared", F.size(F.array_intersect("left", "right"))))
    union = F.size("left") + F.size("right") - F.col("shared")
    return stored(both.where(100 * F.col("shared") >= percent * union).select("a", "b").distinct(), "confirmed")


def _full_sets(rows: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``(id, shingles)`` of at least the documents in ``ids``, made again from their texts."""
    wanted = bitmap(ids.select(id_slot("id")))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = batch.filter(pa.array(is_set(wanted, np.asarray(batch.column("slot")))))
            for lo, hi, data, offsets in slices(some.column("text")):
                sets = _shingles(split_words(data, offsets, SPACED_LOWER), size)
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [some.column("id").slice(lo, hi - lo),
                     pa.ListArray.from_arrays(pa.array(ends), signed(np.concatenate(sets)))], ["id", "shingles"])

    return (rows.where("id is not null").select("id", "text", id_slot("id"))
            .mapInArrow(full_sets, "id long, shingles array<long>"))
