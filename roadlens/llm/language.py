"""Language identification by rank-order character profiles.

A profile lists the most frequent letter sequences of a language, most frequent first.
A text is ranked the same way, and its language is the one whose profile is least out of place:
the distance sums, over the text's sequences, how far apart their two ranks are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.storage import stored

UNKNOWN = "und"
LETTERS = np.array([chr(c).isalpha() for c in range(1 << 16)])


def learn_profiles(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", *,
                   size: int = 300) -> dict[str, list[int]]:
    """The ``size`` most frequent sequences of one to three letters per language, over all texts.

    Word edges count as a letter. Rows with a null text or language teach nothing; equally frequent
    sequences are ordered by their letters.
    """
    counts = (docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
              .where("lang is not null and text is not null")
              .mapInArrow(_count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():  # size rows per language
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def identify(docs: DataFrame, profiles: dict[str, list[int]], text_col: str = "text", *,
             size: int = 300) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from the whole text alone.

    ``score`` is 1 for a text ranked exactly like the profile and 0 for one that shares no
    sequence with it. A null text, one without letters, or an empty set of profiles gives ``und`` and 0. Of equally
    distant languages the first by name is taken.
    """
    names = sorted(profiles)
    grams = np.unique(np.array([g for n in names for g in profiles[n]], np.int64))
    ranks = np.full((len(grams) + 1, len(names)), -1)  # the last row stands for sequences in no profile
    for j, name in enumerate(names):
        ranks[np.searchsorted(grams, profiles[name]), j] = np.arange(len(profiles[name]))

    def judge(text: str | None) -> tuple[str, float]:
        own, counts = np.unique(_grams(text), return_counts=True)
        if not len(own) or not names:
            return UNKNOWN, 0.0
        own = own[np.argsort(-counts, kind="stable")][:size]
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        theirs = ranks[np.where(grams[at] == own, at, len(grams))]
        apart = np.where(theirs < 0, size, np.minimum(np.abs(theirs - np.arange(len(own))[:, None]), size))
        distance = apart.sum(axis=0)
        best = int(distance.argmin())
        return names[best], 1 - float(distance[best]) / (size * len(own))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(t.as_py()) for t in batch.column(text_col)]
            kept = [n for n in batch.schema.names if n not in ("lang_pred", "score")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], [*kept, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    schema = docs.limit(0).select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.mapInArrow(predict, schema)


def in_known_language(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", *, spread: float = 5.0) -> DataFrame:
    """The rows whose text is in a language that the labelled rows teach; columns stay as they are.

    The nearest profile may still be far away, as for a language without labels. So each profile needs a least score: the mean score of
    its labelled texts less ``spread`` standard deviations. Texts without letters go, too.
    """
    found = stored(identify(docs.drop("lang_pred", "score"), learn_profiles(docs, lang_col, text_col), text_col), "languages")
    right = F.col(lang_col).cast("string") == F.col("lang_pred")
    least = found.where(right).groupBy("lang_pred").agg(
        (F.avg("score") - spread * F.stddev_pop("score")).alias("least")).collect()  # one row per language
    far = F.lit(False)
    for row in least:
        far = far | ((F.col("lang_pred") == row.lang_pred) & (F.col("score") < row.least))
    return found.where((F.col("lang_pred") != UNKNOWN) & ~far).drop("lang_pred", "score")


def held_out_languages(docs: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Learn from the documents outside one fold of ``doc_id`` and identify all of them."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(-1))
    profiles = learn_profiles(docs.where(fold != held_out))
    return (identify(docs.select("doc_id", "text"), profiles)
            .select("doc_id", (fold == held_out).alias("held_out"), "lang_pred", "score"))


def _grams(text: str | None) -> np.ndarray:
    """All sequences of one to three letters, as numbers of 21 bits a letter; word edges are 0."""
    if not text:
        return np.zeros(0, np.int64)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    letter = LETTERS[np.minimum(codes, len(LETTERS) - 1)]
    for code in np.unique(codes[codes >= len(LETTERS)]):
        letter |= (codes == code) & chr(code).isalpha()
    codes = np.concatenate([[0], np.where(letter, codes, 0), [0]])
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    pairs = codes[:-1] | codes[1:] << 21
    triples = pairs[:-1] | codes[2:] << 42
    return np.concatenate([codes[codes != 0], pairs[pairs != 0], triples[codes[1:-1] != 0]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequence counts per language over a partition."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for lang in dict.fromkeys(langs):
            parts = [np.unique(_grams(batch.column("text")[i].as_py()), return_counts=True)
                     for i, own in enumerate(langs) if own == lang]
            parts.append(totals.get(lang, (np.zeros(0, np.int64), np.zeros(0, np.int64))))
            grams, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            totals[lang] = grams, np.bincount(at, np.concatenate([p[1] for p in parts]), len(grams)).astype(np.int64)
    for lang, (grams, n) in totals.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])
