"""Runs of recurring words against a brute-force search, on texts made up here."""

from __future__ import annotations

import random

import numpy as np

from roadlens.llm.periodic_runs import lyndon_groups, periodic_runs


def runs_by_definition(words: list[str], least: int, exponent: int) -> list[tuple[int, int, int]]:
    found = set()
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run, length = words[start: end + period], end + period - start
            smaller = any(run[q:] == run[:-q] for q in range(1, period))
            if end > start and length >= max(least, exponent * period) and not smaller:
                found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_groups_are_the_longest_lyndon_words():
    rng = random.Random(1)
    for _ in range(500):
        text = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(1, 40))]
        _, ranks = np.unique(text, return_inverse=True)
        ranks = ranks.tolist()
        lengths, groups = lyndon_groups(np.array(ranks))
        # The longest Lyndon word reaches to the next smaller suffix.
        ends = [next((j for j in range(i + 1, len(ranks)) if ranks[j:] < ranks[i:]), len(ranks)) for i in range(len(ranks))]
        assert lengths.tolist() == [e - i for i, e in enumerate(ends)]
        words = [tuple(ranks[i:e]) for i, e in enumerate(ends)]
        assert len(set(zip(words, groups.tolist(), strict=True))) == len(set(words)) == len(set(groups.tolist()))


def test_runs_match_their_definition(spark):
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \t\n", "one", "a " * 5, "a " * 6, "é b " * 9, " ".join(map(str, range(3000))),
                               "long " * 30_000, "A a " * 4, "x y z x y z x y z x y z x y"]
    for _ in range(300):
        words: list[str] = []
        while len(words) < rng.randint(1, 90):
            words += rng.choices("abcdef"[: rng.choice([1, 2, 3, 6])], k=rng.randint(1, 7)) * rng.randint(1, 6)
        texts.append(rng.choice([" ", "\t\n", "  "]).join(words))
    # Ids may be null or repeated, and extra columns may have names that are used inside.
    rows = [(i // 2 if i % 7 else None, t, i, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, id string").repartition(5)
    for least, exponent in [(6, 4), (2, 2), (9, 3)]:
        got = sorted((r.doc_id is None, r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed)
                     for r in periodic_runs(docs, least=least, exponent=exponent).collect())
        want = []
        for i, text, *_ in rows:
            words = (text or "").encode().split()
            words = [w.decode() for w in words]
            long = len(words) > 2000 and len(set(words)) == 1
            runs = [(0, len(words), 1)] if long else runs_by_definition(words, least, exponent) if len(words) < 2000 else []
            want.append((i is None, i or 0, len(words), runs, collapsed(words, runs)))
        assert got == sorted(want)


def test_no_rows(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
