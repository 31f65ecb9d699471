"""License notices against a plain comparison of every block with every notice, on texts made up here."""

from __future__ import annotations

import random
import re

from roadlens.llm.licenses import NOTICES, PHRASES, license_notices

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text: str | None) -> tuple:
    own, places, named = words(text), [], set()
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        at = [i for i in range(len(own)) if own[i: i + len(parts)] == parts]
        places += at
        named |= {label} if at else set()
    half, shares = max(len(words(n)) for _, n in NOTICES), [0.0]
    labels = set(named)
    for begin in range(0, len(own), half):
        block = set(own[begin: begin + 2 * half])
        for label, notice in NOTICES:
            parts = set(words(notice))
            if 100 * len(parts & block) >= 80 * len(parts):
                labels.add(label)
                shares.append(len(parts & block) / len(parts))
    return (len(own), len(places), min(places, default=None), max(places, default=None), sorted(named), sorted(labels),
            1.0 if places else max(shares))


def test_matches_a_plain_comparison(spark):
    rng = random.Random(2)
    texts: list[str | None] = [None, "", "...", "MIT License", "cc-by cc by", "the mit\nlicense, apache LICENSE!", "mit", "license mit"]
    for _ in range(250):
        parts: list[str] = []
        for _ in range(rng.randint(1, 4)):
            parts += rng.choices("the of and to software copy this license x y z é".split(), k=rng.randint(0, 150))
            if rng.random() < 0.6:
                parts += [w for w in words(rng.choice(NOTICES)[1]) if rng.random() > rng.choice([0, 0.1, 0.2, 0.3])]
        texts.append(" ".join(parts))
    texts.append(" ".join(["filler"] * 60_000) + " " + NOTICES[0][1])
    rows = [(i, t, i, "x", None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int, id string, label string").repartition(5)
    got = {r.doc_id: tuple(r)[1:] for r in license_notices(docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}
    assert len({tuple(g[5]) for g in got.values()}) > 5


def test_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "MIT license")] * 3 + [(None, "cc by")], "doc_id long, text string")
    assert sorted(str(r.labels) for r in license_notices(docs).collect()) == ["['cc-by']"] + ["['mit']"] * 3
    assert license_notices(docs.limit(0)).collect() == []
