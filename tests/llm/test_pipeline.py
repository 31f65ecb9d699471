"""The corpus pipeline from end to end, on documents made up here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ALPHABETS = {"aa": "abcdefgh", "bb": "qrstuvwxyz"}


def prose(seed: int, lang: str, n: int = 60) -> str:
    pick = random.Random(seed)
    return "\n".join(" ".join("".join(pick.choices(ALPHABETS[lang], k=pick.randint(2, 6))) for _ in range(12)) for _ in range(n // 12))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, prose(i, lang), lang, f"site{i % 3}") for i in range(60) for lang in [list(ALPHABETS)[i % 2]]]
    item = prose(999, "aa", 24)
    docs += [(100 + i, prose(0, "aa"), "aa", "site0") for i in range(5)]  # copies of document 0
    docs += [(200, item, "aa", "site1"), (201, "совсем другой язык " * 12, None, "site1"), (202, "12 $$ 34", None, "site1"),
             (203, None, None, None), (204, "", "aa", "")]
    docs = [(i, t if t is None or i >= 100 or i % 3 else "site menu\n" + t, lang, s) for i, t, lang, s in docs]
    rows = [(i, t, lang, s, len(t) if t is not None else None) for i, t, lang, s in docs]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, 1 - i % 2, 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_take_effect_and_keep_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, folder)
        assert found.columns[: len(docs.columns)] == docs.columns
        docs = found
        left[name] = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    everything = {*range(60), *range(100, 105), 200}
    assert set(left["language"]) == everything
    assert set(left["site lines"]) == everything
    assert all("site menu" not in left["site lines"][i] for i in range(0, 60, 3))
    assert all(left["site lines"][i] == prose(i, list(ALPHABETS)[i % 2]) for i in range(60))
    assert set(left["near duplicates"]) == {*range(60), 200}
    assert set(left["benchmark"]) == set(range(60))
    assert set(left["mix"]) <= set(range(60)) and left["mix"]


def test_run_returns_the_last_stage(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    assert result.columns[-1] == "rate" and result.where("rate <= 0").isEmpty() and not result.isEmpty()


def test_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").where(F.lit(False)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
