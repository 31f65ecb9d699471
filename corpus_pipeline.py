"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, data_dir)``, works on all that the stage before it kept, and
returns a DataFrame; ``run`` writes each result below the shared folder and reads it again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import boilerplate, decontaminate, language, mixing, near_duplicates
from roadlens.session import work_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled documents teach; texts far from all of them or without letters go."""
    return language.in_known_language(docs).select(*docs.columns)


def without_site_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the lines that a source repeats on more than a twentieth of its documents, and on three at least.

    Near duplicates count as one document, and a document that consists of such lines only stays as it is: the next
    stage keeps one of each group, so no text vanishes with all its copies.
    """
    groups = near_duplicates.near_duplicates(docs).groupBy("doc_id").agg(F.min("component_id").alias("group"))
    found = boilerplate.without_boilerplate(docs, F.col("source"), ratio=0.05, least=3, copies=groups, keep_whole=True)
    length = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", length.cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are passages of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontaminate.judged(decontaminate.contamination(docs, benchmark)).where("contaminated")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``rate``, how often to read each document, and drop those that are not to be read."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return mixing.mixed(docs, labels).where("rate > 0").select(*docs.columns, "rate")


STAGES = [
    ("language", known_language),
    ("site lines", without_site_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("mix", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = work_path(spark, "llm", f"pipeline-{uuid.uuid4().hex}")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
