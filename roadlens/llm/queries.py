"""The operators applied to whole tables: each job takes the session and a folder of Parquet tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import (
    archive,
    boilerplate,
    decontaminate,
    language,
    licenses,
    mixing,
    near_duplicates,
    near_vectors,
    personal_data,
    repeated_passages,
    suffix_tree,
)
from roadlens.session import work_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the standard notations, and all spans."""
    return personal_data.personal_data_digests(_table(spark, data_dir, "documents"))


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 of 100 word pairs."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=2)


def link_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return near_vectors.near_vectors(_table(spark, data_dir, "embeddings"))


def drop_page_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of every page without those that its host repeats on many pages."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", boilerplate.page_lines(F.col("html")).alias("text"))
    return boilerplate.without_boilerplate(pages, boilerplate.url_host(F.col("url")))


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier document has."""
    return repeated_passages.passage_digests(_table(spark, data_dir, "documents"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a suffix tree learned from six of seven documents."""
    return suffix_tree.held_out_scores(_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archive back, and report its records."""
    path = work_path(spark, "llm", f"archive-{uuid.uuid4().hex}")
    archive.write_archive(_table(spark, data_dir, "pages"), path)
    return archive.record_report(archive.read_archive(spark, path))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items of which 13 consecutive words occur in a document."""
    return decontaminate.contamination_digests(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two of three documents."""
    return language.held_out_languages(_table(spark, data_dir, "documents"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to read each document so that good, poor and toxic text come to their target shares."""
    found = mixing.mixed(_table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "labels"))
    shares = [F.element_at("domains", i + 1).alias(f"p_{name}") for i, name in enumerate(mixing.DOMAINS)]
    return found.select("doc_id", "n_tokens", *shares, "rate")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, by phrases and by whole notices."""
    return licenses.license_report(_table(spark, data_dir, "documents"))
