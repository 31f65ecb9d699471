"""Mixing documents to target weights of soft domains.

A classifier learned from a labelled table gives every document a probability per domain.
Each document then gets a rate, how often it is to be read, such that the expected tokens of
every domain match the targets. The rates solve a nonnegative least squares problem by projected
gradient steps; a step needs only one sum per domain and pair of domains from the cluster.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.storage import stored


def _tokens(text: Column) -> Column:
    """Words and runs of other signs, each once."""
    return F.array_distinct(F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"), 0))


def fit_domains(labelled: DataFrame, n_domains: int, *, text_col: str = "text", domain_col: str = "domain",
                sample: int = 5000, vocabulary: int = 1 << 14) -> PipelineModel | None:
    """Fit a logistic regression of the domain (0 to ``n_domains`` - 1) on the words of a text.

    The words are the ``vocabulary`` most frequent ones that occur in three texts or more, and most of them get no weight.
    ``sample`` bounds the rows it is fitted on, taken in the order of a hash. Rows without a domain are left out;
    with fewer than two different domains there is nothing to fit, and the result is None.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(domain_col).cast("double").alias("label"))
    rows = rows.where("text is not null and label is not null").orderBy(F.xxhash64("text"), "label").limit(sample)
    rows = stored(rows.select(_tokens(F.col("text")).alias("tokens"), "label"), "labelled")
    if rows.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        CountVectorizer(vocabSize=vocabulary, minDF=3, binary=True, inputCol="tokens", outputCol="features"),
        LogisticRegression(maxIter=40, regParam=0.002, elasticNetParam=1.0, family="multinomial"),
    ]).fit(rows)


def posteriors(docs: DataFrame, model: PipelineModel | None, n_domains: int, text_col: str = "text") -> DataFrame:
    """``docs`` as a ``row`` struct, with its number of tokens and the probability of each domain.

    Tokens are runs of characters other than ASCII white space. Domains are equally likely without a model, and a domain
    without labelled rows has probability 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    n_tokens = F.size(F.expr(r"filter(split(text, '[ \\t-\\r]+'), x -> x <> '')")).cast("long")
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"))
    if model is None:
        shares = F.array(*[F.lit(1.0 / n_domains)] * n_domains)
        return rows.select("row", n_tokens.alias("n_tokens"), shares.alias("domains"))
    rows = rows.select("row", n_tokens.alias("n_tokens"), _tokens(F.col("text")).alias("tokens"))
    found = vector_to_array("probability")
    padded = F.concat(found, F.array_repeat(F.lit(0.0), n_domains - model.stages[-1].numClasses))
    return model.transform(rows).select("row", "n_tokens", padded.alias("domains"))


def with_rates(rows: DataFrame, targets: list[float], *, steps: int = 30, tolerance: float = 1e-3) -> DataFrame:
    """Add ``rate``, nonnegative, so that expected domain tokens come to ``targets`` of all tokens.

    ``rows`` needs ``n_tokens`` and ``domains``, and should be a stored table, as every step reads these
    two columns. All rates start at 1, and a document only moves as far as its domains are over- or underrepresented.
    Residuals are scaled by the inverse of the domains' second moments, which makes a step length of 1 right at every
    size. Steps end when every share is within ``tolerance``, or no longer moves. Rows without tokens keep rate 1.
    """
    n = len(targets)
    wanted = np.array(targets, float) / (sum(targets) or 1)
    parts = [F.element_at("domains", i + 1) for i in range(n)]
    moments = [F.sum(F.col("n_tokens") * parts[i] * parts[j]) for i in range(n) for j in range(n)]
    total, *values = rows.agg(F.sum("n_tokens"), *moments).first()
    if not total:
        return rows.withColumn("rate", F.lit(1.0))
    inverse = np.linalg.pinv(np.array(values, float).reshape(n, n) / total, rcond=1e-9)
    done, rate, before = [], F.lit(1.0), None
    for _ in range(steps):
        sums = rows.agg(*[F.sum(F.col("n_tokens") * rate * p) for p in parts]).first()
        apart = np.array(sums, float) / total - wanted
        if np.abs(apart).max() <= tolerance or (before is not None and np.abs(apart - before).max() < tolerance / 20):
            break
        before = apart
        done.append(inverse @ apart)
        # One constant array of steps, folded over per row, keeps the plan as small as at the first step.
        table = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in done])
        rate = F.aggregate(table, F.lit(1.0), lambda r, step: F.greatest(F.lit(0.0), r - sum(
            (F.element_at(step, i + 1) * parts[i] for i in range(1, n)), F.element_at(step, 1) * parts[0])))
    return rows.withColumn("rate", F.when(F.col("n_tokens") > 0, rate).otherwise(1.0))


DOMAINS = ("good", "poor", "toxic")
TARGETS = (0.9, 0.1, 0.0)


def labelled_domain(quality: str = "quality", toxic: str = "toxic") -> Column:
    """The place in ``DOMAINS`` of a labelled document; null without a label."""
    return F.when(F.col(toxic) == 1, 2).when(F.col(quality) == 1, 0).when(F.col(quality) == 0, 1)


def mixed(docs: DataFrame, labels: DataFrame, targets: tuple[float, ...] = TARGETS, *,
          id_col: str = "doc_id", text_col: str = "text", sample: int = 5000) -> DataFrame:
    """``docs`` with the columns ``n_tokens``, ``domains`` (one probability per domain) and ``rate``.

    Learns from at most ``sample`` of the documents that ``labels`` covers and mixes all of them. ``docs`` must not have columns of these names.
    """
    known = labels.select(F.col(id_col).alias("labelled_id"), labelled_domain().alias("domain")).where("domain is not null")
    # Labels are sampled before their texts are looked up, so what is sent to the tasks is bounded.
    known = F.broadcast(known.orderBy(F.xxhash64("labelled_id"), "domain").limit(sample))
    chosen = docs.select(F.col(id_col).alias("own_id"), F.col(text_col).alias("text"))
    chosen = chosen.join(known, F.col("own_id") == F.col("labelled_id"))
    model = fit_domains(chosen, len(DOMAINS), sample=sample)
    rows = stored(posteriors(docs, model, len(DOMAINS), text_col), "domains")
    return with_rates(rows, list(targets)).select("row.*", "n_tokens", "domains", "rate")
