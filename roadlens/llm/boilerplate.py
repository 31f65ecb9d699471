"""Removal of lines that a site repeats on many of its pages.

For every host, the number of pages that contain a line is divided by the number of its pages.
A line above the allowed ratio is boilerplate there, and only there.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.storage import stored

SPACES = r" \t\n\u000B\f\r"
SCRIPT = re.compile(r"<(script|style)\b[^<>]*>", re.IGNORECASE)
TAG = re.compile(r"<[^<>]*>")
LARGE = 1000
"""Hosts with more than one in so many of all pages are spread over several tasks."""


def without_boilerplate(docs: DataFrame, host: Column, text_col: str = "text", *, ratio: float = 0.2,
                        least: int = 2, copies: DataFrame | None = None, keep_whole: bool = False) -> DataFrame:
    """Drop from ``text_col`` every line found on ``least`` pages of its host and on more than ``ratio`` of them.

    Lines are compared without ASCII white space around them; empty lines are kept. ``copies`` may have ``(doc_id, group)``, one row
    per id: then the pages of one group count as one, so that a page with many copies is not boilerplate as a
    whole. Pages without a host form a host of their own. All other columns and rows stay as they are, and ``n_dropped``
    counts the dropped lines; a null text stays null. With ``keep_whole``, a text that would lose all its lines stays as it is.

    A host with on average ``m`` different lines a page has at most ``m / ratio`` lines above
    the ratio, so they fit into one row per host, however many pages there are. ``docs`` must not have a column ``n_dropped``.
    """
    own = docs.select(F.struct("*").alias("row"), F.coalesce(host.cast("string"), F.lit("")).alias("host"),
                      F.col(text_col).alias("text"))
    line = f"xxhash64(btrim(x, '{SPACES}'))"
    blank = F.expr("xxhash64('')")
    lines = F.array_remove(F.expr(f"array_distinct(transform(split(text, '\\n'), x -> {line}))"), blank)
    if copies is None:
        texts = own.select("host", lines.alias("lines"))
    else:
        texts = own.select("host", lines.alias("lines"), "row.doc_id").join(copies, "doc_id", "left")
        single = F.when(F.col("group").isNull(), F.monotonically_increasing_id()).alias("single")
        texts = texts.select("host", "group", single, "lines").groupBy("host", "group", "single").agg(F.min("lines").alias("lines"))
    texts = stored(texts, "lines")
    pages = texts.groupBy("host").agg(F.count("*").alias("pages"))
    common = (texts.select("host", F.explode("lines").alias("line"))
              .groupBy("host", "line").agg(F.count("*").alias("n")).join(pages, "host")
              .where((F.col("n") >= least) & (F.col("n") > ratio * F.col("pages")))
              .groupBy("host").agg(F.collect_list("line").alias("common")))
    # The pages of a large host are dealt to several tasks, each with the host's lines. There are fewer than LARGE such hosts.
    total = texts.count()
    large = F.broadcast(pages.where(F.col("pages") * LARGE > total).select("host", F.ceil(F.col("pages") * LARGE / max(total, 1)).alias("parts")))
    common = common.join(large, "host", "left").select(
        "host", "common", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part"))
    own = own.join(large, "host", "left").withColumn("part", F.pmod(F.xxhash64("text"), F.coalesce("parts", F.lit(1))))
    split = F.expr("split(text, '\\n')")
    kept = F.expr(f"filter(split(text, '\\n'), x -> not array_contains(common, {line}))")
    found = own.join(common, ["host", "part"], "left").withColumn("kept", F.when(F.col("common").isNotNull(), kept))
    if keep_whole:
        found = found.withColumn("kept", F.when(F.exists("kept", lambda x: F.btrim(x, F.expr(f"'{SPACES}'")) != ""), F.col("kept")))
    return found.select(
        F.col("row").withField(text_col, F.coalesce(F.array_join("kept", "\n"), "text")).alias("row"),
        F.coalesce(F.size(split) - F.size("kept"), F.lit(0)).cast("long").alias("n_dropped")).select("row.*", "n_dropped")


def visible_lines(html: str) -> str:
    """The text of a page, one line per stretch between tags, without scripts and styles.

    A script that is never closed is dropped as a tag only. The time grows in proportion to the page.
    """
    parts, at, low, open_ = [], 0, html.lower(), {"script", "style"}
    if len(low) != len(html):  # some letters have a longer lower case
        low = re.sub("[A-Z]", lambda m: m[0].lower(), html)
    for tag in SCRIPT.finditer(html):
        name = tag[1].lower()
        if tag.start() < at or name not in open_:
            continue
        end = low.find(f"</{name}>", tag.end())
        if end < 0:
            open_.discard(name)  # there is none further on either
            continue
        parts.append(html[at: tag.start()])
        at = end + len(name) + 3
    text = TAG.sub("\n", "\n".join([*parts, html[at:]]))
    return "\n".join(line for line in (x.strip(" \t\v\f\r") for x in text.split("\n")) if line)


def page_lines(html: Column) -> Column:
    """The :func:`visible_lines` of each page; null for a null page."""

    @F.pandas_udf("string")
    def lines(pages: pd.Series) -> pd.Series:
        return pages.map(visible_lines, na_action="ignore")

    return lines(html)


def url_host(url: Column) -> Column:
    """The host of a URL, in lower case and without port; null if there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)
