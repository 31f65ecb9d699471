"""A content-addressed web archive.

Every page becomes a WARC record. The archive keeps record headers and payloads
apart: each different payload is stored once under its SHA-256, and the record that
holds it is a ``response``; other records with the same payload are ``revisit`` records. Reading
joins headers and payloads again, checks every payload against its digests, and gives
back the original records byte for byte.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HEX32, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in the upper-case base32 notation that web archives use."""
    digits = F.sha1(payload)
    # Five hexadecimal digits make four of base 32.
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), HEX32, BASE32)


def write_archive(pages: DataFrame, path: str, *, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", date: str = "1970-01-01T00:00:00Z", min_bytes: int = 0) -> None:
    """Write one record per row below ``path``, as ``records`` (headers) and ``payloads``.

    The payload is the text in UTF-8; a null one is empty. Of records with equal payloads of at least
    ``min_bytes`` bytes, the one with the largest id is the response and the others revisit it; smaller
    payloads are all responses. Rows without an id are archived as responses of their own. ``date`` is the
    capture date, which the input does not have. Repeated rows give repeated records.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = (pages.select(F.col(id_col).alias("record"), F.col(url_col).alias("url"), payload.alias("payload"))
            .withColumn("digest", F.unhex(F.sha2("payload", 256)))
            .withColumn("payload_bytes", F.octet_length("payload").cast("long")))
    narrow = rows.select("record", "url", "digest", "payload_bytes", sha1_base32(F.col("payload")).alias("payload_digest"))
    keepers = narrow.groupBy("digest").agg(F.max("record").alias("keeper"))
    revisit = (F.col("payload_bytes") >= min_bytes) & (F.col("record") != F.col("keeper"))
    records = narrow.join(keepers, "digest").withColumn("revisit", F.coalesce(revisit, F.lit(False)))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")), F.lit(">"))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("record")),
        F.when(F.col("revisit"), F.concat(F.lit("WARC-Refers-To: "), name("keeper"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(F.col("revisit"), 0).otherwise(F.col("payload_bytes")).cast("string")),
        F.lit("\r\n"))
    records.select("record", "digest", header.alias("header")).write.parquet(posixpath.join(path, "records"))
    # Only the keeper's copy of a payload is written; equal rows are left to one of them.
    stored = rows.select("record", "digest", "payload").join(keepers, "digest")
    (stored.where("record = keeper or keeper is null").groupBy("digest").agg(F.first("payload").alias("payload"))
     .write.parquet(posixpath.join(path, "payloads")))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The original records: ``(record, header, payload)``, with the full payload also for revisits.

    Fails if a payload is missing or does not have the digests under which it was stored.
    """
    records = spark.read.parquet(posixpath.join(path, "records"))
    payloads = spark.read.parquet(posixpath.join(path, "payloads"))
    sound = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    checked = payloads.select("digest", F.when(sound, F.col("payload")).alias("payload"))
    return records.join(checked, "digest", "left").select(
        "record", "header",
        F.when(F.col("payload").isNotNull(), F.col("payload"))
        .otherwise(F.raise_error(F.lit("a payload is missing or damaged")).cast("binary")).alias("payload"))


def warc_record(header: str = "header", payload: str = "payload") -> Column:
    """A record as it stands in a WARC file: its header block, its body, and two line breaks."""
    body = F.when(F.col(header).contains("\r\nWARC-Type: revisit\r\n"), F.lit(b"")).otherwise(F.col(payload))
    return F.concat(F.col(header).cast("binary"), body, F.lit(b"\r\n\r\n"))


def record_report(records: DataFrame, id_type: str = "long") -> DataFrame:
    """Per record read back: payload size and digest, record type, and the record that a revisit refers to."""
    field = lambda name, pattern: F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1)
    refers = field("WARC-Refers-To", r"<urn:page:([^>]*)>")
    return records.select(
        F.col("record").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"), field("WARC-Type", r"(\w+)").alias("record_type"),
        F.when(refers != "", refers).cast(id_type).alias("refers_to"))
