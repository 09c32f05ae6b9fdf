"""A content-addressed web archive in Parquet tables, with WARC records as its unit.

``payloads`` holds each distinct payload once, under its SHA-256. ``headers`` holds
one row per record: the exact header block and the payload's digest. A record is the
header joined with its payload, and every payload is hashed again when it is read.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.store import new_folder, written

CRLF = "\r\n"


def _header_field(name: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))).otherwise(F.lit(""))


def header_value(header: Column, name: str) -> Column:
    """The value of one field of a header block; null if the block lacks it."""
    return F.nullif(F.regexp_extract(header, rf"(?:^|\n){name}: ([^\r\n]*)", 1), F.lit(""))


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 1000,
                  date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to ``folder``.

    Of records with equal payloads of at least ``min_revisit_bytes``, the one with the
    largest page_id is the response and the others are revisits that name it; shorter
    payloads are always responses. Null html is an empty payload, a null url leaves the
    target field out, line breaks in a url are percent-encoded. A null page_id counts as the smallest. Of repeated rows, one is the
    response. Other columns are ignored.
    """
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    rows = rows.select("page_id", "url", "payload", F.sha2("payload", 256).alias("digest"))
    rows.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(os.path.join(folder, "payloads"))

    records = written(rows.select(
        "page_id", "url", "digest", F.sha1("payload").alias("sha1"),
        F.octet_length("payload").cast("long").alias("bytes"),
        F.monotonically_increasing_id().alias("record")), os.path.join(folder, "records"))
    latest = (records.filter(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
              .agg(F.max(F.struct("page_id", "record")).alias("latest"), F.count("*").alias("copies"))
              .filter(F.col("copies") > 1).select("digest", "latest"))
    r = records.join(latest, "digest", "left")
    revisit = F.col("latest").isNotNull() & (F.col("latest.record") != F.col("record"))
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    kind = F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _header_field("WARC-Type", kind),
        _header_field("WARC-Record-ID", F.concat(F.lit("<urn:record:"), F.col("record"), F.lit(">"))),
        _header_field("WARC-Date", F.lit(date)),
        _header_field("WARC-Target-URI", url),
        _header_field("WARC-Page-ID", F.col("page_id").cast("string")),
        _header_field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        _header_field("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:record:"), F.col("latest.record"), F.lit(">")))),
        _header_field("WARC-Refers-To-Page-ID", F.when(revisit, F.col("latest.page_id").cast("string"))),
        _header_field("Content-Type", F.lit("text/html; charset=utf-8")),
        _header_field("Content-Length", F.col("bytes").cast("string")),
        F.lit(CRLF))
    r.select(header.alias("header"), "digest").write.parquet(os.path.join(folder, "headers"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of an archive as (header, payload), the payload in full for revisits too.

    A payload whose bytes no longer match its digest, or that is missing, ends the read
    with an error.
    """
    stored = spark.read.parquet(os.path.join(folder, "payloads"))
    headers = spark.read.parquet(os.path.join(folder, "headers"))
    intact = F.coalesce(F.sha2("payload", 256) == F.col("digest"), F.lit(False))
    payload = F.when(intact, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("payload is missing or damaged: "), F.col("digest"))).cast("binary"))
    return headers.join(stored, "digest", "left").select("header", payload.alias("payload"))


def warc_text(records: DataFrame) -> DataFrame:
    """Records as WARC text, one value per record, for writing ``.warc`` files with
    ``df.write.option("lineSep", "\\r\\n\\r\\n").text(path)``. A revisit has no body of its own there."""
    body = F.when(header_value(F.col("header"), "WARC-Type") == "revisit", F.lit("")).otherwise(
        F.decode("payload", "UTF-8"))
    header = F.when(header_value(F.col("header"), "WARC-Type") == "revisit",
                    F.regexp_replace("header", r"(?m)^Content-Length: \d+", "Content-Length: 0")).otherwise(F.col("header"))
    return records.select(F.concat(header, body).alias("value"))


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back, and report each record."""
    archive = new_folder(spark, "archive")
    write_archive(spark.read.parquet(os.path.join(folder, "pages.parquet")), archive)
    h = F.col("header")
    return read_archive(spark, archive).select(
        header_value(h, "WARC-Page-ID").cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        header_value(h, "WARC-Type").alias("record_type"),
        header_value(h, "WARC-Refers-To-Page-ID").cast("long").alias("refers_to"),
        header_value(h, "WARC-Target-URI").alias("url"))
