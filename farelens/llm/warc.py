"""Content-addressed archive of web captures.

An archive is a folder with two tables.  ``payloads`` holds every distinct
payload once, under its SHA-256 digest.  ``records`` holds the exact header
block of each WARC record and the digest of its payload.  Joining both gives
the original records back, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.sources.workspace import new_run_dir

#: Repeats of shorter payloads are kept as records of their own.
MIN_REVISIT_BYTES = 100

LINE_END = "\r\n"


def _header_text(value: Column) -> Column:
    """A header value on one line: line breaks are percent-encoded."""
    return F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def write_archive(pages: DataFrame, path: str, captured_at: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write a WARC record for every row of ``pages`` (page_id, url, html).

    Among equal payloads of at least ``min_revisit_bytes`` the one with the
    smallest page_id is a ``response`` and the others are ``revisit`` records
    that refer to it; rows that repeat that page_id are responses too.
    Shorter payloads are always responses.  A null html is an empty payload;
    a null page_id or url is left out of the header.  ``captured_at`` is the
    WARC date, such as ``2024-05-01T00:00:00Z``.
    """
    spark = pages.sparkSession
    captures = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")).withColumn(
        "digest", F.sha2("payload", 256)
    )
    # copies collapse before the shuffle, so a payload that many pages share is no hot key
    captures.groupBy("digest").agg(
        F.first("payload").alias("payload"), F.min("page_id").alias("first_page_id")
    ).write.parquet(f"{path}/payloads")
    firsts = spark.read.parquet(f"{path}/payloads").select("digest", "first_page_id")

    revisit = (F.col("payload_bytes") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_page_id"))
    header = F.concat_ws(
        LINE_END,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id").cast("string"), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.lit(captured_at)),
        F.concat(F.lit("WARC-Target-URI: "), _header_text(F.col("url"))),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first_page_id").cast("string"), F.lit(">"))),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes")).cast("string")),
        F.lit(LINE_END),
    )
    captures.select("page_id", "url", "digest", F.octet_length("payload").alias("payload_bytes")).join(firsts, "digest").select(
        "digest", header.alias("header")
    ).write.parquet(f"{path}/records")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The distinct payloads: digest, payload, payload_bytes.  Reading fails
    if a payload does not have the digest that it is stored under."""
    stored = spark.read.parquet(f"{path}/payloads")
    intact = F.sha2("payload", 256) == F.col("digest")
    return stored.select(
        "digest",
        "payload",
        F.when(intact, F.octet_length("payload").cast("long"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("long"))
        .alias("payload_bytes"),
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The record headers, exact and parsed: header, digest, page_id, url,
    record_type, refers_to."""

    def field(pattern: str) -> Column:
        found = F.regexp_extract("header", r"\r\n" + pattern + r"\r\n", 1)
        return F.when(found != "", found)

    return spark.read.parquet(f"{path}/records").select(
        "header",
        field("WARC-Payload-Digest: sha256:([0-9a-f]+)").alias("digest"),
        field("WARC-Record-ID: <urn:page:(-?[0-9]+)>").cast("long").alias("page_id"),
        field("WARC-Target-URI: ([^\r\n]*)").alias("url"),
        field("WARC-Type: ([a-z]+)").alias("record_type"),
        field("WARC-Refers-To: <urn:page:(-?[0-9]+)>").cast("long").alias("refers_to"),
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record with its payload, and ``record``: its original bytes
    (header, then the payload unless it is a revisit, then two line ends)."""
    joined = read_records(spark, path).join(read_payloads(spark, path), "digest")
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return joined.withColumn("record", F.concat(F.col("header").cast("binary"), body, F.lit(b"\r\n\r\n")))


def archive_pages(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Archive every page and rebuild every record: page_id, payload_bytes,
    payload_digest, record_type, refers_to.  Size and digest are those of the
    payload in the rebuilt record, or of the one that a revisit refers to."""
    path = output or new_run_dir(spark, "archive")
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), path, captured_at="1970-01-01T00:00:00Z")
    length = F.regexp_extract("header", r"\r\nContent-Length: ([0-9]+)\r\n", 1).cast("int")
    body = F.col("record").substr(F.octet_length("header") + 1, length)
    payload = F.when(F.col("record_type") == "revisit", F.col("payload")).otherwise(body)
    whole = F.octet_length("record") == F.octet_length("header") + length + 4
    return read_archive(spark, path).select(
        "page_id",
        F.when(whole, F.octet_length(payload).cast("long")).otherwise(F.raise_error(F.lit("incomplete record")).cast("long")).alias("payload_bytes"),
        F.sha2(payload, 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
