"""A content-addressed web archive: payload bytes once, record headers apart, joined when read.

``payloads`` holds one row per distinct payload under its SHA-256 digest. ``headers`` holds the
exact WARC header block of every record with the digest of its payload. A record is its header
block, an empty line, its payload and two closing line ends; reading checks every payload against its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
#: What a revisit record has in common with the response it names.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as WARC headers state it.

    Ten hexadecimal digits are eight digits to the base 32, which ``conv`` writes as 0-9 and A-V.
    """
    digest = F.sha1(payload)
    quarters = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*quarters), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def header_block(warc_date: str) -> Column:
    """The header lines of a record; a revisit names the record that holds the response."""
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"), line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        F.when(F.col("record_type") == "revisit",
               F.concat(line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("response_id").cast("string"), F.lit(">"))),
                        line("WARC-Profile", F.lit(SAME_PAYLOAD)))
               ).otherwise(""),
        line("WARC-Target-URI", uri), line("WARC-Date", F.lit(warc_date)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        line("Content-Type", F.lit("text/html; charset=UTF-8")), line("Content-Length", F.col("payload_bytes").cast("string")))


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = 0,
                  warc_date: str = "2024-01-01T00:00:00Z") -> None:
    """Archive ``page_id, url, html`` at ``path`` (a new folder). Other columns are ignored.

    Of records with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    smallest ``page_id`` is the response and the others are revisits of it. Null html is an empty
    payload. A repeated ``page_id`` with equal html gives equal records. A null ``page_id`` is archived with an
    empty record number and is never the response of others.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                           F.unhex(F.sha2(payload, 256)).alias("digest"), payload.alias("payload"))
    records.groupBy("digest").agg(F.any_value("payload").alias("payload")).write.parquet(f"{path}/payloads")
    first = records.groupBy("digest").agg(F.min("page_id").alias("response_id"))
    facts = records.select("page_id", "url", "digest", base32_sha1(F.col("payload")).alias("payload_digest"),
                           F.octet_length("payload").cast("long").alias("payload_bytes"))
    revisit = (F.col("payload_bytes") >= min_revisit_bytes) & (F.col("page_id") != F.col("response_id"))
    (facts.join(first, "digest")
     .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
     .select("page_id", "digest", header_block(warc_date).alias("header"))
     .write.parquet(f"{path}/headers"))


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """``digest, payload, payload_bytes, payload_digest``; a payload that misses its digest stops the read."""
    intact = F.unhex(F.sha2("payload", 256)) == F.col("digest")
    checked = F.when(intact, F.col("payload")).otherwise(
        F.raise_error(F.lit("an archived payload does not match its digest")).cast("binary"))
    return (spark.read.parquet(f"{path}/payloads").select("digest", checked.alias("payload"))
            .withColumns({"payload_bytes": F.octet_length("payload").cast("long"),
                          "payload_digest": base32_sha1(F.col("payload"))}))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every archived record: ``page_id, header, record_type, refers_to`` and its payload's columns.

    ``record_bytes`` puts the original record together; ask only for the columns
    you need, and payload bytes stay where they are.
    """
    field = lambda name: F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)
    refers = F.regexp_extract("header", r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>\r\n", 1)
    return (spark.read.parquet(f"{path}/headers").join(read_payloads(spark, path), "digest")
            .select("page_id", "header", "payload", "payload_bytes", "payload_digest",
                    field("WARC-Type").alias("record_type"),
                    F.nullif(refers, F.lit("")).cast("long").alias("refers_to")))


def record_bytes() -> Column:
    """The original bytes of a record of ``read_records``."""
    return F.concat(F.encode(F.concat("header", F.lit(CRLF)), "UTF-8"), F.col("payload"), F.encode(F.lit(2 * CRLF), "UTF-8"))
