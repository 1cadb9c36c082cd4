"""Content-addressed web archive: payloads stored once, record headers kept exactly.

An archive is a folder with two tables. ``payloads`` holds every distinct
payload once, under its SHA-256 digest. ``headers`` holds each record's header
block as it was, with the digest of its payload. Records are put together again
by a join on the digest, which is checked against the bytes that were read.

Of records with equal payloads, the one with the largest id is the response and
the others revisit it; payloads below ``min_bytes`` are always responses. Null
payloads count as empty, and a null id is the smallest. Rows with equal ids must have equal payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import scratch_path

CRLF = "\r\n"


def base32(hexadecimal: Column, digits: int = 40) -> Column:
    """Upper-case base 32 of a hexadecimal string whose length is a multiple of ten."""
    parts = [F.lpad(F.conv(F.substring(hexadecimal, i, 10), 16, 32), 8, "0") for i in range(1, digits, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column) -> Column:
    # Pages without an id are named by address and content.
    h = F.md5(F.coalesce(F.concat(F.lit("page "), page_id.cast("string")), F.concat_ws(" ", F.lit("address"), "url", "digest")))
    return F.concat(F.lit("<urn:uuid:"), *[x for i, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
                                           for x in (F.lit("-" if i > 1 else ""), F.substring(h, i, n))], F.lit(">"))


def page_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                 min_bytes: int = 0) -> DataFrame:
    """One archive record per page: page_id, header (the exact header block), payload,
    digest (SHA-256), and holder: whether it is the one that keeps the payload."""
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(page_id).alias("page_id"), F.coalesce(F.col(url), F.lit("")).alias("url"), payload.alias("payload"))
    # What the headers say of a payload is worked out first, so that only the payload table moves payloads.
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "sha1": F.sha1("payload"), "size": F.octet_length("payload")})
    last = rows.groupBy("digest").agg(F.max("page_id").alias("last"))
    # A left join, which Spark leaves out where only payloads are read.
    rows = rows.join(last, "digest", "left")
    holder = F.col("page_id").eqNullSafe(F.col("last"))
    revisit = ~holder & (F.col("size") >= min_bytes)
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        field("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        field("WARC-Record-ID", _record_id(F.col("page_id"))),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "")),
        F.when(revisit, field("WARC-Refers-To", _record_id(F.col("last")))).otherwise(F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("sha1")))),
        field("Content-Length", F.when(revisit, 0).otherwise(F.col("size")).cast("string")), F.lit(CRLF))
    return rows.select("page_id", header.alias("header"), "payload", "digest",
                       F.when(revisit, F.col("last")).alias("refers_to"), holder.alias("holder"))


def write_archive(records: DataFrame, path: str) -> None:
    """Write records (see page_records) as an archive into a new folder."""
    records.select("digest", "payload").dropDuplicates(["digest"]).write.parquet(f"{path}/payloads")
    records.select("page_id", "header", "digest", "refers_to").write.parquet(f"{path}/headers")


def stored_payloads(spark: SparkSession, path: str) -> DataFrame:
    """(digest, payload) of an archive; reading fails if bytes don't match their digest."""
    payloads = spark.read.parquet(f"{path}/payloads")
    wrong = F.raise_error(F.concat(F.lit("payload does not match its digest "), "digest"))
    return payloads.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
                               .otherwise(wrong.cast("binary")))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record as it was: page_id and record, its exact bytes. A revisit has no payload of its own."""
    headers = spark.read.parquet(f"{path}/headers")
    body = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    return (headers.join(stored_payloads(spark, path), "digest")
            .select("page_id", F.concat(F.encode("header", "UTF-8"), body, F.lit(f"{CRLF}{CRLF}".encode())).alias("record")))


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, then list the archive's records with size and digest of their payloads."""
    path = scratch_path(spark, "archive")
    write_archive(page_records(spark.read.parquet(f"{base_dir}/pages.parquet")), path)
    payloads = stored_payloads(spark, path).select(
        "digest", F.octet_length("payload").cast("long").alias("payload_bytes"), base32(F.sha1("payload")).alias("payload_digest"))
    return (spark.read.parquet(f"{path}/headers").join(payloads, "digest")
            .select("page_id", "payload_bytes", "payload_digest",
                    F.regexp_extract("header", r"WARC-Type: (\w+)", 1).alias("record_type"), "refers_to"))
