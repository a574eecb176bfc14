"""A content-addressed web archive: payloads stored once, record headers beside them.

The archive is a folder with two tables. ``payloads`` holds each distinct
payload once under its SHA-256. ``headers`` holds the exact WARC header block of
every record and the digest of its payload. A record's bytes are its header
block, its payload and two line ends; :func:`read_records` joins them again.
A payload met before is recorded as a revisit of its first page.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spotflow.llm.common import join_groups, keep
from spotflow.session import table_path

#: Smaller payloads are always stored as responses: a revisit record would save nothing.
LEAST_REVISIT_BYTES = 100
END = "\r\n"
#: The profile of revisit records whose payload equals that of the record they refer to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archive(pages: DataFrame, folder: str, crawled_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per row of ``pages`` (``page_id, url, html``) into a new ``folder``.

    A null html is an empty payload, a null url an empty target. Of equal
    payloads of at least 100 bytes the smallest ``page_id`` is the response and
    the others revisit it. An empty table makes an empty archive.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"),
                           payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    (records.groupBy("digest").agg(F.first("payload").alias("payload"))
     .write.parquet(f"{folder}/payloads"))

    facts = keep(records.select("page_id", "url", "digest",
                                F.octet_length("payload").cast("long").alias("length")))
    groups = keep(facts.groupBy("digest").agg(F.count(F.lit(1)).alias("records"),
                                              F.min("page_id").alias("first_page")))
    is_revisit = ((F.col("length") >= LEAST_REVISIT_BYTES)
                  & (F.col("page_id") != F.col("first_page")))
    typed = join_groups(facts, groups, ["digest"], "records").withColumn("is_revisit", is_revisit)
    header = F.concat(
        F.lit(f"WARC/1.1{END}"),
        _field("WARC-Type", F.when(F.col("is_revisit"), "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id("page_id")),
        _field("WARC-Date", F.lit(crawled_at)),
        _field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(F.col("is_revisit"), F.concat(
            _field("WARC-Refers-To", _record_id("first_page")),
            _field("WARC-Profile", F.lit(SAME_PAYLOAD)))).otherwise(""),
        _field("Content-Length", F.col("length").cast("string")),
        F.lit(END))
    typed.select(header.alias("header"), "digest").write.parquet(f"{folder}/headers")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive, each header joined to its payload.

    Columns: ``page_id, url, record_type, refers_to`` from the header block, then
    ``payload_digest, payload_bytes``, computed anew from the stored bytes,
    ``payload``, and ``record``, the record's exact bytes. A payload that
    does not match its digest stops the read.
    """
    headers = spark.read.parquet(f"{folder}/headers")
    end = F.encode(F.lit(END * 2), "UTF-8")
    return headers.join(_payloads(spark, folder), "digest").select(
        *_header_columns(), "payload_digest", "payload_bytes", "payload",
        F.concat(F.encode("header", "UTF-8"), "payload", end).alias("record"))


def read_facts(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`read_records` without the payloads and records themselves.

    Every payload is read and checked once where it lies; only its digest and length go to
    the headers, and those of popular payloads without a shuffle.
    """
    headers = spark.read.parquet(f"{folder}/headers")
    records = headers.groupBy("digest").agg(F.count(F.lit(1)).alias("records"))
    facts = keep(_payloads(spark, folder).drop("payload").join(records, "digest"))
    return join_groups(headers, facts, ["digest"], "records").select(
        *_header_columns(), "payload_digest", "payload_bytes")


def _payloads(spark: SparkSession, folder: str) -> DataFrame:
    found = F.sha2("payload", 256)
    checked = F.when(found == F.col("digest"), found).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")))
    return spark.read.parquet(f"{folder}/payloads").select(
        "digest", "payload", checked.alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"))


def _header_columns() -> list[Column]:
    refers_to = _value("WARC-Refers-To", r"<urn:page:(-?\d+)>")
    return [_value("WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("long").alias("page_id"),
            _value("WARC-Target-URI").alias("url"), _value("WARC-Type").alias("record_type"),
            F.when(refers_to != "", refers_to.cast("long")).alias("refers_to")]


def archive_folder(spark: SparkSession) -> str:
    """A new folder for one archive under the session's output root."""
    return table_path(spark, "web_archive", uuid.uuid4().hex)


def archived_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write ``pages`` to a new archive and report each record as read back from it."""
    folder = archive_folder(spark)
    write_archive(pages, folder)
    return read_facts(spark, folder).select("page_id", "payload_bytes", "payload_digest",
                                              "record_type", "refers_to", "url")


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit(END))


def _record_id(column: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))


def _value(name: str, pattern: str = r"([^\r\n]*)") -> Column:
    return F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1)
