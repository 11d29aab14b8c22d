"""Write pages to WARC archives, with repeated payloads as revisit records, and read them back.

Headers (page id, length, digest) are shuffled by payload digest to find which
record holds a payload and which revisit it; pages then meet these decisions in
one join by page id. Archives are written through Spark's text writer with the
record terminator as line separator, so they land on any file system Spark can
reach, are committed once, and a lost executor only repeats its own files.

A record's id follows from its page id and digest. So a revisit record names the
record that holds its payload in the standard way, and any tool can follow it.
"""

from __future__ import annotations

import gzip
import io
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm.tables import saved
from hedonic.storage import new_output_path, read_table

#: Payloads below this many bytes are stored each time: a revisit record would save nothing.
LEAST_REVISIT_BYTES = 1000
#: Payload bytes and records per archive at most (but one record at least), so that one task can read it.
ARCHIVE_BYTES, ARCHIVE_RECORDS = 500_000_000, 10_000
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, sound boolean"


def resolve_revisits(pages: DataFrame) -> DataFrame:
    """For each distinct (page_id, payload): its digest, and the page whose record holds the payload.

    Of pages with an equal payload of at least 1,000 bytes, the largest page_id
    holds it. One row per digest comes out of a partial aggregation, and both
    sides of the join back are plain files, so Spark can split a hot digest.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    headers = pages.select("page_id", F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload).alias("payload_digest"))
    headers = saved(headers.distinct(), "warc-headers")
    shared = headers.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
    holders = shared.groupBy("payload_digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1")
    holders = saved(holders.select("payload_digest", "holder"), "warc-holders")
    refers_to = F.when((F.col("payload_bytes") >= LEAST_REVISIT_BYTES) & (F.col("holder") != F.col("page_id")), F.col("holder"))
    return headers.join(holders, "payload_digest", "left").select("page_id", "payload_digest", refers_to.alias("refers_to"))


def _record_id(page_id: str) -> Column:
    """The id of the record that a page and the row's payload digest have; null for a null page."""
    text = F.md5(F.concat(F.col(page_id).cast("string"), F.lit(":"), "payload_digest"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(text, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(written_at: Column) -> Column:
    """The text of one WARC record without its terminator."""
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, F.lit("")).otherwise(F.coalesce(F.col("html"), F.lit("")))

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.coalesce(_record_id("page_id"), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        line("WARC-Date", written_at),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        line("WARC-Page-ID", F.col("page_id").cast("string")),
        line("WARC-Refers-To", _record_id("refers_to")),
        line("WARC-Refers-To-Page-ID", F.col("refers_to").cast("string")),
        line("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n"),
        body,
    )


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to gzipped archives in a new folder.

    A null html is an empty payload and a null url leaves its header out; other
    columns are ignored. Repeated rows keep their own records, which have one id
    if their payloads are equal too. Pages too large for archives of the usual
    number of records are written to archives of their own.
    """
    rows = pages.select("page_id", "url", "html", F.sha1(F.coalesce(F.col("html"), F.lit(""))).alias("payload_digest"))
    decisions = resolve_revisits(pages).withColumnsRenamed({"page_id": "of_page", "payload_digest": "of_digest"})
    same = rows["page_id"].eqNullSafe(decisions["of_page"]) & (rows["payload_digest"] == decisions["of_digest"])
    written_at = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    size = F.coalesce(F.octet_length("html"), F.lit(0))
    usual = ARCHIVE_BYTES // ARCHIVE_RECORDS
    largest = pages.agg(F.max(F.octet_length("html"))).first()[0] or 0
    parts = [(rows.where(size <= usual), ARCHIVE_RECORDS)]
    if largest > usual:
        parts.append((rows.where(size > usual), max(1, ARCHIVE_BYTES // largest)))
    for part, records in parts:
        writer = part.join(decisions, same).select(_record(written_at)).write.mode("append").option("maxRecordsPerFile", records)
        writer.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def parse_records(stream: io.BufferedIOBase):
    """Yield (headers, payload) of each record; header names are in lower case."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        payload = stream.read(int(headers["content-length"]))
        if stream.read(len(RECORD_END)) != RECORD_END.encode():
            raise ValueError("a record does not end where its length says")
        yield headers, payload


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Headers of all records in a folder of archives, one archive per task at a time.

    ``sound`` says whether a response's payload still has the digest in its
    header. payload_bytes is the size of the record's own payload.
    """

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for headers, payload in parse_records(gzip.open(io.BytesIO(content.as_buffer()))):
                    kind, digest = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:")
                    page, refers_to = headers.get("warc-page-id"), headers.get("warc-refers-to-page-id")
                    rows.append({
                        "page_id": int(page) if page else None, "url": headers.get("warc-target-uri"), "record_type": kind,
                        "refers_to": int(refers_to) if refers_to else None, "payload_bytes": len(payload), "payload_digest": digest,
                        "sound": kind == "revisit" or sha1(payload).hexdigest() == digest,
                    })
                yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_HEADERS)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(run, _HEADER_SCHEMA)


_ARROW_HEADERS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("sound", pa.bool_()),
])


def resolved_records(spark: SparkSession, path: str) -> DataFrame:
    """Read archives and give every revisit record the size of the payload it refers to."""
    records = saved(read_archives(spark, path), "warc-listing")
    originals = records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest")
    originals = originals.agg(F.max("payload_bytes").alias("original_bytes"))  # one for repeated pages
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").join(originals, ["refers_to", "payload_digest"])
    revisits = revisits.withColumn("payload_bytes", F.col("original_bytes")).select(responses.columns)
    return responses.unionByName(revisits)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole pages table and list the records as read back."""
    path = new_output_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return resolved_records(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "sound")
