"""WARC archives of web pages, each payload stored once.

Payload digests are computed once and shuffled as headers, without the payloads. Of equal
payloads one becomes a response record; the others are written as revisit records that refer
to it. Reading resolves a revisit by joining it to its response.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.spread import scratch_table
from paddock.session import scratch_path, ship_package
from paddock.sources.tables import read_table

MIN_REVISIT_BYTES = 0
RECORDS_PER_FILE = 2000
WARC_DATE = "2026-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long"


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1: ten hex digits hold eight base32 ones."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page_id: Column, url: Column) -> Column:
    """A name-based URN for a page."""
    name = F.md5(F.concat_ws("|", page_id.cast("string"), url).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, r"(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def _lines(*headers: tuple[str, Column]) -> Column:
    """Header lines; a null value leaves its line out."""
    return F.concat_ws("", *[F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")) for name, value in headers])


def write_archives(pages: DataFrame, path: str, min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files under ``path``.

    Of records with equal payloads of at least ``min_bytes``, that with the largest page_id is a
    response and the others revisit it. A null page is an empty payload; a null id or URL is
    left out of the headers. Rows repeated with their id all stay responses. Other columns are
    not read.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    url = F.regexp_replace(F.col("url"), r"[\x00-\x20]", "")
    named = pages.select(
        F.col("page_id").cast("long").alias("page_id"), url.alias("url"), base32_sha1(html.cast("binary")).alias("digest"),
        F.octet_length(html).cast("long").alias("size"), html.alias("html"),
    )
    headers = scratch_table(named.drop("html"), "warc-headers")
    originals = scratch_table(
        headers.where(F.col("size") >= min_bytes)
        .groupBy(F.col("digest").alias("_digest"))
        .agg(F.max(F.struct("page_id", "url")).alias("_original"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1"),
        "warc-originals",
    )
    resolved = headers.join(originals, (F.col("digest") == F.col("_digest")) & ~F.col("page_id").eqNullSafe(F.col("_original.page_id")))
    revisits = scratch_table(resolved.drop("_digest", "_n"), "warc-revisits")
    # Only payloads that are written again move with the rows.
    responses = named.join(revisits.select("page_id"), "page_id", "left_anti").withColumn("_original", F.lit(None).cast("struct<page_id: bigint, url: string>"))
    records = responses.unionByName(revisits.withColumn("html", F.lit("")))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n")
    )
    revisit, original = F.col("_original").isNotNull(), F.col("_original")
    block = F.concat(http, "html")
    head = _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("page_id"), F.col("url"))),
        ("WARC-Date", F.lit(WARC_DATE)),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", F.when(revisit, PROFILE)),
        ("WARC-Refers-To", F.when(revisit, _record_id(original["page_id"], original["url"]))),
        ("WARC-Refers-To-Target-URI", original["url"]),
        ("Page-ID", F.col("page_id")),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length(block)),
    )
    # A record ends with two line breaks; the writer adds the last line feed.
    text = F.concat(F.lit("WARC/1.1\r\n"), head, F.lit("\r\n"), block, F.lit("\r\n\r"))
    records.select(text.alias("value")).write.option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of an unpacked WARC stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``: ids, type, the record it refers to, and
    the digest and size of the full payload."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for headers, block in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    if headers["warc-type"] == "response" and len(payload) != size:
                        raise ValueError(f"{headers['warc-record-id']}: payload of {len(payload)} bytes, {size} expected")
                    page = headers.get("page-id")
                    rows.append((
                        int(page) if page else None, headers["warc-record-id"], headers["warc-type"], headers.get("warc-refers-to"),
                        headers["warc-payload-digest"].removeprefix("sha1:"), size,
                    ))
                yield pd.DataFrame(rows, columns=["page_id", "record_id", "record_type", "refers_to", "payload_digest", "payload_bytes"]).astype({"page_id": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    ship_package(spark)
    return files.select("content").mapInPandas(parse, RECORDS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` with ``refers_to`` as the page_id of the response that a revisit stands for."""
    responses = scratch_table(
        records.where("record_type = 'response'").select(F.col("record_id").alias("_response"), F.col("page_id").alias("_page")), "warc-responses"
    )
    revisits = scratch_table(records.where("record_type = 'revisit'"), "warc-found-revisits")
    pages = records.columns
    found = revisits.join(responses, F.col("refers_to") == F.col("_response"), "left").withColumn("refers_to", F.col("_page")).select(pages)
    whole = records.where("record_type = 'response'").withColumn("refers_to", F.lit(None).cast("long"))
    return whole.unionByName(found)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages with every payload stored once, and report what the archives hold."""
    path = scratch_path(spark, "warc")
    write_archives(read_table(spark, source_dir, "pages"), path)
    records = scratch_table(read_archives(spark, path), "warc-records")
    return resolve_revisits(records).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
