"""WARC archives without repeated payloads.

Pages are written as ``response`` records.  Of pages with one payload, the one
with the largest id keeps it; the others become ``revisit`` records that refer
to it.  Only headers (id, digest, size) are shuffled by digest, so a payload
that many pages share costs a few bytes a page; payloads move once, by id.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.llm.tables import text_table
from vitals.session import scratch_path

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = "\r\n\r\n"
#: Smaller payloads are always stored, as a reference would save nothing.
LEAST_BYTES = 1000
#: Bounds an archive's size: readers take one archive at a time.
PAGES_PER_ARCHIVE = 5000

_RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def with_payload(pages: DataFrame) -> DataFrame:
    """page_id, url, html (null: empty), its size and SHA-1 in UTF-8."""
    html = F.coalesce("html", F.lit(""))
    return pages.select("page_id", "url", html.alias("html"), F.octet_length(html).cast("long").alias("bytes"), F.sha1(html.cast("binary")).alias("digest"))


def revisits(headers: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """page_id, digest and original of each page whose payload another page keeps.

    ``headers``: page_id, bytes, digest.  Rows with the largest id of a payload
    are never revisits, even when that id is repeated; a null id is the smallest.
    """
    large = headers.filter(F.col("bytes") >= least_bytes).select("page_id", "digest")
    originals = large.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
    shared = originals.filter((F.col("pages") > 1) & F.col("original").isNotNull()).drop("pages")
    found = large.join(shared, "digest").filter(~F.col("page_id").eqNullSafe(F.col("original")))
    return found.select("page_id", "digest", "original").distinct()


def _record(date: str) -> Column:
    """A whole record but for its end mark, for columns page_id, url, html, bytes, digest and original."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("original").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n"))
    size = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        F.when(revisit, F.concat(F.lit(f"WARC-Type: revisit\r\nWARC-Profile: {PROFILE}\r\n"), line("WARC-Refers-To", urn("original")))).otherwise("WARC-Type: response\r\n"),
        line("WARC-Record-ID", urn("page_id")),
        F.when(F.col("url").isNotNull(), line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "%0A"))).otherwise(""),
        line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", size.cast("string")),
        F.lit("\r\n"),
        http,
        F.when(revisit, "").otherwise(F.col("html")),
    )


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped archives into a new folder; ``date`` defaults to now."""
    date = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payloads = with_payload(pages)
    found = revisits(payloads.select("page_id", "bytes", "digest")).withColumnsRenamed({"page_id": "id", "digest": "of"})
    records = payloads.join(found, F.col("page_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of")), "left").select(_record(date))
    records.write.option("maxRecordsPerFile", PAGES_PER_ARCHIVE).text(folder, compression="gzip", lineSep=RECORD_END)


def _headers(archive: io.BufferedIOBase) -> dict[str, str]:
    lines = iter(lambda: archive.readline().decode().rstrip("\r\n"), "")
    return {name.lower(): value for name, _, value in (x.partition(": ") for x in lines)}


def _page(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def parse_archive(content: bytes) -> Iterator[tuple]:
    """Records of one gzipped archive in order; digest and size of a stored payload are taken from its bytes."""
    with gzip.open(io.BytesIO(content)) as archive:
        while archive.readline():
            warc = _headers(archive)
            block = io.BytesIO(archive.read(int(warc["content-length"])))
            archive.read(len(RECORD_END))
            block.readline()
            size, digest = int(_headers(block)["content-length"]), warc["warc-payload-digest"].removeprefix("sha1:")
            if warc["warc-type"] == "response":
                payload = block.read()
                size, digest = len(payload), hashlib.sha1(payload).hexdigest()
            yield _page(warc["warc-record-id"]), warc.get("warc-target-uri"), size, digest, warc["warc-type"], _page(warc.get("warc-refers-to"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in a folder, one archive at a time in each task."""
    names = [x.split()[0] for x in _RECORDS.split(", ")]

    def parsed(batches):
        for batch in batches:
            for content in batch.column("content"):
                columns = list(zip(*parse_archive(content.as_py())))
                if columns:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if k in (0, 2, 5) else pa.string()) for k, c in enumerate(columns)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(parsed, _RECORDS)


def archived_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Archive all ``pages`` into ``out`` (a new folder beside the checkpoints by default) and read the archives back."""
    pages = text_table(spark, folder, "pages")
    out = out or scratch_path(spark, "archives")
    write_archives(pages, out)
    return read_archives(spark, out).drop("url")
