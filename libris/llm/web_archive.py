"""Write web pages as WARC archives and read them back.

Archives are gzip-compressed files of WARC 1.1 records. Of pages with equal content only one
is stored in full; the others become revisit records that refer to it. Spark's own writer makes
the files (a record is one "line", ended by the two empty lines that WARC asks for), so they can
go to any file system and survive lost tasks.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Shorter payloads are always stored in full; a revisit record would save nothing.
MIN_SHARED_BYTES = 1000
#: Pages carry no fetch time. Records are dated one second apart by page_id, from here on.
FIRST_FETCH = 1_577_836_800  # 2020-01-01T00:00:00Z
_SECONDS = 3_000_000_000

_BREAK = "\r\n"

CAPTURES = ("url_key string, captured_at string, page_id long, record_type string, payload_bytes long, "
            "payload_digest string, refers_to long, archive string, position long")


def _record(kind: Column, with_payload: Column) -> Column:
    """A WARC record with the page's HTTP response, its payload only if it is stored here."""
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}Content-Length: "),
                    F.octet_length("html"), F.lit(_BREAK * 2))
    size = F.octet_length(http) + F.when(with_payload, F.octet_length("html")).otherwise(0)
    fetched = F.timestamp_seconds(F.lit(FIRST_FETCH) + F.pmod("page_id", F.lit(_SECONDS)))
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": F.concat(F.lit("<urn:page:"), "page_id", F.lit(">")),
        "WARC-Date": F.date_format(F.to_utc_timestamp(fetched, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", ""),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Refers-To": F.when(~with_payload, F.concat(F.lit("<urn:page:"), "refers_to", F.lit(">"))),
        "WARC-Profile": F.when(~with_payload, F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": size.cast("string"),
    }
    # A field without a value is null as a whole and left out.
    head = F.concat_ws(_BREAK, F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()])
    return F.concat(head, F.lit(_BREAK * 2), http, F.when(with_payload, F.col("html")).otherwise(""))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per page: the full response, or a revisit of a page with equal content.

    Reads page_id, url and html; other columns are ignored and a null html is empty. Of pages
    with the same payload of at least ``MIN_SHARED_BYTES`` bytes, that with the largest page_id
    is stored in full.
    """
    named = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    shared = (named.where(F.octet_length("html") >= MIN_SHARED_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages"))
              .where("pages > 1").select("digest", "refers_to"))
    placed = named.join(shared, "digest", "left")
    full = F.col("refers_to").isNull() | (F.col("refers_to") == F.col("page_id"))
    kind = F.when(full, "response").otherwise("revisit")
    (placed.select(_record(kind, full).alias("value"))
     .write.option("lineSep", _BREAK * 2).option("compression", "gzip").text(path))


def url_key(url: str) -> str:
    """Sort key that brings the pages of a site together: reversed host, then path and query."""
    try:
        parts = urlsplit(url.strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def _fields(stream: io.BufferedIOBase) -> dict[str, str]:
    out = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.lower()] = value.strip()
    return out


def _page(reference: str | None) -> int | None:
    return int(reference.strip("<>").rpartition(":")[2]) if reference else None


def _captures(archive: str, stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of an archive. A stored payload is measured and hashed; of a revisit, the
    size and digest are those that its headers give for the page it refers to."""
    while True:
        position = stream.tell()
        if not stream.readline():
            return
        warc = _fields(stream)
        block = io.BytesIO(stream.read(int(warc["content-length"])))
        stream.read(len(_BREAK * 2))
        block.readline()
        http = _fields(block)
        payload = block.read()
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        if warc["warc-type"] == "revisit":
            size, digest = int(http["content-length"]), warc["warc-payload-digest"].removeprefix("sha1:")
        yield (url_key(warc["warc-target-uri"]), warc["warc-date"], _page(warc["warc-record-id"]), warc["warc-type"],
               size, digest, _page(warc.get("warc-refers-to")), archive, position)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """The capture index of a folder of archives: one row per record, sorted within its archive.

    ``position`` is the record's place in the uncompressed archive.
    """

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in CAPTURES.split(", ")]
        for batch in batches:
            for i in range(batch.num_rows):
                archive = batch.column("path")[i].as_py()
                content = io.BytesIO(batch.column("content")[i].as_buffer())
                rows = sorted(_captures(archive, io.BufferedReader(gzip.GzipFile(fileobj=content))),
                              key=lambda row: row[:3])
                columns = list(zip(*rows)) or [[]] * len(names)
                kinds = [pa.int64() if field.endswith("long") else pa.string() for field in CAPTURES.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    # An archive at a time: whole files are held in memory, several of them need not be.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    return files.mapInArrow(indexed, CAPTURES)
