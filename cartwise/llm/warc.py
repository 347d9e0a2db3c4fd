"""WARC archives of page captures, and their assembly back into one row per capture.

Each capture is three records: the response (or a revisit of an equal payload
captured before), the request, and metadata.  Request and metadata name the
response in ``WARC-Concurrent-To``.  Spark's text writer stores the records,
``binaryFile`` reads them, both on any store that Spark can reach.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
HTTP_OK = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Shorter payloads are always stored.
MIN_REVISIT_BYTES = 100
# Text of one archive file; a reading task holds one file at a time.
FILE_BYTES = 32 << 20


def _record_id(kind: str, key: Column) -> Column:
    h = F.md5(F.concat(F.lit(kind + ":"), key))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *(F.substring(h, a, n) for a, n in
                    ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12)))), F.lit(">"))


def _record(block: Column, headers: dict[str, Column]) -> Column:
    """One record without its closing line ends; a header with a null value is left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(END), block)


def archive_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    html_col: str = "html") -> DataFrame:
    """The records (column ``value``) of a table of pages.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes the one with
    the smallest id is a response, the others revisit it.  A null payload is empty, a
    null url leaves ``WARC-Target-URI`` out.  Line ends in urls are percent-encoded.
    """
    page = pages.select(F.col(id_col).cast("string").alias("page"), F.col(id_col).alias("id"),
                        F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    page = page.select(F.coalesce("page", F.lit("")).alias("page"), "id", "html",
                       F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("url"),
                       F.sha2("html", 256).alias("digest"), F.octet_length("html").alias("bytes"))
    firsts = (page.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    page = page.join(firsts, "digest", "left")

    revisit = F.col("first") != F.col("id")
    response_id = _record_id("response", F.col("page"))
    digest = F.concat(F.lit("sha256:"), "digest")
    response = _record(
        F.when(revisit, F.lit(HTTP_OK)).otherwise(F.concat(F.lit(HTTP_OK), "html")),
        {"WARC-Type": F.when(revisit, "revisit").otherwise("response"), "WARC-Record-ID": response_id,
         "WARC-Target-URI": F.col("url"), "WARC-Payload-Digest": digest,
         "WARC-Profile": F.when(revisit, F.lit(REVISIT_PROFILE)),
         "WARC-Refers-To": F.when(revisit, _record_id("response", F.col("first").cast("string"))),
         "Content-Type": F.lit("application/http;msgtype=response")})
    request = _record(
        F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1" + END)),
        {"WARC-Type": F.lit("request"), "WARC-Record-ID": _record_id("request", F.col("page")),
         "WARC-Concurrent-To": response_id, "Content-Type": F.lit("application/http;msgtype=request")})
    metadata = _record(
        F.concat_ws("\r\n", F.concat(F.lit("page: "), "page"),
                    F.concat(F.lit("payload-bytes: "), F.col("bytes").cast("string")),
                    F.concat(F.lit("first-page: "), F.when(revisit, F.col("first").cast("string")))),
        {"WARC-Type": F.lit("metadata"), "WARC-Record-ID": _record_id("metadata", F.col("page")),
         "WARC-Concurrent-To": response_id, "Content-Type": F.lit("application/warc-fields")})
    return page.select(F.explode(F.array(response, request, metadata)).alias("value"))


def write_archives(pages: DataFrame, path: str, **columns: str) -> None:
    """Write the pages' records as gzip-compressed archives into the new folder ``path``."""
    html = F.octet_length(columns.get("html_col", "html"))
    size = pages.agg(F.avg(F.coalesce(html, F.lit(0)))).first()[0] or 0
    (archive_records(pages, **columns).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", max(3, int(3 * FILE_BYTES / (size + 1000)))).text(path))


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and content of each record, by their stated lengths."""
    at = 0
    while (head := data.find(b"\r\n\r\n", at)) >= 0:
        lines = data[at:head].decode("utf-8").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        length = int(headers["content-length"])
        yield headers, data[head + 4:head + 4 + length]
        at = head + 4 + length + 4


RECORD_COLUMNS = {"record_id": "warc-record-id", "record_type": "warc-type", "concurrent_to": "warc-concurrent-to",
                  "refers_to": "warc-refers-to", "target_uri": "warc-target-uri"}


def read_records(spark: SparkSession, path: str, content: bool = True) -> DataFrame:
    """One row per record of the archives in ``path``.

    ``payload_digest`` (hex) and ``payload_bytes`` of a response are taken from its
    payload, which must match the digest in its header; a revisit has the header's digest.
    ``content`` holds the payload of a response and the whole content of other records;
    with ``content=False`` it is left null but for metadata.
    """
    schema = pa.schema([*((c, pa.string()) for c in RECORD_COLUMNS), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("content", pa.binary())])

    def row(headers: dict[str, str], body: bytes) -> tuple:
        kind, digest, size = headers["warc-type"], headers.get("warc-payload-digest", "").rpartition(":")[2] or None, None
        if kind == "response":
            body = body[body.find(b"\r\n\r\n") + 4:]
            size, found = len(body), hashlib.sha256(body).hexdigest()
            if digest not in (None, found):
                raise ValueError(f"payload of {headers['warc-record-id']} does not match its digest")
            digest = found
        return (*(headers.get(h) for h in RECORD_COLUMNS.values()), digest, size,
                body if content or kind == "metadata" else None)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0):
                rows, size = [], 0
                for headers, body in parse_archive(zlib.decompress(file.as_buffer(), 47)):
                    rows.append(row(headers, body))
                    size += len(body) if content else 200
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), schema.types)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows), schema.types)], schema=schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, ", ".join(f"{c} string" for c in RECORD_COLUMNS)
                            + ", payload_digest string, payload_bytes long, content binary")


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response`` with the ``request`` and ``metadata``
    records that are concurrent to it (null if missing).

    Records that repeat an id count once.
    """
    records = records.dropDuplicates(["record_id"])
    fields = F.struct(*records.columns)
    captures = records.where(F.col("record_type").isin("response", "revisit")).select("record_id", fields.alias("response"))
    for kind in ("request", "metadata"):
        own = (records.where(F.col("record_type") == kind)
               .select(F.col("concurrent_to").alias("record_id"), fields.alias(kind)).dropDuplicates(["record_id"]))
        captures = captures.join(own, "record_id", "left")
    return captures


def metadata_field(metadata: Column, name: str) -> Column:
    """The value of one line of a metadata record, or null."""
    found = F.regexp_extract(metadata["content"].cast("string"), rf"(?m)^{name}: (.*)$", 1)
    return F.when(found != "", found)
