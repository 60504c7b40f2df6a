"""WARC archives without repeated payloads: writing, revisit resolution and reading.

Spark's text writer makes the archives: a record ends with two line breaks, of which
the writer's own line end is the last character.  So archives can lie in any store
that Spark reaches, and a lost executor costs only its own files.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.common import stored, table
from reelscope.session import fresh_dir

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payload bytes that one archive holds, about.
ARCHIVE_BYTES = 64 << 20
#: Packed bytes that a reader takes at once.
CHUNK = 1 << 16
#: Payload bytes after which a reader hands on a batch of records.
BATCH = 4 << 20


def _uuid(of: Column) -> Column:
    """A stable record id."""
    hexed = F.md5(of)
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(hexed, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _line(text: Column) -> Column:
    """A header value: without control characters, which would end the line."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x00-\x1F\x7F]", "")


def originals(headers: DataFrame, least_bytes: int) -> DataFrame:
    """For each payload that repeats: ``payload_digest`` and ``original``, the largest id that has it."""
    repeated = headers.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(
        F.max("id").alias("original"), F.count(F.lit(1)).alias("n"))
    return repeated.where("n > 1").drop("n")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, date: str = "2026-01-01T00:00:00Z",
                   id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> None:
    """Write one WARC record per row to gzip archives in the new folder ``folder``.

    Of rows with the same payload of ``least_bytes`` or more, the one with the largest
    id is written as a response; the others become revisit records, which name it and
    carry no payload.  Headers alone are shuffled by payload digest.  A null payload
    is empty.  Rows that repeat an id are each written.
    """
    body = F.coalesce(F.col(body_col), F.lit(""))
    records = pages.select(F.col(id_col).alias("id"), _line(F.col(url_col)).alias("url"), body.alias("body"),
                           F.octet_length(body).cast("long").alias("payload_bytes"), F.sha1(F.encode(body, "UTF-8")).alias("payload_digest"))
    headers = stored(records.select("id", "payload_bytes", "payload_digest"), "warc-headers")
    found = stored(originals(headers, least_bytes), "warc-originals")
    mean = headers.agg(F.avg("payload_bytes")).first()[0] or 1
    resolved = records.join(found, "payload_digest", "left")
    revisit = F.col("original").isNotNull() & (F.col("original") != F.coalesce("id", F.col("original") - 1))
    kind = F.when(revisit, "revisit").otherwise("response")
    identifier = F.coalesce(F.col("id").cast("string"), F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "body"))
    refers = F.when(revisit, F.concat(F.lit("WARC-Profile: " + PROFILE + "\r\nWARC-Refers-To: "), _uuid(F.col("original").cast("string")),
                                      F.lit("\r\nWARC-Refers-To-Page: "), F.col("original"), F.lit("\r\n"))).otherwise("")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: "), _uuid(identifier), F.lit("\r\nWARC-Page-ID: "), identifier,
        F.lit("\r\nWARC-Target-URI: "), F.col("url"), F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.lit("\r\n"), refers, F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length(block),
        F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))
    (resolved.select(record.alias("value")).write.option("compression", "gzip").option("lineSep", "\n")
     .option("maxRecordsPerFile", max(1, int(ARCHIVE_BYTES / max(mean, 1)))).text(folder))


def _unpacked(archive: bytes) -> Iterator[bytes]:
    """The content of a gzip file of one or many members, piece by piece."""
    data, member = memoryview(archive), zlib.decompressobj(31)
    for start in range(0, len(data), CHUNK):
        packed = bytes(data[start:start + CHUNK])
        while packed:
            yield member.decompress(packed)
            packed = b""
            if member.eof:
                packed, member = member.unused_data, zlib.decompressobj(31)


def records_of(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of one gzip archive."""
    pieces, buffer, at = _unpacked(archive), bytearray(), 0
    while True:
        while (end := buffer.find(b"\r\n\r\n", at)) < 0:
            if not (piece := next(pieces, b"")):
                return
            del buffer[:at]
            at = 0
            buffer += piece
        lines = bytes(buffer[at:end]).decode("utf-8", "surrogatepass").split("\r\n")
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        at, length = end + 4, int(fields["content-length"])
        while len(buffer) < at + length + 4:
            buffer += next(pieces)
        yield fields, bytes(buffer[at:at + length])
        at += length + 4


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives: ``page_id``, ``record_type``, ``refers_to``, ``payload`` (null for revisits),
    ``payload_bytes`` and ``payload_digest``.

    A response's length and digest are taken from the payload as read, a revisit's from
    the response that it refers to.  A response whose payload does not match its
    header fails the job.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for fields, block in records_of(archive.as_buffer()):
                    revisit = fields["warc-type"] == "revisit"
                    payload = None if revisit else block[block.index(b"\r\n\r\n") + 4:]
                    digest = fields["warc-payload-digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest()
                    if digest != fields["warc-payload-digest"].removeprefix("sha1:"):
                        raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
                    page, refers = fields["warc-page-id"], fields.get("warc-refers-to-page")
                    rows.append((int(page) if page else None, fields["warc-type"], int(refers) if refers else None,
                                 payload, None if revisit else len(payload), digest))
                    size += len(block)
                    if size > BATCH:
                        yield _batch(rows)
                        rows, size = [], 0
                yield _batch(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return files.mapInArrow(parse, "page_id long, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
                                      ["page_id", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"])


def resolved_headers(records: DataFrame) -> DataFrame:
    """The headers of all records, each revisit with the payload length of its response."""
    headers = stored(records.drop("payload"), "warc-read")
    responses = headers.where("record_type = 'response'").join(
        headers.where("refers_to is not null").select(F.col("refers_to").alias("page_id")).distinct(), "page_id", "left_semi")
    lengths = responses.groupBy("page_id").agg(F.first("payload_bytes").alias("length")).withColumnRenamed("page_id", "response")
    joined = headers.join(lengths, headers["refers_to"] == lengths["response"], "left")
    return joined.select("page_id", F.coalesce("payload_bytes", "length").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all ``pages`` and lists the records as read back."""
    folder = fresh_dir(spark, "warc")
    write_archives(table(spark, data_dir, "pages"), folder)
    return resolved_headers(read_archives(spark, folder))
