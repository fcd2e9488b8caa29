"""Parse WARC files into a DataFrame with one row per record."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from txnlake.llm.batches import Batches
from txnlake.llm.warc.fields import base32_digest, field, field_values

_BATCH_BYTES = 2**22
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\ncontent-length:[ \t]*(\d{1,10})\s", re.IGNORECASE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_HEADER_FOLD_PATTERN = re.compile(rb"\r\n[ \t]+")
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "head": pa.string(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives at ``path`` into one row per record.

    Files are not split across tasks. ``head`` holds the WARC header as text (see :func:`field`)
    and ``payload`` is the content block without its ``http_head``. ``payload_bytes`` and
    ``payload_digest`` are computed from the bytes read. ``offset`` is the record's uncompressed
    byte offset within its ``archive``.

    A corrupt file yields the records before the corruption, plus one row with the ``error``.
    """

    def parse_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                yield from _parse_archive(archive_path, content.as_py())

    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    header = F.col("head")
    records = archives.mapInArrow(
        parse_batches, from_arrow_schema(_RECORD_SCHEMA)
    ).select(
        field(header, "WARC-Record-ID").alias("record_id"),
        field(header, "WARC-Type").alias("record_type"),
        field(header, "WARC-Target-URI").alias("uri"),
        field_values(header, "WARC-Concurrent-To").alias("concurrent_to"),
        field(header, "WARC-Refers-To").alias("refers_to"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "*",
    )
    return records.withColumn("payload_digest", base32_digest(F.col("payload_digest")))


def _parse_archive(archive_path: str, content: bytes) -> Iterator[pa.RecordBatch]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    rows, offset, flushed_offset = [], 0, 0
    try:
        for record, size in _iter_records(stream):
            rows.append({"archive": archive_path, "offset": offset, **record})
            offset += size
            if offset - flushed_offset > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, flushed_offset = [], offset
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        rows.append({"archive": archive_path, "offset": offset, "error": str(error)})
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_records(stream: BinaryIO) -> Iterator[tuple[dict, int]]:
    """Yield each record and its size. Blocks are read by Content-Length, so may hold any bytes."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("A record does not begin with its version.")
        lines = [version]
        while (line := stream.readline()).strip():
            lines.append(line)
        header = b"".join(lines)
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if not length_match:
            raise ValueError("A record has no length.")
        block = stream.read(int(length_match[1]))
        terminator = stream.readline() + stream.readline()
        if len(block) < int(length_match[1]) or terminator.strip():
            raise ValueError("A record is not as long as it says.")
        http_header, payload = None, block
        if _HTTP_CONTENT_TYPE_PATTERN.search(header):
            http_header, _, payload = block.partition(b"\r\n\r\n")
            http_header = http_header.decode("latin-1")
        unfolded_header = _HEADER_FOLD_PATTERN.sub(b" ", header).decode(
            errors="replace"
        )
        size = len(header) + len(line) + len(block) + len(terminator)
        yield {
            "head": unfolded_header,
            "http_head": http_header,
            "payload": payload,
        }, size
