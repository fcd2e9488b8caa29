"""Write pages to WARC files.

Each record is a separate gzip member, as archive tools expect. Output goes through Spark's text
writer, so any file system is supported and a retried task leaves no partial archive.
"""

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.llm.batches import Batches, map_slices
from txnlake.llm.rows import broadcast_or_salted_join
from txnlake.llm.warc.fields import PAGE_ID_HEADER, base32_digest
from txnlake.sources import files
from txnlake.sources.workspace import materialize

_GZIP_LEVEL = 3
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The record types in a capture. Their ids differ in one digit, the type's index in this tuple.
_RECORD_TYPES = ("response", "request", "metadata")


def write_archives(
    pages: DataFrame, output_dir: str, captured_at: str, captures_per_file: int = 20_000
) -> None:
    """Write each page (``page_id``, ``url``, ``html``) as a capture to a new ``output_dir``.

    ``captured_at`` is the ISO 8601 timestamp for all records. Payloads are deduplicated: the page
    with the smallest id becomes the response and the others become revisits of it. Only digests
    are shuffled to find duplicates, unless there are too many to broadcast. A null ``html`` becomes
    an empty payload and a null ``url`` becomes ``about:blank``. Record ids are derived from the
    row, so duplicate rows count as one capture. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    uri = F.coalesce(F.nullif(F.col("url"), F.lit("")), F.lit("about:blank"))
    for whitespace in " \t\r\n":
        uri = F.replace(uri, F.lit(whitespace), F.lit(f"%{ord(whitespace):02X}"))
    capture_hash = F.md5(
        F.to_json(F.struct("page_id", "uri", "sha1", F.lit(captured_at)))
    )
    captures = pages.select(
        "page_id",
        uri.alias("uri"),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    ).withColumn("capture", capture_hash)

    first_capture = F.min(F.struct(F.isnull("page_id"), "page_id", "capture"))[
        "capture"
    ]
    originals = materialize(
        captures.groupBy("sha1")
        .agg(first_capture.alias("original"), F.count("*").alias("count"))
        .filter("count > 1")
    )
    captures = broadcast_or_salted_join(
        captures, originals, ["sha1"], ["capture"], "left", sizes=originals
    )
    records = captures.withColumn("date", F.lit(captured_at)).select(
        _build_request_record(), _build_response_record(), _build_metadata_record()
    )
    gzip_members = map_slices(
        records, _compress_batches, "members binary", by="response"
    )
    writer = gzip_members.select(F.col("members").cast("string")).write
    writer.options(lineSep="\0", maxRecordsPerFile=captures_per_file).text(
        output_dir, "none"
    )
    files.change_suffix(pages.sparkSession, output_dir, ".txt", ".warc.gz")


def _build_request_record() -> Column:
    host, target = (
        F.regexp_extract("uri", "://([^/?#]*)/?([^#]*)", group) for group in (1, 2)
    )
    block = _format_header(F.format_string("GET /%s HTTP/1.1", target), {"Host": host})
    fields = {
        "WARC-Concurrent-To": _build_record_id("capture", "response"),
        "Content-Type": "application/http; msgtype=request",
    }
    return _build_record("request", fields, block)


def _build_response_record() -> Column:
    """Build a response, or a revisit with the same HTTP header and a reference to the payload."""
    is_revisit = F.col("original") != F.col("capture")
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.length("payload"),
    }
    body = F.when(is_revisit, "").otherwise(F.col("payload").cast("string"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_digest(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _build_record_id("original", "response")),
        PAGE_ID_HEADER: F.col("page_id"),
        "Content-Type": "application/http; msgtype=response",
    }
    return _build_record(
        "response",
        fields,
        F.concat(_format_header("HTTP/1.1 200 OK", http_fields), body),
    )


def _build_metadata_record() -> Column:
    block = _format_header_fields(
        {"page-id": F.col("page_id"), "payload-bytes": F.length("payload")}
    )
    fields = {
        "WARC-Concurrent-To": _build_record_id("capture", "response"),
        "Content-Type": "application/warc-fields",
    }
    return _build_record("metadata", fields, block)


def _build_record(record_type: str, fields: dict, block: Column) -> Column:
    common_fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _build_record_id("capture", record_type),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("uri"),
    }
    header = _format_header(
        "WARC/1.1", common_fields | fields | {"Content-Length": F.octet_length(block)}
    )
    return F.concat(header, block, F.lit("\r\n\r\n")).cast("binary").alias(record_type)


def _build_record_id(capture_col: str, record_type: str) -> Column:
    template = f"<urn:uuid:$1-$2-8$3-8$4-{_RECORD_TYPES.index(record_type)}$5>"
    return F.regexp_replace(capture_col, "(.{8})(.{4})(.{3})(.{3})(.{11}).*", template)


def _format_header(first_line: Column | str, fields: dict) -> Column:
    return F.concat(
        F.lit(first_line), F.lit("\r\n"), _format_header_fields(fields), F.lit("\r\n")
    )


def _format_header_fields(fields: dict) -> Column:
    """Format one header line per field, skipping null values."""
    lines = [
        F.concat(*map(F.lit, (f"{name}: ", value, "\r\n")))
        for name, value in fields.items()
    ]
    return F.concat_ws("", *lines)


def _compress_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Compress each row's records into concatenated gzip members, omitting the final byte.

    The text writer restores that byte by ending each row with a NUL separator. It is the most
    significant byte of the last member's uncompressed size, so it is zero below 16 MB. Otherwise,
    an empty member is appended to make the final byte zero.
    """

    def compress_records(*records: bytes) -> bytes:
        compressed = b"".join(
            gzip.compress(record, _GZIP_LEVEL, mtime=0) for record in records
        )
        return compressed + compress_records(b"") if compressed[-1] else compressed[:-1]

    for batch in batches:
        yield pa.record_batch(
            {"members": list(map(compress_records, *batch.to_pydict().values()))}
        )
