"""Tests for WARC round trips, the on-disk format, and capture assembly from third-party archives."""

import base64
import gzip
import hashlib
import re
import zlib

from pyspark.sql import functions as F

from txnlake.llm import queries
from txnlake.llm.warc.captures import assemble_captures
from txnlake.llm.warc.reading import read_records
from txnlake.llm.warc.writing import write_archives

PAGES_SCHEMA = "page_id long, url string, html string"
WARC_TIMESTAMP = "2025-04-01T12:00:00Z"


def make_warc_record(
    record_type: str, record_id: str, *extra_headers: str, block: bytes = b""
) -> bytes:
    """Build a synthetic WARC record."""
    headers = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *extra_headers,
    ]
    headers += [f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(headers).encode() + block + b"\r\n\r\n"


def test_pages_round_trip_with_duplicate_payloads_as_revisit_records(
    spark, tmp_path, without_broadcasts
):
    embedded_record = make_warc_record("response", "fake").decode()
    pages = [
        (n, f"https://example.org/{n}", "<p>é common</p>") for n in range(700, 0, -1)
    ]
    pages += [
        (-1, None, None),
        (-2, "", ""),
        (-3, "a b\r\nWARC-Type: x", f"\r\n\r\n{embedded_record}\0"),
    ]
    pages += [
        (-4, "https://example.org/long", "\U0001f600" * 1_500_000),
        (None, None, "no id"),
    ]
    input_df = spark.createDataFrame([*pages, pages[0], pages[-1]], PAGES_SCHEMA)
    input_df.withColumn("payload", F.lit(1)).write.parquet(
        str(tmp_path / "pages.parquet")
    )

    def build_expected_row(page_id: int | None, html: str | None) -> tuple:
        payload = (html or "").encode()
        original_id = min(
            other_id for other_id, _, text in pages if (text or "") == (html or "")
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        dedup_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        return page_id, len(payload), digest, *dedup_fields, True, 1

    actual = [
        tuple(row) for row in queries.archived_pages(spark, str(tmp_path)).collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        (build_expected_row(n, html) for n, _, html in pages), key=repr
    )


def test_output_files_conform_to_warc_format(spark, tmp_path):
    pages = spark.createDataFrame(
        [(n, "https://example.org/a?b#c", "é") for n in (1, 2)], PAGES_SCHEMA
    )
    write_archives(pages.coalesce(1), str(tmp_path / "out"), WARC_TIMESTAMP)
    (archive,) = tmp_path.glob("out/*.warc.gz")
    compressed, records = archive.read_bytes(), []
    while compressed:
        decompressor = zlib.decompressobj(wbits=31)
        header, _, body = decompressor.decompress(compressed).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", WARC_TIMESTAMP)
        assert decompressor.eof and body[length:] == b"\r\n\r\n"
        assert re.fullmatch(
            r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields["WARC-Record-ID"]
        )
        records.append((fields["WARC-Type"], body[:length]))
        compressed = decompressor.unused_data

    blocks = dict(records)
    assert len(records) == 6 and blocks["response"] == blocks["revisit"] + "é".encode()
    assert blocks["request"] == b"GET /a?b HTTP/1.1\r\nHost: example.org\r\n\r\n"


def test_assembles_captures_across_files_regardless_of_reference_direction(
    spark, tmp_path
):
    content_type = "Content-Type: application/http;\r\n msgtype=response"
    http_response = b"HTTP/1.1 200\r\n\r\n\xff"
    file_a_records = [
        make_warc_record("warcinfo", "info"),
        make_warc_record(
            "response",
            "r1",
            "WARC-Concurrent-To: <q1>",
            content_type,
            block=http_response,
        ),
        make_warc_record("request", "q2", "WARC-Concurrent-To: <r2>"),
        make_warc_record("metadata", "m1", "WARC-Concurrent-To: <q1>"),
        make_warc_record("request", "alone", "WARC-Concurrent-To: <missing>"),
    ]
    file_b_records = [
        make_warc_record("request", "q1"),
        make_warc_record("revisit", "r2", "WARC-Refers-To: <r1>"),
        make_warc_record(
            "metadata", "m2", "WARC-Concurrent-To: <q1>", "WARC-Concurrent-To: <r1>"
        ),
        file_a_records[3],
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, file_a_records)))
    # Deliberately truncate the last record.
    truncated_record = make_warc_record("response", "cut", block=b"abc")[:-6]
    (tmp_path / "b.warc").write_bytes(b"".join(file_b_records) + truncated_record)
    records = read_records(spark, str(tmp_path))
    (error_row,) = records.filter("error IS NOT NULL").collect()
    assert error_row.offset == len(b"".join(file_b_records))

    def summarize_capture(row) -> tuple:
        ids = [
            record and record.record_id
            for record in (row.request, row.response, *row.metadata)
        ]
        return *ids, row.original and row.original.payload

    assert {
        row.capture_id: summarize_capture(row)
        for row in assemble_captures(records).collect()
    } == {
        "<r1>": ("<q1>", "<r1>", "<m1>", "<m2>", None),
        "<r2>": ("<q2>", "<r2>", b"\xff"),
        "<alone>": ("<alone>", None, None),
    }


def test_empty_input_returns_no_captures(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert queries.archived_pages(spark, str(tmp_path)).collect() == []
