"""Tests for WARC write/read round trips and for reading hand-built valid and corrupt archives."""

import base64
import hashlib
import io

import pytest
import zstandard
from pyspark.sql import functions as F

from smeltery.llm.warc_reader import DICTIONARY_MAGIC, read_archives, read_records
from smeltery.llm.warc_writer import write_archives
from smeltery.session import create_local_dataframe
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
SAMPLE_RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2025-01-01T00:00:00Z\r\n"
    b"WARC-Payload-Digest: sha1:%s\r\nNote: folded\r\n\tline\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
) % base64.b32encode(hashlib.sha1(b"hello").digest())


def make_skippable_frame(magic: bytes, content: bytes) -> bytes:
    return magic + len(content).to_bytes(4, "little") + content


def read_payloads_or_errors(*frames: bytes, **options) -> list:
    return [
        row.get("error", row.get("payload"))
        for row in read_records(io.BytesIO(b"".join(frames)), **options)
    ]


def test_pages_round_trip_with_whole_file_and_streaming_reads(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    unique_pages = [
        (i, f"http://example.org/{i}", generate_text(i, 150)) for i in range(100, 400)
    ]
    edge_cases = [
        (1, None, None),
        (2, "http://example.org/a b\r\nX: y", ""),
        (3, "u", "\r\n\r\nWARC/1.1\r\n" * 200_000),
    ]
    responses = [
        *unique_pages,
        *edge_cases,
        (4, "u", small_html),
        (5, "u", small_html),
        (9, "u", large_html),
        (9, "u", large_html),
    ]
    revisits = [(7, "u", large_html), (7, "u", large_html), (None, "u", large_html)]
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, responses + revisits, PAGES_SCHEMA),
        "payload",
        "copies",
    ).coalesce(2)
    write_archives(
        pages_df, archive_dir := str(tmp_path / "web archives"), archive_bytes=20_000
    )

    expected = []
    for rows, record_type, refers_to in (
        (responses, "response", None),
        (revisits, "revisit", "9"),
    ):
        for page_id, _, html in rows:
            payload = (html or "").encode()
            payload_fields = (
                None if refers_to else payload,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                None,
            )
            expected.append(
                (page_id and str(page_id), refers_to, record_type, *payload_fields)
            )
    id_exprs = ("headers['page-id']", "headers['refers-to-page-id']")
    for whole_file_bytes in (2**30, 0):
        records_df = read_archives(
            spark, archive_dir, whole_file_bytes=whole_file_bytes
        )
        assert_same_rows(
            records_df.selectExpr(*id_exprs, "record_type", *records_df.columns[-4:]),
            expected,
        )
    target_uris = {row.target_uri for row in records_df.select("target_uri").collect()}
    assert {"about:blank", "http://example.org/a%20b%0D%0AX:%20y"} <= target_uris
    assert [path.read_bytes()[:4] for path in tmp_path.rglob("*.warc.zst")].count(
        DICTIONARY_MAGIC
    ) > 2


def test_large_archive_is_split_across_tasks_and_matches_whole_file_read(
    spark, tmp_path
):
    dictionary = zstandard.train_dictionary(
        2000, [SAMPLE_RECORD + generate_text(i, 30).encode() for i in range(100)]
    )
    compress = zstandard.ZstdCompressor(dict_data=dictionary).compress
    valid_frame = compress(SAMPLE_RECORD)
    corrupt_frame = compress(SAMPLE_RECORD.replace(b"hello", b"jello"))
    body = (
        valid_frame * 9 + corrupt_frame + make_skippable_frame(b"Q*M\x18", valid_frame)
    ) * 10
    files = {
        "cut": make_skippable_frame(DICTIONARY_MAGIC, dictionary.as_bytes())
        + body
        + valid_frame[:-1],
        "unreadable": make_skippable_frame(
            DICTIONARY_MAGIC, zstandard.FRAME_HEADER + b"\xff" * 20
        )
        + body,
        "empty": b"",
    }
    for name, content in files.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(content)
    whole_file_rows = read_archives(spark, str(tmp_path)).drop("headers").collect()
    split_df = read_archives(
        spark, str(tmp_path), whole_file_bytes=0, range_bytes=len(body) // 4
    ).drop("headers")
    assert_same_rows(split_df, whole_file_rows)
    assert (
        len(whole_file_rows),
        sum(row.payload == b"hello" for row in whole_file_rows),
    ) == (102, 90)
    assert (
        max(
            row["count"]
            for row in split_df.select(F.spark_partition_id())
            .groupBy(1)
            .count()
            .collect()
        )
        < 70
    )


def test_repeated_header_keeps_all_values():
    record = SAMPLE_RECORD.replace(
        b"Note:", b"Note: first\r\nContent-Length: 5\r\nnote:"
    )
    (parsed,) = read_records(io.BytesIO(zstandard.compress(record)))
    assert (parsed["headers"]["note"], parsed["payload"]) == (
        "first, folded line",
        b"hello",
    )


@pytest.mark.parametrize("stored", [bytes, zstandard.compress])
def test_reads_plain_or_compressed_leading_dictionary(stored):
    dictionary = zstandard.train_dictionary(
        2000, [SAMPLE_RECORD + generate_text(i, 30).encode() for i in range(100)]
    )
    frame = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(SAMPLE_RECORD)
    dictionary_frame = make_skippable_frame(
        DICTIONARY_MAGIC, stored(dictionary.as_bytes())
    )
    extension_frame = make_skippable_frame(b"Q*M\x18", b"?")
    first, second = read_records(
        io.BytesIO(dictionary_frame + frame + extension_frame + frame)
    )
    assert (first["offset"], second["offset"]) == (
        len(dictionary_frame),
        len(dictionary_frame + frame + extension_frame),
    )
    assert (second["payload"], second["headers"]["note"]) == (b"hello", "folded line")
    assert "ictionary" in read_payloads_or_errors(frame)[0]


@pytest.mark.parametrize(
    ("old", "new", "error"),
    [
        (b"WARC/1.0", b"HTTP/1.0", "no WARC version line"),
        (b"Note: folded", b"Note folded", "a malformed header line"),
        (b"WARC-Date", b"Date", "missing headers: warc-date"),
        (b"2025-01-01T", b"01/01/2025 ", "a malformed WARC-Date"),
        (
            b"Note: folded\r\n\tline",
            b"Content-Length: 4",
            "the block does not have its Content-Length",
        ),
        (b"Length: 5", b"Length: 4", "the block does not have its Content-Length"),
        (b"hello\r\n\r\n", b"hello", "the block does not have its Content-Length"),
        (
            b"hello\r\n\r\n",
            b"hello\r\n\r\n" + SAMPLE_RECORD,
            "the block does not have its Content-Length",
        ),
        (b"hello", b"jello", "the payload does not have its digest"),
    ],
)
def test_reports_malformed_record_and_continues_reading(old, new, error):
    assert read_payloads_or_errors(
        *map(zstandard.compress, (SAMPLE_RECORD.replace(old, new), SAMPLE_RECORD))
    ) == [error, b"hello"]


def test_reports_corrupt_oversized_and_truncated_frames():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(SAMPLE_RECORD)
    error, payload = read_payloads_or_errors(frame[:-1] + bytes([frame[-1] ^ 1]), frame)
    assert "checksum" in error and payload == b"hello"
    decompression_bomb = zstandard.compress(b"\0" * 10**7)
    assert read_payloads_or_errors(decompression_bomb, frame, max_record_bytes=500) == [
        "the record exceeds 500 bytes",
        b"hello",
    ]
    assert read_payloads_or_errors(frame, frame[:-9]) == [
        b"hello",
        "the file ends inside a frame",
    ]
    assert read_payloads_or_errors(frame, b"junk", frame) == [
        b"hello",
        "not a Zstandard frame",
    ]
    assert read_payloads_or_errors() == []
