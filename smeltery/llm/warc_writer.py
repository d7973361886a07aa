"""Write pages to Zstandard-compressed WARC files, deduplicating payloads with revisit records."""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.batches import text_chunk_slices
from smeltery.llm.warc_reader import BLANK_LINE, DICTIONARY_MAGIC
from smeltery.operators.joins import lookup
from smeltery.sources.files import Folder

# Extension headers for a record's page ID and, in revisit records, the original page's ID.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"
ARCHIVE_BYTES = 32 * 2**20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_EMPTY_SKIPPABLE_FRAME = "\x50\x2a\x4d\x18\0\0\0\0"
_DICTIONARY_BYTES = 2**16
_DICTIONARY_SAMPLE_BYTES = 2**20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``*.warc.zst`` files in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID gets a response
    record and the others get revisit records. Duplicate rows each produce a record of the same type. Null HTML is
    written as empty, a null URL becomes ``about:blank``, and a null ID is omitted from the headers and sorts lowest.
    Other columns are ignored.

    Each archive is passed to Spark's text writer as a single value, with an empty skippable frame as the line
    separator. This lets Spark commit the files on any file system, exactly once even if tasks run twice.
    """
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        F.coalesce("html", F.lit("")).cast("binary"),
    )
    pages = pages.toDF("page_id", "url", "payload").withColumn(
        "content_key", F.unhex(F.sha2("payload", 256))
    )
    payload_groups = pages.filter(
        F.octet_length("payload") >= min_revisit_bytes
    ).groupBy("content_key")
    originals = payload_groups.agg(
        F.max("page_id").alias("original_id"), F.count("*").alias("copies")
    ).filter("copies > 1")
    records = lookup(pages, originals, "content_key").select(
        "page_id",
        F.col("url").cast("binary"),
        "payload",
        F.nullif("original_id", "page_id"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    archives = records.mapInArrow(
        partial(_build_archives, date, archive_bytes), "archive binary"
    )
    writer = archives.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(output_dir, compression="none", lineSep=_EMPTY_SKIPPABLE_FRAME)
    folder = Folder(pages.sparkSession, output_dir)
    for name in folder.names():
        if name.endswith(".txt"):
            folder.rename(name, f"{name.removesuffix('.txt')}.warc.zst")


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _record(
    date: str,
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    original_page_id: int | None,
) -> bytes:
    digest = hashlib.sha1(payload).hexdigest()
    is_revisit = original_page_id is not None
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block = http_headers + BLANK_LINE + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or b"about:blank", safe="%/:?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        PAGE_ID: page_id,
    }
    if is_revisit:
        original_record_id = _record_id(original_page_id, digest)
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original_record_id,
            REFERS_TO_PAGE_ID: original_page_id,
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def _build_compressor(samples: list[bytes]) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary and return its frame and a compressor. With too few samples, no dictionary is used."""
    try:
        size = min(_DICTIONARY_BYTES, sum(map(len, samples)) // 10)
        dictionary = zstandard.train_dictionary(size, samples, k=512, d=8)
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(write_checksum=True)
    compressed = zstandard.compress(dictionary.as_bytes())
    dictionary_frame = (
        DICTIONARY_MAGIC + len(compressed).to_bytes(4, "little") + compressed
    )
    return dictionary_frame, zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    )


def _take_until_size(items: Iterator[bytes], size: int) -> list[bytes]:
    """Consume and return items until their total length reaches ``size`` bytes."""
    batch = []
    for item in items:
        batch.append(item)
        if (size := size - len(item)) <= 0:
            break
    return batch


def _build_archives(
    date: str, archive_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in text_chunk_slices(batch["payload"])
    )
    records = (
        _record(date, *row)
        for chunk in chunks
        for row in zip(*chunk.to_pydict().values())
    )
    samples = _take_until_size(records, _DICTIONARY_SAMPLE_BYTES)
    dictionary_frame, compressor = _build_compressor(samples)
    frames = map(compressor.compress, chain(samples, records))
    while archive_frames := _take_until_size(frames, archive_bytes):
        yield pa.record_batch(
            {
                "archive": pa.array(
                    [b"".join([dictionary_frame, *archive_frames])], pa.binary()
                )
            }
        )
