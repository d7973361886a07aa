"""Read Zstandard-compressed WARC files: an optional dictionary followed by one frame per record."""

import base64
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Magic numbers of the skippable frame that holds the dictionary, and of any skippable frame.
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
_SKIPPABLE_MAGIC = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_HEADER = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)", re.DOTALL)
_DATE = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d:\d\d))?)?)?"
)
_HTTP_LENGTH = re.compile(rb"\r\ncontent-length: *(\d{1,18})\b", re.IGNORECASE)
BLANK_LINE = b"\r\n\r\n"

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)
WHOLE_FILE_BYTES = 64 * 2**20
RANGE_BYTES = 64 * 2**20
MAX_RECORD_BYTES = 2**30
_BATCH_BYTES = 8 * 2**20
_RANGE_SCHEMA = "path string, start bigint, stop bigint"


class MalformedRecordError(ValueError):
    """Raised when a frame or record does not conform to the archive format."""


def read_archives(
    spark: SparkSession,
    path: str,
    payloads: bool = True,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read all ``*.warc.zst`` files under ``path`` into one ``RECORD_SCHEMA`` row per record.

    Header names are lowercased, and values of a repeated header are joined with commas. The payload is the block
    without its HTTP headers; ``payloads=False`` validates it but returns null. ``payload_digest`` is its hex SHA-1.
    A revisit record has no payload and reports the length and digest of the original. An empty file or directory
    yields no rows.

    A record that has an invalid checksum, version, headers, date, length or digest, or exceeds ``max_record_bytes``,
    yields a row with only its location and an ``error``, and reading continues. A truncated or unrecognisable frame
    also yields an error row, but the rest of the file is skipped.

    Spark loads files of up to ``whole_file_bytes`` in full. Larger files are split at frame boundaries into ranges of
    about ``range_bytes`` and streamed in parallel, which requires a file system that PyArrow supports. Both paths
    produce the same rows.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    is_small = F.col("length") <= whole_file_bytes
    sources = files.where(is_small).selectExpr(
        "path", "0L AS start", "length AS stop", "content"
    )
    large_files = files.where(~is_small)
    if num_partitions := large_files.agg(
        F.sum(F.ceil(F.col("length") / range_bytes))
    ).first()[0]:
        ranges = large_files.select("path").mapInArrow(
            partial(_split_files, range_bytes, max_record_bytes), _RANGE_SCHEMA
        )
        sources = sources.unionByName(
            ranges.repartition(num_partitions), allowMissingColumns=True
        )
    return sources.mapInArrow(
        partial(_read_ranges, payloads, max_record_bytes),
        from_arrow_schema(RECORD_SCHEMA),
    )


def _split_files(
    range_bytes: int, max_record_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with _open(path) as stream:
            boundaries = _FrameReader(stream, max_record_bytes).cuts(range_bytes)
        yield pa.record_batch(
            {
                "path": [path] * len(boundaries[1:]),
                "start": boundaries[:-1],
                "stop": boundaries[1:],
            }
        )


def _read_ranges(
    payloads: bool, max_record_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for *file_range, content in (
        source for batch in batches for source in zip(*batch.columns)
    ):
        path, start, stop = (value.as_py() for value in file_range)
        with _open(path, content.as_buffer()) as stream:
            for record in read_records(stream, max_record_bytes, start, stop):
                rows.append(
                    record | {"archive": path} | ({} if payloads else {"payload": None})
                )
                buffered_bytes += 1024 + len(rows[-1].get("payload") or b"")
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _open(uri: str, content: pa.Buffer | None = None) -> BinaryIO:
    if content is not None:
        return io.BufferedReader(pa.BufferReader(content), 2**16)
    file_system, path = FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe="/:@")
    )
    return io.BufferedReader(file_system.open_input_file(path), 2**22)


def read_records(
    stream: BinaryIO,
    max_record_bytes: int = MAX_RECORD_BYTES,
    start: int = 0,
    stop: int | None = None,
) -> Iterator[dict]:
    """Yield an archive's records with their frame ``offset``, optionally limited to bytes ``start`` to ``stop``."""
    reader = _FrameReader(stream, max_record_bytes)
    offset = start
    try:
        decompressor = reader.decompressor()
        while offset < (reader.size if stop is None else stop):
            is_record_frame, end = reader.magic(
                offset
            ) == zstandard.FRAME_HEADER, reader.end_of(offset)
            if is_record_frame:
                try:
                    yield {"offset": offset} | _parse_record(
                        reader.content(offset, end, decompressor)
                    )
                except (MalformedRecordError, zstandard.ZstdError) as error:
                    yield {"offset": offset, "error": str(error)}
            offset = end
    except (MalformedRecordError, zstandard.ZstdError) as error:
        yield {"offset": offset, "error": str(error)}


class _FrameReader:
    """Read frames from a seekable archive by offset, limiting compressed and decompressed size to ``max_bytes``."""

    def __init__(self, stream: BinaryIO, max_bytes: int):
        self._stream = stream
        self._limit = max_bytes
        self.size = stream.seek(0, io.SEEK_END)

    def _in_file(self, offset: int) -> int:
        if offset > self.size:
            raise MalformedRecordError("the file ends inside a frame")
        return offset

    def _read(self, start: int, size: int) -> bytes:
        self._in_file(start + size)
        self._stream.seek(start)
        return self._stream.read(size)

    def _number(self, start: int, size: int) -> int:
        return int.from_bytes(self._read(start, size), "little")

    def magic(self, start: int) -> bytes:
        return self._read(start, min(4, self.size - start))

    def end_of(self, start: int) -> int:
        """Return a frame's end offset. Only headers are read, so this works even if the content is corrupt."""
        magic = self.magic(start)
        if _SKIPPABLE_MAGIC.fullmatch(magic):
            return self._in_file(start + 8 + self._number(start + 4, 4))
        if magic != zstandard.FRAME_HEADER:
            raise MalformedRecordError("not a Zstandard frame")
        descriptor = self._number(start + 4, 1)
        size_flag = descriptor >> 6
        single_segment = descriptor >> 5 & 1
        has_checksum = descriptor >> 2 & 1
        header_size = (
            1
            - single_segment
            + (0, 1, 2, 4)[descriptor & 3]
            + (single_segment, 2, 4, 8)[size_flag]
        )
        offset, is_last = start + 5 + header_size, False
        while not is_last:
            block_header = self._number(offset, 3)
            is_last = block_header & 1
            is_rle = block_header >> 1 & 3 == 1
            offset += 3 + (1 if is_rle else block_header >> 3)
        return self._in_file(offset + 4 * has_checksum)

    def content(
        self, start: int, end: int, decompressor: zstandard.ZstdDecompressor
    ) -> bytes:
        self._check_size(end - start)
        content = bytearray()
        for chunk in decompressor.read_to_iter(self._read(start, end - start)):
            content += chunk
            self._check_size(len(content))
        return bytes(content)

    def _check_size(self, size: int) -> None:
        if size > self._limit:
            raise MalformedRecordError(f"the record exceeds {self._limit} bytes")

    def decompressor(self) -> zstandard.ZstdDecompressor:
        """Create a decompressor with the leading frame's dictionary, if any. The dictionary may itself be compressed."""
        if self.magic(0) != DICTIONARY_MAGIC:
            return zstandard.ZstdDecompressor()
        start, end = 8, self.end_of(0)
        self._check_size(end - start)
        dictionary = self._read(start, end - start)
        if dictionary.startswith(zstandard.FRAME_HEADER):
            dictionary = self.content(start, end, zstandard.ZstdDecompressor())
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))

    def cuts(self, range_bytes: int) -> list[int]:
        """Return split boundaries: frame offsets at least ``range_bytes`` apart, starting at 0, then the file size.

        No records are decompressed. Splitting stops at an unrecoverable error, so exactly one range reports it.
        """
        boundaries, offset = [0], 0
        with suppress(MalformedRecordError, zstandard.ZstdError):
            self.decompressor()
            while (offset := self.end_of(offset)) < self.size:
                if offset - boundaries[-1] >= range_bytes:
                    boundaries.append(offset)
        return [*boundaries, self.size]


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in _VERSIONS:
        raise MalformedRecordError("no WARC version line")
    if not all(matches := [_HEADER.fullmatch(line) for line in lines]):
        raise MalformedRecordError("a malformed header line")
    headers = {}
    for name, value in ((match[1].lower(), match[2].strip()) for match in matches):
        headers[name] = (
            value if headers.get(name, value) == value else f"{headers[name]}, {value}"
        )
    if missing := [name for name in _MANDATORY_HEADERS if not headers.get(name)]:
        raise MalformedRecordError(f"missing headers: {', '.join(missing)}")
    if not _DATE.fullmatch(headers["warc-date"]):
        raise MalformedRecordError("a malformed WARC-Date")
    return headers


def _declared_digest(headers: dict[str, str]) -> str | None:
    """Return the declared payload SHA-1 as hex, or None if there is none. Accepts hex or Base32 header values."""
    algorithm, _, value = headers.get("warc-payload-digest", "").lower().partition(":")
    if algorithm != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if re.fullmatch("[a-z2-7]{32}", value)
        else value
    )


def _parse_record(record: bytes) -> dict:
    raw_headers, _, rest = record.partition(BLANK_LINE)
    headers = _parse_headers(raw_headers)
    block = rest.removesuffix(BLANK_LINE)
    if len(block) == len(rest) or headers["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise MalformedRecordError("the block does not have its Content-Length")
    http_headers, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(BLANK_LINE)
    metadata = {
        "record_type": headers["warc-type"],
        "target_uri": headers.get("warc-target-uri"),
        "headers": headers,
    }
    declared_digest = _declared_digest(headers)
    if headers["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH.search(http_headers)
        return metadata | {
            "payload_bytes": length_match and int(length_match[1]),
            "payload_digest": declared_digest,
        }
    digest = hashlib.sha1(payload).hexdigest()
    if declared_digest not in (None, digest):
        raise MalformedRecordError("the payload does not have its digest")
    return metadata | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }
