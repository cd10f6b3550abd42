"""Parse web archive files (WARC, ISO 28500) into a DataFrame of records.

Each row has `record_id`, `record_type`, `target_uri`, `captured_at` (UTC), `profile`, `payload_digest` and `partial`.
If the record contains an HTTP response, `status`, `headers` and `payload` come from it; otherwise the payload is the
whole content block. Payloads are returned as transferred, without decoding. Missing or malformed fields are null.

`partial` flags a record that the crawler truncated or segmented, or that is cut off by the end of the file. Malformed
data is skipped up to the next line that starts a record and produces a row of type `unreadable`. A null or empty file
produces no records.
"""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from custweave.llm.files import resolve_filesystem

_BATCH_BYTES = 8 << 20
_BYTES_PER_RECORD = 2000
_GZIP_MAGIC = b"\x1f\x8b"
# Output columns that map directly to WARC header fields.
_WARC_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "captured_at": "warc-date",
    "profile": "warc-profile",
    "payload_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = f"""{", ".join(f"{name} string" for name in _WARC_HEADER_FIELDS)}, partial boolean,
    status int, headers array<struct<name string, value string>>, payload binary"""
_UNREADABLE_RECORD = {"record_type": "unreadable", "partial": True, "payload": b""}
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b")
_EMPTY_LINE = re.compile(rb"\n\r?\n")


def _parse_headers(lines: list[str]) -> list[tuple[str, str]]:
    headers = []
    for line in lines:
        if line.startswith((" ", "\t")) and headers:
            headers[-1] = headers[-1][0], f"{headers[-1][1]} {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            headers.append((name.strip(), value.strip()))
    return headers


def _parse_block(block: bytes) -> dict:
    if not (status_match := _STATUS_LINE.match(block)):
        return {"payload": block}
    header_bytes, *payload = _EMPTY_LINE.split(block, maxsplit=1)
    headers = _parse_headers(header_bytes.decode("latin-1").split("\n")[1:])
    return {
        "status": int(status_match[1]),
        "headers": headers,
        "payload": b"".join(payload),
    }


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, since a corrupt header may declare an arbitrarily large length."""
    chunks = []
    while chunk := stream.read(min(length, _BATCH_BYTES)):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _parse_record(stream: BinaryIO) -> dict:
    lines = []
    while (line := stream.readline()).strip():
        lines.append(line)
    headers = _parse_headers(b"".join(lines).decode(errors="replace").split("\n"))
    fields = {name.lower(): value for name, value in headers}
    if not re.fullmatch("[0-9]{1,18}", length := fields.get("content-length", "")):
        return _UNREADABLE_RECORD
    block = _read_block(stream, int(length))
    is_partial = (
        len(block) < int(length)
        or "warc-truncated" in fields
        or "warc-segment-number" in fields
    )
    return {
        **{column: fields.get(name) for column, name in _WARC_HEADER_FIELDS.items()},
        "partial": is_partial,
        **_parse_block(block),
    }


def _parse_file(file: BinaryIO) -> Iterator[dict]:
    stream, record = io.BufferedReader(file), None
    if stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield (record := _parse_record(stream))
            elif line.strip() and record is not _UNREADABLE_RECORD:
                yield (record := _UNREADABLE_RECORD)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield _UNREADABLE_RECORD


def _read_records(
    files: DataFrame, open_file: Callable[[pa.Scalar], BinaryIO]
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for source in (source for batch in batches for source in batch[0].drop_null()):
            with open_file(source) as file:
                for record in _parse_file(file):
                    buffer.append(record)
                    buffered_bytes += len(record["payload"]) + _BYTES_PER_RECORD
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    records = files.mapInArrow(parse_files, _RECORD_SCHEMA)
    return records.withColumn(
        "captured_at", col("captured_at").try_cast("timestamp_ntz")
    )


def parse_warc(files: DataFrame, column: str = "content") -> DataFrame:
    """Parse records from plain or gzipped WARC files stored in a binary column."""
    return _read_records(
        files.select(column), lambda content: io.BytesIO(content.as_py())
    )


def _open_uri(uri: pa.Scalar) -> BinaryIO:
    file_system, path = resolve_filesystem(uri.as_py())
    return file_system.open_input_stream(path, compression=None)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the plain or gzipped WARC files in a folder. Files are streamed, so they can be any size."""
    return _read_records(
        spark.read.format("binaryFile").load(path).select("_metadata.file_path"),
        _open_uri,
    )
