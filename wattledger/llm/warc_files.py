"""Read and write WARC files on the executors.

Archives are written as WARC 1.1, with one gzip member per record. The reader also supports
WARC 1.0 and uncompressed archives produced by other tools.

Files are opened with PyArrow, so the directory may be on a shared mount, S3, GCS or HDFS.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from wattledger.scratch import checkpoint

RESPONSE, REVISIT = "response", "revisit"

_INDEX_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
# Some servers end header lines with a bare line feed, and archives store responses verbatim.
_HTTP_HEADER_END = re.compile(rb"\n\r?\n")
_HEX_SHA1 = re.compile(r"[0-9A-F]{40}")
_BATCH_BYTES = 8 * 1024**2
_BATCH_ROWS = 256


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _escape_uri(url: str | None) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url or "")


def _encode_gzip_member(headers: dict[str, object], block: bytes) -> bytes:
    fields = headers | {"Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0
    )


def _encode_capture(row: dict, date: str) -> bytes:
    page, original = row["page"], row["original"]
    block = _HTTP_HEADER_TEMPLATE % row["payload_bytes"] + (row["payload"] or b"")
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(date, row["sha1"], page, row["copy"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{_base32(row['sha1'])}",
        "WARC-Block-Digest": f"sha1:{_base32(hashlib.sha1(block).digest())}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, row["sha1"], original, 0),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return _encode_gzip_member(headers, block)


def write_captures(
    captures: DataFrame, output_dir: str, captured_at: datetime
) -> DataFrame:
    """Write one archive per partition, and return an index of record locations.

    A capture has a `page` (page_id, url), its `copy` number among duplicate rows, `sha1`,
    `payload_bytes`, and either a `payload` or the `original` page that it revisits. Each archive is
    written to a temporary file and renamed on completion. A retried task overwrites it with the
    same records.
    """
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    run_id = uuid.uuid4().hex

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        task, (filesystem, root) = TaskContext.get(), _resolve_filesystem(output_dir)
        filename = f"{run_id}-{task.partitionId():06d}.warc.gz"
        temp_path = f"{root}/.{filename}.{task.taskAttemptId()}.open"
        warcinfo = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(filename),
            "WARC-Date": date,
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as archive:
            archive.write(
                _encode_gzip_member(
                    warcinfo,
                    b"software: wattledger\r\nformat: WARC File Format 1.1\r\n",
                )
            )
            for batch in chain([first_batch], batches):
                for start in range(0, len(batch), _BATCH_ROWS):
                    index = []
                    for row in batch.slice(start, _BATCH_ROWS).to_pylist():
                        byte_range = {
                            "offset": archive.tell(),
                            "length": archive.write(_encode_capture(row, date)),
                        }
                        record_type = REVISIT if row["original"] else RESPONSE
                        index.append(
                            {"archive": filename, "record_type": record_type}
                            | byte_range
                            | row["page"]
                        )
                    yield pa.RecordBatch.from_pylist(index, _INDEX_SCHEMA)
        filesystem.move(temp_path, f"{root}/{filename}")

    filesystem, root = _resolve_filesystem(output_dir)
    filesystem.create_dir(root)
    return checkpoint(
        captures.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
    )


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Read headers up to the next blank line, lowercasing names and joining continuation lines."""
    fields = []
    while line := stream.readline().rstrip():
        if fields and line.startswith((b" ", b"\t")):
            fields[-1] += b" " + line.lstrip()
        else:
            fields.append(line)
    parts = (field.partition(b":") for field in fields)
    return {
        name.decode().lower(): text.strip().decode(errors="replace")
        for name, _, text in parts
    }


def _parse_records(
    stream: BinaryIO, path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and content block of each record."""
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise ValueError(
                f"{path} has {version[:40]!r} where a record should start."
            )
        headers = _read_headers(stream)
        if not (length := headers.get("content-length", "")).isdecimal():
            raise ValueError(f"{path} has a record without a length.")
        if len(block := stream.read(int(length))) < int(length):
            raise ValueError(f"{path} ends inside a record.")
        yield headers, block


def _extract_payload(block: bytes) -> bytes:
    if not block.startswith(b"HTTP/"):
        return block
    header_end = _HTTP_HEADER_END.search(block)
    return block[header_end.end() :] if header_end else b""


def _declared_sha1(headers: dict[str, str]) -> str | None:
    """Return the declared payload SHA-1 in base32, converting from hexadecimal if needed."""
    algorithm, _, digest = headers.get("warc-payload-digest", "").upper().partition(":")
    if algorithm not in ("SHA1", "SHA-1"):
        return None
    return _base32(bytes.fromhex(digest)) if _HEX_SHA1.fullmatch(digest) else digest


def _target_uri(headers: dict[str, str]) -> str | None:
    """Return the record's URL, stripping the enclosing angle brackets used by WARC 1.0."""
    uri = headers.get("warc-target-uri", "")
    return (uri[1:-1] if uri.startswith("<") and uri.endswith(">") else uri) or None


def _read_archive(path: str) -> Iterator[dict]:
    filesystem, fs_path = _resolve_filesystem(path)
    opener = gzip.open if path.endswith(".gz") else io.BufferedReader
    with filesystem.open_input_stream(fs_path, compression=None) as raw, opener(
        raw
    ) as stream:
        for headers, block in _parse_records(stream, path):
            if (record_type := headers.get("warc-type")) not in (RESPONSE, REVISIT):
                continue
            digest, payload = _declared_sha1(headers), None
            if record_type == RESPONSE:
                payload = _extract_payload(block)
                declared_digest, digest = digest, _base32(
                    hashlib.sha1(payload).digest()
                )
                if declared_digest not in (None, digest):
                    raise ValueError(
                        f"{path} has a payload that does not match its digest {declared_digest}."
                    )
            page_id = headers.get("warc-page-id", "")
            yield {
                "archive": path,
                "record_id": headers.get("warc-record-id"),
                "record_type": record_type,
                "page_id": int(page_id) if re.fullmatch(r"-?\d+", page_id) else None,
                "url": _target_uri(headers),
                "date": headers.get("warc-date"),
                "payload_digest": digest,
                "refers_to_record": headers.get("warc-refers-to"),
                "payload": payload,
            }


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream responses and revisits from a directory's `.warc` and `.warc.gz` files, file by file.

    `payload_digest` is the unprefixed base32 SHA-1, which is verified for responses. A revisit has
    a null `payload`, and a null digest if it declares no SHA-1. A corrupt archive fails the job
    rather than silently dropping records.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        records, buffered_bytes = [], 0
        for record in chain.from_iterable(map(_read_archive, paths)):
            records.append(record)
            buffered_bytes += len(record["payload"] or b"") + 1024
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    archives = spark.read.load(
        input_dir, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    return archives.select("path").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
