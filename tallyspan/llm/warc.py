"""WARC (ISO 28500) utilities: record parsing and serialization, digests, and archive I/O."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

VERSION = "WARC/1.1"
END_OF_RECORD = b"\r\n\r\n"

_BLANK_LINE_RE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_RE = re.compile(r"\r?\n[ \t]+")
_LINE_BREAKS_RE = re.compile(r"[\r\n]+")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_GZIP_MAGIC = b"\x1f\x8b"
_RECORDS_PER_BATCH = 256


class Headers(list):
    """Header (name, value) pairs that preserve the original order, case and duplicates."""

    def get(self, name: str) -> str | None:
        """Return the first value for ``name`` (case-insensitive), or None if it is missing."""
        lower_name = name.lower()
        return next((value for key, value in self if key.lower() == lower_name), None)


def split_message(message: bytes) -> tuple[str, Headers, bytes]:
    """Split a WARC record or HTTP message into its start line, headers and body."""
    if not (separator := _BLANK_LINE_RE.search(message)):
        raise ValueError("the headers do not end")
    header_bytes = message[: separator.start()]
    try:
        text = header_bytes.decode()
    except UnicodeDecodeError:
        text = header_bytes.decode("latin-1")
    start_line, *lines = _HEADER_FOLD_RE.sub(" ", text).split("\n")
    fields = (line.split(":", 1) for line in lines if ":" in line)
    headers = Headers((name.strip(), value.strip(" \t\r")) for name, value in fields)
    return start_line.strip(), headers, message[separator.end() :]


def parse_record(record: bytes) -> tuple[Headers, bytes]:
    """Parse a record into its headers and content block. Raise ``ValueError`` if malformed."""
    if not record.startswith(b"WARC/"):
        raise ValueError("not a WARC record")
    _, headers, body = split_message(record)
    if (length := _content_length(headers)) > len(body):
        raise ValueError("the block is shorter than its Content-Length")
    return headers, body[:length]


def format_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a record, omitting headers with no value and adding ``Content-Length``."""
    fields = [*headers, ("Content-Length", str(len(block)))]
    lines = (
        f"{name}: {_LINE_BREAKS_RE.sub(' ', value)}\r\n"
        for name, value in fields
        if value
    )
    return f"{VERSION}\r\n{''.join(lines)}\r\n".encode() + block + END_OF_RECORD


def digest(data: bytes) -> str:
    """Return the digest of ``data`` in the conventional WARC format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def digest_matches(expected_digest: str | None, data: bytes) -> bool | None:
    """Check ``data`` against a hex or base32 digest. Return None if missing or unsupported."""
    algorithm, _, value = (
        (expected_digest or "").lower().replace("sha-", "sha").partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    if value == actual.hex():
        return True
    return value.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as rows of ``file``, uncompressed ``offset`` and ``record``.

    A task loads a whole file, so files should be well below the executor memory per core.
    Unparseable bytes are returned as a separate row, and reading resumes at the next record. If
    the compressed data is corrupt, the file's last row has a null ``record``.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                for chunk in batched(
                    split_archive(content.as_py()), _RECORDS_PER_BATCH
                ):
                    offsets, records = zip(*chunk)
                    columns = (
                        [file] * len(chunk),
                        list(offsets),
                        pa.array(records, pa.binary()),
                    )
                    yield pa.record_batch(
                        list(columns), names=["file", "offset", "record"]
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_files, "file string, offset bigint, record binary")


def write_archives(records: DataFrame, path: str, compress: bool = True) -> None:
    """Write the non-null ``record`` values to a new directory, one archive per partition."""
    # The text writer passes bytes through unchanged and appends the line separator to every row.
    body = expr(f"string(substring(record, 1, length(record) - {len(END_OF_RECORD)}))")
    writer = records.where("record is not null").select(body).write
    writer.text(
        path, compression="gzip" if compress else "none", lineSep=END_OF_RECORD.decode()
    )


def split_archive(content: bytes) -> Iterator[tuple[int, bytes | None]]:
    """Yield the (offset, record) pairs of one file. See ``read_archives`` for error handling."""
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    offset, lines = 0, []
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                if (unparsed := b"".join(lines)).strip():
                    yield offset, unparsed
                offset, lines = stream.tell() - len(line), []
            lines.append(line)
            if lines[0].startswith(b"WARC/") and not line.strip():
                yield offset, _read_record(b"".join(lines), stream)
                offset, lines = stream.tell(), []
        if (unparsed := b"".join(lines)).strip():
            yield offset, unparsed
    except (OSError, EOFError, zlib.error):
        yield offset, None


def _read_record(header_bytes: bytes, stream: io.BufferedIOBase) -> bytes:
    """Read the content block that follows the headers and return the possibly truncated record."""
    try:
        length = _content_length(split_message(header_bytes)[1])
    except ValueError:
        return header_bytes
    block = stream.read(length)
    return header_bytes + block + (END_OF_RECORD if len(block) == length else b"")


def _content_length(headers: Headers) -> int:
    length = headers.get("Content-Length") or ""
    if not re.fullmatch(r"0*[0-9]{1,9}", length):
        raise ValueError("no usable Content-Length")
    return int(length)
