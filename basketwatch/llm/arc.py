"""Parser for versions 1 and 2 of ARC, the web archive format that preceded WARC."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from basketwatch.operators.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Record header fields, by ARC version. Old crawlers left spaces in URLs and content types.
COMMON_FIELDS = (
    r"(?P<url>\S.*?) (?P<ip_address>\S+) (?P<date>\d{14}|\d{12}) (?P<content_type>.*?) "
)
HEADER_PATTERNS = {
    1: re.compile(COMMON_FIELDS + r"(?P<length>\d{1,15})\r?\n", re.ASCII),
    2: re.compile(
        COMMON_FIELDS
        + r"(?:\d{1,3}|-) \S+ \S+ (?:\d+|-) \S+ (?P<length>\d{1,15})\r?\n",
        re.ASCII,
    ),
}
VERSION_BLOCK_PREFIX = b"filedesc://"
HTTP_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
GZIP_MAGIC = b"\x1f\x8b"

BATCH_BYTES = 4 << 20
ROW_BYTES = 512

ARC_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "arc_version": pa.int32(),
        "url": pa.string(),
        "ip_address": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "content_type": pa.string(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def parse_arc(files: DataFrame) -> DataFrame:
    """Parse plain or gzipped ARC files (``path``, ``content``) into records, including version blocks.

    Each record's block is split into ``http_head`` (empty unless it is an HTTP response) and ``payload``. Corrupt data
    produces a row with only ``path``, ``offset`` and ``error``, and parsing resumes at the next valid header line.
    Null or empty content produces no records. Other columns are ignored.
    """
    return parse_archives(files, _iter_arc_records, ARC_RECORD_SCHEMA)


def parse_archives(
    files: DataFrame,
    parse_stream: Callable[[BinaryIO], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Decompress and parse each file as a stream within one task, emitting Arrow batches of a few megabytes."""

    def iter_records(content: bytes) -> Iterator[dict]:
        stream = (
            gzip.open(io.BytesIO(content))
            if content.startswith(GZIP_MAGIC)
            else io.BytesIO(content)
        )
        try:
            yield from parse_stream(stream)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield {"error": "damaged compression"}

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in iter_records(content.as_py()):
                    rows.append({"path": path, **record})
                    buffered_bytes += ROW_BYTES + len(record.get("payload", b""))
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    contents = files.select(
        "path", F.coalesce(F.col("content").cast("binary"), F.lit(b"")).alias("content")
    )
    return contents.mapInArrow(parse_batches, from_arrow_schema(schema))


def read_block(stream: BinaryIO, length: int) -> bytes | None:
    """Read ``length`` bytes, or return None if truncated. Chunked reads avoid over-allocating on a corrupt length."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return None if length else b"".join(chunks)


def split_http(block: bytes, is_http: bool) -> dict[str, bytes]:
    header_end = (
        HTTP_HEADER_END_PATTERN.search(block).end()
        if is_http and block.startswith(b"HTTP/")
        else 0
    )
    return {"http_head": block[:header_end], "payload": block[header_end:]}


def _iter_arc_records(stream: BinaryIO) -> Iterator[dict]:
    version, is_resyncing, position = None, False, 0
    while line := stream.readline():
        offset, lookahead = position, b""
        if line.startswith(VERSION_BLOCK_PREFIX):
            # The version needed to parse this header is on the next line, which is part of the record's block.
            lookahead = stream.readline()
            version = {b"1 ": 1, b"2 ": 2}.get(lookahead[:2])
        position += len(line) + len(lookahead)
        if line.isspace():
            continue
        header = _parse_header(line, version)
        if header is None and not is_resyncing:
            yield {
                "offset": offset,
                "error": "unreadable header" if version else "no known version block",
            }
        if is_resyncing := header is None:
            continue

        block = read_block(stream, max(header.pop("length") - len(lookahead), 0))
        if block is None:
            yield {"offset": offset, "error": "shorter than declared"}
            return
        position += len(block)
        is_http = header["url"].lower().startswith(("http:", "https:"))
        yield {
            "offset": offset,
            "arc_version": version,
            **header,
            **split_http(lookahead + block, is_http),
        }


def _parse_header(line: bytes, version: int | None) -> dict | None:
    match = version and HEADER_PATTERNS[version].fullmatch(
        line.decode(errors="replace")
    )
    if not match:
        return None
    fields = match.groupdict()
    date = fields.pop("date")
    try:
        captured_at = datetime.fromisoformat(f"{date[:8]}T{date[8:]}").replace(
            tzinfo=UTC
        )
    except ValueError:
        return None
    return {**fields, "captured_at": captured_at, "length": int(fields["length"])}
