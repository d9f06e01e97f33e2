"""Convert ARC archives to WARC 1.1 with payload deduplication, and read WARC files."""

import base64
import gzip
import hashlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwatch.llm.arc import (
    BATCH_BYTES,
    ROW_BYTES,
    parse_arc,
    parse_archives,
    read_block,
    split_http,
)
from basketwatch.llm.arrays import rebatch_by_bytes
from basketwatch.operators.joins import salted_join
from basketwatch.operators.tasks import pickle_module_by_value
from basketwatch.sources.files import Location
from basketwatch.sources.workspace import materialize, materialize_result

pickle_module_by_value(__name__)

# Defined by the WARC, UUID and base32 specifications.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http;msgtype=response"
URL_NAMESPACE = bytes.fromhex("6ba7b8119dad11d180b400c04fd430c8")
BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

# Maximum record batches per output file, about 64 MB uncompressed.
BATCHES_PER_FILE = 16

# Maps WARC header fields to column names.
HEADER_COLUMNS = {
    "WARC-Type": "record_type",
    "WARC-Record-ID": "record_id",
    "WARC-Date": "date",
    "WARC-Target-URI": "url",
    "WARC-IP-Address": "ip_address",
    "WARC-Payload-Digest": "payload_digest",
    "WARC-Refers-To": "refers_to",
    "WARC-Refers-To-Target-URI": "refers_to_url",
    "WARC-Refers-To-Date": "refers_to_date",
    "Content-Type": "content_type",
}

WARC_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        **dict.fromkeys(HEADER_COLUMNS.values(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def convert_arc(
    files_df: DataFrame,
    output_dir: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Convert the ARC files in ``files_df`` (``path``, ``content``) to ``*.warc.gz`` files in a new ``output_dir``.

    HTTP captures become response records, version blocks become metadata records, and the rest become resource
    records. Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first is kept
    and the others become revisit records that refer to it and store only their HTTP headers. Responses are ordered
    by ascending ``precedence`` (nulls last), then path and offset. ``precedence`` is an expression over the
    ``parse_arc`` columns and defaults to the capture time. Record IDs are name-based UUIDs, stable across reruns.

    Returns the ``path``, ``offset`` and ``error`` of each parse failure. Payloads of any size, including empty ones,
    are preserved in full. A file listed twice is written twice with the same IDs. A null path is treated as empty,
    and extra columns are ignored. Null or empty content produces no records, and neither does an empty DataFrame.
    """

    def convert() -> DataFrame:
        captures_df = materialize(
            _with_warc_fields(parse_arc(files_df), precedence), "zstd"
        )
        write_warc(
            _with_revisits(captures_df.filter("error IS NULL"), min_revisit_bytes),
            output_dir,
        )
        return captures_df.filter("error IS NOT NULL").select("path", "offset", "error")

    return materialize_result(convert)


def write_warc(records_df: DataFrame, output_dir: str) -> None:
    """Write records with the ``read_warc`` schema to a new directory, one gzip member per record.

    Uses Spark's text writer, so any file system is supported and failed tasks leave no partial output.
    The writer appends a separator to each row, so the row's trailing zero byte is stripped and restored by ``lineSep``.
    """
    compressed_df = records_df.select(
        *HEADER_COLUMNS.values(), "http_head", "payload"
    ).mapInArrow(_compress_batches, "value binary")
    writer = compressed_df.select(F.col("value").cast("string")).write.option(
        "maxRecordsPerFile", BATCHES_PER_FILE
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    for name in Location(records_df.sparkSession, output_dir).names():
        if name.endswith(".txt"):
            Location(records_df.sparkSession, f"{output_dir}/{name}").move_to(
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
            )


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's ``*.warc`` and ``*.warc.gz`` files into header, ``http_head`` and ``payload`` columns.

    ``error`` is set on records that fail SHA-1 block digest validation. A corrupt file ends with an error row.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    return parse_archives(files_df, _parse_warc_records, WARC_RECORD_SCHEMA)


def sha1_digest(content: Column) -> Column:
    """Return the SHA-1 digest in WARC format, ``sha1:<base32>``. Every ten hex digits map to eight base32 digits."""
    hex_chunks = F.regexp_extract_all(F.sha1(content), F.lit(".{10}"), 0)
    base32_digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.concat(
        F.lit("sha1:"),
        F.translate(base32_digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32_ALPHABET),
    )


def _uuid5(name: Column) -> Column:
    """Build a version 5 UUID from the name's SHA-1, overwriting six bits with the version and variant."""
    digest = F.sha1(F.concat(F.lit(URL_NAMESPACE), name.cast("binary")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return F.regexp_replace(
        F.overlay(digest, variant, 17),
        "^(.{8})(.{4}).(.{3})(.{4})(.{12}).*",
        "$1-$2-5$3-$4-$5",
    )


def _with_warc_fields(captures_df: DataFrame, precedence: Column | None) -> DataFrame:
    sort_key = F.col("captured_at") if precedence is None else precedence
    uuid_name = F.concat_ws(
        "#", F.coalesce("path", F.lit("")), "offset", "payload_digest"
    )
    is_response = F.length("http_head") > 0
    captured_at_utc = F.expr(
        "TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, unix_seconds(captured_at))"
    )
    return captures_df.withColumn(
        "payload_digest", sha1_digest(F.col("payload"))
    ).withColumns(
        {
            "precedence": F.struct(
                sort_key.isNull().alias("unranked"),
                sort_key.alias("rank"),
                "path",
                "offset",
            ),
            "record_id": F.concat(F.lit("<urn:uuid:"), _uuid5(uuid_name), F.lit(">")),
            "record_type": F.when(is_response, "response")
            .when(F.col("url").startswith("filedesc:"), "metadata")
            .otherwise("resource"),
            "date": F.concat(
                F.replace(captured_at_utc.cast("string"), F.lit(" "), F.lit("T")),
                F.lit("Z"),
            ),
            "url": F.replace(
                F.replace("url", F.lit(" "), F.lit("%20")), F.lit("\r"), F.lit("%0D")
            ),
            "ip_address": F.when(
                ~F.col("ip_address").isin("-", "0", "0.0.0.0"), F.col("ip_address")
            ),
            "content_type": F.when(is_response, HTTP_RESPONSE).otherwise(
                F.col("content_type")
            ),
            "payload_bytes": F.length("payload"),
        }
    )


def _with_revisits(captures_df: DataFrame, min_bytes: int) -> DataFrame:
    """Convert duplicate responses to revisits. Match on digest only, then join back on record ID to avoid key skew."""
    responses_df = captures_df.filter(
        f"record_type = 'response' AND payload_bytes >= {min_bytes}"
    )
    digest_groups_df = responses_df.groupBy("payload_digest").agg(
        F.min(F.struct("precedence", "record_id", "url", "date")).alias("first"),
        F.count("*").alias("copies"),
    )
    ids_df = responses_df.select("record_id", "payload_digest")
    duplicates_df = salted_join(
        ids_df,
        materialize(digest_groups_df.filter("copies > 1")),
        ["payload_digest"],
        "record_id",
    )
    revisits_df = duplicates_df.filter("record_id <> first.record_id").selectExpr(
        "record_id",
        "first.record_id AS refers_to",
        "first.url AS refers_to_url",
        "first.date AS refers_to_date",
    )
    return salted_join(
        captures_df,
        materialize(revisits_df.distinct()),
        ["record_id"],
        "offset",
        "left",
    ).withColumns(
        {
            "record_type": F.expr("if(refers_to IS NULL, record_type, 'revisit')"),
            "payload": F.expr("if(refers_to IS NULL, payload, X'')"),
        }
    )


def _block_digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _serialise_record(record: dict) -> bytes:
    block = record["http_head"] + record["payload"]
    fields = {name: record[column] for name, column in HEADER_COLUMNS.items()} | {
        "WARC-Profile": REVISIT_PROFILE if record["record_type"] == "revisit" else None,
        "WARC-Block-Digest": _block_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "payload", BATCH_BYTES, ROW_BYTES):
        gzip_members = b"".join(
            gzip.compress(_serialise_record(record), 3, mtime=0)
            for record in batch.to_pylist()
        )
        # A gzip member ends with the high byte of its uncompressed size. If nonzero (16 MB+), append an empty member.
        if gzip_members[-1]:
            gzip_members += gzip.compress(b"", mtime=0)
        yield pa.record_batch({"value": [gzip_members[:-1]]})


def _parse_warc_records(stream: BinaryIO) -> Iterator[dict]:
    while line := stream.readline():
        if line.isspace():
            continue
        fields = _parse_header_fields(stream) if line.startswith(b"WARC/") else {}
        length = fields.get("content-length", "")
        block = read_block(stream, int(length)) if length.isdecimal() else None
        if block is None:
            yield {
                "error": (
                    "shorter than declared"
                    if length.isdecimal()
                    else "unreadable header"
                )
            }
            return
        record = {
            column: fields.get(name.lower()) for name, column in HEADER_COLUMNS.items()
        }
        digest = fields.get("warc-block-digest", "")
        if digest.startswith("sha1:") and digest != _block_digest(block):
            record["error"] = "wrong block digest"
        yield record | split_http(
            block, fields.get("content-type", "").startswith("application/http")
        )


def _parse_header_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields
