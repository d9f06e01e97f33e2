import base64
import gzip
import hashlib
import uuid
from datetime import UTC, datetime

import pytest
from pyspark.errors import AnalysisException

from basketwatch.llm.arc import parse_arc
from basketwatch.llm.warc import REVISIT_PROFILE, convert_arc, read_warc
from tests.compare import assert_rows_equal, collect_sorted_rows

FILES_SCHEMA = "path string, content binary"
HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"

# Synthetic payload that mimics both ARC and WARC header lines.
EDGE_CASE_PAYLOAD = b"\xff\x00\r\n\r\nWARC/1.1\r\n\nhttp://x.example/ 1.2.3.4 19970101000000 text/html 5\n"


def make_archive_record(
    version: int,
    url: str,
    block: bytes,
    date: str = "19961104142103",
    kind: str = "text/html",
) -> bytes:
    v2_fields = "200 - - 0 old.arc " if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {kind} {v2_fields}{len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_version_block(version: int) -> bytes:
    return make_archive_record(
        version,
        "filedesc://old.arc",
        f"{version} 0 Test\nURL IP-address\n".encode(),
        kind="text/plain",
    )


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def test_parses_arc_v1_and_v2_using_declared_lengths(frame):
    def make_records(version: int) -> list[bytes]:
        record_with_spaces = make_archive_record(
            version,
            "http://a.example/x y",
            HTTP_HEADER + EDGE_CASE_PAYLOAD,
            kind="text/html; charset=latin1",
        )
        return [
            make_version_block(version),
            record_with_spaces,
            make_archive_record(version, "dns:a.example", b"", "199611041421"),
        ]

    files = [
        ("1", b"".join(make_records(1))),
        ("2", b"".join(map(gzip.compress, make_records(2)))),
        ("3", None),
        ("4", b""),
    ]
    parsed_df = parse_arc(frame(files, FILES_SCHEMA)).filter("offset > 0")
    expected = []
    for version in (1, 2):
        version_block_length, record_length, _ = map(len, make_records(version))
        captured_at = datetime(1996, 11, 4, 14, 21, 3, tzinfo=UTC)
        expected.append(
            (
                version,
                version_block_length,
                "http://a.example/x y",
                captured_at,
                HTTP_HEADER,
                EDGE_CASE_PAYLOAD,
            )
        )
        expected.append(
            (
                version,
                version_block_length + record_length,
                "dns:a.example",
                captured_at.replace(second=0),
                b"",
                b"",
            )
        )
    assert_rows_equal(
        collect_sorted_rows(
            parsed_df,
            "arc_version",
            "offset",
            "url",
            "captured_at",
            "http_head",
            "payload",
        ),
        expected,
    )


def test_reports_corrupt_archives_and_keeps_valid_records(spark, frame, output_dir):
    # These archives are intentionally corrupt.
    valid_record = make_archive_record(1, "http://a.example/", b"text")
    files = [
        (
            "garbled",
            make_version_block(1)
            + b"junk\n"
            + make_archive_record(1, "http://b.example/", b"x", "19961399000000")
            + valid_record,
        ),
        ("cut", make_version_block(1) + valid_record + valid_record[:-3]),
        ("headless", valid_record),
        (
            "gzip",
            gzip.compress(make_version_block(1) + valid_record)
            + gzip.compress(valid_record)[:20],
        ),
    ]
    assert collect_sorted_rows(
        convert_arc(frame(files, FILES_SCHEMA), output_dir), "path", "error"
    ) == [
        ("cut", "shorter than declared"),
        ("garbled", "unreadable header"),
        ("gzip", "damaged compression"),
        ("headless", "no known version block"),
    ]
    assert (
        collect_sorted_rows(
            read_warc(spark, output_dir).filter("record_type = 'resource'"), "payload"
        )
        == [(b"text",)] * 3
    )


def test_payloads_round_trip_and_are_deduplicated(spark, frame, tmp_path, tiny_shards):
    large_payload = bytes(range(256)) * 70_000
    captures = [
        ("late", EDGE_CASE_PAYLOAD, "1999"),
        ("early", EDGE_CASE_PAYLOAD, "1997"),
        ("empty", b"", "1997"),
        ("void", b"", "1998"),
    ]
    records = [
        make_archive_record(
            2, f"http://{name}/", HTTP_HEADER + payload, f"{year}0102030405"
        )
        for name, payload, year in captures
    ]
    files = [("a", make_version_block(2) + b"".join(records), "x")]
    files += [
        (
            None,
            make_version_block(1)
            + make_archive_record(1, "http://huge/", HTTP_HEADER + large_payload),
            "x",
        )
    ]
    warc_dir = tmp_path / "warc"
    assert convert_arc(
        frame(files, f"{FILES_SCHEMA}, payload string"),
        str(warc_dir),
        min_revisit_bytes=1,
    ).isEmpty()

    records_by_url = {row.url: row for row in read_warc(spark, str(warc_dir)).collect()}
    assert {
        url: (row.record_type, row.payload, row.payload_digest)
        for url, row in records_by_url.items()
        if row.http_head
    } == {
        "http://early/": ("response", EDGE_CASE_PAYLOAD, digest(EDGE_CASE_PAYLOAD)),
        "http://late/": ("revisit", b"", digest(EDGE_CASE_PAYLOAD)),
        "http://empty/": ("response", b"", digest(b"")),
        "http://void/": ("response", b"", digest(b"")),
        "http://huge/": ("response", large_payload, digest(large_payload)),
    }
    revisit = records_by_url["http://late/"]
    original = records_by_url["http://early/"]
    assert (revisit.refers_to, revisit.refers_to_url, revisit.refers_to_date) == (
        original.record_id,
        original.url,
        original.date,
    )
    assert (original.date, original.ip_address, revisit.http_head) == (
        "1997-01-02T03:04:05Z",
        "192.0.2.1",
        HTTP_HEADER,
    )
    assert records_by_url["filedesc://old.arc"].record_type == "metadata"
    ids = {
        uuid.UUID(row.record_id.strip("<>"))
        for row in records_by_url.values()
        if row.error is None
    }
    assert len(ids) == len(records_by_url) and {value.version for value in ids} == {5}
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in warc_dir.glob("*.warc.gz")
    )
    assert (
        warc_bytes.startswith(b"WARC/1.1\r\nWARC-Type: ")
        and f"WARC-Profile: {REVISIT_PROFILE}".encode() in warc_bytes
    )


def test_read_warc_detects_modified_and_truncated_records(spark, tmp_path):
    # Synthetic records: one valid (with a folded header line), one modified and one truncated.
    header = f"WARC/1.0\r\nwarc-type: resource\r\nContent-Type: a;\r\n b\r\nWARC-Block-Digest: {digest(b'text')}\r\n"
    valid_record = f"{header}Content-Length: 4\r\n\r\ntext\r\n\r\n".encode()
    (tmp_path / "a.warc").write_bytes(
        valid_record + valid_record.replace(b"text", b"test") + valid_record[:-6]
    )
    assert [
        (row.content_type, row.error)
        for row in read_warc(spark, str(tmp_path)).collect()
    ] == [
        ("a; b", None),
        ("a; b", "wrong block digest"),
        (None, "shorter than declared"),
    ]


def test_duplicate_input_files_get_same_record_ids(spark, frame, output_dir):
    convert_arc(
        frame(
            [
                (
                    "a",
                    make_version_block(1)
                    + make_archive_record(1, "http://a/", HTTP_HEADER),
                )
            ]
            * 2,
            FILES_SCHEMA,
        ),
        output_dir,
    )
    counts_df = read_warc(spark, output_dir).groupBy("record_id", "record_type").count()
    assert collect_sorted_rows(counts_df, "record_type", "count") == [
        ("metadata", 2),
        ("response", 2),
    ]


def test_record_ids_are_uuid5_of_path_offset_and_digest(spark, frame, output_dir):
    version_block = make_version_block(1)
    capture = make_archive_record(1, "dns:a.example", b"text")
    convert_arc(
        frame([("old.arc", version_block + capture * 12)], FILES_SCHEMA), output_dir
    )
    names = (
        f"old.arc#{len(version_block) + n * len(capture)}#{digest(b'text')}"
        for n in range(12)
    )
    expected = sorted(
        (f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>",) for name in names
    )
    assert (
        collect_sorted_rows(
            read_warc(spark, output_dir).filter("record_type = 'resource'"), "record_id"
        )
        == expected
    )


def test_empty_input_writes_no_records_and_existing_output_raises(
    spark, frame, output_dir
):
    assert (
        convert_arc(frame([], FILES_SCHEMA), output_dir).isEmpty()
        and read_warc(spark, output_dir).isEmpty()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        convert_arc(frame([], FILES_SCHEMA), output_dir)
