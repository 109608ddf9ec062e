"""Test ARC-to-WARC conversion by converting hand-written ARC files and reading them back."""

import gzip
import hashlib
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Row, SparkSession

from civicflow.llm.warc import (
    read_arc_files,
    convert_arc_to_warc,
    read_warc,
    with_originals,
)
from tests.llm.corpora import table, with_conflicting_columns

# All archives, including the corrupt ones, are synthetic test data.
HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
ADVERSARIAL_PAYLOAD = (
    b"\nhttp://fake/ 1.2.3.4 19990101000000 text/html 5\nWARC/1.1\r\n\r\n"
    + bytes(range(256))
)


def make_arc_record(
    url: str, block: bytes, date: str = "20010203040506", version: int = 1
) -> bytes:
    v2_fields = "200 5f3c - 77 old.arc " if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} text/html {v2_fields}{len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_arc_file_header(version: int) -> bytes:
    return make_arc_record(
        "filedesc://old.arc", f"{version} 0 Test\nURL ...\n".encode(), version=version
    )


def convert_arc_files(
    spark: SparkSession, base_dir: Path, files: dict[str, bytes]
) -> dict[str, Row]:
    (base_dir / "arc").mkdir()
    for name, content in files.items():
        (base_dir / "arc" / name).write_bytes(content)
    convert_arc_to_warc(
        read_arc_files(spark, str(base_dir / "arc")), str(base_dir / "warc")
    )
    records = with_originals(
        read_warc(spark, str(base_dir / "warc")), "url", "payload"
    ).collect()
    assert all(row.intact for row in records)
    assert len({row.record_id for row in records}) == len(records)
    return {row.url: row for row in records if row.record_type != "warcinfo"}


def test_preserves_and_deduplicates_payloads_across_arc_versions(
    spark: SparkSession, tmp_path: Path
):
    v1_records = [
        make_arc_file_header(1),
        make_arc_record(
            "http://a.example/with space",
            HTTP_HEADER + ADVERSARIAL_PAYLOAD,
            date="20010203",
        ),
        make_arc_record("dns:a.example", b"a.example. 60 IN A 192.0.2.7"),
        make_arc_record("http://a.example/99", HTTP_HEADER + b"x" * 99),
        make_arc_record(
            "http://a.example/100", HTTP_HEADER + b"y" * 100, date="20090101000000"
        ),
    ]
    v2_records = [
        make_arc_file_header(2),
        make_arc_record(
            "http://b.example/copy", HTTP_HEADER + ADVERSARIAL_PAYLOAD, version=2
        ),
        make_arc_record("http://b.example/99", HTTP_HEADER + b"x" * 99, version=2),
        make_arc_record("http://b.example/100", HTTP_HEADER + b"y" * 100, version=2),
        make_arc_record("http://b.example/empty", HTTP_HEADER, version=2),
    ]
    files = {
        "old.arc": b"".join(v1_records),
        "new.arc.gz": b"".join(map(gzip.compress, v2_records)),
    }
    records_by_url = convert_arc_files(spark, tmp_path, files)
    actual = {
        url: (r.record_type, r.original and r.original.url)
        for url, r in records_by_url.items()
    }
    assert actual == {
        "http://a.example/with%20space": ("response", None),
        "dns:a.example": ("resource", None),
        "http://a.example/99": ("response", None),
        "http://a.example/100": ("revisit", "http://b.example/100"),
        "http://b.example/copy": ("revisit", "http://a.example/with%20space"),
        "http://b.example/99": ("response", None),
        "http://b.example/100": ("response", None),
        "http://b.example/empty": ("response", None),
    }
    revisit = records_by_url["http://b.example/copy"]
    assert (revisit.payload, revisit.original.payload, revisit.http_head) == (
        None,
        ADVERSARIAL_PAYLOAD,
        HTTP_HEADER.decode(),
    )
    assert revisit.payload_digest == hashlib.sha256(ADVERSARIAL_PAYLOAD).hexdigest()
    assert revisit.date == "2001-02-03T04:05:06Z"
    assert (
        records_by_url["http://a.example/with%20space"].date == "2001-02-03T00:00:00Z"
    )


def test_writes_each_record_as_separate_gzip_member(
    spark: SparkSession, tmp_path: Path
):
    large_block = HTTP_HEADER + b"z" * (17 << 20)
    content = (
        make_arc_file_header(2)
        + make_arc_record("http://a/", large_block, version=2) * 2
    )
    convert_arc_files(spark, tmp_path, {"big.arc": content})
    remaining = b"".join(map(Path.read_bytes, (tmp_path / "warc").glob("*.warc.gz")))
    members = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    warcinfo, response, padding, revisit = members
    for member, record_type in (
        (warcinfo, b"warcinfo"),
        (response, b"response"),
        (revisit, b"revisit"),
    ):
        assert member.startswith(b"WARC/1.1\r\nWARC-Type: " + record_type)
    assert response.endswith(
        f"Content-Length: {len(large_block)}\r\n\r\n".encode()
        + large_block
        + b"\r\n\r\n"
    )
    assert (
        b"ARC-Checksum: 5f3c\r\n" in revisit
        and b"WARC-Profile: " in revisit
        and not padding
    )


def test_recovers_records_from_corrupt_files(spark: SparkSession, tmp_path: Path):
    complete_record = make_arc_record(
        "http://a/whole", HTTP_HEADER + b"fine", date="20011399000000"
    )
    files = {
        "junk.arc": make_arc_file_header(1) + b"not a header\n\xff\n" + complete_record,
        "cut.arc": make_arc_record("http://a/cut", HTTP_HEADER + b"0123456789")[:-5],
        "cut.arc.gz": gzip.compress(make_arc_record("http://a/zipped", HTTP_HEADER))
        + gzip.compress(complete_record)[:20],
        "empty.arc": b"",
    }
    records_by_url = convert_arc_files(spark, tmp_path, files)
    payloads = {
        url.removeprefix("http://a/"): row.payload
        for url, row in records_by_url.items()
    }
    assert payloads == {"whole": b"fine", "cut": b"012345", "zipped": b""}
    assert records_by_url["http://a/whole"].date == "1970-01-01T00:00:00Z"


def test_handles_edge_case_rows_and_heavily_duplicated_payload(
    spark: SparkSession, tmp_path: Path
):
    duplicates = make_arc_record("http://a/", HTTP_HEADER + ADVERSARIAL_PAYLOAD) * 300
    rows = [("one", duplicates), (None, duplicates), ("none", None), ("empty", b"")]
    files_df = with_conflicting_columns(
        table(spark, rows, path=pa.string(), bytes=pa.binary())
    )
    convert_arc_to_warc(
        files_df.withColumn("content", files_df["bytes"]), str(tmp_path / "warc")
    )
    records = read_warc(spark, str(tmp_path / "warc"), payloads=False).collect()
    assert Counter(row.record_type for row in records) == {
        "response": 1,
        "revisit": 599,
    }


def test_empty_input_produces_no_records(spark: SparkSession, tmp_path: Path):
    assert convert_arc_files(spark, tmp_path, {}) == {}
