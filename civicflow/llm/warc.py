"""Convert legacy ARC files to WARC 1.1 with payload deduplication, and read WARC files.

The converter makes two passes over the ARC files. The first computes each record's payload digest,
and only this metadata is shuffled to find the original of every payload. The second joins each
file to its own revisit map and rewrites it one record at a time.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    map_from_entries,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from civicflow.llm.arc import ArcRecord, read_arc_records
from civicflow.llm.archives import (
    read_archive_files,
    gzip_member,
    opened,
    to_record_batches,
    split_http_response,
    write_gzip_members,
)
from civicflow.llm.corpus import salted_join, checkpoint_to_storage, with_group_totals

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CAPTURE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "position": pa.int64(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "http_head": pa.string(),
        "payload_digest": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "http_head": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "intact": pa.bool_(),
        "payload": pa.binary(),
    }
)
_MEMBER_SCHEMA = pa.schema({"member": pa.binary()})


@dataclass(frozen=True)
class ConversionConfig:
    """Settings for ARC to WARC conversion.

    Payloads of at least ``min_revisit_bytes`` are deduplicated. Each record is gzipped separately.
    """

    min_revisit_bytes: int = 100
    gzip_level: int = 4


def read_arc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``path`` and ``content`` of each ``.arc`` or ``.arc.gz`` file under a path."""
    return read_archive_files(spark, path, "arc")


def convert_arc_to_warc(
    files_df: DataFrame,
    path: str,
    precedence: Column | None = None,
    config: ConversionConfig = ConversionConfig(),
) -> None:
    """Convert the output of `read_arc_files` to ``.warc.gz`` files in a new directory.

    Each ARC record yields one WARC record: a version block becomes ``warcinfo``, an HTTP response
    ``response`` and anything else ``resource``. Among responses with identical payloads, the first
    is the original and the rest become ``revisit`` records that keep their own HTTP headers.
    ``precedence`` is the sort expression, over ``url``, ``date`` and ``http_head``, and defaults to
    the date. Ties are broken by file and position.

    Record ids are derived from the file and position, so duplicate records get distinct ids and
    reruns produce the same ones. Truncated records are flagged and excluded from deduplication.
    Null or empty content yields no records, and other columns are ignored.
    """
    files_df = files_df.select(
        coalesce("path", lit("")).alias("path"), "content"
    ).dropna()
    revisits_df = _find_revisits(
        files_df, col("date") if precedence is None else precedence, config
    )

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes]]:
        for batch in batches:
            for file_path, content, revisits in zip(
                batch["path"], batch["content"], batch["revisits"]
            ):
                originals = dict(revisits.as_py() or [])
                for record in read_arc_records(opened(content)):
                    warc_record = _to_warc_record(
                        file_path.as_py(), record, originals.get(record.position)
                    )
                    yield (gzip_member(warc_record, config.gzip_level),)

    joined_df = files_df.join(revisits_df, "path", "left")
    write_gzip_members(
        _map_files(joined_df, convert_batches, _MEMBER_SCHEMA), path, "warc"
    )


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a path, one row per record.

    ``payload_digest`` is the hex SHA-256 of the payload read. For a revisit it is the declared
    digest, and ``payload`` and ``payload_bytes`` are null. ``intact`` is true if the block matches
    its declared length and SHA-256 digest. If ``payloads`` is false, ``payload`` is omitted.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for fields, block in _read_warc_records(opened(content)):
                    yield (file_path, *_record_to_row(fields, block))[: len(schema)]

    schema = (
        _RECORD_SCHEMA if payloads else _RECORD_SCHEMA.remove(len(_RECORD_SCHEMA) - 1)
    )
    return _map_files(read_archive_files(spark, path, "warc"), parse_batches, schema)


def with_originals(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given columns of the record each revisit refers to."""
    originals_df = records_df.where(col("record_type") == "response").select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    has_reference = col("refers_to").isNotNull()
    resolved_df = salted_join(
        records_df.where(has_reference), originals_df, "refers_to", "record_id", "left"
    )
    return records_df.where(~has_reference).unionByName(
        resolved_df, allowMissingColumns=True
    )


def _find_revisits(
    files_df: DataFrame, precedence: Column, config: ConversionConfig
) -> DataFrame:
    """Build a ``revisits`` map per ``path``, from each duplicate's position to its original."""

    def extract_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in read_arc_records(opened(content)):
                    http_head, payload = split_http_response(record.block)
                    meets_min_size = len(payload) >= config.min_revisit_bytes
                    if http_head and meets_min_size and not record.truncated:
                        identity = (
                            file_path,
                            record.position,
                            *_get_record_identity(file_path, record),
                        )
                        yield *identity, http_head.decode("latin-1"), _sha256(payload)

    capture = struct(
        precedence.alias("rank"), "path", "position", "record_id", "url", "date"
    )
    captures_df = checkpoint_to_storage(
        _map_files(files_df, extract_captures, _CAPTURE_SCHEMA).select(
            unhex("payload_digest").alias("digest"), capture.alias("capture")
        )
    )
    duplicates_df = with_group_totals(
        captures_df,
        key="digest",
        spread="capture.record_id",
        totals={"original": F.min("capture"), "captures": count("*")},
        having=col("captures") > 1,
    ).where(col("capture.record_id") != col("original.record_id"))
    original = array("original.record_id", "original.url", "original.date")
    revisit_map = map_from_entries(collect_set(struct("capture.position", original)))
    return checkpoint_to_storage(
        duplicates_df.groupBy("capture.path").agg(revisit_map.alias("revisits"))
    )


def _map_files(
    files_df: DataFrame,
    generate_rows: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    return files_df.mapInArrow(
        lambda batches: to_record_batches(generate_rows(batches), schema),
        from_arrow_schema(schema),
    )


def _get_record_identity(path: str, record: ArcRecord) -> tuple[str, str, str]:
    """Return the WARC record id, target URI and date for an ARC record."""
    record_uuid = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{record.position}")
    uri = quote(record.url, safe="!#$%&'()*+,/:;=?@[]")
    return f"<urn:uuid:{record_uuid}>", uri, _format_warc_date(record.captured_at)


def _format_warc_date(timestamp: datetime) -> str:
    return timestamp.isoformat().replace("+00:00", "Z")


def _to_warc_record(path: str, record: ArcRecord, original: list[str] | None) -> bytes:
    record_id, uri, date = _get_record_identity(path, record)
    http_head, payload = split_http_response(record.block)
    block = http_head if original else record.block
    fields = {"WARC-Type": "warcinfo", "WARC-Record-ID": record_id, "WARC-Date": date}
    if not record.describes_file:
        fields |= {
            "WARC-Type": (
                "revisit" if original else "response" if http_head else "resource"
            ),
            "WARC-Target-URI": uri,
            "WARC-IP-Address": None if record.ip in ("-", "0.0.0.0") else record.ip,
            "WARC-Payload-Digest": f"sha256:{_sha256(payload)}",
            **{f"ARC-{name.title()}": value for name, value in record.extras.items()},
        }
    if original:
        field_names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        fields |= {"WARC-Profile": REVISIT_PROFILE, **dict(zip(field_names, original))}
    fields |= {
        "WARC-Truncated": "unspecified" if record.truncated else None,
        "WARC-Block-Digest": f"sha256:{_sha256(block)}",
        "Content-Type": (
            "application/http;msgtype=response" if http_head else record.content_type
        ),
        "Content-Length": str(len(block)),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value
    )
    return b"".join([f"WARC/1.1\r\n{header_lines}\r\n".encode(), block, b"\r\n\r\n"])


def _read_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    for line in stream:
        if line.startswith(b"WARC/"):
            fields = {}
            while header_line := stream.readline().decode(errors="replace").strip():
                name, _, value = header_line.partition(":")
                fields[name.lower()] = value.strip()
            yield fields, stream.read(int(fields.get("content-length", 0)))


def _record_to_row(fields: dict[str, str], block: bytes) -> tuple:
    """Return a record's values for the `_RECORD_SCHEMA` columns after ``path``."""
    is_http = fields.get("content-type", "").startswith("application/http")
    http_head, payload = split_http_response(block) if is_http else (b"", block)
    algorithm, _, declared_digest = fields.get("warc-block-digest", "").partition(":")
    is_intact = str(len(block)) == fields.get("content-length") and (
        algorithm != "sha256"
        or len(declared_digest) != 64
        or declared_digest.lower() == _sha256(block)
    )
    if fields.get("warc-type") == "revisit":
        payload = None
        size = None
        digest = fields.get("warc-payload-digest", "").partition(":")[2]
    else:
        size, digest = len(payload), _sha256(payload)
    field_names = (
        "warc-record-id",
        "warc-type",
        "warc-target-uri",
        "warc-date",
        "warc-refers-to",
    )
    return (
        *map(fields.get, field_names),
        http_head.decode("latin-1"),
        size,
        digest,
        is_intact,
        payload,
    )


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
