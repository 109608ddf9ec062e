"""Read and write archive files in any Spark-supported storage, and split their HTTP messages.

All I/O goes through Spark's binary file reader and text writer, so tasks need no file system
client, and the output of a failed task is never visible. A task holds one file's raw bytes in
memory, which Spark limits to 2 GB, plus one record at a time.
"""

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, substring

from civicflow.sources.files import Folder

_GZIP_MAGIC = b"\x1f\x8b"
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 4 << 20


def read_archive_files(spark: SparkSession, path: str, extension: str) -> DataFrame:
    """Recursively read the ``path`` and ``content`` of files with the extension, gzipped or not."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.option(
        "pathGlobFilter", f"*.{{{extension},{extension}.gz}}"
    ).load(path)
    return files_df.select("path", "content")


def opened(content: pa.Scalar) -> BinaryIO:
    """Open a file's content as a stream, decompressing it on the fly if it is gzipped."""
    stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
    return (
        gzip.GzipFile(fileobj=stream) if stream.peek(2)[:2] == _GZIP_MAGIC else stream
    )


def gzip_member(data: bytes, level: int) -> bytes:
    """Compress the data as a gzip member ending in a zero byte, as `write_gzip_members` requires.

    The last byte is the most significant byte of the uncompressed size. For 16 MB or more it is
    nonzero, so an empty member is appended to supply the zero.
    """
    member = gzip.compress(data, level, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def write_gzip_members(members_df: DataFrame, path: str, extension: str) -> None:
    """Concatenate the `gzip_member` rows into one file per partition, in a new folder."""
    # The text writer copies bytes verbatim, and the NUL line separator restores each stripped byte.
    member = col("member")
    lines_df = members_df.select(
        substring(member, 1, length(member) - 1).cast("string")
    )
    lines_df.write.text(path, compression="none", lineSep="\0")
    folder = Folder(members_df.sparkSession, path)
    for name in folder.find("part-*.txt"):
        folder.move(name, f"{name.removesuffix('.txt')}.{extension}.gz")


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split a response into its header, including the terminating blank line, and its payload.

    The header is empty if the data is not an HTTP response.
    """
    header_end = _HTTP_HEADER_END.search(block) if block.startswith(b"HTTP/") else None
    return (
        (block[: header_end.end()], block[header_end.end() :])
        if header_end
        else (b"", block)
    )


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches of a few megabytes each."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) if isinstance(value, (bytes, str)) else 8 for value in row
        )
        if buffer_size >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
