"""Parser for ARC files, the web archive format that preceded WARC."""

import re
import zlib
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple

# Header line patterns by ARC version. Old crawlers left spaces in URLs and content types.
_HEADER_PREFIX = (
    rb"(?P<url>.+?) (?P<ip>[0-9a-fA-F.:]+|-) (?P<date>\d{8,17}) (?P<content_type>.*?) "
)
_HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX + rb"(?P<length>\d{1,12})\r?\n"),
    2: re.compile(
        _HEADER_PREFIX
        + rb"(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+ "
        rb"(?P<length>\d{1,12})\r?\n"
    ),
}
_MAX_LINE_BYTES = 1 << 20
_READ_BYTES = 1 << 24


class ArcRecord(NamedTuple):
    """A record at byte ``position`` of the decompressed file. ``extras`` holds version 2 fields."""

    position: int
    url: str
    ip: str
    captured_at: datetime
    content_type: str
    extras: dict[str, str]
    block: bytes
    truncated: bool

    @property
    def describes_file(self) -> bool:
        """Whether this is the version block at the start of a file."""
        return self.url.startswith("filedesc:")


def read_arc_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield the records of one or more concatenated ARC files of version 1 or 2.

    Each block is read to the length its header declares, regardless of its content. Lines that are
    not valid headers are skipped, a record cut short by EOF or corruption is marked as truncated,
    and an invalid date defaults to the Unix epoch.
    """
    version, position = 1, 0
    while line := _read_or_empty(stream.readline, _MAX_LINE_BYTES):
        start, position = position, position + len(line)
        if line.startswith(b"filedesc:"):
            version = 2 if _HEADER_PATTERNS[2].fullmatch(line) else 1
        if not (header := _HEADER_PATTERNS[version].fullmatch(line)):
            continue
        fields = {
            name: raw.decode(errors="replace")
            for name, raw in header.groupdict().items()
        }
        url, ip, date, content_type, length = (
            fields.pop(name) for name in ("url", "ip", "date", "content_type", "length")
        )
        chunks, remaining = [], int(length)
        while remaining and (
            chunk := _read_or_empty(stream.read1, min(remaining, _READ_BYTES))
        ):
            chunks.append(chunk)
            remaining -= len(chunk)
        position += int(length) - remaining
        extras = {name: value for name, value in fields.items() if value != "-"}
        block = b"".join(chunks)
        yield ArcRecord(
            start,
            url,
            ip,
            _parse_arc_date(date),
            content_type,
            extras,
            block,
            remaining > 0,
        )


def _read_or_empty(read: Callable[[int], bytes], size: int) -> bytes:
    try:
        return read(size)
    except (EOFError, OSError, zlib.error):
        return b""


def _parse_arc_date(digits: str) -> datetime:
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]:0<6}Z")
    except ValueError:
        return datetime.fromtimestamp(0, UTC)
