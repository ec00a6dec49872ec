"""Parser for versions 1 and 2 of the ARC file format, the predecessor of WARC.

Each record has a space-delimited header line whose last field is the content length in bytes. Each
file starts with a `filedesc://` record declaring the version, which determines the header fields.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO

from rowtide.llm.archive_files import read_up_to

_MAX_LINE_BYTES = 2**20
_FILEDESC_PREFIX = b"filedesc://"
# Leading header fields common to both versions. The pattern is lenient because some crawlers wrote
# spaces in URLs and content types, omitted the time of day, or added fractional seconds.
_LEADING_FIELDS_PATTERN = re.compile(
    r"(?P<url>.+?) (?P<address>\S+) (?P<date>(?:\d\d){4,7})\d* (?P<content_type>.*)",
    re.ASCII,
)
# Remaining header fields for each version.
_TRAILING_FIELDS_BY_VERSION = {
    b"2": ("status", "checksum", "location", "offset", "filename", "length"),
    b"1": ("length",),
}
_UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=timezone.utc)


@dataclass(frozen=True)
class ArcRecord:
    """A parsed ARC record, or a malformed header line if `url` is None."""

    url: str | None
    date: datetime
    content: bytes
    content_type: str = "application/octet-stream"
    address: str | None = None
    truncated: bool = False

    @property
    def describes_file(self) -> bool:
        return (self.url or "").startswith(_FILEDESC_PREFIX.decode())


def parse_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield all records from one or more concatenated ARC files, which may differ in version.

    Corrupt data is preserved: a malformed line becomes its own record with the last known date,
    and parsing resumes at the next line. A record cut short by EOF is marked `truncated`.
    """
    versions = list(_TRAILING_FIELDS_BY_VERSION)
    date = _UNKNOWN_DATE
    while line := _read_line(stream):
        if line in (b"\n", b"\r\n"):
            continue
        candidates = (
            _TRAILING_FIELDS_BY_VERSION
            if line.startswith(_FILEDESC_PREFIX)
            else versions
        )
        header = next(
            filter(
                None,
                (
                    _header(line, _TRAILING_FIELDS_BY_VERSION[version])
                    for version in candidates
                ),
            ),
            None,
        )
        if header is None:
            yield ArcRecord(None, date, line)
            continue
        date = header["date"]
        content = read_up_to(stream, header["length"])
        if line.startswith(_FILEDESC_PREFIX):
            versions = (
                [content[:1]]
                if content[:1] in _TRAILING_FIELDS_BY_VERSION
                else list(_TRAILING_FIELDS_BY_VERSION)
            )
        truncated = len(content) < header["length"]
        yield ArcRecord(
            header["url"],
            date,
            content,
            header["content_type"],
            header["address"],
            truncated,
        )


def _header(line: bytes, field_names: tuple[str, ...]) -> dict | None:
    """Parse a header's common leading fields followed by `field_names`; return None if invalid."""
    prefix, *values = (
        line.rstrip(b"\r\n")
        .decode(errors="surrogateescape")
        .rsplit(" ", len(field_names))
    )
    if not (prefix_match := _LEADING_FIELDS_PATTERN.fullmatch(prefix)):
        return None
    fields = prefix_match.groupdict() | dict(zip(field_names, values))
    if not re.fullmatch(r"[0-9]{1,18}", fields["length"]):
        return None
    try:
        timestamp = datetime.fromisoformat(
            f"{fields['date'][:8]}T{fields['date'][8:]:0<6}Z"
        )
    except ValueError:
        return None
    return fields | {"date": timestamp, "length": int(fields["length"])}


def _read_line(stream: BinaryIO) -> bytes:
    try:
        return stream.readline(_MAX_LINE_BYTES)
    except EOFError:
        return b""
