"""Read the legacy ARC format, versions 1 and 2. Each record is a header line and a block of the declared length."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

from aislerank.llm.archive_files import MAX_LINE_BYTES, read_up_to

# Header line fields for each version. Old crawlers left spaces in URLs and content types.
_HEADER_PREFIX = (
    r"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{8,17}|-) (?P<content_type>.{0,256}?)"
)
_HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX + r" (?P<length>\d{1,18})\s*", re.ASCII),
    2: re.compile(
        _HEADER_PREFIX
        + r" (?P<status>\d{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+|-) (?P<file>\S+)"
        r" (?P<length>\d{1,18})\s*",
        re.ASCII,
    ),
}
_VERSION_BLOCK = "filedesc:"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


class ArcRecord(NamedTuple):
    """An ARC record with its ``offset`` in the decompressed file and its non-blank header ``fields``."""

    offset: int
    version: int
    fields: dict[str, str]
    block: bytes

    @property
    def describes_file(self) -> bool:
        """Whether this is a version block rather than a capture."""
        return self.fields["url"].startswith(_VERSION_BLOCK)

    @property
    def truncated(self) -> bool:
        """Whether the file ended before the declared length."""
        return len(self.block) < int(self.fields["length"])

    @property
    def date(self) -> str:
        """The ISO 8601 capture timestamp. A missing time defaults to midnight, an invalid date to ``UNKNOWN_DATE``."""
        digits = self.fields.get("date", "").ljust(14, "0")
        try:
            return (
                datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}").isoformat() + "Z"
            )
        except ValueError:
            return UNKNOWN_DATE


class ArcReader:
    """Iterate over ARC records. Each version block applies to the records after it, to support concatenated files.

    If an expected header is missing, lines are skipped until the next valid header and counted in ``skipped_bytes``.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self.skipped_bytes = 0

    def __iter__(self) -> Iterator[ArcRecord]:
        offset, file_version = 0, None
        while line := self._stream.readline(MAX_LINE_BYTES):
            start, offset = offset, offset + len(line)
            if line.isspace():
                continue
            text = line.decode(errors="surrogateescape")
            for version in (
                (2, 1)
                if file_version is None or text.startswith(_VERSION_BLOCK)
                else (file_version,)
            ):
                if header := _HEADER_PATTERNS[version].fullmatch(text):
                    break
            else:
                self.skipped_bytes += len(line)
                continue
            fields = {
                name: value
                for name, value in header.groupdict().items()
                if name == "url" or value.strip("-")
            }
            record = ArcRecord(
                start, version, fields, read_up_to(self._stream, int(header["length"]))
            )
            offset += len(record.block)
            if record.describes_file:
                file_version = {b"1 ": 1, b"2 ": 2}.get(record.block[:2], version)
            yield record
