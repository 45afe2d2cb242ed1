"""Read legacy ARC archives: a version block, then a header line and as many bytes as it declares per record."""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from dataclasses import dataclass

#: Fields of a record's header line by version of the format.
FIELDS = {
    b"1": ("url", "ip", "date", "mime", "length"),
    b"2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
EMPTY_LINE = re.compile(rb"\n\r?\n")


@dataclass
class ArcRecord:
    offset: int
    url: str
    ip: str
    date: str
    mime: str
    head: bytes
    body: bytes

    def header(self, name: str) -> str | None:
        """Value of an HTTP header of the captured response."""
        start = b"\n" + name.lower().encode() + b":"
        at = (b"\n" + self.head.lower()).find(start)
        return None if at < 0 else self.head[at + len(start) - 1 :].split(b"\n", 1)[0].strip().decode("latin-1")


def split_head(content: bytes) -> tuple[bytes, bytes]:
    """The head of an HTTP response with its first empty line, and the payload; lines end with or without a carriage return."""
    blank = EMPTY_LINE.search(content)
    at = blank.end() if blank else len(content)
    return content[:at], content[at:]


def read_arc(data: bytes) -> Iterator[ArcRecord]:
    """Records of one archive, plain or gzip-compressed, without its version block.

    The header line is split from the right, so that a URL may hold spaces.
    A record that is cut off, or has a header that doesn't fit the version,
    ends the archive with an error. An empty archive has no records. Offsets
    count uncompressed bytes.
    """
    if data.startswith(b"\x1f\x8b"):
        data = gzip.decompress(data)
    at, fields = 0, None
    while at < len(data):
        if data[at : at + 1] in b"\r\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        line = data[at:end].rstrip(b"\r")
        if fields is None:
            version = data[end + 1 : data.find(b"\n", end + 1)].split(b" ")[0]
            if not line.startswith(b"filedesc://") or version not in FIELDS:
                raise ValueError("not an ARC archive of a known version")
            fields = FIELDS[version]
            at = end + 1 + int(line.rsplit(b" ", 1)[1])
            continue
        values = line.rsplit(b" ", len(fields) - 1)
        if end < 0 or len(values) != len(fields) or not values[-1].isdigit() or end + 1 + int(values[-1]) > len(data):
            raise ValueError(f"broken ARC record at byte {at}")
        named = dict(zip(fields, (v.decode("utf-8", "replace") for v in values)))
        content = data[end + 1 : end + 1 + int(values[-1])]
        head, body = split_head(content) if content.startswith(b"HTTP/") else (b"", content)
        yield ArcRecord(at, named["url"], named["ip"], named["date"], named["mime"], head, body)
        at = end + 1 + len(content)
