"""Parse and serialize individual WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

GZIP_WBITS = 16 + zlib.MAX_WBITS

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    """A parsed record, with ``headers`` keyed by lower-case name and the raw ``payload`` after any HTTP headers."""

    headers: dict[str, str]
    http_status: int | None
    content_type: str | None
    payload: bytes


def digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in upper-case base32, as used in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def escape_target_uri(url: str) -> str:
    """Percent-encode spaces and control characters in ``url`` so that it cannot break a header or an index line."""
    return _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url)


def format_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, level=3, wbits=GZIP_WBITS
    )


def parse_record(raw_record: bytes) -> Record:
    """Parse a plain or gzipped record. Raises ``ValueError`` if it is invalid or truncated."""
    try:
        data = (
            zlib.decompress(raw_record, GZIP_WBITS)
            if raw_record.startswith(_GZIP_MAGIC)
            else raw_record
        )
    except zlib.error as error:
        raise ValueError(f"The record cannot be decompressed: {error}") from error
    version, headers, body = _split_headers(data)
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError("No WARC record begins here.")
    block = body[: (length := int(headers["content-length"]))]
    if len(block) < length:
        raise ValueError("The record is cut off.")
    if not (block and headers.get("content-type", "").startswith("application/http")):
        return Record(headers, None, headers.get("content-type"), block)
    status_line, http_headers, payload = _split_headers(block)
    status_match = re.match(r"HTTP/\S+ (\d{3})", status_line)
    return Record(
        headers,
        status_match and int(status_match[1]),
        http_headers.get("content-type"),
        payload,
    )


def gunzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of any number of gzip members."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(GZIP_WBITS)


def _split_headers(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its start line, header fields and body."""
    header_bytes, *body = _HEADER_END.split(data, maxsplit=1)
    start_line, *lines = (
        header_bytes.decode(errors="replace")
        .replace("\r", "")
        .replace("\n ", " ")
        .replace("\n\t", " ")
        .split("\n")
    )
    fields = (line.partition(":") for line in lines)
    return (
        start_line,
        {name.lower(): value.strip(" \t") for name, _, value in fields},
        b"".join(body),
    )
