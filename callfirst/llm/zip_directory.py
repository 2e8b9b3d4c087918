"""Parse the central directory at the end of a ZIP file so members can be read without extracting it.

Record layouts follow sections 4.3 and 4.5.3 of the ZIP application note.
"""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

_EOCD_RECORD = struct.Struct("<4s4H2LH")
_ZIP64_EOCD_LOCATOR = struct.Struct("<4sLQL")
_ZIP64_EOCD_RECORD = struct.Struct("<4sQ2H2L4Q")
_CENTRAL_DIRECTORY_HEADER = struct.Struct("<4s6H3L5H2L")
_LOCAL_FILE_HEADER = struct.Struct("<4s5H3L2H")
_END_MARK = b"PK\x05\x06"
_LOCATOR_MARK = b"PK\x06\x07"
_END64_MARK = b"PK\x06\x06"
_ENTRY_MARK = b"PK\x01\x02"
_LOCAL_MARK = b"PK\x03\x04"

_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_FIELD_ID = 1
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 1 << 20


class Member(NamedTuple):
    """A central directory entry. ``size`` is the compressed size in bytes."""

    name: str
    method: int
    header_offset: int
    size: int


def read_directory(file: pa.NativeFile) -> list[Member]:
    """List the members of a ZIP or ZIP64 file. Raises ``ValueError`` if the archive is invalid or encrypted."""
    num_entries, size, offset = _locate_directory(file)
    directory = file.read_at(size, offset)
    members = []
    position = 0
    for _ in range(num_entries):
        fields = _unpack(_CENTRAL_DIRECTORY_HEADER, _ENTRY_MARK, directory, position)
        (
            _,
            _,
            flags,
            method,
            _,
            _,
            _,
            compressed_size,
            uncompressed_size,
            name_len,
            extra_len,
            comment_len,
            _,
            _,
            _,
            header_offset,
        ) = fields
        name_end = position + _CENTRAL_DIRECTORY_HEADER.size + name_len
        name = directory[position + _CENTRAL_DIRECTORY_HEADER.size : name_end].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"The member {name} is encrypted.")
        _, compressed_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset],
            directory[name_end : name_end + extra_len],
        )
        members.append(Member(name, method, header_offset, compressed_size))
        position = name_end + extra_len + comment_len
    return members


def read_data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data. Its local header may differ in length from its directory entry."""
    *_, name_len, extra_len = _unpack(
        _LOCAL_FILE_HEADER,
        _LOCAL_MARK,
        file.read_at(_LOCAL_FILE_HEADER.size, member.header_offset),
    )
    return member.header_offset + _LOCAL_FILE_HEADER.size + name_len + extra_len


def iter_member_chunks(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Yield the uncompressed content of a stored or deflated member in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"The member {member.name} has the unknown compression method {member.method}."
        )
    data_offset = read_data_offset(file, member)
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    for bytes_read in range(0, member.size, _CHUNK_BYTES):
        chunk = file.read_at(
            min(_CHUNK_BYTES, member.size - bytes_read), data_offset + bytes_read
        )
        yield chunk if member.method == STORED else decompressor.decompress(chunk)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    tail_len = min(
        file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD_RECORD.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_len, file.size() - tail_len)
    # The EOCD signature can also appear in the archive comment. The real record's comment ends exactly at EOF.
    position = len(tail) - _EOCD_RECORD.size + 1
    while (
        position := tail.rfind(_END_MARK, 0, max(position + len(_END_MARK) - 1, 0))
    ) >= 0:
        *_, num_entries, size, offset, comment_len = _EOCD_RECORD.unpack_from(
            tail, position
        )
        if position + _EOCD_RECORD.size + comment_len == len(tail):
            break
    else:
        raise ValueError("The file has no ZIP directory; it may be cut off.")
    locator_offset = position - _ZIP64_EOCD_LOCATOR.size
    if locator_offset >= 0 and tail.startswith(_LOCATOR_MARK, locator_offset):
        _, _, zip64_eocd_offset, _ = _ZIP64_EOCD_LOCATOR.unpack_from(
            tail, locator_offset
        )
        *_, num_entries, size, offset = _unpack(
            _ZIP64_EOCD_RECORD,
            _END64_MARK,
            file.read_at(_ZIP64_EOCD_RECORD.size, zip64_eocd_offset),
        )
    return num_entries, size, offset


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the 64-bit values listed, in the same order, in the ZIP64 extra field."""
    num_sentinels = values.count(_ZIP64_SENTINEL)
    while num_sentinels and len(extra) >= 4:
        field_id, size = struct.unpack_from("<2H", extra)
        if field_id == _ZIP64_FIELD_ID:
            zip64_values = iter(struct.unpack_from(f"<{num_sentinels}Q", extra, 4))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + size :]
    return values


def _unpack(
    layout: struct.Struct, signature: bytes, data: bytes, position: int = 0
) -> tuple:
    if not data.startswith(signature, position) or len(data) < position + layout.size:
        raise ValueError("The ZIP directory is damaged.")
    return layout.unpack_from(data, position)[1:]
