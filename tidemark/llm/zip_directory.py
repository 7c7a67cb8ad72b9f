"""Locate the members of a ZIP file by parsing its central directory with range reads. Supports ZIP64."""

from __future__ import annotations

from collections.abc import Iterator
from struct import calcsize, unpack_from
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# ZIP record definitions as (signature, struct format). The formats skip unused fields.
_EOCD_RECORD = b"PK\x05\x06", "<4x H 4x H I I H"
_ZIP64_LOCATOR = b"PK\x06\x07", "<4x 4x Q 4x"
_ZIP64_EOCD_RECORD = b"PK\x06\x06", "<4x 12x I 12x Q Q Q"
_CENTRAL_DIRECTORY_HEADER = b"PK\x01\x02", "<4x 4x H H 8x I I H H H 8x I"
_LOCAL_HEADER = b"PK\x03\x04", "<4x 22x H H"
_EXTRA_HEADER = "<H H"

_ZIP64_EXTRA_ID = 1
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800


class ZipMember(NamedTuple):
    """A ZIP member. `offset` and `length` give the byte range of its raw, possibly compressed, data in the file."""

    name: str
    method: int
    offset: int
    length: int


def read_directory(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield members in central directory order. Raises ValueError for corrupt, encrypted or multi-part files."""
    entry_count, directory_size, directory_offset = _locate_directory(file)
    directory = file.read_at(directory_size, directory_offset)
    pos = 0
    for _ in range(entry_count):
        (
            flags,
            method,
            compressed_size,
            file_size,
            name_length,
            extra_length,
            comment_length,
            header_offset,
        ) = _unpack_record(_CENTRAL_DIRECTORY_HEADER, directory, pos)
        name_start = pos + calcsize(_CENTRAL_DIRECTORY_HEADER[1])
        extra_start = name_start + name_length
        pos = extra_start + extra_length + comment_length
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"The member {name!r} is encrypted.")
        _, compressed_size, header_offset = _resolve_zip64_fields(
            [file_size, compressed_size, header_offset],
            directory[extra_start : extra_start + extra_length],
        )
        # The local header has its own name and extra field lengths, which often differ from the central directory's.
        local_lengths = _unpack_record(
            _LOCAL_HEADER, file.read_at(calcsize(_LOCAL_HEADER[1]), header_offset)
        )
        yield ZipMember(
            name,
            method,
            header_offset + calcsize(_LOCAL_HEADER[1]) + sum(local_lengths),
            compressed_size,
        )


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    signature, struct_format = _EOCD_RECORD
    locator_size = calcsize(_ZIP64_LOCATOR[1])
    tail_size = min(
        file.size(), locator_size + calcsize(struct_format) + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The archive comment may also contain the signature. The real EOCD record is the one whose comment ends at EOF.
    pos = tail.rfind(
        signature, 0, max(0, tail_size - calcsize(struct_format) + len(signature))
    )
    while (
        pos >= 0
        and pos + calcsize(struct_format) + _unpack_record(_EOCD_RECORD, tail, pos)[-1]
        != tail_size
    ):
        pos = tail.rfind(signature, 0, pos)
    if pos < 0:
        raise ValueError("It is not a ZIP file, or its end is missing.")
    disk_number, *directory_info, _ = _unpack_record(_EOCD_RECORD, tail, pos)
    if pos >= locator_size and tail.startswith(_ZIP64_LOCATOR[0], pos - locator_size):
        (offset,) = _unpack_record(_ZIP64_LOCATOR, tail, pos - locator_size)
        disk_number, *directory_info = _unpack_record(
            _ZIP64_EOCD_RECORD, file.read_at(calcsize(_ZIP64_EOCD_RECORD[1]), offset)
        )
    if disk_number:
        raise ValueError("It is one part of a split ZIP file.")
    return tuple(directory_info)


def _resolve_zip64_fields(values: list[int], extra: bytes) -> list[int]:
    """Replace each 32-bit overflow sentinel with the next 64-bit value from the ZIP64 extra field."""
    pos = 0
    while _ZIP64_SENTINEL in values and pos + calcsize(_EXTRA_HEADER) <= len(extra):
        header_id, length = unpack_from(_EXTRA_HEADER, extra, pos)
        pos += calcsize(_EXTRA_HEADER)
        if header_id == _ZIP64_EXTRA_ID:
            zip64_values = (
                int.from_bytes(extra[start : start + 8], "little")
                for start in range(pos, pos + length, 8)
            )
            return [
                next(zip64_values, value) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += length
    return values


def _unpack_record(
    record_spec: tuple[bytes, str], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, struct_format = record_spec
    if not data.startswith(signature, offset) or offset + calcsize(struct_format) > len(
        data
    ):
        raise ValueError("Its ZIP directory is damaged.")
    return unpack_from(struct_format, data, offset)
