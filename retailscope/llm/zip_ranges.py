"""Members of a ZIP file as byte ranges, read without extracting anything.

Only the directory at the end of the file and a member's short local header are
read.  A stored member is a plain range of the file, so its parts can be read
directly, also from an object store.
"""

from __future__ import annotations

import struct
from typing import BinaryIO, NamedTuple

_END = "<4s4H2LH"
_END64 = "<4sQ2H2L4Q"
_LOCATOR = "<4sLQL"
_ENTRY = "<4s6H3L5H2L"
_LOCAL = "<4s5H3L2H"
_MAX16, _MAX32 = 0xFFFF, 0xFFFFFFFF


class Member(NamedTuple):
    name: str
    stored: bool
    offset: int
    """Of the data in the file."""
    length: int


def read_range(file: BinaryIO, offset: int, length: int) -> bytes:
    file.seek(offset)
    data = file.read(length)
    if len(data) != length:
        raise ValueError(f"the file ends inside the range {offset}+{length}")
    return data


def _directory(file: BinaryIO, size: int) -> tuple[int, int, int]:
    """Offset and size of the central directory, and how far all offsets are shifted by data before the archive."""
    tail_at = max(0, size - struct.calcsize(_END) - _MAX16)
    tail = read_range(file, tail_at, size - tail_at)
    at = tail.rfind(b"PK\5\6")
    if at < 0 or len(tail) - at < struct.calcsize(_END):
        raise ValueError("not a ZIP file")
    *_, length, offset, _ = struct.unpack_from(_END, tail, at)
    end = tail_at + at
    if end >= struct.calcsize(_LOCATOR):
        mark, _, end64, _ = struct.unpack(_LOCATOR, read_range(file, end - struct.calcsize(_LOCATOR), struct.calcsize(_LOCATOR)))
        if mark == b"PK\6\7":
            record_at = end - struct.calcsize(_LOCATOR) - struct.calcsize(_END64)
            if read_range(file, record_at, 4) != b"PK\6\6":
                record_at = end64  # the record has an extra part
            *_, length, offset = struct.unpack(_END64, read_range(file, record_at, struct.calcsize(_END64)))
            end = record_at
    return end - length, length, end - length - offset


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """Replace the values that are too large for 32 bits by those of the ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<2H", extra, at)
        if kind == 1:
            found = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            return [next(found) if v == _MAX32 else v for v in values]
        at += 4 + length
    return values


def members(file: BinaryIO, size: int) -> list[Member]:
    """All members of a ZIP file of ``size`` bytes, in the order of its directory."""
    start, length, shift = _directory(file, size)
    directory, at, found = read_range(file, start, length), 0, []
    while at < length:
        mark, _, _, flags, method, _, _, _, packed, full, n_name, n_extra, n_comment, _, _, _, header = struct.unpack_from(_ENTRY, directory, at)
        if mark != b"PK\1\2":
            raise ValueError("the ZIP directory is damaged")
        at += struct.calcsize(_ENTRY)
        name = directory[at : at + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        _, packed, header = _wide(directory[at + n_name : at + n_name + n_extra], [full, packed, header])
        at += n_name + n_extra + n_comment
        *_, name_length, extra_length = struct.unpack(_LOCAL, read_range(file, header + shift, struct.calcsize(_LOCAL)))
        found.append(Member(name, method == 0, header + shift + struct.calcsize(_LOCAL) + name_length + extra_length, packed))
    return found
