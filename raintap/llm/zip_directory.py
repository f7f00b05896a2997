"""Where the members of a ZIP file lie, without unpacking any.

Reads the end record, the ZIP64 end record if there is one, and the central directory. Members stored
without compression can then be read in place, range by range.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

STORED = 0

# Layouts and signatures of the format's records.
END = struct.Struct("<4s4H2LH")
END_SIGNATURE = b"PK\x05\x06"
ZIP64_LOCATOR = struct.Struct("<4sLQL")
ZIP64_LOCATOR_SIGNATURE = b"PK\x06\x07"
ZIP64_END = struct.Struct("<4sQ2H2L4Q")
ZIP64_END_SIGNATURE = b"PK\x06\x06"
ENTRY = struct.Struct("<4s6H3L5H2L")
ENTRY_SIGNATURE = b"PK\x01\x02"
LOCAL = struct.Struct("<4s5H3L2H")
LOCAL_SIGNATURE = b"PK\x03\x04"

# A field holding its greatest value has its real value in the ZIP64 extra field, whose tag is 1.
FULL_32 = 0xFFFFFFFF
FULL_16 = 0xFFFF
LONGEST_COMMENT = FULL_16
UTF8_NAME = 0x800


@dataclass(frozen=True)
class Member:
    """One member: its compressed bytes follow the local header at ``header``."""

    name: str
    method: int
    packed_size: int
    size: int
    header: int


def _directory_place(file, size: int) -> tuple[int, int]:
    """Offset and length of the central directory."""
    tail_at = max(0, size - END.size - LONGEST_COMMENT)
    tail = file.read_at(size - tail_at, tail_at)
    at = tail.rfind(END_SIGNATURE)
    while at >= 0 and (at + END.size > len(tail) or at + END.size + END.unpack_from(tail, at)[7] != len(tail)):
        at = tail.rfind(END_SIGNATURE, 0, at)
    if at < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, offset = END.unpack_from(tail, at)[4:7]
    if FULL_16 in (count,) or FULL_32 in (length, offset):
        locator_at = tail_at + at - ZIP64_LOCATOR.size
        if locator_at >= 0:
            signature, _, end_at, _ = ZIP64_LOCATOR.unpack(file.read_at(ZIP64_LOCATOR.size, locator_at))
            if signature == ZIP64_LOCATOR_SIGNATURE:
                end = ZIP64_END.unpack(file.read_at(ZIP64_END.size, end_at))
                if end[0] != ZIP64_END_SIGNATURE:
                    raise ValueError("damaged ZIP file: no ZIP64 end record where its locator points")
                length, offset = end[8:10]
    return offset, length


def _wide_values(extra: bytes, values: list[int]) -> list[int]:
    """``values`` with those that are full replaced, in order, from the ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        tag, length = struct.unpack_from("<2H", extra, at)
        if tag == 1:
            wide = iter(struct.unpack_from(f"<{min(length, len(extra) - at - 4) // 8}Q", extra, at + 4))
            return [next(wide, v) if v == FULL_32 else v for v in values]
        at += 4 + length
    return values


def members(file) -> list[Member]:
    """The members of an open file that offers ``size()`` and ``read_at(n_bytes, offset)``."""
    offset, length = _directory_place(file, file.size())
    directory = file.read_at(length, offset)
    found, at = [], 0
    while at < length:
        entry = ENTRY.unpack_from(directory, at)
        if entry[0] != ENTRY_SIGNATURE:
            raise ValueError("damaged ZIP file: an entry of its directory has the wrong signature")
        flags, method, packed, size = entry[3], entry[4], entry[8], entry[9]
        name_length, extra_length, comment_length, header = entry[10], entry[11], entry[12], entry[16]
        at += ENTRY.size
        name = directory[at:at + name_length].decode("utf-8" if flags & UTF8_NAME else "cp437")
        # The format keeps wide values in this order: size, packed size, place of the local header.
        size, packed, header = _wide_values(directory[at + name_length:at + name_length + extra_length],
                                            [size, packed, header])
        found.append(Member(name, method, packed, size, header))
        at += name_length + extra_length + comment_length
    return found


def data_offset(file, member: Member) -> int:
    """Where the bytes of a stored member begin."""
    if member.method != STORED:
        raise ValueError(f"{member.name} is compressed and cannot be read in place")
    local = LOCAL.unpack(file.read_at(LOCAL.size, member.header))
    if local[0] != LOCAL_SIGNATURE:
        raise ValueError(f"damaged ZIP file: no local header of {member.name}")
    return member.header + LOCAL.size + local[9] + local[10]
