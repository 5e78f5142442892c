"""Finding stored members of ZIP archives without extracting them.

Reads the directory at the end of an archive, including its ZIP64 form, and
gives the byte range of each member, so that parts of an uncompressed member
can be read in place from any storage that allows ranged reads.
"""

from __future__ import annotations

import struct
from typing import BinaryIO, NamedTuple

END, END_SIZE = b"PK\x05\x06", 22
LOCATOR, LOCATOR_SIZE = b"PK\x06\x07", 20
FULL_2, FULL_4 = 0xFFFF, 0xFFFFFFFF


class Member(NamedTuple):
    name: str
    offset: int
    size: int
    stored: bool


def _read(file: BinaryIO, offset: int, size: int) -> bytes:
    file.seek(offset)
    return file.read(size)


def _directory(file: BinaryIO, length: int) -> tuple[int, int, int]:
    """Entries, size and offset of the central directory."""
    tail_at = max(0, length - END_SIZE - FULL_2 - LOCATOR_SIZE)
    tail = _read(file, tail_at, length - tail_at)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("no ZIP directory at the end of the file")
    entries, size, offset = struct.unpack("<HII", tail[end + 10:end + 20])
    locator = tail[end - LOCATOR_SIZE:end] if end >= LOCATOR_SIZE else b""
    if locator[:4] == LOCATOR and (entries == FULL_2 or FULL_4 in (size, offset)):
        record = _read(file, struct.unpack("<Q", locator[8:16])[0], 56)
        entries, size, offset = struct.unpack("<QQQ", record[32:56])
    return entries, size, offset


def members(file: BinaryIO, length: int) -> list[Member]:
    """All members of an archive of ``length`` bytes with their data's range."""
    entries, size, offset = _directory(file, length)
    directory, at, found = _read(file, offset, size), 0, []
    for _ in range(entries):
        flags, method = struct.unpack("<HH", directory[at + 8:at + 12])
        packed, plain, name_size, extra_size, note_size = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        header = struct.unpack("<I", directory[at + 42:at + 46])[0]
        name = directory[at + 46:at + 46 + name_size]
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        if FULL_4 in (packed, plain, header):
            wide = _wide_fields(extra)
            plain = wide.pop(0) if plain == FULL_4 else plain
            packed = wide.pop(0) if packed == FULL_4 else packed
            header = wide.pop(0) if header == FULL_4 else header
        found.append((name.decode("utf-8" if flags & 0x800 else "cp437"), header, packed, method == 0))
        at += 46 + name_size + extra_size + note_size
    return [Member(*member) for member in found]


def _wide_fields(extra: bytes) -> list[int]:
    """The 64-bit values of a directory entry's ZIP64 field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack("<HH", extra[at:at + 4])
        if kind == 1:
            return list(struct.unpack(f"<{size // 8}Q", extra[at + 4:at + 4 + size // 8 * 8]))
        at += 4 + size
    raise ValueError("a ZIP64 entry lacks its sizes")


def data_range(file: BinaryIO, member: Member) -> tuple[int, int]:
    """Where a member's bytes begin in the archive, behind its local header,
    and how many there are."""
    if not member.stored:
        raise ValueError(f"{member.name} is compressed and cannot be read in place")
    name_size, extra_size = struct.unpack("<HH", _read(file, member.offset + 26, 4))
    return member.offset + 30 + name_size + extra_size, member.size
