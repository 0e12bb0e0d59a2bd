"""Stream a single member from a 7z archive. Neither Spark nor Python has a built-in 7z reader.

Follows the published format specification. Supports solid and non-solid blocks, either uncompressed
or compressed with LZMA, LZMA2 or BZip2. Encryption and filter chains are rejected.
"""

from __future__ import annotations

import bz2
import lzma
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from itertools import accumulate, compress
from pathlib import PureWindowsPath
from typing import BinaryIO
from zlib import crc32

SIGNATURE = b"7z\xbc\xaf\x27\x1c"
# The start header contains the main header's checksum, which in turn covers all member checksums.
START_HEADER_BYTES = 32
CHUNK_BYTES = 1 << 20

# 7z property IDs.
_END = 0
_HEADER = 1
_MAIN_STREAMS = 4
_FILES = 5
_PACK_INFO = 6
_UNPACK_INFO = 7
_SUBSTREAMS = 8
_SIZES = 9
_CHECKSUMS = 10
_BLOCKS = 11
_UNPACK_SIZES = 12
_MEMBER_COUNTS = 13
_EMPTY_STREAMS = 14
_NAMES, _ENCODED_HEADER = 17, 23
# 7z compression method IDs.
_COPY = b"\x00"
_LZMA = b"\x03\x01\x01"
_BZIP2 = b"\x04\x02\x02"
_LZMA2 = b"\x21"


class UnreadableArchiveError(Exception):
    """The archive is corrupt, uses an unsupported feature, or lacks the requested member."""


@dataclass(frozen=True)
class _Block:
    start: int
    packed_size: int
    size: int
    method: bytes
    properties: bytes


@dataclass(frozen=True)
class _Member:
    block: _Block
    offset: int
    size: int
    checksum: int | None


class _HeaderReader(BytesIO):
    """Byte buffer that decodes 7z header fields."""

    def take(self, count: int) -> bytes:
        if count > len(self.getbuffer()) - self.tell():
            raise UnreadableArchiveError("a header is cut off")
        return self.read(count)

    def number(self) -> int:
        """Read a variable-length integer.

        The leading 1 bits of the first byte give the number of extra bytes. Its remaining bits are
        the most significant bits of the value.
        """
        (first_byte,) = self.take(1)
        num_extra = 8 - (first_byte ^ 0xFF).bit_length()
        return (
            int.from_bytes(self.take(num_extra), "little")
            | (first_byte & 0x7F >> num_extra) << 8 * num_extra
        )

    def numbers(self, count: int) -> list[int]:
        return [self.number() for _ in range(count)]

    def has(self, property_id: int) -> bool:
        """Consume the next byte if it matches ``property_id``, and return whether it matched."""
        found = self.take(1)[0] == property_id
        self.seek(self.tell() - (not found))
        return found

    def expect(self, *property_ids: int) -> None:
        if self.take(len(property_ids)) != bytes(property_ids):
            raise UnreadableArchiveError("a header has an unknown layout")

    def flags(self, count: int) -> list[bool]:
        bits = self.take((count + 7) // 8)
        return [bool(bits[i // 8] & 0x80 >> i % 8) for i in range(count)]

    def closing_checksums(self, count: int) -> list[int | None]:
        """Read a section's optional trailing checksums and its end marker."""
        defined_flags = [False] * count
        if self.has(_CHECKSUMS):
            defined_flags = [True] * count if self.take(1)[0] else self.flags(count)
        checksums = [
            int.from_bytes(self.take(4), "little") if is_defined else None
            for is_defined in defined_flags
        ]
        self.expect(_END)
        return checksums


def read_member(archive: BinaryIO, name: str) -> Iterator[bytes]:
    """Stream the member with this file name in chunks. The checksum is verified after the last one."""
    header = _read_header(archive)
    members = _parse_members(header) if header.has(_MAIN_STREAMS) else []
    for path, member in zip(_names(header) if header.has(_FILES) else [], members):
        if PureWindowsPath(path).name == name:
            return _read_content(archive, member)
    raise UnreadableArchiveError(f"it holds no {name}")


def _read_header(archive: BinaryIO) -> _HeaderReader:
    start_header = archive.read(START_HEADER_BYTES)
    if len(start_header) < START_HEADER_BYTES or not start_header.startswith(SIGNATURE):
        raise UnreadableArchiveError("it is no 7z archive")
    offset, size, checksum = struct.unpack_from("<QQI", start_header, 12)
    if START_HEADER_BYTES + offset + size > archive.seek(0, 2):
        raise UnreadableArchiveError("it is cut off")
    block = _Block(START_HEADER_BYTES + offset, size, size, _COPY, b"")
    header = _HeaderReader(
        b"".join(_read_content(archive, _Member(block, 0, size, checksum)))
    )
    if header.has(_ENCODED_HEADER):
        header = _HeaderReader(
            b"".join(
                b"".join(_read_content(archive, part))
                for part in _parse_members(header)
            )
        )
    header.expect(_HEADER)
    return header


def _parse_members(header: _HeaderReader) -> list[_Member]:
    """Parse a streams info section and return the non-empty members in archive order."""
    header.expect(_PACK_INFO)
    pack_offset, count = header.numbers(2)
    header.expect(_SIZES)
    packed_sizes = header.numbers(count)
    header.closing_checksums(count)

    header.expect(_UNPACK_INFO, _BLOCKS)
    if header.numbers(2) != [count, 0]:
        raise UnreadableArchiveError("a block has several streams")
    coders = [_parse_coder(header) for _ in range(count)]
    header.expect(_UNPACK_SIZES)
    block_offsets = accumulate(packed_sizes, initial=START_HEADER_BYTES + pack_offset)
    extents = zip(block_offsets, packed_sizes, header.numbers(count))
    blocks = [_Block(*extent, *coder) for extent, coder in zip(extents, coders)]
    members = [
        _Member(block, 0, block.size, crc)
        for block, crc in zip(blocks, header.closing_checksums(count))
    ]
    if header.has(_SUBSTREAMS):
        members = _split_solid_blocks(header, members)
    header.expect(_END)
    return members


def _parse_coder(header: _HeaderReader) -> tuple[bytes, bytes]:
    num_coders, flags = header.take(2)
    if num_coders != 1 or flags & 0x10:
        raise UnreadableArchiveError("it is encrypted or uses a chain of filters")
    return header.take(flags & 0x0F), (
        header.take(header.number()) if flags & 0x20 else b""
    )


def _split_solid_blocks(
    header: _HeaderReader, solid_blocks: list[_Member]
) -> list[_Member]:
    """Split solid blocks into members. The last member of a block gets the remaining bytes."""
    counts = (
        header.numbers(len(solid_blocks))
        if header.has(_MEMBER_COUNTS)
        else [1] * len(solid_blocks)
    )
    header.has(_SIZES)
    substreams = []
    for solid_block, count in compress(zip(solid_blocks, counts), counts):
        offsets = list(accumulate(header.numbers(count - 1), initial=0))
        crc = solid_block.checksum if count == 1 else None
        for start, end in zip(offsets, [*offsets[1:], solid_block.size]):
            substreams.append((solid_block.block, start, end - start, crc))
    header_crcs = iter(
        header.closing_checksums(sum(substream[-1] is None for substream in substreams))
    )
    return [
        _Member(*extent, next(header_crcs) if crc is None else crc)
        for *extent, crc in substreams
    ]


def _names(header: _HeaderReader) -> list[str]:
    """Return the paths of the non-empty members."""
    count, properties = header.number(), {}
    while property_id := header.number():
        properties[property_id] = header.take(header.number())
    names = properties.get(_NAMES, b"")[1:].decode("utf-16-le", "replace").split("\0")
    if _EMPTY_STREAMS not in properties:
        return names
    empty_flags = _HeaderReader(properties[_EMPTY_STREAMS]).flags(count)
    return [name for name, is_empty in zip(names, empty_flags) if not is_empty]


def _create_decompressor(
    block: _Block,
) -> lzma.LZMADecompressor | bz2.BZ2Decompressor | None:
    if block.method == _COPY:
        return None
    if block.method == _BZIP2:
        return bz2.BZ2Decompressor()
    if block.method == _LZMA and len(block.properties) == 5:
        props, dict_size = struct.unpack("<BI", block.properties)
        filter_spec = {
            "id": lzma.FILTER_LZMA1,
            "lc": props % 9,
            "lp": props // 9 % 5,
            "pb": props // 45,
        }
    elif block.method == _LZMA2 and len(block.properties) == 1:
        exponent, mantissa = divmod(block.properties[0], 2)
        filter_spec = {"id": lzma.FILTER_LZMA2}
        dict_size = (2 + mantissa) << exponent + 11
    else:
        raise UnreadableArchiveError(
            f"its compression method {block.method.hex()} is not supported"
        )
    filter_spec["dict_size"] = max(min(dict_size, block.size), 4096)
    try:
        return lzma.LZMADecompressor(lzma.FORMAT_RAW, filters=[filter_spec])
    except lzma.LZMAError as error:
        raise UnreadableArchiveError(
            "its compression settings are not supported"
        ) from error


def _read_content(archive: BinaryIO, member: _Member) -> Iterator[bytes]:
    decompressor = _create_decompressor(member.block)
    remaining_bytes = member.block.packed_size
    position = 0
    end = member.offset + member.size
    checksum = 0
    archive.seek(member.block.start)
    while position < end:
        chunk = b""
        max_length = min(end - position, CHUNK_BYTES)
        if decompressor is None or decompressor.needs_input:
            chunk = archive.read(min(remaining_bytes, CHUNK_BYTES))
            remaining_bytes -= len(chunk)
            if not chunk:
                raise UnreadableArchiveError("it is cut off")
        try:
            chunk = (
                chunk[:max_length]
                if decompressor is None
                else decompressor.decompress(chunk, max_length)
            )
        except (lzma.LZMAError, OSError, EOFError) as error:
            raise UnreadableArchiveError("its compressed data are damaged") from error
        member_bytes = chunk[max(member.offset - position, 0) :]
        position = position + len(chunk)
        checksum = crc32(member_bytes, checksum)
        yield member_bytes
    if member.checksum not in (None, checksum):
        raise UnreadableArchiveError("a checksum does not match")
