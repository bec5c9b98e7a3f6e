"""Locate the members of a ZIP or ZIP64 file with a few range reads, without extracting them."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

# ZIP record types as (signature, layout) pairs. The layouts skip unused fields.
_END = b"PK\x05\x06", struct.Struct("<12xIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQ4x")
_ZIP64_END = b"PK\x06\x06", struct.Struct("<40xQQ")
_DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct("<8xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")
_ZIP64_FIELD, _SEE_ZIP64 = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF

_READ_BYTES = 1 << 20


class BadArchive(ValueError):
    """Raised when an archive is corrupt or its format does not support range reads."""


@dataclass(frozen=True)
class Member:
    name: str
    method: int
    header_offset: int
    packed_size: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the member's data offset. The local header's length is only stored in the header."""
        size = _LOCAL_HEADER[1].size
        lengths = _unpack(_LOCAL_HEADER, file.read_at(size, self.header_offset))
        return self.header_offset + size + sum(lengths)

    def chunks(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Stream the member's uncompressed content in chunks."""
        if self.method not in (STORED, DEFLATED):
            raise BadArchive(f"{self.name} uses the compression method {self.method}")
        start = self.data_offset(file)
        stop = start + self.packed_size
        offsets = range(start, stop, _READ_BYTES)
        raw_chunks = (
            file.read_at(min(_READ_BYTES, stop - offset), offset) for offset in offsets
        )
        return (
            raw_chunks
            if self.method == STORED
            else inflate(raw_chunks, -zlib.MAX_WBITS)
        )


def read_directory(file: pa.NativeFile) -> list[Member]:
    """Return the members listed in the central directory."""
    directory = file.read_at(*_locate_directory(file))
    pos = 0
    members = []
    while pos < len(directory):
        flags, method, comp_size, size, *lengths, offset = _unpack(
            _DIRECTORY_ENTRY, directory, pos
        )
        name_pos = pos + _DIRECTORY_ENTRY[1].size
        extra_pos = name_pos + lengths[0]
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise BadArchive(f"{name} is encrypted")
        extra = directory[extra_pos : extra_pos + lengths[1]]
        _, comp_size, offset = _apply_zip64_extra((size, comp_size, offset), extra)
        members.append(Member(name, method, offset, comp_size))
        pos = name_pos + sum(lengths)
    return members


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated zlib streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise BadArchive("compressed data ends too early")


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset, using the ZIP64 end record if present."""
    tail_size = min(
        file.size(), _ZIP64_LOCATOR[1].size + _END[1].size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    end_pos = _find_end_record(tail)
    locator_pos = end_pos - _ZIP64_LOCATOR[1].size
    if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_pos):
        (zip64_end_offset,) = _unpack(_ZIP64_LOCATOR, tail, locator_pos)
        return _unpack(_ZIP64_END, file.read_at(_ZIP64_END[1].size, zip64_end_offset))
    return _unpack(_END, tail, end_pos)[:2]


def _find_end_record(tail: bytes) -> int:
    """Return the position of the end of central directory record in ``tail``.

    The archive comment may also contain the signature, so the record must extend exactly to EOF.
    """
    signature, layout = _END
    pos = len(tail)
    while (pos := tail.rfind(signature, 0, pos)) >= 0:
        comment_length = len(tail) - pos - layout.size
        if comment_length >= 0 and _unpack(_END, tail, pos)[2] == comment_length:
            return pos
    raise BadArchive(
        "no end of central directory; the file is cut off or is no ZIP file"
    )


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, in order."""
    pos, zip64_values = 0, []
    while pos + 4 <= len(extra):
        header_id, length = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_FIELD:
            zip64_values = list(struct.unpack_from(f"<{length // 8}Q", extra, pos + 4))
        pos += 4 + length
    if len(zip64_values) < values.count(_SEE_ZIP64):
        raise BadArchive("a directory entry lacks its ZIP64 field")
    return [zip64_values.pop(0) if value == _SEE_ZIP64 else value for value in values]


def _unpack(
    record: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, layout = record
    if not data.startswith(signature, offset) or len(data) < offset + layout.size:
        raise BadArchive(
            f"a ZIP record with the signature {signature!r} is missing or cut off"
        )
    return layout.unpack_from(data, offset)
