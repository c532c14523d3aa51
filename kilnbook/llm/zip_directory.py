"""Locate ZIP file members using range reads, following the ZIP specification (PKWARE APPNOTE)."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa


@dataclass(frozen=True)
class RecordLayout:
    """The signature and fixed-length fields of a ZIP record type."""

    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        """The record size in bytes, excluding variable-length fields."""
        return len(self.signature) + struct.calcsize(self.fields)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        """Unpack the record at ``offset``. Raise ValueError if it is missing or truncated."""
        if len(data) < offset + self.size or not data.startswith(
            self.signature, offset
        ):
            raise ValueError(
                f"The ZIP file lacks an expected {self.signature!r} record"
            )
        return struct.unpack_from(self.fields, data, offset + len(self.signature))


# ZIP record layouts. Unused fields are skipped as pad bytes.
END = RecordLayout(b"PK\x05\x06", "<6xHIIH")
ZIP_64_EOCD_LOCATOR = RecordLayout(b"PK\x06\x07", "<4xQ4x")
ZIP_64_EOCD = RecordLayout(b"PK\x06\x06", "<28xQQQ")
CENTRAL_DIRECTORY_HEADER = RecordLayout(b"PK\x01\x02", "<4xHH8xIIHHH8xI")
LOCAL_FILE_HEADER = RecordLayout(b"PK\x03\x04", "<22xHH")

STORED, DEFLATED = 0, 8
ENCRYPTED_FLAG, UTF_8_FLAG = 0x1, 0x800
ZIP_64_EXTRA_ID = 0x1
ZIP_64_SENTINEL = 0xFFFFFFFF
MAX_COMMENT_BYTES = 0xFFFF
CHUNK_BYTES = 256 * 1024


@dataclass(frozen=True)
class Member:
    """A central directory entry. ``size`` is the member's compressed size in bytes."""

    name: str
    method: int
    header_offset: int
    size: int


def list_members(file: pa.NativeFile) -> list[Member]:
    """Parse the central directory. Raise ValueError if the file is not a ZIP file, is truncated or is encrypted."""
    count, size, offset = _find_central_directory(file)
    directory = file.read_at(size, offset)
    pos = 0
    members = []
    for _ in range(count):
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = CENTRAL_DIRECTORY_HEADER.unpack(directory, pos)
        name_offset = pos + CENTRAL_DIRECTORY_HEADER.size
        name = directory[name_offset : name_offset + name_len].decode(
            "utf-8" if flags & UTF_8_FLAG else "cp437"
        )
        if flags & ENCRYPTED_FLAG:
            raise ValueError(f"The ZIP member {name} is encrypted")
        _, compressed_size, header_offset = _resolve_zip64_fields(
            (uncompressed_size, compressed_size, header_offset),
            directory[name_offset + name_len :][:extra_len],
        )
        members.append(Member(name, method, header_offset, compressed_size))
        pos = name_offset + name_len + extra_len + comment_len
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return the offset of a member's data. Its local header may differ in length from its central directory entry."""
    name_len, extra_len = LOCAL_FILE_HEADER.unpack(
        file.read_at(LOCAL_FILE_HEADER.size, member.header_offset)
    )
    return member.header_offset + LOCAL_FILE_HEADER.size + name_len + extra_len


def iter_member_lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream the lines of a stored or deflated member, also applying gzip decompression if its name ends in ``.gz``."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"The ZIP member {member.name} uses the unsupported compression method {member.method}"
        )
    start = data_offset(file, member)
    chunks = (
        file.read_at(min(CHUNK_BYTES, member.size - pos), start + pos)
        for pos in range(0, member.size, CHUNK_BYTES)
    )
    if member.method == DEFLATED:
        chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _decompress_chunks(chunks, 16 + zlib.MAX_WBITS)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    if partial_line:
        yield partial_line


def _find_central_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's entry count, size and offset."""
    length = min(file.size(), ZIP_64_EOCD_LOCATOR.size + END.size + MAX_COMMENT_BYTES)
    tail = file.read_at(length, file.size() - length)
    pos = tail.rfind(END.signature, 0, max(0, length - END.size + len(END.signature)))
    while pos >= 0 and pos + END.size + END.unpack(tail, pos)[-1] != length:
        pos = tail.rfind(END.signature, 0, pos)
    if pos < 0:
        raise ValueError("The file does not end in a ZIP directory")
    if pos >= ZIP_64_EOCD_LOCATOR.size and tail.startswith(
        ZIP_64_EOCD_LOCATOR.signature, pos - ZIP_64_EOCD_LOCATOR.size
    ):
        (offset,) = ZIP_64_EOCD_LOCATOR.unpack(tail, pos - ZIP_64_EOCD_LOCATOR.size)
        return ZIP_64_EOCD.unpack(file.read_at(ZIP_64_EOCD.size, offset))
    return END.unpack(tail, pos)[:3]


def _resolve_zip64_fields(fields: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace fields that overflowed 32 bits with their values from the ZIP64 extra field."""
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == ZIP_64_EXTRA_ID:
            zip64_values = iter(struct.unpack_from(f"<{size // 8}Q", extra, 4))
            return tuple(
                next(zip64_values, field) if field == ZIP_64_SENTINEL else field
                for field in fields
            )
        extra = extra[4 + size :]
    return fields


def _decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
