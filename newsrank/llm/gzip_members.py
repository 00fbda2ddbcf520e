"""Read multi-member gzip files, with support for skipping corrupt members."""

from __future__ import annotations

import io
import zlib
from typing import BinaryIO

# The magic bytes of a gzip member, and the zlib `wbits` value that selects the gzip format.
MAGIC, FORMAT = b"\x1f\x8b\x08", 31

_READ_BYTES = 16 << 10


class GzipMemberReader(io.RawIOBase):
    """Decompresses gzip members from a file's current position, skipping zero padding between them.

    A read never spans two members, and `start` is the file offset of the most recently read
    member. Corrupt data raises `zlib.error`, and a truncated member raises `EOFError`.
    """

    def __init__(self, fileobj: BinaryIO) -> None:
        self.start = fileobj.tell()
        self._stored = fileobj
        self._pending = b""
        self._unpacker = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while self._unpacker or self._begin_member():
            compressed = self._pending or self._stored.read(_READ_BYTES)
            decompressed = self._unpacker.decompress(compressed, len(buffer))
            if self._unpacker.eof:
                self._pending, self._unpacker = self._unpacker.unused_data, None
            elif compressed or decompressed:
                self._pending = self._unpacker.unconsumed_tail
            else:
                raise EOFError("the file ends within a gzip member")
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
        return 0

    def _begin_member(self) -> bool:
        while not (member_bytes := self._pending.lstrip(b"\0")):
            self._pending = self._stored.read(_READ_BYTES)
            if not self._pending:
                return False
        self.start = self._stored.tell() - len(member_bytes)
        self._pending, self._unpacker = member_bytes, zlib.decompressobj(FORMAT)
        return True


def seek_member(fileobj: BinaryIO, position: int, prefix: bytes) -> None:
    """Seek to the first member at or after `position` whose content starts with `prefix`, or EOF."""
    file_size = fileobj.seek(0, io.SEEK_END)
    while position < file_size:
        fileobj.seek(position)
        # The second half is only lookahead, for decompressing members that start in the first half.
        window, offset = fileobj.read(2 * _READ_BYTES), -1
        while 0 <= (offset := window.find(MAGIC, offset + 1)) < _READ_BYTES:
            if _member_starts_with(window[offset:], prefix):
                fileobj.seek(position + offset)
                return
        position += _READ_BYTES
    fileobj.seek(file_size)


def _member_starts_with(compressed: bytes, prefix: bytes) -> bool:
    try:
        return zlib.decompressobj(FORMAT).decompress(compressed, len(prefix)) == prefix
    except zlib.error:
        return False
