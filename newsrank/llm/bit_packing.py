"""Bit packing for unsigned integers of up to 32 bits, least significant bit first."""

from __future__ import annotations

import numpy as np

from newsrank.llm.words import sliding_int_view


def get_bit_width(values: np.ndarray) -> int:
    """Return the number of bits needed to represent the largest value."""
    return int(values.max(initial=0)).bit_length()


def packed_size(count: int, width: int) -> int:
    """Return the size in bytes of `count` values packed at `width` bits each."""
    return (count * width + 7) // 8


def pack(values: np.ndarray, width: int) -> bytes:
    """Pack the values into bytes using `width` bits each."""
    if not width or not len(values):
        return b""
    bit_offsets = np.arange(len(values), dtype=np.uint64) * np.uint64(width)
    shifted = values.astype(np.uint64) << (bit_offsets & np.uint64(31))
    # Sum the values that start in the same 32-bit word, then carry the overflow into the next word.
    group_starts = -(-np.arange(0, int(bit_offsets[-1]) + 1, 32) // width)
    words = np.append(np.add.reduceat(shifted, group_starts), np.uint64(0))
    words[1:] |= words[:-1] >> np.uint64(32)
    return words.astype("<u4").tobytes()[: packed_size(len(values), width)]


def unpack(data: bytes, count: int, width: int) -> np.ndarray:
    """Unpack the first `count` values of `width` bits each."""
    bit_offsets = np.arange(count) * width
    words = sliding_int_view(data + bytes(8), 8)[bit_offsets >> 3].view(np.int64)
    return (words >> (bit_offsets & 7)) & ((1 << width) - 1)


class PackedReader:
    """Sequential reader for bit-packed arrays in a byte buffer."""

    def __init__(self, data: bytes):
        self._data, self._done = data, 0

    def take(self, count: int, width: int) -> np.ndarray:
        """Unpack the next array and advance the read offset."""
        start, self._done = self._done, self._done + packed_size(count, width)
        return unpack(self._data[start : self._done], count, width)
