"""Vectorised word tokenisation and hashing for batches of a text column."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from newsrank.functions.arrays import counts_to_offsets, concat_ranges, mix64
from newsrank.operators.batches import PIECE_BYTES


def build_byte_class_table(predicate: Callable[[bytes], bool]) -> bytes:
    """Build a `bytes.translate` table that maps bytes matching `predicate` to 1 and others to 0."""
    return bytes(predicate(bytes([value])) for value in range(256))


NON_WHITESPACE = build_byte_class_table(lambda byte: not byte.isspace())
LETTER_OR_DIGIT = build_byte_class_table(
    lambda byte: byte.isalnum() or not byte.isascii()
)

_WHITESPACE_OR_END = re.compile(rb"\s|\Z")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
_PADDING = b"\n" * 8

# Code point ranges of scripts written without spaces between words: Thai and Lao, Myanmar, Khmer,
# and kana and Han. Each character is three UTF-8 bytes, and the first two identify the script.
_UNSPACED_SCRIPT_BOUNDS = (
    0x0E00,
    0x0F00,
    0x1000,
    0x1080,
    0x1780,
    0x1800,
    0x3040,
    0xA000,
)
_UNSPACED_SCRIPT_PREFIXES = [
    int.from_bytes(chr(bound).encode()[:2]) for bound in _UNSPACED_SCRIPT_BOUNDS
]


def folded(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace each non-ASCII, non-word character with a space.

    Character positions are preserved, and word boundaries can then be found from bytes alone.
    """
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )


def concat_texts(texts: pa.Array, prefix: str, suffix: str) -> tuple[bytes, np.ndarray]:
    """Wrap texts in `prefix` and `suffix`; return joined bytes and offsets, with nulls as empty."""
    joined = pc.binary_join_element_wise(
        prefix, texts.cast(pa.string()).fill_null(""), suffix, ""
    )
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(joined) + 1).astype(np.int64)
    return data[: offsets[-1]].to_pybytes(), offsets


def is_oversized_text(texts: pa.Array) -> bool:
    """Return whether the batch is one text over `PIECE_BYTES`; such texts never share a batch."""
    return len(texts) == 1 and (pc.binary_length(texts)[0].as_py() or 0) > PIECE_BYTES


def iter_text_chunks(text: pa.Scalar) -> Iterator[bytes]:
    """Yield chunks of about 1 MB, split at whitespace, without copying the entire text."""
    data, start = memoryview(text.as_buffer()), 0
    while start < len(data):
        end = _WHITESPACE_OR_END.search(data, start + PIECE_BYTES).end()
        yield bytes(data[start:end])
        start = end


def split_oversized_text(texts: pa.Array) -> Iterator[pa.Array]:
    """Split an oversized text into one single-row batch per chunk; pass other batches through."""
    if not is_oversized_text(texts):
        return iter([texts])
    return (pa.array([chunk], pa.string()) for chunk in iter_text_chunks(texts[0]))


def iter_word_batches(
    texts: pa.Array, delimiter_table: bytes
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield the word count per text and the words themselves, in batches of about 1 MB.

    `delimiter_table` is a `bytes.translate` table that maps every delimiter byte to a space.
    """
    data, offsets = concat_texts(texts, "", " ")
    data = data.translate(delimiter_table)
    chunk_start = 0
    while chunk_start < len(data):
        chunk_end = data.index(b" ", min(chunk_start + PIECE_BYTES, len(data) - 1)) + 1
        chunk = data[chunk_start:chunk_end]
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(chunk, np.uint8) != 32, prepend=False)
        )
        starts, ends = boundaries[::2], boundaries[1::2]
        buffers = counts_to_offsets(ends - starts).astype(np.int32), chunk.translate(
            None, b" "
        )
        words = pa.StringArray.from_buffers(len(starts), *map(pa.py_buffer, buffers))
        yield np.diff(np.searchsorted(starts, offsets - chunk_start)), words
        chunk_start = chunk_end


def sliding_int_view(data: bytes | np.ndarray, width: int) -> np.ndarray:
    """Return a view of each sliding window of `width` bytes as a little-endian integer."""
    return np.ndarray(max(len(data) - width + 1, 0), f"<u{width}", data, strides=(1,))


@dataclass(frozen=True)
class Words:
    """Tokenised texts, as byte spans of `data`. Text i has words `first[i]:first[i + 1]`."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, byte_class_table: bytes) -> Words:
        """Tokenise texts into maximal runs of bytes in a class from `build_byte_class_table`."""
        data, offsets = concat_texts(texts, "\n", "")
        data += _PADDING
        is_word_byte = np.frombuffer(data.translate(byte_class_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        return cls(
            data, offsets[:-1] + 1, starts, ends, np.searchsorted(starts, offsets)
        )

    @classmethod
    def plain(cls, texts: pa.Array) -> Words:
        """Tokenise texts into lowercase runs of letters and digits, in any script."""
        return cls.split(folded(texts), LETTER_OR_DIGIT)

    def by_character_if_unspaced(self) -> Words:
        """Split scripts written without spaces into one word per character."""
        data = np.frombuffer(self.data, np.uint8)
        lead_byte_offsets = np.flatnonzero(data >= 0xE0)
        unspaced_starts = lead_byte_offsets[self.are_unspaced(lead_byte_offsets)]
        if not len(unspaced_starts):
            return self
        char_boundaries = np.union1d(unspaced_starts, unspaced_starts + 3)
        new_boundaries = np.setdiff1d(
            char_boundaries, np.concatenate([self.starts, self.ends])
        )
        starts = np.union1d(self.starts, new_boundaries)
        ends = np.union1d(self.ends, new_boundaries)
        first = np.append(np.searchsorted(starts, self.text_starts), len(starts))
        return replace(self, starts=starts, ends=ends, first=first)

    def are_unspaced(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the character at each offset in `data` is from a script without spaces."""
        prefixes = sliding_int_view(self.data, 2)[positions].byteswap()
        return np.searchsorted(_UNSPACED_SCRIPT_PREFIXES, prefixes, "right") % 2 == 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    @property
    def text_ends(self) -> np.ndarray:
        """The end offset of each text in `data`."""
        return np.append(self.text_starts[1:] - 1, len(self.data) - len(_PADDING))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def gram_starts(self, n: int) -> np.ndarray:
        """Return the starting word index of every n-gram that lies within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - n + 1, 0))

    def characters_before(self, text: int, byte_offset: int) -> int:
        """Convert a byte offset in `data` to a character offset within the given text."""
        return len(self.data[self.text_starts[text] : byte_offset].decode())


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span; `data` must extend eight bytes past the last span."""
    lanes = sliding_int_view(data, 8)
    hashes = mix64(
        lanes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        lane = (
            lanes[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ lane)
        pending = pending[remaining_bytes > 8]
    for span in pending:
        hashes[span] = xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine each sliding window of `n` hashes into an n-gram hash."""
    ngram_hashes = hashes[: max(len(hashes) - n + 1, 0)].copy()
    for offset in range(1, n):
        ngram_hashes *= 0x9E3779B97F4A7C15
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
    return ngram_hashes
