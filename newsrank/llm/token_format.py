"""File format for grammar-compressed token ids.

A file stores the concatenated token ids of whole documents, split into fixed-length shards. Each
shard has its own Re-Pair grammar and consists of these bit-packed arrays:

    the left symbols, right symbols and expansion lengths of the rules
    seek points: the token offset of every 512th symbol
    the symbols

The shards are followed by a footer of little-endian 64-bit integers:

    for each shard: its byte offset and its token, terminal, rule and symbol counts
    the non-null `doc_id` values; documents with a null id come last
    the token count of each document
    the number of shards, non-null document ids and documents

The file ends with `MAGIC`. A random-access read needs only one shard's rules and the symbols
between two seek points.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from newsrank.functions.arrays import counts_to_offsets
from newsrank.llm import re_pair
from newsrank.llm.bit_packing import PackedReader, pack, packed_size, unpack

MAGIC = b"REPAIR01"

_SYMBOLS_PER_MARK = 512
_SYMBOLS_PER_SEEK_POINT = np.dtype("<i8")
_TRAILER_BYTES = 3 * _SYMBOLS_PER_SEEK_POINT.itemsize + len(MAGIC)


class _Shard(NamedTuple):
    offset: int
    n_ids: int
    n_terminals: int
    n_rules: int
    n_symbols: int

    @property
    def symbol_bits(self) -> int:
        return (self.n_terminals + self.n_rules - 1).bit_length()

    @property
    def head(self) -> list[tuple[int, int]]:
        """The length and bit width of each header array preceding the symbols."""
        n_seek_points = -(-self.n_symbols // _SYMBOLS_PER_MARK)
        position_bits = self.n_ids.bit_length()
        pair_specs = [(self.n_rules, self.symbol_bits)] * 2
        return [
            *pair_specs,
            (self.n_rules, position_bits),
            (n_seek_points, position_bits),
        ]


class TokenWriter:
    """Writes a token file, buffering at most one shard and the document index in memory."""

    def __init__(self, stream: pa.NativeFile, shard_ids: int = re_pair.MAX_LENGTH):
        self._stream, self._shard_ids = stream, shard_ids
        self._pending = np.zeros(0, np.uint32)
        self._shards: list[_Shard] = []
        self._doc_ids: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []
        self.n_documents = self.n_ids = 0

    def add_ids(self, ids: np.ndarray) -> None:
        """Append token ids, flushing any full shards."""
        self._pending = np.concatenate([self._pending, ids])
        self.n_ids += len(ids)
        while len(self._pending) >= self._shard_ids:
            self._write_shard()

    def add_documents(self, doc_ids: pa.Array, lengths: np.ndarray) -> None:
        """Append documents and their token counts to the document index."""
        self._doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self._lengths.append(lengths)
        self.n_documents += len(lengths)

    def finish(self) -> None:
        """Flush any buffered token ids and write the footer."""
        if len(self._pending):
            self._write_shard()
        counts = len(self._shards), sum(map(len, self._doc_ids)), self.n_documents
        for values in (self._shards, *self._doc_ids, *self._lengths, counts):
            self._stream.write(np.array(values, _SYMBOLS_PER_SEEK_POINT).tobytes())
        self._stream.write(MAGIC)

    def _write_shard(self) -> None:
        ids, self._pending = (
            self._pending[: self._shard_ids],
            self._pending[self._shard_ids :],
        )
        grammar, symbols = re_pair.compress(ids)
        sizes = len(ids), grammar.n_terminals, len(grammar.lengths), len(symbols)
        self._shards.append(shard := _Shard(self._stream.tell(), *sizes))
        seek_points = counts_to_offsets(grammar.symbol_lengths[symbols])[
            :-1:_SYMBOLS_PER_MARK
        ]
        header_arrays = grammar.lefts, grammar.rights, grammar.lengths, seek_points
        for values, (_, bits) in zip(header_arrays, shard.head, strict=True):
            self._stream.write(pack(values, bits))
        self._stream.write(pack(symbols, shard.symbol_bits))


class TokenReader:
    """Random-access reader for a token file. Document i spans `offsets[i]` to `offsets[i + 1]`."""

    def __init__(self, file: pa.NativeFile):
        trailer_offset = file.size() - _TRAILER_BYTES
        trailer = file.read_at(_TRAILER_BYTES, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(MAGIC):
            raise ValueError("not a whole file of compressed token ids")
        n_shards, n_doc_ids, n_documents = np.frombuffer(
            trailer, _SYMBOLS_PER_SEEK_POINT, 3
        ).tolist()
        section_ends = np.cumsum(
            [n_shards * len(_Shard._fields), n_doc_ids, n_documents]
        )
        n_bytes = int(section_ends[-1]) * _SYMBOLS_PER_SEEK_POINT.itemsize
        footer = np.frombuffer(
            file.read_at(n_bytes, trailer_offset - n_bytes), _SYMBOLS_PER_SEEK_POINT
        )
        shards, doc_ids, lengths = np.split(footer, section_ends[:2])

        self.doc_ids = pa.concat_arrays(
            [pa.array(doc_ids), pa.nulls(n_documents - n_doc_ids, "int64")]
        )
        self.offsets = counts_to_offsets(lengths)
        self._file = file
        self._shards = [
            _Shard(*row) for row in shards.reshape(-1, len(_Shard._fields)).tolist()
        ]
        self._shard_starts = counts_to_offsets([shard.n_ids for shard in self._shards])
        self._opened: _ShardReader | None = None

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in `[start, stop)`. Reads in ascending order open each shard once."""
        chunks = [np.zeros(0, np.uint32)]
        while start < stop:
            shard_index = int(np.searchsorted(self._shard_starts, start, "right")) - 1
            shard_start, shard_end = self._shard_starts[
                shard_index : shard_index + 2
            ].tolist()
            if self._opened is None or self._opened.shard != self._shards[shard_index]:
                self._opened = _ShardReader(self._file, self._shards[shard_index])
            chunks.append(
                self._opened.read(
                    start - shard_start, min(stop, shard_end) - shard_start
                )
            )
            start = shard_end
        return np.concatenate(chunks)


class _ShardReader:
    """Keeps a shard's rules and seek points in memory and reads its symbols on demand."""

    def __init__(self, file: pa.NativeFile, shard: _Shard):
        header_bytes = sum(packed_size(*spec) for spec in shard.head)
        header = PackedReader(file.read_at(header_bytes, shard.offset))
        *rules, self._marks = (header.take(*spec) for spec in shard.head)
        self.shard = shard
        self._grammar = re_pair.Grammar(shard.n_terminals, *rules)
        self._file = file
        self._first_symbol = shard.offset + header_bytes

    def read(self, start: int, stop: int) -> np.ndarray:
        seek_index = int(np.searchsorted(self._marks, start, "right")) - 1
        symbol_start = seek_index * _SYMBOLS_PER_MARK
        bits = self.shard.symbol_bits
        symbol_stop = int(np.searchsorted(self._marks, stop)) * _SYMBOLS_PER_MARK
        count = min(symbol_stop, self.shard.n_symbols) - symbol_start
        offset = self._first_symbol + packed_size(symbol_start, bits)
        symbols = unpack(
            self._file.read_at(packed_size(count, bits), offset), count, bits
        )
        return self._grammar.expand(
            symbols, start - self._marks[seek_index], stop - self._marks[seek_index]
        )
