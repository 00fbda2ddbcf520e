"""Encode texts to token ids with a `tokenizers` tokenizer, caching each distinct word's ids."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from newsrank.functions.arrays import counts_to_offsets
from newsrank.llm.words import hash_spans, iter_word_batches

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Per-worker cache capacity in words, at about 70 bytes each. The cache is cleared when full.
REMEMBERED_WORDS = 1 << 21

# Normalizers and pre-tokenizers that lowercase text and split it into runs of letters, single
# digits and runs of other characters. None of them depends on context across whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")

# Latin and Cyrillic letters that the steps above only lowercase, and punctuation that never occurs
# in a contraction or a special token.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-žЀ-џ"
_PUNCTUATION = '!"#$%&()*+,-./:;=?@[]^_`{}~'
# ByteLevel maps printable bytes to the same code point, and the others to code points from 256 up.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer JSON file, defaulting to `DEFAULT_TOKENIZER` in `TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return file.read_text(encoding="utf-8")


def encode(texts: pa.Array, tokenizer: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Encode texts in chunks, yielding each chunk's per-text token counts and concatenated ids.

    Null texts are treated as empty, and no special tokens are added. A tokenizer that encodes words
    independently is only called for words missing from this worker's cache. Any other tokenizer is
    called on the full texts.
    """
    encoder, cache = _load_tokenizer(tokenizer, REMEMBERED_WORDS)
    if cache is None:
        encodings = encoder.encode_batch_fast(
            texts.fill_null("").to_pylist(), False, False
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        yield np.array(list(map(len, ids))), np.concatenate(ids)
        return
    for n_words, words in iter_word_batches(texts, _WHITESPACE_TO_SPACE):
        dict_encoded = words.dictionary_encode()
        ids = cache.of(dict_encoded.dictionary).take(dict_encoded.indices)
        yield np.diff(
            ids.offsets.to_numpy()[counts_to_offsets(n_words)]
        ), ids.values.to_numpy()


class _WordIdCache:
    """A direct-mapped cache from words to token ids, backed by flat arrays."""

    def __init__(self, tokenizer: Tokenizer, capacity: int):
        self._tokenizer, self._size = tokenizer, 1
        self._entries = np.zeros(4 * capacity, np.int32)
        self._text_ends, self._id_ends = np.zeros((2, capacity + 2), np.int32)
        self._text = np.zeros(20 * capacity, np.uint8)
        self._ids = np.zeros(7 * capacity, np.uint32)

    def of(self, words: pa.Array) -> pa.ListArray:
        """Return each word's ids. 'Cat,' is looked up as 'cat' and ',', matching the tokenizer."""
        stripped = pc.ascii_rtrim(words, _PUNCTUATION)
        is_alpha = _is_alphabetic(stripped)
        data, offsets = _get_string_buffers(words)
        # Split each word in two without copying: after its letters if alphabetic, else at its end.
        split_offsets = np.repeat(offsets, 2)[1:].astype(np.int32)
        split_offsets[1::2] = np.where(
            is_alpha, offsets[:-1] + pc.binary_length(stripped), offsets[1:]
        )
        parts = pa.StringArray.from_buffers(
            2 * len(words), *map(pa.py_buffer, (split_offsets, data))
        )
        normalized = pc.if_else(np.repeat(is_alpha, 2), pc.utf8_lower(parts), parts)
        dict_encoded = normalized.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.to_numpy()[::2], ids.values)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        data, offsets = _get_string_buffers(words)
        hashes = hash_spans(data.tobytes() + bytes(8), offsets[:-1], np.diff(offsets))
        slots = (hashes % len(self._entries)).view(np.int64)
        entries = self._entries[slots]
        buffers = map(pa.py_buffer, (self._text_ends, self._text))
        cached_words = pa.StringArray.from_buffers(self._size, *buffers).take(entries)
        cached_ids = pa.ListArray.from_arrays(
            self._id_ends[: self._size + 1], self._ids
        ).take(entries)

        misses = np.flatnonzero(pc.not_equal(cached_words, words))
        indices = np.arange(len(words))
        new_ids = self._encode(words.take(misses))
        self._remember(slots[misses], words.take(misses), new_ids)
        indices[misses] = len(words) + np.arange(len(misses))
        return pa.concat_arrays([cached_ids, new_ids]).take(indices)

    def _encode(self, words: pa.Array) -> pa.ListArray:
        """Encode words, skipping normalization and pre-tokenization for lowercase alphabetic ones."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word, is_alpha in zip(
            words.to_numpy(False), _is_alphabetic(words).tolist(), strict=True
        ):
            if is_alpha:
                ids += [
                    token.id
                    for token in tokenize(
                        word if word.isascii() else _to_byte_level(word)
                    )
                ]
            else:
                ids += self._tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, np.uint32)
        )

    def _remember(self, slots: np.ndarray, words: pa.Array, ids: pa.ListArray) -> None:
        start, stop = self._size, self._size + len(words)
        additions = (
            (self._text, self._text_ends, *_get_string_buffers(words)),
            (self._ids, self._id_ends, ids.values.to_numpy(), ids.offsets.to_numpy()),
        )
        for buffer, buffer_offsets, values, offsets in additions:
            used = buffer_offsets[start]
            if stop >= len(buffer_offsets) or len(values) > len(buffer) - used:
                self._entries[:], self._size = 0, 1
                return
            buffer[used : used + len(values)], buffer_offsets[start : stop + 1] = (
                values,
                used + offsets,
            )
        self._entries[slots], self._size = np.arange(start, stop), stop


def _get_string_buffers(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of an unsliced string array."""
    offsets = counts_to_offsets(pc.binary_length(words).to_numpy())
    return np.frombuffer(words.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def _is_alphabetic(words: pa.Array) -> np.ndarray:
    is_alpha = pc.ascii_is_alpha(words).to_numpy(False)
    unmatched = np.flatnonzero(~is_alpha)
    is_alpha[unmatched] = pc.match_substring_regex(
        words.take(unmatched), f"^[{_LETTERS}]+$"
    )
    return is_alpha


def _to_byte_level(word: str) -> str:
    return word.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)


@lru_cache(maxsize=1)
def _load_tokenizer(
    tokenizer: str, capacity: int
) -> tuple[Tokenizer, _WordIdCache | None]:
    encoder = Tokenizer.from_str(tokenizer)
    config = json.loads(tokenizer)
    encoder.no_truncation()
    encoder.no_padding()
    is_cacheable = (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in config["added_tokens"]
        )
    )
    return encoder, _WordIdCache(encoder, capacity) if is_cacheable else None
