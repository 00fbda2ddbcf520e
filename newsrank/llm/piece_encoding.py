"""SentencePiece encoding and decoding, with oversized documents split across tasks.

A segmentation is a path through the lattice of pieces matching the text. Oversized documents are
chunked at fixed offsets, possibly mid-word, and a path's state at a chunk boundary is the piece
spanning it. Each chunk yields a transfer matrix of the best score from every entry state to every
exit state. The max-plus matrix product is associative, so a tree reduction finds the best state at
every boundary, after which each chunk backtraces its part of the path independently.

For a unigram model this is the Viterbi path. For a BPE model, the segmentation is the only path in
which every pair of adjacent pieces is unchanged when re-encoded together. All other transitions
score negative infinity, so the ids exactly match SentencePiece's output for the full text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from functools import cache, lru_cache, partial, reduce
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from newsrank.functions.arrays import (
    flatten_list_array,
    counts_to_offsets,
    counts_to_parent_indices,
    find_run_offsets,
)
from newsrank.llm.words import concat_texts, sliding_int_view
from newsrank.operators.batches import (
    Batches,
    Columns,
    map_batches,
    split_batches,
    rebatch_by_key,
    with_computed_columns,
)
from newsrank.operators.skew import spread
from newsrank.sources.scratch import materialize

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE = "▁"
# Words are deduplicated within a batch of this size, so each is segmented only once.
_BYTES_PER_BATCH = 6 << 20
# Appending these protobuf fields (a normalizer_spec with no character map, dummy prefix or
# whitespace removal) to a model disables normalisation, so it accepts pre-normalised text.
_NO_NORMALISATION = bytes.fromhex("1a06 1200 1800 2000")

_CHUNK_KEY = ["row", "chunk_no"]

Span = tuple[int, int]


def read_model(path: str | None = None) -> bytes:
    """Read a serialised model, defaulting to `DEFAULT_MODEL` under `$TOKENIZER_DIR`."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


def encode(docs: DataFrame, model: bytes, chunk_chars: int = 16_384) -> DataFrame:
    """Encode each `(doc_id, text)` row as `(doc_id, ids, n_tokens, lossless)`.

    `lossless` is true if the ids decode to the original text. This holds unless the model
    normalises the text, a character is out of vocabulary, or the text contains the space marker
    U+2581. Null text gives null ids and empty text an empty array; both have 0 tokens and are
    lossless. Ties between unigram paths are broken deterministically. Duplicate rows and rows with
    a null `doc_id` are encoded normally, and other columns are ignored. Texts of up to
    `chunk_chars` characters are encoded whole, without a shuffle. Empty input returns no rows.
    """
    if chunk_chars < 2 * _load_vocabulary(model).width:
        raise ValueError("a chunk must be at least twice as long as the longest piece")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    is_oversized = F.zeroifnull(F.length("text")) > chunk_chars
    schema = "doc_id long, ids array<int>, lossless boolean"
    unchunked = map_batches(
        texts.filter(~is_oversized),
        partial(_encode_whole, model=broadcast_model),
        schema,
    )
    chunked = _encode_in_chunks(
        texts.filter(is_oversized), broadcast_model, chunk_chars
    )
    encoded = unchunked if chunked is None else unchunked.unionByName(chunked)
    n_tokens = F.zeroifnull(F.array_size("ids")).cast("long").alias("n_tokens")
    return encoded.select("doc_id", "ids", n_tokens, "lossless")


def decode(tokens: DataFrame, model: bytes) -> DataFrame:
    """Decode `ids` into a `text` column, replacing it if present.

    The text is null if the array is null or contains a null or out-of-vocabulary id. Invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast_model = tokens.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        tokens,
        "ids",
        lambda ids: [_load_vocabulary(broadcast_model.value).decode(ids)],
        "text string",
    )


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus product of two transfer matrices, maximising over intermediate states."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_viterbi_path(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the best state before each matrix and after the last. Each end must have one state."""
    tree_levels, level = [], matrices
    while len(level) > 1:
        tree_levels.append([level[i : i + 2] for i in range(0, len(level), 2)])
        level = [reduce(max_plus, pair) for pair in tree_levels[-1]]
    states = [0, 0]
    for pairs in reversed(tree_levels):
        child_states = [0]
        for pair, (entry_state, exit_state) in zip(
            pairs, pairwise(states), strict=True
        ):
            if len(pair) == 2:
                child_states.append(
                    int(np.argmax(pair[0][entry_state] + pair[1][:, exit_state]))
                )
            child_states.append(exit_state)
        states = child_states
    return states


class _Vocabulary:
    """A SentencePiece vocabulary with the operations on normalised text used by the Viterbi scan."""

    def __init__(self, model: bytes) -> None:
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        self._raw = SentencePieceProcessor(model_proto=model + _NO_NORMALISATION)
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        regular_ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        ]
        self._id_of = {processor.id_to_piece(i): i for i in regular_ids}
        self.width = max(map(len, self._id_of))
        self._parts_words = not any(
            re.search(f"[^{_SPACE}]{_SPACE}", piece) for piece in self._id_of
        )

        # Score each piece relative to SentencePiece's penalty for treating its characters as unknown.
        scores = np.array([processor.get_score(i) for i in regular_ids])
        self._gains = np.zeros(len(processor))
        self._gains[regular_ids] = scores - (scores.min() - 10) * np.array(
            [*map(len, self._id_of)]
        )
        try:
            self._merges = not processor.nbest_encode("a", nbest_size=2)
        except RuntimeError:
            # Only unigram models support n-best encoding.
            self._merges = True

    def segment(self, normalised_texts: Sequence[str]) -> pa.ListArray:
        """Return each text's best-path ids, deduplicating words first if no piece spans words."""
        data, text_offsets = concat_texts(
            pa.array(normalised_texts, pa.string()), "", ""
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._parts_words:
            byte_trigrams = sliding_int_view(data + bytes(4), 4) & 0xFFFFFF
            is_space = byte_trigrams == int.from_bytes(_SPACE.encode(), "little")
            is_boundary[3:] = is_space[3:] & ~is_space[:-3]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        segmentations = self._raw.encode(
            list(dict_encoded.dictionary.to_numpy(False)), num_threads=1
        )
        ids = pa.array(segmentations, pa.list_(pa.int32())).take(dict_encoded.indices)
        first_word_indices = word_offsets.searchsorted(text_offsets)
        return pa.ListArray.from_arrays(
            ids.offsets.take(first_word_indices), ids.values
        )

    def decode(self, id_lists: pa.Array) -> list[str | None]:
        ids, counts = flatten_list_array(id_lists)
        is_invalid = id_lists.is_null().to_numpy(zero_copy_only=False)
        is_invalid[
            counts_to_parent_indices(counts)[
                ~((ids >= 0) & (ids < len(self.processor)))
            ]
        ] = True
        ids = np.nan_to_num(ids).astype(np.int32)
        return [
            (
                None
                if skip
                else self.processor.decode(ids[start:end]) if end > start else ""
            )
            for skip, (start, end) in zip(
                is_invalid, pairwise(counts_to_offsets(counts)), strict=True
            )
        ]

    def states(self, window: str, boundary: int) -> list[Span]:
        """Return the piece spans covering `window[boundary]`, or one empty span at either end."""
        if boundary in (0, len(window)):
            return [(boundary, boundary)]
        return [
            (start, end)
            for start in range(boundary - self.width + 1, boundary + 1)
            for end in range(boundary + 1, min(start + self.width, len(window)) + 1)
            if end - start == 1 or window[start:end] in self._id_of
        ]

    def transfer(
        self, window: str, entries: list[Span], exits: list[Span]
    ) -> np.ndarray:
        """Compute the best score from each entry piece (exclusive) to each exit piece (inclusive)."""

        @cache
        def encode_range(start: int, end: int) -> list[int]:
            return self._raw.encode(window[start:end])

        @cache
        def get_piece_ids(span: Span) -> list[int]:
            text = window[slice(*span)]
            return (
                [self._id_of[text]] if text in self._id_of else self._raw.encode(text)
            )

        def score_transition(entry_span: Span, exit_span: Span) -> float:
            path_ids = encode_range(entry_span[1], exit_span[0]) + get_piece_ids(
                exit_span
            )
            is_valid = (
                not self._merges
                or encode_range(entry_span[0], exit_span[1])
                == get_piece_ids(entry_span) + path_ids
            )
            return self._gains[path_ids].sum() if is_valid else -np.inf

        return np.array(
            [
                [score_transition(entry_span, exit_span) for exit_span in exits]
                for entry_span in entries
            ]
        )

    def rims(self, window: str, begin: int, end: int) -> str:
        """Drop whole words far from both chunk boundaries, since all paths segment them the same."""
        word_start = f"(?<=[^{_SPACE}])(?={_SPACE})"
        interior_pattern = re.compile(f"{word_start}.*{word_start}", re.DOTALL)
        interior = self._parts_words and interior_pattern.search(
            window, begin + self.width, end - self.width
        )
        return (
            window[: interior.start()] + window[interior.end() :]
            if interior
            else window
        )


@lru_cache(maxsize=2)
def _load_vocabulary(model: bytes) -> _Vocabulary:
    return _Vocabulary(model)


def _encode_whole(batches: Batches, model: Broadcast) -> Iterator[Columns]:
    vocabulary = _load_vocabulary(model.value)
    for batch in split_batches(batches, "text", _BYTES_PER_BATCH):
        texts = batch["text"].fill_null("").to_pylist()
        ids = vocabulary.segment(
            [vocabulary.processor.normalize(text) for text in texts]
        )
        lossless = [
            decoded == text
            for decoded, text in zip(vocabulary.decode(ids), texts, strict=True)
        ]
        yield batch["doc_id"], pc.if_else(batch["text"].is_valid(), ids, None), lossless


def _encode_in_chunks(
    texts: DataFrame, model: Broadcast, chunk_chars: int
) -> DataFrame | None:
    """Encode oversized texts in parallel chunks. Return None if the input is empty."""
    # A surrogate key distinguishes duplicate doc ids; it is materialised before any downstream use.
    keyed_texts = texts.withColumn("row", F.monotonically_increasing_id())
    schema = (
        "row long, chunk_no int, doc_id long, digest string, window string,"
        " rims string, begin int, end int"
    )
    split_texts = partial(_split_into_chunks, model=model, chunk_chars=chunk_chars)
    chunks = materialize(map_batches(keyed_texts, split_texts, schema))
    if chunks.isEmpty():
        return None

    schema = "row long, chunk_no int, entries array<int>, exits array<int>, scores array<double>"
    boundary_contexts = spread(
        chunks.select(*_CHUNK_KEY, "rims", "begin", "end"), *_CHUNK_KEY
    )
    matrices = map_batches(
        boundary_contexts, partial(_compute_transfer_matrices, model=model), schema
    )
    sorted_matrices = spread(matrices, "row").sortWithinPartitions(_CHUNK_KEY)
    chunk_spans = map_batches(
        sorted_matrices,
        _resolve_chunk_spans,
        "row long, chunk_no int, start int, stop int",
    )

    span_length = F.length("window") - F.col("start") + F.col("stop")
    span_text = F.substring("window", F.col("start") + 1, span_length).alias("text")
    windows = spread(chunks, *_CHUNK_KEY).join(chunk_spans, _CHUNK_KEY)
    aligned_chunks = windows.select(*_CHUNK_KEY, "doc_id", "digest", span_text)
    schema = "row long, chunk_no int, doc_id long, digest string, ids array<int>"
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk_no", "ids")))
    encoded = (
        map_batches(aligned_chunks, partial(_backtrace, model=model), schema)
        .groupBy("row", "doc_id", "digest")
        .agg(F.flatten(sorted_chunks["ids"]).alias("ids"))
    )
    processor = _load_vocabulary(model.value).processor
    if not processor.is_byte(processor.piece_to_id("<0x00>")):
        encoded = encoded.withColumn(
            "ids", _merge_unknown_runs(F.col("ids"), processor.unk_id())
        )
    lossless = (F.md5("text") == F.col("digest")).alias("lossless")
    return decode(encoded, model.value).select("doc_id", "ids", lossless)


def _merge_unknown_runs(ids: Column, unk_id: int) -> Column:
    """Collapse runs of unknown ids across chunks, matching SentencePiece without byte fallback."""

    def is_piece_start(token_id: Column, index: Column) -> Column:
        return (token_id != unk_id) | ~F.get(ids, index - 1).eqNullSafe(unk_id)

    return F.filter(ids, is_piece_start)


def _split_into_chunks(
    batches: Batches, model: Broadcast, chunk_chars: int
) -> Iterator[Columns]:
    """Split texts into chunks, each with a `window` that includes overlap for boundary pieces.

    The transfer matrix depends only on `rims`, the context with boundaries at `begin` and `end`.
    """
    vocabulary = _load_vocabulary(model.value)
    for batch in split_batches(batches, "text"):
        chunks = []
        for doc in batch.to_pylist():
            digest = hashlib.md5(
                doc["text"].encode(), usedforsecurity=False
            ).hexdigest()
            text = vocabulary.processor.normalize(doc["text"])
            for chunk_no, start in enumerate(range(0, max(len(text), 1), chunk_chars)):
                begin = min(start, vocabulary.width)
                window = text[start - begin : start + chunk_chars + vocabulary.width]
                end = min(begin + chunk_chars, len(window))
                context = vocabulary.rims(window, begin, end)
                boundaries = begin, end - len(window) + len(context)
                chunks.append(
                    (
                        doc["row"],
                        chunk_no,
                        doc["doc_id"],
                        digest,
                        window,
                        context,
                        *boundaries,
                    )
                )
        yield [*map(list, zip(*chunks, strict=True))]


def _compute_transfer_matrices(batches: Batches, model: Broadcast) -> Iterator[Columns]:
    vocabulary = _load_vocabulary(model.value)
    for batch in split_batches(batches, "rims"):
        results = []
        for chunk in batch.to_pylist():
            context = chunk["rims"]
            entries, exits = (
                vocabulary.states(context, chunk[boundary_col])
                for boundary_col in ("begin", "end")
            )
            starts = [start for start, _ in entries], [
                start - len(context) for start, _ in exits
            ]
            results.append(
                (*starts, vocabulary.transfer(context, entries, exits).ravel())
            )
        yield batch["row"], batch["chunk_no"], *map(list, zip(*results, strict=True))


def _resolve_chunk_spans(batches: Batches) -> Iterator[Columns]:
    """Yield each chunk's best-path span: `start` from the window's start, `stop` from its end."""
    for chunks in rebatch_by_key(batches, "row"):
        (entries, n_entries), (exits, n_exits), (scores, n_scores) = (
            flatten_list_array(chunks[name]) for name in ("entries", "exits", "scores")
        )
        flat_matrices = np.split(scores, np.cumsum(n_scores)[:-1])
        matrices = [
            values.reshape(n, -1)
            for values, n in zip(flat_matrices, n_entries, strict=True)
        ]
        doc_ranges = pairwise(find_run_offsets(chunks["row"].to_numpy()))
        paths = (
            find_viterbi_path(matrices[doc_start:doc_end])
            for doc_start, doc_end in doc_ranges
        )
        entry_states, exit_states = np.array(
            [transition for path in paths for transition in pairwise(path)]
        ).T
        entry_indices = counts_to_offsets(n_entries)[:-1] + entry_states
        exit_indices = counts_to_offsets(n_exits)[:-1] + exit_states
        yield chunks["row"], chunks["chunk_no"], entries[entry_indices], exits[
            exit_indices
        ]


def _backtrace(batches: Batches, model: Broadcast) -> Iterator[Columns]:
    vocabulary = _load_vocabulary(model.value)
    for batch in split_batches(batches, "text", _BYTES_PER_BATCH):
        yield *batch.columns[:-1], vocabulary.segment(batch["text"].to_pylist())
