"""Detect exact and near-duplicate copies of benchmark items in training documents.

Uses seed-and-extend matching: shared word n-grams (seeds) pair a passage with a candidate item, and
word-level Smith-Waterman alignment verifies the match. One rare seed is enough for a candidate. A
seed is rare if it is the rarest in a short window of its item, by benchmark word frequency, so
every window has one regardless of how many items share it. Other n-grams often match by chance and
only count in pairs on nearby diagonals. Corpus frequencies are not used because a widely duplicated
leak would make its own n-grams look common.

Items are broadcast in bounded-size shards, so documents are scanned without a shuffle.
Items are deduplicated by text before the search.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.functions.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    portions,
    concat_ranges,
    find_run_offsets,
)
from newsrank.functions.columns import union_batches
from newsrank.llm.words import (
    Words,
    hash_ngrams,
    split_oversized_text,
    is_oversized_text,
)
from newsrank.operators.batches import Batches, Columns, map_batches, split_batches
from newsrank.operators.skew import lookup_join
from newsrank.sources.scratch import materialize

SHARD_BYTES = 16 << 20

MATCH, MISMATCH, GAP = 2, -1, -1

# Maximum number of words inserted or deleted between two seeds for them to be chained.
_DIAGONAL_BAND = 4

_POSTINGS_AT_ONCE = 1 << 16
_WORDS_AT_ONCE = 1 << 17

_MATCHES_SCHEMA = (
    "doc_id long, item_id long, n_copies long, score double, start long, end long"
)


@dataclass(frozen=True)
class MatchConfig:
    """Seeding parameters and match thresholds.

    A seed is an n-gram of `seed_words` words. It is rare if it is the rarest of `rare_window`
    consecutive seeds, so a window of 1 makes every seed rare. A passage matches if its alignment
    reaches `min_score` of the item's maximum score, or the score of `verbatim_words` exact word
    matches. To exclude short chance matches, it must also reach the score of `min_words` exact word
    matches, or `short_item_score` of the item's maximum. Scripts without spaces are aligned by
    character, with two characters counting as one word.
    """

    seed_words: int = 3
    rare_window: int = 8
    min_score: float = 0.5
    verbatim_words: int = 13
    min_words: int = 8
    short_item_score: float = 0.9

    def points_needed(self, lengths: np.ndarray, n_unspaced: np.ndarray) -> np.ndarray:
        """Return each item's raw score threshold from its total and character token counts."""
        tokens_per_word = lengths / np.maximum(lengths - n_unspaced / 2, 1)
        threshold = np.minimum(
            self.min_score * lengths, self.verbatim_words * tokens_per_word
        )
        lower_bound = np.minimum(
            self.short_item_score * lengths, self.min_words * tokens_per_word
        )
        return MATCH * np.maximum(threshold, lower_bound)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `contaminated`, `n_items` and the best match for each row of `docs`.

    Matches come from `find_benchmark_matches`. Ties are broken by smallest item id, then earliest
    passage. Clean documents get a score of 0 and a null item and span. Rows with the same id are
    evaluated as one group, as are rows with a null id.
    """
    sort_key = F.struct(-F.col("score"), "item_id", "start", "end")
    copy_counts = F.collect_set(F.struct("item_id", "n_copies"))["n_copies"]
    best_matches = (
        find_benchmark_matches(docs, benchmark, config)
        .groupBy(F.array("doc_id").alias("key"))
        .agg(
            F.aggregate(
                copy_counts, F.lit(0).cast("long"), lambda acc, n: acc + n
            ).alias("n_items"),
            F.min_by(F.struct("item_id", "score", "start", "end"), sort_key).alias(
                "best"
            ),
        )
    )
    keyed_docs = docs.select(
        "doc_id", F.array(F.col("doc_id").cast("long")).alias("key")
    )
    return lookup_join(keyed_docs, best_matches, "key", "left").select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.zeroifnull("best.score").alias("score"),
        "best.item_id",
        "best.start",
        "best.end",
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `(doc_id, item_id, n_copies, score, start, end)` for passages that match an item.

    Both inputs need their id column and `text`. Other columns, case and punctuation are ignored.
    `score` is 1 for an exact match of the whole item, and `text[start:end]` is the aligned passage.
    For back-to-back copies, only the highest-scoring one is returned, or the first on a tie.

    Null or empty texts and items shorter than a seed never match, and the result is empty if either
    input is. A text shared by `n_copies` item ids is reported under the smallest id. Duplicate
    items count once, duplicate documents each produce matches, and null ids are passed through.
    Very long texts are processed in 1 MB chunks with identical results, retaining only eight bytes
    per word.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    items = materialize(
        benchmark.select(F.col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"), F.count("*").alias("n_copies"))
    )
    total_bytes = items.agg(F.zeroifnull(F.sum(F.octet_length("text") + 8))).first()[0]
    n_shards = max(1, math.ceil(total_bytes / SHARD_BYTES))
    shard_id = F.pmod(F.xxhash64("text"), F.lit(n_shards))
    shards = (items.where(shard_id == shard).toArrow() for shard in range(n_shards))
    return union_batches(*(_search_items(texts, shard, config) for shard in shards))


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return `(score, item end, passage end)` for the best local alignment, using linear memory."""
    gap_costs = -GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        np.maximum(diagonal, row[1:] + GAP, out=row[1:])
        # With a linear gap penalty, one running maximum covers all runs of skipped passage words.
        row = np.maximum.accumulate(np.maximum(row, 0) + gap_costs) - gap_costs
        if row[passage_end := int(row.argmax())] > best[0]:
            best = int(row[passage_end]), item_end, passage_end
    return best


@dataclass(frozen=True)
class _SeedIndex:
    """Word hashes for a shard of items, with an inverted index from seed to item and position."""

    item_ids: pa.Array
    n_copies: np.ndarray
    points_needed: np.ndarray
    words: np.ndarray
    first_word: np.ndarray
    held_words: pd.Index
    held_pairs: pd.Index
    seeds: pd.Index
    first_posting: np.ndarray
    posted_item: np.ndarray
    posted_position: np.ndarray
    posted_is_rare: np.ndarray


def _search_items(texts: DataFrame, items: pa.Table, config: MatchConfig) -> DataFrame:
    index_bc = texts.sparkSession.sparkContext.broadcast(
        _build_seed_index(items, config)
    )

    def search(batches: Batches) -> Iterator[Columns]:
        index = index_bc.value
        for batch in split_batches(batches, "text"):
            if match_rows := list(
                _copies(_HashedTexts(batch["text"]), index, config.seed_words)
            ):
                text, item, *match_cols = map(list, zip(*match_rows, strict=True))
                ids = batch["doc_id"].take(text), index.item_ids.take(item)
                yield *ids, index.n_copies[item], *match_cols

    matches = materialize(map_batches(texts, search, _MATCHES_SCHEMA))
    index_bc.destroy()
    return matches


def _tokenize(texts: pa.Array) -> Words:
    return Words.plain(texts).by_character_if_unspaced()


class _HashedTexts:
    """Word hashes for a batch of texts. Text i occupies `hashes[first[i]:first[i + 1]]`."""

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts
        self._whole = None if is_oversized_text(texts) else [_tokenize(texts)]
        hashes, counts = bytearray(), 0
        for words in self._parts():
            hashes += words.hashes().data
            counts += words.counts
        self.hashes = np.frombuffer(hashes, np.uint64)
        self.first = counts_to_offsets(counts)

    def spans(
        self, text: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Convert word ranges to character offsets in their texts, as rows of starts and ends."""
        spans = np.zeros((2, len(text)), np.int64)
        n_words = 0
        n_characters = 0
        for words in self._parts():
            for offsets, word, bounds in zip(
                spans, (first, last), (words.starts, words.ends)
            ):
                for span in np.flatnonzero(
                    (word >= n_words) & (word < n_words + len(bounds))
                ):
                    local_offset = words.characters_before(
                        text[span], bounds[word[span] - n_words]
                    )
                    offsets[span] = n_characters + local_offset
            n_words += len(words.starts)
            n_characters += words.characters_before(0, words.text_ends[0])
        return spans

    def _parts(self) -> Iterable[Words]:
        return self._whole or map(_tokenize, split_oversized_text(self._texts))


def _build_seed_index(items: pa.Table, config: MatchConfig) -> _SeedIndex:
    words = _tokenize(items["text"].combine_chunks())
    seed_words = config.seed_words
    hashes = words.hashes()
    item = counts_to_parent_indices(words.counts)
    starts = words.gram_starts(seed_words)
    ngrams = hash_ngrams(hashes, seed_words)[starts]
    word_keys = _hash_with_item(hashes, item)
    seeds, n_postings = np.unique(ngrams, return_counts=True)
    seed_order = np.argsort(ngrams, kind="stable")
    sorted_starts = starts[seed_order]
    n_unspaced = np.bincount(item, words.are_unspaced(words.starts), len(items))
    return _SeedIndex(
        item_ids=items["item_id"].combine_chunks(),
        n_copies=items["n_copies"].to_numpy(),
        points_needed=config.points_needed(words.counts, n_unspaced),
        words=hashes,
        first_word=words.first,
        held_words=pd.Index(np.unique(word_keys)),
        held_pairs=pd.Index(np.unique(hash_ngrams(word_keys, 2)[words.gram_starts(2)])),
        seeds=pd.Index(seeds),
        first_posting=counts_to_offsets(n_postings),
        posted_item=item[sorted_starts],
        posted_position=sorted_starts - words.first[item[sorted_starts]],
        posted_is_rare=_flag_rare_seeds(hashes, starts, item[starts], config)[
            seed_order
        ],
    )


def _flag_rare_seeds(
    hashes: np.ndarray, starts: np.ndarray, item: np.ndarray, config: MatchConfig
) -> np.ndarray:
    """Flag seeds that are the rarest in at least one window. A short item is a single window."""
    _, word_ids, frequency = np.unique(hashes, return_inverse=True, return_counts=True)
    log_freq = sum(
        np.log(frequency)[word_ids[starts + i]] for i in range(config.seed_words)
    )
    n_seeds = np.diff(bounds := find_run_offsets(item))
    n_windows = np.maximum(n_seeds - config.rare_window + 1, 1)
    rarest = window_starts = concat_ranges(bounds[:-1], n_windows)
    for step in range(1, config.rare_window):
        candidate = np.minimum(
            window_starts + step, np.repeat(bounds[1:] - 1, n_windows)
        )
        rarest = np.where(log_freq[candidate] < log_freq[rarest], candidate, rarest)
    return np.bincount(rarest, minlength=len(starts)) > 0


def _hash_with_item(hashes: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Combine each word hash with its item index into a composite key."""
    return hashes + item.astype(np.uint64)


def _iter_seed_hits(
    batch: _HashedTexts, index: _SeedIndex, seed_words: int
) -> Iterator[Columns]:
    """Yield seed hits as `(text, position, posting)` columns, ordered by position.

    Seeds shared by many items multiply the hit count, so hits are yielded in bounded-size chunks.
    """
    for offset in range(0, len(batch.hashes), _WORDS_AT_ONCE):
        hashes = batch.hashes[offset : offset + _WORDS_AT_ONCE + seed_words - 1]
        seed = index.seeds.get_indexer(hash_ngrams(hashes, seed_words))
        position = offset + np.flatnonzero(seed >= 0)
        text = np.searchsorted(batch.first, position, "right") - 1
        hits = np.stack([text, position])[
            :, position + seed_words <= batch.first[text + 1]
        ]
        start, stop = (
            index.first_posting[seed[hits[1] - offset] + step] for step in (0, 1)
        )
        for chunk in portions(n_postings := stop - start, _POSTINGS_AT_ONCE):
            repeated_hits = np.repeat(hits[:, chunk], n_postings[chunk], axis=1)
            yield *repeated_hits, concat_ranges(start[chunk], n_postings[chunk])


def _iter_seeded_passages(
    batch: _HashedTexts, index: _SeedIndex, seed_words: int
) -> Iterator[np.ndarray]:
    """Yield passages around seed chains as chunks of `(text, item, start, end)` columns."""
    passages = np.empty((4, 0), np.int64)
    pending_hits = np.empty((5, 0), np.int64)
    item_lengths = np.diff(index.first_word)
    for text, position, posting in _iter_seed_hits(batch, index, seed_words):
        diagonal = position - index.posted_position[posting]
        is_rare = index.posted_is_rare[posting]
        hits = np.hstack(
            [
                pending_hits,
                [text, index.posted_item[posting], diagonal, position, is_rare],
            ]
        )
        chain_text, item, min_diagonal, max_diagonal = _chain_seed_hits(
            hits, seed_words
        )
        can_extend = hits[2] + item_lengths[hits[1]] + _DIAGONAL_BAND > position[-1]
        pending_hits = hits.take(
            np.flatnonzero(can_extend & (hits[0] == text[-1])), axis=1
        )

        # An alignment through a seed cannot extend further: gap penalties would outweigh matches.
        margin = item_lengths[item] * MATCH // -GAP
        start = np.maximum(min_diagonal - margin, batch.first[chain_text])
        end = np.minimum(
            max_diagonal + item_lengths[item] + margin, batch.first[chain_text + 1]
        )
        passages = _merged(
            np.hstack([passages, np.stack([chain_text, item, start, end])])
        )
        # A later seed's passage starts at most this many words before that seed.
        lookback = (2 + MATCH // -GAP) * item_lengths[passages[1]] + _DIAGONAL_BAND
        is_complete = (passages[0] < text[-1]) | (passages[3] + lookback < position[-1])
        yield passages[:, is_complete]
        passages = passages[:, ~is_complete]
    yield passages


def _chain_seed_hits(hits: np.ndarray, seed_words: int) -> np.ndarray:
    """Chain `(text, item, diagonal, position, is_rare)` hits that lie on nearby diagonals.

    A hit's diagonal is the position where the item would start. Chains with a rare seed or two
    non-overlapping seeds are returned as `(text, item, min diagonal, max diagonal)`.
    """
    sort_keys = (hits[1] << 34) + hits[2]
    order = np.argsort(sort_keys)
    is_near = np.diff(sort_keys[order], prepend=-(1 << 33)) <= _DIAGONAL_BAND
    candidates = np.flatnonzero(is_near | np.roll(is_near, -1) | hits[4, order])
    order = order[candidates]
    band = np.cumsum(~is_near[candidates])
    # Hits on either side of a text boundary can share a diagonal, so split each band by text.
    text, item, diagonal, position, is_rare = hits[
        :, order[np.lexsort([hits[0, order], band])]
    ]
    bounds = find_run_offsets(band, text)
    first, last = bounds[:-1], bounds[1:] - 1
    extent = np.maximum.reduceat(position, first) - np.minimum.reduceat(position, first)
    is_valid = (extent >= seed_words) | (np.add.reduceat(is_rare, first) > 0)
    return np.stack([text[first], item[first], diagonal[first], diagonal[last]])[
        :, is_valid
    ]


def _merged(passages: np.ndarray) -> np.ndarray:
    """Merge overlapping `(text, item, start, end)` intervals for each text and item."""
    text, item, start, end = passages[:, np.lexsort(passages[::-1])]
    shift = counts_to_parent_indices(np.diff(find_run_offsets(text, item))) * (
        end.max(initial=0) + 1
    )
    running_max_end = np.maximum.accumulate(end + shift) - shift
    bounds = find_run_offsets(
        text, item, np.cumsum(start > np.roll(running_max_end, 1))
    )
    first, last = bounds[:-1], bounds[1:] - 1
    return np.stack([text[first], item[first], start[first], running_max_end[last]])


def _compute_score_upper_bounds(
    passages: np.ndarray, hashes: np.ndarray, index: _SeedIndex
) -> np.ndarray:
    """Return an upper bound on each passage's raw alignment score against its item.

    A word missing from the item always incurs a penalty, and two consecutive words that are not
    adjacent in the item need a gap between them for both to match.
    """
    _, item, start, end = passages
    passage_idx = counts_to_parent_indices(end - start)
    keys = _hash_with_item(hashes[concat_ranges(start, end - start)], item[passage_idx])
    in_item = index.held_words.get_indexer(keys) >= 0
    word_scores = np.where(in_item, MATCH, max(MISMATCH, GAP))
    bigrams = np.flatnonzero(in_item[:-1] & in_item[1:])
    word_scores[
        bigrams[index.held_pairs.get_indexer(hash_ngrams(keys, 2)[bigrams]) < 0] + 1
    ] += GAP
    # Offset each passage below all previous ones so the running minimum resets at its start.
    prefix_sums = np.cumsum(word_scores) - passage_idx * np.abs(word_scores).sum()
    score_after_first_word = prefix_sums - np.minimum.accumulate(prefix_sums)
    return MATCH + np.maximum.reduceat(
        score_after_first_word, counts_to_offsets(end - start)[:-1]
    )


def _iter_candidate_passages(
    batch: _HashedTexts, index: _SeedIndex, seed_words: int
) -> Iterator[np.ndarray]:
    """Yield `(text, item, start, end)` for seeded passages that could reach the score threshold."""
    for passages in _iter_seeded_passages(batch, index, seed_words):
        _, item, start, end = passages
        for chunk in portions(end - start, _WORDS_AT_ONCE):
            upper_bounds = _compute_score_upper_bounds(
                passages[:, chunk], batch.hashes, index
            )
            yield from passages.T[chunk][
                upper_bounds >= index.points_needed[item[chunk]]
            ]


def _iter_aligned_matches(
    batch: _HashedTexts, index: _SeedIndex, seed_words: int
) -> Iterator[tuple]:
    """Yield `(text, item, raw score, first word, last word)` for each matching passage."""
    for text, item, start, end in _iter_candidate_passages(batch, index, seed_words):
        item_words = index.words[index.first_word[item] : index.first_word[item + 1]]
        passage = batch.hashes[start:end]
        raw_score, item_end, passage_end = align(item_words, passage)
        if raw_score >= index.points_needed[item]:
            *_, n_words = align(
                item_words[:item_end][::-1], passage[:passage_end][::-1]
            )
            yield text, item, raw_score, start + passage_end - n_words, start + passage_end - 1


def _copies(batch: _HashedTexts, index: _SeedIndex, seed_words: int) -> Iterator[tuple]:
    """Yield `(text, item, score, start, end)` with each match's normalized score and text span."""
    if matches := list(_iter_aligned_matches(batch, index, seed_words)):
        text, item, raw_score, first, last = np.array(matches).T
        score = raw_score / (MATCH * np.diff(index.first_word)[item])
        yield from zip(text, item, score, *batch.spans(text, first, last), strict=True)
