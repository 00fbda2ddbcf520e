"""Re-Pair grammar compression for id sequences, with random-access decoding.

Follows Larsson and Moffat, "Off-Line Dictionary-Based Compression" (2000): frequent pairs of
adjacent symbols are replaced with new symbols until none remain. Each pass replaces all pairs
within a fixed factor of the highest frequency, so it takes only a few vectorised operations.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from newsrank.functions.arrays import counts_to_offsets, concat_ranges, find_run_offsets

# Two symbols and a position are packed into a 64-bit sort key, which limits their ranges.
MAX_LENGTH = 1 << 20
MAX_IDS = 1 << 21
_SYMBOL_BITS, _POSITION_BITS = 22, 20

# Storing a rule costs about three symbols, so a pair must occur more often than that to save space.
MIN_COUNT = 4
_COUNT_FACTOR = 64
_TOO_RARE, _NOT_YET = 0, 1


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below `n_terminals` are ids; nonterminals expand to two symbols.

    `lengths` holds each rule's expanded length in ids. Rules reference only earlier rules.
    """

    n_terminals: int
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray

    @cached_property
    def symbol_lengths(self) -> np.ndarray:
        """The number of ids that each symbol expands to."""
        return np.concatenate([np.ones(self.n_terminals, np.int64), self.lengths])

    def expand(
        self, symbols: np.ndarray, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Decode `symbols` and return the ids in the range `[start, stop)`.

        Symbol lengths determine output offsets, so symbols outside the range are never expanded.
        """
        lengths = self.symbol_lengths
        offsets = counts_to_offsets(lengths[symbols]) - start
        ids = np.empty(offsets[-1] if stop is None else stop - start, np.uint32)
        is_clipped = start > 0 or len(ids) < offsets[-1]
        offsets = offsets[:-1]
        while len(symbols):
            if is_clipped:
                in_range = (offsets < len(ids)) & (offsets + lengths[symbols] > 0)
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            is_terminal = symbols < self.n_terminals
            terminal_indices = np.flatnonzero(is_terminal)
            nonterminal_indices = np.flatnonzero(~is_terminal)
            ids[offsets[terminal_indices]] = symbols[terminal_indices]
            rule_ids = symbols[nonterminal_indices] - self.n_terminals
            offsets = offsets[nonterminal_indices]
            lefts = self.lefts[rule_ids]
            symbols = np.concatenate([lefts, self.rights[rule_ids]])
            offsets = np.concatenate([offsets, offsets + lengths[lefts]])
        return ids


def compress(ids: np.ndarray) -> tuple[Grammar, np.ndarray]:
    """Compress `ids` until no new rule saves space. Return the grammar and compressed symbols."""
    n_terminals = int(ids.max(initial=0)) + 1
    if len(ids) > MAX_LENGTH or n_terminals > MAX_IDS:
        raise ValueError(f"a sequence may have {MAX_LENGTH} ids, each below {MAX_IDS}")
    symbols = ids.astype(np.int32)
    lengths = np.ones(n_terminals, np.int64)
    lefts, rights = [symbols[:0]], [symbols[:0]]
    # A pair's frequency never increases, so pairs below MIN_COUNT are not recounted.
    is_candidate = np.ones(len(symbols), bool)
    while len(candidate_positions := np.flatnonzero(is_candidate[:-1])):
        ranks = _rank_pairs(symbols, candidate_positions)
        positions, rule_ids, sample_positions = _select_replacements(ranks)
        if not len(positions):
            break
        lefts.append(symbols[sample_positions])
        rights.append(symbols[sample_positions + 1])
        symbols[positions] = len(lengths) + rule_ids
        lengths = np.concatenate([lengths, lengths[lefts[-1]] + lengths[rights[-1]]])
        is_candidate = ranks != _TOO_RARE
        keep_mask = np.ones(len(symbols), bool)
        is_candidate[positions - 1], keep_mask[positions + 1] = True, False
        # Boolean masking is faster for long contiguous runs, integer indexing for short ones.
        indexer = (
            keep_mask
            if 20 * len(positions) < len(symbols)
            else np.flatnonzero(keep_mask)
        )
        symbols = symbols[indexer]
        is_candidate = is_candidate[indexer]
    rule_ids = np.concatenate(lefts), np.concatenate(rights), lengths[n_terminals:]
    return Grammar(n_terminals, *rule_ids), symbols


def _rank_pairs(symbols: np.ndarray, candidate_positions: np.ndarray) -> np.ndarray:
    """Return the rank of the pair starting at each position; more frequent pairs rank higher."""
    keys = symbols.take(candidate_positions).astype(np.int64)
    keys <<= _SYMBOL_BITS
    keys |= symbols[1:].take(candidate_positions)
    keys <<= _POSITION_BITS
    keys |= candidate_positions
    keys.sort()
    counts = np.diff(find_run_offsets(keys >> _POSITION_BITS))

    eligible_pairs = np.flatnonzero(
        counts >= max(MIN_COUNT, counts.max() // _COUNT_FACTOR)
    )
    # Break ties by hash; otherwise an ascending run of ids would merge only one pair per pass.
    sorted_pairs = eligible_pairs[
        np.argsort(
            (counts[eligible_pairs] << _POSITION_BITS)
            | (eligible_pairs * 0x9E377 % MAX_LENGTH)
        )
    ]
    pair_ranks = np.where(counts >= MIN_COUNT, np.int32(_NOT_YET), np.int32(_TOO_RARE))
    pair_ranks[sorted_pairs] = _NOT_YET + 1 + np.arange(len(eligible_pairs))
    ranks = np.full(len(symbols), _TOO_RARE, np.int32)
    keys &= MAX_LENGTH - 1
    ranks[keys] = np.repeat(pair_ranks, counts)
    return ranks


def _select_replacements(
    ranks: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return this pass's replacement positions, their rule ids, and one sample position per rule.

    Overlaps resolve to the more frequent pair, and runs of one symbol have alternate pairs
    replaced. Pairs left with too few occurrences are deferred to a later pass.
    """
    is_selected = ranks > _NOT_YET
    repeat_positions = 1 + np.flatnonzero(is_selected[1:] & (ranks[1:] == ranks[:-1]))
    offsets_in_run = concat_ranges(
        0,
        np.diff(find_run_offsets(repeat_positions - np.arange(len(repeat_positions)))),
    )
    is_selected[repeat_positions[offsets_in_run % 2 == 0]] = False
    is_selected[1:] &= ranks[1:] >= ranks[:-1]
    is_selected[:-1] &= ranks[:-1] >= ranks[1:]

    positions = np.flatnonzero(is_selected)
    selected_ranks = ranks.take(positions).astype(np.intp)
    is_frequent = np.bincount(selected_ranks) >= MIN_COUNT
    frequent_indices = np.flatnonzero(is_frequent.take(selected_ranks))
    positions = positions.take(frequent_indices)
    rule_ids = (np.cumsum(is_frequent) - 1).take(selected_ranks.take(frequent_indices))
    sample_positions = np.empty(np.count_nonzero(is_frequent), np.intp)
    sample_positions[rule_ids] = positions
    return positions, rule_ids, sample_positions
