"""Re-Pair grammar compression of a sequence of token ids (Larsson and Moffat, 2000).

Frequent symbol pairs are repeatedly replaced with new symbols. Each pass replaces a growing batch
of the most frequent pairs, resolving overlaps in favour of the more frequent one. Compressing a
shard therefore takes a few vectorized passes instead of one step per rule.
"""

from dataclasses import dataclass

import numpy as np

from pagewright.llm.ragged import Ragged, lengths_to_offsets
from pagewright.llm.words import GOLDEN_GAMMA

# Storing a rule costs about three symbols, so it saves space from its fourth use.
MIN_PAIR_COUNT = 4

# Maximum number of rules in the first pass, and the factor by which that limit grows per pass.
_FIRST_PASS_RULES, _GROWTH = 512, 8

# Pairs per chunk, sized to fit in the CPU cache.
_CHUNK_SIZE = 2**15


@dataclass(frozen=True)
class Grammar:
    """Symbols below ``n_terminals`` are token ids. Symbol ``n_terminals + r`` is rule ``r``.

    Rule ``r`` expands to ``left[r]`` followed by ``right[r]``, ``lengths[r]`` token ids in total.
    """

    n_terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray

    def symbol_lengths(self) -> np.ndarray:
        """Return the number of token ids each symbol expands to."""
        return np.concatenate([np.ones(self.n_terminals, np.int64), self.lengths])

    def with_rules(self, pairs: np.ndarray) -> "Grammar":
        left = pairs & 0xFFFFFFFF
        right = pairs >> 32
        lengths = self.symbol_lengths()
        return Grammar(
            self.n_terminals,
            np.concatenate([self.left, left]),
            np.concatenate([self.right, right]),
            np.concatenate([self.lengths, lengths[left] + lengths[right]]),
        )

    def expand(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Decode tokens ``[start, stop)`` from ``symbols``, expanding only the rules needed."""
        lengths = self.symbol_lengths()
        token_ids = np.empty(stop - start, "<u4")
        positions = lengths_to_offsets(lengths[symbols])[:-1] - start
        while len(symbols):
            in_range = (positions < len(token_ids)) & (positions + lengths[symbols] > 0)
            is_terminal = symbols < self.n_terminals
            leaves = np.flatnonzero(in_range & is_terminal)
            inner_nodes = np.flatnonzero(in_range & ~is_terminal)
            token_ids[positions[leaves]] = symbols[leaves]
            rules = symbols[inner_nodes] - self.n_terminals
            positions = positions[inner_nodes]
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]])
            positions = np.concatenate([positions, positions + lengths[left]])
        return token_ids

    def expand_all(self, symbols: np.ndarray) -> np.ndarray:
        """Decode a long sequence in full, computing each rule's expansion only once."""
        offsets = lengths_to_offsets(self.symbol_lengths())
        expansions = Ragged(
            self.expand(np.arange(len(offsets) - 1), 0, offsets[-1]), offsets
        )
        return expansions.take(symbols).values


def _adjacent_pairs(symbols: np.ndarray) -> np.ndarray:
    """View each pair of adjacent 32-bit symbols as an int64, with the left one in the low bits."""
    return np.ndarray(max(0, len(symbols) - 1), "<i8", symbols, strides=(4,))


def _frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """Return the pairs that occur at least ``MIN_PAIR_COUNT`` times, most frequent first."""
    sorted_pairs = np.sort(pairs)
    is_frequent = (
        sorted_pairs[MIN_PAIR_COUNT - 1 :] == sorted_pairs[: 1 - MIN_PAIR_COUNT]
    )
    starts, stops = (
        np.flatnonzero(np.diff(is_frequent, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    return sorted_pairs[starts[np.argsort(starts - stops, kind="stable")]]


def _find_pair_occurrences(
    pairs: np.ndarray, selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the positions and ranks of the selected pairs using a direct-mapped hash table.

    On a hash collision, the less frequent pair is skipped.
    """
    bits = len(selected).bit_length() + 4

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (values.view(np.uint64) * GOLDEN_GAMMA >> np.uint64(64 - bits)).view(
            np.int64
        )

    table = np.zeros(2**bits, np.int32)
    table[hash_to_slots(selected)[::-1]] = np.arange(len(selected))[::-1]
    positions, ranks = [], []
    for start in range(0, len(pairs), _CHUNK_SIZE):
        chunk = pairs[start : start + _CHUNK_SIZE].copy()
        candidate_ranks = table.take(hash_to_slots(chunk))
        matches = np.flatnonzero(selected.take(candidate_ranks) == chunk)
        positions.append((matches + start).astype(np.int32))
        ranks.append(candidate_ranks.take(matches))
    return np.concatenate(positions), np.concatenate(ranks)


def _drop_overlaps(
    positions: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter the output of :func:`_find_pair_occurrences` to non-overlapping occurrences."""
    # In a run of identical symbols, keep every other pair.
    repeats = np.flatnonzero((np.diff(positions) == 1) & (np.diff(ranks) == 0)) + 1
    is_run_start = np.diff(repeats, prepend=-1) != 1
    run_offsets = repeats - np.maximum.accumulate(np.where(is_run_start, repeats, 0))
    positions, ranks = (
        np.delete(values, repeats[run_offsets % 2 == 0])
        for values in (positions, ranks)
    )

    overlaps = np.diff(positions) == 1
    drop_mask = np.zeros(len(positions), bool)
    drop_mask[1:] = overlaps & (ranks[1:] > ranks[:-1])
    drop_mask[:-1] |= overlaps & (ranks[:-1] > ranks[1:])
    keep_indices = np.flatnonzero(~drop_mask)
    return positions[keep_indices], ranks[keep_indices]


def _adjacent_pair_positions(symbol_positions: np.ndarray, n_pairs: int) -> np.ndarray:
    """Return the positions of pairs that cover any of the sorted ``symbol_positions``."""
    positions = np.stack([symbol_positions - 1, symbol_positions], axis=1).ravel()
    return positions[(np.diff(positions, prepend=-1) > 0) & (positions < n_pairs)]


def compress(token_ids: np.ndarray) -> tuple[Grammar, np.ndarray]:
    """Compress ``token_ids`` into a grammar and the symbol sequence that encodes them."""
    symbols = token_ids.astype("<i4")
    no_rules = np.zeros(0, np.int64)
    grammar = Grammar(int(symbols.max(initial=0)) + 1, no_rules, no_rules, no_rules)
    max_rules, frontier = _FIRST_PASS_RULES, None
    while True:
        pairs = (
            _adjacent_pairs(symbols)
            if frontier is None
            else _adjacent_pairs(symbols)[frontier]
        )
        if not len(frequent := _frequent_pairs(pairs)):
            return grammar, symbols
        positions, ranks = _find_pair_occurrences(
            pairs, selected := frequent[:max_rules]
        )
        positions, ranks = _drop_overlaps(
            positions if frontier is None else frontier[positions], ranks
        )
        meets_min_count = np.bincount(ranks, minlength=len(selected)) >= MIN_PAIR_COUNT
        replace_mask = meets_min_count[ranks]
        positions = positions[replace_mask]
        rule_ids = np.cumsum(meets_min_count) - 1 + len(grammar.lengths)
        symbols[positions] = grammar.n_terminals + rule_ids[ranks[replace_mask]]
        symbols = np.delete(symbols, positions + 1)
        grammar = grammar.with_rules(selected[meets_min_count])
        if frontier is not None or len(frequent) <= max_rules:
            # All frequent pairs have been processed. New ones can only appear next to new symbols.
            frontier = _adjacent_pair_positions(
                positions - np.arange(len(positions)), len(symbols) - 1
            )
        max_rules = min(_GROWTH * max_rules, len(token_ids))
