"""Re-Pair grammar compression of one shard of token ids (Larsson and Moffat, 2000).

Frequent pairs of adjacent symbols are repeatedly replaced with new symbols until no frequent pair
remains. The classic algorithm replaces one pair per step. Here each step replaces every occurrence that
is more frequent than its two overlapping neighbours, which takes a few dozen array passes instead of one per rule.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from callfirst.llm.batches import lengths_to_offsets, concat_ranges

MIN_PAIR_FREQUENCY = 4
"""A rule stores three integers and saves one per use, so it needs at least four uses to reduce the size."""

_MERGED = -1


@dataclass(frozen=True)
class Grammar:
    """Token ids compressed into ``symbols``, each either a terminal (one id) or a pair of earlier symbols.

    A symbol ``s`` below ``len(alphabet)`` is the id ``alphabet[s]``. Symbol ``len(alphabet) + r`` is
    ``lefts[r]`` followed by ``rights[r]``, and expands to ``lengths[r]`` ids.
    """

    alphabet: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def __len__(self) -> int:
        return int(self._symbol_bounds[-1])

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only the symbols that overlap this range."""
        offsets = self._symbol_bounds
        stop = len(self) if stop is None else min(stop, len(self))
        if start >= stop:
            return np.empty(0, "<u4")
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.symbols[first:last].astype(np.intp)
        distinct = np.flatnonzero(np.bincount(symbols))
        expansion_offsets = np.zeros(len(self._sizes), np.int64)
        expansion_offsets[distinct] = lengths_to_offsets(self._sizes[distinct])[:-1]
        ids = self._expand(distinct).take(
            concat_ranges(expansion_offsets.take(symbols), self._sizes.take(symbols))
        )
        return ids[start - offsets[first] : stop - offsets[first]]

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        """Expand symbols to ids breadth-first, offsetting each right child by its left sibling's expanded length."""
        offsets = lengths_to_offsets(self._sizes[symbols])
        ids = np.empty(offsets[-1], "<u4")
        positions = offsets[:-1]
        while len(symbols):
            is_terminal = symbols < len(self.alphabet)
            ids[positions[is_terminal]] = self.alphabet[symbols[is_terminal]]
            rules = symbols[~is_terminal] - len(self.alphabet)
            positions = positions[~is_terminal]
            symbols = np.concatenate(
                [self.lefts[rules], self.rights[rules]], dtype=np.intp
            )
            positions = np.concatenate(
                [positions, positions + self._sizes[self.lefts[rules]]]
            )
        return ids

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(len(self.alphabet), np.int64), self.lengths], dtype=np.int64
        )

    @cached_property
    def _symbol_bounds(self) -> np.ndarray:
        return lengths_to_offsets(self._sizes.take(self.symbols))


def compress(ids: np.ndarray, min_uses: int = MIN_PAIR_FREQUENCY) -> Grammar:
    """Compress ``ids`` into a grammar, merging pairs until none can be replaced at least ``min_uses`` times."""
    if min_uses < 2:
        raise ValueError("A rule must be used at least twice.")
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present)
    sequence = (np.cumsum(is_present, dtype=np.int32) - 1).take(ids)
    sizes = np.ones(len(alphabet), np.int64)
    lefts, rights = [sequence[:0]], [sequence[:0]]

    # Left and right symbol positions of every candidate pair, in sequence order.
    # Replacements never increase an existing pair's count, so infrequent pairs are pruned permanently.
    left_pos = np.arange(max(len(ids) - 1, 0))
    right_pos = left_pos + 1
    while len(left_pos):
        first = sequence.take(left_pos)
        second = sequence.take(right_pos)
        overlaps_next = right_pos[:-1] == left_pos[1:]
        pair_ids, counts = _count_pairs(first, second, len(sizes))
        selected = _locally_most_frequent(pair_ids, counts, overlaps_next)
        selected_pairs = pair_ids.take(selected)
        is_frequent = np.bincount(selected_pairs, minlength=len(counts)) >= min_uses
        eligible = np.flatnonzero(is_frequent.take(selected_pairs))
        if not len(eligible):
            break
        selected = selected.take(eligible)
        rule_ids = (np.cumsum(is_frequent) - 1).take(selected_pairs.take(eligible))

        representatives = np.empty(np.count_nonzero(is_frequent), np.intp)
        representatives[rule_ids] = selected
        lefts.append(first[representatives])
        rights.append(second[representatives])
        sequence[left_pos.take(selected)] = len(sizes) + rule_ids
        sequence[right_pos.take(selected)] = _MERGED
        sizes = np.concatenate([sizes, sizes[lefts[-1]] + sizes[rights[-1]]])

        overlapping = selected[np.append(overlaps_next, False).take(selected)]
        left_pos[overlapping + 1] = left_pos.take(overlapping)
        is_candidate = (counts >= min_uses).take(pair_ids)
        is_candidate[selected] = False
        remaining = np.flatnonzero(is_candidate)
        left_pos = left_pos.take(remaining)
        right_pos = right_pos.take(remaining)

    symbols = sequence.take(np.flatnonzero(sequence != _MERGED))
    return Grammar(
        alphabet,
        np.concatenate(lefts),
        np.concatenate(rights),
        sizes[len(alphabet) :],
        symbols,
    )


def _count_pairs(
    first: np.ndarray, second: np.ndarray, symbol_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign an id to each distinct pair. Return the id of each occurrence and the count per id."""
    keys = np.multiply(first, symbol_count, dtype=np.int64)
    keys += second
    position_bits = len(keys).bit_length()
    if (symbol_count**2).bit_length() + position_bits > 63:
        return np.unique(keys, return_inverse=True, return_counts=True)[1:]
    # Sorting keys with their positions packed into the low bits is several times faster than argsort.
    keys <<= position_bits
    keys |= np.arange(len(keys))
    keys.sort()
    positions = keys & ((1 << position_bits) - 1)
    keys >>= position_bits
    counts = np.diff(
        np.flatnonzero(keys[1:] != keys[:-1]), prepend=-1, append=len(keys) - 1
    )
    keys[positions] = np.repeat(np.arange(len(counts)), counts)
    return keys, counts


def _locally_most_frequent(
    pair_ids: np.ndarray, counts: np.ndarray, overlaps_next: np.ndarray
) -> np.ndarray:
    """Return indices of pairs more frequent than those they overlap. Break ties by hash so repeats shrink evenly."""
    # In a run of identical symbols only every other pair can be replaced, so count only those.
    in_run = np.flatnonzero(overlaps_next & (pair_ids[1:] == pair_ids[:-1])) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(in_run, prepend=-1) > 1, in_run, 0)
    )
    skipped = in_run[(in_run - run_starts) % 2 == 0]
    usable_counts = counts - np.bincount(pair_ids[skipped], minlength=len(counts))
    rank = (
        usable_counts << 32 | np.arange(len(counts)) * 0x9E3779B1 & 0xFFFFFFFF
    ).take(pair_ids)
    rank[skipped] = 0
    is_local_max = np.ones(len(pair_ids), bool)
    is_local_max[skipped] = False
    outranks_next = rank[:-1] > rank[1:]
    is_local_max[:-1] &= outranks_next | ~overlaps_next
    is_local_max[1:] &= ~(outranks_next & overlaps_next)
    return np.flatnonzero(is_local_max)
