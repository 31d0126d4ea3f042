"""Re-Pair grammar compression (Larsson and Moffat, 2000) for the token ids of one shard.

Frequent pairs of adjacent symbols are repeatedly replaced by new symbols. Instead of one pair per pass, each pass
replaces every pair that is more frequent than both pairs it overlaps, provided the savings cover the cost of a rule.
Pair counts are exact, and passes continue until no pair is frequent enough for a rule.
"""

from typing import NamedTuple

import numpy as np

from porchlight.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_bounds,
    concat_ranges,
    run_bounds,
)

# A rule costs three integers to store and saves one per use.
MIN_PAIR_FREQUENCY = 4


class Grammar(NamedTuple):
    """A Re-Pair grammar. Symbols below ``first_rule`` are token ids; ``first_rule + r`` is ``(left[r], right[r])``.

    ``lengths[r]`` is the number of ids that rule ``r`` expands to, and ``sequence`` expands to the whole shard.
    """

    first_rule: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decompress the token ids in ``[start, stop)``, expanding only the rules that overlap this range."""
        sizes = np.concatenate(
            [np.ones(self.first_rule, np.int32), self.lengths.astype(np.int32)]
        )
        bounds = lengths_to_bounds(sizes[self.sequence])
        token_ids = np.empty(max(min(stop, bounds[-1]) - start, 0), np.uint32)
        first = np.searchsorted(bounds, start, "right") - 1
        last = np.searchsorted(bounds[:-1], stop)
        symbols = self.sequence[first:last]
        offsets = bounds[first:last] - start
        while len(symbols):
            if start > bounds[first] or stop < bounds[last]:
                in_range = np.flatnonzero(
                    (offsets < len(token_ids)) & (offsets + sizes[symbols] > 0)
                )
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            is_rule = symbols >= self.first_rule
            terminals = np.flatnonzero(~is_rule)
            nonterminals = np.flatnonzero(is_rule)
            token_ids[offsets[terminals]] = symbols[terminals]
            rules = symbols[nonterminals] - self.first_rule
            offsets = offsets[nonterminals]
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]])
            offsets = np.concatenate([offsets, offsets + sizes[left]])
        return token_ids


def compress(token_ids: np.ndarray) -> Grammar:
    """Build a grammar in whose sequence no pair has :data:`MIN_PAIR_FREQUENCY` non-overlapping occurrences."""
    symbols = token_ids.astype(np.uint32)
    first_rule = int(symbols.max(initial=0)) + 1
    left = symbols[:0]
    right = symbols[:0]
    sizes = np.ones(first_rule, np.uint32)
    # A symbol keeps the position of its first token. Track both symbols of each active pair and their positions.
    pair_left, pair_right = symbols[:-1].copy(), symbols[1:].copy()
    positions = np.arange(len(symbols), dtype=np.uint32)
    left_pos, right_pos = positions[:-1].copy(), positions[1:]
    keep_mask = np.ones(len(symbols), bool)
    while len(left_pos) >= MIN_PAIR_FREQUENCY:
        overlaps_next = right_pos[:-1] == left_pos[1:]
        pairs = pair_left * np.uint64(len(sizes))
        pairs += pair_right
        selected, rules, examples, is_active = _select_pairs(pairs, overlaps_next)
        rules += len(sizes)
        symbols[left_pos[selected]], keep_mask[right_pos[selected]] = rules, False
        left = np.concatenate([left, pair_left[examples]])
        right = np.concatenate([right, pair_right[examples]])
        sizes = np.concatenate(
            [sizes, sizes[pair_left[examples]] + sizes[pair_right[examples]]]
        )
        with_prev = np.flatnonzero(np.append(False, overlaps_next)[selected])
        pair_right[selected[with_prev] - 1] = rules[with_prev]
        with_next = np.flatnonzero(np.append(overlaps_next, False)[selected])
        selected = selected[with_next]
        pair_left[1:][selected], left_pos[1:][selected] = (
            rules[with_next],
            left_pos[selected],
        )
        active = np.flatnonzero(is_active)
        pair_left, pair_right, left_pos, right_pos = (
            arr.take(active) for arr in (pair_left, pair_right, left_pos, right_pos)
        )
    return Grammar(
        first_rule, left, right, sizes[first_rule:], symbols.compress(keep_mask)
    )


def _select_pairs(
    pairs: np.ndarray, overlaps_next: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Select non-overlapping pairs to replace. Return their indices and rules, an example per rule, and an active mask.

    ``overlaps_next`` marks pairs that share a symbol with the next pair. An infrequent pair is deactivated permanently:
    however its symbols are merged later, the pair at that boundary can only become less frequent.
    """
    codes, counts = _factorize_with_counts(pairs)
    # A run of one symbol is paired from the left, so every second pair in it overlaps and is not counted.
    repeats = np.flatnonzero(overlaps_next & (pairs[1:] == pairs[:-1])) + 1
    run_lengths = np.diff(run_bounds(repeats - np.arange(len(repeats))))
    overlapping = repeats[
        concat_ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 0
    ]
    np.subtract.at(counts, codes[overlapping], 1)

    # Break ties by a hash of the pair, so repeated passages are parsed identically and the top pair wins everywhere.
    tiebreakers = np.arange(len(counts), dtype=np.uint32) * np.uint32(
        HASH_MULTIPLIER >> np.uint64(32)
    )
    priority = (counts << 32 | tiebreakers).take(codes)
    is_active = priority >= MIN_PAIR_FREQUENCY << 32
    priority[overlapping] = 0
    is_local_max = priority >= MIN_PAIR_FREQUENCY << 32
    is_increasing = priority[1:] > priority[:-1]
    is_local_max[1:] &= is_increasing | ~overlaps_next
    is_local_max[:-1] &= ~(is_increasing & overlaps_next)
    selected = np.flatnonzero(is_local_max)
    codes = codes[selected]

    frequent_codes = np.flatnonzero(np.bincount(codes) >= MIN_PAIR_FREQUENCY)
    rule_by_code = np.full(len(counts), -1, np.int32)
    rule_by_code[frequent_codes] = np.arange(len(frequent_codes))
    rules = rule_by_code[codes]
    with_rule = np.flatnonzero(rules >= 0)
    selected = selected[with_rule]
    rules = rules[with_rule]
    examples = np.empty(len(frequent_codes), np.int64)
    examples[rules] = selected
    is_active[selected] = False
    return selected, rules, examples, is_active


def _factorize_with_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's index among the sorted distinct values, and the count of each distinct value."""
    index_bits = len(values).bit_length()
    if int(values.max()).bit_length() + index_bits > 64:
        return np.unique(values, return_inverse=True, return_counts=True)[1:]
    # Sorting values with their indices packed into the low bits is several times faster than argsort.
    packed = values << np.uint64(index_bits)
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    bounds = run_bounds(packed >> np.uint64(index_bits))
    packed &= np.uint64((1 << index_bits) - 1)
    codes = np.empty(len(values), np.uint32)
    counts = np.diff(bounds)
    codes[packed.view(np.int64)] = np.repeat(
        np.arange(len(counts), dtype=np.uint32), counts
    )
    return codes, counts
