"""Suffix array and longest common prefix (LCP) array construction in linear memory."""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import run_start_mask

_COMPARISON_BATCH_SIZE = 1 << 20


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order. The last symbol must be a unique sentinel.

    Uses Larsson-Sadakane prefix doubling: each pass sorts only the suffixes that are still tied. In typical prose, few
    remain after the second pass.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(tied):
        sort_indices = np.argsort(keys)
        suffixes[tied] = suffixes[tied[sort_indices]]
        is_group_start = run_start_mask(keys[sort_indices])
        rank[suffixes[tied]] = tied[is_group_start][np.cumsum(is_group_start) - 1]
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = rank[suffixes[tied]] * size + rank[suffixes[tied] + prefix_length]
        prefix_length *= 2
    return suffixes


def lcp_array(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each suffix in ``suffixes`` and its predecessor.

    If the same symbol precedes both suffixes, the LCP is one less than at the previous text position. Only the
    remaining, irreducible values need a comparison, and they sum to O(n log n) (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    positions = np.arange(len(symbols))
    predecessors = np.empty_like(suffixes)
    predecessors[suffixes] = np.roll(suffixes, 1)
    has_zero_lcp = (symbols != symbols[predecessors]) | (predecessors == positions)
    irreducible = np.flatnonzero(
        ~has_zero_lcp & (symbols[positions - 1] != symbols[predecessors - 1])
    )
    match_ends = np.where(has_zero_lcp, positions, 0)
    match_ends[irreducible] = irreducible + _match_lengths(
        symbols, irreducible, predecessors[irreducible]
    )
    return (np.maximum.accumulate(match_ends) - positions)[suffixes]


def _match_lengths(
    symbols: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of distinct start positions, comparing windows of doubling width."""
    lengths, active, width = (
        np.zeros(len(left_starts), np.int64),
        np.arange(len(left_starts)),
        2,
    )
    while len(active):
        window = lengths[active, None] + np.arange(width)
        left, right = (
            symbols.take(starts[active, None] + window, mode="clip")
            for starts in (left_starts, right_starts)
        )
        matches = left == right
        is_full_match = matches.all(axis=1)
        lengths[active] += np.where(is_full_match, width, matches.argmin(axis=1))
        active = active[is_full_match]
        width = min(2 * width, 1 + _COMPARISON_BATCH_SIZE // (1 + len(active)))
    return lengths
