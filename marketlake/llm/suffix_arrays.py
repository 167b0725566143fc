"""Suffix, LCP and longest-previous-factor arrays for a single task's bucket of text segments.

The segments are concatenated in `text`. `remaining_bytes` holds the distance from each position to the
end of its segment. Suffixes end there, so matches never cross a segment boundary.
"""

import numpy as np

from marketlake.llm.grams import uint64_windows
from marketlake.llm.workers import run_start_mask


def suffix_array(text: bytes, remaining_bytes: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the tied suffixes in each round."""
    prefix_length = 7
    key_bytes = np.minimum(remaining_bytes, prefix_length).astype(np.uint64)
    unused_bits = np.uint64(64) - key_bytes * np.uint64(8)
    keys = uint64_windows(text, ">")[:-1] >> unused_bits << unused_bits | key_bytes
    suffixes = np.arange(len(text))
    slots = np.arange(len(text))
    rank = np.zeros(len(text) + 1, np.int64)
    tied = suffixes
    while len(slots):
        key_order = np.argsort(keys)
        tied = tied[key_order]
        is_run_start = run_start_mask(keys[key_order])
        suffixes[slots] = tied
        rank[tied] = np.maximum.accumulate(slots * is_run_start) + 1
        is_unresolved = ~(is_run_start & np.roll(is_run_start, -1)) & (
            remaining_bytes[tied] >= prefix_length
        )
        slots = slots[is_unresolved]
        tied = tied[is_unresolved]
        keys = rank[tied] << 32 | rank[tied + prefix_length] * (
            remaining_bytes[tied] > prefix_length
        )
        prefix_length *= 2
    return suffixes


def lcp_array(
    text: bytes, remaining_bytes: np.ndarray, suffixes: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of each sorted suffix and its predecessor.

    `suffixes` may be a subset of the suffix array. If the two suffixes starting one byte earlier are also
    adjacent and share their first byte, the LCP is theirs minus one. Only the remaining pairs are compared.
    """
    data = np.frombuffer(text, np.uint8)
    predecessors = np.full(len(text), -1)
    predecessors[suffixes[1:]] = suffixes[:-1]
    positions = np.flatnonzero(predecessors >= 0)
    prev_positions = predecessors[positions]
    needs_comparison = run_start_mask(
        positions - np.arange(len(positions))
    ) | run_start_mask(positions - prev_positions)
    needs_comparison |= (data[positions - 1] != data[prev_positions - 1]) | (
        np.minimum(remaining_bytes[positions - 1], remaining_bytes[prev_positions - 1])
        == 1
    )
    match_ends = positions[needs_comparison] + _common_prefix(
        text,
        remaining_bytes,
        positions[needs_comparison],
        prev_positions[needs_comparison],
    )
    lcp = np.zeros(len(text), np.int64)
    lcp[positions] = match_ends[np.cumsum(needs_comparison) - 1] - positions
    return lcp[suffixes]


def longest_previous_factor(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the length of each sorted suffix's longest match at an earlier position, or 0 if below `min_length`.

    That match is with the nearest smaller position before or after it in suffix order (Crochemore and
    Ilie, 2008). Negate the positions to get the longest match at a later position instead.
    """
    before = _match_with_previous_smaller(positions, lcp, min_length)
    after = _match_with_previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], min_length
    )
    return np.maximum(before, after[::-1])


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's minimum LCP back to the previous smaller position, using vectorized pointer jumping."""
    candidates = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[positions[candidates[active]] > positions[active]]):
        skipped = candidates[active]
        match_lengths[active], candidates[active] = (
            np.minimum(match_lengths[active], match_lengths[skipped]),
            candidates[skipped],
        )
        active = active[match_lengths[active] >= min_length]
    return np.where(match_lengths >= min_length, match_lengths, 0)


def _common_prefix(
    text: bytes, remaining_bytes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    words = uint64_windows(text)
    max_lengths = np.minimum(remaining_bytes[left], remaining_bytes[right])
    match_lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    while len(active):
        diff_bits = (
            words[left[active] + match_lengths[active]]
            ^ words[right[active] + match_lengths[active]]
        )
        match_lengths[active] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        )
        active = active[
            (diff_bits == 0) & (match_lengths[active] < max_lengths[active])
        ]
    return np.minimum(match_lengths, max_lengths)
