"""Bit-parallel edit distance for integer sequences, using Python integers as bit vectors for DP matrix columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

_INITIAL_BAND_SLACK = 16


def build_symbol_masks(pattern: Sequence[int]) -> dict[int, int]:
    """Map each symbol in ``pattern`` to a bitmask of the positions where it occurs."""
    masks = {}
    for position, symbol in enumerate(pattern):
        masks[symbol] = masks.get(symbol, 0) | 1 << position
    return masks


def best_match(
    masks: Mapping[int, int], pattern_length: int, text: Sequence[int]
) -> int:
    """Return the minimum edit distance between a pattern and any substring of ``text`` (Myers 1999)."""
    full_mask = (1 << pattern_length) - 1
    last_bit = 1 << (pattern_length - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = pattern_length
    min_distance = distance
    for symbol in text:
        match_mask = masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += bool(horiz_pos & last_bit) - bool(horiz_neg & last_bit)
        min_distance = min(min_distance, distance)
        horiz_pos = horiz_pos << 1
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = diag_zero & horiz_pos & full_mask
    return min_distance


def banded_distance(longer: Sequence[int], shorter: Sequence[int], slack: int) -> int:
    """Return the best alignment cost in a band extending ``slack`` diagonals beyond the start and end diagonals.

    The result is an upper bound on the edit distance, and is exact when that distance is at most the length difference
    plus twice the slack. The bit vectors slide diagonally with the band (Hyyrö 2003).
    """
    distance = len(longer) - len(shorter)
    width = distance + 2 * slack + 1
    band_mask = (1 << width) - 1
    final_diagonal = 1 << (distance + slack)
    vert_pos = band_mask >> slack << slack
    vert_neg = 0
    # Maps each symbol to a base position in the longer sequence and a bitmask of its occurrences from that position.
    symbol_masks: dict[int, tuple[int, int]] = {}

    def add_to_band(position: int, band_start: int) -> None:
        base, bits = symbol_masks.get(longer[position], (position, 0))
        if base < band_start:
            base, bits = band_start, bits >> (band_start - base)
        symbol_masks[longer[position]] = base, bits | 1 << (position - base)

    for position in range(min(width - slack - 1, len(longer))):
        add_to_band(position, 0)
    for band_start, symbol in enumerate(shorter, -slack):
        if band_start + width <= len(longer):
            add_to_band(band_start + width - 1, band_start)
        base, bits = symbol_masks.get(symbol, (band_start, 0))
        match_mask = (
            bits << (base - band_start)
            if base > band_start
            else bits >> (band_start - base)
        )
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        horiz_pos = vert_neg | (band_mask ^ (diag_zero | vert_pos))
        distance += not diag_zero & final_diagonal
        vert_pos = (diag_zero & vert_pos) | (band_mask ^ (diag_zero >> 1 | horiz_pos))
        vert_neg = (diag_zero >> 1) & horiz_pos
    return distance


def is_within_distance(
    first: np.ndarray, second: np.ndarray, max_distance: int
) -> bool:
    """Return whether the edit distance is at most ``max_distance``, widening the band until the result is certain."""
    shorter, longer = sorted((first, second), key=len)
    remaining_edits = max_distance - (len(longer) - len(shorter))
    if remaining_edits < 0:
        return False
    # From each end, try the Hamming distance as a fast path, then strip the common prefix or suffix.
    for _ in range(2):
        mismatches = np.append(longer[: len(shorter)] != shorter, True)
        if mismatches.sum() - 1 <= remaining_edits:
            return True
        shorter = shorter[mismatches.argmax() :][::-1]
        longer = longer[mismatches.argmax() :][::-1]
    shorter = shorter.tolist()
    longer = longer.tolist()
    slack = _INITIAL_BAND_SLACK
    while (
        banded_distance(longer, shorter, min(slack, remaining_edits // 2))
        > max_distance
    ):
        if slack >= remaining_edits // 2:
            return False
        slack *= 8
    return True
