"""A minimal perfect hash function for 128-bit keys, using under four bits per key (Limasset et al. 2017).

Each level is a bit array. Keys that hash to a position without a collision set that bit, and colliding keys fall
through to the next level. A key's slot is the rank of its bit, i.e. the number of set bits before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from playlens.llm.arrays import mix64, lengths_to_offsets

_BITS_PER_KEY = 2
_MAX_LEVELS = 100


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash whose level ``i`` is stored in the 64-bit words ``words[levels[i]:levels[i + 1]]``."""

    words: np.ndarray
    levels: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash from distinct ``keys``, given as rows of two unsigned 64-bit integers."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("The keys of a perfect hash must be distinct.")
            n_words = len(keys) * _BITS_PER_KEY // 64 + 1
            positions = _bit_positions(keys, len(levels), n_words)
            is_unique = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        return cls(
            np.concatenate([np.empty(0, np.uint64), *levels]),
            lengths_to_offsets([len(level) for level in levels]),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Map each of the ``n`` known keys to a unique slot in ``[0, n)``. Unknown keys get an arbitrary slot or -1."""
        word_ranks = lengths_to_offsets(np.bitwise_count(self.words))
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(zip(self.levels, self.levels[1:])):
            positions = _bit_positions(keys[pending], level, end - start)
            word_idx = start + positions // 64
            mask = np.uint64(1) << (positions % 64).astype(np.uint64)
            words = self.words[word_idx]
            found = (words & mask) != 0
            slots[pending[found]] = (
                word_ranks[word_idx] + np.bitwise_count(words & (mask - np.uint64(1)))
            )[found]
            pending = pending[~found]
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (
        mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1])
        % np.uint64(64 * n_words)
    ).astype(np.int64)
