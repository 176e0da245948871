"""Order MinHash sketches (Marçais et al. 2019), and the verification of the candidates that they find.

A text is the sequence of its word shingles. Each shingle is labelled with how often it has occurred before, so repeats
count. A sketch holds the few labelled shingles with the least hashes, in the order that they have in the text. Two
texts therefore share a sketch only if they share those shingles and their order, as texts a few edits apart do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from playlens.errors import ParameterError
from playlens.llm.arrays import (
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    iter_chunks,
    concat_ranges,
    find_runs,
)
from playlens.llm.edit_distance import is_within_distance

SKETCH_TYPE = "struct<digest: binary, n_shingles: bigint, buckets: array<bigint>>"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# So many hashes are held at a time, unless a single text has more words.
_HASH_BATCH_SIZE = 1 << 17
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class OrderMinHash:
    """Texts are similar if ``1 - edit distance / longer length`` of their shingle sequences is ``similarity`` or more.

    They become candidates if one of their ``n_sketches`` sketches of ``sketch_shingles`` agrees. With the defaults, a
    pair right at the threshold is missed about once in 5,000 times, and one at 0.9 once in 200 million.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    n_sketches: int = 24
    sketch_shingles: int = 3

    def __post_init__(self) -> None:
        if (
            not 0 < self.similarity <= 1
            or min(self.shingle_words, self.n_sketches, self.sketch_shingles) < 1
        ):
            raise ParameterError(
                f"similarity must be above 0 and at most 1, and the sizes positive, in {self}."
            )

    def budget(self, n_shingles: np.ndarray) -> np.ndarray:
        """How many edits a pair may be apart whose longer text has so many shingles."""
        return (n_shingles * (1 - self.similarity) + _ROUNDING_TOLERANCE).astype(
            np.int64
        )

    def budget_sql(self, n_shingles: str) -> str:
        """The same as a formula."""
        return (
            f"floor({n_shingles} * {1 - self.similarity!r}D + {_ROUNDING_TOLERANCE}D)"
        )

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Each text's shingle hashes in order. Words are lower-cased; a text with too few of them is one shingle."""
        for part in iter_chunks(pc.binary_length(texts).to_numpy(), _HASH_BATCH_SIZE):
            words, offsets = _hash_words(texts[part])
            # Blanks behind each text keep its shingles from reaching into the next.
            padded = np.insert(words, offsets[1:].repeat(self.shingle_words), 0)
            hashes = np.zeros(len(padded) + 1, np.uint64)
            for place in range(self.shingle_words):
                hashes = hashes[:-1] * np.uint64(_HASH_MULTIPLIER) + padded[place:]
            hashes = mix64(hashes)
            starts = offsets[:-1] + self.shingle_words * np.arange(len(offsets) - 1)
            stops = starts + np.maximum(np.diff(offsets) - self.shingle_words + 1, 1)
            yield from (
                hashes[start:stop]
                for start, stop in zip(starts.tolist(), stops.tolist())
            )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Per text, a 128-bit ``digest`` of all its shingles, their number, and a hash of each sketch."""
        factors = mix64(np.arange(1, self.n_sketches + 1, dtype=np.uint64)) | np.uint64(
            1
        )
        chosen = np.zeros(
            (len(texts), self.n_sketches, self.sketch_shingles), np.uint64
        )
        digests, lengths = [], []
        for sketches, shingles in zip(chosen, self.shingles(texts)):
            digests.append(xxhash.xxh3_128_digest(shingles))
            lengths.append(len(shingles))
            tokens = hash_with_occurrence_index(shingles)
            if len(tokens) <= self.sketch_shingles:
                sketches[:, : len(tokens)] = tokens
                continue
            step = max(_HASH_BATCH_SIZE // len(tokens), 1)
            for first in range(0, self.n_sketches, step):
                hashes = factors[first : first + step, None] * tokens
                sketches[first : first + step] = tokens[
                    _bottom_k_indices(hashes, self.sketch_shingles)
                ]
        buckets = factors
        for place in range(self.sketch_shingles):
            buckets = mix64(buckets + chosen[:, :, place])
        lists = pa.ListArray.from_arrays(
            self.n_sketches * np.arange(len(texts) + 1), buckets.view(np.int64).ravel()
        )
        fields = [pa.array(digests, pa.binary()), pa.array(lengths, pa.int64()), lists]
        return pa.StructArray.from_arrays(fields, ["digest", "n_shingles", "buckets"])

    def tokens(self, texts: pa.Array) -> pa.ListArray:
        """Each text's labelled shingles."""
        return pa.array(
            [
                hash_with_occurrence_index(shingles).view(np.int64)
                for shingles in self.shingles(texts)
            ],
            pa.list_(pa.int64()),
        )

    def links(
        self, texts: pa.Array, labels: np.ndarray, asks: np.ndarray, answers: np.ndarray
    ) -> list[tuple]:
        """Pairs of ``labels`` that connect every text that ``asks`` to each similar text that ``answers``.

        Texts with equal labels are connected already, so only enough pairs to connect the rest are aligned. Nor is a
        pair aligned that has too few shingles in common to be similar.
        """
        shingles = list(self.shingles(texts))
        lengths = np.array([len(own) for own in shingles])
        offsets = lengths_to_offsets(lengths)
        tokens = (
            pa.array(
                np.concatenate([hash_with_occurrence_index(own) for own in shingles])
            )
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_held = np.zeros(len(tokens), np.int32)
        labels = labels.copy()
        waiting = answers.copy()
        links = []
        for text in asks.nonzero()[0]:
            waiting[text] = False
            longer = np.maximum(lengths, lengths[text])
            budgets = self.budget(longer)
            is_candidate = (
                waiting
                & (labels != labels[text])
                & (abs(lengths - lengths[text]) <= budgets)
            )
            if not is_candidate.any():
                continue
            own = tokens[offsets[text] : offsets[text + 1]]
            is_held[own] = 1
            is_candidate &= (
                np.add.reduceat(is_held[tokens], offsets[:-1]) >= longer - budgets
            )
            is_held[own] = 0
            for other in is_candidate.nonzero()[0]:
                if labels[other] != labels[text] and is_within_distance(
                    shingles[text], shingles[other], int(budgets[other])
                ):
                    links.append((labels[text], labels[other]))
                    labels[labels == labels[other]] = labels[text]
        return links


def hash_with_occurrence_index(shingles: np.ndarray) -> np.ndarray:
    """A hash of each shingle together with the number of equal ones before it. First occurrences keep their own."""
    in_order = np.sort(shingles)
    if (in_order[1:] != in_order[:-1]).all():
        return shingles
    first, counts = find_runs(in_order)
    occurrences = concat_ranges(np.zeros_like(first), counts).astype(np.uint64)
    tokens = np.empty_like(shingles)
    tokens[shingles.argsort(kind="stable")] = in_order + mix64(
        (in_order | 1) * occurrences
    )
    return tokens


def _bottom_k_indices(hashes: np.ndarray, count: int) -> np.ndarray:
    """Where each row has its ``count`` least values, from left to right. The values are overwritten."""
    rows = np.arange(len(hashes))
    places = np.empty((len(hashes), count), np.int64)
    for place in places.T:
        place[:] = hashes.argmin(axis=1)
        hashes[rows, place] = 2**64 - 1
    places.sort()
    return places


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every lower-cased word between ASCII white space, and the offsets of each text's words."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = np.insert(data, offsets, ord(" "))
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    borders = (is_space[1:] != is_space[:-1]).nonzero()[0]
    before, last = borders[::2], borders[1::2]
    # A polynomial in the bytes: the difference of two running sums, divided by the power that its word starts at.
    powers, inverses = (
        np.full(len(data), pow(_HASH_MULTIPLIER, sign, 2**64), np.uint64).cumprod()
        for sign in (1, -1)
    )
    sums = (powers * (data + np.uint64(1))).cumsum()
    hashes = mix64((sums[last] - sums[before]) * inverses[before])
    return hashes, np.searchsorted(before, offsets + np.arange(len(offsets)))
