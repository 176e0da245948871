"""Tests for the bit-parallel edit distances, checked against a dynamic programming reference."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from playlens.llm.edit_distance import (
    banded_distance,
    best_match,
    is_within_distance,
    build_symbol_masks,
)
from tests.llm.corpus import edit_distance

int_sequences = st.lists(st.integers(0, 3), max_size=80)
hypothesis_settings = settings(deadline=None, database=None, max_examples=200)


@hypothesis_settings
@given(int_sequences.filter(bool), int_sequences)
def test_best_match_equals_substring_edit_distance(pattern, text):
    assert best_match(build_symbol_masks(pattern), len(pattern), text) == edit_distance(
        pattern, text, anywhere=True
    )


@hypothesis_settings
@given(int_sequences, int_sequences, st.integers(0, 30))
def test_banded_distance_is_upper_bound_and_exact_for_wide_band(first, second, slack):
    shorter, longer = sorted((first, second), key=len)
    exact = edit_distance(first, second)
    banded = banded_distance(longer, shorter, slack)
    assert (
        banded == exact
        if exact <= len(longer) - len(shorter) + 2 * slack
        else banded >= exact
    )


@hypothesis_settings
@given(int_sequences, int_sequences)
def test_distance_threshold_is_exact_and_inclusive(first, second):
    distance = edit_distance(first, second)
    assert is_within_distance(np.array(first), np.array(second), distance)
    assert not is_within_distance(np.array(first), np.array(second), distance - 1)


def test_band_widens_for_large_offset():
    shared = random.Random(3).choices(range(1000), k=900)
    first = np.array([-1] * 150 + shared)
    second = np.array(shared + [-2] * 150)
    assert is_within_distance(first, second, 300) and not is_within_distance(
        first, second, 299
    )
