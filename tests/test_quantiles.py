"""Tests for quantiles and medians against reference values computed from the fully sorted data."""

import math

import numpy as np
import pandas as pd
import pytest

from playlens.operators import quantiles
from playlens.operators.lookup import WEIGHT_COLUMN, LookupTable
from playlens.operators.medians import with_median
from tests.helpers import assert_rank_within, get_physical_plan

RNG = np.random.default_rng(5)
DISTRIBUTIONS = {
    "long_tail": RNG.lognormal(3, 2, 1000),
    "ties": RNG.integers(0, 3, 1000).astype(float),
    "both_signs": RNG.normal(0, 1e-3, 1000),
    "neighbors": 1 + RNG.permutation(1000) * 2.0**-52,
    "clusters_within_clusters": 1 + 2.0 ** -RNG.integers(14, 52, 1000),
    "two_far_halves": np.repeat([-1e300, 1e300], 500) * RNG.uniform(1, 1.0001, 1000),
    "constant": np.full(1000, 0.1),
    "zeros": np.tile([0.0, -0.0, 1e-300, -1e-300], 250),
}
QUANTILES = [0, 0.2, 0.5, 0.8, 1]


def assert_quantiles(actual, columns, tolerance=1e-15):
    for name, column in columns.items():
        assert actual[name].n_values == len(column)
        expected = np.quantile(column, QUANTILES)
        np.testing.assert_allclose(
            actual[name].values, expected, tolerance, 1e-15 * abs(column).max()
        )


def test_column_quantiles_are_exact(spark):
    df = spark.createDataFrame(pd.DataFrame(DISTRIBUTIONS))
    assert_quantiles(
        quantiles.column_quantiles(df, list(DISTRIBUTIONS), QUANTILES), DISTRIBUTIONS
    )


def test_dense_bins_are_refined_in_additional_passes(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "NARROWING_BINS", 64)
    df = spark.createDataFrame(pd.DataFrame(DISTRIBUTIONS))
    assert_quantiles(
        quantiles.column_quantiles(df, list(DISTRIBUTIONS), QUANTILES), DISTRIBUTIONS
    )


@pytest.mark.parametrize("rank_error", [0.2, 0.01])
def test_approximate_quantiles_are_within_rank_error(spark, rank_error):
    df = spark.createDataFrame(pd.DataFrame(DISTRIBUTIONS))
    for name, actual in quantiles.column_quantiles(
        df, list(DISTRIBUTIONS), QUANTILES, rank_error=rank_error
    ).items():
        for quantile, estimate in zip(QUANTILES, actual.values):
            assert_rank_within(estimate, DISTRIBUTIONS[name], quantile, rank_error)


def test_nulls_and_nans_are_ignored(spark):
    df = spark.createDataFrame(
        [(x, None) for x in (1.0, 2.0, 3.0, 10.0, None, math.nan)],
        "some double, none bigint",
    )
    actual = quantiles.column_quantiles(df, ["some", "none"], [0.2, 0.5, 0.8])
    assert actual["some"].n_values == 4
    assert actual["some"].values == pytest.approx((1.6, 2.5, 5.8))
    assert actual["none"] == quantiles.ColumnQuantiles(0, (None, None, None))


@pytest.mark.parametrize("is_large", [False, True])
def test_weighted_quantiles_match_repeated_rows(spark, request, is_large):
    if is_large:
        request.getfixturevalue("nothing_fits_in_memory")
    weights = RNG.integers(1, 50, 1000)
    table = LookupTable.measure(
        spark.createDataFrame(
            pd.DataFrame({"id": range(1000), WEIGHT_COLUMN: weights, **DISTRIBUTIONS})
        ),
        "id",
    )
    repeated = {
        name: np.repeat(column, weights) for name, column in DISTRIBUTIONS.items()
    }
    assert_quantiles(
        quantiles.weighted_quantiles(table, list(DISTRIBUTIONS), QUANTILES),
        repeated,
        1e-12,
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_group_medians_are_exact(spark, request, is_large):
    if is_large:
        request.getfixturevalue("nothing_fits_in_memory")
    groups = [
        *DISTRIBUTIONS.values(),
        *(column[:-1] for column in DISTRIBUTIONS.values()),
        [4.0],
        [1.0, 1.00001],
    ]
    pairs = [
        (key, float(value))
        for key, group in enumerate(groups)
        for value in (*group, math.nan)
    ]
    df = spark.createDataFrame(
        [*pairs, (-1, None), (None, 1.0)], "id bigint, hours double"
    )

    actual = dict(
        with_median(
            df.select("id").dropna().distinct(), df, "id", "hours"
        ).rows.collect()
    )

    assert actual.pop(-1) is None
    for key, group in enumerate(groups):
        assert actual[key] == pytest.approx(
            np.median(group), rel=0, abs=2**-52 * np.abs(group).max()
        ), key


def test_power_of_two_bins_are_grouped_by_hash_without_collisions(
    spark, monkeypatch, capsys
):
    df = spark.range(-40, 41).selectExpr("sign(id) * pow(2, abs(id)) AS value")
    plans, to_arrow = [], type(df).toArrow
    monkeypatch.setattr(
        type(df),
        "toArrow",
        lambda bins: plans.append(get_physical_plan(bins, capsys)) or to_arrow(bins),
    )
    actual = quantiles.column_quantiles(df, ["value"], [0.25, 0.5, 0.75])["value"]
    assert (actual.n_values, actual.values) == (81, (-(2.0**20), 0.0, 2.0**20))
    assert len(plans) == 1 and "xxhash64" in plans[0]
