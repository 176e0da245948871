"""Tests that samples have exact sizes, match a sort by sampling hash, and are independent of partitioning."""

import math

import pytest
from pyspark.sql import functions as F

from playlens.features.training_rows import training_rows
from playlens.functions.chance import sampling_hash
from playlens.operators import sampling
from playlens.operators.sampling import ClassCounts, HashSampler, count_classes
from playlens.plans import sampling as jobs
from playlens.sources.schemas import ID_COLUMNS, LABEL
from playlens.sources.tables import read_table
from tests.helpers import assert_same_rows, values


def make_labeled_reviews(spark, positive, negative, unlabeled=3):
    label_expr = f"CASE WHEN id < {positive} THEN true WHEN id < {positive + negative} THEN false END AS {LABEL}"
    return spark.range(positive + negative + unlabeled).selectExpr(
        "id AS review_id", label_expr
    )


def reference_sample(df, size):
    return df.orderBy(sampling_hash("review_id", 1, "test")).limit(size)


@pytest.mark.parametrize("size", [0, 1, 4321, 9999, 10_000, 20_000])
def test_uniform_sample_selects_lowest_hashes(spark, size):
    df = make_labeled_reviews(spark, 7000, 3000)
    sample = HashSampler(df.repartition(5), 1, "test").uniform(size)
    assert_same_rows(df.filter(sample.is_drawn), reference_sample(df.dropna(), size))
    assert sample.after == count_classes(df.filter(sample.is_drawn))


def test_oversized_bins_are_split_in_later_passes(spark, monkeypatch):
    monkeypatch.setattr(sampling, "_FIRST_PASS_BITS", 2)
    monkeypatch.setattr(sampling, "_LATER_PASS_BITS", 3)
    df = make_labeled_reviews(spark, 7000, 3000)
    sampled_df = df.filter(
        HashSampler(df, 1, "test").by_class(ClassCounts(1234, 2345)).is_drawn
    )
    expected = reference_sample(df.filter(LABEL), 1234).union(
        reference_sample(df.filter(f"NOT {LABEL}"), 2345)
    )
    assert_same_rows(sampled_df, expected)


@pytest.mark.parametrize(
    ("positive", "negative", "cap", "size"),
    [(7, 3, None, 3), (3, 7, 2, 2), (5, 5, 9, 5), (5, 0, None, 0), (0, 0, 1, 0)],
)
def test_balanced_sample_sizes(spark, positive, negative, cap, size):
    df = make_labeled_reviews(spark, positive, negative)
    sampled_df = df.filter(HashSampler(df, 1, "test").balanced(cap).is_drawn)
    assert values(sampled_df, LABEL) == [True] * size + [False] * size


def test_stratified_sample_sizes(spark):
    df = make_labeled_reviews(spark, 13_333, 6667)
    assert count_classes(
        df.filter(HashSampler(df, 1, "test").stratified(15_000).is_drawn)
    ) == ClassCounts(9999, 5001)


@pytest.mark.parametrize(
    ("positive", "negative", "n_kept"), [(4, 4, 8), (4, 0, 0), (0, 0, 0)]
)
def test_downsampling_handles_balanced_and_empty_classes(
    spark, positive, negative, n_kept
):
    assert (
        sampling.downsample_majority_class(
            make_labeled_reviews(spark, positive, negative), 1
        ).count()
        == n_kept
    )


def test_training_table_is_balanced_within_candidate_pool(spark):
    df = make_labeled_reviews(spark, 9500, 500).withColumn("hours", F.lit(1.0))
    pool_df = (
        df.dropna().orderBy(sampling_hash("review_id", 42, "training")).limit(3 * 400)
    )
    class_size = count_classes(pool_df).negative

    sampled_df = training_rows(df, max_rows=400)

    assert sampled_df.columns == ["review_id", "hours", LABEL]
    assert (
        count_classes(sampled_df) == ClassCounts(class_size, class_size)
        and class_size < 200
    )
    assert sampled_df.join(pool_df, "review_id", "anti").isEmpty()
    assert 0 < sum(row[LABEL] for row in sampled_df.take(20)) < 20


@pytest.fixture(scope="module")
def reviews(spark, odd_tables):
    return read_table(spark, odd_tables, "reviews").select(*ID_COLUMNS, LABEL)


def assert_unbiased_sample(sample_df, population_df):
    """Assert that the sample is a subset of the population, with about half its IDs at or below the median."""
    assert sample_df.exceptAll(population_df).isEmpty()
    (median_id,) = population_df.approxQuantile("review_id", [0.5], 0)
    size, lower_fraction = sample_df.selectExpr(
        "count(*)", f"avg(int(review_id <= {median_id}))"
    ).first()
    assert abs(lower_fraction - 0.5) < 2.5 / math.sqrt(size)


def test_sampling_jobs_return_unbiased_samples_of_expected_size(
    spark, odd_tables, reviews
):
    counts = count_classes(reviews)
    n_positive = 400 * counts.positive // counts.total
    capped = jobs.sample_capped(spark, odd_tables, 400)
    stratified = jobs.sample_stratified(spark, odd_tables, 400)
    balanced = jobs.sample_balanced(spark, odd_tables)
    downsampled = jobs.approx_balanced_sample(spark, odd_tables)

    assert capped.count() == 400
    assert count_classes(stratified) == ClassCounts(n_positive, 400 - n_positive)
    assert count_classes(balanced) == ClassCounts(counts.negative, counts.negative)
    assert count_classes(downsampled).negative == counts.negative
    assert abs(count_classes(downsampled).positive - counts.negative) < 5 * math.sqrt(
        counts.negative
    )
    for sample_df in (capped, stratified, balanced, downsampled):
        assert_unbiased_sample(sample_df, sampling.filter_labeled(reviews))


@pytest.mark.parametrize("max_rows", [100, 2000])
def test_evaluation_split(spark, odd_tables, reviews, max_rows):
    split_df = jobs.split_evaluation_rows(spark, odd_tables, max_rows)
    assert_same_rows(split_df.drop("for_evaluation"), sampling.filter_labeled(reviews))
    assert split_df.filter("for_evaluation").count() == min(
        max_rows, split_df.count() // 3
    )


def test_shuffle_reviews_assigns_row_numbers_in_hash_order(spark, odd_tables, reviews):
    sorted_rows = reviews.orderBy(sampling_hash("review_id", 42, "order")).collect()
    shuffled_rows = jobs.shuffle_reviews(spark, odd_tables).orderBy("row_no").collect()
    assert [tuple(row) for row in shuffled_rows] == [
        (*row, row_no) for row_no, row in enumerate(sorted_rows)
    ]
