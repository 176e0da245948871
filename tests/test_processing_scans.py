"""Tests that the data processing job counts rows without extra scans and presamples large stages for training."""

import pytest
from pyspark.sql import functions as F

from playlens.features.activity import filter_active_users
from playlens.features.training_rows import ReviewProfile, TrainingSample, training_rows
from playlens.functions.chance import sampling_hash
from playlens.operators.sampling import ClassCounts, presample
from playlens.plans.training import run_data_processing
from playlens.plans.training_run import DATA_STAGES, TrainingRun
from playlens.sources.schemas import LABEL
from playlens.sources.scratch import materialize
from tests.helpers import assert_same_rows, count_rows_read, make_input_table, values

N_ROWS = 60_000


def enriched_rows(spark, review_id_expr="id"):
    """Build enriched reviews in which one in eleven labels and one in seven playtime categories are null."""
    label = f"IF(id % 11 = 0, NULL, id % 10 > 0) AS {LABEL}"
    category = "array(NULL, 'long', 'long', 'long', 'short', 'nan', 'nan')[int(id % 7)] AS playtime_category"
    columns = (
        f"{review_id_expr} AS review_id",
        "double(id) AS hours",
        "id AS user_total_games",
        label,
        category,
    )
    return materialize(spark.range(N_ROWS).selectExpr(*columns))


def test_sampling_scans_large_table_twice(spark):
    enriched = enriched_rows(spark)
    assert (
        2 * N_ROWS
        <= count_rows_read(spark, lambda: training_rows(enriched, 400).collect())
        < 2.5 * N_ROWS
    )


@pytest.mark.parametrize(
    ("review_id", "max_rows"),
    [
        ("id", 400),
        ("id", 0),
        ("id DIV 2", 400),
        ("id % 3", 400),
        ("IF(id % 5 = 0, NULL, id)", 400),
    ],
)
def test_presampling_matches_sampling_full_table(spark, review_id, max_rows):
    enriched = enriched_rows(spark, review_id)
    assert_same_rows(
        training_rows(enriched, max_rows),
        TrainingSample.of(enriched, max_rows).rows(enriched),
    )


def test_undersized_presample_falls_back_to_full_table(spark):
    high_hash_df = (
        enriched_rows(spark)
        .withColumn(LABEL, F.lit(True))
        .filter(sampling_hash("review_id", 1, "test") > 0)
    )
    assert presample(high_hash_df, 100, high_hash_df.count(), 1, "test") is high_hash_df


def test_profile_counts_rows_with_null_label_or_category(spark):
    rows = [
        (1, True, "short"),
        (1, True, None),
        (2, None, "long"),
        (3, None, "long"),
        (4, False, "nan"),
    ]
    reviews = spark.createDataFrame(
        rows, f"review_id bigint, {LABEL} boolean, playtime_category string"
    )
    assert ReviewProfile.of(reviews) == ReviewProfile(
        5, ClassCounts(2, 1), ["long", "nan", "short"]
    )
    assert ReviewProfile.of(reviews.drop("playtime_category")) == ReviewProfile(
        5, ClassCounts(2, 1), []
    )
    assert ReviewProfile.of(reviews.limit(0)) == ReviewProfile(0, ClassCounts(0, 0), [])


def test_null_user_id_is_counted_but_not_an_active_user_or_hot_key(
    spark, nothing_fits_in_memory
):
    users, active_reviews = filter_active_users(
        make_input_table(spark, "reviews", user_id=[None] * 20 + [1] * 5 + [2] * 4), 5
    )
    assert [
        users.totals[name] for name in ("n_raw", "size", "weight", "max_weight")
    ] == [29, 1, 5, 5]
    assert values(active_reviews, "user_id") == [1] * 5


def test_report_does_not_rescan_raw_or_enriched_reviews(spark, odd_tables):
    reports = []
    total_rows_read = count_rows_read(
        spark, lambda: reports.append(run_data_processing(spark, odd_tables))
    )
    run = TrainingRun(spark, odd_tables)
    stage_rows_read = count_rows_read(
        spark, lambda: [run.rebuild(name) for name in DATA_STAGES]
    )
    counts = reports[0].first()
    assert (
        total_rows_read - stage_rows_read
        < 1.5 * counts.filtered_reviews + counts.raw_games + counts.training_rows
    )


def test_report_counts_are_zero_for_empty_tables(spark, empty_tables):
    assert set(run_data_processing(spark, empty_tables).first()) == {0}
