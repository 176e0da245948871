"""Test that reviews are bucketed and enriched without a shuffle when the user table is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from playlens.operators import lookup
from playlens.operators.lookup import WEIGHT_COLUMN, LookupTable
from playlens.plans import features, features_sql, training
from playlens.plans.training_run import TrainingRun
from playlens.session import BROADCAST_BYTES, settings
from playlens.sources.buckets import BucketSpec
from playlens.sources.stages import (
    patch_stage,
    read_bucket_spec,
    read_stage,
    write_stage,
)
from tests import odd_rows
from tests.helpers import (
    assert_matches_sql,
    get_physical_plan,
    count_shuffled_rows,
    values,
    write_tables,
)

N_REVIEWS = 12_000
BROADCAST_GAMES_ONLY = {
    BROADCAST_BYTES: "100000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Return an input directory of tables with no user skew and an output directory holding their filtered stage."""
    games = odd_rows.generate_all_tables()["games"]
    reviews = [
        (
            i,
            i % 2411 or None,
            games[i % 19][0],
            "2020-01-01",
            i % 23 or None,
            i % 5,
            i % 3,
            i % 4 > 0,
        )
        for i in range(N_REVIEWS)
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("even_users"), reviews=reviews, games=games
    )
    output_dir = str(tmp_path_factory.mktemp("bucketed"))
    with settings(spark, BROADCAST_GAMES_ONLY):
        TrainingRun(spark, data_dir, output_dir).ensure("filtered")
    return data_dir, output_dir


def shuffles_every_review(spark, job, folders):
    with settings(spark, BROADCAST_GAMES_ONLY):
        return read_stage(
            spark, f"{folders[1]}/filtered"
        ).count() in count_shuffled_rows(spark, lambda: job(spark, *folders))


def test_enrichment_does_not_shuffle_or_copy_filtered_reviews(spark, folders, written):
    assert not shuffles_every_review(spark, features.enrich_reviews, folders)
    assert sum("review_id" in df.columns for df in written) == 1
    assert_matches_sql(
        read_stage(spark, f"{folders[1]}/enriched"),
        features_sql.ENRICHED_REVIEWS,
        folders[0],
    )


def test_user_features_join_to_reviews_without_shuffle(spark, folders, capsys):
    with settings(spark, BROADCAST_GAMES_ONLY):
        enriched_df = TrainingRun(spark, *folders).enrich()
        plan = get_physical_plan(enriched_df, capsys)
        assert "ShuffledHashJoin" in plan and "Exchange hashpartitioning" not in plan
        assert_matches_sql(enriched_df, features_sql.ENRICHED_REVIEWS, folders[0])


def test_approximate_enrichment_uses_buckets_and_compresses_output(spark, folders):
    assert not shuffles_every_review(spark, features.approx_enrich_reviews, folders)
    enriched_df, filtered_df = (
        read_stage(spark, f"{folders[1]}/{name}")
        for name in ("enriched_approx", "filtered")
    )
    assert values(enriched_df, "review_id") == values(filtered_df, "review_id")
    assert all(file.endswith(".zstd.parquet") for file in enriched_df.inputFiles())


def test_data_processing_writes_reviews_only_as_stage_outputs(
    spark, folders, tmp_path, written
):
    with settings(spark, BROADCAST_GAMES_ONLY):
        counts = training.run_data_processing(spark, folders[0], str(tmp_path)).first()
    assert (
        counts.filtered_reviews
        == counts.enriched_rows
        == read_stage(spark, f"{folders[1]}/filtered").count()
    )
    assert read_bucket_spec(spark, str(tmp_path / "filtered")).key == "user_id"
    assert sum("review_id" in df.columns for df in written) == 2


def test_bucketing_scales_with_row_count_and_is_skipped_for_hot_key(spark, monkeypatch):
    def get_bucket_spec(weight_expr):
        return LookupTable.measure(
            spark.range(4000).select("id", F.expr(weight_expr).alias(WEIGHT_COLUMN)),
            "id",
        ).buckets()

    monkeypatch.setattr(lookup, "_ROWS_PER_BUCKET", 100)
    assert get_bucket_spec("5").count >= 200
    assert get_bucket_spec("IF(id = 0, 10000, 5)") is None


def test_bucketed_stage_can_be_overwritten_and_patched(spark, tmp_path):
    path = str(tmp_path / "it's a stage")
    bucket_spec = BucketSpec("id", 3)
    for n_rows in (9, 5):
        write_stage(bucket_spec.deal(spark.range(n_rows)), path, buckets=bucket_spec)
    assert read_bucket_spec(spark, path) == bucket_spec and values(
        read_stage(spark, path), "id"
    ) == [0, 1, 2, 3, 4]
    patch_stage(spark.range(4, 7), path, "id", "id = 4", {})
    assert read_bucket_spec(spark, path) is None and values(
        read_stage(spark, path), "id"
    ) == [0, 1, 2, 3, 5, 6]
    assert not spark.catalog.listTables(pattern="playlens_*")
