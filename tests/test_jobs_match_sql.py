"""Tests that every job expressible in SQL returns the same rows as its reference query."""

import pytest

from playlens.plans import (
    baselines,
    baselines_sql,
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    ranking,
    ranking_sql,
)
from playlens.sources.scratch import materialize
from tests.helpers import assert_matches_sql, assert_plan_scales

SQL_BY_JOB = {
    ingest.ingest_reviews_csv: ingest_sql.GOOD_REVIEW_LINES,
    ingest.ingest_catalog_csv: ingest_sql.GOOD_CATALOG_LINES,
    ingest.ingest_game_metadata: ingest_sql.GOOD_METADATA_LINES,
    ingest.publish_game_list: ingest_sql.GAME_LIST,
    ingest.review_file_report: ingest_sql.LINES_BY_FILE,
    ingest.review_stage_by_month: ingest_sql.REVIEWS_BY_MONTH,
    ingest.parse_requests: ingest_sql.REQUESTED_IDS,
    cleaning.clean_reviews: cleaning_sql.CLEAN_REVIEWS,
    cleaning.audit_inputs: cleaning_sql.INPUT_FINDINGS,
    cleaning.review_summary: cleaning_sql.REVIEW_SUMMARY,
    cleaning.activity_funnel: cleaning_sql.ACTIVITY_FUNNEL,
    cleaning.activity_threshold_grid: cleaning_sql.SURVIVORS_BY_THRESHOLDS,
    cleaning.label_balance_by_playtime: cleaning_sql.BALANCE_BY_PLAYTIME,
    features.enrich_reviews: features_sql.ENRICHED_REVIEWS,
    features.user_features: features_sql.USER_FEATURES,
    features.game_features: features_sql.GAME_FEATURES,
    features.interaction_features: features_sql.INTERACTION_FEATURES,
    features.game_popularity: features_sql.GAME_POPULARITY,
    features.playtime_indicators: features_sql.PLAYTIME_INDICATORS,
    features.fill_missing_values: features_sql.FILLED_REVIEWS,
    features.game_snapshot: features_sql.GAME_SNAPSHOT,
    features.feature_fill_values: features_sql.FILL_VALUES,
    baselines.baseline_evaluation_report: baselines_sql.RATING_METRICS,
    baselines.feature_auc: baselines_sql.AUC_BY_INPUT,
    baselines.playtime_threshold_sweep: baselines_sql.PLAYTIME_CURVES,
    baselines.playtime_auc_per_game: baselines_sql.PLAYTIME_AUC_BY_GAME,
    ranking.reply_texts: ranking_sql.REPLY_TEXTS,
    ranking.rank_without_model_basic: ranking_sql.BASIC_RANKING,
    ranking.rank_without_model_enhanced: ranking_sql.ENHANCED_RANKING,
    ranking.request_outcomes: ranking_sql.REQUEST_OUTCOMES,
    ranking.content_matches: ranking_sql.CONTENT_MATCHES,
    ranking.quality_scores: ranking_sql.QUALITY_SCORES,
    ranking.standardize_games: ranking_sql.Z_SCORES,
    ranking.liked_centroids: ranking_sql.CENTROIDS,
    ranking.similar_games: ranking_sql.SIMILAR_GAMES,
    ranking.rank_for_all_users: ranking_sql.USER_RANKINGS,
    ranking.held_out_game_ranks: ranking_sql.HELD_OUT_RANKS,
    ranking.recommendation_exposure: ranking_sql.EXPOSURE,
    ranking.preset_overlap: ranking_sql.PRESET_OVERLAP,
}
# Together, these jobs cover every join and search that has a fallback for tables too large to broadcast.
JOBS_WITH_LARGE_TABLE_FORMS = [
    cleaning.activity_threshold_grid,
    features.enrich_reviews,
    features.interaction_features,
    ranking.rank_without_model_enhanced,
    ranking.rank_for_all_users,
    ranking.held_out_game_ranks,
]
# Together, these jobs cover every operator that computes statistics on its input up front.
JOBS_WITH_SIZE_CHECKS = [
    ingest.review_stage_by_month,
    cleaning.audit_inputs,
    cleaning.activity_funnel,
    cleaning.activity_threshold_grid,
    features.game_snapshot,
    features.feature_fill_values,
    features.playtime_indicators,
    baselines.feature_auc,
    baselines.baseline_evaluation_report,
    baselines.playtime_threshold_sweep,
    ranking.recommendation_exposure,
    ranking.held_out_game_ranks,
]


def job_name(job):
    return job.__name__


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=job_name)
def test_matches_sql_on_edge_case_tables(spark, odd_tables, capsys, written, job):
    result = job(spark, odd_tables)
    for df in (*written, result):
        assert_plan_scales(df, capsys)
    assert_matches_sql(result, SQL_BY_JOB[job], odd_tables)


def test_plan_check_detects_cross_join_upstream_of_materialized_table(
    spark, capsys, written
):
    assert_plan_scales(
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other"))), capsys
    )
    with pytest.raises(AssertionError):
        assert_plan_scales(written[0], capsys)


@pytest.mark.parametrize("job", JOBS_WITH_LARGE_TABLE_FORMS, ids=job_name)
def test_matches_sql_without_broadcasts(spark, odd_tables, nothing_fits_in_memory, job):
    assert_matches_sql(job(spark, odd_tables), SQL_BY_JOB[job], odd_tables)


@pytest.mark.parametrize("job", JOBS_WITH_SIZE_CHECKS, ids=job_name)
def test_matches_sql_on_empty_tables(spark, empty_tables, job):
    assert_matches_sql(job(spark, empty_tables), SQL_BY_JOB[job], empty_tables)


@pytest.mark.parametrize(
    "job",
    [ingest.ingest_catalog_csv, features.enrich_reviews, ranking.reply_texts],
    ids=job_name,
)
def test_matches_sql_on_sample_tables(spark, sample_tables, job):
    assert_matches_sql(job(spark, sample_tables), SQL_BY_JOB[job], sample_tables)
