"""Jobs that compute user-, game- and review-level features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.features import gaps
from playlens.features.enrichment import INTERACTION_FEATURES, ReviewFeatures
from playlens.features.estimates import estimate_quantiles
from playlens.features.games import (
    GAME_FEATURES,
    POPULARITY_FEATURES,
    build_game_table,
    with_popularity_features,
)
from playlens.features.snapshot import build_game_snapshot
from playlens.features.training_rows import (
    build_playtime_vocabulary,
    with_all_indicators,
)
from playlens.features.users import USER_FEATURES, build_user_table
from playlens.functions.numeric import with_formulas
from playlens.functions.playtime import build_indicator_formulas, with_playtime_category
from playlens.operators.medians import approx_median_by_key
from playlens.plans.training_run import TrainingRun
from playlens.ranking.catalog import is_eligible
from playlens.ranking.presets import PRESETS
from playlens.sources.schemas import ID_COLUMNS
from playlens.sources.tables import read_table, read_tables, create_small_table


def enrich_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the enriched stage: each cleaned review with its catalog columns and 41 features, missing values imputed."""
    run = TrainingRun(spark, data_dir, output_dir)
    run.rebuild("enriched")
    return run.stage("enriched")


def approx_enrich_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank_error: float = 0.005,
) -> DataFrame:
    """Write the enriched table using approximate medians and popularity thresholds, accurate to within ``rank_error``."""
    run = TrainingRun(spark, data_dir, output_dir)
    return run.store("enriched_approx", run.enrich(rank_error=rank_error))


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 16 features per user from playtime, labels, votes, prices and platforms."""
    return build_user_table(
        *read_tables(spark, data_dir, "reviews", "games")
    ).rows.select("user_id", *USER_FEATURES)


def game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15 features per reviewed game from playtime, labels, votes and catalog attributes."""
    reviews_df, games_df = read_tables(spark, data_dir, "reviews", "games")
    return build_game_table(reviews_df, games_df, GAME_FEATURES).rows.select(
        "app_id", *GAME_FEATURES
    )


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each review's playtime, price and rating with the typical values for its user and game."""
    reviews_df, games_df = read_tables(spark, data_dir, "reviews", "games")
    return (
        ReviewFeatures(reviews_df, games_df, INTERACTION_FEATURES)
        .rows()
        .select(*ID_COLUMNS, *INTERACTION_FEATURES)
    )


def game_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag popular and niche games using review-weighted quantiles of the catalog's review count."""
    reviews_df, games_df = read_tables(spark, data_dir, "reviews", "games")
    popularity_table = with_popularity_features(
        build_game_table(reviews_df, games_df, ["user_reviews", *POPULARITY_FEATURES])
    )
    return popularity_table.rows.select(
        "app_id", "niche_below", "popular_above", *POPULARITY_FEATURES
    )


def playtime_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each review's playtime and one-hot encode the five most frequent buckets."""
    bucketed_df = with_playtime_category(read_table(spark, data_dir, "reviews")).select(
        "review_id", "playtime_category"
    )
    return with_all_indicators(
        with_formulas(
            bucketed_df,
            build_indicator_formulas(build_playtime_vocabulary(bucketed_df)),
        )
    )


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the catalog to every review, then impute missing numeric values with medians and titles with a placeholder."""
    reviews_df, games_df = read_tables(spark, data_dir, "reviews", "games")
    return gaps.join_catalog_and_impute(reviews_df.drop("review_date"), games_df)


def feature_fill_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the missing count before imputation and the fill value for each numeric column of the enriched table."""
    filtered_df, games_df = TrainingRun(spark, data_dir, output_dir).feature_inputs()
    _, medians = ReviewFeatures(filtered_df, games_df).rows_and_medians()
    n_reviews = filtered_df.count()
    report_rows = [
        (name, n_reviews - stats.n_values, stats.n_values, *stats.values)
        for name, stats in medians.items()
    ]
    return create_small_table(
        spark,
        report_rows,
        "feature string, n_missing bigint, n_present bigint, fill_value double",
    )


def game_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reduce the enriched stage to one row per game, add an eligibility flag for each preset and write the result."""
    run = TrainingRun(spark, data_dir, output_dir)
    games_df = build_game_snapshot(run.stage("enriched")).rows
    eligibility_cols = {
        f"eligible_{name}": is_eligible(games_df, preset)
        for name, preset in PRESETS.items()
    }
    return run.store("game_snapshot", games_df.withColumns(eligibility_cols))


def approx_column_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: tuple[int, ...] = (20, 50, 80),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate the imputation medians and popularity thresholds, with a relative rank error of at most ``rank_error``."""
    return estimate_quantiles(
        *read_tables(spark, data_dir, "reviews", "games"), percents, rank_error
    )


def approx_game_median_hours(
    spark: SparkSession, data_dir: str, rank_error: float = 0.002
) -> DataFrame:
    """Estimate each game's median playtime in one pass, with bounded memory per game."""
    medians_df = approx_median_by_key(
        read_table(spark, data_dir, "reviews"), "app_id", "hours", rank_error
    )
    return medians_df.withColumnRenamed("median", "median_hours")
