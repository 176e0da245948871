"""Jobs that rank games by content similarity, quality and novelty, without a trained model."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.features.games import compute_review_statistics
from playlens.plans.workspace import Workspace
from playlens.ranking import histories, reports
from playlens.ranking.presets import BASIC, ENHANCED, PRESETS, Preset
from playlens.ranking.quality import quality_score
from playlens.ranking.recommender import TOP_N
from playlens.ranking.reviewed import ReviewedGames
from playlens.session import run_in_parallel
from playlens.sources.requests import deduplicate_requests, explode_liked_ids
from playlens.sources.tables import read_tables

_MATCH_COLUMNS = ("request_id", "rank", "app_id", "content_score")


def rank_without_model_basic(
    spark: SparkSession, data_dir: str, top_n: int = TOP_N
) -> DataFrame:
    """Rank unseen games for every liked list by content similarity and quality, with a neutral model score."""
    games, liked_games = _load_games_and_lists(spark, data_dir, BASIC)
    return games.recommender(BASIC).recommend(liked_games, top_n)


def rank_without_model_enhanced(
    spark: SparkSession, data_dir: str, top_n: int = TOP_N
) -> DataFrame:
    """Rank unseen games for every list of two or more ids by content similarity, quality and novelty."""
    games, liked_games = _load_games_and_lists(spark, data_dir, ENHANCED)
    return games.recommender(ENHANCED).recommend(liked_games, top_n)


def rank_for_all_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = TOP_N,
) -> DataFrame:
    """Write the top N unreviewed games for every active user, based on the games they recommended."""
    workspace = Workspace(spark, data_dir, output_dir)
    games = ReviewedGames(*workspace.tables("reviews", "games"), BASIC, reread=True)
    ranked = games.recommender(BASIC).rank(
        histories.build_user_lists(games.reviews), top_n
    )
    user_rankings = ranked.selectExpr(
        "request_id AS user_id", "rank", "app_id", "recommendation_score"
    )
    return workspace.store("user_rankings", user_rankings)


def reply_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the response text for every API request when no model is available."""
    reviews, games, request_log = read_tables(
        spark, data_dir, "reviews", "games", "api_requests"
    )
    requests = deduplicate_requests(request_log)
    ranked = (
        ReviewedGames(reviews, games, BASIC)
        .recommender(BASIC)
        .recommend(explode_liked_ids(requests), reports.REPLY_SIZE)
    )
    return reports.build_text_replies(requests, reports.as_game_records(ranked))


def content_matches(
    spark: SparkSession, data_dir: str, top_n: int = TOP_N
) -> DataFrame:
    """Find the unseen games most similar in content to each liked list, using each preset's features."""
    games, liked_games = _load_games_and_lists(spark, data_dir, BASIC, ENHANCED)
    ranked = _union_preset_results(
        spark,
        lambda preset: games.recommender(preset.content_only()).rank(
            liked_games, top_n
        ),
    )
    return ranked.select("preset", *_MATCH_COLUMNS)


def approx_content_matches(
    spark: SparkSession, data_dir: str, top_n: int = TOP_N, reach: float = 0.6
) -> DataFrame:
    """Find approximate nearest neighbors of each liked list by scoring only the most promising catalog cells."""
    games, liked_games = _load_games_and_lists(spark, data_dir, BASIC)
    return (
        games.recommender(BASIC.content_only())
        .rank(liked_games, top_n, reach)
        .select(*_MATCH_COLUMNS)
    )


def similar_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_n: int = TOP_N,
) -> DataFrame:
    """Write the nearest neighbors of every eligible game by content similarity."""
    workspace = Workspace(spark, data_dir, output_dir)
    recommender = ReviewedGames(
        *workspace.tables("reviews", "games"), ENHANCED
    ).recommender(ENHANCED.content_only())
    single_game_lists = recommender.catalog.games.selectExpr(
        "app_id AS request_id", "app_id"
    )
    neighbors = recommender.recommend(single_game_lists, top_n).selectExpr(
        "request_id AS app_id",
        "rank",
        "app_id AS similar_app_id",
        "title AS similar_title",
        "content_score",
    )
    return workspace.store("similar_games", neighbors)


def standardize_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-scores of each eligible game's content features, which are used to compute similarity."""
    games = ReviewedGames(
        *read_tables(spark, data_dir, "reviews", "games"), BASIC, ENHANCED
    )

    def compute_z_scores(preset: Preset) -> DataFrame:
        catalog = games.catalog(preset)
        return catalog.by_feature(catalog.games, ["app_id"], "z")

    return _union_preset_results(spark, compute_z_scores)


def liked_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each liked list's centroid: the mean z-scores of its eligible games."""
    games, liked_games = _load_games_and_lists(spark, data_dir, BASIC, ENHANCED)

    def compute_centroids(preset: Preset) -> DataFrame:
        catalog = games.catalog(preset)
        return catalog.by_feature(
            catalog.centroids(liked_games), ["request_id", "n_liked"], "centroid"
        )

    return _union_preset_results(spark, compute_centroids).select(
        "preset", "request_id", "feature", "n_liked", "centroid"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each catalog game's quality score per preset from its rating, review count and recommendation rate."""
    reviews, games = read_tables(spark, data_dir, "reviews", "games")
    game_stats = games.join(
        compute_review_statistics(reviews, ["game_rec_rate"]), "app_id", "left"
    )
    scores = {
        f"quality_{name}": quality_score(game_stats.columns, preset.quality)
        for name, preset in PRESETS.items()
    }
    return game_stats.withColumns(scores).select("app_id", "game_rec_rate", *scores)


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each preset can serve each liked list, with the reason if it cannot."""
    reviews, games, liked_games = read_tables(
        spark, data_dir, "reviews", "games", "liked_games"
    )
    games_without_features = ReviewedGames(reviews, games)
    return _union_preset_results(
        spark,
        lambda preset: games_without_features.catalog(preset).outcomes(liked_games),
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each eligible game is recommended per preset, including games that are never recommended."""
    games, liked_games = _load_games_and_lists(spark, data_dir, BASIC, ENHANCED)

    def compute_preset_exposure(preset: Preset) -> DataFrame:
        recommender = games.recommender(preset)
        return reports.compute_exposure(
            recommender.rank(liked_games), recommender.catalog.games
        )

    return _union_preset_results(spark, compute_preset_exposure)


def preset_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the basic and enhanced top ten of every liked list to measure the impact of switching presets."""
    games, liked_games = _load_games_and_lists(spark, data_dir, BASIC, ENHANCED)
    return reports.compute_ranking_overlap(
        liked_games,
        _union_preset_results(
            spark, lambda preset: games.recommender(preset).rank(liked_games)
        ),
    )


def held_out_game_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the ranking offline by holding out each user's latest liked game and returning its rank."""
    games = ReviewedGames(
        *read_tables(spark, data_dir, "reviews", "games"), BASIC, reread=True
    )
    return histories.compute_held_out_ranks(games.recommender(BASIC), games.reviews)


def held_out_ranking_quality(
    spark: SparkSession, data_dir: str, cutoffs: tuple[int, ...] = (1, 5, 10, 50)
) -> DataFrame:
    """Compare the presets by hit rate, reciprocal rank and NDCG in an offline leave-one-out evaluation.

    Both presets use the same test set: for each user that both can serve, the latest liked game that both can rank.
    """
    games = ReviewedGames(
        *read_tables(spark, data_dir, "reviews", "games"), BASIC, ENHANCED, reread=True
    )
    common_catalog = games.catalog(
        max(PRESETS.values(), key=lambda preset: preset.min_reviews)
    )

    def compute_preset_ranks(preset: Preset) -> DataFrame:
        return histories.compute_held_out_ranks(
            games.recommender(preset), games.reviews, hide_among=common_catalog
        )

    ranks = _union_preset_results(spark, compute_preset_ranks).selectExpr(
        "*", "count(*) OVER (PARTITION BY user_id) AS n_presets"
    )
    return histories.compute_ranking_metrics(
        ranks.filter(f"n_presets = {len(PRESETS)}"), cutoffs, by=["preset"]
    )


def _load_games_and_lists(
    spark: SparkSession, data_dir: str, *presets: Preset
) -> tuple[ReviewedGames, DataFrame]:
    reviews, games, liked_games = read_tables(
        spark, data_dir, "reviews", "games", "liked_games"
    )
    return ReviewedGames(reviews, games, *presets), liked_games


def _union_preset_results(
    spark: SparkSession, result: Callable[[Preset], DataFrame]
) -> DataFrame:
    """Call ``result`` for each preset in parallel and union the outputs with a leading ``preset`` column."""
    preset_dfs = run_in_parallel(
        spark, *(partial(result, preset) for preset in PRESETS.values())
    )
    labeled_dfs = (
        df.select(F.lit(name).alias("preset"), "*")
        for name, df in zip(PRESETS, preset_dfs)
    )
    return reduce(DataFrame.unionByName, labeled_dfs)
