"""Tests for rankings against brute-force scoring of every (request, game) pair."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from playlens.functions.playtime import with_playtime_category
from playlens.learning.classifier import Classifier, ModelInputs
from playlens.learning.models import Logistic, TreeEnsemble
from playlens.operators.lookup import LookupTable
from playlens.operators.scaling import fit_scaler
from playlens.plans import ranking
from playlens.ranking import blocks, search
from playlens.ranking.catalog import Catalog
from playlens.ranking.histories import compute_held_out_ranks
from playlens.ranking.presets import BASIC, ENHANCED, GAME_INPUTS
from playlens.ranking.quality import quality_score
from playlens.ranking.recommender import Recommender
from playlens.ranking.reviewed import ReviewedGames
from playlens.session import CATALOG_BLOCK_GAMES, settings
from playlens.sources.requests import MALFORMED, explode_liked_ids
from playlens.sources.scratch import materialize
from playlens.sources.tables import read_table, read_tables
from tests.helpers import assert_same_rows, make_input_table, values

N_GAMES, N_LISTS = 600, 40
INPUTS = ModelInputs(
    ("hours", "helpful", "hours_vs_game_avg", "price_final", "mac"), ("long", "nan")
)
LINEAR_CLASSIFIER = Classifier(
    INPUTS, Logistic([0.8, -0.2, 0.3, -0.1, 0.4, 0.2, -1.0], 0.5, cube_roots=True)
)
TREE_CLASSIFIER = Classifier(
    INPUTS,
    TreeEnsemble(
        [[0, 20.0, [3, 15.0, 0.1, 0.2], 0.5], [4, 0.5, 0.1, [1, 2.5, 0.45, 0.3]]]
    ),
)


@pytest.fixture(scope="module")
def many_games(spark):
    """Return a feature table with one review per game, large enough for the search to prune most of it.

    A third of the games have identical features.
    """
    rng = np.random.default_rng(3)
    games = pd.DataFrame(
        {name: rng.lognormal(2.5, 1, N_GAMES) for name in ENHANCED.content_features}
    )
    games = games.assign(
        positive_ratio=rng.uniform(0, 100, N_GAMES),
        user_reviews=rng.lognormal(7, 2, N_GAMES),
        game_rec_rate=rng.random(N_GAMES),
        **{name: rng.random(N_GAMES) < 0.5 for name in ("win", "mac", "linux")},
        **{
            name: rng.lognormal(2, 1, N_GAMES)
            for name in ("hours", "user_avg_hours", "hours_vs_game_avg")
        },
        **{name: rng.random(N_GAMES) for name in ("helpful", "user_helpful_rate")},
    )
    games = games.iloc[np.where(np.arange(N_GAMES) % 3, np.arange(N_GAMES), 0)]
    games = games.assign(app_id=rng.permutation(N_GAMES), review_id=range(N_GAMES))
    return materialize(spark.createDataFrame(games))


@pytest.fixture(scope="module")
def many_lists(spark):
    rng = np.random.default_rng(4)
    request_ids = np.repeat(np.arange(N_LISTS), [400, *rng.integers(1, 6, N_LISTS - 1)])
    return make_input_table(
        spark,
        "liked_games",
        request_id=request_ids,
        app_id=rng.integers(0, N_GAMES, len(request_ids)),
    )


def brute_force_recommend(recommender, liked_games, top_n):
    """Score every (request, game) pair, applying the classifier as for reviews, and return the top N per request."""
    catalog = recommender.catalog
    weights = recommender.catalog.preset.blend
    pairs = recommender.candidate_inputs(liked_games)
    pairs = pairs.join(
        recommender.profiles(liked_games).drop(*pairs.columns[1:]), "request_id"
    )
    if recommender.classifier:
        pairs = recommender.classifier.score(
            with_playtime_category(pairs), ["request_id", "app_id"]
        )
    else:
        pairs = pairs.withColumn("probability", F.lit(0.5))
    pairs = pairs.selectExpr("request_id", "app_id", "probability AS ml_score")

    def dot(left, right):
        return f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (total, x) -> total + x)"

    centroids = (
        catalog.centroids(liked_games)
        .selectExpr("request_id", catalog.vector)
        .withColumnRenamed("vector", "taste")
    )
    content = f"(1 + {dot('taste', 'vector')} / sqrt({dot('taste', 'taste')} * {dot('vector', 'vector')})) / 2"
    novelty = f"{catalog.preset.diversity_factor} * (1 - popularity / max(popularity) OVER (PARTITION BY request_id))"
    score = f"{weights.model} * ml_score + {weights.content} * {content} + {weights.quality} * quality_score"
    scored = pairs.join(centroids, "request_id").join(catalog.numbers, "app_id")
    scored = scored.withColumn(
        "recommendation_score", F.expr(f"{score} + {weights.novelty} * {novelty}")
    )
    rank = "row_number() OVER (PARTITION BY request_id ORDER BY round(recommendation_score, 9) DESC, app_id) AS rank"
    return scored.selectExpr(
        "request_id", rank, "app_id", "recommendation_score", "ml_score"
    ).where(f"rank <= {top_n}")


@pytest.mark.parametrize(
    ("preset", "classifier", "block_games"),
    [
        (BASIC, None, N_GAMES),
        (ENHANCED, None, 150),
        (BASIC, LINEAR_CLASSIFIER, 250),
        (ENHANCED, LINEAR_CLASSIFIER, N_GAMES),
        (BASIC, TREE_CLASSIFIER, N_GAMES),
    ],
)
def test_search_matches_brute_force(
    spark, monkeypatch, many_games, many_lists, preset, classifier, block_games
):
    monkeypatch.setattr(search, "_GAMES_PER_ROUND", 40)
    monkeypatch.setattr(blocks, "_MAX_PAIRS_AT_ONCE", 2 * block_games)
    recommender = replace(
        Recommender.from_enriched(many_games, preset), classifier=classifier
    )
    expected = brute_force_recommend(recommender, many_lists, 3).toArrow()
    with settings(spark, {CATALOG_BLOCK_GAMES: block_games}):
        assert_same_rows(
            recommender.rank(many_lists, 3).select(*expected.column_names), expected
        )


def test_approximate_search_has_high_recall(many_games, many_lists):
    recommender = Recommender.from_enriched(many_games, BASIC.content_only())
    exact, approx = (
        recommender.rank(many_lists, reach=reach).toPandas() for reach in (1.0, 0.6)
    )
    assert (
        approx.request_id.value_counts().to_dict()
        == exact.request_id.value_counts().to_dict()
    )
    tenth_best_score = approx.request_id.map(
        exact.groupby("request_id").content_score.min()
    )
    assert (approx.content_score >= tenth_best_score - 1e-9).mean() > 0.9


@pytest.mark.parametrize("preset", [BASIC, ENHANCED])
def test_candidate_inputs_follow_expected_distributions(many_games, many_lists, preset):
    recommender = Recommender.from_enriched(many_games, preset)
    profiles = recommender.profiles(many_lists).drop(
        "hours", "helpful", "hours_vs_game_avg"
    )
    game_features = many_games.selectExpr(
        "app_id", "game_avg_hours AS own_hours", "mac AS own_mac"
    )
    pairs = (
        recommender.candidate_inputs(many_lists)
        .join(profiles, "request_id")
        .join(game_features, "app_id")
        .toPandas()
    )

    user_hours = pairs.user_avg_hours
    playtime_config = preset.playtime
    typical_hours = (
        pairs.own_hours
        if preset is BASIC
        else pairs.own_hours.clip(0.3 * user_hours, 3 * user_hours)
    )
    np.testing.assert_allclose(pairs.typical_hours, typical_hours)
    np.testing.assert_allclose(
        pairs.hours,
        np.maximum(
            playtime_config.floor,
            typical_hours * np.exp(playtime_config.log_deviation * pairs.z),
        ),
    )
    np.testing.assert_allclose(
        pairs.hours_vs_user_avg, pairs.hours / (user_hours + 1e-6)
    )
    np.testing.assert_allclose(
        pairs.hours_vs_game_avg, pairs.hours / (pairs.game_avg_hours + 1e-6)
    )
    assert pairs.mac.equals(pairs.own_mac)

    expected_votes = 10 * pairs.user_helpful_rate
    helpful_z = (pairs.helpful - expected_votes) / np.sqrt(expected_votes)
    funny_z = (pairs.funny - 0.5) / 0.5**0.5
    for z, other_z in ((pairs.z, helpful_z), (helpful_z, funny_z), (funny_z, pairs.z)):
        for centered in (z, z**2 - 1, z * other_z):
            assert abs(centered.mean()) < 5 * centered.sem()


def test_classifier_can_use_candidate_game_features(many_games, many_lists):
    price_classifier = Classifier(
        ModelInputs(("price_final",), ()), Logistic([-0.1], 0.0)
    )
    recommender = Recommender.from_enriched(
        many_games, replace(BASIC, candidate_features=GAME_INPUTS)
    )
    ranked = (
        recommender.with_classifier(price_classifier).recommend(many_lists).toPandas()
    )
    np.testing.assert_allclose(
        ranked.ml_score, 1 / (1 + np.exp(0.1 * ranked.price_final)), rtol=1e-6
    )


def recommend_from_catalog(spark, preset, liked_ids, **columns):
    games = spark.createDataFrame(
        pd.DataFrame(columns).rename_axis("app_id").reset_index()
    )
    liked_games = make_input_table(
        spark, "liked_games", request_id=[1] * len(liked_ids), app_id=liked_ids
    )
    return (
        Recommender(Catalog(LookupTable.measure(games, "app_id"), preset))
        .recommend(liked_games)
        .drop("request_id", "rank")
    )


def test_content_scores_match_hand_computed_values_with_missing_columns(spark):
    opposite_and_average = recommend_from_catalog(
        spark, BASIC, [2], price_final=[1.0, 2.0, 3.0]
    )
    assert values(opposite_and_average, "content_score", "quality_score") == [
        (0, 0),
        (0.5, 0),
    ]
    with_zero_centroid = recommend_from_catalog(
        spark, BASIC, [0, 2], price_final=[0.1, 0.2, 0.3, 0.0, 0.4]
    )
    assert values(with_zero_centroid, "content_score") == [0.5] * 3
    assert values(
        recommend_from_catalog(spark, BASIC, [2], title=["a", "b", "c"]),
        "content_score",
    ) == [0, 0]


def test_feature_varying_only_by_rounding_error_is_treated_as_constant(spark):
    actual = recommend_from_catalog(
        spark, BASIC, [0], game_avg_hours=[0.3, 0.1 + 0.2, 0.3]
    )
    assert values(actual, "content_score") == [0.5, 0.5]


def test_novelty_is_relative_to_most_reviewed_candidate(spark):
    actual = recommend_from_catalog(
        spark,
        replace(ENHANCED, min_reviews=0),
        [3, 3],
        user_reviews=[9, 99, 999, 10**6],
    )
    assert values(actual, "novelty") == pytest.approx([0.2 / 3, 0.1 / 3, 0])


def test_quality_score_with_all_null_features(spark):
    game = make_input_table(spark, "games", title=["One"]).selectExpr(
        "*", "double(NULL) AS game_rec_rate"
    )
    scores = game.select(
        *(quality_score(game.columns, preset.quality) for preset in (BASIC, ENHANCED))
    ).first()
    assert tuple(scores) == pytest.approx((0.370794, 0.477329), abs=1e-6)


@pytest.fixture(scope="module")
def saved(odd_run):
    return f"{odd_run}/model", f"{odd_run}/enriched"


def test_approximate_content_matches_have_exact_scores(spark, odd_tables):
    approx = ranking.approx_content_matches(spark, odd_tables)
    exact = (
        ranking.content_matches(spark, odd_tables, top_n=100)
        .where("preset = 'basic'")
        .drop("preset")
    )
    assert approx.count() == exact.where("rank <= 10").count()
    assert_same_rows(
        approx.drop("rank"),
        exact.drop("rank").join(approx, ["request_id", "app_id"], "semi"),
    )


def test_ranking_quality_aggregates_users_covered_by_both_presets(spark, odd_tables):
    games = ReviewedGames(
        *read_tables(spark, odd_tables, "reviews", "games"),
        BASIC,
        ENHANCED,
        reread=True,
    )
    enhanced_ranks = compute_held_out_ranks(
        games.recommender(ENHANCED), games.reviews, hide_among=games.catalog(BASIC)
    )
    basic_ranks = compute_held_out_ranks(games.recommender(BASIC), games.reviews)
    ranks = basic_ranks.toPandas().merge(
        enhanced_ranks.select("user_id", "hidden_app_id").toPandas()
    )
    basic_metrics, enhanced_metrics = (
        ranking.held_out_ranking_quality(spark, odd_tables, cutoffs=(10,))
        .sort("preset")
        .collect()
    )
    assert basic_metrics.n_users == enhanced_metrics.n_users > 0
    hit, held_out_rank = ranks.hit, ranks.hidden_rank
    per_user_metrics = [
        hit,
        (10 / ranks.n_candidates).clip(0, 1),
        hit / held_out_rank,
        hit / np.log2(held_out_rank + 1),
    ]
    assert basic_metrics[2:] == pytest.approx(
        (len(ranks), *map(np.mean, per_user_metrics))
    )


def test_large_values_differing_by_one_are_not_treated_as_constant(spark):
    df = spark.range(2_000_000_000, 2_000_000_002)
    assert values(
        df.selectExpr(f"{fit_scaler(df, ['id']).z_scores['id']} AS z"), "z"
    ) == [-1, 1]
