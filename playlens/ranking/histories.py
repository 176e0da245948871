"""Build liked lists from user review histories for batch ranking and offline evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.numeric import formulas_to_columns
from playlens.operators.lookup import WEIGHT_COLUMN, LookupTable
from playlens.ranking.catalog import Catalog
from playlens.ranking.recommender import TOP_N, Recommender
from playlens.sources.schemas import LABEL


def build_user_lists(reviews: DataFrame) -> DataFrame:
    """Build one list per user, marking the games they recommended as liked and their other reviewed games as seen."""
    return reviews.selectExpr("user_id AS request_id", "app_id", f"{LABEL} AS liked")


def compute_held_out_ranks(
    recommender: Recommender,
    reviews: DataFrame,
    top_n: int = TOP_N,
    hide_among: Catalog | None = None,
) -> DataFrame:
    """Hold out each user's latest liked game and compute its rank given their remaining liked games.

    To compare recommenders on the same held-out games, set ``hide_among`` to a catalog that all of them can rank.
    """
    liked_df = recommender.catalog.lookup.restrict(reviews.filter(LABEL), reread=True)
    holdout_aggs = {
        WEIGHT_COLUMN: "count(*)",
        "hidden_app_id": "max_by(app_id, review_id)",
    }
    eligible_df = (
        liked_df if hide_among is None else hide_among.lookup.restrict(liked_df)
    )
    holdout = LookupTable.store(
        eligible_df.groupBy("user_id").agg(*formulas_to_columns(holdout_aggs)),
        "user_id",
    )
    lists = build_user_lists(
        holdout.attach(liked_df, how="inner").filter("app_id <> hidden_app_id")
    )
    ranks = recommender.place_of(
        lists,
        holdout.rows.selectExpr("user_id AS request_id", "hidden_app_id AS app_id"),
    )
    return ranks.selectExpr(
        "request_id AS user_id",
        "app_id AS hidden_app_id",
        "n_candidates",
        "place AS hidden_rank",
        f"place <= {top_n} AS hit",
    )


def compute_ranking_metrics(
    ranks: DataFrame, cutoffs: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute hit rate, random-baseline hit rate, MRR and NDCG per cutoff from ``compute_held_out_ranks`` output."""
    metrics = {
        "n_users": "count(*)",
        "hit_rate": "avg(IF(hidden_rank <= cutoff, 1D, 0D))",
        "chance_hit_rate": "avg(least(cutoff / n_candidates, 1D))",
        "mean_reciprocal_rank": "avg(IF(hidden_rank <= cutoff, 1 / hidden_rank, 0D))",
        "ndcg": "avg(IF(hidden_rank <= cutoff, 1 / log2(hidden_rank + 1), 0D))",
    }
    return (
        ranks.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .groupBy(*by, "cutoff")
        .agg(*formulas_to_columns(metrics))
    )
