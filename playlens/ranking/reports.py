"""Client replies and monitoring reports built from rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.errors import SchemaError
from playlens.functions.numeric import formulas_to_columns
from playlens.operators.lookup import LookupTable
from playlens.sources.requests import MALFORMED

# Number of games in an online reply, and its text formatting.
REPLY_SIZE = 5
REPLY_SEPARATOR = ",\n"
EMPTY_REPLY = "No predictions available."


def as_game_records(df: DataFrame) -> DataFrame:
    """Validate the types of ``app_id`` and ``title`` and rename them to the client-facing ``id`` and ``name``."""
    dtypes = dict(df.dtypes)
    if dtypes.get("app_id") not in ("int", "bigint") or dtypes.get("title") != "string":
        raise SchemaError(
            f"A game record needs an integer app_id and a text title, but the columns are {dtypes}."
        )
    return df.withColumnsRenamed({"app_id": "id", "title": "name"})


def format_recommendations(recommendations_df: DataFrame) -> DataFrame:
    """Convert model recommendations to the client-facing schema. A null game name fails the job."""
    name_col = F.coalesce(
        "name",
        F.raise_error(
            F.concat(F.lit("This game has no name: "), F.col("id").cast("string"))
        ),
    )
    records_df = as_game_records(recommendations_df)
    return records_df.select(
        "request_id",
        "rank",
        "id",
        name_col.alias("name"),
        "recommendation_score",
        "ml_score",
    )


def build_json_replies(
    requests_df: DataFrame, recommendations_df: DataFrame
) -> DataFrame:
    """Build a ``games`` array of ``{id, name}`` structs in rank order for each request, skipping malformed ones."""
    replies_df = _attach_recommendations(
        requests_df.filter(F.col("kind") != MALFORMED), recommendations_df
    )
    return replies_df.selectExpr(
        "request_id", "transform(games, game -> struct(game.id, game.name)) AS games"
    )


def build_text_replies(
    requests_df: DataFrame, recommendations_df: DataFrame
) -> DataFrame:
    """Build a text reply for each request: game names in rank order, or ``EMPTY_REPLY`` if there are none."""
    n_games = F.array_size("games")
    reply = F.when(
        n_games > 0, F.array_join(F.col("games.name"), REPLY_SEPARATOR)
    ).otherwise(EMPTY_REPLY)
    return _attach_recommendations(requests_df, recommendations_df).select(
        "request_id", n_games.alias("n_games"), reply.alias("reply")
    )


def compute_exposure(ranked_df: DataFrame, eligible_df: DataFrame) -> DataFrame:
    """Compute the recommendation counts, mean rank and request share of each eligible game."""
    count_exprs = {"n_requests": "count(*)", "n_first": "count_if(rank = 1)"}
    game_stats_df = ranked_df.groupBy("app_id").agg(
        *formulas_to_columns({**count_exprs, "mean_rank": "avg(rank)"})
    )
    stats_lookup = LookupTable.store(game_stats_df, "app_id", n_served="sum(n_first)")
    exposure_df = (
        eligible_df.select("app_id")
        .join(stats_lookup.rows, "app_id", "left")
        .fillna(0, list(count_exprs))
    )
    return exposure_df.withColumn(
        "request_share", F.col("n_requests") / (stats_lookup.totals["n_served"] or 1)
    )


def compute_ranking_overlap(lists_df: DataFrame, ranked_df: DataFrame) -> DataFrame:
    """Compute the overlap between the basic and enhanced rankings of each list.

    ``ranked_df`` contains both rankings, identified by its ``preset`` column.
    """
    agg_exprs = {}
    for name in ("basic", "enhanced"):
        agg_exprs[name] = f"collect_list(IF(preset = '{name}', app_id, NULL))"
        agg_exprs[f"first_{name}"] = (
            f"max(IF(preset = '{name}' AND rank = 1, app_id, NULL))"
        )
    all_requests_df = ranked_df.unionByName(
        lists_df.select("request_id"), allowMissingColumns=True
    )
    array_exprs = {
        "n_basic": "basic",
        "n_enhanced": "enhanced",
        "n_shared": "array_intersect(basic, enhanced)",
    }
    return (
        all_requests_df.groupBy("request_id")
        .agg(*formulas_to_columns(agg_exprs))
        .select(
            "*",
            *formulas_to_columns(
                {name: f"array_size({expr})" for name, expr in array_exprs.items()}
            ),
        )
        .selectExpr(
            "request_id",
            *array_exprs,
            "try_divide(n_shared, n_basic + n_enhanced - n_shared) AS jaccard",
            "(first_basic = first_enhanced) IS TRUE AS same_first",
        )
    )


def diff_rankings(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the games whose rank differs between two rankings. The rank is null on the side missing the game."""
    old_ranks_df = old_df.selectExpr("request_id", "app_id", "rank AS old_rank")
    new_ranks_df = new_df.selectExpr("request_id", "app_id", "rank AS new_rank")
    return old_ranks_df.join(new_ranks_df, ["request_id", "app_id"], "full").filter(
        "old_rank IS DISTINCT FROM new_rank"
    )


def _attach_recommendations(
    requests_df: DataFrame, recommendations_df: DataFrame
) -> DataFrame:
    """Collect each request's recommendations into a small array sorted by rank."""
    games_df = recommendations_df.groupBy("request_id").agg(
        F.expr("sort_array(collect_list(struct(rank, id, name))) AS games")
    )
    joined_df = requests_df.select("request_id").join(games_df, "request_id", "left")
    return joined_df.selectExpr("request_id", "coalesce(games, array()) AS games")
