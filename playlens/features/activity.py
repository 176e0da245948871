"""Activity filters that drop users and games with too few reviews to train on."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.features.users import USER_FEATURES
from playlens.functions.numeric import formulas_to_columns, nan_to_null
from playlens.functions.text import parse_day
from playlens.operators.lookup import WEIGHT_COLUMN, LookupTable
from playlens.sources.buckets import BucketSpec
from playlens.sources.schemas import ID_COLUMNS, LABEL

# Minimum review counts to keep a user or a game. The user filter is applied first.
MIN_USER_REVIEWS = 5
MIN_GAME_REVIEWS = 10
# A sample of this many active users is enough to confirm that most games meet the threshold.
MAX_ACTIVE_USER_SAMPLE = 500_000


@dataclass(frozen=True)
class CleaningResult:
    """The output of ``clean_reviews``, its user bucketing spec (if any), and the input row count."""

    rows: DataFrame
    buckets: BucketSpec | None
    n_raw: int


def cast_review_columns(reviews: DataFrame) -> DataFrame:
    """Parse the date string and cast the label to boolean. Unparseable dates and NaN become null."""
    parsed_date = parse_day(F.col("review_date").cast("string"))
    return nan_to_null(reviews).withColumns(
        {"review_date": parsed_date, LABEL: F.col(LABEL).cast("boolean")}
    )


def find_active_keys(
    reviews: DataFrame,
    key: str,
    min_reviews: int,
    with_null: bool = False,
    **totals: str,
) -> LookupTable:
    """Return the values of ``key`` with at least ``min_reviews`` rows, weighted by row count.

    Null keys are dropped unless ``with_null`` is set, in which case they form their own group.
    """
    filtered = reviews if with_null else reviews.filter(f"{key} IS NOT NULL")
    counts = filtered.groupBy(key).agg(F.count("*").alias(WEIGHT_COLUMN))
    return LookupTable.store(
        counts.filter(f"{WEIGHT_COLUMN} >= {min_reviews}"), key, **totals
    )


def filter_active_users(
    reviews: DataFrame, min_reviews: int, reread: bool = False
) -> tuple[LookupTable, DataFrame]:
    """Return the users with at least ``min_reviews`` reviews, along with their reviews.

    The lookup table's ``n_raw`` total counts all input reviews, including those with an inactive or null user.
    """
    is_active = f"user_id IS NOT NULL AND {WEIGHT_COLUMN} >= {min_reviews}"
    total_exprs = {
        "n_active": f"count_if({is_active})",
        "n_theirs": f"coalesce(sum(IF({is_active}, {WEIGHT_COLUMN}, 0)), 0)",
        "n_most": f"coalesce(max(IF({is_active}, {WEIGHT_COLUMN}, 0)), 0)",
    }
    all_users = find_active_keys(reviews, "user_id", 1, with_null=True, **total_exprs)
    totals = all_users.totals
    active_users = all_users.part(
        is_active,
        size=totals["n_active"],
        weight=totals["n_theirs"],
        max_weight=totals["n_most"],
        n_raw=totals["weight"],
    )
    users = active_users.among(
        all_users.rows.filter(
            f"user_id IS NOT NULL AND {WEIGHT_COLUMN} < {min_reviews}"
        )
    )
    return users, users.separate(reviews, reread)


def find_active_games(
    reviews: DataFrame, users: LookupTable, min_reviews: int
) -> LookupTable:
    """Return the games with at least ``min_reviews`` reviews by ``users``.

    This takes one pass if the reviews can be filtered by user without a shuffle, and two otherwise. Most games reach
    the threshold within a broadcastable sample of users, so only the remaining games' reviews are joined to all users
    and counted in full.
    """
    if users.separates_in_place():
        return find_active_keys(users.separate(reviews), "app_id", min_reviews)
    user_sample = users.broadcast_part(MAX_ACTIVE_USER_SAMPLE)
    confirmed_games = find_active_keys(
        user_sample.restrict(reviews), "app_id", min_reviews
    )
    remaining_games = find_active_keys(
        users.restrict(confirmed_games.exclude(reviews)), "app_id", min_reviews
    )
    return LookupTable.measure(
        confirmed_games.rows.union(remaining_games.rows).drop(WEIGHT_COLUMN), "app_id"
    )


def clean_reviews(
    reviews: DataFrame,
    min_user_reviews: int = MIN_USER_REVIEWS,
    min_game_reviews: int = MIN_GAME_REVIEWS,
) -> DataFrame:
    """Filter reviews to active users, then to active games, and cast the column types.

    Each filter runs once, so the game filter may leave a user with fewer than ``min_user_reviews``. The output is
    clustered by user. Once written, this makes map-side aggregation by user effective and user features compress well.
    """
    return clean_with_buckets(reviews, min_user_reviews, min_game_reviews).rows


def clean_with_buckets(
    reviews: DataFrame,
    min_user_reviews: int = MIN_USER_REVIEWS,
    min_game_reviews: int = MIN_GAME_REVIEWS,
) -> CleaningResult:
    """Clean reviews like ``clean_reviews``, also returning metadata for jobs that write the result.

    Bucketing is used when the user features are too large to broadcast, since it avoids shuffling the reviews again.
    """
    users, active_user_reviews = filter_active_users(reviews, min_user_reviews)
    games = find_active_games(reviews, users, min_game_reviews)
    cleaned = cast_review_columns(games.restrict(active_user_reviews))
    buckets = None if users.fits_broadcast(USER_FEATURES) else users.buckets()
    return CleaningResult(
        buckets.deal(cleaned) if buckets else users.cluster(cleaned),
        buckets,
        users.totals["n_raw"],
    )


def compute_filter_funnel(reviews: DataFrame) -> DataFrame:
    """Count reviews, users, games and labels before filtering and after each filter, one row per ``stage``.

    All counts except the last stage's user count come from one per-user and one per-game aggregate table.
    """
    users = find_active_keys(reviews, "user_id", 1)
    active_users = users.derive(
        users.rows.filter(f"{WEIGHT_COLUMN} >= {MIN_USER_REVIEWS}").withColumn(
            "active", F.lit(True)
        )
    )
    conditions = {
        "n_reviews": "true",
        "n_positive": LABEL,
        "n_negative": f"NOT {LABEL}",
    }
    counts = {
        f"raw_{name}": f"count_if({condition})"
        for name, condition in conditions.items()
    }
    counts |= {
        f"active_{name}": f"count_if(active AND {condition})"
        for name, condition in conditions.items()
    }
    per_game = (
        active_users.attach(reviews)
        .groupBy("app_id")
        .agg(*formulas_to_columns({WEIGHT_COLUMN: "count(*)", **counts}))
    )
    games = LookupTable.store(per_game, "app_id")
    active_games = games.derive(
        games.rows.filter(
            f"app_id IS NOT NULL AND active_n_reviews >= {MIN_GAME_REVIEWS}"
        )
    )

    def summarize_stage(
        name: str, stage_users: DataFrame, stage_games: DataFrame, prefix: str
    ) -> list[DataFrame]:
        sums = {metric: f"sum({prefix}_{metric})" for metric in conditions}
        return [
            stage_users.agg(
                *formulas_to_columns({"stage": f"'{name}'", "n_users": "count(*)"})
            ),
            stage_games.agg(
                *formulas_to_columns(
                    {"stage": f"'{name}'", "n_games": "count(app_id)", **sums}
                )
            ),
        ]

    retained_users = (
        active_games.restrict(active_users.restrict(reviews))
        .select("user_id")
        .distinct()
    )
    partial_counts = [
        *summarize_stage("raw", users.rows, games.rows, "raw"),
        *summarize_stage(
            "active_users",
            active_users.rows,
            games.rows.filter("active_n_reviews > 0"),
            "active",
        ),
        *summarize_stage("active_games", retained_users, active_games.rows, "active"),
    ]
    totals = _merge_counts(
        partial_counts,
        ["stage"],
        ["n_reviews", "n_users", "n_games", "n_positive", "n_negative"],
    )
    return totals.selectExpr(
        "*", "try_divide(n_positive, n_positive + n_negative) AS positive_share"
    )


def compute_threshold_grid(
    reviews: DataFrame, user_thresholds: Sequence[int], game_thresholds: Sequence[int]
) -> DataFrame:
    """Count the reviews, users and games that ``clean_reviews`` would keep for each pair of thresholds.

    All pairs share two aggregations. One counts each game's reviews under each user threshold. The other finds each
    user's most reviewed game, since an active user is retained if and only if that game is.
    """
    user_thresholds, game_thresholds = sorted(set(user_thresholds)), sorted(
        set(game_thresholds)
    )
    users = find_active_keys(reviews, "user_id", user_thresholds[0])
    with_user_counts = users.attach(
        reviews.select(*ID_COLUMNS).dropna(), [WEIGHT_COLUMN], "inner", reread=True
    )
    with_user_counts = with_user_counts.withColumnRenamed(WEIGHT_COLUMN, "user_rows")
    count_exprs = {
        f"size_{threshold}": f"count_if(user_rows >= {threshold})"
        for threshold in user_thresholds
    }
    games = LookupTable.store(
        with_user_counts.groupBy("app_id").agg(
            *formulas_to_columns({WEIGHT_COLUMN: "count(*)", **count_exprs})
        ),
        "app_id",
    )
    max_exprs = {name: f"max({name})" for name in ("user_rows", *count_exprs)}
    per_user = (
        games.attach(with_user_counts, how="inner")
        .groupBy("user_id")
        .agg(*formulas_to_columns(max_exprs))
    )

    game_structs, user_structs = [], []
    for user_min, game_min in product(user_thresholds, game_thresholds):
        key_fields = f"{user_min} AS min_user_reviews, {game_min} AS min_game_reviews"
        is_retained = f"size_{user_min} >= {max(game_min, 1)}"
        game_structs.append(
            f"struct({key_fields}, sum(IF({is_retained}, size_{user_min}, 0)) AS n_reviews, count_if({is_retained}) AS n_games)"
        )
        user_structs.append(
            f"struct({key_fields}, count_if(user_rows >= {user_min} AND {is_retained}) AS n_users)"
        )
    partial_counts = [
        df.agg(F.expr(f"array({', '.join(structs)}) AS cells")).selectExpr(
            "inline(cells)"
        )
        for df, structs in ((games.rows, game_structs), (per_user, user_structs))
    ]
    return _merge_counts(
        partial_counts,
        ["min_user_reviews", "min_game_reviews"],
        ["n_reviews", "n_users", "n_games"],
    )


def compute_k_core(
    reviews: DataFrame,
    min_user_reviews: int = MIN_USER_REVIEWS,
    min_game_reviews: int = MIN_GAME_REVIEWS,
) -> tuple[DataFrame, int]:
    """Return the largest set of reviews that satisfies both thresholds at once, and the number of iterations.

    Each review includes ``user_rows`` and ``game_rows``, the review counts of its user and game within that set. Only
    the remaining users and games are materialized between iterations. Both sets can only shrink, so the loop has
    converged when an iteration removes no games.
    """
    review_keys = reviews.select(*ID_COLUMNS).dropna()
    games = find_active_keys(review_keys, "app_id", min_game_reviews)
    n_iterations = 0
    while True:
        n_iterations += 1
        active_game_reviews = games.restrict(review_keys)
        prev_game_count = games.size
        users = find_active_keys(active_game_reviews, "user_id", min_user_reviews)
        games = find_active_keys(
            users.restrict(active_game_reviews), "app_id", min_game_reviews
        )
        if games.size == prev_game_count:
            break
    with_games = games.attach(review_keys, [WEIGHT_COLUMN], "inner").withColumnRenamed(
        WEIGHT_COLUMN, "game_rows"
    )
    with_users = users.attach(with_games, [WEIGHT_COLUMN], "inner").withColumnRenamed(
        WEIGHT_COLUMN, "user_rows"
    )
    return with_users.select(*ID_COLUMNS, "user_rows", "game_rows"), n_iterations


def _merge_counts(
    dfs: Sequence[DataFrame], keys: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Union small DataFrames that each have a subset of ``count_columns``, and sum the counts by key."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return unioned.groupBy(*keys).agg(
        *formulas_to_columns(
            {name: f"coalesce(sum({name}), 0)" for name in count_columns}
        )
    )
