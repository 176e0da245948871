"""Compute deltas from review updates and catalog exports, so stored tables can be refreshed without a full rebuild.

Each refresh computes the cumulative delta since the base export. Its result therefore supersedes that of any earlier
refresh and does not depend on how the updates were batched or ordered.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.features.activity import (
    MIN_GAME_REVIEWS,
    MIN_USER_REVIEWS,
    MAX_ACTIVE_USER_SAMPLE,
    find_active_keys,
    cast_review_columns,
)
from playlens.features.games import (
    GAME_FEATURES,
    REVIEW_STATISTICS,
    build_game_table,
    with_catalog_features,
)
from playlens.features.users import USER_FEATURES, compute_user_statistics
from playlens.functions.numeric import formulas_to_columns, nan_to_null, with_formulas
from playlens.operators.latest import get_latest_records
from playlens.operators.lookup import WEIGHT_COLUMN, LookupTable
from playlens.sources.scratch import materialize

# Version ordering columns: the record with the highest values is the latest.
REVIEW_VERSION = ("changed_at", "update_id")
CATALOG_VERSION = ("exported_at", "line_id")
# Matches a user or game that has no reviews left.
IS_DELETED = f"{WEIGHT_COLUMN} IS NULL"

_ACTIVE_FLAG_BY_SIDE = {"in_before": "was_active", "in_after": "is_active"}


class ChangeSet:
    """A base table with unique keys and a change feed of full-row upserts, which may be out of order or duplicated."""

    def __init__(
        self,
        before: DataFrame,
        change_feed: DataFrame,
        key: str,
        newest_by: tuple[str, ...],
    ):
        self._changed = LookupTable.store(
            get_latest_records(nan_to_null(change_feed), [key], newest_by), key
        )
        self.key = key
        self.newest_by = newest_by
        self.before = nan_to_null(before)
        self.winners = self._changed.rows
        self._untouched, self._in_doubt = self.before.limit(0), self.before
        if not self._changed.fits_broadcast():
            key_filter = self._changed.key_filter()
            self._untouched, self._in_doubt = key_filter.rejected(
                self.before
            ), key_filter.passed(self.before)

    @property
    def replaced(self) -> DataFrame:
        """The base rows whose key appears in the change feed."""
        return self._in_doubt.join(self._changed.keys(), self.key, "semi")

    @cached_property
    def kept(self) -> DataFrame:
        """The base rows whose key is not in the change feed. The few that require a shuffle join are materialized."""
        unchanged = self._in_doubt.join(self._changed.keys(), self.key, "anti")
        return (
            unchanged
            if self._changed.fits_broadcast()
            else materialize(unchanged).unionByName(self._untouched)
        )

    @property
    def after(self) -> DataFrame:
        """The base table with the change feed applied."""
        return self.kept.unionByName(
            self.winners.drop(*self.newest_by), allowMissingColumns=True
        )

    def touched(self, column: str) -> LookupTable:
        """Return the distinct non-null values of ``column`` across the latest updates and the rows they replace."""
        return LookupTable.store(
            self.winners.select(column)
            .union(self.replaced.select(column))
            .dropna()
            .distinct(),
            column,
        )

    def upserts(self) -> DataFrame:
        """Return the latest update per key, with ``origin`` 'updated' if the key is in the base table, else 'inserted'."""
        existing_keys = self.replaced.select(self.key, F.lit("updated").alias("origin"))
        return self.winners.join(existing_keys, self.key, "left").fillna(
            {"origin": "inserted"}
        )


def diff_cleaned_reviews(changes: ChangeSet) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` cleaned reviews, with their new values (old values if removed).

    Old and new versions go through the activity filters together, flagged by membership in the before and after
    snapshots. Only versions that end up in exactly one snapshot are compared, which avoids joining the two cleaned
    tables. An unchanged review is considered only if its user crosses the activity threshold, or its game is not
    confirmed to be active in both snapshots.
    """

    def with_snapshot_flags(
        df: DataFrame, in_before: bool, in_after: bool
    ) -> DataFrame:
        return df.withColumns(
            {"in_before": F.lit(in_before), "in_after": F.lit(in_after)}
        )

    new_versions = with_snapshot_flags(
        changes.winners.drop(*changes.newest_by), False, True
    )
    changed_versions = materialize(
        with_snapshot_flags(changes.replaced, True, False).unionByName(
            new_versions, allowMissingColumns=True
        )
    )
    unchanged = with_snapshot_flags(changes.kept, True, True)
    users = _compute_key_activity(
        unchanged.unionByName(changed_versions), "user_id", MIN_USER_REVIEWS
    )
    still_active_users = users.derive(users.rows.filter("was_active AND is_active"))
    status_changed_users = users.derive(
        users.rows.filter("was_active <> is_active"), size=users.totals["n_crossing"]
    )
    confirmed_games = find_active_keys(
        still_active_users.broadcast_part(MAX_ACTIVE_USER_SAMPLE).restrict(unchanged),
        "app_id",
        MIN_GAME_REVIEWS,
    )

    candidates = (
        status_changed_users.sift(confirmed_games.restrict(unchanged))
        .unionByName(confirmed_games.exclude(unchanged))
        .unionByName(changed_versions)
    )
    confirmed_flags = confirmed_games.derive(
        confirmed_games.rows.selectExpr("app_id", "true AS is_proven")
    )
    versions = materialize(
        confirmed_flags.attach(_apply_activity_filter(candidates, users))
    )
    versions = _apply_activity_filter(
        versions,
        _compute_key_activity(
            versions, "app_id", MIN_GAME_REVIEWS, "count(is_proven) > 0"
        ),
    )

    single_snapshot_rows = cast_review_columns(versions.filter("in_before <> in_after"))
    value_struct = F.struct(
        *(name for name in changes.before.columns if name != "review_id")
    )
    version_pairs = single_snapshot_rows.groupBy("review_id").agg(
        F.max(F.when(F.col("in_before"), value_struct)).alias("old"),
        F.max(F.when(F.col("in_after"), value_struct)).alias("new"),
    )
    change_kind = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_kind"
    diff = version_pairs.filter("old IS DISTINCT FROM new").selectExpr(
        "review_id", "coalesce(new, old) AS review", change_kind
    )
    return diff.select("review_id", "review.*", "change_kind")


def _compute_key_activity(
    versions: DataFrame, key: str, min_reviews: int, is_confirmed: str = "false"
) -> LookupTable:
    """Return the keys that have at least ``min_reviews`` rows in either snapshot or that satisfy ``is_confirmed``."""
    flag_exprs = {
        name: f"{is_confirmed} OR count_if({side}) >= {min_reviews}"
        for side, name in _ACTIVE_FLAG_BY_SIDE.items()
    }
    activity = versions.groupBy(key).agg(
        *formulas_to_columns({WEIGHT_COLUMN: "count(*)", **flag_exprs})
    )
    return LookupTable.store(
        activity.filter("was_active OR is_active"),
        key,
        n_crossing="count_if(was_active <> is_active)",
    )


def _apply_activity_filter(versions: DataFrame, activity: LookupTable) -> DataFrame:
    """Clear each version's flag for the snapshots in which its key is inactive. Keys inactive in both are dropped."""
    flag_exprs = {
        side: f"{side} AND {name}" for side, name in _ACTIVE_FLAG_BY_SIDE.items()
    }
    return with_formulas(activity.attach(versions, how="inner"), flag_exprs).drop(
        *_ACTIVE_FLAG_BY_SIDE.values()
    )


def compute_user_changes(review_changes: ChangeSet, games: LookupTable) -> DataFrame:
    """Recompute the statistics of each affected user. Users with no reviews left match ``IS_DELETED``.

    Minimums and distinct counts cannot be updated by subtraction, so all reviews of the affected users are reread.
    """
    affected_users = review_changes.touched("user_id")
    updated_stats = compute_user_statistics(
        affected_users.sift(review_changes.after),
        games,
        scattered=not affected_users.fits_broadcast(USER_FEATURES),
    )
    return affected_users.rows.join(updated_stats.hint("merge"), "user_id", "left")


def compute_game_changes(
    stored_features: DataFrame, review_changes: ChangeSet, catalog_changes: ChangeSet
) -> DataFrame:
    """Recompute the features of each ``reviews_touched`` or ``catalog_touched`` game. Some may match ``IS_DELETED``.

    Games with only catalog changes reuse their statistics from ``stored_features``, and their reviews are not read.
    """
    review_keys = review_changes.touched("app_id")
    catalog_keys = catalog_changes.winners.selectExpr(
        "app_id", "true AS catalog_touched"
    )
    recomputed = build_game_table(
        review_keys.restrict(review_changes.after, reread=True),
        catalog_changes.after,
        GAME_FEATURES,
    )
    review_updates = review_keys.rows.join(
        recomputed.rows, "app_id", "left"
    ).withColumn("reviews_touched", F.lit(True))

    catalog_only = stored_features.join(catalog_keys, "app_id", "semi").join(
        review_keys.keys(), "app_id", "anti"
    )
    catalog_updates = with_catalog_features(
        catalog_only.select("app_id", *REVIEW_STATISTICS, "game_median_hours"),
        catalog_changes.winners,
    )
    updates = review_updates.union(
        catalog_updates.withColumn("reviews_touched", F.lit(False)).select(
            *review_updates.columns
        )
    )
    return updates.join(catalog_keys, "app_id", "left").fillna(
        {"catalog_touched": False}
    )
