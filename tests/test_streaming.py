"""Tests that streaming jobs match their batch equivalents across restarts and replayed micro-batches."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playlens.errors import StorageError
from playlens.learning.classifier import Classifier
from playlens.plans import (
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    ingest_sql,
    refresh_sql,
)
from playlens.session import settings
from playlens.sources.schemas import LABEL, REVIEW_MEASURES
from playlens.sources.stages import MANIFEST, read_stage
from playlens.sources.tables import read_table
from playlens.streaming import batches, gates, requests, reviews
from playlens.streaming.batches import ResultLog, read_file_stream
from tests import odd_rows
from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    run_sql,
    values,
)

ROWS = odd_rows.generate_all_tables()


@pytest.fixture
def run_with_a_crash(spark, tmp_path):
    """Return a runner that streams shuffled rows through a job in four micro-batches.

    It simulates a crash after the second batch is written but before it is committed, forcing a replay on restart.
    """

    def run(job, table, *paths, rows=None):
        source_dir = tmp_path / "source"
        output_dir = tmp_path / "output"
        source_dir.mkdir()
        shuffled_rows = random.Random(0).sample(
            rows or ROWS[table], len(rows or ROWS[table])
        )

        def process_batches(*batch_ids):
            for batch_id in batch_ids:
                pq.write_table(
                    make_arrow_table(table, shuffled_rows[batch_id::4]),
                    source_dir / f"{batch_id}.parquet",
                )
            return job(
                read_file_stream(spark, str(source_dir), table, max_files=1),
                *paths,
                str(output_dir),
            ).result()

        with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            process_batches(0, 1)
            for commit_file in ("1", ".1.crc"):
                Path(output_dir, "checkpoint", "commits", commit_file).unlink()
            return process_batches(2, 3)

    return run


def test_ingest_keeps_first_valid_line_per_review(
    spark, odd_tables, run_with_a_crash, tmp_path
):
    dedup_sql = f"FROM ({ingest_sql.GOOD_REVIEW_LINES}) QUALIFY line_id = min(line_id) OVER (PARTITION BY review_id)"
    result_df = run_with_a_crash(reviews.ingest_reviews, "review_lines")
    assert_same_rows(
        result_df, run_sql(dedup_sql, odd_tables).select(result_df.columns)
    )

    n_invalid = run_sql(
        f"SELECT sum(n_lines - n_good - n_skipped) FROM ({ingest_sql.LINES_BY_FILE})",
        odd_tables,
    )[0][0]
    assert (
        ResultLog(spark, str(tmp_path / "output"), "quarantine").read().count()
        == n_invalid.as_py()
    )


def test_upsert_keeps_latest_versions(odd_tables, run_with_a_crash):
    result_df = run_with_a_crash(reviews.upsert_reviews, "review_updates")
    assert_matches_sql(result_df, refresh_sql.LATEST_UPDATES, odd_tables)


def test_clean_reviews_writes_each_review_to_stage_exactly_once(
    spark, odd_tables, run_with_a_crash, monkeypatch, tmp_path
):
    monkeypatch.setattr(batches, "RUNS_PER_MERGE", 2)
    cleaned_df = run_with_a_crash(reviews.clean_reviews, "reviews")
    output_dir = str(tmp_path / "output")
    enriched_df = features.enrich_reviews(spark, odd_tables, output_dir)
    with pytest.raises(StorageError, match="filled by a stream"):
        cleaning.clean_reviews(spark, odd_tables, output_dir)
    assert_matches_sql(cleaned_df, cleaning_sql.CLEAN_REVIEWS, odd_tables)
    assert_matches_sql(enriched_df, features_sql.ENRICHED_REVIEWS, odd_tables)


def run_activity_filter(spark, activity_filter, batch_id, user_id_expr):
    """Filter a batch of 3,000 reviews and return the passed and pending row counts.

    ``user_id_expr`` is a SQL expression that derives each review's user from ``id``.
    """
    df = spark.range(3000 * batch_id, 3000 * (batch_id + 1)).selectExpr(
        "id AS review_id", f"{user_id_expr} AS user_id"
    )
    result = activity_filter.admit(df, batch_id)
    activity_filter.held.write(result.waiting, batch_id)
    return result.passed.count(), result.waiting.count()


def test_activity_filter_spreads_hot_key_across_partitions_in_every_join(
    spark, tmp_path, nothing_fits_in_memory, written
):
    activity_filter = gates.ActivityThresholdFilter(spark, str(tmp_path), "user_id", 5)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert [
            run_activity_filter(spark, activity_filter, i, "IF(id % 3 = 0, -1, id)")
            for i in (0, 1)
        ] == [(1000, 2000)] * 2
        joined_dfs = [
            df.withColumn("task", F.spark_partition_id())
            for df in written
            if "is_held" in df.columns
        ]
        max_partition_counts = [
            max(values(df.where("user_id = -1").groupBy("task").count(), "count"))
            for df in joined_dfs
        ]
    assert len(max_partition_counts) == 2 and max(max_partition_counts) < 500


def test_activity_filter_does_not_shuffle_state_for_small_batch(
    spark, tmp_path, written, capsys
):
    activity_filter = gates.ActivityThresholdFilter(spark, str(tmp_path), "user_id", 5)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert [
            run_activity_filter(spark, activity_filter, i, "id % 1000")
            for i in (0, 1, 2)
        ] == [(0, 3000), (6000, 0), (3000, 0)]
        assert not any(
            "SortMergeJoin" in get_physical_plan(df, capsys) for df in written
        )


def test_activity_filter_evicts_emitted_rows_without_rewriting_older_runs(
    spark, tmp_path, monkeypatch, written
):
    monkeypatch.setattr(batches, "RUNS_PER_MERGE", 3)
    activity_filter = gates.ActivityThresholdFilter(spark, str(tmp_path), "user_id", 5)
    user_id_exprs = [
        "id % 1000",
        "id % 1000",
        "1000 + id % 1000",
        "-id",
        "id % 1000",
        "-id",
        "1000 + id % 1000",
    ]
    results = [
        run_activity_filter(spark, activity_filter, i, expr)
        for i, expr in enumerate(user_id_exprs)
    ]
    assert results == [
        (0, 3000),
        (6000, 0),
        (0, 3000),
        (0, 3000),
        (3000, 0),
        (0, 3000),
        (6000, 0),
    ]
    assert [
        activity_filter.held.folders.read([run]).count() for run in ("0-2", "3-5")
    ] == [3000, 6000]
    assert [
        activity_filter.counts.folders.read([run]).count() for run in ("0-2", "3-5")
    ] == [2000, 7000]
    joined_dfs = [df for df in written if "is_held" in df.columns]
    assert [
        i
        for i, df in enumerate(joined_dfs)
        if any("held_by" in file for file in df.inputFiles())
    ] == [1, 6]


def test_result_log_compacts_old_batches_without_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "RUNS_PER_MERGE", 2)
    log = ResultLog(spark, str(tmp_path), "log")
    for batch_id in (0, 1, 2, 3, 4, 4, 5, 6):
        log.write(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    for df in (log.read(), read_stage(spark, str(tmp_path / "log"))):
        assert values(df, "id") == list(range(7))
        assert {
            Path(file).parent.name.partition("=")[2] for file in df.inputFiles()
        } == {"0-3", "4-5", "6"}

    (tmp_path / "log" / "batch_no=6" / MANIFEST).unlink()
    assert values(log.read(), "id") == list(range(6))


def test_game_stats_aggregate_all_batches(odd_tables, run_with_a_crash):
    result_df = run_with_a_crash(reviews.game_stats, "reviews")
    counts_sql = "SELECT app_id, count(*) AS n_reviews FROM reviews GROUP BY app_id"
    expected = run_sql(
        f"FROM ({features_sql.GAME_FEATURES}) JOIN ({counts_sql}) USING (app_id)",
        odd_tables,
    )
    assert_same_rows(result_df, expected.select(result_df.columns))


def test_request_traffic_groups_by_hour_regardless_of_session_time_zone(
    spark, odd_tables, run_with_a_crash
):
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Warsaw"}):
        result_df = run_with_a_crash(requests.request_traffic, "api_requests")
    requests_pdf = run_sql(ingest_sql.CLASSIFIED_REQUESTS, odd_tables).to_pandas()
    requests_pdf["n_ids"] = requests_pdf.app_ids.str.len().where(
        requests_pdf.kind == "well_formed", 0
    )
    kinds = ("well_formed", "empty", "malformed")
    expected = [
        (
            hour,
            len(group),
            *(sum(group.kind == kind) for kind in kinds),
            sum(group.n_ids),
            max(group.n_ids),
        )
        for hour, group in requests_pdf.groupby(requests_pdf.received_at.dt.floor("h"))
    ]
    assert values(result_df, *result_df.columns) == expected


def test_replayed_review_scores_match_batch_scores(
    spark, odd_tables, odd_run, run_with_a_crash
):
    changed_at = ROWS["review_updates"][0][1]
    updates = [
        (update_id, changed_at, *review)
        for update_id, review in enumerate(ROWS["reviews"])
    ]
    stage_paths = (f"{odd_run}/model", f"{odd_run}/enriched")
    scores_df = run_with_a_crash(
        reviews.score_reviews,
        "review_updates",
        *stage_paths,
        rows=updates + updates[:300],
    )

    enriched_df = read_stage(spark, stage_paths[1])
    user_ids, app_ids = (set(values(enriched_df, key)) for key in ("user_id", "app_id"))
    expected = [
        (update[0], update[-1], update[3] in user_ids, update[4] in app_ids)
        for update in updates
    ]
    assert values(scores_df, "update_id", LABEL, "known_user", "known_game") == expected
    assert scores_df.where("probability BETWEEN 0 AND 1").count() == len(updates)

    raw_df = read_table(spark, odd_tables, "reviews").join(
        read_table(spark, odd_tables, "games"), "app_id"
    )
    non_null_df = raw_df.dropna(
        subset=[*REVIEW_MEASURES, "price_final", "positive_ratio"]
    )
    batch_scores_df = Classifier.load(spark, stage_paths[0]).score(
        enriched_df.join(non_null_df, "review_id", "semi")
    )
    assert batch_scores_df.count() > 500
    assert_same_rows(
        scores_df.join(batch_scores_df, "review_id", "semi").select(
            *batch_scores_df.columns
        ),
        batch_scores_df,
    )


def count_state_stores(spark, tmp_path, job, table, run_dir):
    """Run a job with a high shuffle partition count and return the number of state stores per stateful operator."""
    (tmp_path / "source").mkdir()
    pq.write_table(
        make_arrow_table(table, ROWS[table]), tmp_path / "source" / "0.parquet"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        stream_df = read_file_stream(spark, str(tmp_path / "source"), table)
        assert (
            not job(stream_df, f"{run_dir}/model", f"{run_dir}/enriched", str(tmp_path))
            .result()
            .isEmpty()
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    return [
        len(list(operator_dir.glob("[0-9]*")))
        for operator_dir in (tmp_path / "checkpoint" / "state").iterdir()
    ]


def test_answer_requests_uses_one_state_store_per_core(spark, odd_run, tmp_path):
    store_counts = count_state_stores(
        spark, tmp_path, requests.answer_requests, "api_requests", odd_run
    )
    assert store_counts == [spark.sparkContext.defaultParallelism] * 2


def test_score_reviews_uses_configured_state_partitions(spark, odd_run, tmp_path):
    with settings(spark, {"spark.playlens.statePartitions": "3"}):
        assert count_state_stores(
            spark, tmp_path, reviews.score_reviews, "review_updates", odd_run
        ) == [3, 3]
