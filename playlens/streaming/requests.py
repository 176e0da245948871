"""Streaming jobs over the online request log.

A duplicate request can arrive arbitrarily late and must still count only once, so deduplication uses no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from playlens.functions.numeric import formulas_to_columns
from playlens.ranking.presets import BASIC
from playlens.ranking.recommender import Recommender
from playlens.ranking.reports import REPLY_SIZE, format_recommendations
from playlens.session import cached, run_in_parallel
from playlens.sources.requests import (
    EMPTY,
    MALFORMED,
    WELL_FORMED,
    classify_requests,
    explode_liked_ids,
    get_malformed_requests,
)
from playlens.streaming.batches import (
    BatchLog,
    ResultLog,
    RunningJob,
    start_deduplicated_query,
)

# Avoid date_trunc: it converts through the session time zone and would shift the hour skipped by daylight saving time.
_HOUR_START = (
    "timestampadd(HOUR, hour(received_at), CAST(date(received_at) AS TIMESTAMP_NTZ))"
)
_N_IDS = "bigint(coalesce(array_size(app_ids), 0))"
_COUNTS = {
    "n_requests": "count(*)",
    **{
        f"n_{kind}": f"count_if(kind = '{kind}')"
        for kind in (WELL_FORMED, EMPTY, MALFORMED)
    },
    "n_ids": f"sum({_N_IDS})",
}
_REQUEST_TRAFFIC_AGGS = {**_COUNTS, "max_ids": f"max({_N_IDS})"}
_BATCH_TRAFFIC_AGGS = {
    **{name: f"sum({name})" for name in _COUNTS},
    "max_ids": "max(max_ids)",
}


def answer_requests(
    api_requests: DataFrame,
    model_path: str,
    features_path: str,
    output_dir: str,
    interval: str | None = None,
) -> RunningJob:
    """Generate recommendations once per request from a saved model and enriched stage. Quarantine malformed ones."""
    spark = api_requests.sparkSession
    recommender = Recommender.load(spark, model_path, features_path, BASIC)
    answers_log = ResultLog(spark, output_dir, "answers")
    quarantine_log = ResultLog(spark, output_dir, "quarantine")

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        with cached(classify_requests(batch_df)) as requests:
            run_in_parallel(
                spark,
                lambda: answers_log.write(
                    format_recommendations(
                        recommender.recommend(explode_liked_ids(requests), REPLY_SIZE)
                    ),
                    batch_no,
                ),
                lambda: quarantine_log.write(
                    get_malformed_requests(requests), batch_no
                ),
            )

    return RunningJob(
        start_deduplicated_query(
            api_requests, "request_id", output_dir, process_batch, interval
        ),
        answers_log.read,
    )


def request_traffic(
    api_requests: DataFrame, output_dir: str, interval: str | None = None
) -> RunningJob:
    """Aggregate hourly counts of requests by kind and of their ids. Late requests count toward their event hour."""
    # The table has only one row per hour, so each batch writes a full snapshot.
    traffic_log = BatchLog(api_requests.sparkSession, output_dir, "traffic")

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        hourly_df = (
            classify_requests(batch_df)
            .groupBy(*formulas_to_columns({"hour_start": _HOUR_START}))
            .agg(*formulas_to_columns(_REQUEST_TRAFFIC_AGGS))
        )
        if batch_no:
            hourly_df = (
                hourly_df.union(traffic_log.read([batch_no - 1]))
                .groupBy("hour_start")
                .agg(*formulas_to_columns(_BATCH_TRAFFIC_AGGS))
            )
        traffic_log.write(hourly_df, batch_no)

    return RunningJob(
        start_deduplicated_query(
            api_requests, "request_id", output_dir, process_batch, interval
        ),
        traffic_log.read_last,
    )
