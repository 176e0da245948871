"""Scan-count tests for ActivityThresholdFilter.

The filter scans a batch once to count it and once to split it. Downstream steps read only the rows they need.
"""

import pytest

from playlens.session import BROADCAST_BYTES, settings
from playlens.sources.scratch import materialize
from playlens.streaming.gates import ActivityThresholdFilter
from tests.helpers import count_rows_read, make_input_table, values


@pytest.fixture(scope="module")
def batch(spark):
    """Return a skewed batch in which one user has a third of the reviews and all others have one each."""
    return materialize(
        spark.range(3000).selectExpr(
            "id AS review_id", "IF(id % 3 = 0, -1, id) AS user_id"
        )
    )


@pytest.fixture
def gate(spark, tmp_path):
    return ActivityThresholdFilter(spark, str(tmp_path), "user_id", 3)


def test_subsequent_batch_is_scanned_twice(gate, batch, written):
    gate.held.write(gate.admit(batch, 0).waiting, 0)
    written.clear()
    gate.admit(batch, 1)
    assert sum(set(batch.inputFiles()) <= set(df.inputFiles()) for df in written) == 2


def test_passed_and_pending_outputs_scan_only_their_own_rows(spark, gate, batch):
    result = gate.admit(batch, 0)
    assert [
        count_rows_read(spark, df.collect) for df in (result.passed, result.waiting)
    ] == [1000, 2000]


@pytest.mark.parametrize(("broadcast_bytes", "n_copies"), [("1000000", 0), ("0", 1)])
def test_materialized_batch_is_rewritten_only_after_shuffle(
    spark, gate, batch, written, broadcast_bytes, n_copies
):
    with settings(spark, {BROADCAST_BYTES: broadcast_bytes}):
        assert gate.admit(batch, 0, stored=True).passed.count() == 1000
    assert sum("review_id" in df.columns for df in written) == n_copies


@pytest.mark.parametrize(
    ("broadcast_bytes", "stored"), [("1000000", True), ("0", False)]
)
def test_handles_null_users_duplicate_ids_and_empty_batches(
    spark, gate, broadcast_bytes, stored
):
    def process_batch(batch_id, review_ids, user_ids):
        result = gate.admit(
            make_input_table(spark, "reviews", review_id=review_ids, user_id=user_ids),
            batch_id,
            stored,
        )
        return values(result.passed, "review_id"), values(
            gate.held.write(result.waiting, batch_id), "review_id"
        )

    with settings(spark, {BROADCAST_BYTES: broadcast_bytes}):
        assert process_batch(0, [1, 1, 2, 3, 4, 5], [7, 7, 8, None, None, None]) == (
            [],
            [1, 1, 2],
        )
        assert process_batch(1, [], []) == ([], [])
        assert process_batch(2, [1, 6, 7], [7, 9, None]) == ([1, 1, 1], [6])
        assert process_batch(3, [8, 9, 10], [7, 8, 8]) == ([2, 8, 9, 10], [])
    assert values(gate.counts.folders.read([3]), "user_id", "n_rows", "n_before") == [
        (7, 1, 3),
        (8, 2, 1),
    ]
