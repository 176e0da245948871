"""Test that bucketed writes preserve the existing row order."""

import pyarrow.parquet as pq
import pytest

from playlens.sources.buckets import BucketSpec
from playlens.sources.stages import read_stage, write_stage


@pytest.mark.parametrize("descending", [False, True])
def test_writes_one_file_per_bucket_and_preserves_row_order(
    spark, tmp_path, descending
):
    bucket_spec = BucketSpec("id", 3)
    partitioned_df = bucket_spec.deal(
        spark.range(100).selectExpr("id * 37 % 100 AS id")
    )
    sorted_df = (
        partitioned_df.sortWithinPartitions("id", ascending=False)
        if descending
        else partitioned_df
    )
    write_stage(sorted_df, str(tmp_path), buckets=bucket_spec)

    ids_by_file = [
        pq.read_table(file)["id"].to_pylist() for file in tmp_path.glob("*.parquet")
    ]
    assert len(ids_by_file) == 3 and all(
        ids == sorted(ids, reverse=descending) for ids in ids_by_file
    )
    assert (
        read_stage(spark, str(tmp_path))
        .join(spark.range(100).hint("merge"), "id")
        .count()
        == 100
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
