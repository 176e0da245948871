"""Test that a bucketed table joins to a lookup table without a sort."""

from playlens.operators.lookup import LookupTable
from playlens.sources.buckets import BucketSpec
from playlens.sources.stages import read_stage, write_stage
from tests.helpers import get_physical_plan, values


def test_bucketed_join_avoids_sort_and_keeps_unmatched_rows(
    spark, nothing_fits_in_memory, tmp_path, capsys
):
    path = str(tmp_path / "facts")
    bucket_spec = BucketSpec("key", 8)
    write_stage(
        bucket_spec.deal(
            spark.range(100).selectExpr("id", "nullif(id % 10, 0) AS key")
        ),
        path,
        buckets=bucket_spec,
    )
    lookup_table = LookupTable.store(
        spark.range(7).selectExpr("id AS key", "2 * id AS twice"), "key"
    )

    joined_df = lookup_table.attach_in_buckets(read_stage(spark, path), ["twice"])
    plan = get_physical_plan(joined_df, capsys)
    assert "Sort" not in plan and plan.count("Exchange") == 1
    assert (
        values(joined_df, "twice") == [None, 2, 4, 6, 8, 10, 12, None, None, None] * 10
    )
