"""Tests that lookup joins match plain joins, broadcast only tables of known size, and salt hot keys."""

import pytest
from pyspark.sql import functions as F

from playlens.operators.lookup import WEIGHT_COLUMN, LookupTable
from playlens.session import BROADCAST_BYTES, settings
from tests.helpers import assert_same_rows, get_physical_plan

N_FACTS = 9000


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table in which a third of the rows share one join key and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 END AS key"
    return spark.range(N_FACTS).selectExpr("id AS review_id", key_expr)


@pytest.fixture(scope="module", params=["weighted", "unweighted"])
def table(facts, request):
    df = (
        facts.filter("key < 900")
        .groupBy("key")
        .agg(F.count("*").alias(WEIGHT_COLUMN))
        .withColumn("name", F.hex("key"))
    )
    return LookupTable.store(
        df if request.param == "weighted" else df.drop(WEIGHT_COLUMN), "key"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join(facts, table, nothing_fits_in_memory, how):
    expected = facts.join(table.rows, "key", how).select("review_id", "key", "name")
    assert_same_rows(table.attach(facts, how=how), expected)


def test_restrict_and_cluster_keep_only_matching_rows(facts, table):
    expected = facts.filter("key < 900")
    assert_same_rows(table.restrict(facts), expected)
    assert_same_rows(table.cluster(facts), expected)


def test_large_table_is_pruned_to_batch_keys(spark, facts, table):
    batch = facts.filter("review_id < 30")
    with settings(spark, {BROADCAST_BYTES: "5000"}):
        pruned = table.narrowed_to(batch)
        assert pruned.size == 11 and pruned.fits_broadcast(["name"])
        assert_same_rows(pruned.attach(batch), table.attach(batch))


def test_hot_key_is_spread_across_partitions(
    spark, facts, table, nothing_fits_in_memory
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = (
            table.attach(facts).groupBy(F.spark_partition_id()).count().collect()
        )
    assert max(size for _, size in partition_sizes) < N_FACTS / 4


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_hot_key_filtered_out_of_lookup_is_still_salted(
    spark, facts, table, nothing_fits_in_memory, how
):
    filtered = table.derive(table.rows.filter("key > 0"))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = filtered.attach(facts, (), how).withColumn(
            "task", F.spark_partition_id()
        )
        assert joined.filter("key = 0").select("task").distinct().count() > 4


def test_string_columns_count_toward_broadcast_size(spark, facts, capsys):
    table = LookupTable.measure(
        spark.range(10).selectExpr(
            "id AS key", "id AS number", "repeat('x', 1000) AS text"
        ),
        "key",
    )
    with settings(spark, {BROADCAST_BYTES: "5000"}):
        assert "SortMergeJoin" not in get_physical_plan(
            table.attach(facts, ["number"]), capsys
        )
        assert "SortMergeJoin" in get_physical_plan(
            table.attach(facts, ["text"]), capsys
        )


def test_store_computes_statistics_for_empty_table(facts):
    table = LookupTable.store(
        facts.filter("key < 0").groupBy("key").agg(F.count("*").alias(WEIGHT_COLUMN)),
        "key",
        top="max(key)",
    )
    assert (table.size, table.totals["weight"], table.totals["top"]) == (0, 0, None)
