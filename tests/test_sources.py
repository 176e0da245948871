"""Tests for readers, parsers and persisted tables. All malformed inputs are synthetic."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from playlens.errors import SchemaError, StorageError
from playlens.plans import ingest
from playlens.session import run_in_parallel, settings
from playlens.sources import keyed_table, requests
from playlens.sources.keyed_table import KeyedTable
from playlens.sources.scratch import (
    CHECKPOINT_DIR,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from playlens.sources.stages import read_stage, write_stage
from playlens.sources.tables import MULTI_LINE_TABLES, conform_to_schema, read_table
from tests.helpers import assert_same_rows, get_physical_plan, make_input_table, values


@pytest.mark.parametrize("table", ["reviews", "games"])
def test_csv_round_trip_preserves_values(spark, odd_tables, tmp_path, table):
    df = read_table(spark, odd_tables, table)
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.repartition(3).write.csv(
        str(tmp_path / f"{table}.csv"), header=True, escape='"', **whitespace_options
    )
    assert_same_rows(
        read_table(spark, str(tmp_path), table), df.replace("", None), tolerance=0
    )


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "recommendations.csv").write_text(
        "app_id,helpful,funny,date,is_recommended,hours,user_id,review_id,stars\n3,1,,2020-01-05,True,nan,2,1,4.5\n"
    )
    (review,) = read_table(spark, str(tmp_path), "reviews").collect()
    assert (review.review_date, review.is_recommended, review.stars) == (
        "2020-01-05",
        True,
        4.5,
    )
    assert (review.review_id, review.funny, review.hours) == (1, None, None)


def test_csv_type_mismatch_fails_scan(spark, tmp_path):
    (tmp_path / "games.csv").write_text(
        "app_id,title,positive_ratio,user_reviews,price_final\n1,One,1,1,free\n"
    )
    with pytest.raises(Exception, match="Not a number in price_final: free"):
        read_table(spark, str(tmp_path), "games").collect()


def test_line_breaks_in_titles_are_preserved(spark, tmp_path):
    (tmp_path / "games.csv").write_bytes(
        b'app_id,title,positive_ratio,user_reviews,price_final\n1,"a\r\nb",1,1,1\n2,"a\rb\n",1,1,1\n3,"\\""",1,1,1\n'
    )
    assert values(read_table(spark, str(tmp_path), "games"), "title") == [
        "a\r\nb",
        "a\rb\n",
        '\\"',
    ]


def test_multiline_csv_tables_are_configurable(spark, tmp_path):
    (tmp_path / "liked_games.csv").write_text(
        'request_id,app_id,note\n1,2,"two\nlines"\n'
    )
    with settings(spark, {MULTI_LINE_TABLES: "games,liked_games"}):
        assert read_table(spark, str(tmp_path), "liked_games").collect() == [
            (1, 2, "two\nlines")
        ]


def test_accounts_are_ingested_from_csv_directory(spark, tmp_path):
    csv_dir = tmp_path / "user_accounts.csv"
    csv_dir.mkdir()
    for name, records in {
        "a": f"{2**63 - 1},,0\n",
        "b": f"{-(2**63)},5,\n1,2,3\n",
        "c": "",
    }.items():
        (csv_dir / f"{name}.csv").write_text(
            "user_id,products,reviews_written\n" + records
        )
    for _ in range(2):
        loaded_df = ingest.ingest_export(
            spark, str(tmp_path), "user_accounts", str(tmp_path / "out")
        )
    assert values(loaded_df, *loaded_df.columns) == [
        (-(2**63), 5, None),
        (1, 2, 3),
        (2**63 - 1, None, 0),
    ]

    (csv_dir / "d.csv").write_text("products,user_id,reviews_written\n1,2,3\n")
    with pytest.raises(Exception, match="header does not conform"):
        ingest.ingest_export(spark, str(tmp_path), "user_accounts")


def test_metadata_is_read_from_json_files(spark, tmp_path):
    (tmp_path / "games_metadata.json").write_text(
        '{"app_id": 1, "tags": ["RPG"], "other": 5}\n{"app_id": 2}\n'
    )
    metadata_df = read_table(spark, str(tmp_path), "games_metadata")
    assert values(metadata_df, *metadata_df.columns) == [
        (1, None, ["RPG"]),
        (2, None, None),
    ]


def test_invalid_inputs_raise_descriptive_errors(spark, tmp_path):
    (tmp_path / "user_accounts.csv").write_text("user_id,games\n1,2\n")
    with pytest.raises(SchemaError, match="products, reviews_written"):
        read_table(spark, str(tmp_path), "user_accounts")
    with pytest.raises(StorageError, match="games.parquet"):
        read_table(spark, str(tmp_path), "games")
    with pytest.raises(SchemaError, match="app_id of liked_games must be bigint"):
        conform_to_schema(
            spark.sql("SELECT 1 AS request_id, 'x' AS app_id"), "liked_games"
        )


def test_request_with_any_invalid_token_is_malformed(spark):
    requests_df = make_input_table(
        spark, "api_requests", ids=["410, 2250", "", None, "1,x", "1,", "+007"]
    )
    assert values(requests.classify_requests(requests_df), "kind", "app_ids") == [
        (requests.WELL_FORMED, [410, 2250]),
        *[(requests.EMPTY, None)] * 2,
        *[(requests.MALFORMED, None)] * 2,
        (requests.WELL_FORMED, [7]),
    ]


@pytest.mark.parametrize(
    ("job", "feed", "name", "n_skipped"),
    [
        (ingest.ingest_reviews_csv, "review_lines", "loaded_reviews", 5),
        (ingest.ingest_catalog_csv, "catalog_lines", "loaded_catalog", 3),
        (ingest.ingest_game_metadata, "metadata_lines", "loaded_metadata", 2),
    ],
)
def test_each_line_is_loaded_skipped_or_quarantined_once(
    spark, odd_tables, tmp_path, job, feed, name, n_skipped
):
    for _ in range(2):
        valid_df = job(spark, odd_tables, str(tmp_path))
    raw_df = read_table(spark, odd_tables, feed)
    quarantine_df = read_stage(spark, str(tmp_path / f"{name}_quarantine"))
    assert valid_df.count() + quarantine_df.count() + n_skipped == raw_df.count()
    assert quarantine_df.drop("reason").exceptAll(raw_df).isEmpty()


def test_read_stage_preserves_schema_and_rejects_partial_writes(spark, tmp_path):
    df = spark.sql("SELECT 1Y AS flag, '2020' AS year")
    write_stage(df, str(tmp_path / "whole"), ["year"])
    assert_same_rows(read_stage(spark, str(tmp_path / "whole")), df)

    df.write.parquet(str(tmp_path / "cut"))
    with pytest.raises(StorageError, match="no complete stage"):
        read_stage(spark, str(tmp_path / "cut"))


def test_write_stage_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(StorageError, match="notes.txt"):
        write_stage(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(conf={CHECKPOINT_DIR: "hdfs:///x"}, sparkContext=context)
        )
        == "hdfs:///x"
    )
    with pytest.raises(StorageError, match=CHECKPOINT_DIR):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_deletes_only_tables_from_its_own_threads(spark):
    def write_scratch_file():
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    unscoped_file = write_scratch_file()
    with scratch_scope(spark):
        (scoped_file,) = run_in_parallel(spark, write_scratch_file)
        assert scoped_file.exists()
    assert (
        unscoped_file.exists()
        and write_scratch_file().exists()
        and not scoped_file.exists()
    )


def make_versioned_rows(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS t(id, version)"
    )


def test_keyed_table_keeps_latest_version_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SETS", 2)
    table = KeyedTable(spark, str(tmp_path), "id", ["version"])
    for rows in ([(1, 5), (2, 1)], [(2, 3), (2, 2)], [(1, 4), (3, 1), (2, 4)]):
        table.merge(make_versioned_rows(spark, *rows))
    assert values(table.snapshot(), "id", "version") == [(1, 5), (2, 3)]
    assert values(table.read(), "id", "version") == [(1, 5), (2, 4), (3, 1)]


def test_cumulative_merge_supersedes_earlier_change_sets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id")
    table.replace(make_versioned_rows(spark, (1, 1), (2, 1)))
    table.merge(
        make_versioned_rows(spark, (1, 0), (3, 2)),
        is_deleted="version = 0",
        cumulative=True,
    )
    assert values(table.read(), "id", "version") == [(2, 1), (3, 2)]
    table.merge(make_versioned_rows(spark, (2, 9)), cumulative=True)
    assert values(table.read(), "id", "version") == [(1, 1), (2, 9)]


def test_failed_merge_does_not_corrupt_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id")
    table.replace(make_versioned_rows(spark, (1, 1)))
    make_versioned_rows(spark, (1, 2)).write.parquet(
        str(Path(table.path, "0000000002-changes"))
    )
    assert values(table.read(), "version") == [1]
    table.merge(make_versioned_rows(spark, (1, 3)))
    assert values(table.read(), "version") == [3]


def test_small_merges_do_not_rewrite_or_shuffle_large_snapshot(
    spark, tmp_path, capsys, nothing_fits_in_memory
):
    table = KeyedTable(spark, str(tmp_path), "id")
    table.replace(spark.range(100_000).selectExpr("id", "xxhash64(id) AS version"))
    for version in range(40):
        table.merge(
            spark.sql(f"SELECT {version % 20}L AS id, {version}L AS version"),
            is_deleted="version = 25",
        )
    assert [path.name for path in tmp_path.glob("*-snapshot")] == [
        "0000000001-snapshot"
    ]
    assert values(table.read().filter("id < 20"), "version") == [
        version for version in range(20, 40) if version != 25
    ]
    assert table.read().count() == 99_999
    unchanged_rows_plan = get_physical_plan(table.read(), capsys).partition(
        "SortMergeJoin"
    )[0]
    assert (
        "BroadcastHashJoin" in unchanged_rows_plan
        and "Exchange" not in unchanged_rows_plan.partition("FileScan")[0]
    )


def test_json_array_is_loaded_like_json_lines(spark, tmp_path):
    valid_record = '{\n    "tags": ["a", "a"],\n    "app_id": 1, "description": "caf\\u00e9\\n"\n  }'
    invalid_records = [
        '{"app_id": 1.0}',
        '{"app_id": 2, "app_id": "3"}',
        '"{\\"app_id\\": 4}"',
        "null",
        "[5]",
        "{}",
    ]
    path = tmp_path / "games_metadata.json"
    path.write_text(f"[\n  {valid_record},\n  {valid_record}\n]\n")
    expected = [(1, "café\n", ["a", "a"])] * 2
    assert (
        list(map(tuple, read_table(spark, str(tmp_path), "games_metadata").collect()))
        == expected
    )

    path.write_text(
        "[\n  " + ",\n  ".join([valid_record, *invalid_records, valid_record]) + "\n]\n"
    )
    assert (
        list(
            map(
                tuple,
                ingest.ingest_metadata_document(
                    spark, str(path), str(tmp_path)
                ).collect(),
            )
        )
        == expected
    )
    assert read_stage(
        spark, str(tmp_path / "loaded_metadata_document_quarantine")
    ).count() == len(invalid_records)
    path.write_text(" [ ] ")
    assert (
        ingest.ingest_metadata_document(spark, str(path), str(tmp_path)).collect() == []
    )


@pytest.mark.parametrize(
    "text", ['[{"app_id": 1}', '[{"app_id": 1}] x', '{"app_id": 1}', "[1,]"]
)
def test_invalid_json_array_raises_storage_error(spark, tmp_path, text):
    (tmp_path / "broken.json").write_text(text)
    with pytest.raises(StorageError, match="not one valid JSON array"):
        ingest.ingest_metadata_document(spark, str(tmp_path / "broken.json"))
