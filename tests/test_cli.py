"""Tests for the command-line interface."""

import shutil
from pathlib import Path

import pytest

from playlens import cli
from playlens.sources.stages import read_stage
from tests.helpers import values


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for name in cli.BATCH_JOBS | cli.STREAMING_JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--result-dir" in capsys.readouterr().out


def test_every_job_is_documented():
    docs = Path(__file__).parents[1].joinpath("docs", "jobs.md").read_text()
    assert [
        name for name in cli.BATCH_JOBS | cli.STREAMING_JOBS if f"`{name}`" not in docs
    ] == []


def test_options_are_parsed_as_job_parameter_types():
    arguments = "run_training --data-dir in --time-limit 1.5 --no-hold-out --candidates logistic boosted_trees"
    options = cli.build_parser().parse_args(arguments.split())
    assert (options.time_limit, options.hold_out, options.candidates) == (
        1.5,
        False,
        ["logistic", "boosted_trees"],
    )
    assert (options.output_dir, options.max_training_rows) == (None, 50_000)


def test_batch_job_writes_and_prints_result(spark, odd_tables, tmp_path, capsys):
    options = ["--data-dir", odd_tables, "--result-dir", str(tmp_path)]
    options += ["--user-thresholds", "2", "4", "--game-thresholds", "1"]
    assert cli.main(["activity_threshold_grid", *options]) == 0
    assert values(
        read_stage(spark, str(tmp_path / "activity_threshold_grid_result")),
        "min_user_reviews",
    ) == [2, 4]
    assert "n_reviews" in capsys.readouterr().out


def test_streaming_job_processes_available_input_and_exits(
    spark, odd_tables, tmp_path, capsys
):
    (tmp_path / "source").mkdir()
    shutil.copy(Path(odd_tables, "review_updates.parquet"), tmp_path / "source")
    options = [
        "--source-dir",
        str(tmp_path / "source"),
        "--output-dir",
        str(tmp_path / "output"),
    ]
    assert cli.main(["stream_upsert_reviews", *options]) == 0
    assert "changed_at" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    ["approx_game_median_hours --rank-error 0", "train_stacked_classifier --folds 1"],
)
def test_error_message_names_invalid_option(
    spark, odd_tables, odd_run, capsys, arguments
):
    job, option, value = arguments.split()
    output_options = ["--output-dir", odd_run] if job.startswith("train") else []
    assert (
        cli.main([job, option, value, "--data-dir", odd_tables, *output_options]) == 1
    )
    assert option.lstrip("-").replace("-", "_") in capsys.readouterr().err


def test_missing_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert cli.main(["user_features", "--data-dir", str(tmp_path)]) == 1
    assert "reviews.parquet" in capsys.readouterr().err
