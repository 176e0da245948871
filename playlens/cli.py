"""Command-line interface. Each job is exposed as a subcommand, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from playlens.errors import PlaylensError
from playlens.plans import (
    baselines,
    cleaning,
    evaluating,
    features,
    ingest,
    ranking,
    recommending,
    refresh,
    sampling,
    training,
)
from playlens.session import build_session
from playlens.sources import files
from playlens.sources.stages import write_stage
from playlens.streaming import requests, reviews
from playlens.streaming.batches import MAX_FILES_PER_BATCH, read_file_stream


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


# A batch job's first parameter is the session. A streaming job's is the input stream, named after its source table.
BATCH_JOBS = discover_jobs(
    ingest,
    cleaning,
    features,
    sampling,
    training,
    evaluating,
    baselines,
    ranking,
    recommending,
    refresh,
)
STREAMING_JOBS = {
    f"stream_{name}": job for name, job in discover_jobs(reviews, requests).items()
}


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run a job, print the first rows of its result, and return the exit code."""
    options = vars((parser or build_parser()).parse_args(argv))
    job_name = options.pop("job")
    master = options.pop("master")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playlens").setLevel(logging.INFO)
    try:
        result = _run_job(build_session(master), job_name, options)
        if result_dir:
            result = write_stage(
                result, files.join_path(result_dir, f"{job_name}_result")
            )
        result.show()
    except PlaylensError as error:
        print(f"{job_name}: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser(
    jobs: Mapping[str, Callable] | None = None,
    program: str = "playlens",
    description: str = "Review analytics and game recommendation on Spark.",
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Defaults to all batch and streaming jobs."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (jobs or BATCH_JOBS | STREAMING_JOBS).items():
        job_description = inspect.getdoc(job).replace("``", "")
        summary = job_description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=job_description
        )
        subparser.set_defaults(function=job)
        if name in STREAMING_JOBS:
            subparser.add_argument(
                "--source-dir",
                required=True,
                help="the folder in which Parquet files arrive",
            )
            subparser.add_argument(
                "--max-files",
                type=int,
                default=MAX_FILES_PER_BATCH,
                help="files per micro-batch",
            )
        type_hints = get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter, type_hints[parameter.name])
        subparser.add_argument(
            "--result-dir",
            help="a folder in which to store the whole result as Parquet",
        )
        subparser.add_argument(
            "--master", help="where to run, if spark-submit does not say"
        )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, param_type: Any
) -> None:
    if get_origin(param_type) is UnionType:
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is tuple:
        kwargs = {"type": get_args(param_type)[0], "nargs": "+"}
    else:
        kwargs = {"type": param_type}
    if parameter.default is parameter.empty:
        kwargs["required"] = True
    else:
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def _run_job(spark: SparkSession, job_name: str, options: dict[str, Any]) -> DataFrame:
    job = options.pop("function")
    if job_name not in STREAMING_JOBS:
        return job(spark, **options)
    table_name = next(iter(inspect.signature(job).parameters))
    return job(
        read_file_stream(
            spark, options.pop("source_dir"), table_name, options.pop("max_files")
        ),
        **options,
    ).result()
