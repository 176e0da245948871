import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from playlens.plans.training import run_training
from playlens.session import (
    BROADCAST_BYTES,
    CATALOG_BLOCK_GAMES,
    PERCENTILE_VALUES,
    build_session,
    settings,
)
from playlens.sources.schemas import TABLES
from tests import odd_rows
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # The test tables are tiny, so tune for low task setup and planning overhead rather than throughput.
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd_tables"), **odd_rows.generate_all_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty_tables"), **{name: [] for name in TABLES}
    )


@pytest.fixture(scope="session")
def odd_run(spark, odd_tables, tmp_path_factory):
    """Return a directory with all five pipeline stages for the edge-case tables. Tests must not modify them."""
    output_dir = str(tmp_path_factory.mktemp("odd_run"))
    run_training(spark, odd_tables, output_dir)
    return output_dir


@pytest.fixture
def nothing_fits_in_memory(spark):
    """Force every operator to use its code path for very large tables."""
    limits = {BROADCAST_BYTES: "0", PERCENTILE_VALUES: "0", CATALOG_BLOCK_GAMES: "7"}
    with settings(spark, {**limits, "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame that a test writes to Parquet, so that its query plan can be inspected too."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    return written_dfs
