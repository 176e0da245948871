"""Helpers for building small test tables and comparing tables regardless of row order."""

import re
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playlens.sources.schemas import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows, using the declared schema of an input table."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLES[table_name].items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write input tables to a directory as Parquet and return its path."""
    data_dir.mkdir(exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def make_input_table(
    spark: SparkSession, table_name: str, **columns: list
) -> DataFrame:
    """Build an input table from the given columns. The first column defaults to 1..n and the others to null."""
    n_rows = len(next(iter(columns.values())))
    columns.setdefault(next(iter(TABLES[table_name])), range(1, n_rows + 1))
    rows = zip(
        *(columns.get(name, [None] * n_rows) for name in TABLES[table_name]),
        strict=True,
    )
    return spark.createDataFrame(make_arrow_table(table_name, list(rows)))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect(
        config={"memory_limit": "8GB", "temp_directory": ""}
    ) as connection:
        for name in TABLES:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(actual, run_sql(sql, data_dir))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns, types and rows. Doubles are compared with a relative and absolute ``tolerance``."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def assert_rank_within(
    estimate: float, column, quantile: float, relative_error: float
) -> None:
    """Assert that the estimate's rank is within ``relative_error`` of the quantile, with one row of extra slack."""
    assert (column < estimate).sum() <= (quantile + relative_error) * len(column) + 1
    assert (column <= estimate).sum() >= (quantile - relative_error) * len(column) - 1


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns, ordered by the first column of ``df``, as tuples (or scalars for a single column)."""
    rows = df.orderBy(df.columns[0]).select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    labels, scores = np.asarray(labels, bool), np.asarray(scores, float)
    return float(
        np.mean(
            [
                (np.sign(score - scores[~labels]).mean() + 1) / 2
                for score in scores[labels]
            ]
        )
    )


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the physical plan as text."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def assert_plan_scales(df: DataFrame, capsys) -> None:
    """Assert that the plan has no Cartesian or nested loop join, row-at-a-time Python UDF or unpartitioned window."""
    plan = get_physical_plan(df, capsys)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    """Return the shuffle write record count of each stage of an action, in descending order."""
    return sorted(
        (
            stage.shuffleWriteRecords()
            for stage in _collect_stage_metrics(spark, action)
        ),
        reverse=True,
    )


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total number of input records read by an action."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    # In a long session the status store evicts skipped stages first. They wrote nothing, so they can be ignored.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = (
        field
        for field in table.schema
        if field.type != pa.float64() and not pa.types.is_nested(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
