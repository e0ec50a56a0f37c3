"""Test helpers for result comparison, query plan inspection and fault injection."""

import math
import uuid
from contextlib import contextmanager, suppress
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa

from playmart import Warehouse
from playmart.sources.files import HadoopFileSystem

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_sorted(df) -> list[tuple]:
    """Collect a DataFrame's rows in a deterministic order."""
    return sorted(to_tuples(df.toArrow()), key=_row_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_rows_read(spark, job) -> int:
    """Run ``job()`` and return the number of input records read by its tasks."""

    def iter_stage_input_counts():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        jobs = map(tracker.getJobInfo, context.statusTracker().getJobIdsForTag(tag))
        for stage in {stage for info in jobs for stage in info.stageIds}:
            if tracker.getStageInfo(stage):
                yield context.statusStore().lastStageAttempt(stage).inputRecords()

    tag = uuid.uuid4().hex
    spark.sparkContext.addJobTag(tag)
    try:
        job()
    finally:
        spark.sparkContext.removeJobTag(tag)
    return sum(iter_stage_input_counts())


@contextmanager
def settings(spark, values: dict):
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_rename(number: int):
    """Simulate a crash at the job's ``number``-th rename. Each rename is a commit point.

    Yields a list that is non-empty afterwards if the crash was triggered.
    """
    rename_counter = count(1)
    failed_targets = []
    original_rename = HadoopFileSystem.rename

    def rename_or_crash(fs, source, target):
        if next(rename_counter) >= number:
            failed_targets.append(target)
            raise SimulatedCrash(target)
        original_rename(fs, source, target)

    with mock.patch.object(HadoopFileSystem, "rename", rename_or_crash), suppress(
        SimulatedCrash
    ):
        yield failed_targets


def data_files(folder) -> dict[str, int]:
    """Map each Parquet file under ``folder`` to its modification time."""
    root = Path(str(folder).removeprefix("file:"))
    return {str(path): path.stat().st_mtime_ns for path in root.rglob("*.parquet")}


@contextmanager
def unreadable(paths):
    """Temporarily corrupt files so that any job reading one fails."""
    contents = {Path(path): Path(path).read_bytes() for path in paths}
    assert contents
    for path, data in contents.items():
        path.write_bytes(bytes(len(data)))
    try:
        yield
    finally:
        for path, data in contents.items():
            path.write_bytes(data)


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse as a new session would, with no in-memory or catalog state."""
    warehouse.detach()
    return Warehouse(warehouse.spark, warehouse.location, warehouse.prefix)


def _row_sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, float(f"{value:.9g}") if isinstance(value, float) else value)
        for value in row
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
