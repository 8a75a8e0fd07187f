"""Test helpers for comparing results and building small inputs."""

import datetime
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import files
from shelfcast.sources.schemas import TABLES
from shelfcast.sources.warehouse import Warehouse


class DataSet:
    """A folder of source tables that can be queried from both Spark and DuckDB."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = str(folder)
        self.source = Warehouse(spark, str(folder))
        self.duck = duckdb.connect()
        for path in folder.glob("*.parquet"):
            self.duck.read_parquet(str(path)).create_view(path.stem)

    def run(self, query: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
        return query(self.spark, self.folder)

    def frame(self, sql: str) -> pd.DataFrame:
        result = self.duck.sql(sql)
        return pd.DataFrame(result.fetchall(), columns=result.columns)

    def assert_matches(self, actual: DataFrame, sql: str) -> None:
        expected = self.duck.sql(sql)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, including duplicates, with floats compared within ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, _collect_rows(rows)), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but {len(expected)} expected"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


def _collect_rows(rows: DataFrame | Iterable) -> Iterable:
    return rows.collect() if isinstance(rows, DataFrame) else rows


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return exact_values, [
        f"{round(value, 6) + 0.0}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def create_table_df(
    spark: SparkSession, table: str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(list(rows), TABLES[table].columns)


def january(day: int) -> datetime.date:
    """Return the given day of January 2025. Days past 31 roll over into later months."""
    return datetime.date(2024, 12, 31) + datetime.timedelta(day)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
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


@contextmanager
def stopped_before_commit(table: str, nth: int = 1) -> Iterator[None]:
    """Inject and expect a failure in the table's nth write, after the data files but before the commit marker."""
    original_create_text = files.create_text
    commit_attempts = []

    def create_text_or_fail(spark: SparkSession, location: str, text: str = "") -> None:
        if f"/{table}/_commits/" in location:
            commit_attempts.append(location)
            if len(commit_attempts) == nth:
                raise RuntimeError("stopped on purpose")
        original_create_text(spark, location, text)

    with mock.patch.object(files, "create_text", create_text_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_shuffle_row_counter(spark: SparkSession) -> Callable[[], int]:
    """Return a function that counts the shuffle records written since this call."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()

    def count_shuffled_rows() -> int:
        context.listenerBus().waitUntilEmpty()
        jobs = range(first_job_id, context.dagScheduler().numTotalJobs())
        tracker = spark.sparkContext.statusTracker()
        # Spark quickly evicts skipped stages from its status store. They wrote nothing, so ignore them.
        stages = filter(
            tracker.getStageInfo,
            {stage for job in jobs for stage in tracker.getJobInfo(job).stageIds},
        )
        return sum(
            context.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
            for stage in stages
        )

    return count_shuffled_rows


def make_max_task_row_counter(spark: SparkSession) -> Callable[[], int]:
    """Return a function that reports the maximum number of shuffle records read by any task since this call."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()

    def iter_task_row_counts(stage: int) -> Iterator[int]:
        attempt = context.statusStore().lastStageAttempt(stage)
        if attempt.shuffleReadRecords():
            tasks = context.statusStore().taskList(
                stage, attempt.attemptId(), attempt.numTasks()
            )
            task_metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
            yield from (
                metrics.get().shuffleReadMetrics().recordsRead()
                for metrics in task_metrics
                if metrics.isDefined()
            )

    def get_max_task_rows() -> int:
        context.listenerBus().waitUntilEmpty()
        jobs = range(first_job_id, context.dagScheduler().numTotalJobs())
        tracker = spark.sparkContext.statusTracker()
        stages = filter(
            tracker.getStageInfo,
            {stage for job in jobs for stage in tracker.getJobInfo(job).stageIds},
        )
        return max(
            (n_rows for stage in stages for n_rows in iter_task_row_counts(stage)),
            default=0,
        )

    return get_max_task_rows
