"""Helpers for writing test inputs and comparing results."""

import math
import os
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillvoice.sources.datasets import DATASET_SCHEMAS


def write_rows(path: Path, dataset: str, rows: Iterable[Sequence | dict]) -> None:
    schema = DATASET_SCHEMAS[dataset]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_datasets(folder: Path, **datasets: Iterable[Sequence | dict]) -> str:
    """Write every dataset to `folder` as Parquet and return its path. Omitted datasets are written empty."""
    for name in DATASET_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, datasets.get(name, []))
    return str(folder)


def append_stream_file(
    folder: Path, dataset: str, rows: Iterable[Sequence | dict]
) -> None:
    """Add a Parquet file to a streaming source folder, with a later modification time than the previous files."""
    file_index = len(list(folder.glob("*.parquet")))
    write_rows(folder / f"{file_index}.parquet", dataset, rows)
    os.utime(folder / f"{file_index}.parquet", (1_700_000_000 + file_index,) * 2)


def read_rows(folder: str, dataset: str) -> list[dict]:
    return pq.read_table(f"{folder}/{dataset}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(folder: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def select_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def with_task_retries(df: DataFrame) -> DataFrame:
    """Return the same rows, forcing a retry by failing each task's first attempt after it emits all its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total shuffle write bytes of the Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).shuffleWriteBytes()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that the rows match, ignoring row and column order and comparing floats with a tolerance."""
    actual_rows, expected_rows = (
        _sort_rows(collect_rows(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"\n{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_rows(rows: Iterable[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        values = [row[name] for name in sorted(row)]
        non_float_key = [
            repr(_normalize_value(value))
            for value in values
            if not isinstance(value, float)
        ]
        return non_float_key, [value for value in values if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.timestamp()
    return value.normalize() + 0 if isinstance(value, Decimal) else value


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return _normalize_value(left) == _normalize_value(right)
