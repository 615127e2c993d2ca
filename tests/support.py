"""Helpers for building small test tables and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gaugeline import schemas, settings
from gaugeline.plans.sql import build_statement

NAN, INF = math.nan, math.inf
START_TIME = datetime(2025, 3, 1)

# Disable AQE partition coalescing so small shuffles keep multiple partitions, as large ones would.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
# Lower the thresholds so small tables exercise the code paths for hot keys and lookups too large to broadcast.
LARGE_SCALE_CONF = {
    **NO_COALESCE_CONF,
    settings.HOT_KEY_ROWS: "5",
    settings.BROADCAST_BYTES: "0",
}
# Use a time zone with daylight saving time and a half-hour offset, and disable ANSI mode.
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.ansi.enabled": "false",
}


def at(seconds: float) -> datetime:
    """Return the timestamp the given number of seconds after ``START_TIME``."""
    return START_TIME + timedelta(seconds=seconds)


def write_parquet(path: Path, rows: Sequence[tuple], schema: str) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_struct_array(
            pa.array(rows, to_arrow_type(StructType.fromDDL(schema)))
        ),
        path,
    )


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[tuple]], files: int = 1
) -> str:
    """Write each table to ``data_dir``, distributing its rows round-robin across ``files`` Parquet files."""
    for name, rows in tables.items():
        for index in range(files):
            write_parquet(
                data_dir / f"{name}.parquet" / f"{index}.parquet",
                rows[index::files],
                schemas.TABLES[name],
            )
    return str(data_dir)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            if path.stem in schemas.TABLES and path.stem in sql:
                connection.read_parquet(str(files)).to_table(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: str, name: str) -> pd.DataFrame:
    """Run one of the library's SQL statements in DuckDB to get the input for a brute-force computation."""
    return query_duckdb(data_dir, build_statement(name)).to_pandas()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as plain tuples, normalizing timestamps to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return [
        _normalize_value(row)
        for row in (result.to_pylist() if isinstance(result, pa.Table) else result)
    ]


def _sort_key(row: tuple) -> tuple:
    exact_key = [repr(value) for value in row if not isinstance(value, float)]
    float_key = [
        f"{round(value, 5) + 0.0:.6g}" if isinstance(value, float) else ""
        for value in row
    ]
    return exact_key, float_key


def _values_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order. NaN equals NaN."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(collect_rows(expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        rows_match = len(left) == len(right) and all(
            _values_equal(a, b, tolerance) for a, b in zip(left, right)
        )
        assert (
            rows_match
        ), f"got {left}, expected {right} ({len(actual_rows)} rows, expected {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched: {(actual_rows[len(expected_rows):] or expected_rows[len(actual_rows):])[:3]}"


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle bytes written by its jobs."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In long-running sessions, skipped stages are the first to be evicted from the status store.
    retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in retained_stage_ids
    )
