"""Helpers for building small inputs and comparing results."""

import gzip
import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout, suppress
from datetime import UTC, datetime, timedelta
from pathlib import Path
from threading import Event

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakemart.operators.joins import BROADCAST_BYTES_SETTING
from lakemart.registry import Query
from lakemart.schemas import DATASETS, DUMP_LINES, FEEDS, Layout
from lakemart.statements import build_statement

INPUT_LAYOUTS = (*(dataset.layout for dataset in DATASETS), DUMP_LINES, *FEEDS)


def make_timestamp(minutes: float = 0, days: float = 0) -> datetime:
    """Return the UTC timestamp at the given offset from 2025-01-01."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=days, minutes=minutes)


def create_arrow_table(ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(ddl, rows))


def write_parquet(path: Path, layout: Layout, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(layout.ddl, rows), path)


def write_export(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))


def list_data_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("part-*.parquet"))


def create_duckdb_connection(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for layout in INPUT_LAYOUTS:
        connection.sql(
            f"CREATE VIEW {layout.name} AS SELECT * FROM '{data_dir}/{layout.name}.parquet'"
        )
    return connection


def run_reference_sql(name: str, data_dir: str | Path) -> pa.Table:
    """Run the named SQL statement in DuckDB against the input tables in ``data_dir``."""
    return (
        create_duckdb_connection(data_dir).sql(build_statement(name)).to_arrow_table()
    )


def run_selected_queries(
    request: pytest.FixtureRequest,
    queries: Mapping[str, Query],
    spark: SparkSession,
    data_dir: str,
) -> Iterator[dict[str, Future]]:
    """Concurrently run the queries in the module's selected ``name`` parameters and yield Arrow table futures."""
    tests = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    query_names = dict.fromkeys(test.callspec.params.get("name") for test in tests)

    def run_query(name: str) -> pa.Table:
        return queries[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_query, name) for name in query_names if name in queries
    }
    pool.shutdown(cancel_futures=True)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def shuffling_at_most(spark: SparkSession, limit: int) -> Iterator[None]:
    """Fail if jobs run in this context write more than ``limit`` bytes of shuffle files."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]
    sizes = {}
    done = Event()

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    def poll_shuffle_sizes(existing_files: set[Path]) -> None:
        """Poll new shuffle files. Spark can delete finished shuffles at any time, so a final scan would miss some."""
        is_last_poll = False
        while not is_last_poll:
            is_last_poll = done.wait(0.2)
            for path in list_shuffle_files() - existing_files:
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size

    with ThreadPoolExecutor(1) as pool:
        poll_future = pool.submit(poll_shuffle_sizes, list_shuffle_files())
        try:
            yield
        finally:
            done.set()
        poll_future.result()
    assert (
        sum(sizes.values()) <= limit
    ), f"shuffled {sum(sizes.values())} bytes, more than {limit}"


def session_with_broadcast_threshold(
    spark: SparkSession, broadcast_bytes: int
) -> SparkSession:
    """Create a session that broadcasts only DataFrames the library has measured to be within ``broadcast_bytes``."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, str(broadcast_bytes))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def collect_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as tuples, preserving their order, with timestamps in UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match, ignoring order. If both inputs are tables, their column names must match too."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert (
            actual.column_names == expected.column_names
        ), f"{actual.column_names} != {expected.column_names}"
    actual, expected = (
        sorted(collect_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot change the order."""
    exact_values = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in row
        if type(value) is not float
    ]
    return repr(exact_values), [value for value in row if type(value) is float]


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
