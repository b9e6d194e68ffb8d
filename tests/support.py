"""Helpers shared by the tests."""

import os
from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from cardlake.queries import Query
from cardlake.statements import load_statement


def sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls first, optionally selecting the given SQL expressions."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def data_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Map the relative path of each data file under `folder` to its modification time in nanoseconds."""
    data_files = [
        path
        for path in Path(folder).rglob("*")
        if path.is_file() and path.name[0] not in "._"
    ]
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns for path in data_files
    }


def write_files(folder: str | Path, **texts: str) -> str:
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, text in texts.items():
        Path(folder, name).write_bytes(text.encode())
    return str(folder)


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def run_queries_concurrently(
    spark: SparkSession, folder: str, queries: Mapping[str, Query]
) -> dict[str, Future[pa.Table]]:
    """Run queries in a thread pool, since a single query on data this small leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(lambda query_fn: query_fn(spark, folder).toArrow(), query)
            for name, query in queries.items()
        }


def get_selected_queries(request, queries: Mapping[str, Query]) -> dict[str, Query]:
    """Return the queries referenced by the `name` parameter of the selected tests that use the requesting fixture."""
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return {
        name: queries[name]
        for name in (item.callspec.params["name"] for item in dependent_tests)
    }


def snapshot_connection(folder: str):
    """Open a DuckDB connection with the snapshot's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(folder).glob("bronze_*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def run_reference_statement(folder: str, name: str) -> pa.Table:
    """Run the named SQL statement on a snapshot in DuckDB to get a reference result independent of Spark."""
    return pa.table(snapshot_connection(folder).sql(load_statement(name)))


def _normalise_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to timezone-naive UTC and sort the rows deterministically."""
    fields = [
        pa.field(
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    fields_floats_last = sorted(
        fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.cast(pa.schema(fields)).sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )


def _is_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return abs(left - right) <= 1e-12 + 1e-9 * abs(right)
    return left == right


def describe_difference(connection, actual: pa.Table, sql: str) -> str | None:
    """Describe any schema or data mismatch between `actual` and the result of `sql`, or return None if they match."""
    actual, expected = _normalise_table(actual), _normalise_table(
        pa.table(connection.sql(sql))
    )
    if actual.schema != expected.schema:
        mismatched_fields = [
            pair for pair in zip(actual.schema, expected.schema) if pair[0] != pair[1]
        ]
        return f"columns differ: {mismatched_fields or (actual.column_names, expected.column_names)}"
    if actual.equals(expected):
        return None
    for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
        if not all(map(_is_equal, actual_row.values(), expected_row.values())):
            return f"{actual.num_rows} rows for {expected.num_rows}; got {actual_row}, expected {expected_row}"
    return (
        None
        if actual.num_rows == expected.num_rows
        else f"{actual.num_rows} rows for {expected.num_rows}"
    )
