"""Test helpers for running reference SQL, comparing results and inspecting query plans."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match in any order, comparing doubles to seven significant digits."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names), (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    sorted_rows = (
        sorted(table.select(columns).to_pylist(), key=repr)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in columns
        ), f"\n{actual_row}\n!=\n{expected_row}"


def index_rows_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in a DataFrame's plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#\d", columns))
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


@contextmanager
def with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def csv_headers(directory: Path) -> set[str]:
    """Return the distinct header lines of the CSV part files in a directory."""
    return {path.read_text().split("\n")[0] for path in directory.glob("part-*.csv")}


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-7, abs_tol=1e-10) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected and type(actual) is type(expected)
