"""DataFrame utilities shared by all operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 16

# A scaled-down cluster reports few cores, but scales up when tasks are pending.
MIN_TASK_SLOTS = 8


def column(name: str) -> Column:
    """Return the column with this exact name, quoted to allow dots, spaces and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def int_array(values: Iterable[int]) -> Column:
    """Build an integer array literal with a single JVM call, regardless of its length."""
    return F.expr(
        f"CAST(array({', '.join(str(int(value)) for value in values)}) AS array<int>)"
    )


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the named columns is missing from ``df``."""
    available_cols = df.columns
    missing_cols = [name for name in names if name not in available_cols]
    if missing_cols:
        raise ValueError(
            f"Unknown columns {missing_cols}; the table has {available_cols}"
        )


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory rows, such as settings or scores. Reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {description}")
    return rows


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks to use for work that does not scale with the input size."""
    return max(spark.sparkContext.defaultParallelism, MIN_TASK_SLOTS)


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for work that scales with the input size."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), task_slots(spark))


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
