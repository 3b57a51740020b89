"""Ranking utilities for small reports and for tables too large to sort in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.frames import parallelism
from tabwright.operators.lookup import join_lookup

MAX_RANGES = 16_384
MIN_CHUNK_SIZE = 4_096


def position_in_list(name: Column, names: Sequence[str]) -> Column:
    """Return the 1-based position of ``name`` in ``names``, for breaking ties in list order."""
    return F.array_position(F.lit(list(names)), name)


def round_for_ranking(score: Column) -> Column:
    """Round a score to 12 significant digits so that floating-point summation order cannot break a tie."""
    return F.format_string("%.11e", score).try_cast("double")


def report_rank(*order_cols: Column | str) -> Column:
    """Return 1-based global row numbers. Use only for small reports (one row per column, feature or model)."""
    return F.row_number().over(Window.orderBy(*order_cols))


def with_value_range(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Bucket a numeric column into ranges with roughly equal row counts, a few per task.

    The boundaries are computed eagerly, so a retried task sees the same ranges.
    """
    n_ranges = min(4 * parallelism(df.sparkSession), MAX_RANGES)
    probabilities = [i / n_ranges for i in range(1, n_ranges)]
    boundaries = sorted(
        set(df.approxQuantile(value_col, probabilities, 0.5 / n_ranges))
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=value_col,
        outputCol=output_col,
    )
    return bucketizer.transform(df)


def with_cumulative_counts(
    counts_df: DataFrame, group_cols: Sequence[str], value_col: str, **totals: Column
) -> DataFrame:
    """Add ``n_before``, the number of rows in the same group with a smaller value.

    ``counts_df`` holds distinct values and their counts in ``n_rows``. Each keyword argument adds a
    column with the sum of its expression over the group. To avoid sorting a whole group in one task,
    cumulative sums are computed within each value range and offset by the totals of the preceding
    ranges. There are at most ``MAX_RANGES`` ranges per group.
    """
    n_rows = F.col("n_rows")
    keys = [*group_cols, "_range"]
    bucketed_df = with_value_range(counts_df, value_col, "_range")
    group_window = Window.partitionBy(*group_cols)
    offsets_df = (
        bucketed_df.groupBy(*keys)
        .agg(
            *[
                F.sum(expr).alias(name)
                for name, expr in {"n_rows": n_rows, **totals}.items()
            ]
        )
        .select(
            *keys,
            (F.sum(n_rows).over(group_window.orderBy("_range")) - n_rows).alias(
                "n_before"
            ),
            *[F.sum(name).over(group_window).alias(name) for name in totals],
        )
    )
    range_window = (
        Window.partitionBy(*keys)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    n_before = F.col("n_before") + F.sum(n_rows).over(range_window) - n_rows
    return (
        join_lookup(bucketed_df, offsets_df, keys)
        .withColumn("n_before", n_before)
        .drop("_range")
    )


def repeat_rows(df: DataFrame, n_repeats: Column, index_col: str) -> DataFrame:
    """Repeat each row ``n_repeats`` times and add a 0-based copy index in ``index_col``.

    Large repeat counts are split into chunks that are repartitioned before being exploded. This
    avoids skew when a single row expands into a large fraction of the output.
    """
    total = F.col("_times")
    chunk_size = F.col("_length")
    chunk_start = F.col("_start")
    zero = F.lit(0).cast("bigint")
    return (
        df.withColumn("_times", n_repeats.cast("bigint"))
        .where(total > 0)
        .withColumn("_length", F.greatest(F.lit(MIN_CHUNK_SIZE), F.ceil(F.sqrt(total))))
        .withColumn("_start", F.explode(F.sequence(zero, total - 1, chunk_size)))
        .repartition(parallelism(df.sparkSession))
        .withColumn(
            index_col,
            F.explode(
                F.sequence(chunk_start, F.least(chunk_start + chunk_size, total) - 1)
            ),
        )
        .drop("_times", "_length", "_start")
    )
