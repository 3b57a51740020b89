"""Approximate statistics from mergeable sketches. Each takes one scan and shuffles only fixed-size state."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.frames import column, require_columns
from tabwright.operators.columns import present_value, unpivot_finite_values

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14


def estimate_distinct(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return each column's exact non-missing count (``n_present``) and estimated distinct count (``approx_levels``)."""
    require_columns(df, cols)
    estimates = []
    for name in cols:
        value = present_value(df.schema[name])
        # Hash the values first, because the sketch rejects doubles and ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(value), F.xxhash64(value)), REGISTER_BITS
        )
        estimates.append(
            F.struct(F.lit(name), F.count(value), F.hll_sketch_estimate(sketch))
        )
    summary_df = df.agg(F.array(*estimates).alias("estimates"))
    return summary_df.select(F.inline("estimates")).toDF(
        "column_name", "n_present", "approx_levels"
    )


def estimate_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    group_cols: Sequence[str],
    n_buckets: int = 10,
    rank_error: float = 1e-4,
) -> DataFrame:
    """Estimate the quantiles that split each column's finite values into ``n_buckets`` equal buckets, per group.

    Returns one row per 1-based ``cut_no``. Each ``estimate`` is one of the group's ``n_rows``
    values, and its rank is accurate to within ``rank_error * n_rows``.
    """
    probabilities = [i / n_buckets for i in range(1, n_buckets)]
    quantiles = F.percentile_approx("value", probabilities, math.ceil(1 / rank_error))
    return (
        unpivot_finite_values(df, cols, *group_cols)
        .groupBy("column_name", *group_cols)
        .agg(F.count("*").alias("n_rows"), quantiles.alias("cuts"))
        .select("*", F.posexplode("cuts").alias("place", "estimate"))
        .select(
            "column_name",
            *group_cols,
            (F.col("place") + 1).alias("cut_no"),
            "n_rows",
            "estimate",
        )
    )


def frequent_values(
    df: DataFrame, cols: Sequence[str], min_support: float = 0.001
) -> DataFrame:
    """Find the values that make up at least ``min_support`` of a string column's ``n_present`` non-null values.

    The error in ``approx_rows`` is below ``min_support / 4`` of the rows, so no frequent value is
    missed and no value with a frequency below ``min_support / 2`` is reported.
    """
    require_columns(df, cols)
    # A sketch that tracks m values has a count error of at most 3.5 / m of the rows.
    max_items_tracked = math.ceil(3.5 / (min_support / 4))
    k = math.ceil(2 / min_support)
    top_k = F.call_function(
        "approx_top_k", F.col("value"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        df.unpivot([], list(map(column, cols)), "column_name", "value")
        .where(F.isnotnull("value"))
        .groupBy("column_name")
        .agg(F.count("*").alias("n_present"), top_k.alias("top"))
        .select(
            "column_name",
            "n_present",
            F.inline("top").alias("level_name", "approx_rows"),
        )
        .where(F.col("approx_rows") >= F.col("n_present") * (0.75 * min_support))
        .select("column_name", "level_name", "n_present", "approx_rows")
    )
