"""Equal-width histograms of numeric columns, split by class."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.frames import column, local_frame, require_columns, union_all
from tabwright.functions.numeric import finite

_BIN_SCHEMA = "column_name string, bin_no int, lower_edge double, upper_edge double, positive boolean"


def histogram_by_class(
    df: DataFrame, cols: Sequence[str], is_positive: Column, n_bins: int = 10
) -> DataFrame:
    """Count positive rows and all other rows in bins that span each column's finite values.

    Returns one row per ``column_name`` and ``bin_no``, including empty bins. Each bin includes its
    lower edge; the last includes both edges. Uses two scans: one for the ranges and one for the counts.
    """
    require_columns(df, cols)
    finite_values = {name: finite(column(name)) for name in cols}
    ranges = df.agg(
        *[F.array(F.min(value), F.max(value)) for value in finite_values.values()]
    ).first()
    edges = {
        name: _compute_bin_edges(low, high, n_bins)
        for name, (low, high) in zip(cols, ranges, strict=True)
        if low is not None
    }
    bins = [
        (name, bin_index, lower, upper, None)
        for name in edges
        for bin_index, (lower, upper) in enumerate(pairwise(edges[name]))
    ]
    bin_assignments = [
        F.struct(
            F.lit(name).alias("column_name"),
            _assign_bin(value, edges.get(name, ())).alias("bin_no"),
        )
        for name, value in finite_values.items()
    ]
    binned_df = df.select(
        is_positive.eqNullSafe(True).alias("positive"),
        F.inline(F.array(*bin_assignments)),
    )
    return (
        union_all(
            [
                local_frame(df.sparkSession, bins, _BIN_SCHEMA),
                binned_df.where(F.isnotnull("bin_no")),
            ]
        )
        .groupBy("column_name", "bin_no")
        .agg(
            F.max("lower_edge").alias("lower_edge"),
            F.max("upper_edge").alias("upper_edge"),
            F.count_if("positive").alias("n_positive"),
            F.count_if(~F.col("positive")).alias("n_other"),
        )
    )


def _compute_bin_edges(low: float, high: float, n_bins: int) -> list[float]:
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / n_bins
    return [low + bin_index * width for bin_index in range(n_bins)] + [high]


def _assign_bin(value: Column, edges: Sequence[float]) -> Column:
    """Return the bin index by comparing against the edges; dividing by the width misassigns boundary values."""
    bin_expr = F.when(value.isNull(), None)
    for bin_index, upper_edge in enumerate(edges[1:-1]):
        bin_expr = bin_expr.when(value < upper_edge, bin_index)
    return bin_expr.otherwise(len(edges) - 2)
