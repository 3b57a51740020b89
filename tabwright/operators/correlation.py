"""Pearson correlation of numeric columns, using pairwise-complete observations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.frames import column, require_columns
from tabwright.functions.numeric import finite
from tabwright.operators.association import symmetrize_matrix


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and ``correlation`` per ``column_a`` and ``column_b`` in a single aggregation.

    The correlation is null if either column is constant over the rows where both are present.
    """
    require_columns(df, cols)
    finite_df = df.select([finite(column(name)).alias(name) for name in cols])
    pair_structs = [
        _build_correlation_struct(a, b)
        for a, b in combinations_with_replacement(cols, 2)
    ]
    return symmetrize_matrix(
        finite_df.agg(F.array(*pair_structs).alias("pairs")).select(F.inline("pairs"))
    )


def _build_correlation_struct(name_a: str, name_b: str) -> Column:
    a, b = column(name_a), column(name_b)
    paired_a = F.when(b.isNotNull(), a)
    paired_b = F.when(a.isNotNull(), b)
    has_variance = (F.max(paired_a) > F.min(paired_a)) & (
        F.max(paired_b) > F.min(paired_b)
    )
    if name_a == name_b:
        coefficient = F.lit(1.0)
    else:
        raw_coefficient = F.try_divide(
            F.covar_pop(a, b), F.stddev_pop(paired_a) * F.stddev_pop(paired_b)
        )
        coefficient = F.when(
            F.abs(raw_coefficient) > 1, F.signum(raw_coefficient)
        ).otherwise(raw_coefficient)
    return F.struct(
        F.lit(name_a).alias("column_a"),
        F.lit(name_b).alias("column_b"),
        F.count(paired_a).alias("n_rows"),
        F.when(has_variance, coefficient).alias("correlation"),
    )
