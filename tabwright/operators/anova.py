"""One-way analysis of variance (ANOVA) for multiple pairs of numeric and grouping columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.frames import column, local_frame, require_columns, union_all
from tabwright.functions.numeric import finite
from tabwright.functions.tails import f_tail
from tabwright.functions.text import format_category
from tabwright.operators.columns import present_value
from tabwright.operators.impute import column_means

TEST_KEY_COLS = ["numeric_column", "group_column"]


def anova(
    df: DataFrame,
    numeric_cols: Sequence[str],
    group_cols: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Run a one-way ANOVA for every pair of numeric and grouping columns.

    Returns ``n_rows``, ``n_groups``, ``f_stat`` and ``p_value`` per ``numeric_column`` and
    ``group_column``, using rows with a non-missing group and a finite value. The F-statistic is null
    if there are fewer than two groups, no group has multiple rows, or all values are equal. It is
    infinite if all variance is between groups. Additional ``aggregates`` may reference each group's
    ``level`` and ``mean``. Groups are never collected to the driver, so their cardinality may be as
    high as the row count.
    """
    size, offset = F.col("size"), F.col("offset")
    pairs_df = local_frame(
        df.sparkSession,
        product(numeric_cols, group_cols),
        "numeric_column string, group_column string",
    )
    sums_df = (
        union_all([pairs_df, _compute_group_moments(df, numeric_cols, group_cols)])
        .groupBy(TEST_KEY_COLS)
        .agg(
            F.coalesce(F.sum(size), F.lit(0)).alias("n_rows"),
            F.count(size).alias("n_groups"),
            (
                F.sum(size * offset * offset)
                - F.pow(F.sum(size * offset), 2) / F.sum(size)
            ).alias("between"),
            F.sum(F.when(F.col("high") > F.col("low"), size * F.col("variance"))).alias(
                "within"
            ),
            (F.max("high") > F.min("low")).alias("varies"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
    )
    dof_between = F.col("n_groups") - 1
    dof_within = F.col("n_rows") - F.col("n_groups")
    ratio = F.try_divide(
        F.greatest("between", F.lit(0.0)) * dof_within, F.col("within") * dof_between
    )
    f_stat = F.when(
        (dof_between > 0) & (dof_within > 0) & F.col("varies"),
        F.coalesce(ratio, F.lit(math.inf)),
    )
    stats_df = sums_df.select(
        *TEST_KEY_COLS, "n_rows", "n_groups", *aggregates, f_stat.alias("f_stat")
    )
    return stats_df.withColumn(
        "p_value", f_tail(F.col("f_stat"), dof_between, dof_within)
    )


def _compute_group_moments(
    df: DataFrame, numeric_cols: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's ``size``, ``mean``, ``offset`` from the grand mean, ``variance``, minimum and maximum.

    An initial scan computes the grand means. Subtracting them avoids losing small between-group
    differences to floating-point error when values are large, such as ids.
    """
    require_columns(df, [*numeric_cols, *group_cols])
    levels = [
        format_category(present_value(df.schema[name]), df.schema[name].dataType)
        for name in group_cols
    ]
    value_cols = [f"x{index}" for index in range(len(numeric_cols))]
    exploded_df = df.select(
        *[
            finite(column(name)).alias(value_col)
            for name, value_col in zip(numeric_cols, value_cols, strict=True)
        ],
        F.posexplode(F.array(*levels)).alias("grouping", "level"),
    ).where(F.isnotnull("level"))
    grand_means = column_means(df, numeric_cols)

    moments = []
    for name, value_col in zip(numeric_cols, value_cols, strict=True):
        deviation = F.col(value_col) - grand_means.get(name, 0.0)
        moments.append(
            F.struct(
                F.lit(name).alias("numeric_column"),
                F.count(value_col).alias("size"),
                F.avg(value_col).alias("mean"),
                F.avg(deviation).alias("offset"),
                F.var_pop(deviation).alias("variance"),
                F.min(value_col).alias("low"),
                F.max(value_col).alias("high"),
            )
        )
    return (
        exploded_df.groupBy("grouping", "level")
        .agg(F.array(*moments).alias("moments"))
        .select(
            F.get(F.lit(list(group_cols)), "grouping").alias("group_column"),
            "level",
            F.inline("moments"),
        )
        .where(F.col("size") > 0)
    )
