"""Test whether missingness is associated with a binary label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.frames import require_columns
from tabwright.functions.numeric import percentage
from tabwright.functions.tails import chi_square_tail
from tabwright.operators.association import yates_chi_square
from tabwright.operators.columns import (
    null_safe_equals,
    has_binary_label,
    present_value,
)


def missingness_test(df: DataFrame, cols: Sequence[str], label_col: str) -> DataFrame:
    """Compare the positive label rate between rows where each column is missing and where it is present.

    Each 2x2 contingency table needs only four counts, so one global aggregation covers all columns.
    """
    require_columns(df, [*cols, label_col])
    is_positive = null_safe_equals(label_col, 1)
    missing_flags = {name: F.isnull(present_value(df.schema[name])) for name in cols}
    count_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(is_missing).alias("n_missing"),
            F.count_if(is_missing & is_positive).alias("n_both"),
        )
        for name, is_missing in missing_flags.items()
    ]
    counts_df = (
        df.where(has_binary_label(label_col))
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_positive).alias("n_positive"),
            F.array(*count_structs).alias("all"),
        )
        .select("n", "n_positive", F.inline("all"))
    )
    n, n_positive, n_missing, n_missing_positive = map(
        F.col, ("n", "n_positive", "n_missing", "n_both")
    )
    return counts_df.select(
        "column_name",
        n_missing,
        (n - n_missing).alias("n_present"),
        percentage(n_missing_positive, n_missing).alias(f"{label_col}_pct_missing"),
        percentage(n_positive - n_missing_positive, n - n_missing).alias(
            f"{label_col}_pct_present"
        ),
        yates_chi_square(n_missing_positive, n_missing, n_positive, n).alias("chi2"),
    ).withColumn("p_value", chi_square_tail(F.col("chi2"), F.lit(1)))
