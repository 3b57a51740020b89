"""The Shapiro-Wilk normality test over all rows of a DataFrame.

W is the squared correlation between the sorted values and weights derived from normal scores, as in
Royston (1995), "Remark AS R94". Rows are first aggregated to value counts, so only distinct values
are shuffled and sorted; the scores over each value's rank range are then summed in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.frames import local_frame
from tabwright.functions.normal import with_normal_quantile
from tabwright.functions.numeric import polynomial
from tabwright.functions.tails import normal_tail
from tabwright.operators.columns import unpivot_finite_values
from tabwright.operators.ranking import repeat_rows, with_cumulative_counts
from tabwright.storage import checkpoint

# Royston's polynomial coefficients, lowest degree first: corrections for the two outermost weights,
# then the bound (gamma), mean and log standard deviation of the transformed statistic for small and
# large samples.
_LAST_WEIGHT_COEFFS = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SECOND_LAST_WEIGHT_COEFFS = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
_SMALL_N_GAMMA_COEFFS = (-2.273, 0.459)
_SMALL_N_MEAN_COEFFS = (0.544, -0.39978, 0.025054, -0.0006714)
_SMALL_N_LOG_STD_COEFFS = (1.3822, -0.77857, 0.062767, -0.0020322)
_LARGE_N_MEAN_COEFFS = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_N_LOG_STD_COEFFS = (-0.4803, -0.082676, 0.0030302)

# The largest sample size for which the p-value was calibrated.
MAX_CALIBRATED_ROWS = 5_000

# Resolution of the approximation: grid steps per standard deviation, and normal scores per column.
GRID_STEPS = 500
N_APPROX_NORMAL_SCORES = 50_000


def shapiro_wilk(
    df: DataFrame, cols: Sequence[str], alpha: float, by: Sequence[str] = ()
) -> DataFrame:
    """Test each column's finite values for normality, within each non-null group of the ``by`` columns.

    Returns ``n_rows``, ``w_stat``, ``p_value``, ``p_approximate`` and ``is_normal``, which is true
    when ``p_value >= alpha``. Statistics are null for constant samples or fewer than three values.
    """
    keys = ["column_name", *by]
    values_df = unpivot_finite_values(df, cols, *by).dropna()
    counts_df = checkpoint(
        values_df.groupBy(*keys, "value").agg(F.count("*").alias("n_rows"))
    )
    stats_df = _compute_w_statistic(counts_df, keys, stride=F.lit(1))
    if not by:
        stats_df = _reindex_by_column_name(stats_df, cols)
    n_rows = F.col("n_rows")
    return (
        stats_df.withColumn("p_value", _compute_p_value(F.col("w_stat"), n_rows))
        .withColumn("p_approximate", n_rows > MAX_CALIBRATED_ROWS)
        .withColumn("is_normal", F.col("p_value") >= alpha)
    )


def estimate_shapiro_wilk(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and ``approx_w``, within 0.002 of W, in two scans that shuffle only small tables.

    Values are binned on a grid of ``GRID_STEPS`` steps per standard deviation, with bins widening
    proportionally in the tails. This shifts the data by about 0.001 standard deviations, regardless
    of ties or heavy tails, and leaves a few thousand bins for any number of rows.
    """
    values_df = unpivot_finite_values(df, cols)
    value = F.col("value")
    scaling_stats = (
        values_df.groupBy("column_name")
        .agg(F.avg(value), F.stddev_pop(value))
        .collect()
    )
    scaling_stats = local_frame(
        df.sparkSession,
        scaling_stats,
        "column_name string, centre double, spread double",
    )
    bin_index = F.floor(
        F.asinh(F.try_divide(value - F.col("centre"), "spread")) * GRID_STEPS
    )
    counts_df = checkpoint(
        values_df.join(F.broadcast(scaling_stats), "column_name")
        .groupBy("column_name", F.coalesce(bin_index, F.lit(0)).alias("step"))
        .agg(F.count("*").alias("n_rows"))
        .select(
            "column_name",
            F.sinh((F.col("step") + 0.5) / GRID_STEPS).alias("value"),
            "n_rows",
        )
    )
    stats_df = _compute_w_statistic(
        counts_df, ["column_name"], stride=F.ceil(F.col("n") / N_APPROX_NORMAL_SCORES)
    )
    return _reindex_by_column_name(stats_df, cols).withColumnRenamed(
        "w_stat", "approx_w"
    )


def _reindex_by_column_name(stats_df: DataFrame, cols: Sequence[str]) -> DataFrame:
    column_names_df = local_frame(
        stats_df.sparkSession, [(name,) for name in cols], "column_name string"
    )
    return column_names_df.join(stats_df, "column_name", "left").fillna(0, ["n_rows"])


def _compute_w_statistic(
    counts_df: DataFrame, keys: list[str], stride: Column
) -> DataFrame:
    """Compute ``n_rows`` and ``w_stat`` per group from value counts, with one normal score per ``stride`` ranks."""
    sums_df = _aggregate_normal_scores(counts_df, keys, stride)
    n = F.col("n")
    # Royston's corrections apply to the outermost weights: one pair for n <= 5, otherwise two.
    # The inner weights are the normal scores, scaled so that all squared weights sum to 1.
    score_squares = F.col("score_squares")
    inv_sqrt_n = 1 / F.sqrt(n)
    has_second_correction = (n > 5).cast("double")
    score_1 = F.col("score_1")
    score_2 = F.col("score_2") * has_second_correction
    corrected_1 = F.try_divide(score_1, F.sqrt(score_squares)) + polynomial(
        inv_sqrt_n, _LAST_WEIGHT_COEFFS
    )
    corrected_2 = F.try_divide(score_2, F.sqrt(score_squares)) + polynomial(
        inv_sqrt_n, _SECOND_LAST_WEIGHT_COEFFS
    )
    weighted_df = sums_df.withColumns(
        {
            "weight_1": F.when(n == 3, math.sqrt(0.5)).otherwise(corrected_1),
            "weight_2": corrected_2 * has_second_correction,
        }
    )
    weight_1, weight_2, span_1, span_2 = map(
        F.col, ("weight_1", "weight_2", "span_1", "span_2")
    )
    inner_scale = F.sqrt(
        F.try_divide(
            1 - 2 * (weight_1**2 + weight_2**2),
            score_squares - 2 * (score_1**2 + score_2**2),
        )
    )
    inner_sum = F.when(
        n > 3, inner_scale * (F.col("products") - score_1 * span_1 - score_2 * span_2)
    )
    weighted_sum = weight_1 * span_1 + weight_2 * span_2 + inner_sum.otherwise(0.0)
    w_stat = F.least(F.try_divide(weighted_sum**2, "value_squares"), F.lit(1.0))
    return weighted_df.select(
        *keys,
        n.alias("n_rows"),
        F.when((n >= 3) & (span_1 > 0), w_stat).alias("w_stat"),
    )


def _aggregate_normal_scores(
    counts_df: DataFrame, keys: list[str], stride: Column
) -> DataFrame:
    """Compute each group's size ``n``, sums of squares and products of centred values and normal
    scores, k-th largest score ``score_k``, and ``span_k`` (k-th largest minus k-th smallest value).
    """
    value = F.col("value")
    frequency = F.col("n_rows")
    n = F.col("n")
    cumulative_df = with_cumulative_counts(
        counts_df, keys, "value", n=frequency, total=frequency * value
    )

    chunk_offset = F.col("n_before") + F.col("piece") * stride
    chunks_df = repeat_rows(cumulative_df, F.ceil(frequency / stride), "piece").select(
        *keys,
        n,
        (value - F.col("total") / n).alias("value"),
        (chunk_offset + 1).alias("first"),
        F.least(chunk_offset + stride, F.col("n_before") + frequency).alias("last"),
    )
    first_rank = F.col("first")
    last_rank = F.col("last")
    score = F.col("score")
    chunk_size = last_rank - first_rank + 1

    def get_at_rank(rank: Column | int, expr: Column) -> Column:
        return F.max(F.when((first_rank <= rank) & (last_rank >= rank), expr))

    return (
        with_normal_quantile(
            chunks_df, ((first_rank + last_rank) / 2 - 0.375) / (n + 0.25), "score"
        )
        .groupBy(*keys, n)
        .agg(
            F.sum(chunk_size * score * score).alias("score_squares"),
            (
                F.sum(chunk_size * value * value) - F.sum(chunk_size * value) ** 2 / n
            ).alias("value_squares"),
            F.sum(chunk_size * score * value).alias("products"),
            *[
                (get_at_rank(n + 1 - k, value) - get_at_rank(k, value)).alias(
                    f"span_{k}"
                )
                for k in (1, 2)
            ],
            *[get_at_rank(k, -score).alias(f"score_{k}") for k in (1, 2)],
        )
    )


def _compute_p_value(w_stat: Column, n: Column) -> Column:
    """Compute the p-value: exact for n = 3, otherwise from Royston's normalising transformations of W."""
    log_one_minus_w = F.log(1 - w_stat)
    log_n = F.log(n)
    small_n_deviation = -F.log(
        polynomial(n, _SMALL_N_GAMMA_COEFFS) - log_one_minus_w
    ) - polynomial(n, _SMALL_N_MEAN_COEFFS)
    large_n_deviation = log_one_minus_w - polynomial(log_n, _LARGE_N_MEAN_COEFFS)
    z = F.when(
        n <= 11, small_n_deviation * F.exp(-polynomial(n, _SMALL_N_LOG_STD_COEFFS))
    ).otherwise(large_n_deviation * F.exp(-polynomial(log_n, _LARGE_N_LOG_STD_COEFFS)))
    exact_p_value = F.greatest(
        (F.asin(F.sqrt(w_stat)) - math.pi / 3) * (6 / math.pi), F.lit(0.0)
    )
    return (
        F.when(w_stat == 1, 1.0)
        .when(w_stat.isNotNull() & (n == 3), exact_p_value)
        .otherwise(normal_tail(z))
    )
