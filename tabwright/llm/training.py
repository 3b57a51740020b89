"""Shared training utilities for small models: bounded, deterministic sampling and an optimiser."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLING_RANGE = 2**53


def sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample about ``size`` rows, or all rows if there are at most ``size``.

    Adds ``draw``, the pseudorandom value used to select each row. It is a hash of the row, so the
    sample does not depend on partitioning or row order.
    """
    fraction = size / max(df.count(), 1)
    draw = (
        F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(_SAMPLING_RANGE))
        / _SAMPLING_RANGE
    )
    return df.withColumn("draw", draw).where(F.col("draw") < fraction)


def collect_sample(
    df: DataFrame, size: int, seed: int, *columns: Column | str
) -> pa.Table:
    """Collect ``columns`` for at most ``size`` sampled rows, in a deterministic pseudorandom order."""
    return (
        sample(df, size, seed)
        .select("draw", *columns)
        .orderBy("draw")
        .limit(size)
        .toArrow()
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def optimise_with_adam(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    n_steps: int,
    learning_rate: float,
) -> None:
    """Update the weights in place with Adam (Kingma and Ba 2015), decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            weights, gradient_fn(), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
