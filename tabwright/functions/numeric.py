"""Numeric column expressions: missing values, binning, percentages and polynomials."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null in a floating-point column."""
    return F.when(~F.isnan(value), value)


def finite(value: Column) -> Column:
    """Cast to double, returning null for null, NaN and infinite values."""
    double_value = value.cast("double")
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.when(F.abs(double_value) < math.inf, double_value)


def bin_label(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the bin containing ``value``, or null if the value is null or NaN.

    ``edges`` are the boundaries between adjacent bins. Bins are right-inclusive, unlike in
    MLlib's ``Bucketizer``, and the first and last bins are unbounded.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError(
            f"{len(edges)} edges need {len(edges) + 1} labels, not {len(labels)}"
        )
    if any(low >= high for low, high in pairwise(edges)):
        raise ValueError(f"Bin edges must rise: {list(edges)}")
    label_expr = F.when(value.isNull() | F.isnan(value), None)
    for edge, label in zip(edges, labels, strict=False):
        label_expr = label_expr.when(value <= edge, label)
    return label_expr.otherwise(labels[-1])


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part * 100.0, total)


def polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    """Evaluate ``c0 + c1 x + c2 x^2 + ...`` using Horner's rule."""
    result = F.lit(coefficients[-1])
    for coefficient in reversed(coefficients[:-1]):
        result = result * x + coefficient
    return result


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability with the sigmoid function."""
    return 1 / (1 + F.exp(-log_odds))


def array_sum(values: Column) -> Column:
    """Sum an array of doubles from left to right."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def array_cumsum(values: Column) -> Column:
    """Return the cumulative sums of an array of doubles."""
    return F.transform(
        values, lambda _, index: array_sum(F.slice(values, 1, index + 1))
    )
