"""Upper-tail probabilities of test statistics.

Spark has no incomplete gamma or beta function, so these run as Python UDFs. They are intended for small
aggregated reports, not for full tables. The result is null if any argument is null.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

MIN_PROBABILITY = 1e-300
_PRECISION = 1e-15


def normal_tail(z: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z``."""
    return _apply_tail_udf(lambda value: 0.5 * math.erfc(value / math.sqrt(2.0)), z)


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail probability of a chi-square statistic with ``dof`` degrees of freedom."""
    return _apply_tail_udf(_upper_gamma, dof / 2, statistic / 2)


def f_tail(statistic: Column, dof_between: Column, dof_within: Column) -> Column:
    """Return the upper-tail probability of an F statistic with the given degrees of freedom."""
    return _apply_tail_udf(_f_tail, statistic, dof_between, dof_within)


def _apply_tail_udf(tail_fn: Callable[..., float], *cols: Column) -> Column:
    def compute_probability(values: list[float | None]) -> float | None:
        if any(value is None or math.isnan(value) for value in values):
            return None
        result = min(tail_fn(*values), 1.0)
        return result if result >= MIN_PROBABILITY else 0.0

    def evaluate(rows: pa.Array) -> pa.Array:
        return pa.array(
            [compute_probability(values) for values in rows.to_pylist()], pa.float64()
        )

    return F.arrow_udf(evaluate, DoubleType())(
        F.array(*[col.cast("double") for col in cols])
    )


def _upper_gamma(a: float, x: float) -> float:
    """Compute the regularised upper incomplete gamma function (NIST DLMF 8.7.1 and 8.9.2)."""
    if x <= 0 or math.isinf(x):
        return float(x <= 0)
    scale = math.sqrt(a / math.tau) * math.exp(-_deviance(a, x) - _stirling_error(a))
    if x > a + 1:
        terms = ((k * (a - k), x - a + 2 * k + 1) for k in count(1))
        return scale / _continued_fraction(x - a + 1, terms)
    term = total = 1 / a
    for k in count(1):
        term *= x / (a + k)
        total += term
        if term < total * _PRECISION:
            break
    return 1 - scale * total


def _f_tail(statistic: float, dof_between: float, dof_within: float) -> float:
    odds = statistic * (dof_between / dof_within)
    if odds <= 0 or math.isinf(odds):
        return float(odds <= 0)
    a = dof_within / 2
    b = dof_between / 2
    x = 1 / (1 + odds)
    complement = odds / (1 + odds)
    if complement > (b + 1) / (a + b + 2):
        return _lower_beta(a, b, x, complement)
    return 1 - _lower_beta(b, a, complement, x)


def _lower_beta(a: float, b: float, x: float, complement: float) -> float:
    """Compute the regularised incomplete beta function for ``x`` below the mean (DLMF 8.17.22).

    ``complement`` is ``1 - x``.
    """

    def iter_terms() -> Iterator[tuple[float, float]]:
        for m in count():
            yield -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), 1.0
            yield (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)), 1.0

    n = a + b
    stirling_correction = _stirling_error(n) - _stirling_error(a) - _stirling_error(b)
    density = math.exp(
        stirling_correction - _deviance(a, n * x) - _deviance(b, n * complement)
    )
    return (
        math.sqrt(b / (math.tau * a * n))
        * density
        / _continued_fraction(1.0, iter_terms())
    )


def _continued_fraction(b0: float, terms: Iterable[tuple[float, float]]) -> float:
    """Evaluate ``b0 + a1 / (b1 + a2 / (b2 + ...))`` from ``(a, b)`` terms using Lentz's method."""
    value, c, d = b0, b0, 0.0
    for a, b in terms:
        c = (b + a / c) or MIN_PROBABILITY
        d = 1 / ((b + a * d) or MIN_PROBABILITY)
        value *= c * d
        if abs(c * d - 1) < _PRECISION:
            break
    return value


def _deviance(a: float, x: float) -> float:
    """Compute ``a ln(a/x) + x - a``.

    Together with ``_stirling_error``, this avoids cancellation between large log-gamma values.
    See Loader (2000), "Fast and accurate computation of binomial probabilities".
    """
    rel_diff = (x - a) / a
    return a * (
        rel_diff
        - (math.log1p(rel_diff) if rel_diff > -0.5 else math.log(x) - math.log(a))
    )


def _stirling_error(a: float) -> float:
    """Return ``ln Gamma(a)`` minus its Stirling approximation."""
    if a > 50:
        return 1 / (12 * a) - 1 / (360 * a**3) + 1 / (1260 * a**5)
    return math.lgamma(a) - (a - 0.5) * math.log(a) + a - 0.5 * math.log(math.tau)
