"""Labelled datasets with numeric feature vectors instead of indicator patterns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tabwright.frames import run_concurrently
from tabwright.learning.pattern_arrays import COUNT_COLUMNS
from tabwright.learning.patterns import HOLDOUT, Trial, Trials, fits_in_task
from tabwright.operators.stages import PersistableStage, declare_param
from tabwright.storage import checkpoint

DEFAULT_BINS = 32

# Limit concurrency because each fold keeps its own intermediate tables while it is being scored.
MAX_CONCURRENT_FOLDS = 3


@dataclass(frozen=True)
class Points:
    """Training (``known``) and validation (``held``) rows with ``id``, ``label`` and ``point`` columns.

    Each ``point`` is a feature vector of ``n_dimensions`` doubles. ``trial`` holds the same data,
    encoded by ``thresholds``, for learners that require indicators.
    """

    known: DataFrame
    held: DataFrame
    n_dimensions: int
    thresholds: ThresholdEncoder
    trial: Trials

    @classmethod
    def of(
        cls,
        df: DataFrame,
        n_numeric: int,
        n_binary: int = 0,
        max_bins: int = DEFAULT_BINS,
    ) -> Points:
        """Split ``df`` on ``is_held`` and bin its points: ``n_numeric`` numeric values followed by 0/1 flags.

        Trees may split a numeric feature between any two values if it has at most ``max_bins`` distinct
        values, and otherwise at the quantiles that divide it into ``max_bins`` bins.
        """
        if max_bins < 2:
            raise ValueError(f"A number needs at least 2 bins, not {max_bins}")
        is_held = F.col("is_held")
        is_positive = F.col("label") == 1
        cuts = (
            _compute_split_values(df.where(~is_held), n_numeric, max_bins)
            + [[0.0]] * n_binary
        )
        encoder = ThresholdEncoder(cuts)
        filters = [~is_held, ~is_held & is_positive, is_held, is_held & is_positive]
        samples = checkpoint(
            df.groupBy(encoder.n_passed().alias("n_passed"))
            .agg(
                *[
                    F.count_if(condition).alias(name)
                    for name, condition in zip(COUNT_COLUMNS, filters, strict=True)
                ]
            )
            .select(
                F.lit(0).alias("trial"),
                encoder.pattern(F.col("n_passed")).alias("pattern"),
                *COUNT_COLUMNS,
            )
        )
        sources = [dim for dim, dim_cuts in enumerate(cuts) for _ in dim_cuts]
        trial = Trial(HOLDOUT, range(len(sources)), sources)
        trials = Trials([trial], samples, fits_in_task(samples.count(), len(sources)))
        return cls(df.where(~is_held), df.where(is_held), len(cuts), encoder, trials)


class ThresholdEncoder(Model, PersistableStage):
    """Encodes ``point`` into a ``pattern`` column with one indicator for each threshold that a value exceeds."""

    cuts = declare_param("cuts", "the rising thresholds of each dimension")

    def __init__(self, cuts: Sequence[list[float]] = ()):
        super().__init__()
        self._set(cuts=list(cuts))

    def n_passed(self) -> Column:
        """Return the bin index of each value in ``point``, which is the number of thresholds it exceeds."""
        exprs = [
            _bin_index_sql(dim_cuts, f"point[{dim}]")
            for dim, dim_cuts in enumerate(self.getOrDefault("cuts"))
        ]
        return F.expr(f"array({', '.join(exprs)})")

    def pattern(self, bin_indices: Column) -> Column:
        """Convert bin indices to a pattern. Bin ``n`` sets the first ``n`` indicators of its dimension."""
        cuts = self.getOrDefault("cuts")
        indicator_ranges = [
            F.slice(
                F.sequence(F.lit(start), F.lit(start + len(dim_cuts))),
                1,
                bin_indices[dim],
            )
            for dim, (dim_cuts, start) in enumerate(
                zip(cuts, accumulate(map(len, cuts), initial=0), strict=False)
            )
        ]
        return F.concat(*indicator_ranges)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("pattern", self.n_passed()).withColumn(
            "pattern", self.pattern(F.col("pattern"))
        )


def score_folds_concurrently(
    folds: Sequence[Points], score_func: Callable[[Points], Row]
) -> list[Row]:
    """Score each fold separately, running up to ``MAX_CONCURRENT_FOLDS`` at a time."""
    jobs = [partial(score_func, points) for points in folds]
    return run_concurrently(folds[0].trial.spark, jobs, MAX_CONCURRENT_FOLDS)


def _bin_index_sql(thresholds: Sequence[float], expr: str) -> str:
    """Build SQL that counts the thresholds below ``expr`` by finding its sorted position among them.

    One comparison per threshold would make the generated method too large for the JVM to compile.
    """
    literals = [f"{threshold!r}D" for threshold in thresholds]
    if len(literals) <= 2:
        return " + ".join(f"int({expr} > {threshold})" for threshold in literals) or "0"
    return f"int(array_position(sort_array(array_append(array({', '.join(literals)}), {expr})), {expr})) - 1"


def _compute_split_values(
    df: DataFrame, n_numeric: int, max_bins: int
) -> list[list[float]]:
    """Compute the candidate split thresholds for each numeric feature.

    Distinct values are collected only after an approximate count shows that cardinality is low.
    Quantiles cost far more than either step, so they are computed only for high-cardinality features.
    """
    features = [F.col("point")[dim] for dim in range(n_numeric)]
    probs = [n / max_bins for n in range(max_bins + 1)]

    def aggregate_features(
        dims: Sequence[int], agg_func: Callable[[Column], Column]
    ) -> dict:
        stats = (
            df.agg(*[agg_func(features[dim]) for dim in dims]).first() if dims else ()
        )
        return dict(zip(dims, stats, strict=True))

    n_distinct = aggregate_features(range(n_numeric), F.approx_count_distinct)
    candidates = aggregate_features(
        [dim for dim in n_distinct if n_distinct[dim] <= 2 * max_bins], F.collect_set
    )
    high_cardinality_dims = [
        dim
        for dim in n_distinct
        if dim not in candidates or len(candidates[dim]) > max_bins
    ]
    candidates |= aggregate_features(
        high_cardinality_dims, lambda feature: F.percentile_approx(feature, probs)
    )
    # Drop the last candidate: it is the maximum, so no value exceeds it.
    return [sorted(set(candidates[dim] or ()))[:-1] for dim in range(n_numeric)]
