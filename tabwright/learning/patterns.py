"""Aggregate training data into counts per indicator pattern and build trials from those counts.

A classifier on one-hot features cannot distinguish rows with identical indicators. Labelled rows are
therefore aggregated once, by fold and pattern, and every later fit uses those counts with no loss of
information. The number of patterns is bounded by feature cardinality rather than table size, so a
search with hundreds of fits needs no more table scans than a single fit.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.frames import (
    column,
    int_array,
    local_frame,
    run_concurrently,
    task_slots,
    union_all,
)
from tabwright.learning.pattern_arrays import COUNT_COLUMNS, Sample
from tabwright.operators.columns import (
    get_declared_levels,
    null_safe_equals,
    has_binary_label,
)
from tabwright.operators.encode import Indicator, IndicatorEncoder, IndicatorModel
from tabwright.operators.levels import extract_level_value
from tabwright.storage import checkpoint

# Fold ID of the holdout rows, which are never used for training.
HOLDOUT = -1

# Per-task limits on the number of patterns and matrix cells (patterns times indicators).
MAX_TASK_PATTERNS = 500_000
MAX_TASK_CELLS = 20_000_000

# Use several partitions per core to balance their uneven workloads.
PARTITIONS_PER_SLOT = 4


def max_task_patterns(n_indicators: int) -> int:
    """Return the maximum number of patterns that a single task may hold."""
    return min(MAX_TASK_PATTERNS, MAX_TASK_CELLS // max(n_indicators, 1))


def fits_in_task(n_patterns: int, n_indicators: int) -> bool:
    """Return whether ``n_patterns`` patterns are within the size limits of a single task."""
    return n_patterns <= max_task_patterns(n_indicators)


def pattern_key() -> Column:
    """Hash the ``pattern`` column into the key used for random sampling."""
    return F.xxhash64("pattern")


def dense_flags(indicators: Sequence[int]) -> Column:
    """Convert the ``pattern`` column to a dense array with 0.0 or 1.0 for each of the given indicators."""
    return F.transform(
        int_array(indicators),
        lambda indicator: F.array_contains("pattern", indicator).cast("double"),
    )


class Trial(NamedTuple):
    """A single model fit, defined by its validation fold and the indicator IDs it may use, in ascending order.

    ``sources`` gives the zero-based index of each indicator's model input. Each one-hot indicator is its
    own source. The ascending thresholds of a numeric feature share a source, and each implies the lower ones.
    """

    held_fold: int
    indicators: Sequence[int]
    sources: Sequence[int]

    @classmethod
    def one_hot(cls, held_fold: int, indicators: Sequence[int]) -> Trial:
        """Create a trial on one-hot indicators."""
        return cls(held_fold, indicators, range(len(indicators)))


@dataclass(frozen=True)
class Trials:
    """A batch of trials that run together, each identified by its index in ``members``.

    ``samples`` has one row per ``trial`` and ``pattern``, with the total and positive row counts for
    training (``fit_rows``, ``fit_positive``) and validation (``held_rows``,
    ``held_positive``). ``is_compact`` is true if every trial's sample passes ``fits_in_task``.
    """

    members: Sequence[Trial]
    samples: DataFrame
    is_compact: bool

    @classmethod
    def stack(cls, trials: Sequence[Trials]) -> Trials:
        """Combine single-trial batches, each with its own indicators, into one batch."""
        samples = union_all(
            trial.samples.withColumn("trial", F.lit(i))
            for i, trial in enumerate(trials)
        )
        return cls(
            [trial.members[0] for trial in trials],
            samples,
            all(trial.is_compact for trial in trials),
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that ``samples`` belongs to."""
        return self.samples.sparkSession

    def stored(self) -> Trials:
        """Return a copy with ``samples`` checkpointed, so that repeated reads do not recompute it."""
        return replace(self, samples=checkpoint(self.samples))

    def only(self, trial_id: int) -> Trials:
        """Return a batch containing only the given trial, renumbered to 0."""
        samples = self.samples.where(F.col("trial") == trial_id).withColumn(
            "trial", F.lit(0)
        )
        return Trials([self.members[trial_id]], samples, self.is_compact)

    def in_tasks(
        self,
        func: Callable[[Sample, slice], Iterable[pa.Table]],
        schema: str,
        max_shards: int = 1,
    ) -> DataFrame:
        """Shuffle each trial's sample to its own tasks and run ``func(sample, shard)`` in each.

        If there are spare cores, a trial is replicated to up to ``max_shards`` tasks, and the ``shard``
        slice selects each task's work items. The result has ``trial`` and the columns of ``schema``.
        """
        if not self.is_compact:
            raise ValueError("These samples are too large for single tasks")
        n_slots = task_slots(self.spark)
        n_shards = min(
            max_shards, math.ceil(PARTITIONS_PER_SLOT * n_slots / len(self.members))
        )
        layouts = [(trial.indicators, trial.sources) for trial in self.members]

        def process_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
            trial_id, shard_id = divmod(key[0].as_py(), n_shards)
            results = func(
                Sample.from_arrow(group, *layouts[trial_id]),
                slice(shard_id, None, n_shards),
            )
            trial_scalar = pa.scalar(trial_id, pa.int32())
            tables = [
                result.add_column(0, "trial", pa.repeat(trial_scalar, len(result)))
                for result in results
            ]
            return pa.concat_tables(tables) if tables else pa.table({})

        first_task_id = F.col("trial") * n_shards
        task_id = F.explode(F.sequence(first_task_id, first_task_id + (n_shards - 1)))
        return (
            self.samples.select(
                task_id.alias("task"),
                "pattern",
                pattern_key().alias("key"),
                *COUNT_COLUMNS,
            )
            .repartitionById(min(len(self.members) * n_shards, n_slots), "task")
            .groupBy("task")
            .applyInArrow(process_group, f"trial int, {schema}")
        )


@dataclass(frozen=True)
class PatternTable:
    """Aggregated training data: ``counts`` has ``n_rows`` and ``n_positive`` by ``fold`` and encoded ``pattern``."""

    counts: DataFrame
    encoder: IndicatorModel
    fold_sizes: dict[int, int]
    folds_with_level: dict[Indicator, frozenset[int]]
    fingerprint: int

    @classmethod
    def count(
        cls,
        rows: DataFrame,
        encoder: IndicatorEncoder,
        label_col: str,
        fold: Column | None = None,
    ) -> PatternTable:
        """Aggregate ``rows`` in a single pass and fit the encoder on the resulting counts.

        ``fold`` gives the zero-based fold ID and is null for holdout rows; if omitted, all rows
        form one fold. Rows whose label is neither 0 nor 1 contribute their levels but are not counted.
        """
        fold = F.lit(0) if fold is None else F.coalesce(fold, F.lit(HOLDOUT))
        aggregated_df = checkpoint(
            rows.groupBy(*map(column, encoder.features), fold.alias("fold")).agg(
                F.count_if(has_binary_label(label_col)).alias("n_rows"),
                F.count_if(null_safe_equals(label_col, 1)).alias("n_positive"),
            )
        )
        has_labels = F.col("n_rows") > 0
        checksum = F.bit_xor(F.xxhash64(F.to_json(F.struct("*"))))
        levels, fold_stats = run_concurrently(
            rows.sparkSession,
            [
                lambda: encoder.count_levels(
                    aggregated_df,
                    folds=F.collect_set(F.when(has_labels, F.col("fold"))),
                ),
                aggregated_df.where(has_labels)
                .groupBy("fold")
                .agg(F.sum("n_rows"), checksum)
                .collect,
            ],
        )
        model = encoder.from_levels(rows.schema, levels)
        # A zero-count placeholder row ensures every trial has a sample, even if the table is empty.
        placeholder_df = local_frame(
            rows.sparkSession,
            [([], 0, 0, 0)],
            "a array<int>, b int, c bigint, d bigint",
        )
        counts = aggregated_df.where(has_labels).select(
            model.pattern().alias("pattern"), "fold", "n_rows", "n_positive"
        )
        return cls(
            counts=counts.union(placeholder_df),
            encoder=IndicatorModel(
                model.features, model.indicators, outputCol="pattern"
            ),
            fold_sizes={fold_id: size for fold_id, size, _ in sorted(fold_stats)},
            folds_with_level={
                Indicator(row.column_name, extract_level_value(row.value)): frozenset(
                    row.folds
                )
                for row in levels
                if not get_declared_levels(rows.schema[row.column_name])
            },
            fingerprint=sum(fold_checksum for _, _, fold_checksum in fold_stats),
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that ``counts`` belongs to."""
        return self.counts.sparkSession

    @property
    def folds(self) -> list[int]:
        """IDs of the folds that have labelled rows, excluding the holdout."""
        return [fold_id for fold_id in self.fold_sizes if fold_id != HOLDOUT]

    @cached_property
    def is_compact(self) -> bool:
        """Whether the distinct patterns fit in one task. Runs a count only if their upper bound exceeds the limit."""
        indicators = self.encoder.indicators
        indicators_per_feature = Counter(indicator.feature for indicator in indicators)
        if fits_in_task(
            math.prod(count + 1 for count in indicators_per_feature.values()),
            len(indicators),
        ):
            return True
        return fits_in_task(
            self.counts.select("pattern").distinct().count(), len(indicators)
        )

    def whole(self) -> Trials:
        """Build a single trial that trains on all folds with all indicators and is scored on the holdout."""
        trial = Trial.one_hot(HOLDOUT, range(len(self.encoder.indicators)))
        return Trials(
            [trial],
            self._samples(self.counts, [self.encoder.features], [HOLDOUT]),
            self.is_compact,
        )

    def fold_trials(self, feature_sets: Sequence[Sequence[str]]) -> Trials:
        """Build one trial per feature set and fold, trained on the other folds. The holdout is excluded."""
        trials = [
            Trial.one_hot(fold, self._refit_encoder(features, set(self.folds) - {fold}))
            for features in feature_sets
            for fold in self.folds
        ]
        if not trials:
            raise ValueError("There are no labelled rows to cross-validate on")
        counts = self.counts.where(F.col("fold") != HOLDOUT)
        return Trials(
            trials, self._samples(counts, feature_sets, self.folds), self.is_compact
        )

    def _refit_encoder(
        self, features: Sequence[str], folds: set[int]
    ) -> tuple[int, ...]:
        """Return the IDs of the indicators the encoder would have if fitted on only these features and folds."""
        return tuple(
            indicator_id
            for indicator_id, indicator in enumerate(self.encoder.indicators)
            if indicator.feature in features
            and (
                indicator not in self.folds_with_level
                or self.folds_with_level[indicator] & folds
            )
        )

    def _samples(
        self,
        counts: DataFrame,
        feature_sets: Sequence[Sequence[str]],
        held_folds: list[int],
    ) -> DataFrame:
        indexed = list(enumerate(self.encoder.indicators))
        selected_ids = [
            int_array(i for i, ind in indexed if ind.feature in features)
            for features in feature_sets
        ]
        fold_sums = [
            F.expr(
                f"array(sum(if(fold = {fold}, n_rows, 0)), sum(if(fold = {fold}, n_positive, 0)))"
            )
            for fold in held_folds
        ]
        held_rows = F.get("held", 0)
        held_positive = F.get("held", 1)
        return (
            counts.select(
                "*", F.posexplode(F.array(*selected_ids)).alias("feature_set", "kept")
            )
            .groupBy(
                "feature_set", F.array_intersect("pattern", "kept").alias("pattern")
            )
            .agg(
                F.sum("n_rows").alias("rows"),
                F.sum("n_positive").alias("positive"),
                F.array(*fold_sums).alias("all"),
            )
            .select("*", F.posexplode("all").alias("place", "held"))
            .select(
                (F.col("feature_set") * len(held_folds) + F.col("place")).alias(
                    "trial"
                ),
                "pattern",
                (F.col("rows") - held_rows).alias("fit_rows"),
                (F.col("positive") - held_positive).alias("fit_positive"),
                held_rows.alias("held_rows"),
                held_positive.alias("held_positive"),
            )
        )
