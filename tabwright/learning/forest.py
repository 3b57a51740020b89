"""Random forests of bootstrapped Gini trees.

Drawing rows again is the same as drawing the counts of their patterns, so a forest on counted patterns
is a forest on all rows. The trees of all trials grow together, level by level, on the distributed counts.
Only cross-validation deals them out to tasks in blocks, while the patterns fit in a task. Every random
choice comes from ``draws``, so both ways give the same nodes.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.frames import local_frame, task_slots
from tabwright.learning.bundles import iter_trial_chunks
from tabwright.learning.draws import Resampler
from tabwright.learning.learner import DEFAULT_SEED, Learner, aggregate_scores
from tabwright.learning.pattern_arrays import Sample
from tabwright.learning.patterns import Trials, pattern_key
from tabwright.learning.tree_arrays import (
    DEPTH_LIMIT,
    Trees,
    grow_trees,
    traverse_trees,
)
from tabwright.learning.tree_levels import (
    NODE_BUNDLE_SCHEMA,
    TreeGrower,
    RandomSplits,
    as_model_nodes,
    pack_node_bundle,
)
from tabwright.learning.tree_model import TreeModel, traverse_forest
from tabwright.storage import checkpoint, release, temporary_checkpoints

MIN_TREES_PER_TASK = 10

# Maximum size (trees x patterns) of a block of trees that are grown together.
_BLOCK_CELLS = 150_000

# Votes are rounded to multiples of this unit so that their sum is exact in any order.
_VOTE_UNIT = 2.0**-32
_VOTE_SCHEMA = (
    "candidate bigint, key bigint, held_rows bigint, held_positive bigint, lead double"
)


@dataclass(frozen=True)
class RandomForest(Learner):
    """Random forest classifier. Each split considers ``sqrt(n_indicators)`` indicators, or more if none is usable."""

    n_estimators: int = 100
    max_depth: int = DEPTH_LIMIT
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.n_estimators < 1 or self.max_depth < 1:
            raise ValueError(
                f"The number of trees and their depth must be at least 1: {self}"
            )

    @property
    def batch_key(self) -> Hashable:
        return self.seed

    def fit(self, trials: Trials) -> TreeModel:
        return TreeModel(
            _to_vote_nodes(
                _grow_forests_by_level(_ForestParams.covering([self]), trials)
            ),
            self.n_estimators,
        )

    @classmethod
    def score(cls, candidates: Sequence[RandomForest], trials: Trials) -> DataFrame:
        return aggregate_scores(cls.predict_held(candidates, trials))

    @classmethod
    def predict_held(
        cls, candidates: Sequence[RandomForest], trials: Trials
    ) -> DataFrame:
        """Return the validation counts and ``prediction`` per ``trial``, ``candidate`` and pattern ``key``.

        Only one forest is grown per trial. Each candidate uses its first trees, truncated to the candidate's depth.
        """
        max_params = _ForestParams.covering(candidates)
        candidate_params = [
            _ForestParams.covering([candidate]) for candidate in candidates
        ]
        if trials.is_compact and len(trials.members) > 1:
            margins_df = trials.in_tasks(
                partial(_compute_vote_margins, max_params, candidate_params),
                _VOTE_SCHEMA,
                max_params.max_tasks,
            )
        else:
            margins_df = _compute_vote_margins_by_level(
                max_params, candidate_params, trials
            )
        by_pattern = margins_df.groupBy(
            "trial", "candidate", "key", "held_rows", "held_positive"
        )
        return by_pattern.agg((F.sum("lead") > 0).alias("prediction"))


class _ForestParams(NamedTuple):
    """Forest hyperparameters passed to tasks."""

    n_trees: int
    depth: int
    seed: int

    @classmethod
    def covering(cls, forests: Sequence[RandomForest]) -> _ForestParams:
        depth = min(max(forest.max_depth for forest in forests), DEPTH_LIMIT)
        return cls(
            max(forest.n_estimators for forest in forests), depth, forests[0].seed
        )

    @property
    def max_tasks(self) -> int:
        return math.ceil(self.n_trees / MIN_TREES_PER_TASK)

    def blocks(self, sample: Sample, share: slice) -> Iterator[tuple[int, Trees]]:
        """Grow the trees assigned to this task in blocks, yielding ``(first_tree, trees)`` for each block."""
        train = sample.where(sample.fit_rows > 0)
        resampler = Resampler(self.seed)
        start, end = (
            self.n_trees * task_index // share.step
            for task_index in (share.start, share.start + 1)
        )
        block_size = max(_BLOCK_CELLS // max(len(train.matrix), 1), 1)
        for first_tree in range(start, end, block_size):
            tree_ids = np.arange(first_tree, min(first_tree + block_size, end))[:, None]
            sampled_counts = _bootstrap(
                resampler, tree_ids, train.keys, train.fit_rows, train.fit_positive
            )
            yield first_tree, grow_trees(
                train,
                *sampled_counts,
                self.depth,
                seed=self.seed,
                first_tree=first_tree,
            )


def _compute_vote_margins(
    max_params: _ForestParams,
    candidate_params: list[_ForestParams],
    sample: Sample,
    share: slice,
) -> Iterator[pa.Table]:
    """Compute the vote margin for label 1 from one task's trees, per candidate and validation pattern."""
    validation = sample.where(sample.held_rows > 0)
    margins = np.zeros((len(candidate_params), len(validation.matrix)))
    for first_tree, trees in max_params.blocks(sample, share):
        nodes_by_depth = list(traverse_trees(trees.column, validation.matrix))
        node_margins = _quantize_votes(trees) - 0.5
        for candidate_id, params in enumerate(candidate_params):
            node_indices = nodes_by_depth[min(params.depth, len(nodes_by_depth) - 1)]
            margins[candidate_id] += node_margins[
                node_indices[: max(params.n_trees - first_tree, 0)]
            ].sum(axis=0)
    candidate_ids, pattern_indices = np.indices(margins.shape).reshape(2, -1)
    counts = {
        "held_rows": validation.held_rows[pattern_indices],
        "held_positive": validation.held_positive[pattern_indices],
    }
    yield pa.table(
        {
            "candidate": candidate_ids,
            "key": validation.keys[pattern_indices],
            **counts,
            "lead": margins.ravel(),
        }
    )


def _grow_forests_by_level(params: _ForestParams, trials: Trials) -> DataFrame:
    """Grow a forest per trial and return the materialised nodes. Tree IDs are consecutive across trials."""
    resampler = Resampler(params.seed)
    n_trials = len(trials.members)
    indicators = sorted(
        {indicator for trial in trials.members for indicator in trial.indicators}
    )

    def build_root_bundles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for trial_id, rows, matrix in iter_trial_chunks(
            batches, [indicators] * n_trials
        ):
            keys_and_counts = [
                rows[name].to_numpy() for name in ("key", "fit_rows", "fit_positive")
            ]
            for tree_id in range(params.n_trees):
                n_rows, n_positive = _bootstrap(resampler, tree_id, *keys_and_counts)
                in_bag = np.flatnonzero(n_rows)
                train_counts = [n_rows[in_bag], n_positive[in_bag]]
                validation_counts = np.zeros((2, len(in_bag)), np.int64)
                yield pack_node_bundle(
                    trial_id * params.n_trees + tree_id,
                    1,
                    1,
                    matrix[in_bag],
                    [*train_counts, *validation_counts],
                )

    partitioned_df = trials.samples.withColumn("key", pattern_key()).repartition(
        task_slots(trials.spark), "trial", "key"
    )
    grower = TreeGrower(
        indicators,
        (),
        params.depth,
        random=RandomSplits(params.seed, params.n_trees, trials.members),
    )
    return grower.grow_by_levels(
        partitioned_df.sortWithinPartitions("trial").mapInArrow(
            build_root_bundles, NODE_BUNDLE_SCHEMA
        )
    )


def _to_vote_nodes(nodes_df: DataFrame) -> DataFrame:
    return as_model_nodes(nodes_df).withColumn(
        "value", F.rint(F.col("value") / _VOTE_UNIT) * _VOTE_UNIT
    )


def _compute_vote_margins_by_level(
    max_params: _ForestParams, candidate_params: list[_ForestParams], trials: Trials
) -> DataFrame:
    """Compute the same margins as ``_compute_vote_margins`` in a single traversal of the distributed nodes."""
    limits = [
        (candidate_id, params.n_trees, params.depth)
        for candidate_id, params in enumerate(candidate_params)
    ]
    limits = local_frame(
        trials.spark, limits, "candidate bigint, n_trees int, max_depth int"
    )
    with temporary_checkpoints() as temp_checkpoint:
        trials = replace(trials, samples=temp_checkpoint(trials.samples))
        nodes_df = _grow_forests_by_level(max_params, trials)
        validation_df = trials.samples.where("held_rows > 0").withColumn(
            "key", pattern_key()
        )
        margins_df = (
            traverse_forest(
                _to_vote_nodes(nodes_df),
                validation_df,
                max_params.n_trees,
                sorted({params.depth for params in candidate_params}),
                temp_checkpoint,
            )
            .join(F.broadcast(limits), "max_depth")
            .where(F.col("tree") % max_params.n_trees < F.col("n_trees"))
            .groupBy(
                F.expr(f"int(tree div {max_params.n_trees})").alias("trial"),
                "candidate",
                "key",
            )
            .agg(F.sum(F.col("value") - 0.5).alias("lead"))
        )
        margins_df = checkpoint(
            margins_df.join(
                validation_df.select("trial", "key", "held_rows", "held_positive"),
                ["trial", "key"],
            )
        )
    release(nodes_df)
    return margins_df


def _bootstrap(
    resampler: Resampler,
    tree_ids: np.ndarray | int,
    keys: np.ndarray,
    n_rows: np.ndarray,
    n_positive: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bootstrapped total and positive row counts per tree and pattern."""
    sampled_positive = resampler.draw(tree_ids, keys, 1, n_positive)
    return (
        resampler.draw(tree_ids, keys, 0, n_rows - n_positive) + sampled_positive,
        sampled_positive,
    )


def _quantize_votes(trees: Trees) -> np.ndarray:
    return np.round(trees.means() / _VOTE_UNIT) * _VOTE_UNIT
