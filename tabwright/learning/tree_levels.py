"""Distributed tree training on a table of pattern counts of any size.

Any number of trees are grown together, level by level: one aggregation finds the best split of every
active node, and a join routes the patterns to the child nodes. Once ``MIN_SUBTREES`` active nodes
provide enough parallelism, each is shuffled to a task that grows the rest of its subtree. A node with
too many patterns for one task keeps being split by aggregation until its descendants are small enough.
Each node's patterns are packed into bundles (see ``bundles``).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.frames import local_frame, parallelism, task_slots, union_all
from tabwright.learning.bundles import pack_bundle, unpack_flag_matrix, unpack_bundles
from tabwright.learning.draws import FeatureSampler, source_turn
from tabwright.learning.pattern_arrays import COUNT_COLUMNS, Sample
from tabwright.learning.patterns import Trial, max_task_patterns
from tabwright.learning.tree_arrays import (
    GAIN_TOLERANCE,
    grow_trees,
    split_gain,
    traverse_trees,
)
from tabwright.storage import Store, checkpoint, release, temporary_checkpoints

MIN_SUBTREES = 8

# Levels with more splits than this use a shuffle join; by then no single node holds much of the table.
MAX_BROADCAST_SPLITS = 500_000

# Sentinel indicator that is set for every pattern, so its sums are the node totals.
WHOLE_NODE = -1

NODE_BUNDLE_SCHEMA = ", ".join(
    [
        "tree int, node bigint, min_leaf int",
        *[f"{name} array<bigint>" for name in COUNT_COLUMNS],
        "flags binary",
    ]
)

_NODE_KEY = ["tree", "node", "min_leaf"]
_SUM_COLUMNS = [*COUNT_COLUMNS, "n_patterns"]
_SIDE_SCHEMA = "tree int, node bigint, min_leaf int, indicator int, " + ", ".join(
    f"{n} bigint" for n in _SUM_COLUMNS
)
_GROWN_SCHEMA = "tree int, node bigint, indicator int, gain double, " + ", ".join(
    f"{n} bigint" for n in COUNT_COLUMNS
)


class RandomSplits(NamedTuple):
    """Feature sampling settings: one forest of ``n_trees`` trees per trial, sampling from that trial's sources."""

    seed: int
    n_trees: int
    trials: Sequence[Trial]


@dataclass(frozen=True)
class TreeGrower:
    """Grows trees from root-node ``pack_node_bundle`` rows whose matrix columns are the ``indicators``.

    The result has one row per ``tree`` and ``node``, numbered as in ``Trees``, with the node's counts
    and the ``indicator`` and ``gain`` of its split. ``indicators`` and ``sources`` are defined as in
    ``Trial``. If ``random`` is set, each node considers only a random subset of its trial's sources.
    """

    indicators: Sequence[int]
    sources: Sequence[int]
    max_depth: int
    min_split: int = 2
    random: RandomSplits | None = None

    def grow(self, rows: DataFrame, n_trees: int, is_compact: bool) -> DataFrame:
        """Grow all trees and return their nodes. Set ``is_compact`` only if each tree's patterns fit in one task."""
        if is_compact and n_trees >= MIN_SUBTREES:
            return self._in_tasks(rows, task_slots(rows.sparkSession))
        return self.grow_by_levels(rows, is_compact)

    def grow_by_levels(self, rows: DataFrame, is_compact: bool = False) -> DataFrame:
        """Grow all trees level by level and checkpoint the nodes. Only that checkpoint stays in shared storage."""
        n_tasks = (
            task_slots(rows.sparkSession)
            if is_compact
            else parallelism(rows.sparkSession)
        )
        with temporary_checkpoints() as store:
            return checkpoint(self._by_levels(store(rows), n_tasks, store))

    def _by_levels(self, rows: DataFrame, n_tasks: int, store: Store) -> DataFrame:
        """Grow one level at a time. Nodes stay distributed; only split counts are collected to the driver."""
        node_dfs = []
        subtree_inputs = []
        has_enough_nodes = False
        releasable_df = rows
        node = F.col("node")
        is_split = F.isnotnull("indicator")
        route_to_children = partial(_split_bundles, self.indicators)
        is_small = F.col("most_patterns") <= max_task_patterns(len(self.indicators))
        for depth in range(1, self.max_depth + 1):
            level_df = store(self._best_splits(rows))
            node_dfs.append(
                level_df.select(
                    "tree", "node", "indicator", "gain", *_unpack_counts("whole")
                )
            )
            splits = level_df.where(is_split)
            if depth == self.max_depth:
                for side, side_col in enumerate(["off", "on"]):
                    node_dfs.append(
                        splits.select(
                            "tree",
                            (2 * node + side).alias("node"),
                            *_unpack_counts(side_col),
                        )
                    )
                break

            n_splits, n_small = splits.agg(F.count("*"), F.count_if(is_small)).first()
            has_enough_nodes = has_enough_nodes or 2 * n_splits >= MIN_SUBTREES
            n_task_splits = n_small if has_enough_nodes else 0
            routes = splits.select(
                "tree",
                "node",
                "indicator",
                (is_small & F.lit(has_enough_nodes)).alias("to_task"),
            )
            routes = (
                F.broadcast(routes)
                if n_splits <= MAX_BROADCAST_SPLITS
                else routes.hint("merge")
            )
            children_df = rows.join(routes, ["tree", "node"])
            children_df = children_df.mapInArrow(
                route_to_children, f"{NODE_BUNDLE_SCHEMA}, to_task boolean"
            )
            if n_task_splits < n_splits:
                children_df = store(children_df)
                if releasable_df:
                    release(releasable_df)
                releasable_df = None if n_task_splits else children_df
            if n_task_splits:
                subtree_inputs.append(children_df.where("to_task"))
            if n_task_splits == n_splits:
                break
            rows = children_df.where("NOT to_task").drop("to_task")
        return union_all(
            [*node_dfs, self._in_tasks(union_all(subtree_inputs), n_tasks)]
            if subtree_inputs
            else node_dfs
        )

    def _in_tasks(self, rows: DataFrame, n_tasks: int) -> DataFrame:
        """Repartition the patterns by node and grow each node's subtree within a single task."""
        default_layout = (self.indicators, self.sources)
        max_depth = self.max_depth
        min_split = self.min_split
        seed, n_trees, trials = self.random or (None, 1, ())

        def grow_subtree(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            tree, root, min_leaf = (scalar.as_py() for scalar in key)
            trial, tree_index = divmod(tree, n_trees)
            trial_layout = (
                (trials[trial].indicators, trials[trial].sources)
                if trials
                else default_layout
            )
            sample = _build_node_sample(group, default_layout[0], *trial_layout)
            weights = sample.fit_rows[None]
            totals = sample.fit_positive[None]
            depth = max_depth + 1 - root.bit_length()
            trees = grow_trees(
                sample,
                weights,
                totals,
                depth,
                min_leaf,
                min_split,
                root,
                seed,
                tree_index,
            )
            nodes = trees.to_arrow(sample.indicators, trees.means(), tree).select(
                ["tree", "node", "indicator", "gain"]
            )
            node_indices = [
                indices[0] for indices in traverse_trees(trees.column, sample.matrix)
            ]
            for name in COUNT_COLUMNS:
                per_depth = [
                    np.bincount(indices, getattr(sample, name), len(trees.node))
                    for indices in node_indices
                ]
                nodes = nodes.append_column(
                    name, pa.array(np.max(per_depth, axis=0).astype(np.int64))
                )
            return nodes

        return (
            rows.repartition(n_tasks, *_NODE_KEY)
            .groupBy(_NODE_KEY)
            .applyInArrow(grow_subtree, _GROWN_SCHEMA)
        )

    def _best_splits(self, rows: DataFrame) -> DataFrame:
        """Return each node with the ``indicator`` and ``gain`` of its best split, or nulls for a leaf.

        ``whole``, ``on`` and ``off`` hold the ``COUNT_COLUMNS`` of the node and of its two children, and
        ``most_patterns`` is the number of patterns in the larger child.
        """
        node_window = Window.partitionBy("tree", "node")
        n_on = F.col("fit_rows").cast("double")
        n_on_positive = F.col("fit_positive").cast("double")
        gain = F.col("gain")
        n_patterns = F.col("n_patterns")
        n_rows, n_positive, best_gain = (
            F.max(value).over(node_window) for value in (n_on, n_on_positive, gain)
        )
        is_valid_split = (n_rows >= self.min_split) & (
            F.least(n_on, n_rows - n_on) >= F.col("min_leaf")
        )
        candidate_gain = F.when(
            is_valid_split, split_gain(n_on, n_on_positive, n_rows, n_positive)
        )
        candidates = (
            rows.mapInArrow(partial(_bundle_side_counts, self.indicators), _SIDE_SCHEMA)
            .groupBy(*_NODE_KEY, "indicator")
            .agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
            .withColumns({"gain": candidate_gain, "on": F.array(*COUNT_COLUMNS)})
        )
        if self.random:
            candidates = _mask_unsampled_splits(candidates, self.random)
        return (
            candidates.withColumn(
                "is_best",
                (best_gain > GAIN_TOLERANCE) & (gain >= best_gain - GAIN_TOLERANCE),
            )
            .groupBy("tree", "node")
            .agg(
                F.min_by("on", "indicator").alias("whole"),
                F.max(n_patterns).alias("all_patterns"),
                F.min(
                    F.when(
                        F.col("is_best"), F.struct("indicator", gain, "on", n_patterns)
                    )
                ).alias("split"),
            )
            .select("tree", "node", "whole", "all_patterns", "split.*")
            .withColumn(
                "off",
                F.zip_with("whole", "on", lambda total, on_count: total - on_count),
            )
            .withColumn(
                "most_patterns",
                F.greatest(n_patterns, F.col("all_patterns") - n_patterns),
            )
        )


def pack_node_bundle(
    tree: int,
    node: int,
    min_leaf: int,
    matrix: np.ndarray,
    counts: Sequence[np.ndarray],
) -> pa.RecordBatch:
    """Pack a subset of a node's patterns and their ``COUNT_COLUMNS`` into one ``NODE_BUNDLE_SCHEMA`` row."""
    node_key = {
        "tree": np.int32(tree),
        "node": np.int64(node),
        "min_leaf": np.int32(min_leaf),
    }
    return pack_bundle(
        matrix, **node_key, **dict(zip(COUNT_COLUMNS, counts, strict=True))
    )


def _bundle_side_counts(
    indicators: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the ``side_counts`` aggregates for each bundle."""
    indicator_ids = np.array([WHOLE_NODE, *indicators], np.int32)
    for batch in batches:
        sums = np.zeros((len(_SUM_COLUMNS), len(batch), len(indicator_ids)), np.int64)
        for row, bundle in enumerate(unpack_bundles([batch])):
            matrix = unpack_flag_matrix(bundle["flags"], len(indicators))[
                :, : len(indicators)
            ]
            counts = np.stack(
                [*[bundle[name] for name in COUNT_COLUMNS], np.ones(len(matrix))]
            )
            sums[:, row, 0], sums[:, row, 1:] = counts.sum(
                axis=1
            ), counts @ matrix.astype(float)
        row, column = np.nonzero((sums[-1] > 0) | (indicator_ids == WHOLE_NODE))
        keys = {name: batch[name].take(row) for name in _NODE_KEY}
        aggregates = dict(zip(_SUM_COLUMNS, sums[:, row, column], strict=True))
        yield pa.record_batch(
            {**keys, "indicator": indicator_ids[column], **aggregates}
        )


def _split_bundles(
    indicators: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each bundle into child bundles on its node's split ``indicator``, propagating ``to_task``."""
    for bundle in unpack_bundles(batches):
        matrix = unpack_flag_matrix(bundle["flags"], len(indicators))
        is_on = matrix[:, indicators.index(bundle["indicator"])]
        for side, mask in enumerate([~is_on, is_on]):
            if mask.any():
                counts = [bundle[name][mask] for name in COUNT_COLUMNS]
                child = pack_node_bundle(
                    bundle["tree"],
                    2 * bundle["node"] + side,
                    bundle["min_leaf"],
                    matrix[mask],
                    counts,
                )
                yield child.append_column("to_task", pa.array([bundle["to_task"]]))


def _build_node_sample(
    group: pa.Table,
    bundled_ids: Sequence[int],
    indicators: Sequence[int],
    sources: Sequence[int],
) -> Sample:
    """Merge a node's bundles into a ``Sample`` of only ``indicators``. Bundle order does not affect summed counts."""
    matrix = unpack_flag_matrix(b"".join(group["flags"].to_pylist()), len(bundled_ids))
    matrix = (
        matrix.take(np.searchsorted(bundled_ids, indicators), axis=1)
        if indicators
        else np.zeros_like(matrix[:, :1])
    )
    counts = [
        group[name].combine_chunks().flatten().to_numpy() for name in COUNT_COLUMNS
    ]
    return Sample(
        np.array(indicators, np.int32), np.array(sources, np.int32), matrix, *counts
    )


def _mask_unsampled_splits(candidates: DataFrame, random: RandomSplits) -> DataFrame:
    """Set ``gain`` to null for the splits that ``FeatureSampler.is_tried`` would exclude."""
    trial_factors = []
    for trial_index, trial in enumerate(random.trials):
        factors = FeatureSampler(random.seed, trial.sources).factors.tolist()
        trial_factors.append(
            (
                trial_index,
                factors,
                list(trial.indicators),
                [factors[src] for src in trial.sources],
            )
        )
    trial_factors = local_frame(
        candidates.sparkSession,
        trial_factors,
        "trial int, factors array<bigint>, known array<int>, own array<bigint>",
    )
    sampling_key = partial(
        source_turn, random.seed, F.col("tree") % random.n_trees, F.col("node")
    )
    split_key = sampling_key(
        F.get("own", F.array_position("known", F.col("indicator")).cast("int") - 1)
    )
    n_sampled = F.sqrt(F.size("factors")).cast("int")
    cutoff = F.sort_array(F.transform("factors", lambda factor: sampling_key(factor)))[
        n_sampled - 1
    ]
    keyed_df = (
        candidates.withColumn("trial", F.expr(f"int(tree div {random.n_trees})"))
        .join(F.broadcast(trial_factors), "trial")
        .select(*candidates.columns, split_key.alias("turn"), cutoff.alias("enough"))
    )
    min_valid_key = F.min(F.when(F.isnotnull("gain"), F.col("turn"))).over(
        Window.partitionBy("tree", "node")
    )
    return keyed_df.withColumn(
        "gain",
        F.when(F.col("turn") <= F.greatest("enough", min_valid_key), F.col("gain")),
    )


def _unpack_counts(array_col: str) -> list[Column]:
    return [
        F.col(array_col)[index].alias(name) for index, name in enumerate(COUNT_COLUMNS)
    ]


def side_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the ``COUNT_COLUMNS`` and count patterns by ``keys`` and active ``indicator``, including ``WHOLE_NODE``."""
    sums = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
    exploded_df = rows.withColumn(
        "indicator", F.explode(F.array_append("pattern", WHOLE_NODE))
    )
    return exploded_df.groupBy(*keys, "indicator").agg(
        *sums, F.count("*").alias("n_patterns")
    )


def as_model_nodes(trees_df: DataFrame) -> DataFrame:
    """Convert ``TreeGrower.grow`` output to ``TreeModel`` nodes whose value is the fraction of rows with label 1."""
    pos_rate = F.col("fit_positive") / F.greatest("fit_rows", F.lit(1))
    nodes = trees_df.select(
        "tree",
        "node",
        "indicator",
        "gain",
        F.col("fit_rows").alias("n_rows"),
        pos_rate.alias("value"),
    )
    return nodes.fillna(0.0, "gain")
