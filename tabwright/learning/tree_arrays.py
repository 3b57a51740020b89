"""Train and traverse decision trees on an in-memory sample that fits in a single Spark task."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabwright.learning.draws import FeatureSampler
from tabwright.learning.pattern_arrays import Sample

# A split's gain must exceed this tolerance, and gains within it of each other are treated as tied.
GAIN_TOLERANCE = 1e-12

# Hard limit on tree depth regardless of hyperparameters, as in MLlib.
DEPTH_LIMIT = 30

NODE_SCHEMA = (
    "tree int, node bigint, indicator int, gain double, n_rows bigint, value double"
)


class Trees(NamedTuple):
    """Tree nodes sorted by depth, tree and node ID. The root is node 1, and node ``n`` routes rows to
    ``2n + 1`` if its split ``column`` is set and to ``2n`` otherwise. Leaves have a ``column`` of -1.
    """

    tree: np.ndarray
    node: np.ndarray
    column: np.ndarray
    gain: np.ndarray
    weight: np.ndarray
    total: np.ndarray

    def means(self) -> np.ndarray:
        """Return the mean target of each node, or 0 for empty nodes."""
        return self.total / np.maximum(self.weight, 1)

    def to_arrow(
        self, indicators: Sequence[int], values: np.ndarray, first_tree: int
    ) -> pa.Table:
        """Convert the nodes to an Arrow table matching ``NODE_SCHEMA``, with tree IDs starting at ``first_tree``."""
        columns = {
            "tree": (self.tree + first_tree).astype(np.int32),
            "node": self.node,
            "indicator": pa.array(
                np.array([*indicators, 0], np.int32)[self.column], mask=self.column < 0
            ),
            "gain": self.gain,
            "n_rows": self.weight.astype(np.int64),
            "value": values,
        }
        return pa.table(columns)


def split_gain(child_weight, child_sum, parent_weight, parent_sum):
    """Compute the Gini impurity decrease, generalised to any target as twice the variance reduction.

    The arguments are the row counts and target sums of one child and of its parent, as floating-point
    NumPy arrays or Spark columns.
    """
    deviation = child_sum - parent_sum * child_weight / parent_weight
    return 2 * deviation * deviation / (child_weight * (parent_weight - child_weight))


def grow_trees(
    sample: Sample,
    weights: np.ndarray,
    target_sums: np.ndarray,
    max_depth: int,
    min_samples_leaf: int = 1,
    min_samples_split: int = 2,
    root_id: int = 1,
    seed: int | None = None,
    first_tree: int = 0,
) -> Trees:
    """Grow one tree per row of ``weights`` and ``target_sums``, which hold each pattern's row count and target sum.

    Each node uses the valid split with the highest gain; ties go to the lowest column index. If ``seed`` is set,
    a node considers only the sources selected by ``FeatureSampler``, with tree IDs starting at ``first_tree``.
    """
    # Pack row counts (real part) and target sums (imaginary part) into complex numbers to halve the array passes.
    stats = weights + 1j * target_sums
    nonzero_indices = np.nonzero(weights)
    members = _NodeMembers(*nonzero_indices, stats[nonzero_indices])
    tree = np.arange(len(weights))
    node = np.full(len(weights), root_id)
    node_stats = stats.sum(axis=1)
    levels = []
    sampler = None if seed is None else FeatureSampler(seed, sample.sources)
    while len(tree):
        split_columns = np.full(len(tree), -1)
        gains = np.zeros(len(tree))
        levels.append(
            (tree, node, split_columns, gains, node_stats.real, node_stats.imag)
        )
        if len(levels) > max_depth:
            break

        splits = _candidate_splits(sample, members)
        n_rows = node_stats.real[splits.node]
        n_right = splits.on.real
        splits = splits.where(
            (n_rows >= min_samples_split)
            & (np.minimum(n_right, n_rows - n_right) >= min_samples_leaf)
        )
        if sampler:
            splits = splits.where(
                sampler.is_tried(
                    first_tree + tree, node, splits.node, sample.sources[splits.column]
                )
            )
        best, best_gains = _best_split_per_node(splits, node_stats)
        split_columns[best.node], gains[best.node] = best.column, best_gains

        tree = np.repeat(tree[best.node], 2)
        node = (2 * node[best.node, None] + (0, 1)).ravel()
        node_stats = np.column_stack([node_stats[best.node] - best.on, best.on]).ravel()
        if len(levels) < max_depth:
            members = _move_to_children(sample, members, split_columns)
    return Trees(*map(np.concatenate, zip(*levels, strict=True)))


def traverse_trees(
    split_columns: np.ndarray, matrix: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the node indices reached at each depth, with one row per tree and one column per pattern.

    ``split_columns`` is ``Trees.column``. A pattern that has reached a leaf stays there.
    """
    is_split = split_columns >= 0
    n_trees = len(split_columns) - 2 * is_split.sum()
    left_child = np.where(
        is_split, n_trees + 2 * (np.cumsum(is_split) - 1), np.arange(len(split_columns))
    )
    row_offsets = np.arange(len(matrix)) * matrix.shape[1]
    node_indices = np.repeat(np.arange(n_trees)[:, None], len(matrix), axis=1)
    while True:
        yield node_indices
        current_columns = split_columns[node_indices]
        is_internal = current_columns >= 0
        if not is_internal.any():
            return
        node_indices = left_child[node_indices] + (
            is_internal & matrix.ravel()[row_offsets + current_columns]
        )


def find_leaves(split_columns: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Return the leaf index for each tree and pattern, which is the last result of ``traverse_trees``."""
    return deque(traverse_trees(split_columns, matrix), maxlen=1)[0]


class _NodeMembers(NamedTuple):
    """Assignments of each ``pattern`` to a zero-based ``node`` of one level, with packed statistics in ``amount``."""

    node: np.ndarray
    pattern: np.ndarray
    amount: np.ndarray


class _Splits(NamedTuple):
    """Candidate splits of one level by ``node`` and ``column``; ``on`` holds the right child's packed statistics."""

    node: np.ndarray
    column: np.ndarray
    on: np.ndarray

    def where(self, mask: np.ndarray) -> _Splits:
        indices = np.flatnonzero(mask)
        return _Splits(*(values[indices] for values in self))


def _candidate_splits(sample: Sample, members: _NodeMembers) -> _Splits:
    """Return a candidate split for each active column in each node that has more than one pattern."""
    is_splittable = np.bincount(members.node) > 1
    stride = sample.matrix.shape[1] + 1
    # Single-pattern nodes accumulate in the first histogram row and padding in the last column; both are discarded.
    row_offsets = (np.cumsum(is_splittable) * is_splittable * stride)[members.node]
    histogram = np.zeros((is_splittable.sum() + 1, stride), dtype=complex)
    for columns in sample.last_columns:
        np.add.at(
            histogram.ravel(), row_offsets + columns[members.pattern], members.amount
        )
    for column in sample.implied_columns[::-1]:
        histogram[:, column] += histogram[:, column + 1]
    histogram[0] = histogram[:, -1] = 0
    flat_indices = np.flatnonzero(histogram.real > 0)
    row, column = np.divmod(flat_indices, stride)
    return _Splits(
        np.flatnonzero(is_splittable)[row - 1], column, histogram.ravel()[flat_indices]
    )


def _best_split_per_node(
    splits: _Splits, node_stats: np.ndarray
) -> tuple[_Splits, np.ndarray]:
    """Return the best split and its gain for each node whose highest gain exceeds ``GAIN_TOLERANCE``."""
    parent = node_stats[splits.node]
    gains = split_gain(splits.on.real, splits.on.imag, parent.real, parent.imag)
    max_gains = np.zeros(len(node_stats))
    np.maximum.at(max_gains, splits.node, gains)
    node_max_gain = max_gains[splits.node]
    tied_splits = splits.where(
        (node_max_gain > GAIN_TOLERANCE) & (gains >= node_max_gain - GAIN_TOLERANCE)
    )
    best = tied_splits.where(_run_start_mask(tied_splits.node))
    return best, max_gains[best.node]


def _move_to_children(
    sample: Sample, members: _NodeMembers, split_columns: np.ndarray
) -> _NodeMembers:
    """Assign patterns to child nodes using each node's split column, dropping patterns in leaf nodes."""
    active_indices = np.flatnonzero((split_columns >= 0)[members.node])
    node, pattern, stats = (values[active_indices] for values in members)
    left_child = 2 * np.cumsum(split_columns >= 0) - 2
    is_right = sample.matrix.ravel()[
        pattern * sample.matrix.shape[1] + split_columns[node]
    ]
    return _NodeMembers(left_child[node] + is_right, pattern, stats)


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), dtype=bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start
