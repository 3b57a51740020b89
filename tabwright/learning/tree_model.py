"""A fitted decision tree, forest or boosted ensemble, stored as a DataFrame of nodes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.frames import int_array, parallelism, union_all
from tabwright.functions.numeric import array_sum, logistic, array_cumsum
from tabwright.learning.bundles import (
    pack_bundle,
    unpack_flag_matrix,
    unpack_bundles,
    iter_trial_chunks,
)
from tabwright.learning.pattern_arrays import (
    distinct_rows,
    indicator_matrix,
    point_array,
)
from tabwright.learning.tree_arrays import (
    DEPTH_LIMIT,
    NODE_SCHEMA,
    find_leaves,
    traverse_trees,
)
from tabwright.operators.lookup import join_lookup
from tabwright.operators.stages import PersistableStageWithData, declare_param
from tabwright.storage import Store, checkpoint, release, temporary_checkpoints

# A node takes 24 bytes to collect and 12 to broadcast.
MAX_BROADCAST_NODES = 10_000_000

# For models too large to broadcast, each task scores one tree: its maximum size and the target number of patterns.
MAX_TASK_NODES = 2_000_000
PATTERNS_PER_WALK = 200_000

# Trees too large for one task are joined level by level. Levels with up to this many nodes are broadcast.
MAX_BROADCAST_LEVEL = 500_000


class TreeModel(Model, PersistableStageWithData):
    """Adds ``probability`` and ``prediction`` columns to a DataFrame with a ``pattern`` column.

    ``nodes`` follows ``NODE_SCHEMA``. Leaf values are probabilities that are averaged or, if the model
    is ``boosted``, log odds that are summed. Models with up to ``MAX_BROADCAST_NODES`` nodes are
    broadcast, which makes scoring a projection. A larger model stays distributed and the distinct
    patterns are shuffled to its trees, so streams are scored one micro-batch at a time.
    """

    treeCount = declare_param("treeCount", "the number of trees")
    boosted = declare_param(
        "boosted",
        "whether leaves hold log odds to add instead of probabilities to average",
    )

    def __init__(
        self, nodes: DataFrame | None = None, treeCount: int = 1, boosted: bool = False
    ):
        super().__init__()
        self.nodes = nodes
        self._broadcast: Broadcast | None = None
        self._set(treeCount=treeCount, boosted=boosted)

    def save_data(self, path: str) -> None:
        self.nodes.write.parquet(path)

    def load_data(self, spark: SparkSession, path: str) -> None:
        self.nodes = spark.read.schema(NODE_SCHEMA).parquet(path)

    def importances(self) -> DataFrame:
        """Return the ``importance`` of each ``indicator`` used in a split: its fraction of a tree's
        row-weighted gain, averaged over the trees with at least one split."""
        gain = F.col("gain")
        tree_gains = (
            self.nodes.where(F.isnotnull("indicator"))
            .groupBy("tree", "indicator")
            .agg(F.sum(gain * F.col("n_rows")).alias("gain"))
            .withColumn("gain", gain / F.sum(gain).over(Window.partitionBy("tree")))
        )
        total_gains = tree_gains.groupBy("indicator").agg(F.sum(gain).alias("gain"))
        return total_gains.select(
            "indicator",
            (gain / F.sum(gain).over(Window.partitionBy())).alias("importance"),
        )

    def with_staged_probabilities(self, dataset: DataFrame) -> DataFrame:
        """Add a ``probabilities`` array with the predicted probability after each boosting iteration."""
        if self._try_broadcast():
            log_odds = self._from_leaves(
                lambda values: point_array(values.cumsum(axis=0).T), "array<double>"
            )
        else:
            dataset = dataset.join(
                self._distributed_leaves(dataset).hint("merge"), "pattern"
            )
            log_odds = array_cumsum(F.col("_leaves"))
        return dataset.withColumn(
            "probabilities", F.transform(log_odds, logistic)
        ).drop("_leaves")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self._try_broadcast():
            total = self._from_leaves(
                lambda values: pa.array(values.cumsum(axis=0)[-1]), "double"
            )
            summed_df = dataset.withColumn("_total", total)
        else:
            totals = self._distributed_leaves(dataset).select(
                "pattern", array_sum(F.col("_leaves")).alias("_total")
            )
            summed_df = join_lookup(dataset, totals, ["pattern"])
        total = F.col("_total")
        probability = (
            logistic(total)
            if self.getOrDefault("boosted")
            else total / self.getOrDefault("treeCount")
        )
        output_cols = {
            "probability": probability,
            "prediction": (probability > 0.5).cast("int"),
        }
        return summed_df.withColumns(output_cols).drop("_total")

    def _try_broadcast(self) -> bool:
        """Broadcast the nodes sorted by depth, tree and node ID. Return False if there are too many."""
        if self._broadcast is None and self.nodes.count() <= MAX_BROADCAST_NODES:
            nodes = self.nodes.select(
                "tree", "node", F.coalesce("indicator", F.lit(-1)), "value"
            ).toArrow()
            tree, node, indicator, value = (
                values.to_numpy() for values in nodes.columns
            )
            order = np.lexsort([node, tree, np.frexp(node)[1]])
            self._broadcast = self.nodes.sparkSession.sparkContext.broadcast(
                (indicator[order], value[order])
            )
        return self._broadcast is not None

    def _from_leaves(
        self, combine: Callable[[np.ndarray], pa.Array], result_type: str
    ) -> Column:
        """Score each batch's distinct patterns by applying ``combine`` to their leaf values (one row per tree)."""
        broadcast = self._broadcast

        def score_batch(patterns: pa.Array) -> pa.Array:
            indicator, value = broadcast.value
            matrix, inverse_indices = distinct_rows(
                indicator_matrix(patterns, range(indicator.max() + 1))
            )
            return combine(value[find_leaves(indicator, matrix)]).take(inverse_indices)

        return F.arrow_udf(score_batch, result_type)("pattern")

    def _distributed_leaves(self, dataset: DataFrame) -> DataFrame:
        """Return each distinct ``pattern`` with a ``_leaves`` array holding its leaf value in each tree."""
        leaf_values = F.sort_array(F.collect_list(F.struct("tree", "value")))["value"]
        id_cols = {"trial": F.lit(0), "key": F.monotonically_increasing_id()}
        with temporary_checkpoints() as store:
            patterns = store(dataset.select("pattern").distinct().withColumns(id_cols))
            leaves = traverse_forest(
                self.nodes,
                patterns,
                self.getOrDefault("treeCount"),
                [DEPTH_LIMIT],
                store,
            )
            leaves_by_key = leaves.groupBy("key").agg(leaf_values.alias("_leaves"))
            return checkpoint(
                patterns.join(leaves_by_key.hint("merge"), "key").select(
                    "pattern", "_leaves"
                )
            )


def traverse_forest(
    nodes: DataFrame, rows: DataFrame, n_trees: int, depths: Sequence[int], store: Store
) -> DataFrame:
    """Route each (``trial``, ``key``, ``pattern``) row through the ``n_trees`` trees of its trial.

    Returns the node ``value`` per ``tree``, ``key`` and ``max_depth``, with the trees truncated at each of
    ``depths``. Tree IDs are consecutive across trials. The result may depend on checkpoints in ``store``.
    """
    tree_stats = nodes.groupBy("tree").agg(
        F.count("*").alias("n_nodes"), F.max("indicator").alias("last")
    )
    max_nodes, max_indicator = tree_stats.agg(F.max("n_nodes"), F.max("last")).first()
    rows = rows.select("trial", "key", "pattern")
    if (max_nodes or 0) > MAX_TASK_NODES:
        return _traverse_with_joins(nodes, rows, n_trees, depths, store)
    return _traverse_in_tasks(nodes, rows, n_trees, depths, (max_indicator or 0) + 1)


def _traverse_in_tasks(
    nodes: DataFrame, rows: DataFrame, n_trees: int, depths: Sequence[int], width: int
) -> DataFrame:
    """Cogroup each tree with each shard of its trial's patterns, so traversal needs no intermediate checkpoints."""
    trial_sizes = dict(rows.groupBy("trial").count().collect())
    n_shards = max(trial_sizes.values(), default=0) // PATTERNS_PER_WALK + 1
    indicators = [range(width)] * (max(trial_sizes, default=0) + 1)

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trial, chunk, matrix in iter_trial_chunks(batches, indicators):
            keys = chunk["key"].to_numpy()
            shards = chunk["share"].to_numpy()
            for shard in np.unique(shards):
                yield pack_bundle(
                    matrix[shards == shard],
                    trial=np.int32(trial),
                    share=shard,
                    key=keys[shards == shard],
                )

    def traverse_group(
        group_key: tuple[pa.Scalar, ...], patterns: pa.Table, tree: pa.Table
    ) -> pa.Table:
        tree, results = tree.sort_by("node"), []
        indicator = tree["indicator"].fill_null(-1).to_numpy()
        value = tree["value"].to_numpy()
        for bundle in unpack_bundles(patterns.to_batches() if len(tree) else ()):
            levels = list(
                traverse_trees(indicator, unpack_flag_matrix(bundle["flags"], width))
            )
            size = len(bundle["key"])
            for depth in depths:
                (node_indices,) = levels[min(depth, len(levels) - 1)]
                constant_cols = {
                    "tree": pa.repeat(group_key[0], size),
                    "max_depth": np.full(size, depth, np.int32),
                }
                results.append(
                    pa.table(
                        {
                            **constant_cols,
                            "key": bundle["key"],
                            "value": value[node_indices],
                        }
                    )
                )
        return pa.concat_tables(results) if results else pa.table({})

    bundles_df = (
        rows.withColumn("share", F.pmod(F.hash("key"), F.lit(n_shards)))
        .mapInArrow(
            pack_shards, "trial int, share int, key array<bigint>, flags binary"
        )
        .select(_explode_trial_trees(n_trees), "share", "key", "flags")
    )
    trees_df = nodes.select(
        "tree",
        F.explode(int_array(range(n_shards))).alias("share"),
        "node",
        "indicator",
        "value",
    )
    n_tasks = min(parallelism(rows.sparkSession), len(indicators) * n_trees * n_shards)
    keys = ["tree", "share"]
    bundles_df, trees_df = (
        df.repartition(n_tasks, *keys).groupBy(keys) for df in (bundles_df, trees_df)
    )
    return bundles_df.cogroup(trees_df).applyInArrow(
        traverse_group, "tree int, max_depth int, key bigint, value double"
    )


def _traverse_with_joins(
    nodes: DataFrame, rows: DataFrame, n_trees: int, depths: Sequence[int], store: Store
) -> DataFrame:
    """Traverse the trees with one join per level, retaining only the output values of completed levels.

    The small levels near the roots are broadcast, so rows are shuffled only once they span many nodes.
    """
    nodes = nodes.select(
        "tree",
        "node",
        "indicator",
        "value",
        (F.length(F.bin("node")) - 1).alias("depth"),
    )
    child = 2 * F.col("node") + F.array_contains("pattern", F.col("indicator")).cast(
        "int"
    )
    active_df = rows.select(
        _explode_trial_trees(n_trees),
        "key",
        "pattern",
        F.lit(1).cast("bigint").alias("node"),
    )
    results, joined_df = [], None
    for depth, n_nodes in sorted(nodes.groupBy("depth").count().collect()):
        level_df = nodes.where(F.col("depth") == depth)
        level_df = (
            F.broadcast(level_df)
            if n_nodes <= MAX_BROADCAST_LEVEL
            else level_df.hint("merge")
        )
        previous_df = joined_df
        joined_df = checkpoint(active_df.join(level_df, ["tree", "node"]))
        if previous_df:
            release(previous_df)
        terminal_df = joined_df.withColumn("max_depth", F.explode(int_array(depths)))
        terminal_df = terminal_df.where(
            "depth = max_depth OR (depth < max_depth AND indicator IS NULL)"
        )
        results.append(store(terminal_df.select("tree", "max_depth", "key", "value")))
        active_df = joined_df.where(F.isnotnull("indicator")).select(
            "tree", "key", "pattern", child.alias("node")
        )
    release(joined_df)
    return union_all(results)


def _explode_trial_trees(n_trees: int) -> Column:
    first_tree = F.col("trial") * n_trees
    return F.explode(F.sequence(first_tree, first_tree + (n_trees - 1))).alias("tree")
