"""Link similar items within candidate groups and compute their connected components.

Groups of any size are compared in tiles of bounded size. Each tile emits a link count and one edge per
item instead of all pairs, so the output for a group of near-duplicates scales with its tiles, not its links.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.frames import parallelism, union_all
from tabwright.llm.components import connected_components
from tabwright.llm.scratch import ScratchStore

TILE_SIDE = 512

_TILE_RESULT_SCHEMA = (
    "id bigint, key bigint, n_links bigint, root_id bigint, root_key bigint"
)

# Takes two tables of items and returns a boolean matrix of the linked row pairs.
Comparison = Callable[[pa.Table, pa.Table], np.ndarray]


def link_groups(
    members: DataFrame,
    group_cols: Sequence[str],
    items: DataFrame,
    compare: Comparison,
    scratch: ScratchStore,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return the link count and component root of each linked item, as input for ``with_components``.

    ``items`` has a unique ``key``, an ``id``, the number of ``copies`` that the item represents, and the
    columns ``compare`` needs. ``members`` maps keys to groups. Replicas (``is_guest``) are compared
    only with primary members. A pair must not be reported as linked in more than one group.
    """
    tile_cols = [*group_cols, "low", "high"]
    striped = _with_stripes(members, group_cols, tile_side, scratch).join(items, "key")
    tiles = striped.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_partners") - 1))
    ).withColumns(
        {"low": F.least("stripe", "other"), "high": F.greatest("stripe", "other")}
    )
    by_tile = tiles.repartition(parallelism(scratch.spark), *tile_cols).groupBy(
        *tile_cols
    )
    tile_links = scratch.store(
        by_tile.applyInArrow(
            lambda tile: _link_tile(tile, compare), _TILE_RESULT_SCHEMA
        )
    )

    root = F.struct(F.col("root_id").alias("id"), F.col("root_key").alias("key"))
    edges = tile_links.where("key != root_key").select(
        F.struct("id", "key").alias("node"), root.alias("root")
    )
    roots = connected_components(edges, scratch).select(
        "node.key", F.col("root.id").alias("root_id")
    )
    combined = union_all([tile_links.select("key", "n_links"), roots])
    return combined.groupBy("key").agg(
        F.sum("n_links").alias("n_links"), F.min("root_id").alias("root_id")
    )


def with_components(items: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links``, the link count of each copy of an item; ``component_id``, the smallest id in its
    connected component; and ``is_first``, which flags one item with that id per component.
    """
    output_cols = {
        "n_links": F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1,
        "component_id": F.coalesce("root_id", "id"),
        "is_first": F.isnull("root_id"),
    }
    return items.join(links, "key", "left").withColumns(output_cols).drop("root_id")


def _with_stripes(
    members: DataFrame, group_cols: Sequence[str], tile_side: int, scratch: ScratchStore
) -> DataFrame:
    """Hash-partition each group into stripes, primary members first and then replicas. A tile is a pair of stripes."""
    is_replica = F.col("is_guest")
    primary_stripes = F.col("host_stripes")
    replica_stripes = F.col("guest_stripes")
    group_sizes = members.groupBy(*group_cols).agg(
        F.count("*").alias("n_members"),
        F.ceil(F.count_if(~is_replica) / tile_side).alias("host_stripes"),
        F.ceil(F.count_if(is_replica) / tile_side).alias("guest_stripes"),
    )
    key_hash = F.xxhash64("key")
    return members.join(
        scratch.store(group_sizes.where("n_members > 1")), list(group_cols)
    ).select(
        *group_cols,
        "key",
        F.when(is_replica, primary_stripes + F.pmod(key_hash, replica_stripes))
        .otherwise(F.pmod(key_hash, primary_stripes))
        .alias("stripe"),
        F.when(is_replica, primary_stripes)
        .otherwise(primary_stripes + replica_stripes)
        .alias("n_partners"),
    )


def _link_tile(tile: pa.Table, compare: Comparison) -> pa.Table:
    tile = tile.take(np.lexsort([tile["key"].to_numpy(), tile["id"].to_numpy()]))
    ids, keys, copies, stripes = (
        tile[name].to_numpy() for name in ("id", "key", "copies", "stripe")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(stripes == low)
    right = np.flatnonzero(stripes == high)
    if low == high:
        is_linked = np.triu(compare(tile, tile), 1)
    elif len(left) and len(right):
        is_linked = compare(tile.take(left), tile.take(right))
    else:
        is_linked = np.zeros((len(left), len(right)), bool)

    n_links = np.zeros(len(tile), np.int64)
    n_links[left] += is_linked @ copies[right]
    n_links[right] += copies[left] @ is_linked
    rows, columns = np.nonzero(is_linked)
    linked = np.flatnonzero(n_links)
    roots = _find_component_roots(left[rows], right[columns], len(tile))[linked]
    result = [ids[linked], keys[linked], n_links[linked], ids[roots], keys[roots]]
    return pa.table(result, ["id", "key", "n_links", "root_id", "root_key"])


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
