"""Find near-duplicate documents with an exact self-join in the metric space of Jaccard distance.

Based on Jacox and Samet (2008), "Metric space similarity joins", and Das Sarma et al. (2014), "ClusterJoin".
Each text is a primary member of the Voronoi region of its nearest pivot. It is also replicated (``is_guest``)
to every other region that may, by the triangle inequality, contain a match. Large, spread-out regions are split
recursively, and each final region compares its primary members with each other and with its replicas.

Nearly all texts are at distance 1 from each other, so a few random pivots would not partition the data.
Pivots are therefore selected per MinHash bucket, and distances are computed only to a text's
nearby pivots: those of its MinHash buckets, and those of regions that contain one of its rarest
shingles. Pivot selection affects performance but never the result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.frames import parallelism, union_all
from tabwright.llm.blocks import store_in_blocks, union_by_block
from tabwright.llm.links import TILE_SIDE, link_groups, with_components
from tabwright.llm.rows import (
    NULL_ID_SENTINEL,
    non_null_id,
    text_of,
    unwrap_rows,
    wrap_rows,
)
from tabwright.llm.scratch import ScratchStore
from tabwright.llm.shingles import plan_blocks, shared_shingles
from tabwright.llm.texts import sizes_to_offsets, offsets_to_group_ids, run_offsets

MAX_LEVELS = 4
N_MIN_HASHES = 3

# Widen the distance windows by this much so that floating-point rounding cannot drop a match.
_TOLERANCE = 1e-9
_SHINGLE_BATCH_SIZE = 2**12


def near_duplicate_texts(
    docs: DataFrame,
    min_percent: int = 75,
    n_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    region_size: int = TILE_SIDE,
) -> DataFrame:
    """Link documents whose sets of ``n_words``-word shingles have a Jaccard similarity of ``min_percent`` or more.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text shorter than ``n_words`` is one shingle.
    Adds ``n_shingles``; ``n_links``, the number of directly linked rows; and ``component_id``, the smallest id
    in the connected component. Each task compares at most about ``region_size`` by ``region_size`` texts.

    Null and blank texts have no shingles and no links. Duplicate rows link to each other, but rows
    that share only an id do not. ``component_id`` is null if every id in the component is null.
    """
    component_id = F.coalesce("component_id", "id")
    output_cols = {
        "n_shingles": F.coalesce("size", F.lit(0)),
        # Avoid nullif: it would stop Spark from pruning columns that the caller drops after the join.
        "component_id": F.when(component_id != NULL_ID_SENTINEL, component_id),
        "n_links": F.coalesce("n_links", F.lit(0)),
    }
    rows = _prepare_documents(docs, id_col, text_col)
    components = _cluster_texts(rows, min_percent, n_words, region_size)
    return unwrap_rows(rows.join(components, "digest", "left"), output_cols)


def deduplicate_texts(
    docs: DataFrame,
    min_percent: int = 75,
    n_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    region_size: int = TILE_SIDE,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each component of ``near_duplicate_texts``.

    This also holds for duplicate rows and duplicate ids. Null and blank texts are always kept.
    """
    rows = _prepare_documents(docs, id_col, text_col)
    representatives = (
        _cluster_texts(rows, min_percent, n_words, region_size)
        .where("is_first")
        .select("digest")
    )
    has_words = F.col("text").rlike(r"\S")
    distinct = (
        rows.where(has_words).groupBy("digest").agg(F.min_by("row", "id").alias("row"))
    )
    deduplicated = distinct.join(representatives, "digest", "semi").select("row")
    return unwrap_rows(deduplicated.union(rows.where(~has_words).select("row")), {})


def _prepare_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = text_of(text_col)
    return wrap_rows(
        docs,
        non_null_id(id_col).alias("id"),
        text.alias("text"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )


def _cluster_texts(
    rows: DataFrame, min_percent: int, n_words: int, region_size: int
) -> DataFrame:
    """Assign each distinct non-blank text to a component. Exact duplicates are removed before the join."""
    if not 0 < min_percent <= 100 or n_words < 1:
        raise ValueError(
            f"Cannot join shingles of {n_words} words at a similarity of {min_percent}%"
        )
    scratch = ScratchStore(rows.sparkSession, "near-texts")
    blocks_per_partition, n_buckets = plan_blocks(rows)
    stored_texts = store_in_blocks(rows.drop("row"), blocks_per_partition, scratch)
    shingle_sets = shared_shingles(
        _distinct_texts(stored_texts, scratch), n_words, min_percent, n_buckets, scratch
    )
    scratch.release(stored_texts)

    points = shingle_sets.where(F.size("shingles") > 0).select(
        "key", "id", "copies", "size", "shingles"
    )
    points = scratch.store(
        points.repartition(parallelism(scratch.spark), "key"), bucket_by="key"
    )
    members = _voronoi_regions(points, min_percent, region_size, scratch)
    links = link_groups(
        members,
        ["region"],
        points,
        partial(_verify_candidates, min_percent),
        scratch,
        region_size,
    )
    components = with_components(shingle_sets.where("size > 0"), links)
    return scratch.store_last(
        components.select("digest", "size", "n_links", "component_id", "is_first")
    )


def _distinct_texts(stored_texts: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Return each text's first row, smallest ``id`` and number of ``copies``. Shuffles digests, not texts."""
    agg_exprs = {
        "block": F.min_by("block", "key"),
        "key": F.min("key"),
        "id": F.min("id"),
        "copies": F.count("*"),
    }
    first_rows = scratch.store(
        stored_texts.groupBy("digest").agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()]
        )
    )
    merge_exprs = [
        F.first(name, ignorenulls=True).alias(name)
        for name in ("text", "digest", "id", "copies")
    ]
    combined = union_by_block(stored_texts.select("block", "key", "text"), first_rows)
    return (
        combined.groupBy("block", "key").agg(*merge_exprs).where("copies IS NOT NULL")
    )


def _voronoi_regions(
    points: DataFrame, min_percent: int, region_size: int, scratch: ScratchStore
) -> DataFrame:
    """Return ``region``, ``key`` and ``is_guest`` rows such that every similar pair is compared exactly once.

    A region is identified by its path of pivots from the first level down. It is split again while more than
    ``region_size`` of its primary members are over twice the distance threshold from the pivot.
    Closer members would fall within the distance window of every subregion.
    """
    shingle_sets = points.select("key", "size", "shingles")
    members = shingle_sets.withColumns(
        {"region": F.array().cast("array<bigint>"), "is_guest": F.lit(False)}
    )
    leaf_assignments = []
    for level in range(1, MAX_LEVELS + 1):
        assignments, regions = _split(
            members, shingle_sets, level, min_percent, scratch
        )
        oversized = regions.where(F.col("n_far") > region_size).select(_subregion())
        if level == MAX_LEVELS or not oversized.count():
            break
        leaf_assignments.append(assignments.join(oversized, "region", "anti"))
        members = scratch.store(
            assignments.join(oversized, "region", "semi").join(shingle_sets, "key")
        )
    return union_all([*leaf_assignments, assignments])


def _split(
    members: DataFrame,
    shingle_sets: DataFrame,
    level: int,
    min_percent: int,
    scratch: ScratchStore,
) -> tuple[DataFrame, DataFrame]:
    """Split every region once. Return the new assignments, and the size and radii of each new region.

    Pivot selection needs only keys. Distances use the shingles in ``shingle_sets``, which is bucketed by key.
    """
    # The pivot is the shared shingles of the text with the highest shared fraction, which is the most central.
    score = (F.size("shingles") / F.col("size")).alias("merit")
    bucket = F.explode(_min_hashes(level)).alias("cell")
    bucket_entries = scratch.store(
        members.where(~F.col("is_guest")).select("region", "key", score, bucket)
    )
    best_pivot = F.max_by("key", F.struct("merit", -F.col("key"))).alias("pivot")
    pivots = scratch.store(bucket_entries.groupBy("region", "cell").agg(best_pivot))
    pivot_pairs = (
        bucket_entries.join(pivots, ["region", "cell"])
        .select("region", "key", "pivot", "merit")
        .distinct()
    )
    pivot_pairs = scratch.store(pivot_pairs)

    # A text's distance to its own shared shingles is its unshared fraction, so no comparison is needed.
    self_pairs = pivot_pairs.where("key = pivot").select(
        "region", "key", "pivot", (1 - F.col("merit")).alias("distance")
    )
    other_pairs = _with_distance(
        pivot_pairs.where("key != pivot").drop("merit"), shingle_sets
    )
    nearest = F.min(F.struct("distance", "pivot")).alias("nearest")
    primaries = (
        self_pairs.unionByName(other_pairs).groupBy("region", "key").agg(nearest)
    )
    primaries = scratch.store(primaries.select("region", "key", "nearest.*"))
    threshold = 1 - min_percent / 100 + _TOLERANCE
    distance = F.col("distance")
    distance_stats = [
        F.min(distance).alias("inner"),
        F.max(distance).alias("outer"),
        F.count_if(distance > 2 * threshold).alias("n_far"),
    ]
    regions = scratch.store(
        primaries.groupBy("region", "pivot").agg(
            F.count("*").alias("n_hosts"), *distance_stats
        )
    )

    # By the triangle inequality, the pivot distances of two linked texts differ by at most the threshold.
    home_regions = primaries.join(regions, ["region", "pivot"]).select(
        "region", "key", F.struct("n_hosts", "pivot").alias("home")
    )
    candidates = _find_candidate_regions(
        members, home_regions, min_percent, scratch
    ).join(regions, ["region", "pivot"])
    candidates = scratch.store(
        candidates.select("region", "key", "pivot", "inner", "outer")
    )
    midpoint = (F.col("outer") + F.col("inner")) / 2
    half_width = (F.col("outer") - F.col("inner")) / 2
    replicas = _with_distance(candidates, shingle_sets).where(
        F.abs(distance - midpoint) <= half_width + threshold
    )
    member_dfs = [
        df.select(_subregion(), "key", F.lit(df is replicas).alias("is_guest"))
        for df in (primaries, replicas)
    ]
    assignments = scratch.store(union_all(member_dfs))
    scratch.release(bucket_entries, pivots, pivot_pairs, primaries, candidates)
    return assignments, regions


def _with_distance(pairs: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Add the ``distance`` from each ``key`` to its ``pivot``. Only the shingles of these texts are shuffled.

    Both sides of the last join are shuffled, so Spark can split a skewed pivot across tasks.
    """
    centres = shingle_sets.select(
        F.col("key").alias("pivot"), F.col("shingles").alias("centre")
    )
    pivots = pairs.select("region", "pivot").distinct().join(centres, "pivot")
    joined = pairs.join(shingle_sets, "key").join(pivots, ["region", "pivot"])
    return joined.select(*pairs.columns, _jaccard_distance().alias("distance"))


def _find_candidate_regions(
    members: DataFrame, home_regions: DataFrame, min_percent: int, scratch: ScratchStore
) -> DataFrame:
    """Find each member's candidate pivots by prefix filtering: it must share a rare shingle with a primary member.

    Primary members are replicated only to regions larger than their ``home``, so each pair is compared once
    and large regions are not copied.
    """
    min_overlap = F.expr(f"(size * {min_percent} + 99) div 100")
    prefix = F.slice(
        "shingles", 1, (F.size("shingles") - min_overlap + 1).cast("int")
    ).alias("rarest")
    prefixes = scratch.store(
        members.select("region", "key", prefix).join(
            home_regions, ["region", "key"], "left"
        )
    )
    entries = prefixes.select(
        "region", "key", "home", F.explode("rarest").alias("shingle")
    )
    entries = entries.withColumn("shingle", F.xxhash64("region", "shingle"))
    index = entries.select("shingle", F.col("home").alias("away")).dropna().distinct()
    matches = entries.join(scratch.store(index), "shingle").where(
        F.isnull("home") | (F.col("away") > F.col("home"))
    )
    return matches.select("region", "key", "away.pivot").distinct()


def _min_hashes(level: int) -> Column:
    def min_hash(seed: int) -> Column:
        return F.array_min(
            F.transform("shingles", lambda shingle: F.xxhash64(F.lit(seed), shingle))
        )

    return F.array(*[min_hash(level * N_MIN_HASHES + i) for i in range(N_MIN_HASHES)])


def _jaccard_distance() -> Column:
    """Return the Jaccard distance from a text to a region's ``centre``: 1 - overlap / (total_size - overlap)."""
    total_size = F.col("size") + F.size("centre")
    return 2 - total_size / (
        total_size - F.size(F.array_intersect("shingles", "centre"))
    )


def _subregion() -> Column:
    return F.array_append("region", F.col("pivot")).alias("region")


def _verify_candidates(min_percent: int, left: pa.Table, right: pa.Table) -> np.ndarray:
    """Flag pairs that reach ``min_percent``, counting overlaps with text-by-shingle matrix products in column batches."""
    shingle_lists = pa.concat_arrays(
        [
            side["shingles"].combine_chunks()
            for side in ([left] if left is right else [left, right])
        ]
    )
    shingles = shingle_lists.flatten().to_numpy()
    order = np.argsort(shingles)
    counts = np.diff(run_offsets(shingles[order]))
    rows = offsets_to_group_ids(
        sizes_to_offsets(shingle_lists.value_lengths().to_numpy())
    )[order[np.repeat(counts > 1, counts)]]
    offsets = sizes_to_offsets(counts[counts > 1])

    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(offsets) - 1, _SHINGLE_BATCH_SIZE):
        bounds = offsets[start : start + _SHINGLE_BATCH_SIZE + 1]
        matrix = np.zeros((len(shingle_lists), len(bounds) - 1), np.float32)
        matrix[rows[bounds[0] : bounds[-1]], offsets_to_group_ids(bounds)] = 1
        overlap += (matrix[: len(left)] @ matrix[-len(right) :].T).astype(np.int64)
    return 100 * overlap >= min_percent * (
        left["size"].to_numpy()[:, None] + right["size"].to_numpy() - overlap
    )
