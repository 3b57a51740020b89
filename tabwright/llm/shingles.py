"""Build word shingle sets for a corpus, keeping only the shingles that occur in at least two texts.

Most shingles are unique to one text, so they contribute to its set size but not to any intersection.
Each block of texts emits each distinct shingle once for counting, and receives global counts only
for the shared ones.

Shingles are 64-bit hashes. They are counted by slot, a narrow hash range whose index within its bucket
takes half as many bytes. Slot collisions only overestimate a shingle's frequency: the sets keep the
full hashes, so intersections are unaffected.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.frames import parallelism
from tabwright.llm.scratch import ScratchStore
from tabwright.llm.texts import (
    NON_SPACE,
    iter_text_chunks,
    find_in_sorted,
    hashes,
    sizes_to_offsets,
    offsets_to_group_ids,
    run_offsets,
)

# Target amount of input text per block, and per bucket of shingles counted together.
BLOCK_BYTES = 2**22

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOTS_PER_BUCKET = 2**31
_COUNTS_SCHEMA = "block bigint, bucket bigint, slots array<int>, counts array<int>"


def plan_blocks(texts: DataFrame) -> tuple[int, int]:
    """Return the number of blocks per partition and the total number of shingle buckets, based on ``text`` size."""
    sizes = texts.select(
        F.spark_partition_id().alias("partition"),
        F.octet_length("text").alias("n_bytes"),
    )
    sizes = sizes.groupBy("partition").agg(F.sum("n_bytes").alias("n_bytes"))
    max_bytes, total_bytes = (
        n_bytes or 1
        for n_bytes in sizes.agg(F.max("n_bytes"), F.sum("n_bytes")).first()
    )
    n_buckets = max(total_bytes // BLOCK_BYTES, parallelism(texts.sparkSession))
    return math.ceil(n_buckets * max_bytes / total_bytes), n_buckets


def shared_shingles(
    texts: DataFrame,
    n_words: int,
    min_percent: int,
    n_buckets: int,
    scratch: ScratchStore,
) -> DataFrame:
    """Replace each row's ``text`` with its shingle set ``size`` and its shared ``shingles``, rarest first.

    ``texts`` must be distinct, and partitioned and sorted by a materialised ``block`` column. A text that
    shares less than ``min_percent`` of its shingles cannot be similar to any other, and gets an empty array.
    """
    n_partitions = parallelism(texts.sparkSession)
    by_block = texts.select("block", "text").groupBy("block")
    block_counts = by_block.applyInArrow(
        lambda block: _count_block_shingles(n_words, n_buckets, block), _COUNTS_SCHEMA
    )
    shared_counts = scratch.store(
        block_counts.repartition(n_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(_count_shared_slots, _COUNTS_SCHEMA)
    )

    schema = f"{texts.drop('block', 'text').schema.toDDL()}, size bigint, shingles array<bigint>"
    cogrouped = texts.groupBy("block").cogroup(
        shared_counts.repartition(n_partitions, "block").groupBy("block")
    )
    filtered = cogrouped.applyInArrow(
        lambda left, right: _select_shared_shingles(
            n_words, min_percent, n_buckets, left, right
        ),
        schema,
    )
    sets = scratch.store(filtered)
    scratch.release(shared_counts)
    return sets


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingles. A text shorter than ``n_words`` words forms a single shingle."""
    sets = []
    for _, chunk in iter_text_chunks(texts):
        words = chunk.lower().words(NON_SPACE)
        # ngram_hashes[k][i] is the hash of the k + 1 words starting at word i.
        ngram_hashes = [hashes(words.values)]
        for shift in range(1, n_words):
            mixed = ngram_hashes[-1][:-1] * _MULTIPLIER
            ngram_hashes.append((mixed ^ mixed >> 32) + ngram_hashes[0][shift:])
        for start, end in pairwise(words.offsets.tolist()):
            k = max(min(end - start, n_words) - 1, 0)
            shingles = np.sort(ngram_hashes[k][start : end - k])
            sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
    return sets


def _hash_to_slots(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map hashes to equal-width slots, numbered globally across all buckets."""
    slot_width = 2**64 // (n_buckets * _SLOTS_PER_BUCKET) + 1
    return (shingles // slot_width).astype(np.int64)


def _count_block_shingles(n_words: int, n_buckets: int, block: pa.Table) -> pa.Table:
    """Count the shingles within a block, and partition the counts into buckets by hash range."""
    occurrences = np.sort(
        _hash_to_slots(
            np.concatenate(shingle_sets(block["text"].combine_chunks(), n_words)),
            n_buckets,
        )
    )
    slot_offsets = run_offsets(occurrences)
    buckets, slots = np.divmod(occurrences[slot_offsets[:-1]], _SLOTS_PER_BUCKET)
    bucket_offsets = run_offsets(buckets)
    key_cols = {
        "block": np.full(len(bucket_offsets) - 1, block["block"][0].as_py()),
        "bucket": buckets[bucket_offsets[:-1]],
    }
    return pa.table(
        key_cols | _pack_counts(slots, np.diff(slot_offsets), bucket_offsets)
    )


def _count_shared_slots(bucket: pa.Table) -> pa.Table:
    """For each block, return the slots that occur at least twice in the corpus, with their global counts."""
    slots, counts, offsets = _unpack_counts(bucket)
    _, inverse = np.unique(slots, return_inverse=True)
    totals = np.bincount(inverse, counts)[inverse]
    shared_idx = np.flatnonzero(totals > 1)
    shared_offsets = np.searchsorted(shared_idx, offsets)
    key_cols = {"block": bucket["block"], "bucket": bucket["bucket"]}
    return pa.table(
        key_cols | _pack_counts(slots[shared_idx], totals[shared_idx], shared_offsets)
    ).filter(np.diff(shared_offsets) > 0)


def _select_shared_shingles(
    n_words: int,
    min_percent: int,
    n_buckets: int,
    block: pa.Table,
    shared_counts: pa.Table,
) -> pa.Table:
    slots, counts, offsets = _unpack_counts(shared_counts)
    shared_slots = (
        shared_counts["bucket"].to_numpy()[offsets_to_group_ids(offsets)]
        * _SLOTS_PER_BUCKET
        + slots
    )
    order = np.argsort(shared_slots, kind="stable")
    shared_slots = shared_slots[order]
    counts = counts[order]
    sizes, shared_sets = [], []
    for shingles in shingle_sets(block["text"].combine_chunks(), n_words):
        slot_idx = find_in_sorted(shared_slots, _hash_to_slots(shingles, n_buckets))
        shared_idx = np.flatnonzero(slot_idx >= 0)
        if 100 * len(shared_idx) < min_percent * len(shingles):
            shared_idx = shared_idx[:0]
        sizes.append(len(shingles))
        shared_sets.append(
            shingles[
                shared_idx[np.argsort(counts[slot_idx[shared_idx]], kind="stable")]
            ]
        )
    shingle_lists = pa.ListArray.from_arrays(
        sizes_to_offsets(list(map(len, shared_sets))),
        np.concatenate(shared_sets).view(np.int64),
    )
    return (
        block.drop_columns(["block", "text"])
        .append_column("size", pa.array(sizes))
        .append_column("shingles", shingle_lists)
    )


def _pack_counts(
    slots: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    columns = {"slots": slots, "counts": np.minimum(counts, 2**31 - 1)}
    return {
        name: pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for name, values in columns.items()
    }


def _unpack_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    slots, counts = (table[name].combine_chunks() for name in ("slots", "counts"))
    return (
        slots.flatten().to_numpy(),
        counts.flatten().to_numpy(),
        sizes_to_offsets(slots.value_lengths().to_numpy()),
    )
