"""Learn word vectors by random indexing (Sahlgren 2005) and pool them into document vectors.

Every word has a sparse random index vector, and its embedding is the sum of the index vectors of its
context words over the whole corpus. Words are hashed into a fixed number of slots to bound the model size.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabwright.llm.rows import text_of
from tabwright.llm.texts import (
    DIGITS,
    LETTERS,
    Texts,
    build_byte_class_table,
    iter_text_chunks,
    hashes,
    offsets_to_group_ids,
)

N_SLOTS = 2**15
N_DIMENSIONS = 64
N_FEATURES = N_DIMENSIONS + 3
CONTEXT_WORDS = 2

_N_BLOCKS = 128
_BLOCK_SCHEMA = "page bigint, sums binary"
_WORD_BATCH_SIZE = 2**13

# Preserve case and treat numbers, punctuation and newlines as words, since they help distinguish prose from noise.
_BYTE_CLASSES = build_byte_class_table(
    LETTERS, DIGITS, string.punctuation.encode(), b"\n"
)


def learn_word_vectors(docs: DataFrame, text_col: str, seed: int) -> np.ndarray:
    """Learn one unit vector per hash slot from the full corpus. Unseen slots get zero vectors.

    Each task computes partial sums for its partition, which are then aggregated by block. The sums are
    integers, so the result does not depend on partitioning or row order.
    """
    partial_sums = docs.select(text_of(text_col).alias("text")).mapInArrow(
        partial(_compute_context_sums, seed), _BLOCK_SCHEMA
    )
    blocks = np.zeros((_N_BLOCKS, N_SLOTS * N_DIMENSIONS // _N_BLOCKS), np.float32)
    for block_id, values in (
        partial_sums.repartition("page")
        .mapInArrow(_sum_blocks, _BLOCK_SCHEMA)
        .collect()
    ):
        blocks[block_id] = np.frombuffer(values, np.float32)
    vectors = _l2_normalize(blocks.reshape(N_SLOTS, N_DIMENSIONS))
    is_seen = vectors.any(axis=1)
    # Subtract the mean, since the most frequent context words bias all vectors in the same direction.
    vectors[is_seen] -= vectors.sum(axis=0) / max(is_seen.sum(), 1)
    return _l2_normalize(vectors)


def pool_word_vectors(vectors: np.ndarray, texts: Texts) -> np.ndarray:
    """Return ``N_FEATURES`` features per text: the mean word vector, its L2 norm, the mean cosine similarity
    of adjacent words and the log word count. Texts without words get all zeros."""
    slots, offsets = _hash_words_to_slots(texts)
    vector_sums = np.zeros((texts.n_texts, N_DIMENSIONS))
    cosine_sums = np.zeros(texts.n_texts)
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        for batch_start in range(start, end, _WORD_BATCH_SIZE):
            batch_vectors = vectors.take(
                slots[batch_start : min(batch_start + _WORD_BATCH_SIZE + 1, end)],
                axis=0,
            )
            vector_sums[row] += np.einsum("ij->j", batch_vectors[:_WORD_BATCH_SIZE])
            cosine_sums[row] += np.einsum(
                "ij,ij->", batch_vectors[:-1], batch_vectors[1:]
            )
    n_words = np.diff(offsets)
    means = vector_sums / np.maximum(n_words, 1)[:, None]
    return np.column_stack(
        [
            means,
            np.linalg.norm(means, axis=1),
            cosine_sums / np.maximum(n_words, 1),
            np.log1p(n_words),
        ]
    )


def _hash_words_to_slots(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = texts.words(_BYTE_CLASSES)
    return (hashes(words.values) & (N_SLOTS - 1)).view(np.int64), words.offsets


def _compute_context_sums(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # An index vector is +1 in one dimension and -1 in another.
    rng = np.random.default_rng(seed)
    positive_dims = rng.integers(N_DIMENSIONS, size=N_SLOTS)
    negative_dims = (
        positive_dims + rng.integers(1, N_DIMENSIONS, size=N_SLOTS)
    ) % N_DIMENSIONS
    sums = np.zeros(N_SLOTS * N_DIMENSIONS, np.int64)
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            slots, offsets = _hash_words_to_slots(texts)
            text_ids = offsets_to_group_ids(offsets)
            for distance in range(1, CONTEXT_WORDS + 1):
                is_same_text = text_ids[distance:] == text_ids[:-distance]
                left = slots[:-distance][is_same_text]
                right = slots[distance:][is_same_text]
                for target, context in (left, right), (right, left):
                    np.add.at(sums, target * N_DIMENSIONS + positive_dims[context], 1)
                    np.add.at(sums, target * N_DIMENSIONS + negative_dims[context], -1)
    for block_id, values in enumerate(sums.reshape(_N_BLOCKS, -1)):
        if values.any():
            yield pa.record_batch({"page": [block_id], "sums": [values.tobytes()]})


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block_id, values in zip(
            batch["page"].to_pylist(), batch["sums"], strict=True
        ):
            totals[block_id] = totals.get(block_id, 0) + np.frombuffer(
                values.as_buffer(), np.int64
            )
    for block_id, values in totals.items():
        yield pa.record_batch(
            {"page": [block_id], "sums": [values.astype(np.float32).tobytes()]}
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
