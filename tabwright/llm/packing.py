"""Pack tokenised documents into training sequences, so that similar documents share a sequence.

Each document's hashed token counts are projected to a few dimensions. A Hilbert curve gives those points
a locality-preserving order, and the documents are concatenated in that order and split at every
multiple of the sequence length. Only the final sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.frames import column
from tabwright.llm.ordering import with_prefix_sum
from tabwright.llm.rows import text_of
from tabwright.llm.scratch import ScratchStore
from tabwright.llm.texts import (
    Texts,
    binary_array,
    iter_text_chunks,
    sizes_to_offsets,
    offsets_to_group_ids,
    struct_array,
    text_udf,
)
from tabwright.llm.tokenizer import PieceEncoder

N_HASHED_FEATURES = 512
N_AXES = 4
AXIS_BITS = 15

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "curve_key bigint"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    separator_id: int,
    sequence_length: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Return one row per document piece. Each token, including the trailing separator, is in exactly one piece.

    A piece has its document's ``doc_id``, ``doc_tokens`` and ``curve_key``, its ``start`` in that document,
    its ``length``, its ``ids`` as little-endian 32-bit integers, and its ``offset`` in the sequence
    ``sequence_id``. Sequences are numbered from 0 in Hilbert curve order. Other input columns are ignored.

    A null or empty text produces only the separator. Documents with the same curve key are ordered by
    id, and duplicate rows are packed as separate documents.
    """
    if sequence_length < 1 or separator_id < 0:
        raise ValueError(
            f"Cannot pack to length {sequence_length} with the separator {separator_id}"
        )
    encoder = PieceEncoder(docs.sparkSession, tokenizer_path)
    scratch = ScratchStore(docs.sparkSession, "packing")
    vocab_size = max(encoder.n_ids, separator_id + 1)
    id_dtype = np.min_scalar_type(vocab_size - 1)
    encode_udf = text_udf(
        partial(_encode_documents, encoder, separator_id, vocab_size, id_dtype, seed),
        "struct<ids: binary, doc_tokens: bigint, curve_key: bigint>",
    )
    encoded = docs.select(
        column(id_col).cast("bigint").alias("doc_id"),
        encode_udf(text_of(text_col)).alias("encoded"),
    )
    tiebreakers = {"digest": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
    tokens = scratch.store(
        encoded.select("doc_id", "encoded.*").withColumns(tiebreakers)
    )

    order_cols = ["curve_key", "doc_id", "digest", "row"]
    offsets = with_prefix_sum(
        tokens.select(*order_cols, "doc_tokens"),
        order_cols,
        F.col("doc_tokens"),
        scratch,
    )
    with_offsets = tokens.drop("digest").join(
        offsets.select("row", "before").hint("shuffle_hash"), "row"
    )
    return with_offsets.mapInArrow(
        partial(_split_into_pieces, id_dtype, sequence_length), _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def hilbert_keys(coords: np.ndarray, n_bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of each row of grid coordinates, following Skilling (2004)."""
    axes = coords.T.astype(np.int64)
    for level in range(n_bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(coords), np.int64)
    for level in range(n_bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits are the Gray code of the key.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _encode_documents(
    encoder: PieceEncoder,
    separator_id: int,
    vocab_size: int,
    id_dtype: np.dtype,
    seed: int,
    texts: Texts,
) -> pa.Array:
    ids, byte_offsets, token_offsets = encoder.encode(texts)
    offsets = token_offsets[np.searchsorted(byte_offsets, texts.offsets)]
    terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], separator_id)
    doc_tokens = np.diff(offsets) + 1
    return struct_array(
        ids=binary_array(
            terminated_ids, id_dtype.itemsize * sizes_to_offsets(doc_tokens)
        ).cast(pa.binary()),
        doc_tokens=doc_tokens,
        curve_key=hilbert_keys(
            _project_to_grid(ids, offsets, vocab_size, seed), AXIS_BITS
        ),
    )


def _project_to_grid(
    ids: np.ndarray, offsets: np.ndarray, vocab_size: int, seed: int
) -> np.ndarray:
    """Randomly project the square roots of each text's hashed token frequencies (a unit vector) onto the grid."""
    rng = np.random.default_rng(seed)
    n_texts = len(offsets) - 1
    feature_ids = rng.integers(N_HASHED_FEATURES, size=vocab_size)
    projection = rng.normal(size=(N_HASHED_FEATURES, N_AXES))
    # Longer texts have more non-zero features. Without centring, length would shift all points in one direction.
    projection -= projection.mean(axis=0)
    counts = np.bincount(
        offsets_to_group_ids(offsets) * N_HASHED_FEATURES + feature_ids[ids],
        minlength=n_texts * N_HASHED_FEATURES,
    )
    frequencies = counts.reshape(n_texts, -1) / np.maximum(np.diff(offsets), 1)[:, None]
    points = np.einsum("ij,jk->ik", np.sqrt(frequencies), projection)
    return ((1 + np.tanh(points)) / 2 * (2**AXIS_BITS - 1)).astype(np.int64)


def _split_into_pieces(
    id_dtype: np.dtype, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, chunk in iter_text_chunks(batch["ids"]):
            doc_starts, doc_tokens = (
                batch[name][rows].to_numpy() for name in ("before", "doc_tokens")
            )
            piece_offsets = sizes_to_offsets(
                (doc_starts + doc_tokens - 1) // length - doc_starts // length + 1
            )
            doc_idx = offsets_to_group_ids(piece_offsets)
            sequence_ids = (
                doc_starts[doc_idx] // length
                + np.arange(len(doc_idx))
                - piece_offsets[doc_idx]
            )
            piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * length)
            sizes = (
                np.minimum(
                    (doc_starts + doc_tokens)[doc_idx], (sequence_ids + 1) * length
                )
                - piece_starts
            )
            ids = np.frombuffer(chunk.data, id_dtype).astype("<u4")
            columns = {
                "doc_id": batch["doc_id"][rows].take(doc_idx),
                "start": piece_starts - doc_starts[doc_idx],
                "length": sizes,
                "ids": binary_array(ids, 4 * sizes_to_offsets(sizes)).cast(pa.binary()),
                "doc_tokens": doc_tokens[doc_idx],
                "sequence_id": sequence_ids,
                "offset": piece_starts - sequence_ids * length,
                "curve_key": batch["curve_key"][rows].take(doc_idx),
            }
            yield pa.record_batch(columns)
