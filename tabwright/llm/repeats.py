"""Exact substring deduplication of a corpus (Lee et al. 2022), using partial suffix arrays.

A full suffix array would be eight times the size of the corpus. However, suffixes that start with the
same window also share that window's anchor, so the array can be partitioned into one bucket per anchor,
and single-suffix buckets need no sorting. The bytes of the remaining buckets are shuffled to tasks, once
per distinct fragment, where bucket-pointer refinement finds the suffixes that match on a full window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.frames import parallelism
from tabwright.llm.anchors import FragmentExtractor, Fragments
from tabwright.llm.rows import (
    DOCUMENT_KEY,
    document_key_columns,
    text_of,
    unwrap_rows,
    wrap_rows,
)
from tabwright.llm.scratch import ScratchStore
from tabwright.llm.suffix_buckets import MAX_BYTES, bucket_pointers
from tabwright.llm.texts import (
    Texts,
    binary_array,
    iter_text_chunks,
    merge_spans,
    sizes_to_offsets,
    offsets_to_group_ids,
    run_offsets,
    slice_by_size,
    struct_array,
    text_udf,
)

# If an anchor's fragments exceed this total size, they are re-split with longer anchors, up to one per window.
MAX_ANCHOR_BYTES = 2**18

_GROUP_BYTES = 2**21
_SORT_BYTES = 2**16
_COMMON_FIELDS = "id bigint, digest bigint, copies bigint"
_FRAGMENT_SCHEMA = f"{_COMMON_FIELDS}, start int, length int, anchor bigint, content bigint, is_periodic boolean"
_SOURCE_SCHEMA = f"{_COMMON_FIELDS}, length int, data binary"
_SPAN_SCHEMA = "id bigint, digest bigint, start bigint, end bigint"
_REMOVAL_TYPE = "struct<kept: binary, spans: array<struct<start: bigint, end: bigint>>, n_bytes: bigint, n_removed: bigint>"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a document; substrings never cross
    documents. The result adds ``n_bytes`` and ``n_removed``; ``spans``, the maximal removed runs as half-open
    UTF-8 byte ranges; and ``kept``, the remaining bytes, which is binary since a span may split a character.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Duplicate rows count
    as repeats of each other; ids may be null or non-unique.
    """
    if not (0 < min_bytes <= MAX_BYTES // 4 and max_anchor_bytes <= MAX_BYTES // 2):
        raise ValueError(
            f"Cannot sort windows of {min_bytes} bytes in buckets of {max_anchor_bytes}"
        )
    scratch = ScratchStore(docs.sparkSession, "repeats")
    key_cols = document_key_columns(id_col, text_col)
    sources = docs.select(
        *key_cols,
        F.lit(1).cast("bigint").alias("copies"),
        text_of(text_col).alias("data"),
    )
    anchor_sizes = sorted(
        {min_bytes - min_bytes // 2, min_bytes - min_bytes // 16, min_bytes}
    )
    spans = _find_repeated_spans(
        sources, min_bytes, anchor_sizes, max_anchor_bytes, scratch
    )
    spans_by_doc = scratch.store_last(
        spans.groupBy(DOCUMENT_KEY).agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )
    )

    removal = text_udf(_remove_spans, _REMOVAL_TYPE)(
        F.col("row")[text_col].cast("string"), "spans"
    ).alias("removal")
    deduplicated = (
        wrap_rows(docs, *key_cols)
        .join(spans_by_doc, DOCUMENT_KEY, "left")
        .select("row", removal)
    )
    return unwrap_rows(
        deduplicated,
        {
            name: F.col("removal")[name]
            for name in ("n_bytes", "n_removed", "spans", "kept")
        },
    )


def _find_repeated_spans(
    sources: DataFrame,
    window_size: int,
    anchor_sizes: Sequence[int],
    max_anchor_bytes: int,
    scratch: ScratchStore,
) -> DataFrame:
    """Find spans covering all repeated windows of ``data``. Each source row counts as ``copies`` occurrences."""
    anchor_size, *larger_sizes = anchor_sizes
    fragments = scratch.store(
        sources.mapInArrow(
            partial(_extract_fragments, window_size, anchor_size), _FRAGMENT_SCHEMA
        )
    )
    weights = fragments.groupBy("anchor").agg(
        F.sum(F.col("copies") + F.col("is_periodic").cast("int")).alias("weight")
    )
    repeated_anchors = scratch.store(weights.where("weight > 1").select("anchor"))
    candidates = scratch.store(
        fragments.join(repeated_anchors.hint("shuffle_hash"), "anchor", "semi")
    )
    scratch.release(fragments, repeated_anchors)

    # Each distinct fragment becomes a source row, with its anchor as the id and its content hash as the digest.
    distinct = scratch.store(_deduplicate_fragments(candidates, sources))
    bytes_per_anchor = distinct.groupBy("id").agg(F.sum("length").alias("n_bytes"))
    skewed_anchors = (
        scratch.store(bytes_per_anchor.where(F.col("n_bytes") > max_anchor_bytes))
        if larger_sizes
        else None
    )
    if skewed_anchors is not None and skewed_anchors.count():
        skewed_spans = _find_repeated_spans(
            distinct.join(skewed_anchors, "id", "semi"),
            window_size,
            larger_sizes,
            max_anchor_bytes,
            scratch,
        )
        spans = _find_spans_by_suffix_sort(
            distinct.join(skewed_anchors, "id", "anti"), window_size
        ).union(skewed_spans)
    else:
        spans = _find_spans_by_suffix_sort(distinct, window_size)

    spans = scratch.store(spans).toDF("anchor", "content", "first", "last")
    start = F.col("start") + F.col("first")
    end = F.col("start") + F.col("last")
    return candidates.join(spans, ["anchor", "content"]).select(
        *DOCUMENT_KEY, start.alias("start"), end.alias("end")
    )


def _deduplicate_fragments(candidates: DataFrame, sources: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct fragment, and fetch the bytes of one occurrence."""
    first_occurrence = F.min(F.struct(*DOCUMENT_KEY, "start", "length")).alias("first")
    counts = candidates.groupBy("anchor", "content").agg(
        F.sum("copies").alias("copies"), first_occurrence
    )
    fragment_ref = F.struct(
        "first.start", "first.length", "anchor", "content", "copies"
    )
    refs_by_source = counts.groupBy("first.id", "first.digest").agg(
        F.sort_array(F.collect_list(fragment_ref)).alias("wanted")
    )
    joined = (
        sources.select(*DOCUMENT_KEY, "data")
        .join(refs_by_source, DOCUMENT_KEY)
        .dropDuplicates(DOCUMENT_KEY)
    )
    return joined.select("data", "wanted").mapInArrow(
        _fetch_fragment_bytes, _SOURCE_SCHEMA
    )


def _find_spans_by_suffix_sort(fragments: DataFrame, window_size: int) -> DataFrame:
    n_partitions = parallelism(fragments.sparkSession)
    n_groups = max(
        (fragments.agg(F.sum("length")).first()[0] or 0) // _GROUP_BYTES,
        8 * n_partitions,
    )
    groups = fragments.withColumn(
        "group", F.pmod(F.xxhash64("id"), F.lit(n_groups))
    ).repartition(n_partitions, "group")
    return groups.groupBy("group").applyInArrow(
        lambda group: _sort_group(window_size, group), _SPAN_SCHEMA
    )


def _extract_fragments(
    window_size: int, anchor_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    extractor = FragmentExtractor(window_size, anchor_size)
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["data"]):
            if parts := list(extractor.cut(texts)):
                fragments = Fragments(*map(np.concatenate, zip(*parts, strict=True)))
                content_hashes = map(
                    xxhash.xxh3_64_intdigest,
                    _iter_byte_slices(texts, fragments.starts, fragments.lengths),
                )
                columns = {
                    **{
                        name: batch[name][rows].take(fragments.texts)
                        for name in (*DOCUMENT_KEY, "copies")
                    },
                    "start": (fragments.starts - texts.offsets[fragments.texts]).astype(
                        np.int32
                    ),
                    "length": fragments.lengths.astype(np.int32),
                    "anchor": fragments.anchors,
                    "content": np.fromiter(content_hashes, np.uint64).view(np.int64),
                    "is_periodic": fragments.is_periodic,
                }
                yield pa.record_batch(columns)


def _fetch_fragment_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["data"]):
            fragment_refs = batch["wanted"][rows]
            starts, lengths, anchors, content_hashes, copies = (
                fragment_refs.flatten().flatten()
            )
            starts = starts.to_numpy() + np.repeat(
                texts.offsets[:-1], fragment_refs.value_lengths()
            )
            data = pa.array(
                _iter_byte_slices(texts, starts, lengths.to_numpy()), pa.binary()
            )
            yield pa.record_batch(
                {
                    "id": anchors,
                    "digest": content_hashes,
                    "copies": copies,
                    "length": lengths,
                    "data": data,
                }
            )


def _iter_byte_slices(
    texts: Texts, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[bytes]:
    return map(
        texts.data.__getitem__, map(slice, starts.tolist(), (starts + lengths).tolist())
    )


def _sort_group(window_size: int, group: pa.Table) -> pa.Table:
    """Find repeated spans by suffix-sorting a few complete anchor buckets at a time, so arrays fit in the CPU cache."""
    group = group.sort_by("id")
    ids, digests, copies = (
        group[name].to_numpy() for name in (*DOCUMENT_KEY, "copies")
    )
    fragments = Texts.of(group["data"].combine_chunks())
    anchor_offsets = run_offsets(ids)
    repeat_starts = []
    for chunk in slice_by_size(np.diff(fragments.offsets[anchor_offsets]), _SORT_BYTES):
        row_start = anchor_offsets[chunk.start]
        row_end = anchor_offsets[chunk.stop]
        offsets = fragments.offsets[row_start : row_end + 1]
        pointers = bucket_pointers(
            fragments.codes()[offsets[0] : offsets[-1]], window_size
        )
        fragment_idx = offsets_to_group_ids(
            sizes_to_offsets(np.diff(offsets) - window_size + 1)
        )
        positions = np.arange(len(fragment_idx)) + fragment_idx * (window_size - 1)
        buckets = pointers[positions]
        repeat_starts.append(
            offsets[0]
            + positions[
                np.bincount(buckets, copies[row_start + fragment_idx])[buckets] > 1
            ]
        )
    starts = np.concatenate(repeat_starts)
    fragment_idx, span_starts, span_ends = _merge_spans_by_text(
        fragments.offsets, starts, starts + window_size
    )
    return pa.table(
        {
            "id": ids[fragment_idx],
            "digest": digests[fragment_idx],
            "start": span_starts,
            "end": span_ends,
        }
    )


def _merge_spans_by_text(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge spans over concatenated texts. Return each merged span's text index and its bounds within that text."""
    # Insert a one-byte gap between texts so that spans cannot merge across text boundaries.
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = merge_spans(starts + text_idx, ends + text_idx)
    text_idx = np.searchsorted(padded_offsets, starts, "right") - 1
    return text_idx, starts - padded_offsets[text_idx], ends - padded_offsets[text_idx]


def _remove_spans(texts: Texts, spans: pa.Array) -> pa.Array:
    base_offsets = np.repeat(texts.offsets[:-1], spans.value_lengths().fill_null(0))
    text_idx, starts, ends = _merge_spans_by_text(
        texts.offsets,
        *(base_offsets + bounds.to_numpy() for bounds in spans.flatten().flatten()),
    )
    n_bytes = np.diff(texts.offsets)
    n_removed = np.bincount(text_idx, ends - starts, texts.n_texts).astype(np.int64)
    gap_starts = np.append(0, texts.offsets[text_idx] + ends)
    gap_ends = np.append(texts.offsets[text_idx] + starts, len(texts.data))
    remaining_bytes = b"".join(
        _iter_byte_slices(texts, gap_starts, gap_ends - gap_starts)
    )
    span_offsets = np.searchsorted(text_idx, np.arange(texts.n_texts + 1))
    return struct_array(
        kept=binary_array(remaining_bytes, sizes_to_offsets(n_bytes - n_removed)).cast(
            pa.binary()
        ),
        spans=pa.ListArray.from_arrays(
            span_offsets, struct_array(start=starts, end=ends)
        ),
        n_bytes=n_bytes,
        n_removed=n_removed,
    )
