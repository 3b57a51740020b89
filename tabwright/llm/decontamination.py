"""Detect benchmark contamination by finding passages of benchmark questions and answers in documents.

The word n-grams of all items are compiled into an Aho-Corasick automaton (Aho and Corasick 1975), which
scans each normalised document once. Documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.frames import column
from tabwright.llm.rows import text_of, unwrap_rows, wrap_rows
from tabwright.llm.scratch import ScratchStore
from tabwright.llm.texts import (
    ALPHANUMERIC,
    Texts,
    Words,
    merge_spans,
    sizes_to_offsets,
    struct_array,
    text_udf,
)

# An automaton uses about 400 times as much memory as the benchmark text it indexes.
MAX_AUTOMATON_BYTES = 2**19

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_MATCHES_TYPE = f"struct<n_words: bigint, word_spans: {_SPANS_TYPE}, spans: {_SPANS_TYPE}, item_ids: array<string>>"


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_cols: Sequence[str] = ("text",),
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Flag the words in each document that belong to an n-gram of ``window`` words from a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. Each column in
    ``item_cols``, such as a question or its answer, is matched separately; a text shorter than ``window``
    words forms a single n-gram. The result adds ``n_words``, ``n_hit``, the sorted ``item_ids`` as strings,
    ``contaminated``, and ``spans``: each run of matched words as a half-open code point range in the original text.

    Null texts and texts without words never match. Items with the same ID are treated as one, and items with
    a null ID flag words but are omitted from ``item_ids``. Duplicate documents get identical results. A benchmark
    larger than ``automaton_bytes`` is processed in multiple passes, with the same result.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    spark = docs.sparkSession
    texts = F.array(*map(text_of, item_cols))
    items = benchmark.select(
        column(item_id_col).cast("string").alias("item_id"),
        F.explode(texts).alias("text"),
    )
    scratch = ScratchStore(spark, "benchmark-passages")
    scanned_df = wrap_rows(docs, F.lit(None).cast(_MATCHES_TYPE).alias("found"))
    for batch_index, batch in enumerate(_collect_item_batches(items, automaton_bytes)):
        scan_udf = text_udf(
            partial(
                _scan_texts, spark.sparkContext.broadcast({"items": batch}), window
            ),
            _MATCHES_TYPE,
        )
        scanned_df = scratch.store_last(scanned_df) if batch_index else scanned_df
        scanned_df = scanned_df.withColumn(
            "found", scan_udf(F.col("row")[text_col].cast("string"), "found")
        )
    zero = F.lit(0).cast("bigint")
    output_cols = {
        "n_words": F.col("found.n_words"),
        "n_hit": F.aggregate(
            "found.word_spans",
            zero,
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        "item_ids": F.col("found.item_ids"),
        "spans": F.col("found.spans"),
        "contaminated": F.size("found.spans") > 0,
    }
    return unwrap_rows(scanned_df, output_cols)


def _collect_item_batches(
    items: DataFrame, max_bytes: int, seed: int = 0
) -> Iterator[pa.Table]:
    """Yield the deduplicated items in one or more batches, splitting oversized batches before collecting them."""
    distinct_items = items.distinct()
    n_items, n_bytes = distinct_items.agg(
        F.count("*"), F.sum(F.octet_length("text") + 1)
    ).first()
    if n_items <= 1 or n_bytes <= max_bytes:
        yield distinct_items.toArrow()
        return
    n_batches = math.ceil(1.25 * n_bytes / max_bytes)
    for batch_index in range(n_batches):
        is_in_batch = (
            F.pmod(F.xxhash64(F.lit(seed), "item_id", "text"), F.lit(n_batches))
            == batch_index
        )
        yield from _collect_item_batches(items.where(is_in_batch), max_bytes, seed + 1)


def _normalise(texts: Texts) -> tuple[Words, list[str]]:
    """Return the lowercased words and each text as a space-joined string with one character per byte."""
    words = texts.lower().words(ALPHANUMERIC)
    joined = pc.binary_join(
        pa.LargeListArray.from_arrays(words.offsets, words.values),
        pa.scalar(b" ", words.values.type),
    )
    return words, [
        text.decode("latin-1") for text in joined.to_numpy(zero_copy_only=False)
    ]


def _build_automaton(
    items: pa.Table, window: int
) -> tuple[ahocorasick.Automaton, np.ndarray, list[set[str]]]:
    """Return an automaton that maps each n-gram to its index, plus each n-gram's word count and item IDs."""
    items_by_ngram: dict[str, set[str]] = {}
    _, normalised = _normalise(Texts.of(items["text"].combine_chunks()))
    for item_id, text in zip(items["item_id"].to_pylist(), normalised, strict=True):
        words = text.split(" ")
        for start in range(max(len(words) - window + 1, 1) if text else 0):
            items_by_ngram.setdefault(
                " ".join(words[start : start + window]), set()
            ).update({item_id} - {None})
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for ngram_id, text in enumerate(items_by_ngram):
        automaton.add_word(f" {text} ", ngram_id)
    automaton.make_automaton()
    return (
        automaton,
        np.array([text.count(" ") + 1 for text in items_by_ngram]),
        list(items_by_ngram.values()),
    )


def _scan_texts(
    benchmark: Broadcast, window: int, texts: Texts, earlier: pa.Array
) -> pa.Array:
    """Scan the texts against one benchmark batch and merge the matches with those from earlier passes."""
    # Workers cache broadcast values across tasks, so each worker builds the automaton only once.
    if "automaton" not in benchmark.value:
        benchmark.value["automaton"] = _build_automaton(
            benchmark.value["items"], window
        )
    automaton, ngram_lengths, items_by_ngram = benchmark.value["automaton"]
    words, normalised = _normalise(texts)
    space_offsets = sizes_to_offsets(words.ends - words.starts + 1)

    word_spans = []
    item_ids = []
    empty_spans = np.empty((0, 2), np.int64)
    for first_word, text, previous in zip(
        words.offsets[:-1], normalised, earlier.to_pylist(), strict=True
    ):
        hits = (
            [(span["start"], span["end"]) for span in previous["word_spans"]]
            if previous
            else []
        )
        matched_ids = set(previous["item_ids"] if previous else ())
        if len(ngram_lengths) and (matches := list(automaton.iter(f" {text} "))):
            match_ends, ngram_ids = np.transpose(matches)
            ends = (
                np.searchsorted(space_offsets, space_offsets[first_word] + match_ends)
                - first_word
            )
            hits += zip(ends - ngram_lengths[ngram_ids], ends, strict=True)
            matched_ids.update(
                *(items_by_ngram[ngram_id] for ngram_id in np.unique(ngram_ids))
            )
        word_spans.append(
            np.transpose(merge_spans(*np.transpose(hits))) if hits else empty_spans
        )
        item_ids.append(sorted(matched_ids))

    n_spans = list(map(len, word_spans))
    starts, ends = np.concatenate(word_spans).T
    first_word = np.repeat(words.offsets[:-1], n_spans)
    first_byte = np.repeat(texts.offsets[:-1], n_spans)
    byte_offsets = np.stack(
        [
            first_byte,
            words.starts[first_word + starts],
            words.ends[first_word + ends - 1],
        ]
    )
    text_start, start_char, end_char = texts.characters_before(byte_offsets)

    def build_span_array(start: np.ndarray, end: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            sizes_to_offsets(n_spans), struct_array(start=start, end=end)
        )

    return struct_array(
        n_words=np.diff(words.offsets),
        word_spans=build_span_array(starts, ends),
        spans=build_span_array(start_char - text_start, end_char - text_start),
        item_ids=pa.array(item_ids, pa.list_(pa.string())),
    )
