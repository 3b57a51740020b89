"""Tests for suffix-sort substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabwright.llm.repeats import MAX_ANCHOR_BYTES, remove_repeats
from tabwright.llm.suffix_buckets import bucket_pointers
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    create_documents_df,
    mutate_words,
    with_conflicting_columns,
    words,
)


def reference_repeats(rows: list, window_size: int = 200) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[offset : offset + window_size]
        for text in texts
        for offset in range(len(text) - window_size + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - window_size + 1):
            if counts[text[offset : offset + window_size]] > 1:
                removal_mask[offset : offset + window_size] = b"\1" * window_size
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        results[doc_id, len(text), sum(removal_mask), spans, retained_bytes] += 1
    return results


@pytest.mark.parametrize(
    ("size", "max_anchor_bytes"), [(200, MAX_ANCHOR_BYTES), (200, 900), (13, 60)]
)
def test_remove_repeats_matches_brute_force(spark, size, max_anchor_bytes):
    rng = random.Random(size)

    def random_text(length: int) -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=length))

    base_words = words(rng, 300)
    passages = [
        random_text(size - 1),
        random_text(size),
        random_text(size + 1),
        "é漢" + random_text(3 * size) + "é",
    ]
    texts = [
        random_text(rng.randrange(300))
        + rng.choice("éè©")
        + rng.choice(passages)
        + random_text(rng.randrange(99))
        for _ in range(60)
    ]
    texts += [" ".join(mutate_words(rng, base_words, 6)) for _ in range(8)] + [
        random_text(90_000) + passages[1] + random_text(9)
    ]
    repeated_passage = random_text(size)
    texts += [
        *EDGE_CASE_TEXTS,
        "0" * size,
        "1" * (size + 1),
        "234" * 20_000,
        f"5{repeated_passage}6{repeated_passage}7",
        random_text(5 * size),
    ]
    texts += [passages[3][: size // 2], passages[3][size // 2 :]]
    rows = [
        *enumerate(texts),
        (None, passages[1]),
        (None, random_text(400)),
        (3, random_text(400)),
        *[(-1, random_text(2 * size))] * 2,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "Spans", "kept"
    )
    result_rows = remove_repeats(
        docs_df, size, max_anchor_bytes=max_anchor_bytes
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, row.n_removed, tuple(row.spans), bytes(row.kept))
        for row in result_rows
    )
    assert actual == reference_repeats(rows, size) and conflicting_columns_preserved(
        result_rows
    )


def test_accepts_empty_input_and_rejects_invalid_window_size(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="windows"):
        remove_repeats(create_documents_df(spark, []), 0)


@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=90).map(bytes), st.integers(1, 30)
)
def test_bucket_pointers_match_prefix_sort_order(text, depth):
    text *= 2
    pointers = bucket_pointers(np.frombuffer(text, np.uint8), depth)
    pairs = sorted(
        {
            (text[offset : offset + depth], pointers[offset])
            for offset in range(len(text) - depth + 1)
        }
    )
    assert all(
        left[0] < right[0] and left[1] < right[1]
        for left, right in zip(pairs, pairs[1:], strict=False)
    )
