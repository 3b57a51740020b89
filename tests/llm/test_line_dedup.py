"""Test that the filtered similarity join removes exactly the same lines as an all-pairs comparison."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tabwright.llm import line_dedup
from tabwright.llm.line_dedup import remove_similar_lines
from tabwright.llm.scratch import ScratchStore
from tests.helpers import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    create_documents_df,
    mutate_words,
    with_conflicting_columns,
    words,
)


def reference_line_dedup(rows: list, min_percent: int) -> Counter:
    seen_token_sets, results = [], {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        retained_lines = []
        lines = text.split("\n") if text else []
        for line in lines:
            tokens = set(re.findall("[^ \t\r]+", line))
            if not tokens or not any(
                100 * len(tokens & seen) >= min_percent * len(tokens | seen)
                for seen in seen_token_sets
            ):
                retained_lines.append(line)
            seen_token_sets.append(tokens)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return Counter(results[row] for row in rows)


@pytest.mark.parametrize("min_percent", [55, 80])
def test_removed_lines_match_all_pairs_reference(spark, min_percent, monkeypatch):
    rng = random.Random(min_percent)
    originals = [
        words(rng, rng.choice([1, 3, 5, 9, 10, 20, 60, 400]), rng.choice([30, 900]))
        for _ in range(80)
    ]
    lines = [
        mutate_words(rng, line, rng.randrange(2 + len(line) // 2))
        for line in rng.choices(originals, k=600)
    ]
    cluster_base = words(rng, 20)
    long_line = words(rng, 6000, 10**6)
    lines += [mutate_words(rng, cluster_base, rng.randrange(7)) for _ in range(300)] + [
        long_line,
        mutate_words(rng, long_line, 900),
    ]
    rng.shuffle(lines)
    texts = [
        "\n".join(rng.choice([" ", "  ", "\t"]).join(line) for line in lines[i : i + 5])
        for i in range(0, 902, 5)
    ]
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, "p q r s\r\n\n \np q r s t\nq p\np q p\n", *texts],
            start=-5,
        )
    )
    rows += [(None, "one\nnothing else"), rows[30]]

    plans, original_store = [], ScratchStore.store
    monkeypatch.setattr(
        line_dedup.ScratchStore,
        "store",
        lambda self, df: plans.append(physical_plan(df)) or original_store(self, df),
    )
    result_df = remove_similar_lines(
        with_conflicting_columns(create_documents_df(spark, rows), "N_Removed"),
        min_percent,
        n_count_slots=3000,
    )
    results = result_df.collect()
    actual = Counter(
        (row.doc_id, row.text, row.n_lines, row.n_removed) for row in results
    )
    assert actual == reference_line_dedup(rows, min_percent)
    assert conflicting_columns_preserved(results)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        "".join([*plans, physical_plan(result_df)]),
    )


def test_keeps_shared_line_once_across_duplicate_doc_ids(spark):
    results = remove_similar_lines(
        create_documents_df(spark, [(1, "a b\nc"), (1, "a b\nd")]), n_count_slots=10
    ).collect()
    assert sorted(row.text for row in results) in (["a b\nc", "d"], ["a b\nd", "c"])


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert (
        remove_similar_lines(create_documents_df(spark, []), n_count_slots=10).collect()
        == []
    )
    with pytest.raises(ValueError, match="similarity"):
        remove_similar_lines(create_documents_df(spark, []), 0)
