"""Test automaton-based decontamination against a brute-force sliding-window lookup."""

from __future__ import annotations

import random
import re

import pytest

from tabwright.frames import local_frame
from tabwright.llm.decontamination import MAX_AUTOMATON_BYTES, find_benchmark_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
    words,
)

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEM_SCHEMA = "item_id bigint, question string, answer string"


def find_word_matches(text: str | None) -> list[re.Match]:
    return list(WORD_PATTERN.finditer((text or "").encode().lower().decode()))


def reference_contamination(
    text: str | None, items: list, window_size: int = 10
) -> tuple:
    word_matches = find_word_matches(text)
    hit_indices = set()
    item_ids = set()
    doc_words = [match[0] for match in word_matches]
    for item_id, *fields in items:
        for field_words in filter(
            None, ([match[0] for match in find_word_matches(field)] for field in fields)
        ):
            size = min(window_size, len(field_words))
            ngrams = {
                tuple(field_words[start : start + size])
                for start in range(len(field_words) - size + 1)
            }
            for start in range(len(doc_words) - size + 1):
                if tuple(doc_words[start : start + size]) in ngrams:
                    hit_indices.update(range(start, start + size))
                    item_ids.add(item_id)
    starts = [
        word_matches[i].start() for i in sorted(hit_indices) if i - 1 not in hit_indices
    ]
    ends = [
        word_matches[i].end() for i in sorted(hit_indices) if i + 1 not in hit_indices
    ]
    return (
        len(doc_words),
        len(hit_indices),
        sorted(map(str, item_ids - {None})),
        list(zip(starts, ends, strict=True)),
        bool(hit_indices),
    )


@pytest.mark.parametrize("automaton_bytes", [MAX_AUTOMATON_BYTES, 700])
def test_word_counts_item_ids_and_offsets_match_reference(spark, automaton_bytes):
    rng = random.Random(3)
    questions = [words(rng, size) for size in (9, 10, 11, 25, 40, 40)]
    items = [
        (5 * i, " ".join(question), " ".join(words(rng, 3)))
        for i, question in enumerate(questions)
    ]
    items += [
        (100, "Été 漢字", None),
        (101, "", "?!"),
        (None, "one", None),
        (102, items[3][1], None),
        items[0],
        (5, "z", ""),
    ]

    def sample_passage() -> list[str]:
        source = rng.choice(
            [*questions, items[2][2].split(), ["Été", "漢字"], ["été", "漢字"]]
        )
        return source[rng.choice([0, 0, 1, 5]) :][: rng.choice([9, 10, 30])] + words(
            rng, rng.randrange(3)
        )

    texts = [
        rng.choice([" ", ", ", "\n_", "é "]).join(
            sample_passage() + sample_passage() + sample_passage()
        )
        for _ in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        items[4][1].upper(),
        "é " * 30_000 + items[1][1],
        "x" + items[1][1],
        items[1][1] + "x",
    ]
    rows = [*enumerate(texts), (None, texts[0]), (1, texts[1])]
    docs = with_conflicting_columns(create_documents_df(spark, rows), "Spans")
    benchmark = local_frame(spark, items, ITEM_SCHEMA)
    results = find_benchmark_passages(
        docs,
        benchmark,
        item_cols=["question", "answer"],
        automaton_bytes=automaton_bytes,
    )
    results = results.collect()
    assert (
        len(results) == len(rows)
        and conflicting_columns_preserved(results)
        and sum(row.contaminated for row in results) > 30
    )
    for row in results:
        assert (
            row.n_words,
            row.n_hit,
            row.item_ids,
            row.spans,
            row.contaminated,
        ) == reference_contamination(row.text, items)


def test_handles_empty_benchmark_or_corpus(spark):
    empty_benchmark, benchmark = (
        local_frame(spark, rows, "item_id bigint, text string")
        for rows in ([], [(1, "a")])
    )
    (row,) = find_benchmark_passages(
        create_documents_df(spark, [(1, "a b")]), empty_benchmark
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)
    assert (
        find_benchmark_passages(create_documents_df(spark, []), benchmark).collect()
        == []
    )
