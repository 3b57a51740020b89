"""Test that the Voronoi-partitioned Jaccard join exactly matches an all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tabwright.frames import local_frame
from tabwright.llm import jaccard_join, shingles
from tabwright.llm.components import connected_components
from tabwright.llm.jaccard_join import near_duplicate_texts, deduplicate_texts
from tabwright.llm.scratch import ScratchStore
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    create_documents_df,
    brute_force_components,
    mutate_words,
    collect_with_shuffled_columns,
    with_conflicting_columns,
    words,
)


def reference_jaccard_components(
    rows: list, min_percent: int = 75, n_words: int = 5
) -> Counter:
    texts = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(text[i : i + n_words]) for i in range(max(len(text) - n_words + 1, 1))}
        - {()}
        for text in texts
    ]

    def is_linked(i: int, j: int) -> bool:
        return bool(shingle_sets[i]) and 100 * len(
            shingle_sets[i] & shingle_sets[j]
        ) >= min_percent * len(shingle_sets[i] | shingle_sets[j])

    components = brute_force_components([doc_id for doc_id, _ in rows], is_linked)
    return Counter(
        (row[0], len(shingle_set), *links)
        for row, shingle_set, links in zip(rows, shingle_sets, components, strict=True)
    )


def count_result_rows(rows: list) -> Counter:
    return Counter(
        (row.doc_id, row.n_shingles, row.n_links, row.component_id) for row in rows
    )


def test_matches_reference_on_clusters_chains_and_edge_cases(spark):
    rng = random.Random(12)
    originals = [words(rng, rng.choice([2, 5, 8, 30, 120])) for _ in range(40)]
    cluster_base, chain_base, shared_prefix, long_text = (
        words(rng, size) for size in (150, 400, 60, 30_000)
    )
    texts = [
        mutate_words(rng, text, rng.randrange(5))
        for text in rng.choices(originals, k=150)
    ]
    texts += [mutate_words(rng, cluster_base, rng.randrange(8)) for _ in range(90)] + [
        long_text,
        mutate_words(rng, long_text, 300),
    ]
    texts += [chain_base[i : i + 80] for i in range(0, 320, 8)] + [
        shared_prefix + words(rng, size) for size in range(30)
    ]
    # The pair sharing three of four shingles is exactly at the similarity threshold.
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c d e f g",
        "A\tb c\nd  e f g h",
        "a b c d",
        "a b c",
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, "a b c"),
        (None, "no id"),
        (None, None),
        (7, texts[7]),
        (7, "the same id"),
    ]
    results = near_duplicate_texts(
        with_conflicting_columns(create_documents_df(spark, rows), "N_Links"),
        region_size=25,
    ).collect()
    assert count_result_rows(results) == reference_jaccard_components(
        rows
    ) and conflicting_columns_preserved(results)


def test_recursive_region_splits_do_not_drop_or_duplicate_links(spark, monkeypatch):
    rng = random.Random(13)
    levels = []
    original_split = jaccard_join._split
    monkeypatch.setattr(
        jaccard_join,
        "_split",
        lambda *args: levels.append(args[2]) or original_split(*args),
    )
    rows = [
        (doc_id, " ".join(words(rng, rng.randint(4, 14), vocabulary=14)))
        for doc_id in range(300)
    ]
    results = near_duplicate_texts(
        create_documents_df(spark, rows), min_percent=80, n_words=1, region_size=20
    ).collect()
    assert (
        count_result_rows(results) == reference_jaccard_components(rows, 80, 1)
        and len(levels) > 1
    )


def test_text_is_not_shuffled_and_pivot_selection_does_not_shuffle_shingles(spark):
    rng = random.Random(15)
    original = words(rng, 80)
    texts = [
        " ".join(mutate_words(rng, original, rng.randrange(4))) for _ in range(30)
    ] + EDGE_CASE_TEXTS * 2
    rows = [
        *enumerate(texts),
        (None, texts[0]),
        (None, "no id"),
        (None, None),
        (1, texts[1]),
        (1, "the same id"),
    ]
    docs = local_frame(spark, rows, "doc_id bigint, text string")
    tables_before = spark.catalog.listTables()
    results, shuffles = collect_with_shuffled_columns(
        spark, lambda: near_duplicate_texts(docs).drop("text")
    )
    assert count_result_rows(results) == reference_jaccard_components(rows)
    assert (
        shuffles
        and [columns for columns in shuffles if columns & {"text", "row"}] == []
    )
    assert [
        columns
        for columns in shuffles
        if "cell" in columns and columns & {"shingles", "centre"}
    ] == []
    assert spark.catalog.listTables() == tables_before


def test_pivot_is_fetched_only_to_compute_distances_to_other_texts(spark, monkeypatch):
    rng = random.Random(17)
    pairs_per_call = []
    original_with_distance = jaccard_join._with_distance

    def with_distance_spy(pairs, shingle_sets):
        pairs_per_call.append([(row.key, row.pivot) for row in pairs.collect()])
        return original_with_distance(pairs, shingle_sets)

    monkeypatch.setattr(jaccard_join, "_with_distance", with_distance_spy)
    originals = [" ".join(words(rng, 40)) for _ in range(10)]
    texts = [*originals, *(f"{text} again" for text in originals), None, ""]
    rows = [
        *enumerate(texts),
        (None, texts[0]),
        (None, None),
        (1, texts[1]),
        (1, "the same id"),
    ]
    assert count_result_rows(
        near_duplicate_texts(create_documents_df(spark, rows)).collect()
    ) == reference_jaccard_components(rows)
    # Each original is the pivot for its only variant, and no text needs replicating to another region.
    home_region_pairs, cross_region_pairs = pairs_per_call
    assert len(home_region_pairs) == len(originals) and all(
        key != pivot for key, pivot in home_region_pairs
    )
    assert cross_region_pairs == []


def test_hash_slot_collisions_preserve_shingle_intersections_and_order(monkeypatch):
    monkeypatch.setattr(shingles, "_SLOTS_PER_BUCKET", 100)
    rng, n_buckets = random.Random(16), 3
    texts = [words(rng, 40, vocabulary=600) for _ in range(12)]
    block = pa.table({"block": [0] * len(texts), "text": list(map(" ".join, texts))})
    block_counts = shingles._count_block_shingles(1, n_buckets, block)
    shared_counts = [
        shingles._count_shared_slots(block_counts.filter(pc.field("bucket") == bucket))
        for bucket in range(n_buckets)
    ]
    shingle_sets = shingles._select_shared_shingles(
        1, 1, n_buckets, block, pa.concat_tables(shared_counts)
    )["shingles"].to_pylist()
    for (left_text, left_shingles), (right_text, right_shingles) in combinations(
        zip(texts, shingle_sets, strict=True), 2
    ):
        common = [shingle for shingle in left_shingles if shingle in right_shingles]
        assert len(common) == len(set(left_text) & set(right_text))
        assert common == [
            shingle for shingle in right_shingles if shingle in left_shingles
        ]


def test_deduplication_keeps_one_row_per_component(spark):
    rows = [
        (3, "a b"),
        (3, "a b"),
        (3, "A B"),
        (4, "a  b"),
        (3, "c"),
        (None, "d"),
        (None, "d"),
        (5, None),
        (6, " "),
        (7, " "),
    ]
    results = deduplicate_texts(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    expected = [(3, "a b"), (3, "c"), (None, "d"), (5, None), (6, " "), (7, " ")]
    assert Counter(
        (row.doc_id, row.text and row.text.lower()) for row in results
    ) == Counter(expected)
    assert conflicting_columns_preserved(results)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert near_duplicate_texts(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="similarity"):
        near_duplicate_texts(create_documents_df(spark, []), min_percent=101)


def test_connected_components_of_randomly_ordered_path_graphs(spark):
    nodes = random.Random(14).sample(range(60), 60)
    paths = nodes[:40], nodes[40:]
    edges = [
        (max(pair), min(pair))
        for path in paths
        for pair in zip(path, path[1:], strict=False)
    ]
    roots = connected_components(
        local_frame(spark, edges, "node int, root int"), ScratchStore(spark, "test")
    )
    assert sorted(roots.collect()) == sorted(
        (node, min(path)) for path in paths for node in path if node != min(path)
    )
