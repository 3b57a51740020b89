"""Test the built-in jobs on sample tables and the corpus pipeline on edge-case and empty tables."""

from __future__ import annotations

import html
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tabwright.frames import local_frame
from tabwright.llm import jobs
from tabwright.llm.tokenizer import resolve_tokenizer_path
from tests.helpers import index_rows_by_key
from tests.llm import (
    test_decontamination,
    test_jaccard_join,
    test_line_dedup,
    test_repeats,
)
from tests.llm.corpus import brute_force_components, with_conflicting_columns, words

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def read(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}", columns=list(columns)
        ).to_pylist()
    ]


@pytest.fixture(scope="module")
def texts(sample_dir) -> list[tuple]:
    return read(sample_dir, "documents.parquet", "doc_id", "text")


def test_deduplicated_lines(spark, sample_dir, texts):
    results = jobs.deduplicated_lines(spark, sample_dir).collect()
    assert Counter(map(tuple, results)) == test_line_dedup.reference_line_dedup(
        texts, 80
    )


def test_benchmark_overlap(spark, sample_dir, texts):
    results = index_rows_by_key(jobs.benchmark_overlap(spark, sample_dir), "doc_id")
    items = read(sample_dir, "benchmark.parquet", "item_id", "text")
    for doc_id, text in texts:
        n_words, n_hit, item_ids, _, is_contaminated = (
            test_decontamination.reference_contamination(text, items)
        )
        assert results[doc_id][1:] == (
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )


@pytest.mark.parametrize(
    ("job", "label", "n_folds", "fold"),
    [(jobs.quality_scores, "quality", 3, 1), (jobs.toxicity_scores, "toxic", 5, 0)],
)
def test_classifier_balanced_accuracy_on_held_out_fold(
    spark, sample_dir, job, label, n_folds, fold
):
    data_dir = sample_dir.removesuffix("sf0.001") + "sf0.01"
    results = index_rows_by_key(job(spark, data_dir), "doc_id")
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % n_folds == fold)
        for doc_id, row in results.items()
    )
    held_out = [
        (true_label, results[doc_id])
        for doc_id, true_label in read(data_dir, "labels.parquet", "doc_id", label)
        if results[doc_id].held_out
    ]
    assert (
        np.mean(
            [
                np.mean(
                    [
                        row.predicted == true_label
                        for true_label, row in held_out
                        if true_label == class_id
                    ]
                )
                for class_id in (0, 1)
            ]
        )
        > 0.8
    )


def test_embedding_duplicates(spark, sample_dir):
    ids, vectors, labels = zip(
        *read(sample_dir, "embeddings.parquet", "vec_id", "embedding", "label"),
        strict=True,
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = brute_force_components(
        ids,
        lambda i, j: labels[i] == labels[j]
        and unit_vectors[i] @ unit_vectors[j] >= 0.98,
    )
    results = index_rows_by_key(jobs.embedding_duplicates(spark, sample_dir), "vec_id")
    assert [results[vec_id][1:3] for vec_id in ids] == expected


def test_page_texts(spark, sample_dir):
    results = index_rows_by_key(jobs.page_texts(spark, sample_dir), "page_id")
    for page_id, page in read(sample_dir, "pages.parquet", "page_id", "html"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert (results[page_id].text, results[page_id].n_chars) == (text, len(text))


def test_packed_pieces(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in texts
    }
    sequence_lengths = Counter()
    for piece in jobs.packed_pieces(spark, sample_dir).collect():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        sequence_lengths[piece.sequence_id] += piece.length
    n_full, remainder = divmod(sum(map(len, token_ids.values())), 2048)
    assert sequence_lengths == Counter(
        {**dict.fromkeys(range(n_full), 2048), n_full: remainder}
    )


def test_near_duplicate_documents(spark, sample_dir, texts):
    results = jobs.near_duplicate_documents(spark, sample_dir).collect()
    assert test_jaccard_join.count_result_rows(
        results
    ) == test_jaccard_join.reference_jaccard_components(texts)


def test_repeated_passages(spark, sample_dir, texts):
    expected = [
        (*counts, len(spans), sha256(retained_bytes).hexdigest())
        for *counts, spans, retained_bytes in test_repeats.reference_repeats(texts)
    ]
    assert sorted(jobs.repeated_passages(spark, sample_dir).collect()) == sorted(
        expected
    )


def write_corpus(spark, data_dir, rows: list, labels: list, items: list) -> str:
    docs = local_frame(
        spark,
        [(doc_id, text, None, None, None) for doc_id, text in rows],
        DOCUMENT_SCHEMA,
    )
    with_conflicting_columns(docs, "score", "contaminated").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    local_frame(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    local_frame(spark, items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(15)
    prose = [" ".join(words(rng, rng.randint(100, 200))) for _ in range(60)] + [
        " ".join(words(rng, 20_000))
    ]
    question = " ".join(words(rng, 12))
    low_quality_rows = [(100 + i, "### ".join(words(rng, 80))) for i in range(30)]
    injected_rows = [
        (200, prose[0]),
        (201, f"{prose[1]}\nA line of its own"),
        (202, prose[2].replace(" ", "\n", 60)),
    ]
    injected_rows += [
        (203, f"{' '.join(words(rng, 90))} {question}"),
        (300, None),
        (301, ""),
        (3, prose[3]),
    ]
    labels = [
        (doc_id, int(not 100 <= doc_id < 200))
        for doc_id in [*range(40), 60, *range(100, 120), 300, 301]
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*enumerate(prose), *low_quality_rows, *injected_rows],
        [*labels, (None, None)],
        [(1, question)],
    )
    pieces = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out").collect()

    expected_ids = Counter([*range(61), *dict(low_quality_rows), *dict(injected_rows)])
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES,
        [list(dict(low_quality_rows)), [200], [3, 202], [203]],
        strict=False,
    ):
        expected_ids -= Counter(dropped_ids)
        table = pq.read_table(f"{data_dir}/out/{stage_name}")
        assert table.column_names == corpus_pipeline.DOCUMENT_COLUMNS
        assert Counter(table["doc_id"].to_pylist()) == expected_ids
    assert (201, "A line of its own", 17) in read(
        data_dir, "out/decontamination", "doc_id", "text", "n_chars"
    )
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == expected_ids


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
