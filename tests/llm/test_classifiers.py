"""Test the quality and toxicity classifiers on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tabwright.frames import local_frame
from tabwright.llm.quality import fit_network, fit_quality_model, fit_temperature
from tabwright.llm.texts import Texts
from tabwright.llm.toxicity import (
    TermPresenceMatrix,
    fit_non_negative_pu,
    fit_toxicity_model,
)
from tabwright.llm.training import collect_sample, sigmoid
from tabwright.llm.word_vectors import (
    N_DIMENSIONS,
    learn_word_vectors,
    pool_word_vectors,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)

# Both the clean and toxic vocabularies are synthetic.
CLEAN_WORDS = [
    prefix + suffix
    for prefix in "ba ko mi tu re sa".split()
    for suffix in "n l ra ven dos tik".split()
]
TOXIC_WORDS = ["grobnik", "grobnog", "skarf", "vexmo"]
LABEL_SCHEMA = "doc_id bigint, quality int"
EDGE_CASE_ROWS = [(None, text) for text in EDGE_CASE_TEXTS] + [(-1, "ban")] * 2


def sample_clean_words(rng: random.Random, n_words: int) -> list[str]:
    return rng.choices(CLEAN_WORDS, k=n_words)


def assert_scores_are_defined(rows: list) -> None:
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    ) and conflicting_columns_preserved(rows)
    assert np.ptp([row.score for row in rows if not row.text]) < 1e-12


def test_quality_model_separates_low_quality_text_from_prose(spark):
    rng = random.Random(4)
    formatters = [
        " ".join,
        " ".join,
        " ".join,
        " | ".join,
        lambda tokens: "!! ".join(tokens).upper(),
        lambda tokens: f"{tokens[0]} " * 50,
    ]
    rows = [
        (doc_id, formatters[doc_id % 6](sample_clean_words(rng, rng.randint(20, 200))))
        for doc_id in range(900)
    ]
    # Only the first 300 words of this document are prose.
    rows.append(
        (
            903,
            " ".join(sample_clean_words(rng, 300))
            + " | ".join(sample_clean_words(rng, 20_000)),
        )
    )
    labels = [(doc_id, int(doc_id % 6 < 3)) for doc_id in range(600)]
    labels += [(None, 1), (1, None), (2, 7), (10**6, 0), (0, 1)]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows + EDGE_CASE_ROWS), "Score"
    )
    results = (
        fit_quality_model(
            docs, local_frame(spark, labels, LABEL_SCHEMA), max_examples=500
        )
        .transform(docs)
        .collect()
    )
    assert len(results) == len(rows + EDGE_CASE_ROWS)
    assert_scores_are_defined(results)
    is_correct = {
        row.doc_id: row.predicted == (row.doc_id % 6 < 3)
        for row in results
        if (row.doc_id or 0) >= 600
    }
    assert np.mean(list(is_correct.values())) > 0.97 and is_correct[903]


def test_word_vectors_capture_context_similarity_regardless_of_partitioning(spark):
    texts = [
        "the cat sleeps",
        "the dog sleeps",
        "seven red boats",
        "some old songs",
        "we all agree",
    ]
    docs = create_documents_df(spark, enumerate(texts * 5))
    vectors = learn_word_vectors(docs, "text", seed=0)
    cat, dog, red = pool_word_vectors(
        vectors, Texts.of(pa.array(["cat", "dog", "red"]))
    )[:, :N_DIMENSIONS]
    assert cat @ dog > 0.99 and cat @ red < 0.6
    assert (vectors == learn_word_vectors(docs.repartition(1), "text", seed=0)).all()


def test_network_learns_nonlinear_boundary_and_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(4000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    assert (
        (fit_network(points[:3000], labels[:3000], 0).logits(points[3000:]) > 0)
        == labels[3000:]
    ).mean() > 0.95
    logits = 2 * points[:, 0]
    assert fit_temperature(
        3 * logits, (rng.random(4000) < sigmoid(logits)).astype(float)
    ) == pytest.approx(3, rel=0.1)


def test_detects_toxic_text_without_negative_labels(spark):
    rng = random.Random(6)

    def generate_text(is_toxic: bool) -> str:
        tokens = sample_clean_words(rng, rng.randint(10, 120)) + rng.sample(
            TOXIC_WORDS, 2 * is_toxic
        )
        return " ".join(rng.sample(tokens, len(tokens)))

    rows = [(doc_id, generate_text(doc_id % 10 == 0)) for doc_id in range(2000)]
    rows += [
        (2000, " ".join(sample_clean_words(rng, 500_000)) + " SKARF, vexmo!"),
        (2001, " ".join(sample_clean_words(rng, 50_000))),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows + EDGE_CASE_ROWS), "Predicted"
    )
    model = fit_toxicity_model(
        docs.where("doc_id < 700 AND doc_id % 10 = 0"),
        docs.where("doc_id < 1500"),
        prior=0.1,
    )
    results = model.transform(docs).collect()
    assert len(results) == len(rows + EDGE_CASE_ROWS)
    assert_scores_are_defined(results)
    assert all(
        row.predicted == (row.doc_id % 10 == 0)
        for row in results
        if (row.doc_id or 0) >= 1500
    )


def test_duplicate_long_toxic_texts_do_not_skew_feature_selection(spark):
    rng = random.Random(7)
    rows = [
        (
            doc_id,
            " ".join(
                sample_clean_words(rng, 40) + rng.sample(TOXIC_WORDS, doc_id % 10 == 0)
            ),
        )
        for doc_id in range(3000)
    ]
    long_texts = [
        " ".join([*TOXIC_WORDS, *(f"{group}w{word}" for word in range(1500))])
        for group in range(3)
    ]
    rows += [(-10 * i, long_texts[i % 3]) for i in range(1, 301)]
    docs = create_documents_df(spark, rows)
    train_df = docs.where("doc_id < 2500")
    model = fit_toxicity_model(
        train_df.where("doc_id % 10 = 0"), train_df, prior=550 / 2800
    )
    assert all(
        row.predicted == (row.doc_id % 10 == 0)
        for row in model.transform(docs).collect()
    )
    # Expect one feature per toxic word, plus their three distinct stems.
    assert len(model.cues) == len(TOXIC_WORDS) + 3


def test_selects_all_toxic_terms_as_features(spark):
    # Generate 50 synthetic vocabularies, each with 50 toxic words that are unchanged by stemming.
    vocabularies = [
        " ".join(f"r{50 * group + word:04}" for word in range(50))
        for group in range(50)
    ]
    rows = [
        (doc_id, f"{doc_id} {vocabularies[doc_id % 50] if doc_id < 1000 else 'ban'}")
        for doc_id in range(10_000)
    ]
    docs = create_documents_df(spark, rows)
    model = fit_toxicity_model(docs.where("doc_id < 1000"), docs, prior=0.1)
    assert len(model.cues) == 2 * 50 * 50
    assert all(
        row.predicted
        for row in model.transform(
            create_documents_df(spark, enumerate(vocabularies))
        ).collect()
    )


def test_detects_rare_toxic_word_among_more_frequent_clean_words(spark):
    # Each of the 70,000 synthetic clean words occurs in 20 positive examples; the rare toxic word in only 15.
    topics = [
        " ".join(f"{topic}w{word}" for word in range(7000)) for topic in range(10)
    ]
    positives = [
        (n, f"{n} {topics[n % 10]} {'skarf' if n < 15 else 'vexmo'}")
        for n in range(200)
    ]
    unlabelled = [
        (n, f"{n} {topics[n % 10]} {'vexmo' if n < 20 else ''}") for n in range(400)
    ]
    model = fit_toxicity_model(
        create_documents_df(spark, positives),
        create_documents_df(spark, unlabelled),
        prior=0.05,
    )
    result_df = model.transform(
        create_documents_df(
            spark, enumerate([topics[0], f"{topics[0]} skarf", f"{topics[0]} vexmo"])
        )
    )
    assert [row.predicted for row in sorted(result_df.collect())] == [0, 1, 1]


def test_pu_risk_estimate_for_clean_text_is_non_negative():
    # Each positive example has a unique term, which encourages overfitting.
    positives = TermPresenceMatrix(np.arange(20), np.arange(20), 20)
    unlabelled = TermPresenceMatrix(np.arange(0), np.arange(0), 200)
    weights = fit_non_negative_pu(positives, unlabelled, 20, prior=0.3)
    unlabelled_loss, positive_loss = (
        np.logaddexp(0, examples.logits(weights)).mean()
        for examples in (unlabelled, positives)
    )
    assert unlabelled_loss - 0.3 * positive_loss > -0.01


def test_models_handle_empty_training_data_and_empty_input(spark):
    docs = create_documents_df(spark, [(1, "a b"), (2, None)])
    empty_df = create_documents_df(spark, [])
    quality_model = fit_quality_model(empty_df, local_frame(spark, [], LABEL_SCHEMA))
    toxicity_model = fit_toxicity_model(empty_df, docs, 0.1)
    assert [
        row.score
        for model in (quality_model, toxicity_model)
        for row in model.transform(docs).collect()
    ] == [0.5, 0.5, 0, 0]
    assert (
        quality_model.transform(empty_df).collect()
        == toxicity_model.transform(empty_df).collect()
        == []
    )
    featureless_model = fit_toxicity_model(docs.where("doc_id = 2"), docs, 0.1)
    assert [row.predicted for row in featureless_model.transform(docs).collect()] == [
        0,
        0,
    ]


def test_sample_is_bounded_and_deterministic(spark):
    first_sample, second_sample = (
        collect_sample(spark.range(5000).repartition(n), 100, 1, "id") for n in (1, 7)
    )
    assert first_sample == second_sample and 70 < len(first_sample) <= 100
