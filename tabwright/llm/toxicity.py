"""Train a toxicity classifier on positive and unlabelled (PU) examples, without labelled negatives.

Based on Kiryo et al. (2017), "Positive-unlabeled learning with non-negative risk estimator". Unlabelled
text is a mixture with a known toxic fraction (the class prior), so the loss on negatives is the loss on
unlabelled text minus the prior-weighted loss on positives. An estimate below zero indicates overfitting,
in which case the gradient step is reversed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.rows import non_null_id, text_of, unwrap_rows, wrap_rows
from tabwright.llm.scratch import ScratchStore
from tabwright.llm.texts import (
    ALPHANUMERIC,
    Texts,
    iter_text_chunks,
    find_in_sorted,
    hashes,
    offsets_to_group_ids,
    run_offsets,
    text_udf,
)
from tabwright.llm.training import collect_sample, optimise_with_adam, sigmoid
from tabwright.operators.lookup import join_lookup

MAX_EXAMPLES = 100_000

# Minimum ratio of a vocabulary term's frequency in toxic text to its frequency in all text.
MIN_LIFT = 2.0
STEM_BYTES = 5

_N_STEPS = 400
_LEARNING_RATE = 0.2
_PENALTY = 0.05


class TermPresenceMatrix(NamedTuple):
    """A sparse binary document-term matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    n_rows: int

    @classmethod
    def of(cls, term_lists: pa.Array) -> TermPresenceMatrix:
        return cls(
            pc.list_parent_indices(term_lists).to_numpy(),
            term_lists.flatten().to_numpy(),
            len(term_lists),
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.searchsorted(self.rows, np.arange(self.n_rows + 1)), self.columns
        )

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Return the sum of each row's term weights plus the bias, which is the last weight."""
        return np.bincount(self.rows, weights[self.columns], self.n_rows) + weights[-1]

    def mean_gradient(self, logit_grads: np.ndarray, n_weights: int) -> np.ndarray:
        """Compute the gradient of the mean loss from the loss derivative with respect to each row's logit."""
        return (
            np.append(
                np.bincount(self.columns, logit_grads[self.rows], n_weights - 1),
                logit_grads.sum(),
            )
            / self.n_rows
        )


class ToxicityModel(NamedTuple):
    """Logistic regression on term presence. ``cues`` is the vocabulary: sorted hashes of words and word stems."""

    cues: np.ndarray
    weights: np.ndarray

    def transform(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``score`` in [0, 1] and a ``predicted`` label, which is 1 if the score is at least 0.5.

        Term weights do not depend on text length. Null and empty texts score the same as any text
        without vocabulary terms.
        """
        score_udf = text_udf(
            lambda texts: pa.array(
                sigmoid(_build_presence_matrix(texts, self.cues).logits(self.weights))
            ),
            "double",
        )
        scored_df = wrap_rows(docs, score_udf(text_of(text_col)).alias("score"))
        return unwrap_rows(
            scored_df,
            {"score": F.col("score"), "predicted": (F.col("score") >= 0.5).cast("int")},
        )


def fit_toxicity_model(
    positive_docs: DataFrame,
    unlabelled_docs: DataFrame,
    prior: float,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on confirmed toxic documents and an unlabelled corpus with estimated toxic fraction ``prior``.

    The vocabulary is selected by document frequency over all distinct texts in both inputs, so duplicates
    do not inflate term counts. The weights are fitted on at most ``max_examples`` rows of each input;
    duplicate rows do count in this step, as they do in the prior. If either input is empty or the prior
    is 0, every text scores 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"The prior is a share from 0 to 1, not {prior}")
    scratch = ScratchStore(positive_docs.sparkSession, "toxicity")
    columns = [non_null_id(id_col).alias("id"), text_of(text_col).alias("text")]
    # Materialise the positives: they are read repeatedly and are usually a small subset selected by a join.
    positive_df = scratch.store(positive_docs.select(columns))
    model = _fit(
        [positive_df, unlabelled_docs.select(columns)],
        prior,
        max_examples,
        seed,
        scratch,
    )
    scratch.release(positive_df)
    return model


def _fit(
    dfs: list[DataFrame],
    prior: float,
    max_examples: int,
    seed: int,
    scratch: ScratchStore,
) -> ToxicityModel:
    if not prior or any(df.isEmpty() for df in dfs):
        return ToxicityModel(np.empty(0, np.int64), np.array([-np.inf]))
    # Lift cannot exceed 1 / prior, so cap the threshold halfway between 1 and that bound.
    vocabulary = _select_vocabulary(
        *dfs, scratch, min_lift=min(MIN_LIFT, (1 + 1 / prior) / 2)
    )
    features = text_udf(
        lambda texts: _build_presence_matrix(texts, vocabulary).to_lists(),
        "array<bigint>",
    )("text").alias("cues")
    examples = [
        collect_sample(df, max_examples, seed, features)["cues"].combine_chunks()
        for df in dfs
    ]
    return ToxicityModel(
        vocabulary,
        fit_non_negative_pu(
            *map(TermPresenceMatrix.of, examples), len(vocabulary), prior
        ),
    )


def fit_non_negative_pu(
    positive: TermPresenceMatrix,
    unlabelled: TermPresenceMatrix,
    n_terms: int,
    prior: float,
) -> np.ndarray:
    """Return the weights that minimise the non-negative logistic risk estimate, with the bias last."""
    weights = np.zeros(n_terms + 1)

    def compute_gradients() -> list[np.ndarray]:
        positive_logits = positive.logits(weights)
        unlabelled_logits = unlabelled.logits(weights)
        negative_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, positive_logits).mean()
        )
        negative_grad = unlabelled.mean_gradient(
            sigmoid(unlabelled_logits), len(weights)
        )
        negative_grad -= prior * positive.mean_gradient(
            sigmoid(positive_logits), len(weights)
        )
        if negative_risk < 0:
            return [-negative_grad]
        positive_grad = prior * positive.mean_gradient(
            sigmoid(positive_logits) - 1, len(weights)
        )
        return [
            positive_grad
            + negative_grad
            + _PENALTY * prior / positive.n_rows * np.append(weights[:-1], 0)
        ]

    optimise_with_adam([weights], compute_gradients, _N_STEPS, _LEARNING_RATE)
    return weights


def _select_vocabulary(
    positive_df: DataFrame,
    unlabelled_df: DataFrame,
    scratch: ScratchStore,
    min_lift: float,
) -> np.ndarray:
    """Select terms that recur and are significantly overrepresented in toxic text, correcting for multiple testing."""
    digest_counts = [
        scratch.store(docs.groupBy(F.xxhash64("text").alias("digest")).count())
        for docs in (positive_df, unlabelled_df)
    ]
    n_positive, n_unlabelled = (df.count() for df in digest_counts)
    positive_df, unlabelled_df = map(
        _distinct_texts, (positive_df, unlabelled_df), digest_counts
    )
    candidates_df = scratch.store(
        _count_document_frequencies(positive_df, "observed").where("observed > 1")
    )
    counts_df = candidates_df.join(
        _count_document_frequencies(unlabelled_df, "in_mixed"), "term", "left"
    )
    observed = F.col("observed")
    expected = (
        (F.coalesce("in_mixed", F.lit(0)) + 1.0) * n_positive / (n_unlabelled + 1)
    )
    log_likelihood_ratio = observed * F.log(observed / expected) - observed + expected
    is_selected = (observed >= min_lift * expected) & (
        log_likelihood_ratio > math.log(candidates_df.count() + 1)
    )
    vocabulary = (
        counts_df.where(is_selected).select("term").toArrow()["term"].to_numpy()
    )
    scratch.release(candidates_df, *digest_counts)
    return np.sort(vocabulary)


def _distinct_texts(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """Deduplicate texts using the ``count`` per ``digest`` in ``copies``. Only texts sharing a digest are compared."""
    hashed_df = docs.withColumn("digest", F.xxhash64("text"))
    duplicate_digests = copies.where("count > 1").select("digest")
    unique_df, duplicates_df = (
        join_lookup(hashed_df, duplicate_digests, ["digest"], how).select("text")
        for how in ("anti", "semi")
    )
    return unique_df.union(duplicates_df.distinct())


def _count_document_frequencies(docs: DataFrame, count_col: str) -> DataFrame:
    """Return each ``term`` with its document frequency in ``count_col``."""
    partial_counts = docs.select("text").mapInArrow(
        _partial_document_frequencies, "term bigint, n_texts bigint"
    )
    return partial_counts.groupBy("term").agg(F.sum("n_texts").alias(count_col))


def _partial_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            terms = _Terms.of(texts)
            vocabulary = np.unique(terms.hashes)
            counts = np.bincount(
                terms.presence(vocabulary).columns, minlength=len(vocabulary)
            )
            yield pa.record_batch({"term": vocabulary, "n_texts": counts})


class _Terms(NamedTuple):
    """The dictionary-encoded words of each text, with hashes of each distinct word and its stem."""

    hashes: np.ndarray
    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> _Terms:
        words = texts.lower().words(ALPHANUMERIC)
        encoded = words.values.dictionary_encode()
        word_hashes = hashes(encoded.dictionary)
        stem_hashes = ~hashes(pc.binary_slice(encoded.dictionary, 0, STEM_BYTES))
        return cls(
            np.stack([word_hashes, stem_hashes]).view(np.int64),
            encoded.indices.to_numpy(),
            words.offsets,
        )

    def presence(self, vocabulary: np.ndarray) -> TermPresenceMatrix:
        columns = np.stack(
            [
                find_in_sorted(vocabulary, term_hashes)[self.words]
                for term_hashes in self.hashes
            ]
        )
        packed_coords = np.sort(
            (offsets_to_group_ids(self.offsets) << 32 | columns)[columns >= 0]
        )
        packed_coords = packed_coords[run_offsets(packed_coords)[:-1]]
        return TermPresenceMatrix(
            packed_coords >> 32, packed_coords & (2**32 - 1), len(self.offsets) - 1
        )


def _build_presence_matrix(texts: Texts, vocabulary: np.ndarray) -> TermPresenceMatrix:
    return _Terms.of(texts).presence(vocabulary)
