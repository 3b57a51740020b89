"""Classify text quality with a two-layer network on pooled word vectors.

Probabilities are calibrated by temperature scaling (Guo et al. 2017) on a held-out set of
examples.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.frames import column
from tabwright.llm.rows import text_of, unwrap_rows, wrap_rows
from tabwright.llm.texts import Texts, text_udf
from tabwright.llm.training import collect_sample, optimise_with_adam, sample, sigmoid
from tabwright.llm.word_vectors import N_FEATURES, learn_word_vectors, pool_word_vectors

MAX_EXAMPLES = 20_000
N_HIDDEN = 32
CALIBRATION_FRACTION = 0.2

_N_STEPS = 1500
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_PENALTY = 2.0
_TEMPERATURES = np.geomspace(0.2, 5, 129)


class Network(NamedTuple):
    """A feed-forward network with standardised inputs, one ReLU hidden layer, and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden = np.maximum(
            (features - self.centre) / self.scale @ self.hidden_weights
            + self.hidden_bias,
            0,
        )
        return hidden @ self.output_weights + self.output_bias


class QualityModel(NamedTuple):
    """A fitted quality classifier. It takes about 8 MB regardless of corpus size."""

    word_vectors: np.ndarray
    network: Network
    temperature: float

    def transform(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``score``, the probability of label 1, and ``predicted``, which is 1 when the score is at least 0.5.

        Each score depends only on the row's full text. Null and empty texts get the same score.
        """
        broadcast_vectors = docs.sparkSession.sparkContext.broadcast(self.word_vectors)
        network = self.network
        temperature = self.temperature

        def score_texts(texts: Texts) -> pa.Array:
            return pa.array(
                sigmoid(
                    network.logits(pool_word_vectors(broadcast_vectors.value, texts))
                    / temperature
                )
            )

        scored = wrap_rows(
            docs, text_udf(score_texts, "double")(text_of(text_col)).alias("score")
        )
        return unwrap_rows(
            scored,
            {"score": F.col("score"), "predicted": (F.col("score") >= 0.5).cast("int")},
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> QualityModel:
    """Train word vectors on all documents, and the network on at most ``max_examples`` labelled documents.

    Labels that are null, are neither 0 nor 1, or match no document are ignored. Rows are not
    deduplicated. With no training examples, every text scores 0.5.
    """
    word_vectors = learn_word_vectors(docs, text_col, seed)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(word_vectors)

    def extract_features(texts: Texts) -> pa.Array:
        values = (
            pool_word_vectors(broadcast_vectors.value, texts).astype(np.float32).ravel()
        )
        return pa.ListArray.from_arrays(
            np.arange(texts.n_texts + 1) * N_FEATURES, values
        )

    valid_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("double").alias("label")
    )
    valid_labels = valid_labels.where(
        F.col("id").isNotNull() & F.col("label").isin(0, 1)
    )
    sampled_labels = (
        sample(valid_labels, max_examples, seed)
        .orderBy("draw")
        .limit(max_examples)
        .drop("draw")
    )
    labelled = docs.select(
        column(id_col).alias("id"), text_of(text_col).alias("text")
    ).join(F.broadcast(sampled_labels), "id")
    features_col = text_udf(extract_features, "array<float>")("text").alias("features")
    examples = collect_sample(labelled, max_examples, seed, features_col, "label")
    broadcast_vectors.unpersist()

    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
    )
    targets = examples["label"].to_numpy()
    n_holdout = int(CALIBRATION_FRACTION * len(examples))
    network = fit_network(features[n_holdout:], targets[n_holdout:], seed)
    return QualityModel(
        word_vectors,
        network,
        fit_temperature(network.logits(features[:n_holdout]), targets[:n_holdout]),
    )


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int) -> Network:
    """Fit the network by minimising log loss plus an L2 penalty inversely proportional to the number of examples."""
    rng, (n_examples, n_features) = np.random.default_rng(seed), features.shape
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, N_HIDDEN))
    hidden_bias = np.zeros(N_HIDDEN)
    output_weights = np.zeros(N_HIDDEN)
    output_bias = np.zeros(1)
    weights = [hidden_weights, hidden_bias, output_weights, output_bias]
    if not n_examples:
        return Network(np.zeros(n_features), np.ones(n_features), *weights)
    centre = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3

    def compute_gradients() -> list[np.ndarray]:
        batch_idx = rng.integers(n_examples, size=_BATCH_SIZE)
        inputs = (features[batch_idx] - centre) / scale
        weight_decay = _PENALTY / n_examples
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        errors = (
            sigmoid(hidden @ output_weights + output_bias) - labels[batch_idx]
        ) / _BATCH_SIZE
        hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
        return [
            inputs.T @ hidden_errors + weight_decay * hidden_weights,
            hidden_errors.sum(axis=0),
            hidden.T @ errors + weight_decay * output_weights,
            errors.sum(keepdims=True),
        ]

    optimise_with_adam(weights, compute_gradients, _N_STEPS, _LEARNING_RATE)
    return Network(centre, scale, *weights)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises log loss. Return 1 if there are no examples.

    Labels are smoothed following Platt (1999) to avoid overconfidence on a small, perfectly classified sample.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    scaled = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )
