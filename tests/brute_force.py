"""Brute-force reference implementations of the statistics and models, following their definitions."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
from numpy.polynomial.polynomial import polyval

from tabwright.plans.passengers_sql import ENCODED, SPLITS
from tests.helpers import run_sql


@dataclass(frozen=True)
class LabelledDataset:
    """The labelled training rows, encoded and assigned to folds by the reference SQL."""

    ids: np.ndarray
    flags: np.ndarray
    labels: np.ndarray
    selection_fold: np.ndarray
    tuning_fold: np.ndarray
    names: list[str]
    features: list[str]

    @classmethod
    def of(cls, data_dir: str) -> LabelledDataset:
        rows = run_sql(
            f"""WITH {ENCODED}, {SPLITS}
            SELECT passenger_id, indicators, survived, selection_fold, coalesce(tuning_fold, -1)
            FROM encoded JOIN splits USING (passenger_id, survived) ORDER BY passenger_id""",
            data_dir,
        )
        catalog = run_sql(
            f"WITH {ENCODED} SELECT indicator_name, feature FROM catalog ORDER BY indicator_no",
            data_dir,
        )
        return cls(
            *[np.array(values.to_pylist()) for values in rows.columns],
            *catalog.to_pydict().values(),
        )

    @property
    def is_holdout(self) -> np.ndarray:
        return self.tuning_fold < 0

    @property
    def examples(self) -> list[tuple[np.ndarray, int]]:
        return list(zip(self.flags, self.labels, strict=True))

    def lookup_hits(self, test_mask: np.ndarray) -> np.ndarray:
        """Return whether each test row has the majority label of the training rows with identical indicators."""
        vote_margins = defaultdict(int)
        for row, label in zip(
            self.flags[~test_mask], self.labels[~test_mask], strict=True
        ):
            vote_margins[row.tobytes()] += 2 * label - 1
        return (
            np.array([vote_margins[row.tobytes()] > 0 for row in self.flags[test_mask]])
            == self.labels[test_mask]
        )


def build_feature_matrix(data_dir: str, train_mask: np.ndarray) -> np.ndarray:
    """Impute and one-hot encode the labelled rows using the training rows' means, modes and categories."""
    pdf = run_sql(
        "SELECT * FROM passengers_train WHERE survived IN (0, 1) ORDER BY 1", data_dir
    ).to_pandas()
    numeric_pdf = (
        pdf[["pclass", "age", "sibsp", "parch", "fare"]]
        .astype(float)
        .where(np.isfinite)
    )
    columns = [numeric_pdf.fillna(numeric_pdf[train_mask].mean())]
    for name in ("sex", "embarked"):
        imputed = pdf[name].fillna(pdf[name][train_mask].mode()[0])
        columns += [
            imputed == category for category in sorted(set(imputed[train_mask]))
        ]
    return np.column_stack(columns).astype(float)


def build_scaled_feature_matrix(data_dir: str, train_mask: np.ndarray) -> np.ndarray:
    """Standardise the five numeric columns from ``build_feature_matrix`` using training row statistics."""
    X = build_feature_matrix(data_dir, train_mask)
    X[:, :5] = (X[:, :5] - X[train_mask, :5].mean(axis=0)) / X[train_mask, :5].std(
        axis=0
    )
    return X


def knn_correct_mask(X: np.ndarray, y: np.ndarray, test_mask: np.ndarray) -> np.ndarray:
    """Return whether each test row is correctly classified by its five nearest training neighbours."""
    distances = np.linalg.norm(X[test_mask, None] - X[~test_mask], axis=2)
    votes = y[~test_mask][np.argsort(distances, axis=1, kind="stable")[:, :5]].sum(
        axis=1
    )
    return (votes > 2) == y[test_mask]


def fit_gini_tree(
    X, y, max_depth, min_leaf, min_split, path="r"
) -> dict[str, tuple[int | None, int, int]]:
    """Fit a Gini decision tree and return (split feature, row count, positive count) keyed by node path."""

    def weighted_gini(node_labels: np.ndarray) -> float:
        return 2 * node_labels.mean() * (1 - node_labels.mean()) * len(node_labels)

    gains = {}
    if len(path) <= max_depth and len(y) >= min_split:
        for feature in np.flatnonzero(
            np.minimum(X.sum(axis=0), (1 - X).sum(axis=0)) >= min_leaf
        ):
            is_set = X[:, feature] == 1
            gains[feature] = (
                weighted_gini(y) - weighted_gini(y[is_set]) - weighted_gini(y[~is_set])
            ) / len(y)
    best_gain = max(gains.values(), default=0.0)
    split = (
        min(feature for feature, gain in gains.items() if gain >= best_gain - 1e-12)
        if best_gain > 1e-12
        else None
    )
    nodes = {path: (split, len(y), int(y.sum()))}
    for value in () if split is None else (0, 1):
        child_mask = X[:, split] == value
        nodes |= fit_gini_tree(
            X[child_mask],
            y[child_mask],
            max_depth,
            min_leaf,
            min_split,
            f"{path}{value}",
        )
    return nodes


def predict_tree_probabilities(nodes: dict, X: np.ndarray) -> np.ndarray:
    """Predict each row's probability as the fraction of positive training rows in its leaf."""
    probs = []
    for row in X:
        path = "r"
        while nodes[path][0] is not None:
            path += str(row[nodes[path][0]])
        probs.append(nodes[path][2] / nodes[path][1])
    return np.array(probs)


def tree_fold_accuracies(X, y, folds, *tree_params: int) -> list[float]:
    """Return a decision tree's cross-validation accuracy per fold, excluding rows with a negative fold id."""
    accuracies = []
    for fold in range(folds.max() + 1):
        train_mask = (folds != fold) & (folds >= 0)
        test_mask = folds == fold
        probs = predict_tree_probabilities(
            fit_gini_tree(X[train_mask], y[train_mask], *tree_params), X[test_mask]
        )
        accuracies.append(((probs > 0.5) == y[test_mask]).mean())
    return accuracies


def boosted_probabilities(
    X, y, train_mask, n_trees: int, learning_rate: float = 0.1, max_depth: int = 3
) -> np.ndarray:
    """Fit gradient-boosted trees on the training rows and return every row's probability after each tree."""
    log_odds = np.full(
        len(y), math.log(y[train_mask].mean() / (1 - y[train_mask].mean()))
    )
    staged_probs = []

    def grow_node(
        node_mask: np.ndarray, probs: np.ndarray, remaining_depth: int
    ) -> None:
        residuals = (y - probs)[node_mask & train_mask]
        X_node = X[node_mask & train_mask]
        gains = np.zeros(X.shape[1])
        for feature in (
            np.flatnonzero(X_node.min(axis=0) < X_node.max(axis=0))
            if remaining_depth
            else ()
        ):
            is_set = X_node[:, feature] == 1
            gains[feature] = (
                2
                * is_set.mean()
                * (1 - is_set.mean())
                * (residuals[is_set].mean() - residuals[~is_set].mean()) ** 2
            )
        if gains.max() <= 1e-12:
            log_odds[node_mask] += (
                learning_rate
                * residuals.sum()
                / (probs * (1 - probs))[node_mask & train_mask].sum()
            )
            return
        for value in (0, 1):
            grow_node(
                node_mask & (X[:, np.argmax(gains >= gains.max() - 1e-12)] == value),
                probs,
                remaining_depth - 1,
            )

    for _ in range(n_trees):
        grow_node(np.ones(len(y), dtype=bool), 1 / (1 + np.exp(-log_odds)), max_depth)
        staged_probs.append(1 / (1 + np.exp(-log_odds)))
    return np.array(staged_probs)


def hinge_lower_bound(kernel: np.ndarray, y: np.ndarray) -> float:
    """Compute the SVM dual objective for C = 1 using sequential minimal optimisation (SMO)."""
    signs = 2.0 * y - 1
    lower = np.minimum(signs, 0)
    upper = np.maximum(signs, 0)
    dual = np.zeros(len(signs))
    gradient = signs.copy()
    while True:
        i = np.where(dual < upper, gradient, -np.inf).argmax()
        j = np.where(dual > lower, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-3:
            return dual @ signs - dual @ kernel @ dual / 2
        curvature = max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        step = min(
            upper[i] - dual[i],
            dual[j] - lower[j],
            (gradient[i] - gradient[j]) / curvature,
        )
        dual[i], dual[j] = dual[i] + step, dual[j] - step
        gradient -= step * (kernel[i] - kernel[j])


def shapiro_wilk(values) -> tuple[float, float]:
    """Return the Shapiro-Wilk W statistic and its p-value. Requires at least twelve values."""
    x, n = np.sort(values), len(values)
    scores = np.array(
        [NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    )
    tail_weights = scores[-2:] / np.linalg.norm(scores) + [
        polyval(n**-0.5, [0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]),
        polyval(n**-0.5, [0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]),
    ]
    inner_weights = (
        scores[2:-2]
        / np.linalg.norm(scores[2:-2])
        * math.sqrt(1 - 2 * tail_weights @ tail_weights)
    )
    w = (
        np.corrcoef(
            np.concatenate([-tail_weights[::-1], inner_weights, tail_weights]), x
        )[0, 1]
        ** 2
    )
    mean = polyval(math.log(n), [-1.5861, -0.31082, -0.083751, 0.0038915])
    stddev = math.exp(polyval(math.log(n), [-0.4803, -0.082676, 0.0030302]))
    return w, math.erfc((math.log(1 - w) - mean) / stddev / math.sqrt(2)) / 2
