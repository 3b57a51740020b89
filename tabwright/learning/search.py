"""Resumable hyperparameter grid search with cross-validation."""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, product

from pyspark.sql import DataFrame, SparkSession

from tabwright.frames import local_frame, run_concurrently
from tabwright.learning.learner import Learner
from tabwright.learning.patterns import PatternTable
from tabwright.learning.validation import Accuracy, best_score_index
from tabwright.storage import table_once


@dataclass(frozen=True)
class Grid:
    """A learner and the numeric hyperparameter values to search over."""

    learner: Learner
    values: Mapping[str, Sequence[float]]

    @property
    def names(self) -> list[str]:
        """The sorted names of the hyperparameters in the grid."""
        return sorted(self.values)

    @property
    def candidates(self) -> list[Learner]:
        """One learner per combination, last hyperparameter varying fastest. An empty grid gives the base learner."""
        combinations = product(*[self.values[name] for name in self.names])
        return [
            replace(self.learner, **dict(zip(self.names, values, strict=True)))
            for values in combinations
        ]

    def settings(self, candidate: Learner) -> dict[str, float]:
        """Return the candidate's values for the hyperparameters in the grid."""
        return {name: getattr(candidate, name) for name in self.names}


@dataclass(frozen=True)
class SearchResult:
    """The cross-validation ``scores`` of a grid's candidates and the ``holdout`` score of the best candidate."""

    grid: Grid
    scores: list[Accuracy]
    best_place: int
    holdout: Accuracy

    @property
    def best(self) -> Learner:
        """The candidate with the highest mean accuracy. Ties go to the earliest candidate."""
        return self.grid.candidates[self.best_place]

    def leaderboard(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate with its hyperparameters, scores and rank."""
        means = [score.mean for score in self.scores]
        rows = [
            (
                index + 1,
                *self.grid.settings(candidate).values(),
                means[index],
                self.scores[index].std,
                1 + sum(mean > means[index] for mean in means),
                index == self.best_place,
                self.holdout.mean if index == self.best_place else None,
            )
            for index, candidate in enumerate(self.grid.candidates)
        ]
        param_ddl = [
            f"{name} {'int' if all(isinstance(value, int) for value in self.grid.values[name]) else 'double'}"
            for name in self.grid.names
        ]
        score_ddl = "mean_accuracy double, std_accuracy double, accuracy_rank int, is_best boolean"
        return local_frame(
            spark,
            rows,
            ", ".join(
                ["candidate_no int", *param_ddl, score_ddl, "holdout_accuracy double"]
            ),
        )


def grid_search(
    table: PatternTable, grid: Grid, scores_dir: str | None = None
) -> SearchResult:
    """Cross-validate every candidate, then refit the best on all folds and score it on the holdout.

    Candidates that can share fits are batched together, and the batches run concurrently. If
    ``scores_dir`` is set, each batch's scores are saved on completion, and a later search with the same
    candidates and counts loads them instead of refitting.
    """
    candidates, trials = grid.candidates, table.fold_trials([table.encoder.features])
    batches = defaultdict(list)
    for candidate in dict.fromkeys(candidates):
        batches[candidate.batch_key].append(candidate)
    if len(batches) > 1:
        trials = trials.stored()

    def score_batch(batch: list[Learner]) -> list[tuple[Learner, Accuracy]]:
        compute = partial(grid.learner.score, batch, trials)
        if scores_dir:
            cache_key = repr(
                (table.fingerprint, table.encoder.indicators, batch)
            ).encode()
            compute = partial(
                table_once,
                table.spark,
                scores_dir,
                hashlib.sha256(cache_key).hexdigest()[:16],
                compute,
            )
        rows = compute().collect()
        return [
            (candidate, Accuracy.of(row for row in rows if row.candidate == index))
            for index, candidate in enumerate(batch)
        ]

    results = dict(
        chain(
            *run_concurrently(
                table.spark, [partial(score_batch, batch) for batch in batches.values()]
            )
        )
    )
    scores = [results[candidate] for candidate in candidates]
    best_index = best_score_index([score.mean for score in scores])
    holdout_score = Accuracy.of(
        grid.learner.score([candidates[best_index]], table.whole()).collect()
    )
    return SearchResult(grid, scores, best_index, holdout_score)


def tune_models(
    table: PatternTable, grids: Mapping[str, Grid], scores_dir: str | None = None
) -> dict[str, SearchResult]:
    """Run ``grid_search`` concurrently for several named models, using the same folds."""
    searches = [
        partial(grid_search, table, grid, scores_dir) for grid in grids.values()
    ]
    return dict(zip(grids, run_concurrently(table.spark, searches), strict=True))


def tuning_summary(
    spark: SparkSession, results: Mapping[str, SearchResult]
) -> DataFrame:
    """Return one row per model with its best hyperparameters and scores; ``is_best`` uses holdout accuracy."""
    best_index = best_score_index([result.holdout.mean for result in results.values()])
    rows = [
        (
            model_name,
            len(result.scores),
            ",".join(
                f"{name}={value}"
                for name, value in result.grid.settings(result.best).items()
            ),
            result.scores[result.best_place].mean,
            result.holdout.n_rows,
            result.holdout.mean,
            index == best_index,
        )
        for index, (model_name, result) in enumerate(results.items())
    ]
    schema = (
        "model string, candidates int, best_params string, cv_accuracy double, "
        "holdout_rows bigint, holdout_accuracy double, is_best boolean"
    )
    return local_frame(spark, rows, schema)


def tuned_learner(
    summary_df: DataFrame, grids: Mapping[str, Grid], model_name: str | None = None
) -> Learner:
    """Rebuild the named model's best candidate from a ``tuning_summary``, defaulting to the best model."""
    model_row = next(
        row
        for row in summary_df.collect()
        if (row.model == model_name if model_name else row.is_best)
    )
    params = dict(pair.split("=") for pair in model_row.best_params.split(",") if pair)
    return replace(
        grids[model_row.model].learner,
        **{name: json.loads(value) for name, value in params.items()},
    )
