"""Evaluate baseline rules and default survival classifiers on the holdout set and with cross-validation."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.frames import int_array, local_frame, union_all
from tabwright.learning.boosting import GradientBoosting
from tabwright.learning.compare import Contest, folds_report, holdout_report
from tabwright.learning.decision_tree import DecisionTree, single_splits
from tabwright.learning.forest import RandomForest
from tabwright.learning.learner import Learner
from tabwright.learning.neighbours import NearestNeighbours
from tabwright.learning.patterns import PatternTable, pattern_key
from tabwright.learning.points import DEFAULT_BINS
from tabwright.learning.svm import KernelSvm, LinearSvm
from tabwright.learning.validation import fit_classifier, fold_scores
from tabwright.operators.column_stages import ColumnStages
from tabwright.operators.columns import categorical_columns, has_binary_label
from tabwright.operators.levels import level_counts
from tabwright.operators.ranking import report_rank
from tabwright.operators.splits import Splits
from tabwright.plans.passengers import (
    FEATURES,
    FREE_TEXT_COLS,
    HOLDOUT_SHARE,
    ID,
    LABEL_COL,
    INTERPRETABLE_TREE,
    SELECTION_FOLDS,
    count_patterns,
    female_rule,
    fit_preparation,
    count_holdout_patterns,
    build_feature_encoder,
    load_prepared_train,
    read_train,
    build_splits,
)
from tabwright.storage import (
    checkpoint,
    resolve_output_folder,
    release,
    save_model,
    temporary_checkpoints,
)

DEFAULT_CLASSIFIERS = Contest(
    {
        "Decision Tree": DecisionTree(),
        "Random Forest": RandomForest(),
        "GBT": GradientBoosting(),
        "KNN": NearestNeighbours(),
        "SVC": LinearSvm(),
    },
    ID,
    LABEL_COL,
)


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout accuracy of three baselines that a trained model should at least match.

    ``majority`` predicts the majority class of the training rows, ``female`` that only women survive,
    and ``lookup`` the majority class among training rows with the same features. Ties predict 0.
    """
    is_holdout = F.col("is_holdout")
    label = F.col(LABEL_COL)
    vote_margin = F.col("lead")
    # Group training and holdout rows together by their features, so the lookup needs no join.
    pattern_counts_df = (
        _load_train_with_holdout(spark, data_dir)
        .where(has_binary_label(LABEL_COL))
        .groupBy(FEATURES)
        .agg(
            F.sum(F.when(~is_holdout, 2 * label - 1)).alias("lead"),
            F.count_if(is_holdout & (label == 1)).alias("ones"),
            F.count_if(is_holdout & (label == 0)).alias("zeros"),
            F.count_if(is_holdout & (label == female_rule())).alias("female"),
        )
    )
    correct_counts_df = pattern_counts_df.agg(
        (F.sum("ones") + F.sum("zeros")).alias("holdout_rows"),
        F.when(F.sum(vote_margin) > 0, F.sum("ones"))
        .otherwise(F.sum("zeros"))
        .alias("majority"),
        F.sum("female").alias("female"),
        F.sum(F.when(vote_margin > 0, F.col("ones")).otherwise(F.col("zeros"))).alias(
            "lookup"
        ),
    )
    return (
        correct_counts_df.fillna(0)
        .unpivot("holdout_rows", None, "rule_name", "n_correct")
        .select(
            "rule_name",
            "holdout_rows",
            "n_correct",
            F.try_divide("n_correct", "holdout_rows").alias("accuracy"),
        )
    )


def indicator_split_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the indicators by the Gini impurity of the survival label after a single split on each."""
    return single_splits(count_patterns(load_prepared_train(spark, data_dir))).select(
        "indicator_name",
        "n_on",
        F.col("positive_on").alias("survived_on"),
        "n_off",
        F.col("positive_off").alias("survived_off"),
        "split_gini",
        report_rank("split_gini", "indicator").alias("split_rank"),
    )


def decision_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small decision tree on all labelled rows and return its nodes as human-readable rules."""
    rules_df = INTERPRETABLE_TREE.rules(
        count_patterns(load_prepared_train(spark, data_dir))
    )
    return rules_df.withColumnRenamed("n_positive", "n_survived")


def predict_holdout(
    spark: SparkSession, data_dir: str, learner: Learner, score_col: str
) -> DataFrame:
    """Fit a learner on the training split and return each holdout row's label, score and prediction."""
    split_df = _load_train_with_holdout(spark, data_dir)
    model = fit_classifier(count_holdout_patterns(split_df), learner)
    return model.transform(split_df.where("is_holdout")).select(
        ID, LABEL_COL, score_col, "prediction"
    )


def decision_tree_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout with one fully grown decision tree."""
    return predict_holdout(spark, data_dir, DecisionTree(), "probability")


def random_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout with a random forest of 100 fully grown trees."""
    return predict_holdout(spark, data_dir, RandomForest(), "probability")


def gradient_boosting_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout with 100 gradient-boosted trees of depth 3."""
    return predict_holdout(spark, data_dir, GradientBoosting(), "probability")


def linear_svm_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout with a linear SVM."""
    return predict_holdout(spark, data_dir, LinearSvm(), "margin")


def kernel_svm_holdout(
    spark: SparkSession, data_dir: str, n_landmarks: int = KernelSvm.n_landmarks
) -> DataFrame:
    """Predict the holdout with an RBF-kernel SVM built on the ``n_landmarks`` most frequent patterns."""
    return predict_holdout(
        spark, data_dir, KernelSvm(n_landmarks=n_landmarks), "margin"
    )


def boosting_rounds_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss and holdout accuracy per boosting round, to help choose the number of trees."""
    return GradientBoosting().learning_curve(
        count_holdout_patterns(_load_train_with_holdout(spark, data_dir))
    )


def forest_cv_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-fold and mean accuracy of a default random forest over ten stratified folds."""
    return _run_cross_validation(spark, data_dir, RandomForest())


def model_errors_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cross-validated forest's true positives, false positives, precision and recall per level of
    each categorical column. The ``all`` row covers every labelled passenger."""
    prepared_df = load_prepared_train(spark, data_dir)
    categorical_cols = categorical_columns(prepared_df, exclude=[LABEL_COL])
    n_survived = F.col("survivors")
    folds_df = checkpoint(
        build_splits(prepared_df.select(ID, LABEL_COL, *categorical_cols)).with_folds(
            fold=SELECTION_FOLDS
        )
    )
    patterns = PatternTable.count(
        folds_df, build_feature_encoder(), LABEL_COL, F.col("fold")
    )
    if patterns.folds:
        predictions_df = RandomForest.predict_held(
            [RandomForest()], patterns.fold_trials([FEATURES])
        )
    else:
        predictions_df = local_frame(
            spark, [], "trial int, key bigint, prediction boolean"
        )
    predictions_df = predictions_df.select(
        F.get(int_array(patterns.folds), "trial").alias("fold"), "key", "prediction"
    )

    counts_df = folds_df.groupBy("fold", *categorical_cols).agg(
        F.count("*").alias("size"), F.count_if(F.col(LABEL_COL) == 1).alias("survivors")
    )
    counts_df = checkpoint(
        patterns.encoder.transform(counts_df)
        .withColumn("key", pattern_key())
        .join(predictions_df, ["fold", "key"])
    )
    release(folds_df)
    count_exprs = {
        "n_rows": F.col("size"),
        "n_survived": n_survived,
        "true_positives": F.when(F.col("prediction"), n_survived),
        "false_positives": F.when(F.col("prediction"), F.col("size") - n_survived),
    }
    agg_exprs = {
        name: F.coalesce(F.sum(expr), F.lit(0)).alias(name)
        for name, expr in count_exprs.items()
    }
    overall_df = counts_df.agg(
        F.lit("all").alias("column_name"),
        F.lit("all").alias("level_name"),
        *agg_exprs.values(),
    )
    true_positives = F.col("true_positives")
    false_positives = F.col("false_positives")
    metrics = {
        "accuracy": F.try_divide(
            F.col("n_rows") - F.col("n_survived") + true_positives - false_positives,
            "n_rows",
        ),
        "survived_precision": F.try_divide(
            true_positives, true_positives + false_positives
        ),
        "survived_recall": F.try_divide(true_positives, "n_survived"),
    }
    return union_all(
        [
            overall_df,
            level_counts(counts_df, categorical_cols, **agg_exprs).select(
                overall_df.columns
            ),
        ]
    ).withColumns(metrics)


def tree_cv_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the small decision tree's accuracy in each of ten stratified folds. The result is deterministic."""
    return _run_cross_validation(spark, data_dir, INTERPRETABLE_TREE)


def compare_classifiers_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate five default classifiers on the holdout and save the best, with its preprocessing, as ``best_model``."""
    train_df = read_train(spark, data_dir)
    preprocessor = fit_preparation(train_df)
    split_df = build_splits(preprocessor.transform(train_df)).with_holdout(
        HOLDOUT_SHARE
    )
    scores, best_model = DEFAULT_CLASSIFIERS.on_holdout(
        split_df, build_feature_encoder(), F.col("is_holdout")
    )
    model_dir = resolve_output_folder(spark, output_dir, "comparison")
    save_model(
        PipelineModel([*preprocessor.stages, *best_model.stages]),
        model_dir,
        "best_model",
    )
    return holdout_report(spark, scores)


def compare_classifiers_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and spread of accuracy for five default classifiers over ten stratified folds."""
    folds_df = build_splits(load_prepared_train(spark, data_dir)).with_folds(
        fold=SELECTION_FOLDS
    )
    return folds_report(
        spark, DEFAULT_CLASSIFIERS.on_folds(folds_df, build_feature_encoder(), "fold")
    )


def compare_classifiers_with_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stages: ColumnStages | None = None,
    max_bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Evaluate five classifiers on the holdout using the given preprocessing stages.

    The default stages standardise numeric columns. The SVM uses an RBF kernel. The best classifier
    is saved as ``best_model`` together with its preprocessing, so it can score raw rows.
    """
    comparison = replace(
        DEFAULT_CLASSIFIERS,
        contenders={**DEFAULT_CLASSIFIERS.contenders, "SVC": KernelSvm()},
    )
    model_dir = resolve_output_folder(spark, output_dir, "staged-comparison")
    with temporary_checkpoints() as temp_checkpoint:
        split_df = temp_checkpoint(
            _load_typed_splits(spark, data_dir).with_holdout(HOLDOUT_SHARE)
        )
        scores, preprocessor, best_model = comparison.with_stages(
            split_df,
            stages or ColumnStages(),
            F.col("is_holdout"),
            ["is_holdout"],
            max_bins,
        )
        save_model(
            PipelineModel([*preprocessor.stages, *best_model.stages]),
            model_dir,
            "best_model",
        )
    return holdout_report(spark, scores)


def compare_classifiers_typed_columns(
    spark: SparkSession, data_dir: str, max_bins: int = DEFAULT_BINS
) -> DataFrame:
    """Evaluate five default classifiers on the holdout, using raw numeric columns instead of bins and titles.

    Trees can split between any two values of a numeric column with up to ``max_bins`` distinct values.
    Higher-cardinality columns use ``max_bins`` quantiles as split candidates.
    """
    with temporary_checkpoints() as temp_checkpoint:
        split_df = temp_checkpoint(
            _load_typed_splits(spark, data_dir).with_holdout(HOLDOUT_SHARE)
        )
        scores = DEFAULT_CLASSIFIERS.on_typed_columns(
            split_df, [F.col("is_holdout")], ["is_holdout"], max_bins
        )
    return holdout_report(spark, scores)


def compare_classifiers_typed_columns_cv(
    spark: SparkSession, data_dir: str, max_bins: int = DEFAULT_BINS
) -> DataFrame:
    """Like ``compare_classifiers_typed_columns``, but cross-validated over ten stratified folds."""
    validation_filters = [
        F.col("fold") == fold for fold in range(SELECTION_FOLDS.count)
    ]
    with temporary_checkpoints() as temp_checkpoint:
        folds_df = temp_checkpoint(
            _load_typed_splits(spark, data_dir).with_folds(fold=SELECTION_FOLDS)
        )
        scores = DEFAULT_CLASSIFIERS.on_typed_columns(
            folds_df, validation_filters, ["fold"], max_bins
        )
    return folds_report(spark, scores)


def _load_typed_splits(spark: SparkSession, data_dir: str) -> Splits:
    return build_splits(read_train(spark, data_dir).drop(*FREE_TEXT_COLS))


def _load_train_with_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_splits(load_prepared_train(spark, data_dir)).with_holdout(
        HOLDOUT_SHARE
    )


def _run_cross_validation(
    spark: SparkSession, data_dir: str, learner: Learner
) -> DataFrame:
    patterns = count_patterns(load_prepared_train(spark, data_dir), SELECTION_FOLDS)
    return fold_scores(patterns, learner).withColumnRenamed("fold", "selection_fold")
