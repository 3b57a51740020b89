"""Indicator and feature importances for fitted tree classifiers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabwright.operators.ranking import round_for_ranking, position_in_list


def indicator_importances(model: PipelineModel) -> DataFrame:
    """Return each indicator's ``importance`` with the total importance and rank of its feature.

    Ties are broken by feature order. The last two stages of ``model`` must be an encoder and a tree
    classifier, as returned by ``fit_classifier``.
    """
    *_, encoder, classifier = model.stages
    importances_df = classifier.importances()
    rank_window = Window.orderBy(
        round_for_ranking(F.col("feature_importance")).desc(),
        position_in_list(F.col("feature"), encoder.features),
    )
    return (
        encoder.catalog(importances_df.sparkSession)
        .join(importances_df, "indicator", "left")
        .select(
            "indicator_name",
            "feature",
            F.coalesce("importance", F.lit(0.0)).alias("importance"),
        )
        .withColumn(
            "feature_importance",
            F.sum("importance").over(Window.partitionBy("feature")),
        )
        .withColumn("feature_rank", F.dense_rank().over(rank_window))
    )


def feature_ranking(importances_df: DataFrame) -> DataFrame:
    """Reduce the output of ``indicator_importances`` to one row per feature."""
    return importances_df.select(
        "feature_rank", "feature", "feature_importance"
    ).distinct()
