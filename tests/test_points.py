"""Tests for threshold-based binning of numeric features."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tabwright.frames import local_frame
from tabwright.learning.points import Points, ThresholdEncoder

# HotSpot does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000


def test_n_passed_counts_thresholds_strictly_below_value(spark):
    thresholds_by_feature = [[-2.5, 0.0, 1.0, 7.0], [1.0], []]
    values = [-math.inf, -2.5, -0.0, 0.0, 1e-300, 1.0, 3.0, 7.0, math.inf, math.nan]
    df = local_frame(spark, [([value] * 3,) for value in values], "point array<double>")
    actual = [
        counts
        for (counts,) in df.select(
            ThresholdEncoder(thresholds_by_feature).n_passed()
        ).collect()
    ]
    assert actual == [
        [
            sum(not value <= threshold for threshold in thresholds)
            for thresholds in thresholds_by_feature
        ]
        for value in values
    ]


def test_codegen_stays_below_jit_limit_with_many_thresholds(spark):
    df = spark.range(9).select(
        F.array_repeat(F.col("id").cast("double"), 5).alias("point")
    )
    binned_df = df.select(
        ThresholdEncoder([[float(threshold) for threshold in range(31)]] * 5).n_passed()
    )
    debug = spark._jvm.org.apache.spark.sql.execution.debug.package
    stage = debug.codegenStringSeq(
        binned_df._jdf.queryExecution().executedPlan()
    ).head()
    assert 0 < stage._3().maxMethodCodeSize() < JIT_METHOD_SIZE_LIMIT


def test_quantiles_are_computed_only_for_high_cardinality_features(spark, monkeypatch):
    calls = []
    original_percentile_approx = F.percentile_approx
    monkeypatch.setattr(
        F,
        "percentile_approx",
        lambda column, percentages: calls.append(column)
        or original_percentile_approx(column, percentages),
    )
    rows = [(n, n % 2, False, [float(n % 3), float(n + 1)]) for n in range(100)]
    df = local_frame(
        spark, rows, "id int, label int, is_held boolean, point array<double>"
    )
    assert Points.of(df, 2, max_bins=4).thresholds.getOrDefault("cuts") == [
        [0.0, 1.0],
        [1.0, 25.0, 50.0, 75.0],
    ]
    assert len(calls) == 1
