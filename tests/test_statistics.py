"""Tests for statistical operators using worked examples, reference implementations and degenerate input."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.frames import local_frame
from tabwright.operators.anova import anova
from tabwright.operators.association import (
    association,
    association_matrix,
    compute_association_from_cells,
    count_contingency_cells,
    find_collinear_features,
    with_empty_cells,
)
from tabwright.operators.correlation import correlation_matrix
from tabwright.operators.histogram import histogram_by_class
from tabwright.operators.normality import estimate_shapiro_wilk, shapiro_wilk
from tabwright.plans import statistics
from tests import brute_force
from tests.helpers import index_rows_by_key, run_sql

CONTINGENCY_SCHEMA = (
    "column_a string, column_b string, level_a string, level_b string, n_rows bigint"
)


def query_finite_values(data_dir, column, condition="true"):
    sql = f"SELECT {column}::DOUBLE FROM passengers_train WHERE isfinite({column}::DOUBLE) AND {condition}"
    return run_sql(sql, data_dir)[0].to_pylist()


def test_shapiro_wilk_on_small_samples(spark):
    samples = {
        # The weights of eleven men from Shapiro and Wilk (1965), who report W = 0.79.
        "classic": [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236],
        "three": [1, 2, 4],
        "even three": [1, 2, 3],
        "five": [1, 2, 3, 4, 5],
        "ten": list(range(1, 11)),
        "two": [1, 2, math.nan, math.inf, None],
        "one": [1],
        "constant": [0.1] * 7,
        None: [1, 2, 3],
    }
    rows = [(name, value) for name, values in samples.items() for value in values]
    df = local_frame(spark, rows, "sample string, x double")
    results = index_rows_by_key(shapiro_wilk(df, ["x"], 0.03, ["sample"]), "sample")
    stats = {
        name: (row.n_rows, row.w_stat, row.p_value, row.is_normal)
        for name, row in results.items()
    }
    assert stats == {
        "classic": pytest.approx((11, 0.788815, 0.006704, False), abs=1e-6),
        "three": pytest.approx((3, 27 / 28, 0.636887, True), abs=1e-6),
        "even three": pytest.approx((3, 1.0, 1.0, True), abs=1e-6),
        "five": pytest.approx((5, 0.98676, 0.9672, True), abs=1e-4),
        "ten": pytest.approx((10, 0.97016, 0.8924, True), abs=1e-4),
        "two": (2, None, None, None),
        "one": (1, None, None, None),
        "constant": (7, None, None, None),
    }


@pytest.fixture(scope="module")
def shapes():
    rng, size = np.random.default_rng(5), 120_000
    return {
        "normal": rng.normal(size=size),
        "far_from_zero": 1e9 + rng.normal(size=size),
        "one_third_tied": np.where(
            rng.random(size) < 1 / 3, 0.25, rng.normal(size=size)
        ),
        "long_tail": rng.lognormal(sigma=2, size=size),
        "outlier": np.append(rng.normal(size=size - 1), 300.0),
        "two_values": (rng.random(size) < 0.4) * 1.0,
    }


@pytest.fixture(scope="module")
def shaped_table(spark, shapes):
    df = local_frame(
        spark,
        zip(*shapes.values(), strict=True),
        ", ".join(f"{name} double" for name in shapes),
    )
    return df.withColumns({"constant": F.lit(0.1), "blank": F.lit(None).cast("double")})


def test_shapiro_wilk_on_large_samples(shapes, shaped_table):
    results = index_rows_by_key(
        shapiro_wilk(shaped_table, shaped_table.columns, 0.03), "column_name"
    )
    for name, values in shapes.items():
        w_stat, p_value = brute_force.shapiro_wilk(values)
        assert results[name].w_stat == pytest.approx(w_stat, abs=1e-10), name
        assert results[name].p_value == pytest.approx(p_value, rel=1e-4, abs=0), name
        assert results[name].p_approximate
    assert results["constant"][1:] == (120_000, None, None, True, None)
    assert results["blank"][1:] == (0, None, None, False, None)


def test_shapiro_wilk_estimate_is_accurate_with_ties_and_heavy_tails(
    shapes, shaped_table
):
    estimates = index_rows_by_key(
        estimate_shapiro_wilk(shaped_table, shaped_table.columns), "column_name"
    )
    for name, values in shapes.items():
        assert estimates[name].approx_w == pytest.approx(
            brute_force.shapiro_wilk(values)[0], abs=0.002
        ), name
    assert estimates["constant"][1:] == (120_000, None)
    assert estimates["blank"][1:] == (0, None)


def test_normality_jobs(spark, awkward_dir):
    for row in statistics.normality_test(spark, awkward_dir).collect():
        values = query_finite_values(awkward_dir, row.column_name)
        assert row[1:4] == pytest.approx(
            (len(values), *brute_force.shapiro_wilk(values)), rel=1e-8, abs=0
        )
    by_class = statistics.normality_by_class(spark, awkward_dir).collect()
    assert len(by_class) == 10
    for row in by_class:
        values = query_finite_values(
            awkward_dir, row.column_name, f"pclass = {row.pclass}"
        )
        assert row[2:5] == pytest.approx(
            (len(values), *brute_force.shapiro_wilk(values)), rel=1e-8, abs=0
        )
    for row in statistics.approx_normality(spark, awkward_dir).collect():
        values = query_finite_values(awkward_dir, row.column_name)
        assert row[1:] == pytest.approx(
            (len(values), brute_force.shapiro_wilk(values)[0]), abs=0.002
        )


def test_anova_on_known_values_and_degenerate_cases(spark):
    values = [1, 2, 3, 2, 3, 4, 6, 7, 8]
    rows = [
        (x, x + 2**50, 0.1, 0.1 * (index // 3), index // 3, index, 0)
        for index, x in enumerate(values)
    ]
    df = local_frame(
        spark,
        rows,
        "x int, huge bigint, flat double, steps double, three int, each int, one int",
    )
    anova_df = anova(df, ["x", "huge", "flat", "steps"], ["three", "each", "one"])
    stats = {
        key: row[2:]
        for key, row in index_rows_by_key(
            anova_df, "numeric_column", "group_column"
        ).items()
    }
    assert stats["x", "three"] == pytest.approx((9, 3, 21, 1 / 512))
    assert stats["huge", "three"] == pytest.approx((9, 3, 21, 1 / 512))
    assert stats["steps", "three"] == (9, 3, math.inf, 0.0)
    assert stats["flat", "three"] == (9, 3, None, None)
    assert stats["x", "each"] == (9, 9, None, None)
    assert stats["x", "one"] == (9, 1, None, None)


@pytest.mark.parametrize(
    ("correction", "window_cells"), [(True, 1000), (False, 1000), (True, 5), (True, 0)]
)
def test_chi_square_matches_known_values(spark, monkeypatch, correction, window_cells):
    monkeypatch.setattr(
        "tabwright.operators.association.MAX_WINDOW_CELLS", window_cells
    )
    cases = {
        "mild": ([[10, 20], [30, 40]], 0.446429 if correction else 0.793651),
        "diagonal": ([[5, 0], [0, 5]], 6.4 if correction else 10.0),
        "wide": ([[2, 0, 0], [0, 2, 2]], 6.0),
        "independent": ([[3 * 10**11, 6 * 10**11], [10**11, 2 * 10**11], [7, 14]], 0.0),
        "one level": ([[4, 5]], None),
    }
    cells = [
        (name, "b", str(a), str(b), count)
        for name, (counts, _) in cases.items()
        for a, row in enumerate(counts)
        for b, count in enumerate(row)
        if count
    ]
    pairs = [(name, "b") for name in cases]
    results = index_rows_by_key(
        compute_association_from_cells(
            local_frame(spark, cells, CONTINGENCY_SCHEMA), pairs, correction
        ),
        "column_a",
    )
    for name, (_, chi2) in cases.items():
        assert results[name].chi2 == (chi2 and pytest.approx(chi2, rel=1e-5)), name
    assert (
        results["wide"].dof,
        results["wide"].p_value,
        results["wide"].cramers_v,
    ) == pytest.approx((2, math.exp(-3), 1))
    assert (
        results["one level"].dof,
        results["one level"].p_value,
        results["one level"].cramers_v,
    ) == (0, None, None)


def test_null_level_is_distinct_from_string_levels(spark):
    df = local_frame(spark, [(None, 0), ("missing", 1), ("", 2)], "`a.b` string, c int")
    assert association(df, [("a.b", "c")], missing_is_level=True).first().dof == 4


def test_collinearity_ties_are_broken_by_feature_order(spark):
    rows = [(n % 3, n % 3, (n + 1) % 3, 0, n % 2 * (n % 3 > 0)) for n in range(50)]
    df = local_frame(spark, rows, "a int, b int, c int, flat int, label int")
    collinear_df = find_collinear_features(
        association_matrix(df, df.columns), ["a", "b", "c", "flat"], "label"
    )
    actual = {
        row.feature: (row.partner, row.is_weaker) for row in collinear_df.collect()
    }
    assert actual == {
        "a": ("b", False),
        "b": ("a", False),
        "c": ("a", False),
        "flat": (None, None),
    }


def test_oversized_contingency_tables_are_rejected(spark):
    cells_df = count_contingency_cells(
        spark.range(20).withColumn("copy", F.col("id")), [("id", "copy")]
    )
    with pytest.raises(ValueError, match="more than 399 cells"):
        with_empty_cells(cells_df, max_cells=399)


def test_correlation_uses_pairwise_complete_rows(spark):
    rows = [(1.0, 6.0, 0.1), (2.0, 4.0, 0.1), (3.0, 2.0, None), (math.nan, 9.0, 0.7)]
    matrix_df = correlation_matrix(
        local_frame(spark, rows, "a double, b double, c double"), ["a", "b", "c"]
    )
    stats = {
        key: row[2:]
        for key, row in index_rows_by_key(matrix_df, "column_a", "column_b").items()
    }
    assert stats["a", "b"] == stats["b", "a"] == pytest.approx((3, -1.0))
    assert stats["a", "c"] == (2, None)
    assert stats["c", "c"] == (3, 1.0)


def test_histogram_handles_constant_and_all_missing_columns(spark):
    df = local_frame(
        spark,
        [(2.0, None, 1), (2.0, math.nan, None)],
        "flat double, blank double, label int",
    )
    bins = index_rows_by_key(
        histogram_by_class(df, ["flat", "blank"], F.col("label") == 1, n_bins=2),
        "bin_no",
    )
    assert bins == {0: ("flat", 0, 1.5, 2.0, 0, 0), 1: ("flat", 1, 2.0, 2.5, 1, 1)}


def test_chi_square_p_values_match_closed_form(spark, awkward_dir):
    for row in statistics.missingness_vs_label(spark, awkward_dir).collect():
        assert row.p_value == pytest.approx(math.erfc(math.sqrt(row.chi2 / 2)))
    pclass = index_rows_by_key(
        statistics.chi_square_test(spark, awkward_dir), "column_name"
    )["pclass"]
    closed_form = math.exp(-pclass.chi2 / 2) * sum(
        (pclass.chi2 / 2) ** k / math.factorial(k) for k in range(6)
    )
    assert (pclass.dof, pclass.p_value) == pytest.approx((12, closed_form))
