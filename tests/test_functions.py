"""Tests for column expressions: token extraction, binning, quantiles and tail probabilities."""

from __future__ import annotations

import math
from itertools import product
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from tabwright.frames import local_frame
from tabwright.functions.normal import with_normal_quantile
from tabwright.functions.numeric import bin_label, finite
from tabwright.functions.tails import chi_square_tail, f_tail, normal_tail
from tabwright.functions.text import (
    cabin_deck,
    extract_known_title,
    raw_title,
    ticket_prefix,
)


def evaluate(spark, function, cases, data_type="double"):
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    df = local_frame(
        spark, rows, ", ".join(f"c{i} {data_type}" for i in range(len(rows[0])))
    )
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            raw_title,
            {
                "A, Mr. B": "Mr",
                "A, the Countess. B": None,
                "A, . B": "",
                "A, Señora. B": "Señora",
                None: None,
            },
        ),
        (
            lambda name: extract_known_title(name, ["Mr", "a+"]),
            {
                "A, Mr. B": "Mr",
                "A, Mrs. B": "Other",
                "A, Col. B, Mr. C": "Col",
                "A, aa. B": "Other",
                None: "Other",
            },
        ),
        (lambda name: extract_known_title(name, []), {"A, . B": "Other"}),
        (cabin_deck, {"F G63": "F", "b57 C1": "C", "É1": None, "": None, None: "None"}),
        (
            ticket_prefix,
            {
                "STON/O 2. 31": "STON/O",
                " 1": "",
                "1\t2": "none",
                "": "none",
                None: "none",
            },
        ),
    ],
)
def test_token_extraction(spark, function, expected):
    assert evaluate(spark, function, list(expected), "string") == list(
        expected.values()
    )


def test_bins_include_their_upper_edge(spark):
    expected = {
        -math.inf: "a",
        7.0: "a",
        7.000001: "b",
        16.0: "b",
        math.inf: "c",
        math.nan: None,
        None: None,
    }
    assert evaluate(
        spark, lambda x: bin_label(x, [7, 16], ["a", "b", "c"]), list(expected)
    ) == list(expected.values())


@pytest.mark.parametrize(
    ("edges", "labels"), [([1, 2], ["a", "b"]), ([2, 2], ["a", "b", "c"])]
)
def test_bin_label_rejects_invalid_bins(spark, edges, labels):
    with pytest.raises(ValueError, match="edges"):
        bin_label(F.lit(1), edges, labels)


def test_finite_replaces_nan_and_infinity_with_null(spark):
    assert evaluate(spark, finite, [-1.5, math.inf, -math.inf, math.nan, None]) == [
        -1.5,
        None,
        None,
        None,
        None,
    ]


def test_normal_quantile_in_centre_and_tails(spark):
    probabilities = [1e-300, 1e-13, 1e-9, 0.01, 0.075, 0.3, 0.5, 0.925, 0.99, 1 - 1e-13]
    df = with_normal_quantile(
        local_frame(spark, zip(probabilities), "p double"), F.col("p"), "z"
    )
    assert df.columns == ["p", "z"]
    assert [row.z for row in df.collect()] == pytest.approx(
        list(map(NormalDist().inv_cdf, probabilities)), rel=1e-14
    )


def test_normal_tail(spark):
    assert evaluate(spark, normal_tail, [0.0, 1.959963984540054, 38.0, None]) == [
        0.5,
        pytest.approx(0.025),
        0.0,
        None,
    ]


def test_chi_square_tail_matches_closed_forms(spark):
    def poisson_sum(statistic, dof):
        mean = statistic / 2
        return math.fsum(
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            for k in range(dof // 2)
        )

    expected = {
        (x, 1): math.erfc(math.sqrt(x / 2)) for x in (0, 1e-20, 0.4, 3.1, 90, 1300)
    }
    even_dof_cases = [
        (0.1, 2),
        (50, 2),
        (3, 10),
        (30, 10),
        (900, 1000),
        (1900, 1000),
        (99_500, 100_000),
        (103_000, 100_000),
    ]
    expected |= {case: poisson_sum(*case) for case in even_dof_cases}
    assert evaluate(spark, chi_square_tail, list(expected)) == pytest.approx(
        list(expected.values()), rel=1e-8, abs=0
    )
    assert evaluate(spark, chi_square_tail, [(1400, 1), (math.inf, 3), (None, 0)]) == [
        0.0,
        0.0,
        None,
    ]


def test_f_tail_matches_closed_forms(spark):
    cases = product([0, 0.01, 1, 21, 300], [1, 6, 10**6])
    expected = {(f, 2, n): math.exp(-n / 2 * math.log1p(2 * f / n)) for f, n in cases}
    expected |= {(f, 1, 1): 1 - 2 / math.pi * math.atan(math.sqrt(f)) for f in (0.2, 5)}
    expected[1, 10**7, 10**7] = 0.5
    assert evaluate(spark, f_tail, list(expected)) == pytest.approx(
        list(expected.values()), rel=1e-8, abs=0
    )
    assert evaluate(spark, f_tail, [(math.inf, 1, 5), (None, 0, 0)]) == [0.0, None]


def test_tail_probabilities_are_accurate_for_large_degrees_of_freedom(spark):
    dof = 1e12
    assert evaluate(spark, chi_square_tail, [(dof + 2 * math.sqrt(2 * dof), dof)]) == [
        pytest.approx(0.02275, rel=1e-3)
    ]
    assert evaluate(spark, f_tail, [(4.0, 1, dof)]) == [pytest.approx(0.0455, rel=1e-3)]
