"""Tests for column roles, imputation, encoding and upserts on generic DataFrames, independent of the passenger data."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel

from tabwright.frames import local_frame
from tabwright.operators.columns import (
    categorical_columns,
    declare_categorical,
    drop_columns,
    numeric_columns,
    select_columns,
    drop_missing,
)
from tabwright.operators.encode import IndicatorEncoder
from tabwright.operators.impute import MissingValueImputer
from tabwright.operators.upsert import upsert
from tabwright.storage import write_table


@pytest.mark.parametrize(
    "operator", [select_columns, drop_columns, declare_categorical]
)
def test_rejects_unknown_columns(spark, operator):
    with pytest.raises(ValueError, match=r"Unknown columns \['nope'\]"):
        operator(spark.range(1), ["id", "nope"])


def test_inferred_and_declared_roles_survive_parquet_round_trip(spark, tmp_path):
    df = local_frame(
        spark,
        [],
        "text string, flag boolean, code int, size double, label int, day date",
    )
    write_table(declare_categorical(df, ["code", "label"]), str(tmp_path), "declared")
    loaded_df = spark.read.parquet(str(tmp_path / "declared"))
    assert categorical_columns(loaded_df, exclude=["label"]) == ["text", "flag", "code"]
    assert numeric_columns(loaded_df) == ["size"]
    assert numeric_columns(df) == ["code", "size", "label"]


def test_drop_missing_removes_null_and_nan(spark):
    df = local_frame(spark, zip([0.0, math.nan, None, math.inf]), "x double")
    assert [row.x for row in drop_missing(df, "x").collect()] == [0.0, math.inf]


def test_mode_imputation_breaks_ties_by_smallest_training_value(spark):
    schema = "text string, code int, glyph string"
    train_df = local_frame(
        spark,
        [("b", 10, "\U0001f6a2"), ("a", 9, "\uff31"), (None, None, None)] * 2,
        schema,
    )
    test_df = local_frame(
        spark, [("c", 1, ""), ("c", 1, ""), (None, None, None)], schema
    )
    imputed_df = (
        MissingValueImputer(train_df.columns, "mode").fit(train_df).transform(test_df)
    )
    assert imputed_df.collect() == [("c", 1, ""), ("c", 1, ""), ("a", 9, "\uff31")]


@pytest.mark.parametrize(("fill_infinite", "last"), [(False, math.inf), (True, 1.5)])
def test_imputer_selects_strategy_by_column_role(spark, fill_infinite, last):
    df = local_frame(
        spark,
        [(1.0, 1), (2.0, 1), (math.nan, 4), (math.inf, None)],
        "size double, code int",
    )
    df = declare_categorical(df, ["code"])
    imputed_df = (
        MissingValueImputer(df.columns, fillInfinite=fill_infinite)
        .fit(df)
        .transform(df)
    )
    assert imputed_df.collect() == [(1.0, 1), (2.0, 1), (1.5, 4), (last, 1)]
    assert categorical_columns(imputed_df) == ["code"]


def test_imputer_rejects_all_null_column_unless_allowed(spark):
    df = local_frame(spark, [(None,)], "text string")
    with pytest.raises(ValueError, match="No training value"):
        MissingValueImputer(["text"]).fit(df)
    assert MissingValueImputer(["text"], allowEmpty=True).fit(df).transform(
        df
    ).collect() == [(None,)]


def test_baseline_unseen_and_missing_levels_encode_as_zeros(spark):
    schema = "id int, port string, deck int"
    train_df = local_frame(spark, [(1, "S", 10), (2, "C", 9), (3, "Q", 9)], schema)
    test_df = local_frame(
        spark, [(4, "S", 9), (5, "Q", 10), (6, "X", 1), (7, None, None)], schema
    )
    encoder = IndicatorEncoder(
        ["port", "deck"], baselines={"port": "Q", "deck": 77}
    ).fit(train_df)
    encoded_df = encoder.transform(test_df)
    assert encoded_df.columns == ["id", "port_C", "port_S", "deck_9", "deck_10"]
    assert encoded_df.collect() == [
        (4, 0, 1, 1, 0),
        (5, 0, 0, 0, 1),
        (6, 0, 0, 0, 0),
        (7, 0, 0, 0, 0),
    ]
    assert [row[0] for row in test_df.select(encoder.pattern()).collect()] == [
        [1, 2],
        [3],
        [],
        [],
    ]


def test_encoder_preserves_declared_level_order_including_absent_levels(spark):
    df = declare_categorical(
        local_frame(spark, [("low",)], "band string"),
        [],
        {"band": ["low", "mid", "high"]},
    )
    assert IndicatorEncoder(["band"]).fit(df).transform(df).columns == [
        "band_low",
        "band_mid",
        "band_high",
    ]


def test_levels_differing_by_case_survive_parquet_round_trip(spark, tmp_path):
    df = local_frame(spark, zip(["S", "s", "S ", "a.b`c"]), "port string")
    write_table(
        IndicatorEncoder(["port"]).fit(df).transform(df), str(tmp_path), "encoded"
    )
    loaded_df = spark.read.parquet(str(tmp_path / "encoded"))
    assert loaded_df.columns == ["port_S__1", "port_S ", "port_a.b`c", "port_s__2"]
    with pytest.raises(AnalysisException):
        loaded_df.select("port_s")
    assert loaded_df.schema["port_s__2"].metadata == {"indicator": "port_s"}
    assert [sum(row) for row in loaded_df.collect()] == [1, 1, 1, 1]


def test_encoder_rejects_column_exceeding_max_levels(spark):
    with pytest.raises(ValueError, match="more than 10 levels"):
        IndicatorEncoder(["id"], maxLevels=10).fit(spark.range(11))


def test_fitted_stages_survive_pipeline_save_and_load(spark, tmp_path):
    df = local_frame(
        spark,
        [(True, 1.0), (None, None), (True, 2.0), (False, 6.0)],
        "flag boolean, size double",
    )
    Pipeline(
        stages=[
            MissingValueImputer(df.columns),
            IndicatorEncoder(["flag"], {"flag": False}),
        ]
    ).fit(df).save(str(tmp_path / "model"))
    encoded_df = PipelineModel.load(str(tmp_path / "model")).transform(df)
    assert encoded_df.columns == ["size", "flag_True"]
    assert encoded_df.collect() == [(1.0, 1), (3.0, 1), (2.0, 1), (6.0, 0)]


def test_upserts_are_commutative_and_idempotent(spark):
    schema = "id int, value string, day int, serial int"
    key_cols = ["id"]
    version_cols = ["day", "serial"]
    target_df = local_frame(
        spark, [(1, "old", None, None), (2, "kept", None, None)], schema
    )
    early_df = local_frame(
        spark, [(1, "a", 1, 9), (3, "b", 5, 2), (3, "b", 5, 2)], schema
    )
    late_df = local_frame(spark, [(1, None, 2, 1), (3, "c", 5, 1)], schema)
    for first, second in (
        (early_df, late_df),
        (late_df, early_df),
        (early_df.union(late_df), early_df.union(late_df)),
    ):
        merged_df = upsert(
            upsert(target_df, first, key_cols, version_cols),
            second,
            key_cols,
            version_cols,
        )
        assert sorted(merged_df.collect()) == [
            (1, None, 2, 1),
            (2, "kept", None, None),
            (3, "b", 5, 2),
        ]
