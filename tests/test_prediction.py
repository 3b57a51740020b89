"""Final models, the tables that jobs save, and the whole restartable run."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabwright.__main__ import main
from tabwright.operators.columns import numeric_columns
from tabwright.plans import end_to_end, evaluation, prediction, preparation, retraining
from tabwright.plans.ingest_sql import ACCEPTED_LINES_SQL
from tabwright.plans.passengers import read_test, read_train
from tabwright.plans.preparation_sql import ENCODED_DELIVERY_SQL, MODEL_INPUT_SQL
from tabwright.storage import save_model
from tests.helpers import index_rows_by_key, csv_headers, physical_plan, run_sql
from tests.made_up import generate_input_files


def assert_predicts_majority_labels(predicted: dict, indicators: dict, examples):
    """Equal indicators get equal scores, and mostly the label that their training rows clearly favour."""
    seen = defaultdict(list)
    scores = defaultdict(set)
    hits = []
    for flags, label in examples:
        seen[tuple(flags)].append(label)
    assert predicted.keys() == indicators.keys()
    for key, row in predicted.items():
        labels = seen[tuple(indicators[key])]
        scores[tuple(indicators[key])].add(
            (row.survived, row.asDict().get("probability"))
        )
        if len(labels) >= 10 and abs(np.mean(labels) - 0.5) >= 0.2:
            hits.append(row.survived == (np.mean(labels) > 0.5))
    assert all(len(distinct) == 1 for distinct in scores.values())
    assert {row.survived for row in predicted.values()} == {0, 1}
    assert np.mean(hits) >= 0.95


def query_indicators_by_key(key: str, sql: str, data_dir: str) -> dict:
    return {row[key]: row["indicators"] for row in run_sql(sql, data_dir).to_pylist()}


def test_train_and_predict(spark, data_dir, labelled, tmp_path):
    predicted = index_rows_by_key(
        prediction.train_and_predict(spark, data_dir, str(tmp_path)), "passenger_id"
    )
    test_rows = f"SELECT * FROM ({MODEL_INPUT_SQL}) WHERE dataset = 'test'"
    assert_predicts_majority_labels(
        predicted,
        query_indicators_by_key("passenger_id", test_rows, data_dir),
        labelled.examples,
    )
    assert csv_headers(tmp_path / "submission") == {"PassengerId,Survived"}
    assert spark.read.parquet(str(tmp_path / "importances")).count() == len(
        labelled.names
    )
    ranking = sorted(spark.read.parquet(str(tmp_path / "feature_ranking")).collect())
    assert [row.feature_rank for row in ranking] == list(range(1, 9)) and ranking[
        0
    ].feature == "title"


def test_nothing_is_predicted_without_labels(spark, empty_dir):
    with pytest.raises(ValueError, match="No training row"):
        prediction.train_and_predict(spark, empty_dir)


def test_forest_importances(spark, sample_dir):
    rows = sorted(
        prediction.feature_importances(spark, sample_dir).collect(),
        key=lambda row: -row.importance,
    )
    assert (
        sum(row.importance for row in rows) == pytest.approx(1)
        and rows[-1].importance >= 0
    )
    best_split = (
        evaluation.indicator_split_scores(spark, sample_dir)
        .where("split_rank = 1")
        .first()
    )
    assert best_split.indicator_name in [row.indicator_name for row in rows[:5]]


def test_a_loaded_model_scores_as_before_and_without_a_shuffle(
    spark, awkward_dir, tmp_path
):
    model = prediction.fit_survival_model(read_train(spark, awkward_dir))
    test = read_test(spark, awkward_dir)
    reloaded = PipelineModel.load(save_model(model, str(tmp_path), "model")).transform(
        test
    )
    assert "Exchange" not in physical_plan(reloaded)
    assert reloaded.collect() == model.transform(test).collect()


def test_scoring_deliveries_with_a_saved_model(spark, awkward_dir, awkward_rows):
    predicted = index_rows_by_key(
        prediction.score_with_saved_model(spark, awkward_dir), "line_id"
    )
    test_lines = f"""
        SELECT * FROM ({ENCODED_DELIVERY_SQL})
        WHERE line_id IN (SELECT line_id FROM manifest_lines WHERE NOT ends_with(file_name, 'train.csv'))"""
    assert_predicts_majority_labels(
        predicted,
        query_indicators_by_key("line_id", test_lines, awkward_dir),
        awkward_rows.examples,
    )


def test_prepared_and_encoded_tables_are_saved(
    spark, awkward_dir, awkward_rows, tmp_path
):
    def saved(job, name):
        return spark.read.parquet(str(tmp_path / job.__name__ / name))

    for job in (
        preparation.prepare_passengers,
        preparation.encode_model_input,
        preparation.one_hot_encode,
    ):
        job(spark, awkward_dir, str(tmp_path / job.__name__))
    assert numeric_columns(saved(preparation.prepare_passengers, "train")) == [
        "passenger_id",
        "age",
        "fare",
    ]
    assert not {"full_name", "ticket", "survived"} & set(
        saved(preparation.prepare_passengers, "test").columns
    )
    assert saved(preparation.prepare_passengers, "histograms").count() == 20

    encoded = saved(preparation.encode_model_input, "train")
    assert [field.metadata.get("indicator") for field in encoded.schema] == [
        None,
        None,
        *awkward_rows.names,
    ]
    flags = [
        list(row[2:]) for row in sorted(encoded.where("survived IN (0, 1)").collect())
    ]
    assert flags == awkward_rows.flags.tolist()
    one_hot = saved(preparation.one_hot_encode, "test").columns
    assert one_hot[:8] == [
        "passenger_id",
        "full_name",
        "age",
        "sibsp",
        "ticket",
        "fare",
        "cabin",
        "pclass_0",
    ]
    for job in (preparation.encode_model_input, preparation.one_hot_encode):
        named = {
            field.name: field.metadata["indicator"]
            for field in saved(job, "test").schema
            if "indicator" in field.metadata
        }
        assert {
            row.column_name: f"{row.feature}_{row.level_name}"
            for row in saved(job, "indicators").collect()
        } == named


def test_the_whole_run_from_csv_files(spark, tmp_path, capsys, caplog):
    files = generate_input_files(random.Random(3))
    n_loadable = sum("inf," not in line for line in files["a/test.csv"][1:])
    for name, lines in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes("\n".join(lines).encode())
    output = tmp_path / "out"
    main([str(tmp_path / "in"), str(output), "--line-by-line"])

    assert f"Wrote {n_loadable} predictions" in capsys.readouterr().out
    assert "lines could not be loaded" in caplog.text
    assert csv_headers(output / "prediction/submission") == {"PassengerId,Survived"}
    sizes = {
        "review/preview": 10,
        "review/histograms": 20,
        "selection/anova": 30,
        "tuning/summary": 3,
    }
    assert {
        name: spark.read.parquet(str(output / name)).count() for name in sizes
    } == sizes
    for name in (
        "import/records/destination=quarantine",
        "review/report",
        "prediction/feature_ranking",
    ):
        assert not spark.read.parquet(str(output / name)).isEmpty()
    assert spark.read.parquet(str(output / "selection/trace")).count() >= 9
    sexes = spark.read.parquet(str(output / "import/records")).select("line_id", "sex")
    predicted = (
        spark.read.parquet(str(output / "prediction/predictions"))
        .join(sexes, "line_id")
        .collect()
    )
    assert np.mean([row.survived == (row.sex == "female") for row in predicted]) > 0.8


def test_retraining_keeps_the_model_that_does_better_on_the_corrected_holdout(
    spark, awkward_dir, awkward_rows, tmp_path
):
    result = index_rows_by_key(
        retraining.retrain_after_corrections(spark, awkward_dir, str(tmp_path)),
        "passenger_id",
    )
    train, test, decision, quarantine = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("train", "test", "decision", "quarantine")
    )
    is_held = F.col("passenger_id").isin(
        awkward_rows.ids[awkward_rows.is_holdout].tolist()
    )
    holdout = train.where("survived IN (0, 1)").where(is_held)
    accuracies = []
    for name, rows in ("old_survived", read_train(spark, awkward_dir)), (
        "new_survived",
        train,
    ):
        model = prediction.fit_survival_model(
            rows.where("survived IN (0, 1)").where(~is_held)
        )
        expected = dict(
            model.transform(test).select("passenger_id", "prediction").collect()
        )
        assert {key: row[name] for key, row in result.items()} == expected
        accuracies.append(
            model.transform(holdout).where("prediction = survived").count()
            / holdout.count()
        )
    figures = (holdout.count(), *accuracies, accuracies[1] > accuracies[0])
    assert {row[4:] for row in result.values()} == {figures} == set(
        decision.collect()
    ) and not quarantine.isEmpty()

    kept = dict(
        PipelineModel.load(str(tmp_path / "model"))
        .transform(test)
        .select("passenger_id", "prediction")
        .collect()
    )
    assert all(
        row.survived == kept[key] == row[2 if row.replaced else 1]
        for key, row in result.items()
    )
    assert csv_headers(tmp_path / "submission") == {"PassengerId,Survived"}


def test_the_whole_run_follows_clear_majorities_of_the_selected_features(
    spark, awkward_dir, tmp_path
):
    predicted = index_rows_by_key(
        end_to_end.survival_end_to_end(spark, awkward_dir, str(tmp_path)), "line_id"
    )
    (selected,) = {row.features for row in predicted.values()}
    train, test = (
        spark.read.parquet(f"{tmp_path}/preparation/{name}").collect()
        for name in ("train", "test")
    )
    values = {
        row.line_id: [row[feature] for feature in selected.split(",")]
        for row in train + test
    }
    examples = [
        (values[row.line_id], row.survived) for row in train if row.survived in (0, 1)
    ]
    assert_predicts_majority_labels(
        predicted, {row.line_id: values[row.line_id] for row in test}, examples
    )
