"""Tests that streaming jobs match batch results across incremental input, restarts and micro-batch replays."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabwright.learning import tree_model
from tabwright.plans import ingest, ingest_sql, prediction, review_sql
from tabwright.plans.passengers import read_test, read_train
from tabwright.streaming import records, records_sql, reports, reports_sql
from tabwright.streaming.batches import BatchTable
from tabwright.streaming.current import UpsertTable
from tests.helpers import assert_same_rows, run_sql
from tests.made_up import generate_edge_case_tables, write_tables


def run_micro_batches_with_restarts(spark, job, source_name: str, base_dir: Path):
    """Stream a table in three shuffled micro-batches, restarting for each and deleting one commit to force a replay."""
    tables = generate_edge_case_tables()
    source_table = tables.pop(source_name)
    source_dir = base_dir / "data" / f"{source_name}.parquet"
    output_dir = base_dir / "output"
    source_dir.mkdir(parents=True)
    data_dir = write_tables(source_dir.parent, tables)
    shuffled_indices = random.Random(8).sample(
        range(source_table.num_rows), source_table.num_rows
    )
    for batch_id in range(3):
        pq.write_table(
            source_table.take(shuffled_indices[batch_id::3]),
            source_dir / f"{batch_id}.parquet",
        )
        result_df = job(spark, data_dir, str(output_dir))
        if batch_id == 0 and "passengers_train" in tables:
            # State fitted on or copied from the training table must persist after that table is overwritten.
            write_tables(
                source_dir.parent,
                {"passengers_train": tables["passengers_train"].slice(0, 3)},
            )
        if batch_id == 1:
            # Simulate a crash between writing the batch output and its commit log entry.
            for name in ("1", ".1.crc"):
                (output_dir / "progress" / "commits" / name).unlink()
    return result_df


@pytest.fixture(scope="module")
def model(spark, awkward_dir):
    return prediction.fit_survival_model(read_train(spark, awkward_dir))


@pytest.mark.parametrize(
    ("job", "streamed", "sql"),
    [
        (records.stream_import_files, "manifest_lines", ingest_sql.ACCEPTED_LINES_SQL),
        (
            records.stream_prepare_passengers,
            "passengers_test",
            records_sql.PREPARED_TEST_SQL,
        ),
        (
            reports.stream_data_review,
            "passengers_train",
            review_sql.TRAINING_PROFILE_SQL,
        ),
        (
            reports.stream_label_association,
            "passengers_train",
            reports_sql.LABEL_ASSOCIATION_SQL,
        ),
        (
            reports.stream_daily_review,
            "passenger_updates",
            reports_sql.DAILY_REVIEW_SQL,
        ),
        (
            reports.stream_corrected_class_balance,
            "passenger_updates",
            reports_sql.CORRECTED_BALANCE_SQL,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_output_is_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path, job, streamed, sql
):
    assert_same_rows(
        run_micro_batches_with_restarts(spark, job, streamed, tmp_path),
        run_sql(sql, awkward_dir),
    )


def test_streamed_predictions_equal_batch_predictions(
    spark, awkward_dir, model, tmp_path
):
    streamed_df = run_micro_batches_with_restarts(
        spark, records.stream_score_passengers, "passengers_test", tmp_path
    )
    batch_df = prediction.predict_survival(model, read_test(spark, awkward_dir))
    assert_same_rows(streamed_df, batch_df.select(streamed_df.columns))


def test_stream_scoring_supports_model_too_large_to_broadcast(
    spark, awkward_dir, model, monkeypatch
):
    batch_df = prediction.predict_survival(model, read_test(spark, awkward_dir))
    monkeypatch.setattr(tree_model, "MAX_BROADCAST_NODES", 0)
    streamed_df = records.stream_score_passengers(spark, awkward_dir)
    assert_same_rows(streamed_df, batch_df.select(streamed_df.columns))


def test_stream_import_quarantines_invalid_lines(spark, awkward_dir, tmp_path):
    records.stream_import_files(spark, awkward_dir, str(tmp_path))
    expected = run_sql(ingest_sql.REJECTED_LINES_SQL, awkward_dir)
    quarantine_df = spark.read.parquet(str(tmp_path / "records")).where(
        "destination = 'quarantine'"
    )
    assert_same_rows(quarantine_df.select(expected.column_names), expected)


def test_rescoring_stores_predictions_only_for_latest_record_per_passenger(
    spark, awkward_dir, model, tmp_path
):
    streamed_df = run_micro_batches_with_restarts(
        spark, records.stream_rescore_updates, "passenger_updates", tmp_path
    )
    latest_df = ingest.merge_passenger_updates(spark, awkward_dir).where(
        "dataset = 'test'"
    )
    assert_same_rows(
        streamed_df,
        prediction.predict_survival(model, latest_df).select(streamed_df.columns),
    )
    assert_same_rows(
        streamed_df,
        pq.read_table(tmp_path / "output" / "predictions", columns=streamed_df.columns),
    )


@pytest.mark.parametrize(
    ("table", "write"), [(BatchTable, "restate"), (UpsertTable, "upsert")]
)
def test_stream_recovers_when_either_batch_write_fails(
    spark, awkward_dir, monkeypatch, tmp_path, table, write
):
    def raise_write_error(*_):
        raise OSError("disk lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk lost"
    ):
        patch.setattr(table, write, raise_write_error)
        reports.stream_corrected_class_balance(spark, awkward_dir, str(tmp_path))
    result_df = reports.stream_corrected_class_balance(
        spark, awkward_dir, str(tmp_path)
    )
    assert_same_rows(result_df, run_sql(reports_sql.CORRECTED_BALANCE_SQL, awkward_dir))


def test_upsert_rewrites_only_affected_buckets_and_restores_them_on_replay(
    spark, tmp_path
):
    table = UpsertTable(
        spark,
        str(tmp_path),
        "t",
        "id",
        ["v"],
        lambda: spark.range(99).selectExpr("id", "1 AS v"),
    )
    update_df = spark.range(7, 8).selectExpr("id", "2 AS v")
    original_files = set(tmp_path.glob("t/*/*.parquet"))
    assert table.around(update_df).count() < 30
    table.upsert(update_df, 0)
    (rewritten_file,) = set(tmp_path.glob("t/*/*.parquet")) - original_files
    # Simulate a crash while the bucket's files are being replaced.
    rewritten_file.unlink()
    table.upsert(update_df, 0)
    table.upsert(spark.range(7, 8).selectExpr("id", "0 AS v"), 1)
    table.upsert(update_df.limit(0), 2)
    assert sorted(table.read().collect()) == [
        (key, 1 + (key == 7)) for key in range(99)
    ]


def test_superseded_reports_are_deleted(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    for batch_id in range(4):
        table.restate(spark.range(1), batch_id)
    assert table.batch_ids() == [2, 3]


def test_reads_ignore_uncommitted_batches(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    for batch_id in (2, 10, 11):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    (tmp_path / "batch=11" / "_SUCCESS").unlink()
    assert sorted(table.everything().collect()) == [(2,), (10,)]
    assert table.latest().collect() == [(10,)]
    assert table.latest(before=10).collect() == [(2,)]


def test_deduplication_state_uses_rocksdb_without_changing_session_config(
    spark, awkward_dir, tmp_path
):
    reports.stream_daily_review(spark, awkward_dir, str(tmp_path))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "progress" / "offsets" / "0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
