"""Run streaming queries over all available input, with idempotent writes that make batch replays safe."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tabwright.storage import (
    TABLE_MARKER,
    get_filesystem_and_path,
    glob_paths,
    write_table,
)

# Batch id reserved for a table's initial contents, before its stream starts.
INITIAL_BATCH_ID = -1

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with one partition per micro-batch.

    After a restart, Spark replays an unfinished batch with the same id, so the retry overwrites
    the first attempt. Readers see only fully written batches.
    """

    spark: SparkSession
    path: str
    _restated: list[int] = field(default_factory=list, init=False)

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and read it back."""
        return write_table(df, self.path, f"batch={batch_id}")

    def restate(self, df: DataFrame, batch_id: int) -> None:
        """Write a snapshot that supersedes earlier batches. A replay needs only the previous snapshot,
        so older snapshots written during this run are deleted."""
        self.write(df, batch_id)
        self._restated.append(batch_id)
        if len(self._restated) > 2:
            fs, hadoop_path = get_filesystem_and_path(
                self.spark, f"{self.path}/batch={self._restated.pop(0)}"
            )
            fs.delete(hadoop_path, True)

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the sorted ids of completed batches, optionally only those less than ``before``."""
        markers = glob_paths(self.spark, f"{self.path}/batch=*/{TABLE_MARKER}")
        completed_ids = sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )
        return [
            batch_id
            for batch_id in completed_ids
            if before is None or batch_id < before
        ]

    def start_with(self, build_initial: Callable[[], DataFrame]) -> None:
        """Write the table's initial contents if it has no completed batches."""
        if not self.batch_ids():
            self.write(build_initial(), INITIAL_BATCH_ID)

    def everything(self) -> DataFrame:
        """Read all batches of an append-only table."""
        return self._read(self.batch_ids())

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest batch of a table in which each batch is a full snapshot."""
        return self._read(self.batch_ids(before)[-1:])

    def _read(self, batch_ids: list[int]) -> DataFrame:
        if not batch_ids:
            raise FileNotFoundError(f"No batch has been written to {self.path}")
        return self.spark.read.parquet(
            *[f"{self.path}/batch={batch_id}" for batch_id in batch_ids]
        )


def process_batches(
    stream_df: DataFrame,
    folder: str,
    process: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Call ``process(batch_df, batch_id)`` for all input not yet committed to this folder's checkpoint."""
    _run_until_complete(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process), folder
    )


def append_to_table(
    stream_df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append new rows exactly once to the Parquet table ``name``, and return the whole table."""
    path = f"{folder}/{name}"
    _run_until_complete(
        stream_df.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path),
        folder,
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def write_streaming_report(
    agg_df: DataFrame, folder: str, build_report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build and save a report from a streaming aggregation after each batch, and return the latest one."""
    report_table = BatchTable(agg_df.sparkSession, f"{folder}/report")
    process_batches(
        agg_df,
        folder,
        lambda df, batch_id: report_table.restate(build_report(df), batch_id),
        "complete",
    )
    return report_table.latest()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context, unless a provider is already configured."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def _run_until_complete(writer: DataStreamWriter, folder: str) -> None:
    query = (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
