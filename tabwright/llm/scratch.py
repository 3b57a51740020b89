"""Intermediate tables for a single operator run, stored in the scratch folder shared by all executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tabwright.frames import parallelism
from tabwright.storage import get_filesystem_and_path, get_scratch_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# These tables are mostly hashes and text, and are read once or twice by many tasks.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 * 2**20),
}


class ScratchStore:
    """A new folder of Parquet tables. Unlike checkpoints, they support column pruning and explicit deletion."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self._folder = f"{get_scratch_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
        self._paths: dict[DataFrame, str] = {}

    def store(self, df: DataFrame, bucket_by: str | None = None) -> DataFrame:
        """Materialise a DataFrame and return the stored table. Its shuffle files are cleaned up immediately.

        Joining or grouping the stored table on the ``bucket_by`` column does not shuffle it. Each task
        writes one file per bucket it has rows for, so a task's rows should span only a few buckets.
        """
        path = f"{self._folder}/{uuid.uuid4().hex[:12]}"
        previous_setting = self.spark.conf.get(_SHUFFLE_CLEANUP)
        self.spark.conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            stored = (
                self._write_buckets(df, path, bucket_by)
                if bucket_by
                else self._write(df, path)
            )
        finally:
            self.spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
        self._paths[stored] = path
        return stored

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``. They must not be read afterwards."""
        for table in tables:
            file_system, path = get_filesystem_and_path(
                self.spark, self._paths.pop(table)
            )
            file_system.delete(path, True)

    def store_last(self, df: DataFrame) -> DataFrame:
        """Store the final table backing an operator's result, and delete all previously stored tables."""
        previous_tables = list(self._paths)
        stored = self.store(df)
        self.release(*previous_tables)
        return stored

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _write_buckets(self, df: DataFrame, path: str, bucket_by: str) -> DataFrame:
        """Write a bucketed table through the catalog, the only place Spark keeps bucketing metadata.

        The table is external, so dropping it leaves the files in place.
        """
        table_name = f"tabwright_scratch_{uuid.uuid4().hex}"
        writer = df.write.options(**_PARQUET_OPTIONS, path=path).bucketBy(
            parallelism(self.spark), bucket_by
        )
        writer.saveAsTable(table_name, "parquet")
        try:
            # Strip the table qualifier from the columns so that a union can detect co-partitioned inputs.
            return self.spark.table(table_name).toDF(*df.columns)
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
