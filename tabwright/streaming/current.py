"""A Parquet table that keeps the latest version of each record through micro-batch upserts."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.frames import local_frame, parallelism
from tabwright.operators.upsert import get_latest_records
from tabwright.storage import TABLE_MARKER, exists, run_stage_once, write_table

ROWS_PER_BUCKET = 250_000


class UpsertTable:
    """A Parquet table at ``folder/name`` with one row per key, partitioned by hash bucket.

    Each batch reads and rewrites only the buckets containing its keys. The new contents are staged first,
    so replaying the batch recovers from a crash during the partition overwrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        key: str,
        version_cols: Sequence[str],
        initial: Callable[[], DataFrame],
    ) -> None:
        self._path = f"{folder}/{name}"
        self._work = f"{folder}/{name}_work"
        self._key = key
        self._version = version_cols

        def create_table(work_dir: str) -> None:
            initial_df = initial()
            self._n_buckets = max(
                math.ceil(initial_df.count() / ROWS_PER_BUCKET), parallelism(spark)
            )
            write_table(
                self._bucketed(initial_df).repartition("bucket"),
                folder,
                name,
                ["bucket"],
            )
            write_table(initial_df.limit(0), work_dir, "columns")
            write_table(
                local_frame(spark, [(self._n_buckets,)], "n_buckets int"),
                work_dir,
                "layout",
            )

        run_stage_once(spark, self._work, create_table)
        self._n_buckets = spark.read.parquet(f"{self._work}/layout").first().n_buckets
        self._reader = spark.read.schema(
            self._bucketed(spark.read.parquet(f"{self._work}/columns")).schema
        )

    def read(self) -> DataFrame:
        """Read all current records."""
        return self._reader.parquet(self._path).drop("bucket")

    def around(self, updates_df: DataFrame) -> DataFrame:
        """Read the current records in the buckets affected by the updates."""
        buckets = [
            row.bucket
            for row in self._bucketed(updates_df.select(self._key))
            .select("bucket")
            .distinct()
            .collect()
        ]
        return (
            self._reader.parquet(self._path)
            .where(F.col("bucket").isin(buckets))
            .drop("bucket")
        )

    def merged(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Merge existing records with updates, keeping the latest version per key."""
        return get_latest_records(
            existing_df.unionByName(updates_df), [self._key], self._version
        )

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert one batch of updates. An older version never replaces a newer one."""
        staging_path = f"{self._work}/pending/batch={batch_id}"
        spark = updates_df.sparkSession
        if not (
            exists(spark, staging_path)
            and exists(spark, f"{self._work}/pending/{TABLE_MARKER}")
        ):
            merged_df = self._bucketed(
                self.merged(self.around(updates_df), updates_df)
            ).repartition("bucket")
            write_table(
                merged_df.withColumn("batch", F.lit(batch_id)),
                self._work,
                "pending",
                ["batch", "bucket"],
            )
        if exists(spark, staging_path):
            writer = self._reader.parquet(staging_path).write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self._path, mode="overwrite", partitionBy="bucket")

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "bucket", F.pmod(F.xxhash64(self._key), F.lit(self._n_buckets)).cast("int")
        )
