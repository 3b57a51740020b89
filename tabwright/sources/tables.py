"""Read Parquet tables from a data folder. Table ``name`` is stored as the file or folder ``name.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.storage import is_file


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream using its stored schema. New files are picked up in later micro-batches."""
    path = f"{data_dir}/{name}.parquet"
    if is_file(spark, path):
        # The file source requires a folder or a glob, so match a single file with a glob pattern.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
