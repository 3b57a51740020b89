"""Storage utilities for job output folders, reliable checkpoints and stage completion markers.

Paths are resolved through the Hadoop FileSystem API, so any storage the cluster can access is supported.
"""

from __future__ import annotations

import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from functools import partial
from urllib.parse import unquote

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from tabwright.frames import run_concurrently

log = logging.getLogger(__name__)

TABLE_MARKER = "_SUCCESS"
STAGE_MARKER = "_FINISHED"
OUTPUT_MARKER = "_TABWRIGHT"

# A function that materializes a DataFrame and returns the stored result.
Store = Callable[[DataFrame], DataFrame]


def get_scratch_folder(spark: SparkSession) -> str:
    """The scratch folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tabwright-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a new folder for this run under the scratch folder.

    Writes overwrite existing results of the same name. To protect unrelated data, ``output_dir``
    must be new, empty, or marked as an output folder by a previous run.
    """
    folder = (
        str(output_dir).rstrip("/")
        if output_dir
        else f"{get_scratch_folder(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"
    )
    log.info("Writing the output of %s to %s", job_name, folder)
    if not exists(spark, f"{folder}/{OUTPUT_MARKER}"):
        fs, hadoop_path = get_filesystem_and_path(spark, folder)
        if fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)):
            raise FileExistsError(
                f"{folder} holds other files; choose a new or empty output folder"
            )
        _write_marker(spark, folder, OUTPUT_MARKER)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the scratch folder so that it survives executor loss."""
    get_scratch_folder(df.sparkSession)
    return df.checkpoint()


def release(checkpointed_df: DataFrame) -> None:
    """Delete the files of a DataFrame returned by ``checkpoint``. It must not be read afterwards."""
    path = checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    if path.isDefined():
        fs, hadoop_path = get_filesystem_and_path(
            checkpointed_df.sparkSession, path.get()
        )
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_checkpoints() -> Iterator[Store]:
    """Yield a ``checkpoint`` wrapper whose checkpoints are all deleted when the context exits."""
    checkpoints = []

    def checkpoint_and_track(df: DataFrame) -> DataFrame:
        checkpoints.append(checkpointed_df := checkpoint(df))
        return checkpointed_df

    try:
        yield checkpoint_and_track
    finally:
        for tracked_df in checkpoints:
            release(tracked_df)


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to the Parquet table ``folder/name`` in overwrite mode and read it back."""
    path = f"{folder}/{name}"
    df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write several tables concurrently and return the saved tables by name."""
    spark = next(iter(tables.values())).sparkSession
    saved_dfs = run_concurrently(
        spark, [partial(write_table, df, folder, name) for name, df in tables.items()]
    )
    return dict(zip(tables, saved_dfs, strict=True))


def save_model(model: MLWritable, folder: str, name: str) -> str:
    """Save a fitted model to ``folder/name`` and return its path."""
    path = f"{folder}/{name}"
    model.write().overwrite().save(path)
    return path


def table_once(
    spark: SparkSession, folder: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table ``name`` if a previous run finished writing it, otherwise compute and save it."""
    if exists(spark, f"{folder}/{name}/{TABLE_MARKER}"):
        log.info("Reusing %s/%s", folder, name)
        return spark.read.parquet(f"{folder}/{name}")
    return write_table(compute(), folder, name)


def run_stage_once(
    spark: SparkSession, folder: str, stage: Callable[[str], object]
) -> str:
    """Run ``stage(folder)`` unless a previous run completed it, and return the folder."""
    if exists(spark, f"{folder}/{STAGE_MARKER}"):
        log.info("Reusing the finished stage in %s", folder)
        return folder
    log.info("Running the stage in %s", folder)
    stage(folder)
    _write_marker(spark, folder, STAGE_MARKER)
    return folder


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def list_files_recursive(spark: SparkSession, folder: str) -> list[str]:
    """List the files in a folder recursively, excluding hidden and marker files."""
    return sorted(
        map(
            unquote,
            spark.read.text(
                literal_path(folder), recursiveFileLookup=True
            ).inputFiles(),
        )
    )


def first_line(spark: SparkSession, path: str) -> str | None:
    """Return a file's text up to the first line feed, without a byte order mark, or None if it has no lines.

    Only the start of the file is read. Compressed files use the same codecs as Spark's readers.
    """
    jvm, (_, hadoop_path) = spark._jvm, get_filesystem_and_path(spark, path)
    codecs = jvm.org.apache.spark.sql.execution.datasources.CodecStreams
    line = jvm.org.apache.hadoop.io.Text()
    with closing(
        codecs.createInputStream(
            spark._jsparkSession.sessionState().newHadoopConf(), hadoop_path
        )
    ) as stream:
        n_bytes = jvm.org.apache.hadoop.util.LineReader(stream, b"\n").readLine(line)
    text = line.toString().removeprefix("\ufeff")
    has_line_feed = n_bytes > line.getLength()
    return text if text or has_line_feed else None


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _write_marker(spark: SparkSession, folder: str, marker: str) -> None:
    fs, hadoop_path = get_filesystem_and_path(spark, f"{folder}/{marker}")
    fs.create(hadoop_path).close()
