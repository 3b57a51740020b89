"""Store wide rows in buckets so that narrow results can be combined with them without shuffling the wide rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.frames import parallelism, union_all
from tabwright.llm.scratch import ScratchStore


def store_in_blocks(
    df: DataFrame, blocks_per_partition: int, scratch: ScratchStore
) -> DataFrame:
    """Assign each row a unique ``key`` and a ``block``, and store the table bucketed by ``block``.

    Each partition assigns its rows round-robin to its own blocks, so duplicate rows do not cause skew.
    """
    keyed_df = df.withColumn("key", F.monotonically_increasing_id())
    block = (
        F.spark_partition_id().cast("bigint") * blocks_per_partition
        + F.col("key") % blocks_per_partition
    )
    return scratch.store(keyed_df.withColumn("block", block), bucket_by="block")


def union_by_block(bucketed_df: DataFrame, results: DataFrame) -> DataFrame:
    """Union the output of ``store_in_blocks`` with results that have matching ``block`` and ``key`` columns.

    Only the results are shuffled, and grouping by the two columns needs no further shuffle. A join on
    those columns would ignore the bucketing and shuffle the stored rows too.
    """
    return union_all(
        [
            bucketed_df,
            results.repartition(parallelism(bucketed_df.sparkSession), "block"),
        ]
    )
