"""Prefix sums over a global ordering, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.frames import parallelism
from tabwright.llm.scratch import ScratchStore


def with_prefix_sum(
    df: DataFrame, order_cols: Sequence[str], amount: Column, scratch: ScratchStore
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over all preceding rows. The ordering must have no ties.

    Rows are range-partitioned and materialised so that range assignments are stable across task retries.
    Each partition is summed independently, and the partition totals provide the offsets.
    """
    partitioned = df.repartitionByRange(parallelism(df.sparkSession), *order_cols)
    stored = scratch.store(
        partitioned.withColumns({"range": F.spark_partition_id(), "amount": amount})
    )
    totals = stored.groupBy("range").agg(F.sum("amount").alias("amount"))
    offsets = totals.select(
        "range",
        (F.sum("amount").over(Window.orderBy("range")) - F.col("amount")).alias(
            "before"
        ),
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = (
        F.col("before") + F.sum("amount").over(running_window) - F.col("amount")
    )
    return (
        stored.join(F.broadcast(offsets), "range")
        .withColumn("before", prefix_sum)
        .drop("range", "amount")
    )
