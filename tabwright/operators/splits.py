"""Exact-size holdout splits and stratified folds that are independent of a table's physical layout.

Labelled rows are ordered pseudo-randomly by the MD5 of ``"<seed>:<id>"``. The hash's leading hex
digits divide that order into buckets of nearly equal size. One narrow scan counts the rows per
bucket, after which a row's position is its bucket's offset plus its index within the bucket. No
task sorts more than a bucket, and results are deterministic across task retries.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.frames import column, local_frame, parallelism, require_columns
from tabwright.operators.columns import has_binary_label
from tabwright.operators.ranking import with_value_range

BUCKETS_PER_TASK = 8
MAX_BUCKET_DIGITS = 4


class FoldSpec(NamedTuple):
    """Settings for ``count`` stratified folds, assigned after reserving ``holdout_share`` of the rows."""

    count: int
    holdout_share: float = 0.0


class _Holdout(NamedTuple):
    contains: Column
    sizes: Counter


@dataclass(frozen=True)
class Splits:
    """Seeded holdout and fold assignment for the rows with label 0 or 1.

    Ids must be unique, unless ``tiebreak_col`` names a unique numeric column that orders duplicates.
    """

    rows: DataFrame
    id_col: str
    label_col: str
    seed: int
    tiebreak_col: str | None = None

    def __post_init__(self) -> None:
        require_columns(self.rows, [self.label_col, *self._identity])

    def with_holdout(
        self, fraction: float, output_col: str = "is_holdout"
    ) -> DataFrame:
        """Flag the first ``ceil(fraction * n)`` labelled rows in hash order. The flag is null for unlabelled rows.

        Each row's sort key is compared with that of the last holdout row, which avoids shuffling the table.
        """
        is_holdout = F.when(
            has_binary_label(self.label_col), self._holdout(fraction).contains
        )
        return (
            self.rows.withColumn("_hash", self._hash)
            .withColumn(output_col, is_holdout)
            .drop("_hash")
        )

    def with_folds(self, **fold_specs: FoldSpec) -> DataFrame:
        """Return the labelled rows with one fold column per keyword argument, null for that spec's holdout rows.

        Rows are assigned round-robin, class by class, so fold sizes differ by at most one, both
        overall and within each class. All fold columns share one shuffle.
        """
        buckets = sorted(self._bucket_sizes)
        offsets = accumulate(
            (self._bucket_sizes[bucket] for bucket in buckets), initial=0
        )
        offsets_df = local_frame(
            self.rows.sparkSession,
            [
                (*bucket, offset)
                for bucket, offset in zip(buckets, offsets, strict=False)
            ],
            "_label int, _bucket int, _offset bigint",
        )
        keys = ["_bucket", "_label"]
        # Safe to broadcast: there are at most 16 ** MAX_BUCKET_DIGITS offsets for each of the two labels.
        indexed_df = self._with_place(self._bucketed, keys).join(
            F.broadcast(offsets_df), keys, "left"
        )
        position = F.col("_offset") + F.col("_place")
        return indexed_df.select(
            *map(column, self.rows.columns),
            *[
                self._fold(position, spec).alias(name)
                for name, spec in fold_specs.items()
            ],
        )

    @property
    def _identity(self) -> list[str]:
        return [self.id_col, self.tiebreak_col] if self.tiebreak_col else [self.id_col]

    @cached_property
    def _hash(self) -> Column:
        return F.md5(
            F.concat(F.lit(f"{self.seed}:"), column(self.id_col).cast("string"))
        )

    @cached_property
    def _bucketed(self) -> DataFrame:
        target_buckets = BUCKETS_PER_TASK * parallelism(self.rows.sparkSession)
        n_digits = min(math.ceil(math.log(target_buckets, 16)), MAX_BUCKET_DIGITS)
        labelled_df = self.rows.where(has_binary_label(self.label_col))
        if self.tiebreak_col:
            labelled_df = with_value_range(labelled_df, self.tiebreak_col, "_range")
        bucket = F.conv(F.substring(self._hash, 1, n_digits), 16, 10).cast("int")
        return labelled_df.withColumns(
            {"_label": column(self.label_col).cast("int"), "_bucket": bucket}
        )

    @cached_property
    def _bucket_sizes(self) -> dict[tuple[int, int], int]:
        counts = self._bucketed.groupBy("_label", "_bucket").count().collect()
        return {(label, bucket): size for label, bucket, size in counts}

    def _with_place(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Add ``_hash`` and ``_place``, the 0-based row index within each group of ``keys``."""
        if not self.tiebreak_col:
            # Hashes do not compress, so recompute them after repartitioning instead of shuffling them.
            hashed_df = df.repartition(*keys).withColumn("_hash", self._hash)
            window = Window.partitionBy(keys).orderBy("_hash", self.id_col)
            return hashed_df.withColumn("_place", F.row_number().over(window) - 1)
        # Duplicates of an id share a bucket and can cause heavy skew. Count them per tie-break
        # range, and sort only those aggregated groups within the bucket.
        group_cols = [*keys, self.id_col, "_range"]
        size = F.col("count")
        offset = (
            F.sum(size).over(
                Window.partitionBy(keys).orderBy(self._hash, self.id_col, "_range")
            )
            - size
        )
        offsets_df = (
            df.groupBy(group_cols).count().select(*group_cols, offset.alias("_before"))
        )
        row_index = (
            F.row_number().over(
                Window.partitionBy(group_cols).orderBy(self.tiebreak_col)
            )
            - 1
        )
        return df.join(offsets_df, group_cols, "left").withColumns(
            {"_hash": self._hash, "_place": F.col("_before") + row_index}
        )

    def _holdout(self, fraction: float) -> _Holdout:
        """Compute the holdout predicate and per-label sizes, sorting only the bucket with the cutoff row."""
        if not 0 <= fraction < 1:
            raise ValueError(
                f"The holdout share must be at least 0 and below 1, not {fraction}"
            )
        sizes = self._bucket_sizes
        n_holdout = math.ceil(sum(sizes.values()) * Fraction(str(fraction)))
        if n_holdout == 0:
            return _Holdout(F.lit(False), Counter())

        buckets = sorted({bucket for _, bucket in sizes})
        end_offsets = list(
            accumulate(
                sizes.get((0, bucket), 0) + sizes.get((1, bucket), 0)
                for bucket in buckets
            )
        )
        cutoff_bucket = buckets[bisect_left(end_offsets, n_holdout)]
        holdout_sizes = Counter()
        for (label, bucket), size in sizes.items():
            if bucket < cutoff_bucket:
                holdout_sizes[label] += size

        sort_key = F.struct("_hash", *self._identity)
        cutoff_df = (
            self._with_place(
                self._bucketed.where(F.col("_bucket") == cutoff_bucket), ["_bucket"]
            )
            .where(F.col("_place") < n_holdout - holdout_sizes.total())
            .agg(F.max(sort_key).alias("last"), F.sum("_label").alias("n_positive"))
        )
        cutoff, n_positive = cutoff_df.first()
        holdout_sizes[1] += n_positive
        holdout_sizes[0] = n_holdout - holdout_sizes[1]
        return _Holdout(
            sort_key
            <= F.struct(*map(F.lit, cutoff)).cast(cutoff_df.schema["last"].dataType),
            holdout_sizes,
        )

    def _fold(self, position: Column, spec: FoldSpec) -> Column:
        if spec.count < 2:
            raise ValueError(
                f"Cross-validation needs at least two folds, not {spec.count}"
            )
        holdout = self._holdout(spec.holdout_share)
        # Holdout rows have the lowest hashes, so they precede all other rows of their class.
        holdout_offset = F.when(F.col("_label") == 0, holdout.sizes[0]).otherwise(
            holdout.sizes.total()
        )
        return F.when(~holdout.contains, (position - holdout_offset) % spec.count).cast(
            "int"
        )
