"""Tests for holdout splits, fold assignment and distributed ranking against in-memory reference results."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabwright.frames import local_frame
from tabwright.operators.ranking import repeat_rows, with_cumulative_counts
from tabwright.operators.splits import FoldSpec, Splits
from tests.helpers import physical_plan, with_settings

SCHEMA = "line bigint, id bigint, label int"


def reference_fold_assignments(rows) -> dict[int, tuple[int, int | None]]:
    """Return each labelled line's stratified 10-fold and 5-fold assignments (the latter is None in the 10% holdout)."""
    hashed_rows = [
        (hashlib.md5(f"9:{id_}".encode()).hexdigest(), id_, line, label)
        for line, id_, label in rows
    ]
    shuffled = sorted(row for row in hashed_rows if row[3] in (0, 1))

    def assign_folds(subset, n_folds):
        return {
            row[2]: index % n_folds
            for index, row in enumerate(sorted(subset, key=lambda row: row[3]))
        }

    train_folds = assign_folds(shuffled[math.ceil(len(shuffled) / 10) :], 5)
    return {
        line: (fold, train_folds.get(line))
        for line, fold in assign_folds(shuffled, 10).items()
    }


def collect_fold_assignments(splits: Splits) -> dict[int, tuple[int, int | None]]:
    return {
        row.line: (row.ten, row.five)
        for row in splits.with_folds(ten=FoldSpec(10), five=FoldSpec(5, 0.1)).collect()
    }


@pytest.mark.parametrize(("n_rows", "n_held"), [(0, 0), (1, 1), (11, 2), (30, 3)])
def test_holdout_size_rounds_up_and_requires_no_shuffle(spark, n_rows, n_held):
    split_df = Splits(
        spark.range(n_rows).withColumn("label", F.lit(1)), "id", "label", 9
    ).with_holdout(0.1)
    assert "Exchange" not in physical_plan(split_df)
    assert split_df.where("is_holdout").count() == n_held


@pytest.mark.parametrize("n_partitions", [3, 600])
def test_folds_are_independent_of_partitioning(spark, n_partitions):
    rng = random.Random(1)
    rows = [
        (line, rng.randrange(-(2**62), 2**62), rng.choice([0, 0, 1, None, 2]))
        for line in range(3000)
    ]
    with with_settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
        df = local_frame(spark, rows, SCHEMA).repartition(min(n_partitions, 7))
        assert collect_fold_assignments(
            Splits(df, "id", "label", 9)
        ) == reference_fold_assignments(rows)


@pytest.mark.parametrize("hot_share", [1 / 3, 1.0])
def test_duplicate_ids_are_ordered_by_tiebreak_column(spark, hot_share):
    rng = random.Random(2)
    lines = rng.sample(range(10**9), 2000)
    rows = [
        (line, 7 if rng.random() < hot_share else line % 900, rng.randrange(2))
        for line in lines
    ]
    assert collect_fold_assignments(
        Splits(local_frame(spark, rows, SCHEMA), "id", "label", 9, "line")
    ) == reference_fold_assignments(rows)


@pytest.mark.parametrize("folds", [FoldSpec(1), FoldSpec(5, 1.0)])
def test_invalid_fold_specs_are_rejected(spark, folds):
    with pytest.raises(ValueError):
        Splits(local_frame(spark, [(1, 1, 1)], SCHEMA), "id", "label", 9).with_folds(
            fold=folds
        )


def test_cumulative_counts_sum_preceding_rows_per_group(spark):
    rng = random.Random(3)
    counts = Counter(
        (rng.choice("ab"), float(rng.randrange(-300, 300))) for _ in range(2000)
    )
    df = local_frame(
        spark,
        [(*key, n) for key, n in counts.items()],
        "g string, value double, n_rows bigint",
    )
    cumulative_rows = with_cumulative_counts(df, ["g"], "value").collect()
    assert len(cumulative_rows) == len(counts)
    for row in cumulative_rows:
        assert row.n_before == sum(
            n for (g, value), n in counts.items() if g == row.g and value < row.value
        )


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts_df = local_frame(
        spark, [("long", 100_000), ("none", 0), ("short", 3)], "name string, times int"
    )
    repeated_rows = (
        repeat_rows(counts_df, F.col("times"), "copy")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted((row.name, row.copy) for row in repeated_rows) == [
        (name, copy_index)
        for name, n_copies in counts_df.collect()
        for copy_index in range(n_copies)
    ]
    assert max(Counter(row.task for row in repeated_rows).values()) < 25_000
