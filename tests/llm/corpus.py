"""Synthetic corpus helpers and reference implementations shared by the operator tests."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.frames import local_frame
from tabwright.llm.scratch import ScratchStore
from tests.helpers import shuffled_columns, with_settings

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "Été 漢字 🙂 x\u00a0 y\u2003 z\u0085 e\u0301 ΟΔΟΣ it's",
    "a\x00b \x1c c",
]

# Case variants of the operators' internal column names, plus names that require quoting.
CONFLICTING_COLUMN_NAMES = [
    "ID",
    "Digest",
    "Row",
    "Key",
    "Size",
    "Copies",
    "Lines",
    "Removed",
    "Found",
    "Path",
    "a.b",
    "c `d`",
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return local_frame(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, *overwritten_cols: str) -> DataFrame:
    """Add pass-through columns that an operator must preserve and columns that it must overwrite."""
    return df.select(
        "*",
        *[
            F.lit(name).alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *overwritten_cols)
        ],
    )


def conflicting_columns_preserved(rows: Sequence) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


def collect_with_shuffled_columns(
    spark: SparkSession, operator: Callable[[], DataFrame]
) -> tuple[list, list[set[str]]]:
    """Run an operator with auto-broadcast joins disabled and return its rows and each shuffle's columns."""
    shuffles, original_store = [], ScratchStore.store

    def store_spy(scratch: ScratchStore, df: DataFrame, **options: str) -> DataFrame:
        shuffles.extend(shuffled_columns(df))
        return original_store(scratch, df, **options)

    no_broadcasts = with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcasts, patch.object(ScratchStore, "store", store_spy):
        result_df = operator()
        shuffles.extend(shuffled_columns(result_df))
        return result_df.collect(), shuffles


def words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def mutate_words(
    rng: random.Random, original: Sequence[str], n_edits: int
) -> list[str]:
    mutated = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(mutated) + 1)
        mutated[pos : pos + rng.randrange(2)] = words(rng, rng.randrange(2))
    return mutated


def brute_force_components(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list[tuple[int, int | None]]:
    """Compare all pairs and return each row's link count and the minimum ID in its connected component."""
    components = [{row} for row in range(len(ids))]
    n_links = [0] * len(ids)
    for i, j in combinations(range(len(ids)), 2):
        if is_linked(i, j):
            n_links[i] += 1
            n_links[j] += 1
            merged = components[i] | components[j]
            for row in merged:
                components[row] = merged
    component_ids = [
        min({ids[row] for row in members} - {None}, default=None)
        for members in components
    ]
    return list(zip(n_links, component_ids, strict=True))
