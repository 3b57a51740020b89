"""Deduplicate and upsert versioned records, keeping the latest version regardless of arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, ordered by ``version_cols``. Null versions sort as oldest.

    Partial aggregation keeps one row per key in each task before the shuffle, so hot keys do not cause skew.
    """
    record = F.struct(*[name for name in df.columns if name not in keys])
    latest_df = df.groupBy(*keys).agg(
        F.max_by(record, F.struct(*version_cols)).alias("_record")
    )
    return latest_df.select(*keys, "_record.*").select(df.columns)


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Replace target records with newer updates and insert records with new keys.

    Both tables have the same columns; the version is null for records that were never updated. The
    result retains the versions, so the upsert is idempotent and ignores stale updates. Target
    records are joined against only the key and version columns of the updates.
    """
    latest_updates_df = get_latest_records(
        updates_df.select(target_df.columns), keys, version_cols
    )
    version = F.struct(*version_cols)
    other_version = F.col("_version")

    def drop_superseded(
        df: DataFrame, other_df: DataFrame, is_superseded: Column
    ) -> DataFrame:
        versions_df = other_df.select(
            *[F.col(key).alias(f"_{key}") for key in keys], version.alias("_version")
        )
        return df.join(
            versions_df,
            [*[F.col(key) == F.col(f"_{key}") for key in keys], is_superseded],
            "anti",
        )

    unchanged_df = drop_superseded(
        target_df, latest_updates_df, version < other_version
    )
    upserts_df = drop_superseded(
        latest_updates_df,
        target_df.where(F.isnotnull(version_cols[-1])),
        version <= other_version,
    )
    return unchanged_df.unionByName(upserts_df)
