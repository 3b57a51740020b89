"""Join a large DataFrame to a derived lookup table that has one row per join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.storage import checkpoint

MAX_BROADCAST_BYTES = 32 * 2**20


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Materialize a lookup table and join it, choosing the join strategy from its estimated size.

    A small table is broadcast to avoid shuffling ``df``. A large one uses a sort-merge join, where
    adaptive query execution splits skewed partitions.
    """
    lookup_df = checkpoint(lookup_df)
    (n_bytes,) = lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    should_broadcast = (n_bytes or 0) <= MAX_BROADCAST_BYTES
    return df.join(
        F.broadcast(lookup_df) if should_broadcast else lookup_df.hint("merge"),
        list(join_keys),
        how,
    )
