"""Deterministic, hash-based sampling of rows and features.

A pattern's sampled count depends on the seed, tree and pattern; a node's candidate splits depend on the
seed, tree and node. There is no stateful random number generator, so the fitted model is the same
regardless of how the patterns are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Counts up to this limit use inverse transform sampling; larger ones use the Cornish-Fisher expansion.
EXACT_COUNT = 64

# The XXH64 primes and the seed that Spark uses.
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
_SPARK_SEED = 42

_VISIT_ORDER_MASK = 2**31 - 1


def xxhash64(*values: np.ndarray | int) -> np.ndarray:
    """Compute the same hash as Spark's ``xxhash64`` on bigint columns. Arguments follow NumPy broadcasting."""
    prime1, prime2, prime3, prime4, prime5 = _PRIMES
    state = np.full(1, _SPARK_SEED, np.uint64)
    for value in values:
        mixed = np.array(value, np.int64, ndmin=1).view(np.uint64) * prime2
        state = (state + (prime5 + 8)) ^ (mixed << 31 | mixed >> 33) * prime1
        state = (state << 27 | state >> 37) * prime1 + prime4
        state = (state ^ state >> 33) * prime2
        state = (state ^ state >> 29) * prime3
        state ^= state >> 32
    return state.view(np.int64)


class Resampler:
    """Resample row counts using Bernoulli sampling or the Poisson bootstrap.

    Each row is sampled with probability ``share``. If ``share`` is None, each row is sampled a Poisson
    number of times, which approximates the bootstrap on a large table (Oza and Russell 2001).
    """

    def __init__(self, seed: int, share: float | None = None) -> None:
        self.seed = seed
        counts = np.arange(EXACT_COUNT + 1.0)[:, None]
        outcomes = np.arange(3.0 * EXACT_COUNT)
        if share is None:
            self._mean = 1.0
            self._variance = 1.0
            self._skew = 1.0
            pmf = np.cumprod(
                np.hstack([np.exp(-counts), counts / outcomes[1:]]), axis=1
            )
        else:
            self._mean = share
            self._variance = share * (1 - share)
            self._skew = 1 - 2 * share
            pmf = np.eye(1, len(outcomes))
            for _ in range(EXACT_COUNT):
                pmf = np.vstack(
                    [pmf, (1 - share) * pmf[-1] + share * np.roll(pmf[-1], 1)]
                )
        # Offset the CDF for count n into [n, n + 1], so one sorted array covers all counts.
        self._steps = (counts + np.minimum(pmf.cumsum(axis=1), 1)).ravel()
        self._width = len(outcomes)

    def draw(
        self,
        tree_ids: np.ndarray | int,
        keys: np.ndarray,
        label: int,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Resample the row ``counts`` of one label for each tree and pattern key."""
        hashes = xxhash64(self.seed, label, tree_ids, keys).view(np.uint64)
        counts = np.broadcast_to(counts, hashes.shape)
        sampled = np.zeros(hashes.shape, np.int64)
        is_small = (counts > 0) & (counts <= EXACT_COUNT)
        is_large = counts > EXACT_COUNT
        sampled[is_small] = (
            np.searchsorted(
                self._steps, counts[is_small] + _hash_to_uniform(hashes[is_small])
            )
            - counts[is_small] * self._width
        )
        z = np.sqrt(-2 * np.log(_hash_to_uniform(hashes[is_large]))) * np.cos(
            2 * np.pi * _hash_to_uniform(hashes[is_large] << 32)
        )
        deviation = (
            np.sqrt(counts[is_large] * self._variance) * z + self._skew * (z**2 - 1) / 6
        )
        sampled[is_large] = np.maximum(
            np.rint(counts[is_large] * self._mean + deviation), 0
        )
        return np.minimum(sampled, counts) if self._mean < 1 else sampled


class FeatureSampler:
    """Sample ``sqrt(n_features)`` candidate features per node, using a node-specific random order.

    If none of them can split the node, fall back to the first feature in that order that can.
    """

    def __init__(self, seed: int, feature_ids: Sequence[int]) -> None:
        self.seed = seed
        self.factors = (
            xxhash64(seed, np.arange(max(feature_ids, default=0) + 1))
            & _VISIT_ORDER_MASK
            | 1
        )

    def is_tried(
        self,
        tree_ids: np.ndarray,
        node_ids: np.ndarray,
        group_ids: np.ndarray,
        feature_ids: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the candidate splits to evaluate.

        ``group_ids`` gives each split's index into ``tree_ids`` and ``node_ids`` and must be sorted ascending.
        """
        starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
        group_sizes = np.diff(starts, append=len(group_ids))
        n_sampled = math.isqrt(len(self.factors))
        node_hashes = (
            xxhash64(
                self.seed, tree_ids[group_ids[starts]], node_ids[group_ids[starts]]
            )
            & _VISIT_ORDER_MASK
        )
        all_sort_keys = (
            node_hashes.astype(np.int32)[:, None] * self.factors.astype(np.int32)
            & _VISIT_ORDER_MASK
        )
        sort_keys = (
            np.repeat(node_hashes, group_sizes) * self.factors[feature_ids]
            & _VISIT_ORDER_MASK
        )
        cutoffs = np.maximum(
            np.sort(all_sort_keys)[:, n_sampled - 1],
            np.minimum.reduceat(sort_keys, starts),
        )
        return sort_keys <= np.repeat(cutoffs, group_sizes)


def source_turn(seed: int, tree: Column, node: Column, factor: Column) -> Column:
    """Return a feature's sort key in a node's sampling order, given its entry in ``FeatureSampler.factors``."""
    node_hash = F.xxhash64(*[col.cast("bigint") for col in (F.lit(seed), tree, node)])
    return (node_hash.bitwiseAND(_VISIT_ORDER_MASK) * factor).bitwiseAND(
        _VISIT_ORDER_MASK
    )


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    """Map the upper 32 bits of each hash to a uniform value in the open interval (0, 1)."""
    return ((hashes >> 32) + 0.5) / 2**32
