"""Sort suffixes to a fixed depth by bucket-pointer refinement.

Based on Schürmann and Stoye (2007), "An incomplex algorithm for fast suffix array construction".
"""

from __future__ import annotations

import numpy as np

from tabwright.llm.texts import run_offsets

# A 64-bit sort key packs a position with either two bucket pointers or one q-gram.
_BITS = 21
_Q = 5

MAX_BYTES = 2**_BITS - 1


def bucket_pointers(codes: np.ndarray, depth: int) -> np.ndarray:
    """Return the 1-based suffix array index at which each suffix's bucket starts.

    Two suffixes share a bucket if and only if their first ``depth`` bytes are equal. Suffixes shorter
    than ``depth`` may be assigned to any bucket.
    """
    if len(codes) > MAX_BYTES:
        raise ValueError(
            f"Cannot sort the suffixes of more than {MAX_BYTES} bytes at once"
        )
    n_suffixes, q = len(codes), min(_Q, depth)
    padded = np.concatenate([codes, np.zeros(q, np.uint8)])
    qgrams = np.zeros(n_suffixes, np.int64)
    for offset in range(q):
        qgrams <<= 8
        qgrams |= padded[offset : offset + n_suffixes]
    pointers = np.zeros(n_suffixes + depth, np.int64)
    suffixes = np.arange(n_suffixes)
    _refine_buckets(pointers, suffixes, suffixes + 1, qgrams, q, depth)
    return pointers[:n_suffixes]


def _refine_buckets(
    pointers: np.ndarray,
    suffixes: np.ndarray,
    ranks: np.ndarray,
    keys: np.ndarray,
    prefix_len: int,
    depth: int,
) -> None:
    """Sort suffixes by keys representing their first ``prefix_len`` bytes and update ``pointers`` in place.

    Buckets that still hold multiple suffixes are sorted recursively by the updated pointer at a later
    offset, which nearly doubles the sorted prefix length without reading any input bytes.
    """
    sorted_keys = np.sort(keys << _BITS | suffixes)
    suffixes = sorted_keys & MAX_BYTES
    bucket_offsets = run_offsets(sorted_keys >> _BITS)
    bucket_sizes = np.diff(bucket_offsets)
    bucket_starts = np.repeat(ranks[bucket_offsets[:-1]], bucket_sizes)
    pointers[suffixes] = bucket_starts
    tied = np.flatnonzero(np.repeat(bucket_sizes > 1, bucket_sizes))
    if prefix_len < depth and len(tied):
        offset = min(prefix_len, depth - prefix_len)
        suffixes = suffixes[tied]
        _refine_buckets(
            pointers,
            suffixes,
            ranks[tied],
            bucket_starts[tied] << _BITS | pointers[suffixes + offset],
            prefix_len + offset,
            depth,
        )
