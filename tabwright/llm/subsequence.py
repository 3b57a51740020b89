"""Longest common subsequence (LCS) of two pages' lines, using the bit-parallel algorithm of Hyyrö (2004).

Each row of the DP table is one integer, whose bit j is 0 if line j of the other page extends the LCS.
Only the first row of each block of rows is checkpointed, and blocks are recomputed during backtracking.
Pages that share n lines therefore need about n ** 1.5 bits of memory instead of n ** 2.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Sequence
from functools import lru_cache, reduce
from itertools import accumulate, pairwise
from math import isqrt


def common_subsequence(left: Sequence[Hashable], right: Sequence[Hashable]) -> set[int]:
    """Return the indices in ``left`` of a longest common subsequence, or an empty set if either input is empty."""
    shared_lines = set(left) & set(right)
    left_indices = [index for index, line in enumerate(left) if line in shared_lines]
    right = [line for line in right if line in shared_lines]
    occurrences = defaultdict(list)
    for index, line in enumerate(right):
        occurrences[line].append(index)
    full_mask = (1 << len(right)) - 1
    block_size = isqrt(len(left_indices)) + 1

    @lru_cache(block_size)
    def get_match_mask(line: Hashable) -> int:
        return _build_bitmask(occurrences[line])

    def compute_next_row(row: int, index: int) -> int:
        matched = row & get_match_mask(left[index])
        return (row + matched | row - matched) & full_mask

    blocks, checkpoint = [], full_mask
    for start in range(0, len(left_indices), block_size):
        block = left_indices[start : start + block_size]
        blocks.append((checkpoint, block))
        checkpoint = reduce(compute_next_row, block, checkpoint)

    lcs_indices, remaining_mask = set(), full_mask
    for checkpoint, block in reversed(blocks):
        row_pairs = pairwise(accumulate(block, compute_next_row, initial=checkpoint))
        for index, (prev_row, row) in reversed(
            list(zip(block, row_pairs, strict=True))
        ):
            if (row & remaining_mask).bit_count() < (
                prev_row & remaining_mask
            ).bit_count():
                lcs_indices.add(index)
                remaining_mask = (
                    1 << (get_match_mask(left[index]) & remaining_mask).bit_length() - 1
                ) - 1
    return lcs_indices


def _build_bitmask(sorted_indices: Sequence[int]) -> int:
    bits = bytearray(sorted_indices[-1] // 8 + 1)
    for index in sorted_indices:
        bits[index // 8] |= 1 << index % 8
    return int.from_bytes(bits, "little")
