"""Split texts into overlapping fragments so that identical windows always fall in fragments with the same anchor.

The anchor of a window is its minimizer, the hash of its smallest q-gram (Roberts et al. 2004). A
fragment is a run of consecutive windows that share an anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tabwright.llm.texts import (
    Texts,
    sizes_to_offsets,
    offsets_to_group_ids,
    run_offsets,
)

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOW_BATCH_SIZE = 2**15


class Fragments(NamedTuple):
    """``starts`` are offsets into the concatenated texts. Only periodic fragments can contain duplicate windows."""

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    is_periodic: np.ndarray


class FragmentExtractor:
    """Extracts fragments using windows of ``window`` bytes and q-grams of ``q`` bytes."""

    def __init__(self, window: int, q: int) -> None:
        self.window = window
        self.q = q
        self.n_choices = window - q + 1
        n_bytes = _WINDOW_BATCH_SIZE + window
        self._powers = np.cumprod(np.full(n_bytes, _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(n_bytes, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._positions = np.arange(n_bytes, dtype=np.uint64)
        self._position_mask = np.uint64(2 ** n_bytes.bit_length() - 1)

    def cut(self, texts: Texts) -> Iterator[Fragments]:
        """Yield batches of fragments. Every window contained in a single text belongs to exactly one fragment."""
        codes = texts.codes()
        for batch_start in range(0, len(codes) - self.window + 1, _WINDOW_BATCH_SIZE):
            bounds, anchors, is_periodic = self._runs(
                codes[batch_start : batch_start + _WINDOW_BATCH_SIZE + self.window - 1]
            )
            bounds += batch_start
            # Split runs at each text's start and after its last window, then drop those that cross a text boundary.
            text_bounds = np.concatenate(
                [texts.offsets, texts.offsets - self.window + 1]
            )
            split_points = np.union1d(
                bounds,
                text_bounds[(text_bounds > bounds[0]) & (text_bounds < bounds[-1])],
            )
            starts, lengths = split_points[:-1], np.diff(split_points) + self.window - 1
            run_ids, text_ids = (
                np.searchsorted(offsets, starts, "right") - 1
                for offsets in (bounds, texts.offsets)
            )
            in_text = starts + lengths <= texts.offsets[text_ids + 1]
            yield Fragments(
                *(
                    arr[in_text]
                    for arr in (
                        text_ids,
                        starts,
                        lengths,
                        anchors[run_ids],
                        is_periodic[run_ids],
                    )
                )
            )

    def _runs(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find runs of at most ``n_choices`` windows that share an anchor. Return the run offsets, their
        anchors, and whether each anchor occurs at multiple positions."""
        prefix_sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self._powers[: len(codes)], out=prefix_sums[1:])
        hashes = (prefix_sums[self.q :] - prefix_sums[: -self.q]) * self._inverses[
            : len(prefix_sums) - self.q
        ]
        minimizers = hashes & ~self._position_mask | self._positions[: len(hashes)]
        span = 1
        while span < self.n_choices:
            step = min(span, self.n_choices - span)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step

        position_runs = run_offsets(minimizers)
        anchors = hashes[minimizers[position_runs[:-1]] & self._position_mask].view(
            np.int64
        )
        anchor_runs = run_offsets(anchors)
        bounds = position_runs[anchor_runs]
        chunk_offsets = sizes_to_offsets(-(-np.diff(bounds) // self.n_choices))
        run_ids = offsets_to_group_ids(chunk_offsets)
        starts = (
            bounds[run_ids]
            + (np.arange(len(run_ids)) - chunk_offsets[run_ids]) * self.n_choices
        )
        return (
            np.append(starts, len(minimizers)),
            anchors[anchor_runs[run_ids]],
            np.diff(anchor_runs)[run_ids] > 1,
        )
