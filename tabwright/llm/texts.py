"""Expose Arrow text batches as NumPy arrays, so tasks never loop over bytes or words in Python."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds memory use: intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 2**21


def build_byte_class_table(*groups: bytes) -> bytes:
    """Build a lookup table mapping each byte to its 1-based group index, or 0 if it is in no group."""
    return bytes(
        next((class_id for class_id, group in enumerate(groups, 1) if byte in group), 0)
        for byte in range(256)
    )


LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
DIGITS = string.digits.encode()
ALPHANUMERIC = build_byte_class_table(LETTERS + DIGITS)
NON_SPACE = build_byte_class_table(
    bytes(range(256)).translate(None, string.whitespace.encode())
)


class Words(NamedTuple):
    """The words in a batch of texts. Text ``i`` contains the words from ``offsets[i]`` to ``offsets[i + 1]``."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Texts(NamedTuple):
    """A batch of texts in one UTF-8 buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> Texts:
        """Build a batch from a string or binary array, treating nulls as empty."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            data[offsets[0] : offsets[-1]].to_pybytes() if data else b"",
            offsets - offsets[0],
        )

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    def codes(self, table: bytes | None = None) -> np.ndarray:
        """Return the bytes as a uint8 array, optionally mapped through a lookup table."""
        return np.frombuffer(
            self.data.translate(table) if table else self.data, np.uint8
        )

    def lower(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def characters_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets."""
        return byte_offsets - np.searchsorted(
            np.flatnonzero(self.codes() & 0xC0 == 0x80), byte_offsets
        )

    def words(self, class_table: bytes) -> Words:
        """Split the texts into runs of bytes with the same nonzero class; see ``build_byte_class_table``."""
        class_ids = self.codes(class_table)
        is_boundary = np.ones(len(class_ids) + 1, bool)
        is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(class_ids[boundaries[:-1]])
        starts = boundaries[word_runs]
        values = binary_array(self.data, boundaries).take(word_runs)
        return Words(
            values,
            starts,
            boundaries[word_runs + 1],
            np.searchsorted(starts, self.offsets),
        )


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from a buffer and byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hashes(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value, hashing each distinct value only once."""
    encoded = values.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous groups to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def find_in_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices whose total size, excluding the last item, is below ``limit``."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
        )
    ]


def iter_text_chunks(array: pa.Array) -> Iterator[tuple[slice, Texts]]:
    """Yield the row slice and texts of each chunk of about ``CHUNK_BYTES``, never splitting a text."""
    sizes = pc.binary_length(array).fill_null(0).to_numpy()
    for rows in slice_by_size(sizes, CHUNK_BYTES):
        yield rows, Texts.of(array[rows])


def text_udf(func: Callable[..., pa.Array], result_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each chunk of its first column and the matching rows of the others."""

    def apply(*columns: pa.Array) -> pa.Array:
        text_array, *others = columns
        return pa.concat_arrays(
            [
                func(texts, *(other[rows] for other in others))
                for rows, texts in iter_text_chunks(text_array)
            ]
        )

    return F.arrow_udf(apply, result_type)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
