"""Pack pattern counts into bundles: rows that each store a few thousand patterns.

Ensembles read the same patterns once per tree or pass. A bundle stores ``flags`` as a bit-packed
pattern-by-indicator matrix and each count as an array, so these copies are cheap to store, shuffle and read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from tabwright.learning.pattern_arrays import indicator_matrix, point_array

# Maximum matrix size (patterns x indicators) per bundle.
MAX_BUNDLE_CELLS = 2**21


def iter_trial_chunks(
    batches: Iterable[pa.RecordBatch], indicators: Sequence[Sequence[int]]
) -> Iterator[tuple]:
    """Split batches with ``trial`` and ``pattern`` columns into per-trial chunks that fit in a bundle.

    Yields ``(trial, rows, matrix)`` tuples, where the matrix columns are ``indicators[trial]``.
    """
    chunk_size = max(MAX_BUNDLE_CELLS // max(*map(len, indicators), 1), 1)
    for chunk in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        trial_ids = chunk["trial"].to_numpy()
        for trial_id in np.unique(trial_ids).tolist():
            trial_rows = chunk.filter(trial_ids == trial_id)
            yield trial_id, trial_rows, indicator_matrix(
                trial_rows["pattern"], indicators[trial_id]
            )


def pack_bundle(
    matrix: np.ndarray, **fields: np.ndarray | np.generic
) -> pa.RecordBatch:
    """Build a single-row batch of the scalar and array ``fields``, followed by the bit-packed matrix as ``flags``."""
    columns = {
        name: point_array(value[None]) if value.ndim else value[None]
        for name, value in fields.items()
    }
    return pa.record_batch(
        {**columns, "flags": [np.packbits(matrix, axis=1).tobytes()]}
    )


def unpack_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each bundle as a dict, with list fields converted to NumPy arrays."""
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            values = (
                (
                    field.values.to_numpy()
                    if isinstance(field, pa.ListScalar)
                    else field.as_py()
                )
                for field in row
            )
            yield dict(zip(batch.schema.names, values, strict=True))


def unpack_flag_matrix(flags: bytes, n_indicators: int) -> np.ndarray:
    """Decode the ``flags`` of one or more concatenated bundles into a boolean matrix."""
    width = max(n_indicators, 1)
    return np.unpackbits(
        np.frombuffer(flags, np.uint8).reshape(-1, (width + 7) // 8),
        axis=1,
        count=width,
    ).view(bool)
