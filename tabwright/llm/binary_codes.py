"""Encode vectors as binary codes by iterative quantisation, split into substrings for multi-index hashing.

Based on Gong and Lazebnik (2011), "Iterative quantization", and Norouzi et al. (2012), "Fast search in
Hamming space with multi-index hashing": codes within a small Hamming distance match on at least one substring.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

MAX_CODE_BITS = 256
MAX_TABLES = 128

_N_ITERATIONS = 20
_N_PROBES = 4_000

# Extra hash key bits beyond log2 of the vector count, to keep random collisions rare.
_SPARE_BITS = 4
_MAX_SUBSTRING_BITS = 62


class BinaryEncoder(NamedTuple):
    """Encodes one bit per ``projection`` column. Each group of ``width`` consecutive bits keys one hash table."""

    centre: np.ndarray
    projection: np.ndarray
    width: int

    def substrings(self, vectors: np.ndarray) -> np.ndarray:
        """Return the hash key of each vector for each table."""
        bits = (vectors - self.centre) @ self.projection > 0
        return bits.reshape(len(vectors), -1, self.width) @ (1 << np.arange(self.width))


def fit_binary_encoder(
    vectors: np.ndarray, n_indexed: int, min_cosine: float, recall: float, seed: int
) -> BinaryEncoder:
    """Fit an encoder on a sample of unit vectors, with enough hash tables to reach the target recall.

    Recall is measured on the worst case: sampled vectors paired with copies rotated to a cosine similarity
    of exactly ``min_cosine``. The code is extended with another rotation when the tables need more bits,
    and substrings are shortened if even ``MAX_TABLES`` tables miss the target.
    """
    rng = np.random.default_rng(seed)
    centre = vectors.mean(axis=0)
    centred = vectors - centre
    pca_axes = np.linalg.eigh(centred.T @ centred)[1][:, -MAX_CODE_BITS:]
    probes = vectors[rng.integers(len(vectors), size=_N_PROBES)]
    neighbours = _perturb_vectors(probes, min_cosine, rng)

    projection = np.empty((len(centre), 0))
    for width in range(
        min(math.ceil(math.log2(n_indexed)) + _SPARE_BITS, _MAX_SUBSTRING_BITS), 0, -1
    ):
        is_matched = np.zeros(_N_PROBES, bool)
        for n_bits in range(width, width * MAX_TABLES + 1, width):
            while projection.shape[1] < n_bits:
                projection = np.hstack(
                    [projection, pca_axes @ learn_rotation(centred @ pca_axes, rng)]
                )
            table_encoder = BinaryEncoder(
                centre, projection[:, n_bits - width : n_bits], width
            )
            is_matched |= (
                table_encoder.substrings(probes) == table_encoder.substrings(neighbours)
            ).ravel()
            if is_matched.mean() >= recall:
                return BinaryEncoder(centre, projection[:, :n_bits], width)
    raise ValueError(
        f"No index of {MAX_TABLES} tables reaches a recall of {recall} at a cosine of {min_cosine}"
    )


def learn_rotation(
    vectors: np.ndarray, rng: np.random.Generator, n_iterations: int = _N_ITERATIONS
) -> np.ndarray:
    """Learn a rotation that reduces the binary quantisation error of centred vectors, initialised randomly."""
    rotation = np.linalg.qr(rng.normal(size=(vectors.shape[1],) * 2))[0]
    for _ in range(n_iterations):
        # The regularisation term preserves the rotation in directions that the sample does not span.
        u, _, vt = np.linalg.svd(
            vectors.T @ np.sign(vectors @ rotation) + 1e-6 * rotation
        )
        rotation = u @ vt
    return rotation


def _perturb_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal
