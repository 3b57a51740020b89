"""Group vectors that point almost the same way.

Vectors that share a substring of their binary codes are candidates, and the cosine of the original
vectors decides. A link is therefore never false, and few are missed.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.frames import column
from tabwright.llm.binary_codes import BinaryEncoder, fit_binary_encoder
from tabwright.llm.links import TILE_SIDE, link_groups, with_components
from tabwright.llm.rows import NULL_ID_SENTINEL, non_null_id, unwrap_rows, wrap_rows
from tabwright.llm.scratch import ScratchStore
from tabwright.llm.training import collect_sample

SAMPLE_SIZE = 10_000


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = None,
    recall: float = 0.99,
    sample_size: int = SAMPLE_SIZE,
    tile_side: int = TILE_SIDE,
    seed: int = 0,
) -> DataFrame:
    """Link vectors of equal length and group whose cosine, in double precision, is at least ``min_cosine``.

    The result adds ``n_links``, the other rows linked directly; ``component_id``, the smallest id
    reachable; and ``kept``, which marks the rows with that id. The codes are fitted on at most
    ``sample_size`` distinct vectors so as to find the share ``recall`` of the pairs right at the
    threshold, and more of the closer ones. Every vector is indexed, and equal vectors are always linked.

    A row links with nothing if its group is null, or its vector is null, empty or zero, or holds a null
    or non-finite value. Repeated rows link with each other. A row without an id is kept only if its
    component has no id at all.
    """
    if not (0 < min_cosine <= 1 and 0 < recall <= 1):
        raise ValueError(
            f"The cosine and the recall must be above 0 and at most 1: {min_cosine}, {recall}"
        )
    vector = column(vector_col).cast("array<double>")
    group = column(group_col) if group_col else F.lit(0)
    rows = wrap_rows(
        embeddings,
        non_null_id(id_col).alias("id"),
        group.alias("group"),
        vector.alias("vector"),
        F.sha2(
            F.to_json(F.struct(group.alias("group"), vector.alias("vector"))), 256
        ).alias("digest"),
    )
    scratch = ScratchStore(embeddings.sparkSession, "near-vectors")
    distinct = rows.where(
        F.col("group").isNotNull() & _is_finite_nonzero(F.col("vector"))
    ).groupBy("digest")
    summary = [F.min("id").alias("id"), F.count("*").alias("copies")]
    distinct = distinct.agg(
        *summary, *[F.first(name).alias(name) for name in ("group", "vector")]
    )
    distinct = scratch.store(
        distinct.withColumns(
            {"key": F.monotonically_increasing_id(), "size": F.size("vector")}
        )
    )

    n_distinct, n_dimensions = distinct.agg(F.count("*"), F.max("size")).first()
    sampled = collect_sample(distinct.select("vector"), sample_size, seed, "vector")[
        "vector"
    ].combine_chunks()
    sampled = (
        _normalise_vectors(sampled, n_dimensions)
        if len(sampled)
        else np.eye(1, n_dimensions or 1)
    )
    coder = fit_binary_encoder(sampled, max(n_distinct, 1), min_cosine, recall, seed)
    coded = scratch.store_last(
        distinct.withColumn("substrings", _encode_substrings(coder, F.col("vector")))
    )

    entry = F.posexplode("substrings").alias("table", "substring")
    members = coded.select(
        "key", "group", "size", entry, F.lit(False).alias("is_guest")
    )
    items = coded.select("key", "id", "copies", "vector", "substrings")
    bucket = ["group", "size", "table", "substring"]
    links = link_groups(
        members,
        bucket,
        items,
        partial(_verify_candidates, min_cosine),
        scratch,
        tile_side,
    )
    classes = with_components(coded, links).where("n_links > 0")
    classes = scratch.store_last(classes.select("digest", "n_links", "component_id"))

    component = F.coalesce("component_id", "id")
    results = {
        "n_links": F.coalesce("n_links", F.lit(0)),
        "component_id": F.nullif(component, F.lit(NULL_ID_SENTINEL)),
        "kept": component == F.col("id"),
    }
    return unwrap_rows(rows.join(classes, "digest", "left"), results)


def _is_finite_nonzero(vector: Column) -> Column:
    """NaN is the largest of all values, so it fails the test for infinity as well."""
    largest = F.greatest(F.array_max(vector), -F.array_min(vector))
    return (
        (F.size(F.array_compact(vector)) == F.size(vector))
        & (largest > 0)
        & (largest < math.inf)
    )


def _normalise_vectors(vectors: pa.Array, n_dimensions: int) -> np.ndarray:
    """The vectors at length 1, with zeros after the end of those that are shorter."""
    matrix = np.zeros((len(vectors), n_dimensions))
    matrix[np.arange(n_dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _encode_substrings(coder: BinaryEncoder, vector: Column) -> Column:
    def encode(vectors: pa.Array) -> pa.Array:
        keys = coder.substrings(_normalise_vectors(vectors, len(coder.centre)))
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    return F.arrow_udf(encode, "array<bigint>")(vector)


def _verify_candidates(
    min_cosine: float, left: pa.Table, right: pa.Table
) -> np.ndarray:
    """Which candidates are close enough. A pair counts only in the first table in which it meets."""
    size = left["size"][0].as_py()
    table = left["table"][0].as_py()
    one, other = (
        _normalise_vectors(side["vector"].combine_chunks(), size)
        for side in (left, right)
    )
    is_linked = one @ other.T >= min_cosine
    one, other = (
        side["substrings"].combine_chunks().flatten().to_numpy().reshape(len(side), -1)
        for side in (left, right)
    )
    for earlier in range(table):
        is_linked &= one[:, earlier, None] != other[:, earlier]
    return is_linked
