"""Encode texts with a BPE tokenizer, running it only once for each distinct word.

A BPE tokenizer never merges across pre-token boundaries. Texts are split at positions that are
boundaries regardless of the wider context, and the token ids of each piece are cached.
"""

from __future__ import annotations

import os
import string
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tabwright.llm.texts import DIGITS, Texts, binary_array, build_byte_class_table

# Limit the cache to about 100 MB per worker.
MAX_CACHED_PIECES = 690_000
MAX_CACHED_LENGTH = 48

_PIECE_BATCH_SIZE = 512
_SPACE = 1
_STOP = 2
_ALPHANUMERIC = 3
_CONTROL = 4
_BYTE_CLASSES = build_byte_class_table(
    b" \n", b",.", string.ascii_letters.encode() + DIGITS, bytes(range(32))
)
_PROBE_TEXT = "It's 12, 3.5  Été.\n\nA\u00a0 b\t c, (d) \ne 漢字 f..."


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer definition in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class EncodedTexts(NamedTuple):
    """A batch's token ``ids``, with piece boundaries as byte offsets (``borders``) and token offsets (``ids_before``)."""

    ids: np.ndarray
    borders: np.ndarray
    ids_before: np.ndarray


class PieceEncoder:
    """A broadcast tokenizer for use in Spark tasks. Only the driver needs access to the tokenizer file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(definition)
        self.n_ids = tokenizer.get_vocab_size()
        piecewise_ids = _encode(tokenizer, {}, Texts.of(pa.array([_PROBE_TEXT]))).ids
        if (
            piecewise_ids.tolist()
            != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                f"The tokenizer in {path} merges across words, so texts cannot be encoded in pieces"
            )
        # Workers reuse broadcast values across tasks, so the tokenizer and cache added by ``encode`` persist too.
        self._state = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: Texts) -> EncodedTexts:
        """Return the same token ids as encoding each text in full, without adding special tokens."""
        state = self._state.value
        if "tokenizer" not in state:
            state.update(tokenizer=_load_tokenizer(state["definition"]), cache={})
        return _encode(state["tokenizer"], state["cache"], texts)


def find_piece_boundaries(texts: Texts) -> np.ndarray:
    """Return the byte offsets where whitespace starts, a comma or period follows a word, or a text starts or ends."""
    codes = texts.codes()
    class_ids = texts.codes(_BYTE_CLASSES)
    prev_class = class_ids[:-1]
    next_class = class_ids[1:]
    is_boundary = np.ones(len(codes) + 1, bool)
    is_boundary[1:-1] = (
        (next_class == _SPACE) & (prev_class != _SPACE) & (prev_class != _CONTROL)
    )
    # Non-ASCII whitespace starts with one of the UTF-8 lead bytes C2, E1, E2 or E3.
    is_boundary[2:] &= codes[:-1] != 0xC2
    is_boundary[3:] &= (codes[:-2] < 0xE1) | (codes[:-2] > 0xE3)
    is_boundary[1:-1] |= (next_class == _STOP) & (prev_class == _ALPHANUMERIC)
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(
    tokenizer: Tokenizer, cache: dict[bytes, bytes], texts: Texts
) -> EncodedTexts:
    boundaries = find_piece_boundaries(texts)
    pieces = binary_array(texts.data, boundaries).dictionary_encode()
    distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
    encoded_pieces = list(map(cache.get, distinct_pieces))
    cache_misses = [index for index, ids in enumerate(encoded_pieces) if ids is None]
    for batch_start in range(0, len(cache_misses), _PIECE_BATCH_SIZE):
        batch_indices = cache_misses[batch_start : batch_start + _PIECE_BATCH_SIZE]
        words = [
            piece.decode(errors="replace") for piece in distinct_pieces[batch_indices]
        ]
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32).tobytes()
        byte_offsets = (
            4 * np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        ).tolist()
        for index, start, end in zip(
            batch_indices, byte_offsets, byte_offsets[1:], strict=False
        ):
            encoded_pieces[index] = ids[start:end]
            if (
                len(cache) < MAX_CACHED_PIECES
                and len(distinct_pieces[index]) <= MAX_CACHED_LENGTH
            ):
                cache[distinct_pieces[index]] = encoded_pieces[index]
    packed_ids = Texts.of(
        pa.array(encoded_pieces, pa.large_binary()).take(pieces.indices)
    )
    return EncodedTexts(
        np.frombuffer(packed_ids.data, np.uint32), boundaries, packed_ids.offsets // 4
    )
