"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document stores a segment tree. A leaf holds the character and token counts of a run of pre-tokens,
and an internal node holds the sums of its subtree. An edit locates the affected leaves by descending
the character sums; only those leaves are re-encoded, and only their ancestors are updated.
"""

from __future__ import annotations

from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.frames import column
from tabwright.llm.rows import text_of, unwrap_rows, wrap_rows
from tabwright.llm.texts import Texts, run_offsets, struct_array, text_udf
from tabwright.llm.tokenizer import PieceEncoder

LEAF_BYTES = 128

EDITS_TYPE = "array<struct<start: bigint, length: bigint, replacement: string>>"
TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"
_EDITED_TYPE = (
    f"struct<text: string, tree: {TREE_TYPE}, n_before: bigint, n_reencoded: bigint>"
)

Leaves = tuple[list[int], list[int]]


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` and the ``token_tree`` required by ``apply_edits``. Null or empty text has 0 tokens.

    Rows are processed independently, so there is no shuffle and null or duplicate ids have no effect.
    """
    encoder = PieceEncoder(docs.sparkSession, tokenizer_path)
    tree_udf = text_udf(
        lambda texts: _tree_array(
            [_SegmentTree.of(*leaves) for leaves in _build_leaves(encoder, texts)]
        ),
        TREE_TYPE,
    )
    tree = F.col("tree")
    counted_df = wrap_rows(docs, tree_udf(text_of(text_col)).alias("tree"))
    return unwrap_rows(
        counted_df, {"n_tokens": tree["tokens"][1].cast("bigint"), "token_tree": tree}
    )


def apply_edits(
    docs: DataFrame,
    tokenizer_path: str,
    edits_col: str = "edits",
    text_col: str = "text",
) -> DataFrame:
    """Edit documents counted with the same tokenizer, and update their text, ``token_tree`` and ``n_tokens``.

    ``edits_col`` has type ``EDITS_TYPE``. Each edit replaces ``length`` code points from ``start``, a 0-based
    offset into the text produced by the preceding edits. ``n_tokens_before`` is the token count before
    editing, and ``n_reencoded`` is the number of re-encoded characters.

    Ranges are clamped to the text. A null length is treated as 0 and a null replacement or text as empty.
    Null edits and edits with a null start are skipped. Rows or DataFrames without a ``token_tree`` are
    fully tokenized first.
    """
    encoder = PieceEncoder(docs.sparkSession, tokenizer_path)
    has_trees = ("token_tree", TREE_TYPE.replace(" ", "")) in docs.dtypes
    tree = F.col("token_tree") if has_trees else F.lit(None).cast(TREE_TYPE)
    edit_udf = text_udf(partial(_apply_edit_batch, encoder), _EDITED_TYPE)
    result = edit_udf(text_of(text_col), tree, column(edits_col).cast(EDITS_TYPE))
    output_cols = {
        text_col: F.col("edited.text"),
        "n_tokens": F.col("edited.tree.tokens")[1].cast("bigint"),
        "token_tree": F.col("edited.tree"),
        "n_tokens_before": F.col("edited.n_before"),
        "n_reencoded": F.col("edited.n_reencoded"),
    }
    return unwrap_rows(wrap_rows(docs, result.alias("edited")), output_cols)


class _SegmentTree:
    """Array-backed segment tree of character and token counts.

    Node 1 is the root, node ``i`` has children ``2 * i`` and ``2 * i + 1``, and leaves fill the second half.
    """

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of(cls, chars: list[int], tokens: list[int]) -> _SegmentTree:
        n_leaves = 1 << max(len(chars) - 1, 0).bit_length()
        tree = cls([0] * 2 * n_leaves, [0] * 2 * n_leaves)
        tree.replace(n_leaves, 2 * n_leaves - 1, chars, tokens)
        return tree

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Clamp ``position`` to the text and return the leaf containing it and that leaf's start offset."""
        position = max(min(position, self.chars[1] - 1), 0)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if start + self.chars[node] <= position:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> None:
        """Replace the leaves from ``first`` to ``last``, inclusive, and update their ancestors."""
        capacity = last - first + 1
        n_leaves = len(self.chars) // 2
        if len(chars) > capacity and sum(chars[capacity - 1 :]) <= 2 * LEAF_BYTES:
            chars, tokens = (
                [*counts[: capacity - 1], sum(counts[capacity - 1 :])]
                for counts in (chars, tokens)
            )
        if len(chars) > capacity:
            # Rebuild the tree to fit a long insertion, reusing the counts of the unaffected leaves.
            chars = np.array(
                self.chars[n_leaves:first] + chars + self.chars[last + 1 :]
            )
            tokens = np.array(
                self.tokens[n_leaves:first] + tokens + self.tokens[last + 1 :]
            )
            rebuilt = _SegmentTree.of(
                chars[chars > 0].tolist(), tokens[chars > 0].tolist()
            )
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
            return
        padding = [0] * (capacity - len(chars))
        self.chars[first : last + 1], self.tokens[first : last + 1] = (
            chars + padding,
            tokens + padding,
        )
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


def _build_leaves(encoder: PieceEncoder, texts: Texts) -> list[Leaves]:
    """Encode texts and split each into leaves at the first pre-token boundary after every ``LEAF_BYTES`` bytes."""
    _, boundaries, token_offsets = encoder.encode(texts)
    text_ids = np.searchsorted(texts.offsets, boundaries, "right") - 1
    splits = run_offsets(
        text_ids, (boundaries - texts.offsets[text_ids]) // LEAF_BYTES
    )[:-1]
    chars = np.diff(texts.characters_before(boundaries[splits])).tolist()
    tokens = np.diff(token_offsets[splits]).tolist()
    leaf_offsets = np.searchsorted(boundaries[splits], texts.offsets).tolist()
    return [
        (chars[start:end], tokens[start:end]) for start, end in pairwise(leaf_offsets)
    ]


def _apply_edit_batch(
    encoder: PieceEncoder,
    originals: Texts,
    stored_trees: pa.Array,
    edit_lists: pa.Array,
) -> pa.Array:
    """Apply the first edit of every document, then the second, and so on, to encode the edited regions in batches."""

    def encode_regions(regions: list[str]) -> list[Leaves]:
        return _build_leaves(encoder, Texts.of(pa.array(regions, pa.large_string())))

    texts = [
        originals.data[start:end].decode(errors="replace")
        for start, end in pairwise(originals.offsets.tolist())
    ]
    new_leaves = iter(
        encode_regions(list(compress(texts, stored_trees.is_null().to_pylist())))
    )
    sums = zip(
        *(field.to_numpy(zero_copy_only=False) for field in stored_trees.flatten()),
        strict=True,
    )
    trees = [
        (
            _SegmentTree.of(*next(new_leaves))
            if chars is None
            else _SegmentTree(chars.tolist(), tokens.tolist())
        )
        for chars, tokens in sums
    ]
    n_tokens_before = np.array([tree.tokens[1] for tree in trees])
    edits = [
        [edit for edit in row_edits or () if edit and edit["start"] is not None]
        for row_edits in edit_lists.to_pylist()
    ]
    n_reencoded, active_rows = np.zeros(len(texts), np.int64), range(len(texts))
    for edit_index in range(max(map(len, edits))):
        active_rows = [row for row in active_rows if edit_index < len(edits[row])]
        leaf_ranges, regions = [], []
        for row in active_rows:
            texts[row], first_leaf, last_leaf, region = _splice(
                texts[row], trees[row], **edits[row][edit_index]
            )
            leaf_ranges.append((first_leaf, last_leaf))
            regions.append(region)
        for row, leaf_range, leaves in zip(
            active_rows, leaf_ranges, encode_regions(regions), strict=True
        ):
            trees[row].replace(*leaf_range, *leaves)
        n_reencoded[active_rows] += list(map(len, regions))
    edited_texts = pa.array(texts, pa.string())
    return struct_array(
        text=edited_texts,
        tree=_tree_array(trees),
        n_before=n_tokens_before,
        n_reencoded=n_reencoded,
    )


def _splice(
    text: str,
    tree: _SegmentTree,
    start: int,
    length: int | None,
    replacement: str | None,
) -> tuple[str, int, int, str]:
    """Return the edited text, the first and last affected leaves, and the new text of that leaf range.

    A boundary depends on the character on each side, so the region extends one character beyond the edit.
    """
    start, end = (
        min(max(position, 0), len(text))
        for position in (start, start + max(length or 0, 0))
    )
    (first_leaf, region_start), (last_leaf, region_end) = tree.leaf_at(
        start - 1
    ), tree.leaf_at(end)
    region_end += tree.chars[last_leaf]
    region = text[region_start:start] + (replacement or "") + text[end:region_end]
    return (
        text[:region_start] + region + text[region_end:],
        first_leaf,
        last_leaf,
        region,
    )


def _tree_array(trees: list[_SegmentTree]) -> pa.Array:
    list_type = pa.list_(pa.int32())
    return struct_array(
        chars=pa.array([tree.chars for tree in trees], list_type),
        tokens=pa.array([tree.tokens for tree in trees], list_type),
    )
