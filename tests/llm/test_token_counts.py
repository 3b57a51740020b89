"""Tests that incrementally updated token counts match a full re-encode of the text."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabwright.frames import local_frame
from tabwright.llm.texts import Texts
from tabwright.llm.token_counts import EDITS_TYPE, LEAF_BYTES, apply_edits, count_tokens
from tabwright.llm.tokenizer import PieceEncoder, resolve_tokenizer_path
from tests.helpers import index_rows_by_key, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    with_conflicting_columns,
    words,
)

TOKENIZER_PATH = resolve_tokenizer_path("byte_bpe_50k.json")
TEXT_FRAGMENTS = [
    *" \n\t,.'s7Aé漢🙂Σ\u00a0\u0085\u2003\u3000 \u0301\x1c",
    " ",
    "  ",
    "the",
    "'re",
    "<|endoftext|>",
]
SCHEMA = f"doc_id bigint, text string, edits {EDITS_TYPE}"


def edited(text: str | None, edits: list | None) -> str:
    text = text or ""
    for edit in edits or ():
        if edit and edit[0] is not None:
            start = max(edit[0], 0)
            end = max(edit[0] + max(edit[1] or 0, 0), 0)
            text = text[:start] + (edit[2] or "") + text[end:]
    return text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piece_encoder_matches_full_text_encoding(spark, name):
    encoder = PieceEncoder(spark, resolve_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)
            | st.text(max_size=8),
            max_size=4,
        )
    )
    def assert_token_ids_match(texts):
        expected = [
            token
            for text in texts
            for token in tokenizer.encode(text, add_special_tokens=False).ids
        ]
        assert (
            encoder.encode(Texts.of(pa.array(texts, pa.string()))).ids.tolist()
            == expected
        )

    assert_token_ids_match()


def test_piece_encoder_rejects_tokenizer_with_prefix_space(spark, tmp_path):
    config = json.loads(Path(TOKENIZER_PATH).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="cannot be encoded in pieces"):
        PieceEncoder(spark, str(tmp_path / "other.json"))


def test_apply_edits_updates_token_counts_and_subtree_sums(spark):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)

    def random_text(*sizes: int) -> str:
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice(sizes)))

    def random_edits(text_length: int) -> list:
        starts = [
            rng.choice([rng.randint(-3, text_length + 3), 0, text_length])
            for _ in range(rng.randrange(12))
        ]
        return [
            (start, rng.choice([0, 0, 1, 5, 300]), random_text(0, 1, 3, 400))
            for start in starts
        ]

    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 5000,
        " " * 5000,
        *(random_text(5, 100, 900) for _ in range(300)),
    ]
    rows = [
        (doc_id, text, random_edits(len(text or "")))
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        (None, "a b", None),
        *[
            (
                -1,
                "a b c",
                [None, (None, 1, "x"), (1, None, None), (2, -4, "y"), (0, 99, "")],
            )
        ]
        * 2,
    ]
    counted_df = count_tokens(
        with_conflicting_columns(
            local_frame(spark, rows, SCHEMA), "N_TOKENS", "token_tree"
        ),
        TOKENIZER_PATH,
    )
    result_df = apply_edits(
        counted_df.withColumn("before", F.col("n_tokens")), TOKENIZER_PATH
    )
    assert "Exchange" not in physical_plan(result_df)
    result_rows = result_df.collect()
    assert conflicting_columns_preserved(result_rows)
    single_pass_rows = apply_edits(
        with_conflicting_columns(local_frame(spark, rows, SCHEMA), "token_tree"),
        TOKENIZER_PATH,
    ).collect()
    assert [(row.n_tokens_before, row.token_tree) for row in single_pass_rows] == [
        (row.before, row.token_tree) for row in result_rows
    ]
    for (doc_id, original, edits), row in zip(rows, result_rows, strict=True):
        assert (row.doc_id, row.text) == (doc_id, edited(original, edits))
        assert [row.before, row.n_tokens] == [
            len(tokenizer.encode(text or "").ids) for text in (original, row.text)
        ]
        assert row.token_tree.chars[1] == len(row.text)
        for sums in row.token_tree:
            assert all(
                sums[node] == sums[2 * node] + sums[2 * node + 1]
                for node in range(1, len(sums) // 2)
            )


def test_small_edit_to_stored_long_text_reencodes_incrementally(spark, tmp_path):
    text = " ".join(words(random.Random(2), 100_000))
    rows = [(doc_id, text, [(300_000, 3, "new words")]) for doc_id in range(2)]
    count_tokens(local_frame(spark, rows, SCHEMA), TOKENIZER_PATH).write.parquet(
        str(tmp_path / "counted")
    )
    stored_df = spark.read.parquet(str(tmp_path / "counted"))
    result = index_rows_by_key(
        apply_edits(
            stored_df.withColumn(
                "token_tree", F.expr("IF(doc_id = 0, token_tree, NULL)")
            ),
            TOKENIZER_PATH,
        ),
        "doc_id",
    )
    expected = len(
        Tokenizer.from_file(TOKENIZER_PATH).encode(edited(text, rows[0][2])).ids
    )
    assert result[0].n_tokens == result[1].n_tokens == expected
    assert result[0].n_reencoded < 3 * LEAF_BYTES


def test_empty_input_returns_no_rows(spark):
    assert (
        apply_edits(
            count_tokens(local_frame(spark, [], SCHEMA), TOKENIZER_PATH), TOKENIZER_PATH
        ).collect()
        == []
    )
