"""Predefined jobs on the ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.decontamination import find_benchmark_passages
from tabwright.llm.embedding_dedup import near_duplicate_vectors
from tabwright.llm.jaccard_join import near_duplicate_texts
from tabwright.llm.line_dedup import remove_similar_lines
from tabwright.llm.packing import pack_documents
from tabwright.llm.page_text import extract_main_text
from tabwright.llm.quality import fit_quality_model
from tabwright.llm.repeats import remove_repeats
from tabwright.llm.tokenizer import resolve_tokenizer_path
from tabwright.llm.toxicity import fit_toxicity_model
from tabwright.operators.lookup import join_lookup
from tabwright.sources.tables import read_table

PACKING_TOKENIZER = "word_bpe_49k.json"
SEPARATOR_ID = 1


class Holdout(NamedTuple):
    """A fold of documents whose labels are excluded from training, selected by a checksum of the document id."""

    n_folds: int
    fold: int

    def contains(self) -> Column:
        return (F.crc32(F.col("doc_id").cast("string")) % self.n_folds).eqNullSafe(
            self.fold
        )


QUALITY_HOLDOUT = Holdout(n_folds=3, fold=1)
TOXICITY_HOLDOUT = Holdout(n_folds=5, fold=0)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines whose token set has a Jaccard similarity of 80% or more with an earlier line's."""
    return remove_similar_lines(_texts(spark, sf_dir))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by ten-word benchmark passages, and hash the matched item ids."""
    matches = find_benchmark_passages(
        _texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    n_items = F.size("item_ids").cast("bigint")
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        digest.alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. Training excludes ``held_out`` labels."""
    scored = score_quality(_texts(spark, sf_dir), read_table(spark, sf_dir, "labels"))
    return scored.select(
        "doc_id", QUALITY_HOLDOUT.contains().alias("held_out"), "score", "predicted"
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster vectors within each label at a cosine similarity of 0.98 or more, and flag one to keep per cluster."""
    components = near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), group_col="label"
    )
    return components.select("vec_id", "n_links", "component_id", "kept")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic. Training excludes ``held_out`` labels and texts.

    Documents labelled toxic are the positive examples. The other labels only contribute to the class prior.
    """
    docs = _texts(spark, sf_dir)
    is_held_out = TOXICITY_HOLDOUT.contains()
    labels = read_table(spark, sf_dir, "labels").where(
        ~is_held_out & F.col("toxic").isin(0, 1)
    )
    (prior,) = labels.agg(F.avg("toxic")).first()
    positives = join_lookup(
        docs, labels.where("toxic = 1").select("doc_id"), ["doc_id"], "semi"
    )
    scored = fit_toxicity_model(
        positives, docs.where(~is_held_out), prior or 0.0
    ).transform(docs)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each web page's main text, and count the lines removed by comparison with its nearest page."""
    pages = extract_main_text(read_table(spark, sf_dir, "pages"), keep_html=False)
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return pages.select(
        "page_id", "url", "text", n_chars, "partner_path", "n_shared_lines"
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_with_default_tokenizer(_texts(spark, sf_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's component and link count, at 75% Jaccard similarity over five-word shingles."""
    return near_duplicate_texts(_texts(spark, sf_dir)).drop("text")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte passages, and hash the remaining text."""
    cleaned = remove_repeats(_texts(spark, sf_dir))
    n_spans = F.size("spans").cast("bigint")
    digest = F.sha2("kept", 256)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a quality classifier on the documents and their non-holdout labels, then score every document."""
    return fit_quality_model(docs, labels.where(~QUALITY_HOLDOUT.contains())).transform(
        docs
    )


def pack_with_default_tokenizer(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with the default tokenizer and separator."""
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), SEPARATOR_ID
    )


def _texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")
