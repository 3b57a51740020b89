"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last return ``DOCUMENT_COLUMNS``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.decontamination import find_benchmark_passages
from tabwright.llm.jaccard_join import deduplicate_texts
from tabwright.llm.jobs import pack_with_default_tokenizer, score_quality
from tabwright.llm.line_dedup import remove_similar_lines
from tabwright.sources.tables import read_table
from tabwright.storage import resolve_output_folder, table_once

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, all documents are kept."""
    scored_df = score_quality(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "labels")
    )
    return scored_df.where("predicted = 1").select(DOCUMENT_COLUMNS)


def drop_similar_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents that become blank as a result.

    Documents that were already null or blank are kept.
    """
    cleaned_df = remove_similar_lines(docs.select(DOCUMENT_COLUMNS))
    filtered_df = cleaned_df.where(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    )
    return filtered_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    Identical rows are deduplicated too. Documents without words are not clustered and are all kept.
    """
    return deduplicate_texts(docs.select(DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty documents are kept."""
    flagged_df = find_benchmark_passages(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.where(~F.col("contaminated")).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk with its token IDs and position."""
    return pack_with_default_tokenizer(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_similar_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, saving each result, and return the packed chunks.

    Rerunning with the same ``output_dir`` resumes an interrupted run after its last completed stage.
    """
    output_folder = resolve_output_folder(spark, output_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = table_once(
            spark, output_folder, name, partial(stage, spark, docs, sf_dir)
        )
    return docs
