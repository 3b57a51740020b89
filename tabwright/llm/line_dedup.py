"""Remove near-duplicate lines with an exact set-similarity join.

Based on Xiao et al. (2008), "Efficient similarity joins for near duplicate detection". With each line's
tokens sorted by ascending frequency, similar lines must share a token in their prefixes. Candidate pairs
go through length, positional and bitmap filters (Sandes et al. 2020), and the remaining pairs are
verified on their words. The filters have no false negatives, and everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.rows import (
    DOCUMENT_KEY,
    document_key_columns,
    text_of,
    unwrap_rows,
    wrap_rows,
)
from tabwright.llm.scratch import ScratchStore

# Number of hash slots for token counts, which caps the lookup table sent to every task at 1 MB.
# It affects only performance. Use a power of two so that every slot is used.
N_COUNT_SLOTS = 2**20

# When this many lines share a prefix token, they are first compared with only a few early representatives.
LARGE_GROUP_SIZE = 32

_N_WITNESSES = 4
_PAGE_BITS = 10
_LINE_KEY = [*DOCUMENT_KEY, "line_no"]
_TOKEN_SET_KEY = ["size", "set_hash", "set_check"]
_NARROW_BITMAP = ["narrow_0", "narrow_1"]
_WIDE_BITMAP = [f"wide_{i}" for i in range(8)]


def remove_similar_lines(
    docs: DataFrame,
    min_percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_count_slots: int = N_COUNT_SLOTS,
) -> DataFrame:
    """Remove each line whose token set has a Jaccard similarity of ``min_percent`` or more with an earlier line's.

    Lines are split on line feeds, and case-sensitive tokens on spaces, tabs and carriage returns. Earlier means
    in a document with a smaller id or higher up in the same one, even if that line is itself removed. The
    result has the remaining text in ``text_col``, and adds ``n_lines`` and ``n_removed``.

    Blank lines are always kept. Null texts remain null, and both null and empty texts have zero lines.
    Documents that share an id are ordered by text hash. Rows with the same id and text are treated as one
    document and get the same result.
    """
    if not 0 < min_percent <= 100:
        raise ValueError(
            f"The similarity must be above 0% and at most 100%, not {min_percent}%"
        )
    scratch = ScratchStore(docs.sparkSession, "similar-lines")
    key_cols = document_key_columns(id_col, text_col)
    texts = docs.select(*key_cols, text_of(text_col).alias("text"))
    frequency_pages = scratch.store(_build_frequency_pages(texts, n_count_slots))
    lines = scratch.store(
        _build_signatures(
            _build_token_sets(texts), frequency_pages, n_count_slots, min_percent
        )
    )

    # Deduplicate identical token sets before the join, keeping the earliest line.
    earliest = F.min(F.struct("place", "line")).alias("earliest")
    duplicate_sets = (
        lines.groupBy(_TOKEN_SET_KEY)
        .agg(F.count("*").alias("copies"), earliest)
        .where("copies > 1")
    )
    joined = lines.join(
        scratch.store(duplicate_sets).hint("shuffle_hash"), _TOKEN_SET_KEY, "left"
    )
    exact_duplicates = joined.where(F.col("place") != F.col("earliest.place")).select(
        "place.*"
    )
    signatures = joined.where(
        F.isnull("earliest") | (F.col("line") == F.col("earliest.line"))
    )

    candidates = lines.select("line", "place", "size").join(
        scratch.store(_find_candidate_lines(signatures, min_percent)), "line"
    )
    duplicates = exact_duplicates.union(
        _find_duplicate_lines(
            scratch.store(_with_words(candidates, texts)), min_percent, scratch
        )
    )
    by_doc = scratch.store_last(
        duplicates.groupBy(DOCUMENT_KEY).agg(F.collect_set("line_no").alias("removed"))
    )
    return _remove_lines(
        wrap_rows(docs, *key_cols).join(
            by_doc.hint("shuffle_hash"), DOCUMENT_KEY, "left"
        ),
        text_col,
    )


def _split_normalised_lines(text: Column) -> Column:
    """Split a text into lines, replacing tabs and carriage returns with spaces.

    Splitting on a single character avoids the regex engine, and most texts need no replacement.
    """
    normalised = F.replace(
        F.replace(text, F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    return F.split(
        F.when(text.contains("\t") | text.contains("\r"), normalised).otherwise(text),
        "\n",
    )


def _build_frequency_pages(texts: DataFrame, n_slots: int) -> DataFrame:
    """Compute a log-scaled token frequency level for each hash slot, grouped into pages."""
    lines = texts.select(
        F.explode(_split_normalised_lines(F.col("text"))).alias("line")
    )
    tokens = lines.select(F.explode(F.split("line", " ")).alias("token"))
    used_slots = tokens.groupBy(
        _slot(F.xxhash64("token"), n_slots).alias("slot")
    ).count()
    counts = (
        texts.sparkSession.range(n_slots)
        .toDF("slot")
        .join(used_slots.hint("shuffle_hash"), "slot", "left")
        .fillna(0)
    )
    level = (
        F.least(F.floor(4 * F.log2(F.col("count") + 1)), F.lit(127))
        .cast("tinyint")
        .alias("level")
    )
    pages = counts.groupBy(F.shiftright("slot", _PAGE_BITS).alias("page"))
    return pages.agg(
        F.sort_array(F.collect_list(F.struct("slot", level)))["level"].alias("levels")
    )


def _build_token_sets(texts: DataFrame) -> DataFrame:
    """Return each non-blank line's position, keys and distinct hashed ``tokens``, also split by sign into ``halves``.

    Spark evaluates higher-order functions and all their arguments in interpreted mode. The inputs to the lambdas
    in ``_build_signatures`` are therefore computed here, where codegen applies.
    """
    lines = texts.select(
        *DOCUMENT_KEY,
        F.posexplode(_split_normalised_lines(F.col("text"))).alias("line_no", "line"),
    )
    hashes = F.transform(F.split("line", " "), lambda token: F.xxhash64(token))
    distinct_hashes = F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))
    token_sets = lines.where(F.ltrim("line") != "").select(
        *_LINE_KEY, F.sort_array(distinct_hashes).alias("tokens")
    )
    size = F.size("tokens")
    zero = F.lit(0).cast("bigint")
    split_index = F.array_position(
        F.sort_array(F.concat("tokens", F.array(zero))), zero
    ).cast("int")
    return token_sets.select(
        F.monotonically_increasing_id().alias("line"),
        F.struct(*_LINE_KEY).alias("place"),
        size.cast("bigint").alias("size"),
        F.xxhash64("tokens").alias("set_hash"),
        F.hash("tokens").alias("set_check"),
        "tokens",
        F.array(
            F.slice("tokens", 1, split_index - 1), F.slice("tokens", split_index, size)
        ).alias("halves"),
    )


def _build_signatures(
    token_sets: DataFrame, frequency_pages: DataFrame, n_slots: int, min_percent: int
) -> DataFrame:
    """Replace each line's tokens with its ``prefix`` and narrow bitmap, which has one 64-bit word per half."""
    levels = frequency_pages.agg(
        F.flatten(F.sort_array(F.collect_list(F.struct("page", "levels")))["levels"])
    ).scalar()

    def to_sort_key(token: Column) -> Column:
        # Spark uses a primitive sort when the array elements are non-nullable.
        level = F.coalesce(
            F.col("levels")[_slot(token, n_slots)].cast("bigint"), F.lit(0)
        )
        return F.shiftleft(level, 56).bitwiseOR(F.shiftrightunsigned(token, 8))

    def build_bitmap_word(tokens: Column) -> Column:
        return F.aggregate(
            tokens,
            F.lit(0).cast("bigint"),
            lambda acc, token: acc.bitwiseXOR(_bit_in_word(token)),
        )

    max_unmatched = (
        F.col("size") - F.floor((F.col("size") * min_percent + 99) / 100)
    ).cast("int")
    prefix = F.slice(
        F.sort_array(F.transform("tokens", to_sort_key)), 1, max_unmatched + 1
    )
    bitmap = {
        name: build_bitmap_word(F.col("halves")[i])
        for i, name in enumerate(_NARROW_BITMAP)
    }
    signatures = token_sets.withColumn("levels", levels).withColumns(
        {"prefix": prefix, **bitmap}
    )
    return signatures.drop("tokens", "halves", "levels")


def _slot(token: Column, n_slots: int) -> Column:
    return token.bitwiseAND(n_slots - 1)


def _bit_in_word(token: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), token.bitwiseAND(63).cast("int")
    )


def _bitmap_mask(token: Column, word_index: int, n_words: int) -> Column:
    """Return a hashed token's XOR mask for one bitmap word. Each token flips one bit in the whole bitmap."""
    return F.when(
        token.bitwiseAND(64 * (n_words - 1)) == 64 * word_index, _bit_in_word(token)
    ).otherwise(0)


def _candidate_filter(min_percent: int, bitmap_cols: Sequence[str]) -> Column:
    """Build the join condition for prefix entries ``own`` and ``other``. Similar lines pass on their first shared token."""
    own_size = F.col("own.size")
    other_size = F.col("other.size")
    # Lines are similar if (100 + min_percent) * overlap reaches this threshold.
    threshold = min_percent * (own_size + other_size)
    prefix_filter = F.col("own.token") == F.col("other.token")
    length_filter = (100 * other_size >= min_percent * own_size) & (
        100 * own_size >= min_percent * other_size
    )
    position_filter = (100 + min_percent) * F.least(
        "own.rest", "other.rest"
    ) >= threshold
    bitmap_filter = (100 + min_percent) * _hamming_distance(bitmap_cols) <= (
        100 - min_percent
    ) * (own_size + other_size)
    # The bitmap filter rejects nearly all pairs, so evaluate it before the length and position filters.
    return prefix_filter & bitmap_filter & length_filter & position_filter


def _hamming_distance(bitmap_cols: Sequence[str]) -> Column:
    """Return the bitmap Hamming distance, a lower bound on the tokens in only one of ``own`` and ``other``."""
    return sum(
        F.bit_count(F.col(f"own.{name}").bitwiseXOR(F.col(f"other.{name}")))
        for name in bitmap_cols
    )


def _find_candidate_lines(signatures: DataFrame, min_percent: int) -> DataFrame:
    """Collect the prefix ``entries`` of each ``line`` that have a candidate. The semi join avoids emitting pairs."""
    entries = signatures.select(
        "line",
        "size",
        *_NARROW_BITMAP,
        F.posexplode("prefix").alias("position", "token"),
    )
    entries = entries.withColumn("rest", F.col("size") - F.col("position")).drop(
        "position"
    )
    has_candidate = _candidate_filter(min_percent, _NARROW_BITMAP) & (
        F.col("own.line") != F.col("other.line")
    )
    candidates = entries.alias("own").join(
        entries.alias("other").hint("merge"), has_candidate, "semi"
    )
    return candidates.groupBy("line").agg(
        F.collect_list(F.struct("token", "rest")).alias("entries")
    )


def _find_duplicate_lines(
    candidates: DataFrame, min_percent: int, scratch: ScratchStore
) -> DataFrame:
    """Return the positions of the candidate lines that are similar to an earlier line.

    One match is enough to remove a line, so large groups of similar lines avoid an all-pairs comparison: each line
    is first verified against its closest early representative. Only unmatched lines are compared with all candidates.
    """
    tokens = candidates.select("line", F.explode(F.split("words", " ")).alias("word"))
    tokens = tokens.withColumn("token", F.xxhash64("word"))
    masks = [
        _bitmap_mask(F.col("token"), i, len(_WIDE_BITMAP))
        for i in range(len(_WIDE_BITMAP))
    ]
    bitmaps = (
        tokens.groupBy("line")
        .agg(*[F.bit_xor(mask) for mask in masks])
        .toDF("line", *_WIDE_BITMAP)
    )
    entries = scratch.store(candidates.drop("words").join(bitmaps, "line"))
    entries = entries.select(
        "line", "place", "size", *_WIDE_BITMAP, F.inline("entries")
    )

    def join_candidates(own: DataFrame, other: DataFrame) -> DataFrame:
        is_candidate = _candidate_filter(min_percent, _WIDE_BITMAP) & (
            F.col("other.place") < F.col("own.place")
        )
        return own.alias("own").join(other.alias("other"), is_candidate)

    samples = entries.groupBy(
        "token", F.pmod(F.xxhash64("line", "token"), F.lit(_N_WITNESSES))
    )
    samples = samples.agg(
        F.count("*").alias("n_lines"), F.min_by("line", "place.id").alias("line")
    )
    sample_keys = scratch.store(
        samples.where(F.col("n_lines") * _N_WITNESSES >= LARGE_GROUP_SIZE).select(
            "token", "line"
        )
    )
    representatives = scratch.store(
        entries.join(sample_keys, ["token", "line"], "semi")
    )
    closest = F.min_by("other.line", _hamming_distance(_WIDE_BITMAP)).alias("earlier")
    closest_pairs = (
        join_candidates(entries, representatives).groupBy("own.line").agg(closest)
    )
    matched = scratch.store(_verify_pairs(closest_pairs, candidates, min_percent))

    remaining_pairs = join_candidates(entries.join(matched, "line", "anti"), entries)
    remaining_pairs = remaining_pairs.select(
        "own.line", F.col("other.line").alias("earlier")
    ).distinct()
    return matched.union(
        _verify_pairs(remaining_pairs, candidates, min_percent)
    ).select("place.*")


def _with_words(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each line's distinct ``words``, looked up in the source document by ``place``."""
    by_doc = lines.groupBy("place.id", "place.digest").agg(
        F.collect_list(F.struct("*")).alias("wanted")
    )
    matched_docs = texts.join(by_doc.hint("shuffle_hash"), DOCUMENT_KEY).dropDuplicates(
        DOCUMENT_KEY
    )
    exploded = matched_docs.select(
        _split_normalised_lines(F.col("text")).alias("lines"), "wanted"
    ).select("lines", F.inline("wanted"))
    words = F.array_distinct(
        F.array_remove(F.split(F.col("lines")[F.col("place.line_no")], " "), "")
    )
    return exploded.select(*lines.columns, F.array_join(words, " ").alias("words"))


def _verify_pairs(pairs: DataFrame, lines: DataFrame, min_percent: int) -> DataFrame:
    """Return the ``line`` and ``place`` of each pair whose exact similarity to ``earlier`` reaches the threshold."""
    earlier_lines = lines.select("line", "size", "words").toDF(
        "earlier", "earlier_size", "earlier_words"
    )
    overlap = F.size(
        F.array_intersect(F.split("words", " "), F.split("earlier_words", " "))
    ).cast("bigint")
    is_similar = (100 + min_percent) * overlap >= min_percent * (
        F.col("size") + F.col("earlier_size")
    )
    return (
        pairs.join(earlier_lines, "earlier")
        .join(lines, "line")
        .where(is_similar)
        .select("line", "place")
    )


def _remove_lines(wrapped: DataFrame, text_col: str) -> DataFrame:
    text = F.col("row")[text_col].cast("string")
    lines = F.col("lines")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "removed"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda line_no: lines[line_no]), "\n"
    )
    output_cols = {
        text_col: F.when(F.isnull("removed"), text).otherwise(cleaned_text),
        "n_lines": F.when(text != "", F.size(lines)).otherwise(0).cast("bigint"),
        "n_removed": F.coalesce(F.array_size("removed"), F.lit(0)).cast("bigint"),
    }
    return unwrap_rows(wrapped.withColumn("lines", F.split(text, "\n")), output_cols)
