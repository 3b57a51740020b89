"""Extract the main text of web pages by comparing each page with its nearest neighbour on the same site.

Pages with similar paths are assumed to share a template. Lines that appear in both pages in the same
order are treated as boilerplate, whether or not the markup identifies them as such.
"""

from __future__ import annotations

import zlib
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.frames import union_all
from tabwright.llm.blocks import store_in_blocks, union_by_block
from tabwright.llm.html_lines import ARTICLE, FURNITURE, MAIN, PROSE, extract_page_lines
from tabwright.llm.ordering import with_prefix_sum
from tabwright.llm.rows import text_of, unwrap_rows, wrap_rows
from tabwright.llm.scratch import ScratchStore
from tabwright.llm.subsequence import common_subsequence
from tabwright.llm.texts import Texts, struct_array, text_udf

_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_URL_COLUMNS = ["host", "path", "query"]

# Identifies a partner search, which scans from a run of duplicates towards earlier (-1) or later (1) URLs.
_SEARCH_KEY = ["host", "run", "content", "side"]

# A parsed page: line hashes, content line indices, prose line indices, and the compressed content text.
_PARSED_PAGE_TYPE = "struct<outline: array<bigint>, places: array<int>, prose: array<int>, packed: binary>"

# High enough to fill the buckets evenly, and low enough to avoid small files.
_BLOCKS_PER_PARTITION = 8


def extract_main_text(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    keep_html: bool = True,
) -> DataFrame:
    """Add each page's main ``text`` (blocks separated by a blank line), the ``partner_path`` of the page
    it was compared with, and ``n_shared_lines``, the number of template lines removed by the comparison.

    The partner is the nearest non-duplicate page on the same host, ordered by path and query string.
    Of the preceding and following candidates, the one with the longer common URL prefix is used. A
    duplicate has the same path and query string, or contains all of this page's content; adjacent pages
    with equal content count as one. Lines in the longest common subsequence of the two pages are removed,
    except for prose inside ``article`` or ``main``, which two articles may legitimately share. Markup rules
    also remove page-specific boilerplate, such as adverts and comments, and anything outside a marked article.

    Null or empty HTML produces empty text. Pages without a URL or a partner are filtered by markup
    only. Duplicate rows get identical results. Rows are materialised along with their parsed pages, so
    pass ``keep_html=False`` if the output does not need the HTML.
    """
    url, html = text_of(url_col), text_of(html_col)
    host = F.lower(F.regexp_extract(url, _URL_PATTERN, 1))
    query = F.regexp_extract(url, _URL_PATTERN, 3)
    url_parts = [host.alias("host"), _path(url).alias("path"), query.alias("query")]
    wrapped = wrap_rows(
        pages,
        *url_parts,
        text_udf(_parse_outlines, _PARSED_PAGE_TYPE)(html).alias("parsed"),
    )
    if not keep_html:
        non_html_cols = [
            F.col("row")[name].alias(name) for name in pages.drop(html_col).columns
        ]
        wrapped = wrapped.withColumn("row", F.struct(*non_html_cols))
    scratch = ScratchStore(pages.sparkSession, "page-texts")
    parsed = store_in_blocks(
        wrapped.select("row", *_URL_COLUMNS, "parsed.*"), _BLOCKS_PER_PARTITION, scratch
    )

    content_hashes = F.sort_array(
        F.array_distinct(F.transform("places", lambda i: F.get("outline", i)))
    )
    outlines = parsed.select(
        "block", "key", *_URL_COLUMNS, "outline", content_hashes.alias("content")
    )
    neighbours = _find_neighbours(outlines.where(F.col("host") != ""))

    neighbour_list = F.collect_list("near").over(Window.partitionBy("block", "key"))
    paired = (
        union_by_block(parsed, neighbours)
        .withColumn("neighbours", neighbour_list)
        .where("near IS NULL")
    )
    extract_udf = text_udf(
        _extract_text_batch,
        "struct<text: string, partner_path: string, n_shared_lines: bigint>",
    )
    main_text = extract_udf(
        "packed", "path", "query", "outline", "places", "prose", "neighbours"
    )
    extracted = paired.select("row", main_text.alias("main"))
    return unwrap_rows(
        extracted,
        {
            name: F.col("main")[name]
            for name in ("text", "partner_path", "n_shared_lines")
        },
    )


def _path(url: Column) -> Column:
    return F.regexp_replace(
        F.regexp_extract(url, _URL_PATTERN, 2), r"(?:/index)?\.html?$|/$", ""
    )


def _find_neighbours(outlines: DataFrame) -> DataFrame:
    """Return each page's ``block`` and ``key`` with ``near``, its nearest non-duplicate, one row per direction.

    The searches return only run ids. The outlines of those runs are joined in at the end.
    """
    scratch = ScratchStore(outlines.sparkSession, "page-neighbours")
    outlines = outlines.where(F.size("outline") > 0)
    page_per_url = outlines.groupBy(_URL_COLUMNS).agg(
        F.max(F.struct("outline", "content")).alias("page")
    )
    runs = _runs(
        page_per_url.select(*_URL_COLUMNS, F.xxhash64("page.content").alias("digest")),
        scratch,
    )
    with_runs = scratch.store(outlines.join(runs, _URL_COLUMNS))

    # If a URL has several versions, the one whose outline sorts last is the partner candidate.
    page = F.struct("path", "query", "outline")
    head = F.max_by(page, F.struct(-F.col("rank"), "outline")).alias("head")
    tail = F.max(page).alias("tail")
    run_bounds = scratch.store(with_runs.groupBy("host", "run").agg(head, tail))
    contents = (
        with_runs.where(F.size("content") > 0)
        .select("host", "run", "content")
        .distinct()
    )
    searches = contents.withColumn("side", F.explode(F.lit([-1, 1])))
    nearest = scratch.store(
        _find_nearest_runs(searches, run_bounds, scratch)
        .select("run", "side", "near")
        .distinct()
    )
    joined = (
        with_runs.select("block", "key", "run")
        .join(nearest, "run")
        .join(run_bounds.withColumnRenamed("run", "near"), "near")
    )
    return scratch.store_last(
        joined.select("block", "key", _run_boundary_page().alias("near"))
    )


def _runs(digests: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Assign a ``run`` id to consecutive URLs with the same ``digest``. Large hosts are sorted across many tasks."""
    ranked = with_prefix_sum(
        scratch.store(digests), _URL_COLUMNS, F.lit(1), scratch
    ).withColumnRenamed("before", "rank")
    lagged = ranked.select(
        "host", "digest", (F.col("rank") + 1).alias("rank"), F.lit(0).alias("starts")
    )
    flagged = ranked.join(lagged, ["host", "digest", "rank"], "left").fillna(
        {"starts": 1}
    )
    cumulative = with_prefix_sum(
        scratch.store(flagged.drop("digest")), ["rank"], F.col("starts"), scratch
    )
    return scratch.store(
        cumulative.select(
            *_URL_COLUMNS, "rank", (F.col("before") + F.col("starts")).alias("run")
        )
    )


def _find_nearest_runs(
    searches: DataFrame, run_bounds: DataFrame, scratch: ScratchStore
) -> DataFrame:
    """Find ``near``, the nearest non-duplicate run, widening each search until it matches or exhausts the host.

    A search that reaches the start of another search for the same content reuses its result, so
    duplicates scattered across a host do not each scan the entire host.
    """
    adjacent = scratch.store(_search_run_range(searches, run_bounds, 1, 1))
    lookahead_window = Window.partitionBy("host", "content", "side").orderBy(
        F.desc(F.col("run") * F.col("side"))
    )
    gap = F.abs(F.lag("run").over(lookahead_window) - F.col("run"))
    unmatched = adjacent.where("near IS NULL").select(_SEARCH_KEY)
    pending = unmatched.withColumn("gap", gap)
    matches = [adjacent.limit(0)]
    radius = 1
    while not pending.isEmpty():
        results = scratch.store(
            _search_run_range(pending, run_bounds, radius + 1, 4 * radius)
        )
        radius *= 4
        matches.append(results.where("near IS NOT NULL").drop("gap"))
        pending = results.where(
            f"near IS NULL AND (gap IS NULL OR gap > {radius})"
        ).drop("near")
    non_adjacent = unmatched.join(union_all(matches), _SEARCH_KEY, "left").withColumn(
        "near", F.last("near", True).over(lookahead_window)
    )
    return adjacent.unionByName(non_adjacent).where("near IS NOT NULL")


def _search_run_range(
    searches: DataFrame, run_bounds: DataFrame, min_step: int, max_step: int
) -> DataFrame:
    """Add ``near``, the nearest matching run ``min_step`` to ``max_step`` steps away, or null if none matches.

    A run matches if its boundary page is not a duplicate. Searches whose host has no runs in that range
    are exhausted and are dropped.
    """
    steps = searches.withColumn(
        "step", F.explode(F.sequence(F.lit(min_step), F.lit(max_step)))
    )
    targets = steps.withColumn("target", F.col("run") + F.col("side") * F.col("step"))
    candidates = targets.join(
        run_bounds.withColumnRenamed("run", "target"), ["host", "target"]
    )
    matched_run = F.when(
        F.size(F.array_except("content", _run_boundary_page()["outline"])) > 0,
        F.col("target"),
    )
    if min_step == max_step:
        return candidates.select(*searches.columns, matched_run.alias("near"))
    return candidates.groupBy(searches.columns).agg(
        F.min_by(matched_run, F.abs(matched_run - F.col("run"))).alias("near")
    )


def _run_boundary_page() -> Column:
    """Select a run's first page for a forward search, or its last page for a backward search."""
    return F.when(F.col("side") > 0, F.col("head")).otherwise(F.col("tail"))


def _to_bytes_list(texts: Texts) -> list[bytes]:
    return [texts.data[start:end] for start, end in pairwise(texts.offsets.tolist())]


def _read(html: bytes) -> tuple[list[tuple[str, int]], list[int], set[int]]:
    """Parse a page into its lines, their signed hashes, and the indices of lines classified as content by markup."""
    lines = extract_page_lines(html.decode(errors="replace"))
    content_idx = {i for i, (_, flags) in enumerate(lines) if not flags & FURNITURE}
    for container in MAIN, ARTICLE:
        content_idx = {i for i in content_idx if lines[i][1] & container} or content_idx
    return (
        lines,
        [xxhash.xxh3_64_intdigest(text.encode()) - 2**63 for text, _ in lines],
        content_idx,
    )


def _parse_outlines(pages: Texts) -> pa.Array:
    outlines = []
    content_idx_lists = []
    prose_idx_lists = []
    compressed = []
    for lines, outline, content_idx in map(_read, _to_bytes_list(pages)):
        sorted_idx = sorted(content_idx)
        outlines.append(outline)
        content_idx_lists.append(sorted_idx)
        prose_idx_lists.append(
            [
                i
                for i in sorted_idx
                if lines[i][1] & PROSE and lines[i][1] & (MAIN | ARTICLE)
            ]
        )
        compressed.append(_compress([lines[i][0] for i in sorted_idx]))
    return struct_array(
        outline=pa.array(outlines, pa.list_(pa.int64())),
        places=pa.array(content_idx_lists, pa.list_(pa.int32())),
        prose=pa.array(prose_idx_lists, pa.list_(pa.int32())),
        packed=pa.array(compressed, pa.binary()),
    )


def _compress(lines: list[str]) -> bytes:
    """Compress lines to reduce memory use while pages are sorted. Lines must not contain line breaks."""
    return zlib.compress("\n".join(lines).encode(), 1)


def _extract_text_batch(packed: Texts, *columns: pa.Array) -> pa.Array:
    pages = zip(
        map(zlib.decompress, _to_bytes_list(packed)),
        *(values.to_pylist() for values in columns),
        strict=True,
    )
    texts, partner_paths, n_shared = zip(
        *(_extract_page_text(*page) for page in pages), strict=True
    )
    return struct_array(
        text=pa.array(texts, pa.string()),
        partner_path=pa.array(partner_paths, pa.string()),
        n_shared_lines=pa.array(n_shared, pa.int64()),
    )


def _extract_page_text(
    text: bytes,
    path: str,
    query: str,
    outline: list[int],
    content_idx: list[int],
    prose_idx: list[int],
    neighbours: list[dict],
) -> tuple[str, str | None, int]:
    def url_distance(neighbour: dict) -> tuple[int, str, str]:
        return (
            -len(
                commonprefix(
                    [f"{path}?{query}", f"{neighbour['path']}?{neighbour['query']}"]
                )
            ),
            neighbour["path"],
            neighbour["query"],
        )

    partner_path, template_idx = None, set()
    for neighbour in sorted(neighbours, key=url_distance):
        neighbour_outline = neighbour["outline"]
        if not {outline[i] for i in content_idx} <= set(neighbour_outline):
            partner_path, template_idx = neighbour["path"], common_subsequence(
                outline, neighbour_outline
            ) - set(prose_idx)
            break
    lines = zip(content_idx, text.decode().splitlines(), strict=True)
    return (
        "\n\n".join(line for i, line in lines if i not in template_idx),
        partner_path,
        len(template_idx),
    )
