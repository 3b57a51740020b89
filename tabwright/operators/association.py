"""Association between categorical columns: contingency tables, chi-square and Cramér's V.

All statistics are computed from the non-empty contingency cells of each column pair. The cells
stay in a distributed DataFrame, so a column's cardinality can be as high as the row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.frames import column, int_array, local_frame, require_columns, union_all
from tabwright.functions.tails import chi_square_tail
from tabwright.functions.text import format_category
from tabwright.operators.columns import present_value
from tabwright.operators.lookup import join_lookup
from tabwright.operators.ranking import round_for_ranking, position_in_list
from tabwright.storage import checkpoint

ColumnPair = tuple[str, str]

PAIR_KEY_COLS = ["column_a", "column_b"]

# Maximum number of cells in a window partition and in a dense contingency table, respectively.
MAX_WINDOW_CELLS = 20_000
MAX_TABLE_CELLS = 100_000_000


def count_contingency_cells(
    df: DataFrame,
    pairs: Sequence[ColumnPair],
    missing_is_level: bool = False,
    merge_rows: bool = True,
) -> DataFrame:
    """Compute ``n_rows`` per column pair and observed ``level_a`` and ``level_b`` in a single scan.

    A row is counted for a pair only if both values are present. With ``missing_is_level``, all rows
    are counted: missing values become the level ``missing``, and other values are prefixed with
    ``=`` to avoid collisions.

    Duplicate rows are pre-aggregated before being exploded into pairs. Disable ``merge_rows`` for
    high-cardinality columns with few duplicates, and for streams, which allow only one aggregation.
    """
    cols = list(dict.fromkeys(chain.from_iterable(pairs)))
    require_columns(df, cols)
    values_df = df.select([present_value(df.schema[name]).alias(name) for name in cols])
    if merge_rows:
        values_df = values_df.groupBy(*map(column, cols)).agg(
            F.count("*").alias("_weight")
        )
    else:
        values_df = values_df.withColumn("_weight", F.lit(1))

    level_exprs = [
        format_category(column(name), df.schema[name].dataType) for name in cols
    ]
    if missing_is_level:
        level_exprs = [
            F.coalesce(F.concat(F.lit("="), expr), F.lit("missing"))
            for expr in level_exprs
        ]
    pair_indices = F.arrays_zip(
        int_array(cols.index(a) for a, _ in pairs).alias("a"),
        int_array(cols.index(b) for _, b in pairs).alias("b"),
    )
    return (
        values_df.select("_weight", F.array(*level_exprs).alias("levels"))
        .select("*", F.inline(pair_indices))
        .withColumns({"level_a": F.get("levels", "a"), "level_b": F.get("levels", "b")})
        .dropna(subset=["level_a", "level_b"])
        .groupBy("a", "b", "level_a", "level_b")
        .agg(F.sum("_weight").alias("n_rows"))
        .select(
            F.get(F.lit(cols), "a").alias("column_a"),
            F.get(F.lit(cols), "b").alias("column_b"),
            "level_a",
            "level_b",
            "n_rows",
        )
    )


def with_empty_cells(
    cells_df: DataFrame, max_cells: int = MAX_TABLE_CELLS
) -> DataFrame:
    """Densify the output of ``count_contingency_cells``, filling unobserved level combinations with 0.

    A dense table's size is the product of the two cardinalities, so tables larger than ``max_cells``
    raise ``ValueError``. The sparse cell counts and their statistics need no such limit.
    """
    level_dfs = [
        cells_df.select(*PAIR_KEY_COLS, level_col).distinct()
        for level_col in ("level_a", "level_b")
    ]
    table_size = F.count("level_a").cast("double") * F.count("level_b")
    oversized_pair = (
        union_all(level_dfs)
        .groupBy(PAIR_KEY_COLS)
        .agg(table_size.alias("size"))
        .where(F.col("size") > max_cells)
        .first()
    )
    if oversized_pair:
        raise ValueError(
            f"The table of {oversized_pair[:2]} would have more than {max_cells} cells"
        )
    return (
        level_dfs[0]
        .join(level_dfs[1], PAIR_KEY_COLS)
        .join(cells_df, [*PAIR_KEY_COLS, "level_a", "level_b"], "left")
        .fillna(0)
    )


def yates_chi_square(
    observed: Column, total_a: Column, total_b: Column, total: Column
) -> Column:
    """Return the Yates-corrected chi-square statistic of a 2x2 table, or null if a marginal total is zero.

    All four cells have the same absolute residual, so any one cell and its marginal totals suffice.
    """
    corrected_residual = F.greatest(
        _cell_residual(observed, total_a, total_b, total) - 0.5, F.lit(0.0)
    )
    variance_a, variance_b = (
        F.try_divide(marginal, total) * (total - marginal)
        for marginal in (total_a, total_b)
    )
    return F.try_divide(
        corrected_residual * corrected_residual * total, variance_a * variance_b
    )


def compute_association_from_cells(
    cells_df: DataFrame, pairs: Sequence[ColumnPair], correction: bool = True
) -> DataFrame:
    """Compute ``n_rows``, ``chi2``, ``dof``, ``p_value``, ``v_squared`` and ``cramers_v`` for each pair.

    Yates' continuity correction is applied to 2x2 tables unless ``correction`` is false. If either
    column has fewer than two levels, the pair has zero degrees of freedom and null statistics.
    """
    observed, total_a, total_b, total = map(
        F.col, ("n_rows", "total_a", "total_b", "total")
    )
    expected = total_a / total * total_b
    # Cell proportions sum to 1 within each level, so their total counts the levels without a shuffle.
    n_levels_a, n_levels_b = (
        F.round(F.sum(observed / marginal)) for marginal in (total_a, total_b)
    )
    nonempty_cells_chi2 = F.sum(
        F.pow(_cell_residual(observed, total_a, total_b, total), 2) / expected
    )
    # Each empty cell contributes its expected count. These sum to the grand total minus the
    # expected counts of the non-empty cells.
    empty_cells_chi2 = F.when(
        F.count(observed) < n_levels_a * n_levels_b, F.sum(observed - expected)
    ).otherwise(0.0)
    pairs_df = local_frame(
        cells_df.sparkSession, pairs, "column_a string, column_b string"
    )
    stats_df = (
        union_all([pairs_df, _with_marginal_totals(cells_df)])
        .groupBy(PAIR_KEY_COLS)
        .agg(
            F.coalesce(F.max(total), F.lit(0)).alias("n_rows"),
            F.coalesce((n_levels_a - 1) * (n_levels_b - 1), F.lit(0))
            .cast("bigint")
            .alias("dof"),
            F.least(n_levels_a, n_levels_b).alias("fewest_levels"),
            (nonempty_cells_chi2 + empty_cells_chi2).alias("plain"),
            F.max(yates_chi_square(observed, total_a, total_b, total)).alias(
                "corrected"
            ),
        )
    )
    dof, chi2 = F.col("dof"), F.col("chi2")
    statistic = F.when((dof == 1) & F.lit(correction), F.col("corrected")).when(
        dof > 0, F.col("plain")
    )
    v_squared = F.try_divide(chi2, F.col("n_rows") * (F.col("fewest_levels") - 1))
    return stats_df.withColumn("chi2", statistic).select(
        *PAIR_KEY_COLS,
        "n_rows",
        chi2,
        dof,
        chi_square_tail(chi2, dof).alias("p_value"),
        v_squared.alias("v_squared"),
        F.sqrt(v_squared).alias("cramers_v"),
    )


def association(
    df: DataFrame, pairs: Sequence[ColumnPair], correction: bool = True, **options: bool
) -> DataFrame:
    """Test column pairs for independence. ``options`` are passed to ``count_contingency_cells``."""
    return compute_association_from_cells(
        count_contingency_cells(df, pairs, **options), pairs, correction
    )


def compute_target_association(
    df: DataFrame, cols: Sequence[str], target_col: str, **options: bool
) -> DataFrame:
    """Compute the ``association`` of each given column with the target, one row per ``column_name``."""
    association_df = association(df, [(name, target_col) for name in cols], **options)
    return association_df.withColumnRenamed("column_a", "column_name").drop("column_b")


def association_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the ``association`` of every ordered column pair by computing one triangle and mirroring it."""
    return symmetrize_matrix(
        association(df, list(combinations_with_replacement(cols, 2)))
    )


def symmetrize_matrix(triangle_df: DataFrame) -> DataFrame:
    """Expand a triangular matrix keyed by ``column_a`` and ``column_b`` into the full symmetric matrix."""
    swapped_keys = F.struct(
        F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b")
    )
    metric_cols = [name for name in triangle_df.columns if name not in PAIR_KEY_COLS]
    return triangle_df.select(
        F.inline(F.array_distinct(F.array(F.struct(*PAIR_KEY_COLS), swapped_keys))),
        *metric_cols,
    )


def pivot_matrix(
    matrix_df: DataFrame,
    row_col: str,
    pivot_col: str,
    pivot_values: Sequence[str],
    metric_col: str,
) -> DataFrame:
    """Pivot one metric from long to wide format, with a column for each of ``pivot_values``."""
    return (
        matrix_df.groupBy(row_col).pivot(pivot_col, list(pivot_values)).max(metric_col)
    )


def find_collinear_features(
    matrix_df: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    """Find each feature's most strongly associated other feature in ``association_matrix`` output.

    Ties are broken by order in ``features``. ``is_weaker`` is true when the feature is less
    associated with the label than its ``partner`` is, making it the one to drop.
    """
    other_feature = F.col("column_b")
    v_squared = F.col("v_squared")
    is_candidate = (
        other_feature.isin(*features)
        & (other_feature != F.col("column_a"))
        & v_squared.isNotNull()
    )
    sort_key = F.when(
        is_candidate,
        F.struct(
            round_for_ranking(v_squared), -position_in_list(other_feature, features)
        ),
    )
    per_feature_df = (
        matrix_df.where(F.col("column_a").isin(*features))
        .groupBy(F.col("column_a").alias("feature"))
        .agg(
            F.max_by(other_feature, sort_key).alias("partner"),
            F.max_by(v_squared, sort_key).alias("pair_v_squared"),
            F.max(F.when(other_feature == label_col, v_squared)).alias(
                "label_v_squared"
            ),
        )
    )
    # There is only one row per feature, so all rows fit in a single lookup map.
    map_entries = F.collect_list(F.struct("feature", "label_v_squared")).over(
        Window.partitionBy()
    )
    partner_label_v_squared = F.try_element_at(
        F.map_from_entries(map_entries), "partner"
    )
    is_weaker = round_for_ranking(F.col("label_v_squared")) < round_for_ranking(
        F.col("partner_label_v_squared")
    )
    return per_feature_df.withColumn(
        "partner_label_v_squared", partner_label_v_squared
    ).withColumn("is_weaker", is_weaker)


def _with_marginal_totals(cells_df: DataFrame) -> DataFrame:
    """Add both marginal totals and the contingency table's grand total to each cell.

    A window is cheapest, but processes each window partition in a single task, so totals over many
    cells are aggregated separately and joined back instead.
    """
    cells_df = checkpoint(cells_df)
    n_cells, n_levels_b = cells_df.agg(
        F.count("*"), F.approx_count_distinct("level_b")
    ).first()
    # Map each total to its partition keys and the maximum number of cells per partition.
    total_specs = {
        "total": (PAIR_KEY_COLS, n_cells),
        "total_b": ([*PAIR_KEY_COLS, "level_b"], n_cells),
        "total_a": ([*PAIR_KEY_COLS, "level_a"], n_levels_b),
    }
    result_df = (
        cells_df.repartition(*PAIR_KEY_COLS)
        if n_cells <= MAX_WINDOW_CELLS
        else cells_df
    )
    for name, (keys, max_partition_size) in total_specs.items():
        if max_partition_size <= MAX_WINDOW_CELLS:
            result_df = result_df.withColumn(
                name, F.sum("n_rows").over(Window.partitionBy(keys))
            )
        else:
            result_df = join_lookup(
                result_df, cells_df.groupBy(keys).agg(F.sum("n_rows").alias(name)), keys
            )
    return result_df


def _cell_residual(
    observed: Column, total_a: Column, total_b: Column, total: Column
) -> Column:
    """Return the absolute difference between a cell's observed and expected counts."""
    return F.try_divide(
        F.abs(observed.cast("double") * total - total_a.cast("double") * total_b), total
    )
