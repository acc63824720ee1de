"""Running totals and ranks over groups of any size. Grouping columns must not be null."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rank, when, zeroifnull

from airledger.operators.skew import SLICE, find_large_groups, assign_range_slices
from airledger.session import materialize

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add running_<value>, the cumulative sum including the row, and total_<value>, the group sum.

    `order` must be unique within each group.
    """
    df = materialize(df)
    if not find_large_groups(df, group_cols).isEmpty():
        return _running_totals_by_slice(df, group_cols, order, value_cols)
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.select(
        "*",
        *(
            F.sum(v).over(window.rowsBetween(*_CUMULATIVE_FRAME)).alias(f"running_{v}")
            for v in value_cols
        ),
        *(
            F.sum(v).over(window.rowsBetween(*_UNBOUNDED_FRAME)).alias(f"total_{v}")
            for v in value_cols
        ),
    )


def rank_within_group(group_cols: Sequence[str], score: Column) -> Column:
    """Rank rows by ascending score within each group. Ties share a rank; null scores get null.

    This does not handle skew. Use `with_ranks` unless the groups are known to be small.
    """
    window = Window.partitionBy(*group_cols).orderBy(score.asc_nulls_last())
    return when(score.isNotNull(), rank().over(window))


def with_ranks(
    df: DataFrame, group_cols: Sequence[str], scores: Mapping[str, Column]
) -> DataFrame:
    """Add one rank column per named score, with the same semantics as `rank_within_group`.

    For large groups, ties are aggregated before sorting, so a heavily skewed score value
    costs no more than any other.
    """
    score_cols = {f"_{name}": score.cast("double") for name, score in scores.items()}
    scored_df = materialize(df.withColumns(score_cols))
    if find_large_groups(scored_df, group_cols).isEmpty():
        ranks = (
            rank_within_group(group_cols, col(f"_{name}")).alias(name)
            for name in scores
        )
        return scored_df.select(*df.columns, *ranks)

    tie_counts = (
        scored_df.unpivot(list(group_cols), list(score_cols), "_name", "_score")
        .filter("_score IS NOT NULL")
        .groupBy(*group_cols, "_name", "_score")
        .agg(count("*").alias("tied"))
    )
    cumulative_counts = _running_totals_by_slice(
        tie_counts, [*group_cols, "_name"], ["_score"], ["tied"]
    )
    for name in scores:
        rank_lookup = cumulative_counts.filter(col("_name") == f"_{name}").selectExpr(
            *group_cols,
            f"_score AS _{name}",
            f"CAST(running_tied - tied + 1 AS int) AS {name}",
        )
        scored_df = scored_df.join(rank_lookup, [*group_cols, f"_{name}"], "left")
    return scored_df.select(*df.columns, *scores)


def _running_totals_by_slice(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Compute running totals per range slice, so the group-wide window holds only slice subtotals."""
    sliced_df = assign_range_slices(df, [*group_cols, *order])
    subtotal_window = Window.partitionBy(*group_cols).orderBy(SLICE)
    subtotals = sliced_df.groupBy(*group_cols, SLICE).agg(
        *(F.sum(v).alias(v) for v in value_cols)
    )
    offsets = subtotals.select(
        *group_cols,
        SLICE,
        *(
            F.sum(v)
            .over(subtotal_window.rowsBetween(*_PRECEDING_FRAME))
            .alias(f"running_{v}")
            for v in value_cols
        ),
        *(
            F.sum(v)
            .over(subtotal_window.rowsBetween(*_UNBOUNDED_FRAME))
            .alias(f"total_{v}")
            for v in value_cols
        ),
    )
    cumulative_window = (
        Window.partitionBy(*group_cols, SLICE)
        .orderBy(*order)
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    running_totals = {
        f"running_{v}": zeroifnull(f"running_{v}") + F.sum(v).over(cumulative_window)
        for v in value_cols
    }
    return (
        sliced_df.join(offsets, [*group_cols, SLICE])
        .withColumns(running_totals)
        .drop(SLICE)
    )
