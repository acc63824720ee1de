"""Exact quantiles of small integers, computed from a histogram.

Minute values have low cardinality, so pre-aggregating by value reduces a group of any size to at
most a few thousand rows before the shuffle. This is exact, and cheaper than a quantile sketch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr


def group_as_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *extra_aggs: Column
) -> GroupedData:
    """Group non-null values for the aggregates below; `extra_aggs` are computed per distinct value."""
    histogram = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, col(value_col).alias("_value"))
        .agg(count("*").alias("_frequency"), *extra_aggs)
    )
    window = Window.partitionBy(*group_cols).orderBy("_value")
    frame_ends = {"_at_or_below": Window.currentRow, "_size": Window.unboundedFollowing}
    frequency_sums = {
        name: F.sum("_frequency").over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )
        for name, end in frame_ends.items()
    }
    return histogram.withColumns(frequency_sums).groupBy(*group_cols)


def size() -> Column:
    return F.sum("_frequency")


def min_value() -> Column:
    return F.min("_value")


def max_value() -> Column:
    return F.max("_value")


def mean() -> Column:
    return expr("sum(_value * _frequency) / sum(_frequency)")


def nearest_rank_quantile(fraction: float) -> Column:
    """Return the smallest value with at least `fraction` of the group at or below it."""
    return expr(f"min(if(_at_or_below >= {fraction} * _size, _value, NULL))")


def interpolated_quantile(fraction: float) -> Column:
    """Return the linearly interpolated value at position `fraction` * (size - 1)."""
    position = f"{fraction}d * (_size - 1)"
    lower, upper = (
        expr(
            f"CAST(min(if(_at_or_below > {round_fn}({position}), _value, NULL)) AS double)"
        )
        for round_fn in ("floor", "ceil")
    )
    return lower + (upper - lower) * expr(f"max({position} % 1)")
