"""Skew handling for window operations on groups that are too large for one task.

A window processes each group in a single task, so one hot key can stall the job. Groups are
therefore counted first, reading only the key column. Normal-sized groups use a plain window. Large
groups are range-partitioned into even slices, and the operator merges results at slice boundaries.
The counts also set the number of tasks, so task size stays bounded as the data grows.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, when

from airledger.session import materialize

# The default is roughly the lifetime leg count of the busiest real aircraft.
MAX_GROUP_ROWS_SETTING = "spark.airledger.maxGroupRows"
MAX_GROUP_ROWS = 100_000
MAX_LISTED_GROUPS = 1000
ROWS_PER_TASK = 500_000

SLICE = "_slice"


class SplitGroups(NamedTuple):
    """Rows of normal-sized groups, and rows of large groups (if any) with a `SLICE` column."""

    ordinary: DataFrame
    sliced: DataFrame | None


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of sort tasks: one per `ROWS_PER_TASK` rows, and at least one per core."""
    return max(spark.sparkContext.defaultParallelism, row_count // ROWS_PER_TASK)


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition `df` by `keys` if `row_count` requires more than one task per core."""
    num_tasks = _explicit_task_count(df.sparkSession, row_count)
    return df.repartition(num_tasks, *keys) if num_tasks else df


def find_large_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of groups that are too large to sort in one task."""
    return (
        df.groupBy(*keys)
        .count()
        .filter(_exceeds_max_group_rows(df.sparkSession))
        .drop("count")
    )


def assign_range_slices(
    df: DataFrame, order: Sequence[Column | str], row_count: int = 0
) -> DataFrame:
    """Add a `SLICE` id that increases with `order`. Pass `row_count` to keep slices small.

    Spark resamples range boundaries on every execution, so the ids are materialized before use.
    """
    num_tasks = _explicit_task_count(df.sparkSession, row_count)
    partitioned = (
        df.repartitionByRange(num_tasks, *order)
        if num_tasks
        else df.repartitionByRange(*order)
    )
    return materialize(partitioned.withColumn(SLICE, spark_partition_id()))


def split_large_groups(df: DataFrame, group: str, order: Sequence[str]) -> SplitGroups:
    """Split the large groups of `df` into slices by `order`. The `group` column must be non-null.

    Large groups are selected with an IN filter. Above `MAX_LISTED_GROUPS`, every group is sliced.
    """
    # All normal-sized groups are counted together under a null key.
    large_key = when(_exceeds_max_group_rows(df.sparkSession), col(group))
    counts = df.groupBy(group).count().groupBy(large_key).sum("count")
    group_sizes = dict(counts.take(MAX_LISTED_GROUPS + 2))
    unsliced_count = group_sizes.pop(None, 0)
    if not group_sizes:
        return SplitGroups(repartition_by_size(df, [group], unsliced_count), None)
    if len(group_sizes) > MAX_LISTED_GROUPS:
        return SplitGroups(
            df.limit(0), assign_range_slices(df, [group, *order], df.count())
        )
    is_large = col(group).isin(list(group_sizes))
    return SplitGroups(
        repartition_by_size(df.filter(~is_large), [group], unsliced_count),
        assign_range_slices(
            df.filter(is_large), [group, *order], sum(group_sizes.values())
        ),
    )


def _exceeds_max_group_rows(spark: SparkSession) -> Column:
    return col("count") > int(
        spark.conf.get(MAX_GROUP_ROWS_SETTING, str(MAX_GROUP_ROWS))
    )


def _explicit_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return `task_count`, or None to let Spark choose when one task per core is enough."""
    num_tasks = task_count(spark, row_count)
    return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else None
