"""UPDATE and MERGE for DataFrames with a unique key.

No join hints are used, so Spark broadcasts a side only when it is small enough.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct


def update_matched(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Update `target` with the columns of `updates` where the key matches, including null values.

    Unmatched rows keep their values, and no rows are inserted.
    """
    update_cols = [name for name in updates.columns if name != key]
    joined = target.join(
        updates.select(key, struct(*update_cols).alias("_new")), key, "left"
    )
    return joined.select(
        *(_new_if_matched(name, update_cols) for name in target.columns)
    )


def upsert(
    target: DataFrame, source: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Upsert `source` into `target` and record the `action` taken on each row.

    The action is 'inserted', 'kept' (not in the source), or, for matched rows, 'updated' or
    'unchanged' based on a null-safe comparison of `compare_cols`.
    """
    update_cols = [name for name in source.columns if name != key]
    flagged_target = target.withColumn("_old", lit(True))
    joined = flagged_target.join(
        source.select(key, struct(*update_cols).alias("_new")), key, "full"
    )
    is_unchanged = " AND ".join(f"{name} <=> _new.{name}" for name in compare_cols)
    action = f"""CASE
        WHEN _new IS NULL THEN 'kept'
        WHEN _old IS NULL THEN 'inserted'
        WHEN {is_unchanged} THEN 'unchanged'
        ELSE 'updated'
    END AS action"""
    return joined.select(
        *(_new_if_matched(n, update_cols) for n in target.columns), expr(action)
    )


def _new_if_matched(name: str, update_cols: Sequence[str]) -> Column:
    if name not in update_cols:
        return col(name)
    return expr(f"if(_new IS NULL, {name}, _new.{name}) AS {name}")
