"""Skew-tolerant lead/lag and run detection (gaps and islands) for ordered groups.

Rows are sorted ascending with nulls first, and the sort key must be unique within each group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from airledger.operators.skew import SLICE, split_large_groups, repartition_by_size


def with_following(
    rows: DataFrame, group: str, order: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Add `following`, a struct of the next row's `fields`; null for a group's last row."""
    return _with_neighbour(rows, group, order, fields, "following", step=1)


def with_previous(
    rows: DataFrame, group: str, order: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of the previous row's `fields`; null for a group's first row."""
    return _with_neighbour(rows, group, order, fields, "previous", step=-1)


def _with_neighbour(
    rows: DataFrame,
    group: str,
    order: Sequence[str],
    fields: Sequence[str],
    name: str,
    step: int,
) -> DataFrame:
    unsliced, sliced = split_large_groups(rows, group, order)
    paired = unsliced.withColumn(
        name, _neighbour_struct(fields, step, _ordered_window([group], order))
    )
    if sliced is None:
        return paired

    # Rows at a slice boundary take their neighbour from the adjacent slice.
    boundary_agg = min_by if step > 0 else max_by
    boundaries = (
        sliced.groupBy(group, SLICE)
        .agg(boundary_agg(struct(*fields), struct(*order)).alias(name))
        .withColumn(name, lead(name, step).over(_ordered_window([group], [SLICE])))
    )
    neighbour = _neighbour_struct(fields, step, _ordered_window([group, SLICE], order))
    repartitioned = repartition_by_size(sliced, [group, SLICE], sliced.count())
    joined = repartitioned.join(boundaries, [group, SLICE]).withColumn(
        name, coalesce(neighbour, name)
    )
    return paired.unionByName(joined.drop(SLICE))


def find_runs(
    rows: DataFrame,
    group: str,
    order: Sequence[str],
    continues: Callable[[Column, Column], Column],
    first: Sequence[str],
    last: Sequence[str],
    totals: Sequence[str] = (),
    keep_singles: bool = True,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows that satisfy `continues`.

    `continues` receives two structs: the `last` fields of a row and the `first` fields of the next
    row. A null result is treated as false. Each output row has the `group`, the run `length`, the
    sums of `totals`, and first_<field> and last_<field> from the run's first and last rows.
    """
    unsliced, sliced = split_large_groups(rows, group, order)

    def merge_runs(
        df: DataFrame,
        keys: list[str],
        order_cols: Sequence[str],
        include_singles: bool = True,
    ) -> DataFrame:
        """Aggregate rows into runs, or merge partial runs into longer ones."""
        is_aggregated = "_opens" in df.columns

        def get_col(end: str, name: str) -> Column:
            return col(f"{end}_{name}" if is_aggregated else name)

        window = _ordered_window(keys, order_cols)
        previous = struct(
            *(lag(get_col("last", name)).over(window).alias(name) for name in last)
        )
        current = struct(*(get_col("first", name).alias(name) for name in first))
        continues_run = lag(lit(True)).over(window) & continues(previous, current)
        with_run_ids = _assign_run_ids(
            df,
            window,
            continues_run & col("_opens") if is_aggregated else continues_run,
        )
        if not include_singles:
            with_run_ids = with_run_ids.filter("NOT (_is_first AND _is_last)")
        return with_run_ids.groupBy(*keys, "_run").agg(
            *(
                F.max(when(col(f"_is_{end}"), get_col(end, name))).alias(
                    f"{end}_{name}"
                )
                for end, names in (("first", first), ("last", last))
                for name in names
            ),
            (F.sum("length") if is_aggregated else count("*")).alias("length"),
            *(F.sum(name).alias(name) for name in totals),
            (col("_run") == 1).alias("_opens"),
            F.max("_closes").alias("_closes"),
        )

    runs = merge_runs(unsliced, [group], order, keep_singles)
    if sliced is not None:
        # Only the first and last runs of a slice can cross a slice boundary.
        slice_runs = merge_runs(
            repartition_by_size(sliced, [group, SLICE], sliced.count()),
            [group, SLICE],
            order,
        )
        is_boundary = col("_opens") | col("_closes")
        boundary_runs = slice_runs.filter(is_boundary).withColumnRenamed(
            "_run", "_position"
        )
        merged = merge_runs(boundary_runs, [group], [SLICE, "_position"])
        merged = merged.unionByName(slice_runs.filter(~is_boundary).drop(SLICE))
        runs = runs.unionByName(merged if keep_singles else merged.filter("length > 1"))
    return runs.drop("_run", "_opens", "_closes")


def _assign_run_ids(
    rows: DataFrame, window: WindowSpec, continues_run: Column
) -> DataFrame:
    """Add a `_run` id, run start/end flags, and `_closes` for a window partition's last row."""
    next_is_first = lead("_is_first").over(window)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn(
        "_is_first", ~coalesce(continues_run, lit(False))
    ).withColumns(
        {
            "_run": count_if("_is_first").over(cumulative_window),
            "_is_last": coalesce(next_is_first, lit(True)),
            "_closes": next_is_first.isNull(),
        }
    )


def _ordered_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order)


def _neighbour_struct(fields: Sequence[str], step: int, window: WindowSpec) -> Column:
    # Apply lead per field: a struct would be built before the shuffle and double the shuffle size.
    values = (lead(name, step).over(window).alias(name) for name in fields)
    return when(lead(lit(True), step).over(window), struct(*values))
