"""Shared definitions of the business measures.

Counts are additive and can be rolled up to a coarser grain. Rates are always computed as the ratio
of two counts, so subtotals never average rates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    elt,
    expr,
    greatest,
    lit,
    size,
    try_divide,
    when,
)

ON_TIME_MINUTES = 10
LATE_MINUTES = 15

# Listed in tie-breaking order.
CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")
CAUSE_COLUMNS = tuple(f"{cause}_delay" for cause in CAUSES)

# A flight with a null cancelled flag counts as neither flown nor cancelled.
FLOWN = "NOT cancelled"

COUNTS = {
    "flights": "count(*)",
    "flown": f"count_if({FLOWN})",
    "cancelled_flights": "count_if(cancelled)",
    "diverted_flights": "count_if(diverted)",
    "on_time_departures": f"count_if({FLOWN} AND abs(CAST(dep_delay AS int)) <= {ON_TIME_MINUTES})",
    "on_time_arrivals": f"count_if({FLOWN} AND abs(CAST(arr_delay AS int)) <= {ON_TIME_MINUTES})",
    **{column: f"coalesce(sum({column}), 0)" for column in CAUSE_COLUMNS},
}

RATES = {
    "cancellation_rate": ("cancelled_flights", "flights"),
    "diversion_rate": ("diverted_flights", "flights"),
    "on_time_dep_rate": ("on_time_departures", "flown"),
    "on_time_arr_rate": ("on_time_arrivals", "flown"),
}


def measure_expr(name: str) -> Column:
    """Return the aggregate expression that computes the named count or rate over flights."""
    if name in RATES:
        numerator, denominator = RATES[name]
        return expr(f"try_divide({COUNTS[numerator]}, {COUNTS[denominator]})").alias(
            name
        )
    return expr(COUNTS[name]).alias(name)


def aggregate_measures(
    flights_df: DataFrame, group_cols: Sequence[str | Column], *names: str
) -> DataFrame:
    """Group flights by `group_cols` and compute the named measures."""
    return flights_df.groupBy(*group_cols).agg(*map(measure_expr, names))


def totals(*names: str) -> list[Column]:
    """Return sum expressions that roll pre-aggregated counts up to a coarser grain."""
    return [F.sum(name).alias(name) for name in names]


def rate(name: str) -> Column:
    """Compute a rate from a row's count columns, or null if the denominator is zero."""
    return try_divide(*RATES[name]).alias(name)


def clamp_to_zero(delay_minutes: str | Column) -> Column:
    """Replace negative (early) and null delays with zero."""
    return greatest(delay_minutes, lit(0))


def rounded_mean(total: Column, count: Column) -> Column:
    """Return `total` / `count` rounded HALF_UP to two places, without floating-point error."""
    return F.round(try_divide(total.cast("decimal(20, 0)"), count), 2).cast(
        "decimal(10, 2)"
    )


def largest_cause_index(delay_cols: Sequence[Column]) -> Column:
    """Return the 1-based index of the largest of the five delay causes, using the first on ties."""
    return array_position(array(*delay_cols), greatest(*delay_cols)).cast("int")


def cause_name(index: Column) -> Column:
    """Return the name of the delay cause at a 1-based index, or null if the index is null."""
    return elt(index, *map(lit, CAUSES))


def join_with_commas(items: Column) -> Column:
    """Join an array of strings with ', ', returning null for an empty array."""
    return when(size(items) > 0, array_join(items, ", "))
