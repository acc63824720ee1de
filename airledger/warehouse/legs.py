"""Aircraft itineraries: each aircraft's flown legs, ordered by scheduled departure.

A heavily skewed placeholder tail number is still distributed across the cluster; see
`airledger.operators.skew`. This materializes its legs, so callers select only the columns they need.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from airledger.functions.measures import FLOWN
from airledger.operators.sequences import find_runs, with_following, with_previous
from airledger.schemas import ROUTE

LEG_ORDER = ("flight_date", "sched_dep_time", "flight_key")


def flown_legs(flights: DataFrame, *extra_columns: str) -> DataFrame:
    """Select tail number, sort keys, route and `extra_columns` for flown legs of known aircraft."""
    selected_columns = dict.fromkeys(
        ("tail_number", *LEG_ORDER, *ROUTE, *extra_columns)
    )
    return flights.filter(f"tail_number IS NOT NULL AND {FLOWN}").select(
        *selected_columns
    )


def with_previous_leg(legs: DataFrame, *fields: str) -> DataFrame:
    """Add a `previous` struct with the `fields` of the previous leg, regardless of the time gap."""
    return with_previous(legs, "tail_number", LEG_ORDER, fields)


def with_next_leg(legs: DataFrame, *fields: str) -> DataFrame:
    """Add a `following` struct with the `fields` of the next leg, regardless of the time gap."""
    return with_following(legs, "tail_number", LEG_ORDER, fields)


def with_inbound_leg(legs: DataFrame, *fields: str) -> DataFrame:
    """Add `inbound`: the previous leg, if it has the same date and arrived at this leg's origin."""
    paired = with_previous_leg(legs, "flight_date", "dest_airport_id", *fields)
    connects = "previous.flight_date = flight_date AND previous.dest_airport_id = origin_airport_id"
    return paired.withColumn("inbound", expr(f"if({connects}, previous, NULL)")).drop(
        "previous"
    )


def find_leg_runs(
    legs: DataFrame,
    continues: Callable[[Column, Column], Column],
    first: Sequence[str],
    last: Sequence[str],
    totals: Sequence[str] = (),
    keep_singles: bool = True,
) -> DataFrame:
    """Find runs of consecutive legs for each aircraft; see `find_runs`."""
    return find_runs(
        legs, "tail_number", LEG_ORDER, continues, first, last, totals, keep_singles
    )
