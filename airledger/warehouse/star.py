"""Join the fact table to its dimensions. Left joins retain flights with no matching dimension row.

No join hints are used. Spark broadcasts a dimension while it is small enough; otherwise it falls
back to a shuffle join and splits skewed partitions.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airledger.schemas import TABLES
from airledger.warehouse.constraints import FOREIGN_KEYS

# Foreign key column -> prefix for its dimension's attributes. The only growing dimension is
# joined first, so any shuffle happens while the rows are narrowest.
_PREFIXES = {
    "tail_number": "airframe_",
    "flight_date": "",
    "carrier_id": "",
    "origin_airport_id": "origin_",
    "dest_airport_id": "dest_",
}
# Null tail numbers never match. Use flight_key as their join key to avoid skew in a shuffle.
_TAIL_JOIN_CONDITION = (
    "coalesce(tail_number, string(flight_key)) = member AND tail_number IS NOT NULL"
)


def star_join(
    read_table: Callable[[str], DataFrame],
    attributes: Collection[str],
    flights: DataFrame | None = None,
) -> DataFrame:
    """Add `attributes` to `flights` (default: all flights), joining only the required dimensions.

    `read_table` loads a table by name. Date and carrier attributes are unprefixed; the others are
    prefixed by role, e.g. airframe_total_flights, origin_iata and dest_state_name.
    """
    flights = read_table("fact_flight") if flights is None else flights
    for foreign_key, prefix in _PREFIXES.items():
        dimension, primary_key = FOREIGN_KEYS[foreign_key]
        selected_columns = [
            name for name in TABLES[dimension].names[1:] if prefix + name in attributes
        ]
        if selected_columns:
            select_exprs = (f"{name} AS {prefix}{name}" for name in selected_columns)
            dimension_df = read_table(dimension).selectExpr(
                f"{primary_key} AS member", *select_exprs
            )
            join_condition = (
                _TAIL_JOIN_CONDITION
                if foreign_key == "tail_number"
                else f"{foreign_key} = member"
            )
            flights = flights.join(dimension_df, expr(join_condition), "left").drop(
                "member"
            )
    return flights


def with_airports(df: DataFrame, airports: DataFrame, *attributes: str) -> DataFrame:
    """Add origin_<attribute> and dest_<attribute> columns. `df` needs both airport id columns."""
    for role in ("origin", "dest"):
        select_exprs = (
            f"{name} AS {role}_{name}" for name in ("airport_id", *attributes)
        )
        df = df.join(airports.selectExpr(*select_exprs), f"{role}_airport_id", "left")
    return df
