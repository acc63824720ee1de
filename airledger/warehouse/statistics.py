"""Aggregate statistics from the fact table and write them to the dimensions.

Dimension rows with matching flights are updated, even when the new values are null. Unmatched rows
are left unchanged, and no rows are inserted.

Lifetime metrics are rolled up from *usage* records: one aircraft's activity for one carrier, at
flight or monthly grain. Loads maintain a monthly usage table, so an incremental refresh reads only
the changed months of the fact table instead of the full history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, sort_array

from airledger.functions.dates import in_months, month_start
from airledger.functions.measures import FLOWN, join_with_commas, rounded_mean, totals
from airledger.operators.merging import update_matched
from airledger.session import run_concurrently
from airledger.warehouse.legs import flown_legs, find_leg_runs
from airledger.warehouse.store import Warehouse

# Usage metrics per flown flight. Cancelled flights cause no wear, so they do not contribute.
_FLIGHT_USAGE = {
    "first_flight_date": "flight_date",
    "last_flight_date": "flight_date",
    "total_flights": "1",
    "timed_flights": "int(actual_elapsed_time IS NOT NULL)",
    "total_block_minutes": "actual_elapsed_time",
    "total_distance": "distance",
}


def flight_usage(flights: DataFrame) -> DataFrame:
    """Return one usage record for each flight with a non-null tail number."""
    metrics = (
        expr(f"if({FLOWN}, {sql}, NULL) AS {name}")
        for name, sql in _FLIGHT_USAGE.items()
    )
    flights_with_tail = flights.filter("tail_number IS NOT NULL")
    return flights_with_tail.select(
        month_start(), "carrier_id", "tail_number", *metrics
    )


def refresh_monthly_usage(warehouse: Warehouse) -> DataFrame:
    """Refresh and return the monthly usage table, recomputing the months whose facts changed."""
    fact_table = warehouse.table("fact_flight")
    usage_table = warehouse.table("airframe_usage")
    processed_version = usage_table.marks.get("fact_version", 0)
    if usage_table.exists and processed_version == fact_table.version:
        return usage_table.read()
    changed_months = fact_table.months_changed_since(processed_version)
    flights = flight_usage(fact_table.read(changed_months))
    monthly_usage = flights.groupBy("month_start", "carrier_id", "tail_number").agg(
        *_usage_aggregates()
    )
    if changed_months is not None:
        monthly_usage = monthly_usage.union(
            usage_table.read().filter(~in_months("month_start", changed_months))
        )
    return usage_table.replace(monthly_usage, {"fact_version": fact_table.version})


def airframe_statistics(usage: DataFrame) -> DataFrame:
    """Compute lifetime utilisation for each aircraft that has flown."""
    avg_block_minutes = rounded_mean(col("total_block_minutes"), col("timed_flights"))
    return (
        usage.filter("total_flights > 0")
        .groupBy("tail_number")
        .agg(*_usage_aggregates())
        .withColumn("avg_block_minutes_per_cycle", avg_block_minutes)
        .drop("timed_flights")
    )


def carrier_fleets(usage: DataFrame) -> DataFrame:
    """Return each carrier's sorted tail numbers and fleet size.

    Tail numbers are deduplicated first, so the list grows with fleet size, not flight count.
    """
    return (
        usage.select("carrier_id", "tail_number")
        .distinct()
        .groupBy("carrier_id")
        .agg(
            join_with_commas(sort_array(collect_list("tail_number"))).alias(
                "tail_numbers"
            ),
            count("*").alias("total_airframes"),
        )
    )


def continuous_hops(flights: DataFrame) -> DataFrame:
    """Compute each aircraft's longest and mean run of legs departing from the prior destination."""
    runs = find_leg_runs(
        flown_legs(flights),
        continues=lambda prev_leg, leg: prev_leg.dest_airport_id
        == leg.origin_airport_id,
        first=["origin_airport_id"],
        last=["dest_airport_id"],
    )
    return runs.groupBy("tail_number").agg(
        F.max("length").alias("max_continuous_hops"),
        rounded_mean(F.sum("length"), count("*")).alias("avg_continuous_hops"),
    )


def update_dimension(
    warehouse: Warehouse, table_name: str, updates: DataFrame
) -> DataFrame:
    """Apply `updates` to the dimension rows with matching keys and return the updated dimension."""
    table = warehouse.table(table_name)
    return table.replace(
        update_matched(table.read(), updates, key=table.schema.names[0])
    )


def update_statistics(warehouse: Warehouse) -> None:
    """Refresh airframe and carrier statistics after the fact table changes."""
    usage = refresh_monthly_usage(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: update_dimension(warehouse, "dim_airframe", airframe_statistics(usage)),
        lambda: update_dimension(warehouse, "dim_carrier", carrier_fleets(usage)),
    )


def _usage_aggregates() -> list[Column]:
    first_date, last_date, *sum_columns = _FLIGHT_USAGE
    return [
        F.min(first_date).alias(first_date),
        F.max(last_date).alias(last_date),
        *totals(*sum_columns),
    ]
