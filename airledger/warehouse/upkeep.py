"""Refresh non-key dimension attributes between loads."""

from airledger.session import run_concurrently
from airledger.warehouse.airport_history import update_airport_history
from airledger.warehouse.dimensions import mark_holidays, merge_carrier_list
from airledger.warehouse.staging import staged_rows
from airledger.warehouse.statistics import (
    continuous_hops,
    update_dimension,
    update_statistics,
)
from airledger.warehouse.store import Warehouse


def enrich_dimensions(warehouse: Warehouse) -> None:
    """Apply curated reference data, update airport history from staging and refresh all statistics.

    Computing continuous hops requires a full scan of the fact table, so loads do not run this step.
    """
    flights = warehouse.read("fact_flight")
    staged_df = staged_rows(warehouse.read("raw_flights"))
    run_concurrently(
        warehouse.spark,
        lambda: merge_carrier_list(warehouse),
        lambda: mark_holidays(warehouse, warehouse.read("holiday_calendar")),
        lambda: update_airport_history(warehouse, staged_df),
        lambda: update_dimension(warehouse, "dim_airframe", continuous_hops(flights)),
    )
    update_statistics(warehouse)
