"""A monthly summary table for reports, refreshed incrementally without rescanning history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airledger.functions.dates import date_literal, month_start
from airledger.functions.measures import aggregate_measures
from airledger.operators.months import get_distinct_months
from airledger.schemas import BIGINT, DATE, columns
from airledger.session import materialize
from airledger.sources.versioned import Table
from airledger.warehouse.store import Warehouse

_GROUP_KEYS = ("carrier_id", "origin_airport_id")
_COUNTS = ("flights", "cancelled_flights", "flown", "on_time_arrivals")
REPORT_SUMMARY = columns(
    month_start=DATE, **dict.fromkeys((*_GROUP_KEYS, *_COUNTS), BIGINT)
)


def rebuild_summary(warehouse: Warehouse, flights: DataFrame) -> DataFrame:
    """Overwrite the summary table with the aggregates of `flights`."""
    return _summary_table(warehouse).replace(_build_summary(flights))


def refresh_summary(warehouse: Warehouse, since: date) -> DataFrame:
    """Recompute the month of `since` and all later ones; older months are not read or written.

    Returns the stored summary, with `refreshed` true for the months that were replaced.
    """
    table = _summary_table(warehouse)
    start = since.replace(day=1)
    in_refresh_window = col("month_start") >= date_literal(start)
    recomputed = materialize(
        _build_summary(warehouse.table("fact_flight").read_from(start))
    )
    months = get_distinct_months(
        recomputed.union(table.read().filter(in_refresh_window)), "month_start"
    )
    if months:
        table.replace_months(recomputed, months)
    return table.read().withColumn("refreshed", in_refresh_window)


def _build_summary(flights: DataFrame) -> DataFrame:
    return aggregate_measures(flights, [month_start(), *_GROUP_KEYS], *_COUNTS)


def _summary_table(warehouse: Warehouse) -> Table:
    return warehouse.table("report_summary", REPORT_SUMMARY, "month_start")
