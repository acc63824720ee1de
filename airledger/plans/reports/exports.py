"""Denormalized star schema export for reporting tools."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airledger.sources.tables import read_table
from airledger.warehouse.star import star_join
from airledger.warehouse.store import Warehouse

EXPORT_COLUMNS = (
    *("flight_key", "flight_date", "yr", "qtr", "day_name", "is_weekend"),
    *("carrier_id", "airline_name"),
    *("origin_iata", "origin_city_name", "origin_state_name"),
    *("dest_iata", "dest_city_name", "dest_state_name"),
    *("tail_number", "airframe_first_flight_date"),
    *("dep_delay", "arr_delay", "cancelled", "diverted"),
)


def star_schema_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all flights with their reporting dimension attributes, overwriting the previous export.

    The airport dimension is joined twice, as origin and as destination. The export has exactly one
    row per fact table row.
    """
    export = star_join(partial(read_table, spark, data_dir), EXPORT_COLUMNS).select(
        *EXPORT_COLUMNS
    )
    return Warehouse(spark, target).table("flight_export").replace(export)
