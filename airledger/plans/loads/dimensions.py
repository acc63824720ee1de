"""Load and update jobs for individual dimension tables."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when

from airledger.errors import NoValidDatesError
from airledger.schemas import DIM_CARRIER, ROUTE
from airledger.session import run_concurrently
from airledger.sources.tables import read_table
from airledger.sources.versioned import WriteResult
from airledger.warehouse import dimensions, statistics
from airledger.warehouse.airport_history import airport_versions, update_airport_history
from airledger.warehouse.staging import read_staged
from airledger.warehouse.star import with_airports
from airledger.warehouse.store import Warehouse

log = logging.getLogger(__name__)

# Pack both airport ids into one 64-bit key, which is unique for the 32-bit ids that loads accept.
_ROUTE_KEY = """CASE
    WHEN try_cast(origin_airport_id AS int) IS NULL OR try_cast(dest_airport_id AS int) IS NULL
        THEN xxhash64(origin_airport_id, dest_airport_id)
    ELSE shiftleft(origin_airport_id, 32) | (dest_airport_id & 4294967295)
END AS route_key"""


def dim_date_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend dim_date to cover the staged dates; return all rows, flagging new ones as `inserted`.

    Dates without flights are added too, so that time series have no gaps. If staging has no valid
    dates, an error is logged and nothing is inserted.
    """
    return _with_inserted_rows(spark, data_dir, "dim_date", dimensions.load_dates)


def dim_airport_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new origin and destination airports; return all rows with an `inserted` flag.

    Existing airports keep their original attributes. If staged rows for a new airport conflict,
    each attribute takes its maximum string value, so the result is independent of row order.
    """
    return _with_inserted_rows(spark, data_dir, "dim_airport", dimensions.load_airports)


def dim_airframe_key_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new tail numbers before the fact load; return all rows with an `inserted` flag.

    Tail numbers are loaded verbatim, except for the placeholder for an unknown aircraft. New rows
    have no statistics yet.
    """
    return _with_inserted_rows(
        spark, data_dir, "dim_airframe", dimensions.load_airframes
    )


def dim_carrier_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert carriers from the reference table, and inferred members for unlisted carriers.

    Returns the dimension with each row's member_source: 'existing', 'reference' or 'inferred'.
    """
    carriers = _with_inserted_rows(
        spark,
        data_dir,
        "dim_carrier",
        dimensions.load_carriers,
        also="carrier_reference",
    )
    source = "if(inserted, if(is_inferred, 'inferred', 'reference'), 'existing') AS member_source"
    return carriers.selectExpr(*DIM_CARRIER.names, source)


def carrier_attribute_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert carrier names, codes and mergers from the reference table, preserving fleet data.

    No history is kept (SCD Type 1). Returns the dimension with each row's action: 'inserted',
    'updated', 'unchanged', or 'kept' for a carrier missing from the reference table.
    """
    warehouse = Warehouse.working_copy(
        spark, data_dir, "dim_carrier", "carrier_reference"
    )
    return dimensions.merge_carrier_list(warehouse).select(*DIM_CARRIER.names, "action")


def airframe_stats_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each aircraft's lifetime utilisation and return the updated dimension.

    Only flown flights count, since a cancelled one has a scheduled distance but causes no wear. An
    aircraft with no flown flights keeps its existing statistics.
    """
    warehouse = Warehouse.working_copy(spark, data_dir, "dim_airframe", "fact_flight")
    stats = statistics.airframe_statistics(
        statistics.flight_usage(warehouse.read("fact_flight"))
    )
    return statistics.update_dimension(warehouse, "dim_airframe", stats)


def carrier_stats_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each carrier's fleet list and size and return the updated dimension.

    The list holds every tail number ever scheduled for the carrier, sorted and joined by ', '. A
    carrier with no tail numbers keeps its existing list.
    """
    warehouse = Warehouse.working_copy(spark, data_dir, "dim_carrier", "fact_flight")
    fleets = statistics.carrier_fleets(
        statistics.flight_usage(warehouse.read("fact_flight"))
    )
    return statistics.update_dimension(warehouse, "dim_carrier", fleets).select(
        DIM_CARRIER.names
    )


def continuous_hops_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the maximum and mean length of each aircraft's runs of connected legs.

    A run continues while each leg departs from the previous leg's destination, regardless of
    ground time. Returns both statistics for every aircraft in the dimension.
    """
    warehouse = Warehouse.working_copy(spark, data_dir, "dim_airframe", "fact_flight")
    hop_stats = statistics.continuous_hops(warehouse.read("fact_flight"))
    return statistics.update_dimension(warehouse, "dim_airframe", hop_stats).select(
        hop_stats.columns
    )


def airport_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track airport code, city and state as SCD Type 2 versions with valid_from and valid_to.

    Historical flights can then be reported under the name the airport had at the time. The most
    frequent spelling is used for each day, so an isolated typo does not create a version. valid_to
    is exclusive.
    """
    warehouse = Warehouse.working_copy(spark, data_dir, "dim_airport")
    return update_airport_history(warehouse, read_staged(spark, data_dir))


def airport_version_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the airport dimension keyed by sequence id, and flag duplicate keys.

    The source issues a new sequence id whenever an airport changes, so each should have exactly one
    set of attributes. The state suffix is stripped from city names.
    """
    table = Warehouse(spark, target).table("dim_airport_version")
    versions = table.replace(airport_versions(read_staged(spark, data_dir)))
    duplicate_count = (
        versions.filter("seq_repeated").select("airport_seq_id").distinct().count()
    )
    if duplicate_count:
        log.warning(
            "%d sequence ids have several descriptions; see seq_repeated",
            duplicate_count,
        )
    return versions


def route_dimension_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build a dimension of directed routes and a table mapping each flight to its route_key.

    The key is derived from the two airport ids, so the mapping requires no join.
    """
    warehouse = Warehouse(spark, target)
    flights = read_table(spark, data_dir, "fact_flight")
    routes = route_dimension(flights, read_table(spark, data_dir, "dim_airport"))
    flight_routes = flights.selectExpr("flight_key", _ROUTE_KEY)
    dimension, _ = run_concurrently(
        spark,
        lambda: warehouse.table("dim_route").replace(routes),
        lambda: warehouse.table("flight_route").replace(flight_routes),
    )
    return dimension


def route_dimension(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each route's name, flight and carrier counts, date range and modal distance."""
    route_variants = flights.groupBy(*ROUTE, "carrier_id", "distance").agg(
        count("*").alias("flights"),
        F.min("flight_date").alias("first_flight_date"),
        F.max("flight_date").alias("last_flight_date"),
    )
    distance_window = Window.partitionBy(*ROUTE).orderBy("distance").rangeBetween(0, 0)
    distance_frequency = when(
        col("distance").isNotNull(), F.sum("flights").over(distance_window)
    )
    routes = (
        route_variants.withColumn("votes", distance_frequency)
        .groupBy(*ROUTE)
        .agg(
            F.sum("flights").alias("flights"),
            count_distinct("carrier_id").alias("carriers"),
            F.min("first_flight_date").alias("first_flight_date"),
            F.max("last_flight_date").alias("last_flight_date"),
            expr(
                "min(if(votes IS NULL, NULL, struct(-votes, distance))).distance AS distance"
            ),
        )
    )
    route_name = "concat(origin_iata, '-', dest_iata) AS route_name"
    measures = routes.columns[len(ROUTE) :]
    return with_airports(routes, airports, "iata").selectExpr(
        *ROUTE, _ROUTE_KEY, route_name, *measures
    )


def _with_inserted_rows(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    loader: Callable[[Warehouse, DataFrame], WriteResult],
    also: str | None = None,
) -> DataFrame:
    warehouse = Warehouse.working_copy(
        spark, data_dir, *filter(None, (table_name, also))
    )
    existing = warehouse.read(table_name).withColumn("inserted", lit(False))
    try:
        write_result = loader(warehouse, read_staged(spark, data_dir))
    except NoValidDatesError as error:
        log.error("%s", error)
        return existing
    return existing.union(write_result.rows.withColumn("inserted", lit(True)))
