"""Load jobs for the flight fact table and the quarantine table of rejected rows."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor

from airledger.errors import LoadError
from airledger.functions.dates import in_months
from airledger.functions.measures import measure_expr
from airledger.operators.months import get_distinct_months
from airledger.schemas import FACT_COLUMNS
from airledger.session import run_concurrently
from airledger.warehouse import routing
from airledger.warehouse.clock_migration import build_early_fact, migrate_clocks
from airledger.warehouse.dimensions import load_dimensions
from airledger.warehouse.fact import prepare_month, publish_month, upsert
from airledger.warehouse.staging import CLOCK_SOURCES, read_staged
from airledger.warehouse.store import STAR_SCHEMA, Warehouse

log = logging.getLogger(__name__)


def fact_month_load(
    spark: SparkSession, data_dir: str, year: int = 2006, month: int = 1
) -> DataFrame:
    """Cast, key and append one staged month unless already loaded, and return its flights.

    If the month is rejected, an error is logged and the fact table is left unchanged.
    """
    month_start = date(year, month, 1)
    return (
        _warehouse_after_load(spark, data_dir, month_start, force=False)
        .table("fact_flight")
        .read([month_start])
    )


def fact_forced_reload(
    spark: SparkSession, data_dir: str, year: int = 2005, month: int = 12
) -> DataFrame:
    """Overwrite one loaded month from staging and return daily checksums for the whole fact table.

    If the month is rejected, an error is logged and its existing flights are retained.
    """
    flights = _warehouse_after_load(
        spark, data_dir, date(year, month, 1), force=True
    ).read("fact_flight")
    return flights.groupBy("flight_date").agg(
        measure_expr("flights"),
        measure_expr("cancelled_flights"),
        F.sum("arr_delay").alias("arr_delay_minutes"),
        bit_xor("flight_key").alias("key_xor"),
    )


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged flights from all months into the fact table by key.

    Returns the fact table with each flight's action: 'inserted', 'updated', 'unchanged' or 'kept'.
    """
    warehouse = Warehouse.working_copy(spark, data_dir, *STAR_SCHEMA, "bad_rows")
    actions = upsert(warehouse, read_staged(spark, data_dir))
    # Rows outside the staged months are always 'kept', so exclude them from the join.
    flights = warehouse.read("fact_flight")
    in_staged_months = in_months("flight_date", get_distinct_months(actions))
    merged = flights.filter(in_staged_months).join(
        actions.drop("flight_date"), "flight_key", "left"
    )
    merged = merged.unionByName(
        flights.filter(~in_staged_months), allowMissingColumns=True
    )
    return merged.selectExpr(*FACT_COLUMNS, "coalesce(action, 'kept') AS action")


def clock_time_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy fact table and migrate its time strings to typed columns, keeping all rows.

    The legacy schema uses row numbers instead of flight keys, trims tail numbers and truncates
    measures. failed_clocks counts the time strings in each row that could not be parsed.
    """
    warehouse = Warehouse(spark)
    build_early_fact(warehouse, read_staged(spark, data_dir))
    return migrate_clocks(warehouse).select(
        "row_id",
        "flight_date",
        "carrier_id",
        "origin_airport_id",
        "dest_airport_id",
        "tail_number",
        "flight_number",
        "dep_delay",
        "arr_delay",
        *CLOCK_SOURCES,
        "failed_clocks",
    )


def quarantine_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine staged rows that fail validation and return the rejected rows.

    No row is dropped silently: each is either cast and written to accepted_flights or quarantined
    as JSON, once per failed rule in `ROUTING_RULES`. Reruns do not duplicate quarantined rows.
    """
    warehouse = Warehouse.working_copy(spark, data_dir, "bad_rows")
    return routing.route_rows(warehouse, read_staged(spark, data_dir))


def wheels_time_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return a JSON copy of each row with an unparseable take-off or landing time.

    These flights still load with a null time, so the copy is the only record of the raw value.
    Invalid scheduled times do not trigger this rule.
    """
    warehouse = Warehouse.working_copy(spark, data_dir, "bad_rows")
    quarantined = routing.quarantine_wheels_times(
        warehouse, read_staged(spark, data_dir)
    )
    return quarantined.select(
        "source_table",
        "failed_rule",
        "flight_key",
        "wheels_off",
        "wheels_on",
        "row_data",
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined rows and load those that now pass validation.

    Returns each row's outcome: 'unreadable', 'unfit', 'already_loaded', 'repeat' or 'replayed'.
    """
    warehouse = Warehouse.working_copy(spark, data_dir, *STAR_SCHEMA, "bad_rows")
    return routing.replay_quarantine(warehouse).select(
        "quarantine_id",
        "outcome",
        "flight_key",
        "flight_date",
        "wheels_off_time",
        "wheels_on_time",
    )


def _warehouse_after_load(
    spark: SparkSession, data_dir: str, month: date, force: bool
) -> Warehouse:
    warehouse = Warehouse.working_copy(spark, data_dir, *STAR_SCHEMA)
    staged = read_staged(spark, data_dir)
    try:
        _, prepared_month = run_concurrently(
            spark,
            lambda: load_dimensions(warehouse, staged),
            lambda: prepare_month(warehouse, staged, month, force),
        )
        publish_month(warehouse, prepared_month, month)
    except LoadError as error:
        log.error("%s", error)
    return warehouse
