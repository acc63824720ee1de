"""Dimension loads, run before the fact load so that every foreign key resolves.

Each load inserts the staged members missing from its dimension in a single commit and never
updates existing members. Staged values are deduplicated before parsing or comparison, so a load
costs one scan of a few columns.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from airledger.errors import NoValidDatesError
from airledger.functions.parsing import parse_id, parse_integer
from airledger.operators.merging import upsert
from airledger.schemas import CARRIER_REFERENCE
from airledger.session import materialize, run_concurrently
from airledger.sources.versioned import WriteResult
from airledger.warehouse.staging import (
    count_airport_mentions,
    count_staged_dates,
    aliased_parse_expr,
    parse_staged_rows,
)
from airledger.warehouse.store import DIMENSIONS, Warehouse

log = logging.getLogger(__name__)

# Use lookups because date_format converts through the session time zone, which may skip a day.
_DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
_MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()


def build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build date dimension rows from `start_date` to `end_date` inclusive, with is_holiday false."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    dates = offsets.selectExpr(
        f"date_add(DATE '{start_date}', CAST(id AS int)) AS flight_date"
    )
    return dates.selectExpr(
        "flight_date",
        "smallint(year(flight_date)) AS yr",
        "smallint(quarter(flight_date)) AS qtr",
        "smallint(weekofyear(flight_date)) AS week_of_year",
        "smallint(month(flight_date)) AS mnth",
        "smallint(day(flight_date)) AS dt",
        f"elt(weekday(flight_date) + 1, {', '.join(map(repr, _DAY_NAMES))}) AS day_name",
        f"elt(month(flight_date), {', '.join(map(repr, _MONTH_NAMES))}) AS month_name",
        "weekday(flight_date) >= 5 AS is_weekend",
        "false AS is_holiday",
    )


def load_dates(warehouse: Warehouse, staged: DataFrame) -> WriteResult:
    """Insert all missing dates in the staged date range, including dates with no flights."""
    start_date, end_date = (
        count_staged_dates(staged)
        .agg(F.min("flight_date"), F.max("flight_date"))
        .first()
    )
    if start_date is None:
        raise NoValidDatesError("staging holds no valid flight date")
    return _insert_missing_members(
        warehouse, "dim_date", build_calendar(warehouse.spark, start_date, end_date)
    )


def load_carriers(warehouse: Warehouse, staged: DataFrame) -> WriteResult:
    """Insert new reference carriers, plus inferred members for those found only in flight data."""
    reference_df = warehouse.read("carrier_reference").withColumn(
        "is_inferred", lit(False)
    )
    staged_carriers = staged.select(
        "dot_id_reporting_airline", "iata_code_reporting_airline"
    ).distinct()
    inferred_df = (
        staged_carriers.selectExpr(
            aliased_parse_expr("carrier_id"), "iata_code_reporting_airline AS iata"
        )
        .groupBy("carrier_id")
        .agg(F.max("iata").alias("iata"))
        .join(reference_df, "carrier_id", "left_anti")
        .selectExpr(
            "carrier_id",
            "coalesce(iata, '??') AS iata",
            "concat('Unknown carrier ', carrier_id) AS airline_name",
            "true AS is_inferred",
        )
    )
    members = reference_df.unionByName(inferred_df, allowMissingColumns=True)
    return _insert_missing_members(warehouse, "dim_carrier", members)


def load_airports(warehouse: Warehouse, staged: DataFrame) -> WriteResult:
    """Insert new origin and destination airports, using the lexicographic max of each attribute."""
    attributes = ("iata", "city_name", "state_fips", "state_name")
    airports = (
        count_airport_mentions(staged, "airport_id", *attributes)
        .groupBy(expr(parse_id("airport_id")).alias("airport_id"))
        .agg(*(F.max(name).alias(name) for name in attributes))
        .withColumn("state_fips", expr(parse_integer("state_fips", "smallint")))
    )
    return _insert_missing_members(warehouse, "dim_airport", airports)


def load_airframes(warehouse: Warehouse, staged: DataFrame) -> WriteResult:
    """Insert new tail numbers. Their statistics are computed after the fact load."""
    return _insert_missing_members(
        warehouse, "dim_airframe", parse_staged_rows(staged, "tail_number").distinct()
    )


def load_dimensions(warehouse: Warehouse, staged: DataFrame) -> dict[str, int]:
    """Load all four dimensions concurrently and return the number of rows inserted into each."""

    def try_load_dates() -> int:
        try:
            return load_dates(warehouse, staged).count
        except NoValidDatesError as error:
            log.warning("calendar left as it is: %s", error)
            return 0

    insert_counts = run_concurrently(
        warehouse.spark,
        try_load_dates,
        lambda: load_carriers(warehouse, staged).count,
        lambda: load_airports(warehouse, staged).count,
        lambda: load_airframes(warehouse, staged).count,
    )
    return dict(zip(DIMENSIONS, insert_counts, strict=True))


def merge_carrier_list(warehouse: Warehouse) -> DataFrame:
    """Upsert the manually maintained carrier reference into dim_carrier, resolving inferred members.

    Fleet statistics are preserved and no rows are deleted. Returns the dimension with each row's
    merge action.
    """
    carriers = warehouse.table("dim_carrier")
    reference_df = warehouse.read("carrier_reference").withColumn(
        "is_inferred", lit(False)
    )
    merged = materialize(
        upsert(carriers.read(), reference_df, "carrier_id", CARRIER_REFERENCE.names[1:])
    )
    carriers.replace(merged)
    return merged


def mark_holidays(warehouse: Warehouse, holidays: DataFrame) -> None:
    """Set is_holiday in dim_date for the dates in `holidays` and clear it for all others."""
    dim_date = warehouse.table("dim_date")
    dim_date.replace(with_holiday_flag(dim_date.read().drop("is_holiday"), holidays))


def with_holiday_flag(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add is_holiday for each flight_date, deduplicating `holidays` to avoid join fan-out."""
    holiday_dates = holidays.selectExpr(
        "holiday_date AS flight_date", "true AS is_holiday"
    ).distinct()
    return df.join(holiday_dates, "flight_date", "left").fillna({"is_holiday": False})


def _insert_missing_members(
    warehouse: Warehouse, table_name: str, members: DataFrame
) -> WriteResult:
    table = warehouse.table(table_name)
    key = table.schema.names[0]
    result = table.append(
        members.dropna(subset=key).join(table.read(), key, "left_anti")
    )
    log.info("%s gained %d members", table_name, result.count)
    return result
