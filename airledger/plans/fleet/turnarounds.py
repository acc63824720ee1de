"""Scheduled ground time between an aircraft's arrival and its next departure."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead

from airledger.functions.dates import MINUTES_PER_DAY
from airledger.operators import quantiles
from airledger.operators.sequences import with_following
from airledger.sources.tables import read_table
from airledger.warehouse.legs import flown_legs, with_inbound_leg, with_next_leg

_CONNECTS = "following.origin_airport_id = dest_airport_id"


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ground time after each leg whose aircraft next departs from its destination.

    Local times are used as stored, so an arrival after midnight is assigned to its departure date
    and time zones are ignored; `utc_turnarounds` corrects both.
    """
    legs = flown_legs(read_table(spark, data_dir, "fact_flight"), "sched_arr_time")
    legs = with_next_leg(legs, "origin_airport_id", "flight_date", "sched_dep_time")
    gap_days = "bigint(datediff(following.flight_date, flight_date))"
    return legs.filter(_CONNECTS).selectExpr(
        "flight_key",
        "tail_number",
        "flight_date",
        "dest_airport_id AS turnaround_airport_id",
        "sched_arr_time",
        "following.flight_date AS next_flight_date",
        "following.sched_dep_time AS next_dep_time",
        f"{gap_days} * {MINUTES_PER_DAY} + following.sched_dep_time - sched_arr_time"
        " AS turnaround_minutes",
    )


def with_utc_departure(flights: DataFrame, offsets: DataFrame) -> DataFrame:
    """Add `departure` in UTC epoch minutes, dropping flights with no scheduled time or offset.

    Each offset is given a validity period, so a flight matches at most one offset for its origin.
    """
    airport_window = Window.partitionBy("airport_id").orderBy("valid_from")
    offset_periods = offsets.withColumn(
        "valid_to", lead("valid_from").over(airport_window)
    )
    join_condition = expr(
        "origin_airport_id = airport_id AND flight_date >= valid_from"
        " AND (valid_to IS NULL OR flight_date < valid_to)"
    )
    local_minutes = (
        f"bigint(unix_date(flight_date)) * {MINUTES_PER_DAY} + sched_dep_time"
    )
    return (
        flights.filter("sched_dep_time IS NOT NULL")
        .join(offset_periods, join_condition)
        .selectExpr(
            *flights.columns, f"{local_minutes} - utc_offset_minutes AS departure"
        )
    )


def utc_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnarounds in UTC, accounting for time zones, DST changes and overnight legs.

    Departure is the local time minus the origin's UTC offset on that date; arrival adds the
    scheduled duration. Legs with no scheduled departure time or offset are dropped before pairing.
    """
    legs = with_utc_departure(
        flown_legs(read_table(spark, data_dir, "fact_flight"), "crs_elapsed_time"),
        read_table(spark, data_dir, "airport_utc_offsets"),
    )
    sort_keys = ["departure", "flight_key"]
    paired_legs = with_following(
        legs, "tail_number", sort_keys, [*sort_keys, "origin_airport_id"]
    )
    return paired_legs.filter(_CONNECTS).selectExpr(
        "flight_key",
        "tail_number",
        "dest_airport_id AS turnaround_airport_id",
        "following.flight_key AS next_flight_key",
        "timestamp_seconds((departure + crs_elapsed_time) * 60) AS arrival_utc",
        "timestamp_seconds(following.departure * 60) AS next_departure_utc",
        "following.departure - departure - crs_elapsed_time AS turnaround_minutes",
    )


def same_day_turnarounds(flights: DataFrame) -> DataFrame:
    """Return departing legs with their inbound arr_delay and non-negative `ground_minutes`."""
    arrival_columns = ("sched_arr_time", "arr_delay")
    legs = with_inbound_leg(
        flown_legs(flights, "carrier_id", "dep_delay", *arrival_columns),
        *arrival_columns,
    )
    ground_minutes = expr("int(sched_dep_time) - inbound.sched_arr_time")
    return legs.withColumn("ground_minutes", ground_minutes).filter(
        "ground_minutes >= 0"
    )


def airport_turnaround_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise same-day turnaround times and overruns by airport and carrier.

    A turnaround is attributed to the carrier of the departing leg. It is overrun when the inbound
    delay exceeds the scheduled ground time.
    """
    turnarounds = same_day_turnarounds(read_table(spark, data_dir, "fact_flight"))
    return quantiles.group_as_histogram(
        turnarounds.withColumnRenamed("origin_airport_id", "airport_id"),
        ["airport_id", "carrier_id"],
        "ground_minutes",
        expr("count_if(inbound.arr_delay > ground_minutes) AS overruns"),
    ).agg(
        quantiles.size().alias("turnarounds"),
        quantiles.min_value().alias("min_minutes"),
        quantiles.mean().alias("mean_minutes"),
        quantiles.interpolated_quantile(0.5).alias("median_minutes"),
        F.sum("overruns").alias("overrun_turnarounds"),
    )
