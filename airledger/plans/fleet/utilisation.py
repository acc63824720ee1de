"""Carrier fleet composition and aircraft utilisation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    sort_array,
    struct,
    when,
)

from airledger.functions.dates import year_of
from airledger.functions.measures import join_with_commas, rounded_mean, totals
from airledger.operators.ranking import with_ranks
from airledger.sources.tables import read_table
from airledger.warehouse.legs import flown_legs


def airframe_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scheduled cycles, block time and distance per tail number.

    Cancelled flights are included and lower the averages. Null tail numbers form their own group.
    """
    block_minutes = F.sum("actual_elapsed_time")
    cycles = count("*")
    return (
        read_table(spark, data_dir, "fact_flight")
        .groupBy("tail_number")
        .agg(
            F.min("flight_date").alias("first_flight_date"),
            F.max("flight_date").alias("last_flight_date"),
            cycles.alias("cycles"),
            block_minutes.alias("block_minutes"),
            F.sum("distance").alias("distance_flown"),
            expr("sum(actual_elapsed_time) div count(*) AS whole_minutes_per_cycle"),
            rounded_mean(block_minutes, cycles).alias("avg_minutes_per_cycle"),
            F.min("carrier_id").alias("min_carrier_id"),
        )
    )


def airframe_wear_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank aircraft within each carrier and year by cycles per active day, highest first.

    Airframe wear depends on take-offs and landings rather than hours. An aircraft that changed
    carriers has a row for each, and ties share a rank.
    """
    daily_usage = (
        flown_legs(
            read_table(spark, data_dir, "fact_flight"),
            "carrier_id",
            "actual_elapsed_time",
        )
        .groupBy("carrier_id", "tail_number", "flight_date")
        .agg(count("*").alias("cycles"), F.sum("actual_elapsed_time").alias("minutes"))
    )
    yearly_usage = (
        daily_usage.groupBy("carrier_id", year_of(), "tail_number")
        .agg(
            *totals("cycles"),
            count("*").alias("active_days"),
            (F.sum("minutes") / 60).alias("block_hours"),
        )
        .withColumn("cycles_per_day", expr("cycles / active_days"))
        .withColumn("hours_per_day", expr("block_hours / active_days"))
    )
    return with_ranks(
        yearly_usage, ["carrier_id", "yr"], {"wear_rank": -col("cycles_per_day")}
    )


def carrier_station_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the aircraft that each carrier schedules out of each airport.

    Cancelled flights are included. carrier_pairings is the carrier's total number of distinct
    (aircraft, origin airport) pairs.
    """
    station_keys = ("carrier_id", "origin_airport_id")
    pairings = (
        read_table(spark, data_dir, "fact_flight")
        .select(*station_keys, "tail_number")
        .distinct()
    )
    station_fleets = pairings.groupBy(*station_keys).agg(
        count("tail_number").alias("airframes"),
        join_with_commas(sort_array(collect_list("tail_number"))).alias("tail_numbers"),
    )
    # Aggregate separately: a window would shuffle all of a carrier's lists into one task.
    carrier_totals = pairings.groupBy("carrier_id").agg(
        count("tail_number").alias("carrier_pairings")
    )
    return station_fleets.join(carrier_totals, "carrier_id")


def carrier_fleet_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each carrier's aircraft by fleet entry date, and count transfers from other carriers.

    An aircraft enters a fleet with its first scheduled flight for the carrier. It counts as
    taken_over if another carrier scheduled it on an earlier date.
    """
    fleet_entries = (
        read_table(spark, data_dir, "fact_flight")
        .groupBy("carrier_id", "tail_number")
        .agg(F.min("flight_date").alias("joined"))
        .withColumn(
            "first_seen", F.min("joined").over(Window.partitionBy("tail_number"))
        )
    )
    has_tail = col("tail_number").isNotNull()
    sorted_entries = sort_array(
        collect_list(when(has_tail, struct("joined", "tail_number")))
    )
    return fleet_entries.groupBy("carrier_id").agg(
        count("tail_number").alias("airframes"),
        count_if(has_tail & (col("first_seen") < col("joined"))).alias("taken_over"),
        join_with_commas(sorted_entries["tail_number"]).alias("roster"),
    )
