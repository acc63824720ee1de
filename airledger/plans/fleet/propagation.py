"""Delay propagation between an aircraft's consecutive legs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from airledger.functions.measures import (
    CAUSE_COLUMNS,
    cause_name,
    largest_cause_index,
    clamp_to_zero,
)
from airledger.operators.regression import fit_two_predictor_ols
from airledger.plans.fleet.turnarounds import same_day_turnarounds
from airledger.sources.tables import read_table
from airledger.warehouse.legs import flown_legs, find_leg_runs, with_inbound_leg


def late_aircraft_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each departure delay into minutes inherited from the inbound leg and new minutes.

    The carrier-reported late_aircraft_delay is returned for comparison.
    """
    flights = read_table(spark, data_dir, "fact_flight")
    legs = flown_legs(flights, "dep_delay", "arr_delay", "late_aircraft_delay")
    inherited_minutes = least(
        clamp_to_zero("inbound.arr_delay"), clamp_to_zero("dep_delay")
    )
    return with_inbound_leg(legs, "flight_key", "arr_delay").select(
        "flight_key",
        "tail_number",
        col("inbound.flight_key").alias("inbound_flight_key"),
        col("inbound.arr_delay").alias("inbound_arr_delay"),
        "dep_delay",
        inherited_minutes.alias("inherited_minutes"),
        (clamp_to_zero("dep_delay") - inherited_minutes).alias("originated_minutes"),
        "late_aircraft_delay",
    )


def delay_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace late-aircraft delay back to its root flight, airport and cause.

    A leg continues the chain if it reports late-aircraft delay and departs from the previous leg's
    destination at most one day later.
    """

    def continues_chain(previous_leg: Column, leg: Column) -> Column:
        is_connected = leg.origin_airport_id == previous_leg.dest_airport_id
        within_one_day = datediff(leg.flight_date, previous_leg.flight_date) <= 1
        return (leg.late_aircraft_delay > 0) & is_connected & within_one_day

    cause_minutes = [clamp_to_zero(column) for column in CAUSE_COLUMNS]
    primary_cause = when(
        greatest(*cause_minutes) > 0, largest_cause_index(cause_minutes)
    )
    flights = read_table(spark, data_dir, "fact_flight").withColumn(
        "cause", primary_cause
    )
    chains = find_leg_runs(
        flown_legs(flights, "late_aircraft_delay", "cause"),
        continues=continues_chain,
        first=[
            "flight_key",
            "flight_date",
            "origin_airport_id",
            "late_aircraft_delay",
            "cause",
        ],
        last=["flight_date", "dest_airport_id"],
        totals=["late_aircraft_delay"],
        keep_singles=False,
    )
    propagated_minutes = col("late_aircraft_delay") - zeroifnull(
        "first_late_aircraft_delay"
    )
    return chains.select(
        col("first_flight_key").alias("root_flight_key"),
        "tail_number",
        col("first_origin_airport_id").alias("root_airport_id"),
        coalesce(cause_name(col("first_cause")), lit("unknown")).alias("root_cause"),
        expr("length - 1 AS followers"),
        propagated_minutes.alias("propagated_minutes"),
        col("last_dest_airport_id").alias("last_airport_id"),
    )


def delay_carryover_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress departure delay on inbound delay and scheduled ground time for each carrier.

    carryover is the change in departure delay per minute of inbound delay; ground_time_effect is
    the change per minute of ground time.
    """
    samples = (
        same_day_turnarounds(read_table(spark, data_dir, "fact_flight"))
        .filter("dep_delay IS NOT NULL AND inbound.arr_delay IS NOT NULL")
        .withColumn("inbound_delay", clamp_to_zero("inbound.arr_delay"))
    )
    fits = fit_two_predictor_ols(
        samples,
        "carrier_id",
        "flight_date",
        y="dep_delay",
        x1="inbound_delay",
        x2="ground_minutes",
    )
    return fits.withColumnsRenamed(
        {"slope_1": "carryover", "slope_2": "ground_time_effect"}
    )
