"""Aircraft operator history and itinerary continuity checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from airledger.functions.dates import month_start
from airledger.sources.tables import read_table
from airledger.warehouse.legs import flown_legs, find_leg_runs, with_previous_leg


def airframe_operator_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per continuous period in which an aircraft flew for a single carrier.

    A registry holds only the current owner, so the history is derived from flight records. An
    aircraft that returns to a carrier starts a new period.
    """
    operator_periods = find_leg_runs(
        flown_legs(
            read_table(spark, data_dir, "fact_flight"),
            "carrier_id",
            "actual_elapsed_time",
        ),
        continues=lambda previous, current: previous.carrier_id == current.carrier_id,
        first=["flight_key", "carrier_id", "flight_date"],
        last=["carrier_id", "flight_date"],
        totals=["actual_elapsed_time"],
    )
    return operator_periods.selectExpr(
        "tail_number",
        "first_flight_key",
        "first_carrier_id AS carrier_id",
        "first_flight_date",
        "last_flight_date",
        "length AS cycles",
        "actual_elapsed_time AS block_minutes",
    )


def itinerary_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count legs that are inconsistent with the aircraft's previous leg, per carrier and month.

    Turnarounds and delay chains assume complete itineraries, so this indicates their reliability.
    A leg is double_booked if it has the same scheduled departure as the previous leg. Otherwise, an
    origin that differs from the previous destination indicates a diversion or a missing flight.
    """
    legs = flown_legs(
        read_table(spark, data_dir, "fact_flight"), "carrier_id", "diverted"
    )
    legs = with_previous_leg(
        legs, "flight_date", "sched_dep_time", "dest_airport_id", "diverted"
    )
    # Conditions are evaluated in order; the first match applies.
    conditions = {
        "double_booked": "previous.flight_date = flight_date"
        " AND previous.sched_dep_time = sched_dep_time",
        "connected": "previous.dest_airport_id = origin_airport_id",
        "after_diversion": "previous.diverted",
        "unexplained_gaps": "true",
    }
    when_clauses = " ".join(
        f"WHEN {cond} THEN '{name}'" for name, cond in conditions.items()
    )
    return (
        legs.filter("previous IS NOT NULL")
        .withColumn("link", expr(f"CASE {when_clauses} END"))
        .groupBy("carrier_id", month_start())
        .agg(
            count("*").alias("legs"),
            *(count_if(col("link") == name).alias(name) for name in conditions),
        )
        .withColumn("connected_share", expr("connected / legs"))
    )
