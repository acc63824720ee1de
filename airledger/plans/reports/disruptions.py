"""Flight cancellation and diversion reports.

Cancellation codes and individual diversion stops are not in the fact table, so they are read from
staging.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
)

from airledger.functions.dates import month_start
from airledger.functions.parsing import parse_id, parse_measure, parse_tail
from airledger.schemas import DIVERSION_STOPS
from airledger.sources.tables import read_table
from airledger.warehouse.staging import (
    read_staged,
    aliased_parse_expr,
    parse_staged_rows,
)

# Maps source cancellation codes to reasons.
CANCELLATION_REASONS = {"A": "carrier", "B": "weather", "C": "nas", "D": "security"}

_STOP_FIELDS = ("airport", "airport_id", "total_gtime", "wheels_off", "tail_num")


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged cancellations by carrier, month and reason, with each reason's share.

    Missing or unrecognized codes map to 'unknown'. Rows without a date or carrier are dropped. A
    flight with duplicate staged rows is counted once per distinct reason.
    """
    cases_sql = " ".join(
        f"WHEN '{code}' THEN '{name}'" for code, name in CANCELLATION_REASONS.items()
    )
    reason_sql = f"CASE cancellation_code {cases_sql} ELSE 'unknown' END"
    staged = read_staged(spark, data_dir)
    monthly_total = F.sum("cancellations").over(
        Window.partitionBy("carrier_id", "month_start")
    )
    return (
        parse_staged_rows(
            staged,
            "flight_key",
            "cancelled",
            "carrier_id",
            "flight_date",
            reason=reason_sql,
        )
        .filter("cancelled")
        .groupBy("carrier_id", month_start(), "reason")
        .agg(count_distinct("flight_key").alias("cancellations"))
        .dropna()
        .withColumn("reason_share", col("cancellations") / monthly_total)
    )


def diversion_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outcomes of diverted flights by scheduled destination.

    Arrival delay and extra minutes are averaged over flights that reached the destination, and
    remaining miles over those that did not. multi_stop excludes code 9, which means cancelled after
    take-off.
    """
    extra_minutes_sql = "int(div_actual_elapsed_time) - crs_elapsed_time"
    diverted = read_table(spark, data_dir, "fact_flight").filter("diverted")
    return diverted.groupBy("dest_airport_id").agg(
        count("*").alias("diverted_flights"),
        expr("count_if(div_reached_dest) AS reached"),
        expr("count_if(NOT div_reached_dest) AS not_reached"),
        expr("count_if(div_reached_dest IS NULL) AS outcome_unknown"),
        expr("count_if(div_airport_landings BETWEEN 2 AND 5) AS multi_stop"),
        expr("avg(if(div_reached_dest, div_arr_delay, NULL)) AS mean_arr_delay"),
        expr(
            f"avg(if(div_reached_dest, {extra_minutes_sql}, NULL)) AS mean_extra_minutes"
        ),
        expr("avg(if(NOT div_reached_dest, div_distance, NULL)) AS mean_miles_short"),
    )


def diversion_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate diversion stops by airport, using up to five stops per staged row.

    ended_here counts stops with no subsequent take-off. aircraft_changes counts stops where the
    flight left with a different non-null tail number. Identical stops from duplicate staged rows of
    a flight are deduplicated.
    """
    stop_structs = (
        struct(
            lit(stop),
            *(col(f"div{stop}_{field}").alias(field) for field in _STOP_FIELDS),
        )
        for stop in DIVERSION_STOPS
    )
    has_stop = coalesce(
        *(f"div{stop}_airport_id" for stop in DIVERSION_STOPS)
    ).isNotNull()
    tail_changed_sql = f"{parse_tail('tail_num')} <> {parse_tail('tail_number')}"
    return (
        read_staged(spark, data_dir)
        .filter(has_stop)
        .select(
            expr(aliased_parse_expr("flight_key")),
            "tail_number",
            inline(array(*stop_structs)),
        )
        .distinct()
        .groupBy(expr(parse_id("airport_id")).alias("airport_id"))
        .agg(
            F.max("airport").alias("iata"),
            count("*").alias("landings"),
            expr("count_if(wheels_off IS NULL) AS ended_here"),
            expr(f"count_if({tail_changed_sql}) AS aircraft_changes"),
            expr(f"avg({parse_measure('total_gtime')}) AS mean_ground_minutes"),
        )
        .filter("airport_id IS NOT NULL")
    )
