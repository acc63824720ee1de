"""Carrier merger resolution, accounting for reused IATA codes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    last,
    when,
)

from airledger.functions.dates import year_of
from airledger.functions.measures import rate, aggregate_measures, totals
from airledger.operators.graphs import find_terminal_nodes
from airledger.sources.tables import read_table


def find_successors(carriers: DataFrame) -> DataFrame:
    """Map each merged carrier (`node`) to the carrier that acquired it (`successor`).

    The successor is the holder of the merged_into code with the next later active_through, found
    by scanning code holders and acquired carriers together in descending order. Its active_through
    is always strictly later, so the edges cannot form a cycle.
    """
    code_holders = carriers.selectExpr(
        "iata AS code", "active_through", "false AS bought", "carrier_id"
    )
    acquired = carriers.dropna(subset=["merged_into", "active_through"]).selectExpr(
        "merged_into", "active_through", "true", "carrier_id"
    )
    code_window = (
        Window.partitionBy("code")
        .orderBy(desc_nulls_first("active_through"), desc("bought"), desc("carrier_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    successor_id = last(when(~col("bought"), col("carrier_id")), ignorenulls=True).over(
        code_window
    )
    return (
        code_holders.union(acquired)
        .withColumn("successor", successor_id)
        .filter("bought AND successor IS NOT NULL")
        .selectExpr("carrier_id AS node", "successor")
    )


def merged_carrier_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly reliability per surviving airline, including the carriers it acquired.

    Mergers are resolved transitively. Pre-merger flights are also attributed to the surviving
    carrier, so that years stay comparable.
    """
    carriers = read_table(spark, data_dir, "dim_carrier")
    survivors = find_terminal_nodes(find_successors(carriers)).withColumnRenamed(
        "node", "carrier_id"
    )
    airline_names = carriers.selectExpr(
        "carrier_id AS surviving_carrier_id", "airline_name"
    )
    measures = ("flights", "cancelled_flights", "flown", "on_time_arrivals")
    return (
        aggregate_measures(
            read_table(spark, data_dir, "fact_flight"),
            ["carrier_id", year_of()],
            *measures
        )
        .join(survivors, "carrier_id", "left")
        .groupBy(coalesce("end", "carrier_id").alias("surviving_carrier_id"), "yr")
        .agg(count("*").alias("member_carriers"), *totals(*measures))
        .join(airline_names, "surviving_carrier_id", "left")
        .select(
            "surviving_carrier_id",
            "yr",
            "airline_name",
            "member_carriers",
            "flights",
            rate("cancellation_rate"),
            rate("on_time_arr_rate"),
        )
    )
