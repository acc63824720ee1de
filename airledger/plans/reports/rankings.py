"""Performance rankings of airports, carriers and routes. Rank 1 is the worst; ties share a rank."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from airledger.functions.dates import year_of
from airledger.functions.measures import (
    FLOWN,
    clamp_to_zero,
    aggregate_measures,
    totals,
)
from airledger.operators.ranking import (
    rank_within_group,
    with_ranks,
    with_running_totals,
)
from airledger.schemas import ROUTE
from airledger.sources.tables import read_table
from airledger.warehouse.selection import ALL_FLIGHTS, Selection, read_flights
from airledger.warehouse.star import with_airports

_RANK_COLUMNS = ("on_time_rank", "cancellation_rank")


def worst_airports(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Rank origin airports by on-time departure rate and by cancellation rate.

    An unpartitioned window is safe because there are at most a few thousand airports.
    """
    measures = ("flights", "flown", "on_time_dep_rate", "cancellation_rate")
    airports = read_table(spark, data_dir, "dim_airport").selectExpr(
        "airport_id AS origin_airport_id", "iata", "city_name"
    )
    scores = rank_scores("on_time_dep_rate")
    return (
        aggregate_measures(
            read_flights(spark, data_dir, selection), ["origin_airport_id"], *measures
        )
        .join(airports, "origin_airport_id", "left")
        .select(*airports.columns, *measures)
        .withColumns(
            {name: rank_within_group([], score) for name, score in scores.items()}
        )
    )


def worst_carriers(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Rank carriers within each year by on-time arrival rate and by cancellation rate.

    Carriers that merged or share a code stay separate; see `merged_carrier_reliability`.
    """
    measures = ("flights", "flown", "on_time_arr_rate", "cancellation_rate")
    scores = rank_scores("on_time_arr_rate")
    return (
        aggregate_measures(
            read_flights(spark, data_dir, selection),
            [year_of(), "carrier_id"],
            *measures,
        )
        .join(read_table(spark, data_dir, "dim_carrier"), "carrier_id", "left")
        .select("yr", "carrier_id", "airline_name", *measures)
        .withColumns(
            {name: rank_within_group(["yr"], score) for name, score in scores.items()}
        )
    )


def worst_routes(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Rank directed routes by on-time arrival rate and by cancellation rate.

    Routes grow quadratically with airports, so the ranking strategy depends on the route count.
    """
    measures = ("flights", "flown", "on_time_arr_rate", "cancellation_rate")
    routes = aggregate_measures(
        read_flights(spark, data_dir, selection), ROUTE, *measures
    )
    ranked = with_ranks(routes, [], rank_scores("on_time_arr_rate"))
    enriched = with_airports(ranked, read_table(spark, data_dir, "dim_airport"), "iata")
    return enriched.select(
        *ROUTE, "origin_iata", "dest_iata", *measures, *_RANK_COLUMNS
    )


def delay_concentration(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Compute cumulative shares of arrival delay and flights by airport and by route, worst first.

    Each level is ranked by total arrival delay minutes. A cumulative delay share above the
    cumulative flight share means delay is more concentrated than traffic volume explains.
    """
    flown = read_flights(spark, data_dir, selection).filter(FLOWN)
    routes = flown.groupBy(*ROUTE).agg(
        count("*").alias("flown"),
        F.sum(clamp_to_zero("arr_delay")).alias("delay_minutes"),
    )
    group_totals = (
        routes.groupingSets([ROUTE[:1], ROUTE], *ROUTE)
        .agg(*totals("flown", "delay_minutes"))
        .selectExpr(
            "*",
            "if(dest_airport_id IS NULL, 'airport', 'route') AS level",
            "1 AS groups",
        )
    )
    order_by = [desc("delay_minutes"), *ROUTE]
    ranked = with_running_totals(
        group_totals, ["level"], order_by, ["groups", "delay_minutes", "flown"]
    )
    return ranked.selectExpr(
        "level",
        "running_groups AS rank_no",
        *ROUTE,
        "flown",
        "delay_minutes",
        "try_divide(running_delay_minutes, total_delay_minutes) AS cumulative_delay_share",
        "try_divide(running_flown, total_flown) AS cumulative_flight_share",
    )


def rank_scores(on_time_col: str) -> dict[str, Column]:
    """Map each rank column to its ascending sort expression."""
    return dict(
        zip(_RANK_COLUMNS, (col(on_time_col), -col("cancellation_rate")), strict=True)
    )
