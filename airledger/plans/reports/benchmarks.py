"""Benchmark carrier metrics against baselines computed at a coarser grain.

Baseline windows run over counts pre-aggregated by carrier and airport rather than over individual
flights. Each airport has one row per carrier, so hubs do not skew the partitions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from airledger.functions.dates import month_start, year_of
from airledger.functions.measures import FLOWN, rate, aggregate_measures, totals
from airledger.operators.ranking import rank_within_group
from airledger.session import materialize
from airledger.sources.tables import read_table


def cancellation_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's cancellations with the all-carrier baseline by airport and year.

    The baseline includes the carrier itself. It helps distinguish carrier-specific problems from
    airport-wide ones.
    """
    flights = read_table(spark, data_dir, "fact_flight")
    keys = [year_of(), "origin_airport_id", "carrier_id"]
    airport_year_window = Window.partitionBy("yr", "origin_airport_id")
    return (
        aggregate_measures(flights, keys, "flights", "cancelled_flights")
        .select(
            "*",
            F.sum("flights").over(airport_year_window).alias("all_carriers_flights"),
            F.sum("cancelled_flights")
            .over(airport_year_window)
            .alias("all_carriers_cancelled"),
        )
        .select(
            "*",
            try_divide("cancelled_flights", "all_carriers_cancelled").alias(
                "cancellation_share"
            ),
            rate("cancellation_rate"),
            expr("all_carriers_cancelled / all_carriers_flights AS all_carriers_rate"),
        )
    )


def carrier_airport_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's on-time departure rate at each airport with three baselines.

    The baselines are the airport-wide, carrier-wide and network-wide rates.
    """
    flown = read_table(spark, data_dir, "fact_flight").filter(FLOWN)
    keys = ["carrier_id", "origin_airport_id"]
    counts = materialize(aggregate_measures(flown, keys, "flown", "on_time_departures"))

    def on_time_rate_by(key: str) -> Column:
        window = Window.partitionBy(key)
        return F.sum("on_time_departures").over(window) / F.sum("flown").over(window)

    network_rate = counts.agg(
        try_divide(F.sum("on_time_departures"), F.sum("flown"))
    ).scalar()
    return counts.select(
        *keys,
        "flown",
        rate("on_time_dep_rate").alias("focus_rate"),
        on_time_rate_by("origin_airport_id").alias("airport_rate"),
        on_time_rate_by("carrier_id").alias("carrier_rate"),
        network_rate.alias("network_rate"),
    )


def mix_adjusted_carrier_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers per year by on-time departure rate, adjusted for airport and month mix.

    Unadjusted rates penalize carriers based at congested airports, even if they outperform their
    peers there. expected_rate is the all-carrier rate for each airport and month, weighted by the
    carrier's flights. adjusted_rank orders by `gap` (actual minus expected rate) and plain_rank by
    the actual rate. Rank 1 is the worst.
    """
    flown = read_table(spark, data_dir, "fact_flight").filter(FLOWN)
    keys = [month_start(), "origin_airport_id", "carrier_id"]
    peer_window = Window.partitionBy("month_start", "origin_airport_id")
    baseline_rate = F.sum("on_time_departures").over(peer_window) / F.sum("flown").over(
        peer_window
    )
    return (
        aggregate_measures(flown, keys, "flown", "on_time_departures")
        .withColumn("expected", col("flown") * baseline_rate)
        .groupBy(year_of("month_start"), "carrier_id")
        .agg(*totals("flown", "on_time_departures", "expected"))
        .withColumn("expected_rate", expr("expected / flown"))
        .select("yr", "carrier_id", "flown", rate("on_time_dep_rate"), "expected_rate")
        # Round so that floating-point summation order across tasks cannot break ties.
        .withColumn("gap", expr("round(on_time_dep_rate - expected_rate, 12)"))
        .withColumn("plain_rank", rank_within_group(["yr"], col("on_time_dep_rate")))
        .withColumn("adjusted_rank", rank_within_group(["yr"], col("gap")))
    )
