"""Estimate the causal effect of an airport's congestion on delays at other airports.

Congestion is correlated across airports through confounders such as shared weather, seasonal
demand and tightly scheduled routes. To control for these, the estimate compares aircraft that
depart from the *same* airport on the *same* day, and so share its weather, season and queues, but
that arrived from different source airports. If aircraft from an unusually congested source depart
later than the others, the difference is attributed to propagated delay.

- Congestion is the source's daily mean departure delay minus its monthly mean. The daily mean
  excludes the aircraft's own legs (leave-one-out), so its own delays do not leak into the predictor.
- The regression controls for the other aircraft's congestion exposure, and a per-source intercept
  absorbs persistent schedule differences, such as shorter turnarounds or later departure times.

This measures the delay that aircraft propagate to their next departure. It is a lower bound for two
reasons: delay that affects all traffic at the receiving airport equally is indistinguishable from
local weather and is not counted, and congestion is noisy for sources with few daily flights.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, regr_slope, trunc

from airledger.functions.measures import FLOWN, totals
from airledger.operators.regression import fit_controlled_slope
from airledger.operators.skew import task_count
from airledger.session import materialize
from airledger.sources.tables import read_table
from airledger.warehouse.legs import flown_legs, with_inbound_leg


def compute_congestion_exposures(flights: DataFrame) -> DataFrame:
    """Aggregate turnarounds, congestion and delay by date, source airport and receiving airport.

    The stage that sorts itineraries only pairs each leg with its inbound leg. Later steps work on
    one airport-day at a time, so the data is repartitioned by source airport and date, with a
    partition count that scales with the number of flights.
    """
    month_window = Window.partitionBy(
        "source_airport_id", trunc("flight_date", "month")
    )
    daily_source_delays = (
        flights.filter(f"{FLOWN} AND dep_delay IS NOT NULL")
        .groupBy(col("origin_airport_id").alias("source_airport_id"), "flight_date")
        .agg(F.sum("dep_delay").alias("minutes"), count("*").alias("departures"))
        .withColumn(
            "usual",
            F.sum("minutes").over(month_window)
            / F.sum("departures").over(month_window),
        )
    )
    legs = with_inbound_leg(flown_legs(flights, "dep_delay"), "origin_airport_id")
    # Emit two rows per leg: a departure keyed by its origin and a turnaround keyed by the inbound origin.
    unpivot_roles_sql = """stack(2, origin_airport_id, NULL, inbound.origin_airport_id, origin_airport_id)
        AS (source_airport_id, receiver)"""
    source_day_keys = ["source_airport_id", "flight_date"]
    aircraft_window = Window.partitionBy(*source_day_keys, "tail_number")
    aircraft_totals = {
        name: F.sum(expr(f"if(receiver IS NULL, {value}, 0)")).over(aircraft_window)
        for name, value in (("own_legs", "1"), ("own_delay", "dep_delay"))
    }
    return (
        legs.filter("dep_delay IS NOT NULL")
        .selectExpr("tail_number", "flight_date", "dep_delay", unpivot_roles_sql)
        .filter("source_airport_id IS NOT NULL")
        .repartition(
            task_count(flights.sparkSession, flights.count()), *source_day_keys
        )
        .withColumns(aircraft_totals)
        .filter("receiver <> source_airport_id")
        .join(daily_source_delays, source_day_keys)
        .filter("departures > own_legs")
        .withColumn(
            "congestion",
            expr("(minutes - own_delay) / (departures - own_legs) - usual"),
        )
        .groupBy("flight_date", "source_airport_id", "receiver")
        .agg(
            count("*").alias("turnarounds"),
            *totals("congestion"),
            expr("sum(greatest(congestion, 0)) AS excess_congestion"),
            F.sum("dep_delay").alias("delay"),
        )
    )


def estimate_congestion_effects(
    flights: DataFrame, reliable_days: int = 30
) -> DataFrame:
    """Estimate the effect per source airport, plus a pooled effect with a null source_airport_id."""
    receiver_day_window = Window.partitionBy("receiver", "flight_date")
    other_source_totals = {
        f"other_{name}": F.sum(name).over(receiver_day_window) - col(name)
        for name in ("turnarounds", "congestion", "delay")
    }
    exposures = materialize(
        compute_congestion_exposures(flights).withColumns(other_source_totals)
    ).withColumn("source_airport_id", expr("explode(array(source_airport_id, NULL))"))
    contrasts = exposures.filter("other_turnarounds > 0").selectExpr(
        "source_airport_id",
        "flight_date",
        "turnarounds * other_turnarounds / (turnarounds + other_turnarounds) AS weight",
        "delay / turnarounds - other_delay / other_turnarounds AS gap",
        "congestion / turnarounds AS own",
        "other_congestion / other_turnarounds AS theirs",
    )
    fits = fit_controlled_slope(
        contrasts,
        "source_airport_id",
        "flight_date",
        "weight",
        y="gap",
        x="own",
        control="theirs",
    ).withColumnRenamed("source_airport_id", "fitted")
    unadjusted_slope = regr_slope(
        expr("delay / turnarounds"), expr("congestion / turnarounds")
    )
    source_stats = exposures.groupBy("source_airport_id").agg(
        *totals("turnarounds", "excess_congestion"),
        unadjusted_slope.alias("unadjusted_effect"),
    )
    return source_stats.join(
        fits, expr("source_airport_id <=> fitted"), "left"
    ).selectExpr(
        "source_airport_id",
        "turnarounds",
        "coalesce(clusters, 0) AS compared_days",
        "slope AS effect",
        "standard_error",
        f"standard_error IS NOT NULL AND clusters >= {reliable_days} AS reliable",
        "slope * excess_congestion AS caused_minutes",
        "unadjusted_effect",
    )


def congestion_causal_effect(
    spark: SparkSession, data_dir: str, reliable_days: int = 30
) -> DataFrame:
    """Estimate downstream departure delay minutes per minute of congestion at each source airport.

    Every identifiable effect is returned, regardless of sample size; `reliable` flags estimates
    based on at least `reliable_days` days. caused_minutes applies the effect to all days on which
    the source had above-average congestion. unadjusted_effect is the naive, confounded slope.
    """
    return estimate_congestion_effects(
        read_table(spark, data_dir, "fact_flight"), reliable_days
    )
