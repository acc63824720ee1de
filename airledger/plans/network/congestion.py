"""Airport congestion and delay propagation between airports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    first,
    floor,
    sequence,
    when,
)

from airledger.functions.dates import MINUTES_PER_DAY
from airledger.functions.measures import FLOWN, LATE_MINUTES, clamp_to_zero, totals
from airledger.operators.graphs import find_min_temporal_hops, page_rank
from airledger.schemas import ROUTE
from airledger.session import materialize
from airledger.sources.tables import read_table


def taxi_queue_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean taxi-out time by airport and take-off queue length.

    A flight's queue length is the number of other aircraft still taxiing in the minute it leaves
    the gate, computed as a running sum of gate departures minus take-offs. taxi_out_ratio is
    relative to the airport's shortest queue. An aircraft still taxiing at midnight is added again
    on the next day, so the window can be partitioned by airport and day, with at most one row per
    minute.
    """
    day_minutes = MINUTES_PER_DAY
    gate_departure_sql = (
        f"bigint(unix_date(flight_date)) * {day_minutes} + sched_dep_time + dep_delay"
    )
    queue_events_sql = f"""stack(2,
        greatest(gate, day * {day_minutes}), 1, if(gate >= day * {day_minutes}, taxi_out, NULL),
        least(gate + taxi_out, (day + 1) * {day_minutes}), -1, NULL) AS (minute, change, minutes)"""
    running_window = Window.partitionBy("origin_airport_id", "day").orderBy("minute")
    queue_length_window = Window.partitionBy("origin_airport_id").orderBy(
        "queue_length"
    )
    return (
        read_table(spark, data_dir, "fact_flight")
        .filter(f"{FLOWN} AND taxi_out > 0 AND {gate_departure_sql} IS NOT NULL")
        .selectExpr("origin_airport_id", "taxi_out", f"{gate_departure_sql} AS gate")
        .withColumn(
            "last_day", floor((col("gate") + col("taxi_out") - 1) / day_minutes)
        )
        .withColumn(
            "day", explode(sequence(floor(col("gate") / day_minutes), "last_day"))
        )
        .selectExpr("origin_airport_id", "day", queue_events_sql)
        .groupBy("origin_airport_id", "day", "minute")
        .agg(*totals("change", "minutes"), count("minutes").alias("departures"))
        .withColumn("queue_length", F.sum("change").over(running_window) - 1)
        .filter("departures > 0")
        .groupBy("origin_airport_id", "queue_length")
        .agg(
            *totals("departures"),
            expr("sum(minutes) / sum(departures) AS mean_taxi_out"),
        )
        .withColumn("least", first("mean_taxi_out").over(queue_length_window))
        .withColumn("taxi_out_ratio", expr("mean_taxi_out / least"))
        .drop("least")
    )


def congestion_spillover(
    spark: SparkSession, data_dir: str, min_days: int = 3
) -> DataFrame:
    """Correlate the daily mean departure delays at each route's origin and destination.

    Each day on which the route was flown is one observation. Shared weather also produces
    correlation; use `congestion_causal_effect` to isolate the causal effect.
    """
    daily_route_delays = materialize(
        read_table(spark, data_dir, "fact_flight")
        .filter(f"{FLOWN} AND dep_delay IS NOT NULL")
        .groupBy(*ROUTE, "flight_date")
        .agg(F.sum("dep_delay").alias("minutes"), count("*").alias("flights"))
    )
    daily_airport_congestion = daily_route_delays.groupBy(
        "origin_airport_id", "flight_date"
    ).agg((F.sum("minutes") / F.sum("flights")).alias("congestion"))
    observations = daily_route_delays.filter("origin_airport_id <> dest_airport_id")
    for role, column in (("origin", "x"), ("dest", "y")):
        congestion = daily_airport_congestion.toDF(
            f"{role}_airport_id", "flight_date", column
        )
        observations = observations.join(
            congestion, [f"{role}_airport_id", "flight_date"]
        )
    correlation_sql = "covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y))"
    return (
        observations.groupBy(*ROUTE)
        .agg(
            count("*").alias("day_count"),
            avg("x").alias("origin_congestion"),
            avg("y").alias("dest_congestion"),
            expr(
                f"if(min(x) < max(x) AND min(y) < max(y), {correlation_sql}, NULL) AS correlation"
            ),
        )
        .filter(col("day_count") >= min_days)
    )


def airport_delay_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by the arrival delay they propagate, directly and via downstream airports.

    Runs PageRank on the reversed route graph: edges point from destination to origin and are
    weighted by arrival delay minutes.
    """
    is_eligible = expr(f"{FLOWN} AND origin_airport_id <> dest_airport_id")
    route_delays = materialize(
        read_table(spark, data_dir, "fact_flight")
        .groupBy(*ROUTE)
        .agg(
            F.sum(when(is_eligible, clamp_to_zero("arr_delay")).otherwise(0)).alias(
                "minutes"
            )
        )
    )
    unpivot_endpoints_sql = """stack(2, origin_airport_id, minutes, 0L, dest_airport_id, 0L, minutes)
        AS (node, sent_minutes, received_minutes)"""
    delay_totals = totals("sent_minutes", "received_minutes")
    airports = (
        route_delays.selectExpr(unpivot_endpoints_sql)
        .groupBy("node")
        .agg(*delay_totals)
    )
    edges = route_delays.filter("minutes > 0").selectExpr(
        "dest_airport_id AS node", "origin_airport_id AS target", "minutes AS weight"
    )
    scores = page_rank(airports.select("node"), edges)
    return airports.join(scores, "node").selectExpr(
        "node AS airport_id", "sent_minutes", "received_minutes", "score AS influence"
    )


def daily_delay_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the airports reachable via late flights from each day's most congested airport.

    Each flight on a path must be scheduled to depart later than the previous one. Returns one row
    per day and reachable airport, with the minimum hop count.
    """
    is_late = col("arr_delay") >= LATE_MINUTES
    # One scan yields both the delay per airport and the distinct late departures.
    departures = materialize(
        read_table(spark, data_dir, "fact_flight")
        .filter(FLOWN)
        .groupBy(
            col("flight_date").alias("graph"),
            col("origin_airport_id").alias("node"),
            when(is_late, col("dest_airport_id")).alias("target"),
            when(is_late, col("sched_dep_time")).alias("time"),
        )
        .agg(F.sum(clamp_to_zero("dep_delay")).alias("minutes"))
    )
    sources = materialize(
        departures.groupBy("graph", "node")
        .agg(*totals("minutes"))
        .filter("minutes > 0")
        .groupBy("graph")
        .agg(expr("min_by(node, struct(-minutes, node)) AS node"))
    )
    reachable = find_min_temporal_hops(departures.filter("time IS NOT NULL"), sources)
    return reachable.join(
        sources.toDF("graph", "source_airport_id"), "graph"
    ).selectExpr(
        "graph AS flight_date", "node AS airport_id", "source_airport_id", "hops"
    )
