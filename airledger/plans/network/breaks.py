"""Detection of structural breaks in traffic, without predefined break dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence

from airledger.functions.dates import date_literal, month_start
from airledger.functions.measures import measure_expr
from airledger.operators.changepoints import detect_level_shifts
from airledger.session import materialize
from airledger.sources.tables import read_table

_SERIES_KEYS = ("level", "entity_id")


def daily_traffic(flights: DataFrame) -> DataFrame:
    """Count flown flights per `day` for the network, each carrier and each origin airport.

    Every series is zero-filled over the full date range, so openings and closures are detectable.
    """
    entity_keys = ("carrier_id", "origin_airport_id")
    level = "if(carrier_id IS NULL, if(origin_airport_id IS NULL, 'network', 'airport'), 'carrier')"
    counts = materialize(
        flights.groupingSets(
            [["flight_date"], *(["flight_date", key] for key in entity_keys)],
            "flight_date",
            *entity_keys,
        )
        .agg(measure_expr("flown"))
        .selectExpr(
            f"{level} AS level",
            "coalesce(carrier_id, origin_airport_id) AS entity_id",
            "flight_date AS day",
            "flown",
        )
    )
    date_bounds = counts.agg(F.min("day"), F.max("day")).first()
    date_spine = sequence(*map(date_literal, date_bounds))
    zeros = (
        counts.select(*_SERIES_KEYS)
        .distinct()
        .select(*_SERIES_KEYS, explode(date_spine), lit(0))
    )
    # Repartition by series so this aggregation and the downstream windows share one shuffle.
    zero_filled = counts.union(zeros).repartition(*_SERIES_KEYS)
    return zero_filled.groupBy(*_SERIES_KEYS, "day").agg(F.sum("flown").alias("count"))


def structural_break_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect level shifts in daily traffic for the network, each carrier and each airport.

    Returns one row per break, with the mean daily flights over days_before and days_after, and a
    score in standard deviations. month_start is the join key to the shock timeline. A series with
    no break has one row with status 'steady', or 'too_thin' if its volume is too low to detect
    even a 50% drop.
    """
    shifts = detect_level_shifts(
        daily_traffic(read_table(spark, data_dir, "fact_flight")), _SERIES_KEYS
    )
    return shifts.select(
        *_SERIES_KEYS,
        "status",
        col("day").alias("break_date"),
        month_start("day"),
        expr(
            "if(after < before, 'drop', if(after > before, 'rise', NULL)) AS direction"
        ),
        "days_before",
        "days_after",
        col("before").alias("flights_per_day_before"),
        col("after").alias("flights_per_day_after"),
        expr("try_divide(after, before) - 1 AS relative_change"),
        "score",
    )
