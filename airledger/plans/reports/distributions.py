"""Delay distributions and distinct counts over the full flight history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    month,
    when,
    xxhash64,
)

from airledger.functions.dates import year_of
from airledger.functions.measures import FLOWN
from airledger.operators import quantiles
from airledger.sources.tables import read_table

# 2^14 registers give a standard error of 0.8% and near-exact counts at low cardinality.
_SKETCH_BITS = 14


def airport_delay_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for departure and arrival delay per origin airport.

    Uses all flown flights with a non-null delay, including early flights and outliers. Quartiles
    are interpolated between adjacent values.
    """
    flown = read_table(spark, data_dir, "fact_flight").filter(FLOWN)
    delays = flown.unpivot(
        "origin_airport_id", ["dep_delay", "arr_delay"], "measure", "delay"
    )
    agg_exprs = {
        "flights": quantiles.size(),
        "min_delay": quantiles.min_value(),
        "q1": quantiles.interpolated_quantile(0.25),
        "median_delay": quantiles.interpolated_quantile(0.5),
        "q3": quantiles.interpolated_quantile(0.75),
        "max_delay": quantiles.max_value(),
        "mean_delay": quantiles.mean(),
    }
    delay_stats = quantiles.group_as_histogram(
        delays, ["origin_airport_id", "measure"], "delay"
    ).agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    airport_codes = read_table(spark, data_dir, "dim_airport").selectExpr(
        "airport_id AS origin_airport_id", "iata"
    )
    return delay_stats.join(airport_codes, "origin_airport_id", "left").select(
        "origin_airport_id", "measure", "iata", *agg_exprs
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay percentiles by origin airport and year.

    Approximate results would be acceptable, but for integer minutes a histogram is both exact and
    smaller than a sketch.
    """
    flown = (
        read_table(spark, data_dir, "fact_flight").filter(FLOWN).select("*", year_of())
    )
    return quantiles.group_as_histogram(
        flown, ["origin_airport_id", "yr"], "arr_delay"
    ).agg(
        quantiles.size().alias("flights"),
        quantiles.min_value().alias("min_delay"),
        *(
            quantiles.nearest_rank_quantile(p / 100).alias(f"p{p}")
            for p in (25, 50, 75, 90, 99)
        ),
        quantiles.max_value().alias("max_delay"),
    )


def approx_fleet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's distinct aircraft and route counts by month, by year and overall.

    HyperLogLog sketches are built once per month and merged for longer periods. Rolled-up period
    columns are null.
    """
    # Hash first because HLL sketches ignore empty strings and accept only one column.
    sketch_inputs = {
        "approx_airframes": when(
            col("tail_number").isNotNull(), xxhash64("tail_number")
        ),
        "approx_routes": xxhash64("origin_airport_id", "dest_airport_id"),
    }
    keys = ("carrier_id", "yr", "mnth")
    monthly_sketches = (
        read_table(spark, data_dir, "fact_flight")
        .groupBy("carrier_id", year_of(), month("flight_date").alias("mnth"))
        .agg(
            count("*").alias("flights"),
            *(
                hll_sketch_agg(expr, _SKETCH_BITS).alias(name)
                for name, expr in sketch_inputs.items()
            ),
        )
    )
    return monthly_sketches.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        F.sum("flights").alias("flights"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        ),
    )
