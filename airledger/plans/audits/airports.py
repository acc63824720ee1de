"""Audits of the airport identifiers in staging and their suitability as keys."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr

from airledger.functions.parsing import parse_id
from airledger.schemas import ROUTE
from airledger.session import materialize
from airledger.warehouse.staging import (
    SOURCE_COLUMNS,
    count_airport_mentions,
    parse_expr,
    read_staged,
)

# Output column -> staged column whose distinct values it counts.
_CANDIDATE_KEYS = {
    "origin_codes": "origin",
    "origin_ids": "origin_airport_id",
    "origin_seq_ids": "origin_airport_seq_id",
    "origin_markets": "origin_city_market_id",
    "dest_ids": "dest_airport_id",
    "dest_seq_ids": "dest_airport_seq_id",
}


def staging_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct airport codes, ids, sequence ids and markets in staging.

    If sequence ids far outnumber airport ids, only the airport id is a stable key. The flight
    number range is included to help size that column.
    """
    flight_number = parse_expr("flight_number")
    staged = read_staged(
        spark, data_dir, *_CANDIDATE_KEYS.values(), SOURCE_COLUMNS["flight_number"]
    )
    # Pre-aggregate by route, because six distinct counts expand their input sixfold.
    routes = staged.groupBy(*_CANDIDATE_KEYS.values()).agg(
        count("*").alias("rows"),
        expr(f"min({flight_number}) AS least"),
        expr(f"max({flight_number}) AS greatest"),
    )
    return routes.agg(
        expr("coalesce(sum(rows), 0) AS staged_rows"),
        *(
            count_distinct(column).alias(name)
            for name, column in _CANDIDATE_KEYS.items()
        ),
        F.min("least").alias("min_flight_number"),
        F.max("greatest").alias("max_flight_number"),
    )


def airport_key_instability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airports that appear under more than one sequence id, code or city name.

    A dimension keyed by any of these would split such an airport. `variants` counts its distinct
    attribute combinations as origin or destination; the other columns count each attribute alone.
    """
    fields = ("airport_id", "airport_seq_id", "iata", "city_name")
    variants = (
        count_airport_mentions(read_staged(spark, data_dir), *fields)
        .drop("mentions")
        .withColumns({name: expr(parse_id(name)) for name in fields[:2]})
        .distinct()
    )
    airports = variants.groupBy("airport_id").agg(
        count("*").alias("variants"),
        count_distinct("airport_seq_id").alias("seq_ids"),
        count_distinct("iata").alias("codes"),
        count_distinct("city_name").alias("city_names"),
    )
    return airports.filter("airport_id IS NOT NULL AND variants > 1")


def airport_seq_conflicts(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the destination sequence ids with the most airport ids; each should have only one.

    repeated_ids lists the airport ids seen more than once under the sequence id, to distinguish a
    real conflict from a one-off typo. Ties are broken by ascending sequence id.
    """
    keys = ("dest_airport_seq_id", "dest_airport_id")
    pair_counts = materialize(
        read_staged(spark, data_dir, *keys).groupBy(*keys).count()
    )
    aggs = count("dest_airport_id").alias("airport_ids"), F.sum("count").alias(
        "staged_rows"
    )
    seq_id_counts = pair_counts.groupBy(col("dest_airport_seq_id").alias("picked")).agg(
        *aggs
    )
    top_seq_ids = seq_id_counts.orderBy(desc("airport_ids"), "picked").limit(top)
    repeated_expr = (
        "sort_array(collect_list(if(count > 1, dest_airport_id, NULL))) AS repeated_ids"
    )
    rank_expr = (
        "row_number() OVER (ORDER BY airport_ids DESC, dest_airport_seq_id) AS rank_no"
    )
    return (
        pair_counts.join(
            top_seq_ids, expr("dest_airport_seq_id <=> picked"), "left_semi"
        )
        .groupBy("dest_airport_seq_id")
        .agg(*aggs, expr(repeated_expr))
        .selectExpr(rank_expr, "*")
    )


def airport_city_search(
    spark: SparkSession, data_dir: str, text: str = "port"
) -> DataFrame:
    """Look up every code, id and market of the origins whose city name contains `text`.

    Matching is case-insensitive for ASCII letters, but accent-sensitive.
    """
    fields = ("airport_id", "airport_seq_id", "city_market_id", "city_name")
    origins = read_staged(
        spark, data_dir, "origin", *(f"origin_{field}" for field in fields)
    )
    return origins.filter(
        col("origin_city_name").rlike(f"(?i){re.escape(text)}")
    ).distinct()


def airport_route_lookup(
    spark: SparkSession, data_dir: str, airport_id: int = 61234
) -> DataFrame:
    """List the staged routes into and out of one airport, with origin and destination codes.

    Each direction and each code variant gets a separate row, which shows how an airport's code
    has changed.
    """
    staged = read_staged(
        spark, data_dir, "origin", "origin_airport_id", "dest", "dest_airport_id"
    )
    routes = staged.withColumns({name: expr(parse_expr(name)) for name in ROUTE})
    serves_airport = (col("origin_airport_id") == airport_id) | (
        col("dest_airport_id") == airport_id
    )
    return routes.filter(serves_airport).distinct()
