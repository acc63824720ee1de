"""Fact table constraints, validated with queries because Parquet does not enforce them."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, grouping, when

from airledger.functions.dates import month_start
from airledger.functions.measures import totals
from airledger.warehouse.staging import LONG_TAIL, MISSING_KEY

# Fact column -> (referenced dimension table, dimension key).
FOREIGN_KEYS = {
    "flight_date": ("dim_date", "flight_date"),
    "carrier_id": ("dim_carrier", "carrier_id"),
    "origin_airport_id": ("dim_airport", "airport_id"),
    "dest_airport_id": ("dim_airport", "airport_id"),
    "tail_number": ("dim_airframe", "tail_number"),
}
# A flight may reference an unknown aircraft.
ENFORCED_FOREIGN_KEYS = tuple(name for name in FOREIGN_KEYS if name != "tail_number")

VIOLATION_COLUMNS = ("missing_key_rows", "long_tail_rows", "repeated_keys")


def count_monthly_violations(flights: DataFrame) -> DataFrame:
    """Return staged_rows and the `VIOLATION_COLUMNS` counts for each month of parsed rows.

    Any violation prevents the month from being loaded into the fact table.
    """
    key_counts = flights.groupBy(month_start(), "flight_key").agg(
        count("*").alias("staged_rows"),
        expr(f"count_if({MISSING_KEY}) AS missing_key_rows"),
        expr(f"count_if({LONG_TAIL}) AS long_tail_rows"),
    )
    return key_counts.groupBy("month_start").agg(
        *totals("staged_rows", "missing_key_rows", "long_tail_rows"),
        expr("count_if(staged_rows > 1) AS repeated_keys"),
    )


def find_orphan_keys(
    flights: DataFrame,
    read_dimension: Callable[[str], DataFrame],
    key_cols: tuple[str, ...],
) -> DataFrame:
    """Return the values in `key_cols` that are missing from their dimension, with row counts.

    `read_dimension` loads a dimension by name. All columns are counted in one scan, and only
    distinct values are joined to the dimensions.
    """
    column_name = coalesce(*(when(grouping(name) == 0, name) for name in key_cols))
    key_value = coalesce(*(col(name).cast("string") for name in key_cols))
    fact_keys = (
        flights.groupingSets([[name] for name in key_cols], *key_cols)
        .agg(column_name.alias("column_name"), count("*").alias("orphan_rows"))
        .select("column_name", key_value.alias("missing_value"), "orphan_rows")
        .dropna(subset="missing_value")
    )
    dim_keys = (
        read_dimension(dimension).selectExpr(
            f"'{name}' AS column_name", f"string({key}) AS missing_value"
        )
        for name, (dimension, key) in FOREIGN_KEYS.items()
        if name in key_cols
    )
    return fact_keys.join(
        reduce(DataFrame.union, dim_keys), ["column_name", "missing_value"], "left_anti"
    )
