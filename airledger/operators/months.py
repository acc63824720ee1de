"""Operators for monthly data. Each month is identified by its first day, month_start."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, explode, expr, lead, sequence

from airledger.functions.dates import month_start


def get_distinct_months(df: DataFrame, date_col: str = "flight_date") -> list[date]:
    """Return the sorted distinct months in `df`. Months are few, so collecting them is safe."""
    months = df.select(month_start(date_col)).distinct().collect()
    return sorted(month for (month,) in months if month)


def get_spanned_months(df: DataFrame, start_col: str, end_col: str) -> list[date]:
    """Return the months that overlap any row's date range from `start_col` to `end_col`."""
    months_expr = f"explode(sequence(trunc({start_col}, 'month'), {end_col}, INTERVAL 1 MONTH)) AS month"
    return get_distinct_months(df.selectExpr(months_expr), "month")


def fill_missing_months(counts: DataFrame) -> DataFrame:
    """Fill gaps between the first and last month with zero counts.

    `counts` has one row per month, so the unpartitioned window stays small.
    """
    next_month = lead("month_start").over(Window.orderBy("month_start"))
    fill_end = coalesce(add_months(next_month, -1), "month_start")
    months = explode(sequence("month_start", "until", expr("INTERVAL 1 MONTH")))
    value_cols = [name for name in counts.columns if name != "month_start"]
    return (
        counts.withColumn("until", fill_end)
        .withColumn("filled", months)
        .selectExpr(
            "filled AS month_start",
            *(f"if(filled = month_start, {name}, 0) AS {name}" for name in value_cols),
        )
    )


def with_prior_year(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return `value_col` as `current`, alongside its value twelve months earlier as `prior`.

    A key and month appears if either value exists; a missing value is null. Each row is exploded
    into its own month and the month a year later, avoiding the second scan of a self-join.
    """
    current_row = f"struct(month_start, {value_col} AS current, NULL AS prior)"
    next_year_row = f"struct(add_months(month_start, 12) AS month_start, NULL AS current, {value_col} AS prior)"
    return (
        df.selectExpr(*keys, f"inline(array({current_row}, {next_year_row}))")
        .groupBy(*keys, "month_start")
        .agg(F.max("current").alias("current"), F.max("prior").alias("prior"))
    )
