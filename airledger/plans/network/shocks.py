"""Traffic shocks: timing, recovery and impact on the route network."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, months_between, try_divide

from airledger.functions.dates import date_literal, month_start
from airledger.functions.measures import FLOWN, rate, aggregate_measures, totals
from airledger.operators.months import with_prior_year, fill_missing_months
from airledger.schemas import ROUTE
from airledger.session import materialize
from airledger.sources.tables import read_table


def shock_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of monthly traffic and cancellations, with changes and record lows.

    Month-over-month and year-over-year changes are based on flown flights. Months without flights
    are zero-filled so that a complete shutdown still appears in the output.
    """
    flights = read_table(spark, data_dir, "fact_flight")
    counts = aggregate_measures(
        flights, [month_start()], "flights", "flown", "cancelled_flights"
    )
    # An unpartitioned window is safe here because there is only one row per month.
    month_window = Window.orderBy("month_start")
    lags_by_column = {"change_from_prior_month": 1, "change_from_prior_year": 12}
    prior_low = F.min("flown").over(
        month_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fill_missing_months(counts)
        .select(
            "month_start",
            col("flights").alias("scheduled"),
            "flown",
            "cancelled_flights",
            rate("cancellation_rate"),
            *(
                (try_divide("flown", F.lag("flown", lag).over(month_window)) - 1).alias(
                    name
                )
                for name, lag in lags_by_column.items()
            ),
            prior_low.alias("prior_low"),
        )
        .withColumn("record_low", expr("coalesce(flown < prior_low, false)"))
    )


def shock_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month with the steepest year-over-year traffic drop and when each airport recovered.

    An airport recovers in the first later month in which its flight count reaches its mean for the
    twelve months before the shock.
    """
    flown = read_table(spark, data_dir, "fact_flight").filter(FLOWN)
    airport_counts = materialize(
        aggregate_measures(flown, ["origin_airport_id", month_start()], "flights")
    )
    network_counts = fill_missing_months(
        airport_counts.groupBy("month_start").agg(*totals("flights"))
    )
    shock_month = (
        with_prior_year(network_counts, [], "flights")
        .filter("current IS NOT NULL AND prior > 0")
        .agg(expr("min_by(month_start, struct(current / prior, month_start))"))
        .first()[0]
    )
    pre_shock_total = expr("sum(if(since BETWEEN -12 AND -1, flights, 0))")
    months_to_recover_sql = (
        "min(if(since > 0 AND flights * 12 >= year_before, since, NULL))"
    )
    return (
        airport_counts.withColumn("shock_month", date_literal(shock_month))
        .withColumn("since", months_between("month_start", "shock_month").cast("int"))
        .withColumn(
            "year_before", pre_shock_total.over(Window.partitionBy("origin_airport_id"))
        )
        .filter("year_before > 0")
        .groupBy("origin_airport_id", "shock_month")
        .agg(
            expr("max(year_before) / 12 AS baseline"),
            expr("sum(if(since = 0, flights, 0)) AS shock_flights"),
            expr(f"add_months(shock_month, {months_to_recover_sql}) AS recovery_month"),
            expr(f"{months_to_recover_sql} AS months_to_recover"),
        )
    )


def network_shape_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's routes and traffic mix with the same month of the prior year.

    route_similarity is the Jaccard similarity of the two route sets. traffic_overlap accounts for
    flight volume by summing the smaller of each route's two traffic shares.
    """
    flown = read_table(spark, data_dir, "fact_flight").filter(FLOWN)
    counts = materialize(aggregate_measures(flown, [month_start(), *ROUTE], "flights"))
    monthly_totals = counts.groupBy("month_start").agg(F.sum("flights").alias("total"))
    shares = counts.join(monthly_totals, "month_start").withColumn(
        "share", expr("flights / total")
    )
    is_retained_sql = "current IS NOT NULL AND prior IS NOT NULL"
    return (
        with_prior_year(shares, ROUTE, "share")
        .groupBy("month_start")
        .agg(
            expr(f"count_if({is_retained_sql}) AS kept_routes"),
            expr("count_if(prior IS NULL) AS opened_routes"),
            expr("count_if(current IS NULL) AS closed_routes"),
            expr(f"count_if({is_retained_sql}) / count(*) AS route_similarity"),
            expr(
                f"least(sum(if({is_retained_sql}, least(current, prior), 0)), 1) AS traffic_overlap"
            ),
        )
        .filter("kept_routes + opened_routes > 0 AND kept_routes + closed_routes > 0")
    )
