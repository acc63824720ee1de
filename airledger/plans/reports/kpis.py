"""Volume, on-time performance, cancellation and diversion KPIs for the dashboard."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    try_divide,
    when,
    year,
)

from airledger.functions.dates import month_start, year_of
from airledger.functions.measures import (
    CAUSE_COLUMNS,
    FLOWN,
    RATES,
    measure_expr,
    rate,
    aggregate_measures,
    totals,
)
from airledger.operators.months import with_prior_year
from airledger.session import materialize
from airledger.sources.tables import read_table
from airledger.warehouse.dimensions import mark_holidays, with_holiday_flag
from airledger.warehouse.selection import ALL_FLIGHTS, Selection, read_flights
from airledger.warehouse.star import star_join
from airledger.warehouse.store import Warehouse

_VOLUMES = ("flights", "flown", "cancelled_flights", "diverted_flights")
_ON_TIME = ("on_time_departures", "on_time_arrivals")
_KPIS = ("flights", "cancelled_flights", "diverted_flights", *RATES)


def on_time_performance(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Compute each carrier's monthly share of flown flights at most ten minutes early or late.

    Cancelled flights are excluded. A flight with an unknown delay, such as a diverted one, counts
    as not on time.
    """
    return aggregate_measures(
        read_flights(spark, data_dir, selection),
        ["carrier_id", month_start()],
        "flown",
        *_ON_TIME,
        "on_time_dep_rate",
        "on_time_arr_rate",
    )


def flights_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's monthly flight count with the same month one year earlier.

    A carrier that stopped flying shows a change of -1 for a year.
    """
    flights = read_table(spark, data_dir, "fact_flight")
    monthly_counts = aggregate_measures(
        flights, ["carrier_id", month_start()], "flights"
    )
    # The unpartitioned window is safe: it holds only one row per carrier and month.
    latest_month = expr("max(if(current IS NULL, NULL, month_start)) OVER ()")
    return (
        with_prior_year(monthly_counts, ["carrier_id"], "flights")
        .withColumn("latest", latest_month)
        .filter("month_start <= latest")
        .selectExpr(
            "carrier_id",
            "month_start",
            "coalesce(current, 0) AS flights_cy",
            "prior AS flights_py",
            "(coalesce(current, 0) - prior) / prior AS flights_yoy",
        )
    )


def kpi_cards(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Compute year-over-year KPIs per carrier, plus a network total with a null carrier_id.

    Returns one row per year, carrier and `kpi`, with the current value (cy), prior-year value (py)
    and relative change (yoy). yoy is null if the prior-year value is missing or zero. A selected
    date range is compared with the same days of the prior year.
    """
    flights = read_flights(spark, data_dir, selection, selection.a_year_earlier())
    return _build_kpi_cards(flights, selection, ["carrier_id"], with_total=True)


def sliced_kpi_cards(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("dest_state_name", "is_weekend"),
    selection: Selection = ALL_FLIGHTS,
) -> DataFrame:
    """Compute yearly KPI cards grouped by any fact columns or dimension attributes.

    See `star_join` for the attribute names. Flights missing an attribute are grouped under null.
    """
    group_cols = [name for name in dict.fromkeys(by) if name != "yr"]
    flights = read_flights(spark, data_dir, selection, selection.a_year_earlier())
    flights = star_join(partial(read_table, spark, data_dir), group_cols, flights)
    return _build_kpi_cards(flights, selection, group_cols, with_total=False)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the summary cube over year, carrier and origin; a null key marks a subtotal.

    A single scan pre-aggregates flights by year, carrier, origin and tail number, and all measures
    derive from that result. Distinct airframe counts are non-additive, so they are computed
    separately. Rollups across origins use the much smaller set of distinct tail numbers per year
    and carrier.
    """
    cube_cols = ("yr", "carrier_id", "origin_airport_id")
    measures = (*_VOLUMES, *_ON_TIME, *CAUSE_COLUMNS)
    flights = read_table(spark, data_dir, "fact_flight").select("*", year_of())
    base_agg = materialize(
        aggregate_measures(flights, [*cube_cols, "tail_number"], *measures)
    )

    def count_airframes(*origin_cols: str) -> DataFrame:
        keys = (*cube_cols[:2], *origin_cols)
        grouping_sets = [
            (*subset, *origin_cols) for subset in ((), keys[:1], keys[1:2], keys[:2])
        ]
        tails = (
            base_agg.select(*keys, "tail_number")
            .distinct()
            .groupingSets(grouping_sets, *keys)
        )
        return tails.agg(count_distinct("tail_number").alias("airframes"))

    summary = (
        base_agg.groupBy(*cube_cols)
        .agg(*totals(*measures))
        .cube(*cube_cols)
        .agg(*totals(*measures))
        .unionByName(count_airframes(), allowMissingColumns=True)
        .unionByName(count_airframes("origin_airport_id"), allowMissingColumns=True)
        .groupBy(*cube_cols)
        .agg(*totals(*measures, "airframes"))
        .select(
            *cube_cols,
            *_VOLUMES,
            "airframes",
            rate("on_time_dep_rate"),
            rate("on_time_arr_rate"),
            *CAUSE_COLUMNS,
        )
    )
    return Warehouse(spark, target).table("dashboard_summary").replace(summary)


def cancel_divert_gauges(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Compute cancellation and diversion rates by quarter and origin state.

    Both are fractions of all scheduled flights. Airports with an unknown state are grouped under
    null, so the totals reconcile with the fact table.
    """
    measures = ("flights", "cancelled_flights", "diverted_flights")
    quarter = F.quarter("flight_date").alias("qtr")
    airport_id = col("origin_airport_id").alias("airport_id")
    flights = read_flights(spark, data_dir, selection)
    return (
        aggregate_measures(flights, [year_of(), quarter, airport_id], *measures)
        .join(read_table(spark, data_dir, "dim_airport"), "airport_id", "left")
        .groupBy("yr", "qtr", "state_name")
        .agg(*totals(*measures))
        .select("*", rate("cancellation_rate"), rate("diversion_rate"))
    )


def airport_role_performance(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Compare each airport's performance as an origin and as a destination.

    Departures are measured by departure delay and arrivals by arrival delay, which distinguishes
    airports with outbound delays from those with inbound delays.
    """
    flights = read_flights(spark, data_dir, selection)
    routes = aggregate_measures(
        flights, ["origin_airport_id", "dest_airport_id"], *_VOLUMES, *_ON_TIME
    )
    roles_sql = "stack(2, true, origin_airport_id, false, dest_airport_id) AS (departs, airport_id)"

    def sum_outbound(measure: str) -> str:
        return f"sum(if(departs, {measure}, 0))"

    def sum_inbound(measure: str) -> str:
        return f"sum(if(departs, 0, {measure}))"

    measure_exprs = {
        "departures": sum_outbound("flights"),
        "arrivals": sum_inbound("flights"),
        "cancelled_departures": sum_outbound("cancelled_flights"),
        "cancelled_arrivals": sum_inbound("cancelled_flights"),
        "diverted_arrivals": sum_inbound("diverted_flights"),
        "on_time_dep_rate": f"try_divide({sum_outbound('on_time_departures')}, {sum_outbound('flown')})",
        "on_time_arr_rate": f"try_divide({sum_inbound('on_time_arrivals')}, {sum_inbound('flown')})",
    }
    return (
        routes.selectExpr(roles_sql, "*")
        .groupBy("airport_id")
        .agg(*(expr(sql).alias(name) for name, sql in measure_exprs.items()))
        .join(read_table(spark, data_dir, "dim_airport"), "airport_id", "left")
        .select("airport_id", "iata", *measure_exprs)
    )


def holiday_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the holiday flag in dim_date and compare holidays with non-holidays for each carrier.

    Flights are classified using only the holiday list, even on dates missing from dim_date.
    Volumes are normalized per day because there are far fewer holidays than other days.
    """
    holidays = read_table(spark, data_dir, "holiday_calendar")
    mark_holidays(Warehouse.working_copy(spark, data_dir, "dim_date"), holidays)

    measures = ("flights", "cancelled_flights", "flown", "on_time_arrivals")
    flown_delay = when(expr(FLOWN), col("arr_delay"))
    daily_totals = (
        read_table(spark, data_dir, "fact_flight")
        .groupBy("carrier_id", "flight_date")
        .agg(
            *map(measure_expr, measures),
            F.sum(flown_delay).alias("delay_minutes"),
            count(flown_delay).alias("delays"),
        )
    )
    return (
        with_holiday_flag(daily_totals, holidays)
        .groupBy("carrier_id", "is_holiday")
        .agg(
            *totals(*measures, "delay_minutes", "delays"), count("*").alias("day_count")
        )
        .select(
            "carrier_id",
            "is_holiday",
            "flights",
            "day_count",
            try_divide("flights", "day_count").alias("flights_per_day"),
            rate("cancellation_rate"),
            rate("on_time_arr_rate"),
            try_divide("delay_minutes", "delays").alias("mean_arr_delay"),
        )
    )


def _build_kpi_cards(
    flights: DataFrame, selection: Selection, by: Sequence[str], with_total: bool
) -> DataFrame:
    """Return the current value (cy), prior-year value (py) and change per year, group and `kpi`.

    A flight counts toward its own year's cy if it matches the selection, and toward the next
    year's py if it matches the selection shifted back one year.
    """
    measures = (*_VOLUMES, *_ON_TIME)
    period_cols = ["yr", "is_current"]
    flags = selection.condition.alias(
        "now"
    ), selection.a_year_earlier().condition.alias("before")
    return (
        aggregate_measures(
            flights, [year("flight_date").alias("own_year"), *by, *flags], *measures
        )
        .selectExpr(
            "*", "stack(2, own_year, true, own_year + 1, false) AS (yr, is_current)"
        )
        .filter("if(is_current, now, before)")
        .groupingSets(
            [[*period_cols, *by], *[period_cols] * with_total], *period_cols, *by
        )
        .agg(*totals(*measures))
        .select("*", *map(rate, RATES))
        .unpivot([*period_cols, *by], list(_KPIS), "kpi", "value")
        .groupBy("yr", *by, "kpi")
        .agg(
            expr("max(if(is_current, value, NULL)) AS cy"),
            expr("max(if(is_current, NULL, value)) AS py"),
            expr("max(is_current) AS has_flights"),
        )
        .filter("has_flights")
        .selectExpr("* EXCEPT (has_flights)", "try_divide(cy - py, py) AS yoy")
    )
