"""Delay breakdowns by the five carrier-reported causes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    get,
    greatest,
    lit,
    row_number,
    try_divide,
)

from airledger.functions.dates import month_start
from airledger.functions.measures import (
    CAUSE_COLUMNS,
    CAUSES,
    FLOWN,
    LATE_MINUTES,
    cause_name,
    largest_cause_index,
    rate,
    aggregate_measures,
    totals,
)
from airledger.warehouse.selection import ALL_FLIGHTS, Selection, read_flights

_TOTAL_DELAY_SQL = " + ".join(
    f"bigint(coalesce({column}, 0))" for column in CAUSE_COLUMNS
)
_SHARE_TEMPLATE = f"try_divide({{}}, {_TOTAL_DELAY_SQL})"
_SEASONS = ("winter", "spring", "summer", "autumn")


def _unpivot_causes_sql(**templates: str) -> str:
    """Build SQL that unpivots to one row per cause, formatting each template with its cause column."""
    rows = (
        ", ".join(
            [
                f"'{cause}'",
                *(template.format(column) for template in templates.values()),
            ]
        )
        for cause, column in zip(CAUSES, CAUSE_COLUMNS, strict=True)
    )
    return f"stack({len(CAUSES)}, {', '.join(rows)}) AS (cause, {', '.join(templates)})"


def delay_cause_attribution(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Attribute each carrier's monthly delay minutes to the five causes.

    Minutes are null, not zero, for a month in which a cause was never recorded.
    """
    monthly_totals = (
        read_flights(spark, data_dir, selection)
        .groupBy("carrier_id", month_start())
        .agg(
            *totals(*CAUSE_COLUMNS),
            *(
                expr(f"count_if({column} > 0) AS {column}_flights")
                for column in CAUSE_COLUMNS
            ),
        )
    )
    unpivot_sql = _unpivot_causes_sql(
        minutes="{}", affected_flights="{}_flights", minutes_share=_SHARE_TEMPLATE
    )
    return monthly_totals.selectExpr("carrier_id", "month_start", unpivot_sql)


def delay_cause_coverage(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Reconcile reported cause minutes with the arrival delay of late flights, by month and carrier.

    Causes were not always recorded and zeros may represent missing values, so check this report
    before relying on an attribution. stray_flights counts flights that report a cause but were not
    late.
    """
    flights = read_flights(spark, data_dir, selection).selectExpr(
        "*",
        f"coalesce(arr_delay >= {LATE_MINUTES}, false) AS late",
        f"coalesce({', '.join(CAUSE_COLUMNS)}) IS NOT NULL AS reported",
        f"coalesce({' OR '.join(f'{column} <> 0' for column in CAUSE_COLUMNS)}, false) AS blamed",
        f"arr_delay - ({_TOTAL_DELAY_SQL}) AS unexplained",
    )
    return flights.groupBy(month_start(), "carrier_id").agg(
        expr("count_if(late) AS late_flights"),
        expr("count_if(late AND NOT reported) AS unreported"),
        expr("count_if(late AND reported AND NOT blamed) AS zero_filled"),
        expr("count_if(late AND blamed AND unexplained = 0) AS balanced"),
        expr("count_if(late AND blamed AND unexplained <> 0) AS unbalanced"),
        expr("sum(if(late, unexplained, 0)) AS unexplained_minutes"),
        expr("count_if(NOT late AND blamed) AS stray_flights"),
    )


def worst_cause_drilldown(
    spark: SparkSession,
    data_dir: str,
    top: int = 10,
    selection: Selection = ALL_FLIGHTS,
) -> DataFrame:
    """Return the worst-performing airports, carriers and routes with their delay minutes by cause.

    This is the primary report. Each level keeps the `top` groups with the lowest on-time arrival
    rate, breaking ties by descending flight count. Each group has five rows, one per cause.
    """
    keys = ("carrier_id", "origin_airport_id", "dest_airport_id")
    measures = ("flown", "on_time_arrivals", *CAUSE_COLUMNS)
    level_sql = "if(carrier_id IS NULL, if(dest_airport_id IS NULL, 'airport', 'route'), 'carrier')"
    group_totals = (
        aggregate_measures(
            read_flights(spark, data_dir, selection).filter(FLOWN), keys, *measures
        )
        .groupingSets([keys[:1], keys[1:2], keys[1:]], *keys)
        .agg(*totals(*measures))
        .select("*", expr(level_sql).alias("level"), rate("on_time_arr_rate"))
    )
    metric_columns = ("flown", "on_time_arr_rate", "minutes", "minutes_share")
    # Spark applies the rank limit within each task before shuffling by level.
    rank_window = Window.partitionBy("level").orderBy(
        "on_time_arr_rate", desc("flown"), *keys
    )
    return (
        group_totals.withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top)
        .selectExpr(
            "*", _unpivot_causes_sql(minutes="{}", minutes_share=_SHARE_TEMPLATE)
        )
        .select("level", "rank_no", "cause", *keys, *metric_columns)
    )


def dominant_cause_by_season(
    spark: SparkSession, data_dir: str, selection: Selection = ALL_FLIGHTS
) -> DataFrame:
    """Find the dominant delay cause per season for each carrier and airport, across all years.

    Winter is December to February. differs_from_year flags seasons whose dominant cause differs
    from the dominant cause over all seasons.
    """
    season = get(lit(list(_SEASONS)), expr("int(month(flight_date) % 12 / 3)"))
    flights = read_flights(spark, data_dir, selection).withColumn("season", season)
    levels_sql = "stack(2, 'carrier', carrier_id, 'airport', origin_airport_id) AS (level, entity_id)"
    seasonal_totals = (
        aggregate_measures(
            flights, ["carrier_id", "origin_airport_id", "season"], *CAUSE_COLUMNS
        )
        .selectExpr(levels_sql, "*")
        .groupBy("level", "entity_id", "season")
        .agg(*totals(*CAUSE_COLUMNS))
    )
    entity_window = Window.partitionBy("level", "entity_id")
    seasonal_cause_index = largest_cause_index(
        [col(column) for column in CAUSE_COLUMNS]
    )
    overall_cause_index = largest_cause_index(
        [F.sum(column).over(entity_window) for column in CAUSE_COLUMNS]
    )
    dominant_minutes = greatest(*CAUSE_COLUMNS)
    total_minutes = expr(_TOTAL_DELAY_SQL)
    return seasonal_totals.select(
        "level",
        "entity_id",
        "season",
        cause_name(seasonal_cause_index).alias("dominant_cause"),
        dominant_minutes.alias("dominant_minutes"),
        total_minutes.alias("total_minutes"),
        try_divide(dominant_minutes, total_minutes).alias("dominant_share"),
        (seasonal_cause_index != overall_cause_index).alias("differs_from_year"),
    ).filter("total_minutes > 0")
