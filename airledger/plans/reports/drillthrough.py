"""Dashboard drill-through: performance rankings and delay causes for a selection of flights."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, expr, when

from airledger.functions.measures import CAUSE_COLUMNS, rate, aggregate_measures, totals
from airledger.operators.ranking import with_ranks
from airledger.plans.reports.rankings import rank_scores
from airledger.schemas import ROUTE
from airledger.warehouse.selection import ALL_FLIGHTS, Selection, read_flights

# Default dashboard views.
PRESET_SELECTIONS = {
    "all": ALL_FLIGHTS,
    "quarter": Selection(date(2005, 10, 1), date(2005, 12, 31)),
    "airport": Selection(date(2005, 1, 1), date(2005, 12, 31), origin_airport_id=61234),
    "carrier": Selection(date(2004, 5, 15), date(2005, 2, 14), carrier_id=70117),
}

_KEYS = ("carrier_id", *ROUTE)
_COUNTS = ("flights", "flown", "cancelled_flights", "on_time_arrivals", *CAUSE_COLUMNS)
_RATES = ("cancellation_rate", "on_time_arr_rate")
_LEVEL = """CASE
    WHEN carrier_id IS NOT NULL THEN 'carrier'
    WHEN dest_airport_id IS NOT NULL THEN 'route'
    WHEN origin_airport_id IS NOT NULL THEN 'airport'
    ELSE 'total'
END AS level"""


def dashboard_drillthrough(
    spark: SparkSession, data_dir: str, selection: Selection | None = None
) -> DataFrame:
    """Rank every airport, carrier and route in a selection, with delay minutes by cause.

    Returns one row per selection, `level` and group. IDs that do not apply to the level are null,
    and rank 1 is the worst. If no selection is given, all `PRESET_SELECTIONS` are computed in a
    single scan.
    """
    selections = {"selected": selection} if selection else PRESET_SELECTIONS
    flags = (sel.condition.alias(f"in_{name}") for name, sel in selections.items())
    matched_names = array_compact(
        array(*(when(col(f"in_{name}"), name) for name in selections))
    )
    grouping_sets = [("selection", *keys) for keys in ((), _KEYS[:1], ROUTE[:1], ROUTE)]
    group_totals = (
        aggregate_measures(
            read_flights(spark, data_dir, *selections.values()),
            [*_KEYS, *flags],
            *_COUNTS,
        )
        .withColumn("selection", explode(matched_names))
        .groupingSets(grouping_sets, "selection", *_KEYS)
        .agg(*totals(*_COUNTS))
        .select("*", expr(_LEVEL), *map(rate, _RATES))
    )
    scores = rank_scores("on_time_arr_rate")
    ranked = with_ranks(group_totals, ["selection", "level"], scores)
    return ranked.select(
        "selection", "level", *_KEYS, "flights", *_RATES, *scores, *CAUSE_COLUMNS
    )
