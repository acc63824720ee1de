"""The legacy fact table with HHMM time strings, and its migration to typed time columns."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from airledger.functions import parsing
from airledger.session import run_concurrently
from airledger.warehouse.quarantine import WHEELS_RULE, as_json, quarantine_rejects
from airledger.warehouse.staging import (
    CLOCK_SOURCES,
    MEASURES,
    REQUIRED_COLUMNS,
    SOURCE_COLUMNS,
    parse_expr,
)
from airledger.warehouse.store import Warehouse

log = logging.getLogger(__name__)

EARLY_FACT = "fact_flight_early"

# HHMM string column -> the name of its parse failure count column.
_FAILURE_COUNT_COLUMNS = {
    "crs_dep_time": "dep_failed",
    "crs_arr_time": "arr_failed",
    "wheels_off": "off_failed",
    "wheels_on": "on_failed",
}


def clock_failure_counts() -> list[Column]:
    """Return aggregates that count parse failures per time column (null for empty input)."""
    return [
        expr(f"sum(int({parsing.is_invalid_hhmm(raw_col)})) AS {count_col}")
        for raw_col, count_col in _FAILURE_COUNT_COLUMNS.items()
    ]


def build_early_fact(warehouse: Warehouse, staged: DataFrame) -> None:
    """Write staged rows that have a date and all keys, adding row IDs and leaving times unparsed."""
    column_exprs = (
        {name: parse_expr(name) for name in SOURCE_COLUMNS if name not in CLOCK_SOURCES}
        | {name: parsing.parse_unrounded_measure(name) for name in MEASURES}
        | {"tail_number": parsing.empty_as_null("trim(tail_number)")}
    )
    row_id = "monotonically_increasing_id() AS row_id"
    df = staged.selectExpr(
        row_id, *parsing.build_select_exprs(column_exprs), *CLOCK_SOURCES.values()
    )
    warehouse.table(EARLY_FACT).replace(df.dropna(subset=REQUIRED_COLUMNS))


def migrate_clocks(warehouse: Warehouse) -> DataFrame:
    """Convert the legacy table's HHMM strings to minutes after midnight, preserving rows and IDs.

    Parse failures are counted and rows with unparseable wheels-off or wheels-on times are
    quarantined before the strings are dropped. A single atomic overwrite then swaps in the typed
    columns, so readers never see a partially migrated table. An already migrated table is returned
    unchanged.
    """
    table = warehouse.table(EARLY_FACT)
    legacy_df = table.read()
    if CLOCK_SOURCES.keys() <= set(legacy_df.columns):
        return legacy_df

    failure_count = " + ".join(
        f"int({parsing.is_invalid_hhmm(raw_col)})" for raw_col in _FAILURE_COUNT_COLUMNS
    )
    time_exprs = (
        f"{parsing.parse_hhmm(raw_col)} AS {name}"
        for name, raw_col in CLOCK_SOURCES.items()
    )
    parsed_df = legacy_df.selectExpr(
        "*", *time_exprs, f"{failure_count} AS failed_clocks"
    )
    rejects = parsed_df.selectExpr(
        f"{WHEELS_RULE} AS failed_rule", f"{as_json('struct(*)')} row_data"
    )
    rejects = rejects.filter("failed_rule IS NOT NULL")
    quarantine = warehouse.table("bad_rows")
    version = f"version {table.version}"
    failures, _ = run_concurrently(
        warehouse.spark,
        legacy_df.agg(*clock_failure_counts()).first,
        lambda: quarantine_rejects(
            quarantine, rejects, EARLY_FACT, "clock migration", version
        ),
    )
    log.warning("unreadable clocks: %s", failures.asDict())
    return table.replace(parsed_df.drop(*_FAILURE_COUNT_COLUMNS))
