"""Route rows that fail validation to quarantine, and replay them after repair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, explode, expr, from_json, lit

from airledger.functions import parsing
from airledger.schemas import FACT_COLUMNS, RAW_COLUMNS
from airledger.session import materialize, run_concurrently
from airledger.warehouse.dimensions import load_dimensions
from airledger.warehouse.quarantine import (
    VALIDATION_RULES,
    WHEELS_RULE,
    as_json,
    quarantine_rejects,
    release_all_except,
)
from airledger.warehouse.staging import IS_VALID, SOURCE_ROW, parse_staged_rows
from airledger.warehouse.store import Warehouse

# Rule name -> SQL condition that is true when a staged row fails the rule; never null.
ROUTING_RULES = VALIDATION_RULES | {
    "unknown tail": f"tail_number <=> '{parsing.UNKNOWN_TAIL}'",
    "unparseable WheelsOff": parsing.is_invalid_hhmm("wheels_off"),
    "unparseable WheelsOn": parsing.is_invalid_hhmm("wheels_on"),
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def route_rows(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Quarantine each staged row once per failed rule, and parse the rest into accepted_flights.

    Returns the newly quarantined rows with their flight key, raw date and raw tail number: all
    rejects for a new batch, and none if the same batch was already routed.
    """
    fails_any_rule = expr(" OR ".join(ROUTING_RULES.values()))
    failed_rules_sql = ", ".join(
        f"if({condition}, {name!r}, NULL)" for name, condition in ROUTING_RULES.items()
    )
    detail_columns = {
        "flight_date_text": "flight_date",
        "tail_text": "tail_number",
        "row_data": as_json(SOURCE_ROW),
    }
    rejects = parse_staged_rows(
        staged.filter(fails_any_rule),
        "flight_key",
        rules=f"array({failed_rules_sql})",
        **detail_columns,
    )
    rejects = rejects.selectExpr(
        "explode(array_compact(rules)) failed_rule", "flight_key", *detail_columns
    )
    accepted = parse_staged_rows(staged.filter(~fails_any_rule))
    quarantine = warehouse.table("bad_rows")
    quarantined_rows, _ = run_concurrently(
        warehouse.spark,
        lambda: quarantine_rejects(
            quarantine, rejects, "raw_flights", "routing", staged
        ),
        lambda: warehouse.table("accepted_flights").replace(accepted),
    )
    return quarantined_rows.drop("source_table")


def quarantine_wheels_times(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Quarantine a copy of each staged row with an unparseable take-off or landing time."""
    rejects = parse_staged_rows(
        staged,
        "flight_key",
        failed_rule=WHEELS_RULE,
        wheels_off="wheels_off",
        wheels_on="wheels_on",
        row_data=as_json(SOURCE_ROW),
    ).filter("failed_rule IS NOT NULL")
    return quarantine_rejects(
        warehouse.table("bad_rows"), rejects, "raw_flights", "wheels times", staged
    )


def repair_rows(bad_rows: DataFrame) -> DataFrame:
    """Deserialize quarantined rows into staged rows, with quarantine_id and a `readable` flag.

    An unparseable date is rebuilt from year, month and day, and a take-off or landing time of
    '2400' is normalized to midnight.
    """
    # Spark's JSON parser stops after the first value, so wrap the payload in an array that ends
    # with a sentinel. Anything but exactly one object then fails to parse or changes the length.
    wrapped_json = concat(lit("["), "row_data", lit(',{"end_mark":"end"}]'))
    fields = ", ".join(f"{name}: string" for name in (*RAW_COLUMNS, "end_mark"))
    parsed_json = explode(
        array(from_json(wrapped_json, f"array<struct<{fields}>>", _STRICT_JSON))
    )
    is_object = (
        "size(list) = 2 AND get(list, 0) IS NOT NULL AND get(list, 1).end_mark = 'end'"
    )
    rows = bad_rows.select("quarantine_id", parsed_json.alias("list")).selectExpr(
        "quarantine_id", f"if({is_object}, get(list, 0), NULL) AS row"
    )

    column_exprs = {name: parsing.empty_as_null(f"row.{name}") for name in RAW_COLUMNS}
    date_parts = ", ".join(
        parsing.parse_integer(column_exprs[name])
        for name in ("yr", "mnth", "day_of_month")
    )
    rebuilt_date = f"format_string('%04d-%02d-%02d', {date_parts})"
    original_date = parsing.parse_date("row.flight_date")
    column_exprs["flight_date"] = (
        f"if({original_date} IS NULL, {rebuilt_date}, row.flight_date)"
    )
    for name in ("wheels_off", "wheels_on"):
        column_exprs[name] = parsing.normalize_midnight(column_exprs[name])
    select_exprs = (f"{sql} AS {name}" for name, sql in column_exprs.items())
    return rows.selectExpr(
        "quarantine_id", "row IS NOT NULL AS readable", *select_exprs
    )


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Repair the quarantined rows and append those that now pass validation to the fact table.

    Rows are removed from quarantine only once their flight is in the fact table, and only new
    flights are appended, so a run interrupted at any point is safe to retry. Returns each row's
    quarantine_id and outcome with its repaired, parsed columns.
    """
    fact = warehouse.table("fact_flight")
    quarantine = warehouse.table("bad_rows")
    staged = materialize(repair_rows(quarantine.read()))
    rows = parse_staged_rows(staged, quarantine_id="quarantine_id", readable="readable")

    first_ids = (
        rows.filter(IS_VALID)
        .groupBy("flight_key")
        .agg(F.min("quarantine_id").alias("first_id"))
    )
    first_ids = materialize(first_ids)
    loaded_keys = (
        fact.read()
        .join(first_ids, "flight_key", "semi")
        .selectExpr("flight_key", "true loaded")
    )
    # Materialize the lookup so that the rows need a single join, where Spark can split a skewed key.
    key_lookup = materialize(first_ids.join(loaded_keys, "flight_key", "left"))
    outcome_expr = f"""CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN NOT ({IS_VALID}) THEN 'unfit'
        WHEN loaded THEN 'already_loaded'
        WHEN quarantine_id > first_id THEN 'repeat'
        ELSE 'replayed'
    END AS outcome"""
    outcomes = materialize(
        rows.join(key_lookup, "flight_key", "left").selectExpr(
            "quarantine_id",
            outcome_expr,
            "if(readable, flight_key, NULL) AS flight_key",
            *FACT_COLUMNS[1:],
        )
    )

    replayed = outcomes.filter("outcome = 'replayed'")
    if not replayed.isEmpty():
        load_dimensions(warehouse, staged.join(replayed, "quarantine_id", "left_semi"))
        fact.append(replayed)
    release_all_except(
        quarantine, outcomes.filter("outcome IN ('unreadable', 'unfit')")
    )
    return outcomes
