"""Load the flight fact table, either one full month at a time or by upserting on flight key."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from airledger.errors import ConstraintViolationError, NoRowsForMonthError
from airledger.functions.dates import in_months
from airledger.operators.months import get_distinct_months, get_spanned_months
from airledger.schemas import FACT_COLUMNS
from airledger.session import materialize, run_concurrently
from airledger.sources.versioned import Table, WriteResult
from airledger.warehouse.constraints import (
    ENFORCED_FOREIGN_KEYS,
    VIOLATION_COLUMNS,
    count_monthly_violations,
    find_orphan_keys,
)
from airledger.warehouse.dimensions import load_dimensions
from airledger.warehouse.quarantine import (
    CONFLICT_RULE,
    VALIDATION_RULES,
    as_json,
    quarantine_rejects,
    first_failed_rule,
)
from airledger.warehouse.staging import (
    IS_VALID,
    SOURCE_ROW,
    is_dated_in,
    parse_expr,
    aliased_parse_expr,
    parse_staged_rows,
)
from airledger.warehouse.store import Warehouse

log = logging.getLogger(__name__)


class MonthLoadResult(NamedTuple):
    """The status of a monthly load ('loaded' or 'skipped') and the number of flights written."""

    status: str
    flights: int


def load_month(
    warehouse: Warehouse, staged: DataFrame, month: date, force: bool = False
) -> MonthLoadResult:
    """Atomically load the staged flights dated in `month`. Dimensions must be loaded first.

    A month that already has flights is skipped, or overwritten if `force` is set. All validation
    runs before publishing: a month without staged rows raises `NoRowsForMonthError`, and one that
    violates a constraint raises `ConstraintViolationError`.
    """
    return publish_month(
        warehouse, prepare_month(warehouse, staged, month, force), month
    )


def prepare_month(
    warehouse: Warehouse, staged: DataFrame, month: date, force: bool
) -> WriteResult | None:
    """Parse the month's rows and compute their keys once, writing them to unpublished files.

    Returns None if the month should be skipped. This step does not depend on the dimensions, so it
    can run while they load.
    """
    fact = warehouse.table("fact_flight")
    batch = staged.filter(is_dated_in([month]))
    if force or fact.read([month]).isEmpty():
        draft = fact.draft(parse_staged_rows(batch), regroup=False)
        if draft.parts:
            return draft
    elif not batch.isEmpty():
        return None
    raise NoRowsForMonthError(f"staging has no rows for {month:%Y-%m}")


def publish_month(
    warehouse: Warehouse, draft: WriteResult | None, month: date
) -> MonthLoadResult:
    """Validate the key and foreign key constraints of a draft, then commit it to the fact table."""
    if draft is None:
        log.info("%s is already loaded", f"{month:%Y-%m}")
        return MonthLoadResult("skipped", 0)
    orphans_by_column = find_orphan_keys(
        draft.rows, warehouse.read, ENFORCED_FOREIGN_KEYS
    ).groupBy("column_name")
    (violations,), orphan_stats = run_concurrently(
        warehouse.spark,
        count_monthly_violations(draft.rows).collect,
        orphans_by_column.agg(
            F.min("missing_value"), count("*"), F.sum("orphan_rows")
        ).collect,
    )
    errors = [
        f"{violations[name]} {name}" for name in VIOLATION_COLUMNS if violations[name]
    ]
    errors += [
        "unknown {} {} ({} such values in {} rows)".format(*row) for row in orphan_stats
    ]
    if errors:
        raise ConstraintViolationError(
            f"{month:%Y-%m} refused: {', '.join(sorted(errors))}"
        )

    warehouse.table("fact_flight").replace_months(draft, [month])
    log.info("%s loaded with %d flights", f"{month:%Y-%m}", violations.staged_rows)
    return MonthLoadResult("loaded", violations.staged_rows)


def deduplicate_flights(flights: DataFrame) -> DataFrame:
    """Deduplicate the valid `flights` by key, adding a `copies` count and a `conflict` flag.

    Nearly all keys are unique, so keys are counted first and only rows with duplicate keys are
    compared. They are identical if and only if their min equals their max. Both aggregates combine
    map-side, so even a billion duplicates of one flight, identical or not, are never shuffled to a
    single task. Conflicting rows span the dates from flight_date to `last_date`.
    """
    valid_rows = materialize(flights).filter(IS_VALID)
    duplicate_keys = materialize(
        valid_rows.groupBy("flight_key").count().filter("count > 1")
    )
    unique_rows = valid_rows.join(duplicate_keys, "flight_key", "left_anti")
    row = struct(*FACT_COLUMNS[1:])
    # Materialize so that Spark can split a skewed join key instead of preserving the partitioning
    # for the aggregation.
    duplicate_stats = (
        materialize(valid_rows.join(duplicate_keys, "flight_key", "left_semi"))
        .groupBy("flight_key")
        .agg(
            F.min(row).alias("low"),
            F.max(row).alias("high"),
            count("*").alias("copies"),
        )
    )
    conflict_exprs = (
        "copies",
        "low <> high AS conflict",
        "high.flight_date AS last_date",
    )
    deduplicated = materialize(
        duplicate_stats.selectExpr("flight_key", "low.*", *conflict_exprs)
    )
    return deduplicated.union(
        unique_rows.selectExpr(*FACT_COLUMNS, "1", "false", "flight_date")
    )


def get_rejected_rows(staged: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return flight_date, failed_rule and row_data for each invalid or conflicting staged row."""
    conflicts = deduplicated.filter("conflict")
    conflicts = materialize(
        conflicts.select("flight_key", "conflict", "flight_date", "last_date")
    )
    may_conflict = is_dated_in(
        get_spanned_months(conflicts, "flight_date", "last_date")
    )
    rule_expr = f"coalesce(unfit, if(conflict, '{CONFLICT_RULE}', NULL)) AS failed_rule"
    return (
        staged.withColumn("unfit", expr(first_failed_rule(VALIDATION_RULES)))
        .filter(col("unfit").isNotNull() | may_conflict)
        .withColumn("flight_key", expr(parse_expr("flight_key")))
        .join(conflicts.select("flight_key", "conflict"), "flight_key", "left")
        .selectExpr(
            aliased_parse_expr("flight_date"),
            rule_expr,
            f"{as_json(SOURCE_ROW)} AS row_data",
        )
        .filter("failed_rule IS NOT NULL")
    )


def upsert(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Load the dimensions, then upsert the staged flights into the fact table in a single commit.

    Invalid and conflicting rows are quarantined. The full-history scan reads only keys and dates,
    and only months with changes are rewritten. Returns flight_key, flight_date and action
    ('inserted', 'updated' or 'unchanged') for each accepted flight.
    """
    fact = warehouse.table("fact_flight")
    _, deduplicated = run_concurrently(
        warehouse.spark,
        lambda: load_dimensions(warehouse, staged),
        lambda: deduplicate_flights(parse_staged_rows(staged)),
    )
    source = deduplicated.filter("NOT conflict").select(*FACT_COLUMNS)

    def merge_flights() -> DataFrame:
        actions = _classify_changes(fact, source)
        changes = actions.filter("action <> 'unchanged'")
        months = get_distinct_months(
            changes.selectExpr("explode(array(flight_date, was_on)) AS flight_date")
        )
        if months:
            retained = fact.read(months).join(source, "flight_key", "left_anti")
            fact.replace_months(
                retained.union(source.filter(in_months("flight_date", months))), months
            )
        return actions.drop("was_on")

    def write_rejects() -> None:
        rejects = get_rejected_rows(staged, deduplicated)
        quarantine_rejects(
            warehouse.table("bad_rows"), rejects, "raw_flights", "upsert", staged
        )

    actions, _ = run_concurrently(warehouse.spark, merge_flights, write_rejects)
    return actions


def _classify_changes(fact: Table, source: DataFrame) -> DataFrame:
    """Return each source flight's merge action and, for existing keys, its old date as `was_on`."""
    matched_months = get_distinct_months(
        fact.read().join(source, "flight_key", "left_semi")
    )
    existing = fact.read(matched_months).selectExpr("flight_key", "struct(*) AS stored")
    # A flight outside these months cannot equal an existing row, so avoid shuffling its values.
    values = when(
        in_months("flight_date", matched_months), struct(*FACT_COLUMNS)
    ).alias("staged")
    action = (
        "if(stored IS NULL, 'inserted', if(stored <=> staged, 'unchanged', 'updated'))"
    )
    return materialize(
        source.select("flight_key", "flight_date", values)
        .join(existing, "flight_key", "left")
        .selectExpr(
            "flight_key",
            "flight_date",
            f"{action} AS action",
            "stored.flight_date was_on",
        )
    )
