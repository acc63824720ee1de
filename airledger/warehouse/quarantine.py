"""The quarantine table, which stores rejected rows as JSON along with the rule they failed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit, monotonically_increasing_id

from airledger.functions.parsing import is_invalid_hhmm
from airledger.session import materialize, run_concurrently
from airledger.sources.versioned import Table
from airledger.warehouse.staging import LONG_TAIL, REQUIRED_COLUMNS, parse_expr

# Rule name -> SQL condition that is true when a staged row fails the rule; never null.
VALIDATION_RULES = {
    "unparseable FlightDate": f"{parse_expr('flight_date')} IS NULL",
    "missing key": " OR ".join(
        f"{parse_expr(name)} IS NULL" for name in REQUIRED_COLUMNS[1:]
    ),
    "tail too long": LONG_TAIL,
}
CONFLICT_RULE = "conflicting versions"

_LAST_ID = "last_quarantine_id"

# The rule that a staged row's take-off or landing time fails; null if both are valid or missing.
WHEELS_RULE = f"""CASE
    WHEN {is_invalid_hhmm("wheels_off")} AND {is_invalid_hhmm("wheels_on")}
        THEN 'unparseable WheelsOff and WheelsOn'
    WHEN {is_invalid_hhmm("wheels_off")} THEN 'unparseable WheelsOff'
    WHEN {is_invalid_hhmm("wheels_on")} THEN 'unparseable WheelsOn'
END"""


def as_json(struct_expr: str) -> str:
    """Return SQL that serializes a struct to a JSON object, omitting null fields."""
    return f"to_json({struct_expr}, map('ignoreNullFields', 'true'))"


def first_failed_rule(rules: Mapping[str, str]) -> str:
    """Return SQL for the name of the first rule that a row fails, or null if it passes them all."""
    return f"CASE {' '.join(f'WHEN {condition} THEN {name!r}' for name, condition in rules.items())} END"


def fingerprint(batch: DataFrame) -> str:
    """Return an order-independent fingerprint of `batch`: its row count and sum of row hashes."""
    # xxhash64 skips nulls, so interleave constants to make the hash sensitive to column position.
    hash_expr = f"xxhash64({', 0, '.join(f'`{name}`' for name in batch.columns)})"
    row_count, hash_sum = batch.selectExpr(
        "count(*)", f"sum(CAST({hash_expr} AS decimal(28)))"
    ).first()
    return f"{row_count}:{hash_sum}"


def quarantine_rejects(
    quarantine: Table,
    rejects: DataFrame,
    source_table: str,
    job: str,
    batch: DataFrame | str,
) -> DataFrame:
    """Quarantine `rejects`, which must have failed_rule and row_data, and return the rows written.

    An idempotency key is committed with the rows. It combines the job with the batch name, or with
    the fingerprint if `batch` is a DataFrame, so rerunning a job on the same batch writes nothing.
    Any other run writes every reject, even if identical rows are already quarantined.
    """
    tagged_rejects, batch_id = run_concurrently(
        quarantine.spark,
        lambda: materialize(rejects.withColumn("source_table", lit(source_table))),
        lambda: batch if isinstance(batch, str) else fingerprint(batch),
    )
    idempotency_key = f"{job} of {batch_id}"
    if idempotency_key in quarantine.marks:
        return tagged_rejects.limit(0)
    append_rejects(quarantine, tagged_rejects, {idempotency_key: True})
    return tagged_rejects


def append_rejects(
    quarantine: Table, rejects: DataFrame, commit_metadata: dict
) -> None:
    """Append rows of source_table, failed_rule and row_data with new ids and the current timestamp.

    Ids increase across loads but have gaps, because tasks number their rows independently.
    """
    draft = quarantine.draft(
        rejects.select(
            (monotonically_increasing_id() + (_last_id(quarantine) + 1)).alias(
                "quarantine_id"
            ),
            "source_table",
            "failed_rule",
            "row_data",
            current_timestamp().alias("quarantined_at"),
        )
    )
    (last_id,) = draft.rows.agg(F.max("quarantine_id")).first()
    quarantine.append(draft, commit_metadata | {_LAST_ID: last_id})


def release_all_except(quarantine: Table, ids: DataFrame) -> None:
    """Delete all rows whose quarantine_id is not in `ids`. Deleted ids are never reused."""
    retained = quarantine.read().join(ids, "quarantine_id", "left_semi")
    quarantine.replace(retained, {_LAST_ID: _last_id(quarantine)})


def _last_id(quarantine: Table) -> int:
    if _LAST_ID in quarantine.marks:
        return quarantine.marks[_LAST_ID]
    return quarantine.read().agg(F.max("quarantine_id")).first()[0] or 0
