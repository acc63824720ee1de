"""Backfill multiple months in one run, quarantining invalid rows instead of failing."""

import logging
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, when

from airledger.functions.dates import in_months, month_start
from airledger.operators.months import get_distinct_months
from airledger.session import materialize, run_concurrently
from airledger.sources.csv_lines import split_lines
from airledger.warehouse.dimensions import load_dimensions
from airledger.warehouse.fact import get_rejected_rows, deduplicate_flights
from airledger.warehouse.quarantine import quarantine_rejects, fingerprint
from airledger.warehouse.staging import (
    is_dated_in,
    count_staged_dates,
    parse_staged_rows,
)
from airledger.warehouse.statistics import update_statistics
from airledger.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def backfill(
    warehouse: Warehouse, lines: DataFrame, months_per_commit: int = 24
) -> DataFrame:
    """Load every month in `lines` (file_name, line_text) that is missing from the fact table.

    Rows are assigned to months by flight date, not by file name. Rejects are quarantined before any
    month is committed, and months are committed in batches, so a restarted run skips landing and
    other completed work and produces the same result. Returns one row of counts per month.
    """
    warehouse.setup()
    fact = warehouse.table("fact_flight")
    input_hash = fingerprint(lines.select("file_name", "line_text"))
    staged = warehouse.land(split_lines(lines), input_hash)
    counts = (
        count_staged_dates(staged)
        .groupBy(month_start())
        .agg(F.sum("count").alias("staged_rows"))
    )
    counts = materialize(counts)
    staged_months = get_distinct_months(counts, "month_start")
    existing_months = get_distinct_months(fact.read(staged_months))
    pending_df = staged.filter(~is_dated_in(existing_months))
    _, deduplicated_df = run_concurrently(
        warehouse.spark,
        lambda: load_dimensions(warehouse, staged),
        lambda: deduplicate_flights(parse_staged_rows(pending_df)),
    )
    rejects = materialize(get_rejected_rows(pending_df, deduplicated_df))
    quarantine_rejects(
        warehouse.table("bad_rows"), rejects, "raw_flights", "backfill", input_hash
    )

    accepted_df = deduplicated_df.filter("NOT conflict")
    for months in batched(
        sorted(set(staged_months) - set(existing_months)), months_per_commit
    ):
        fact.replace_months(
            accepted_df.filter(in_months("flight_date", months)), months
        )
        log.info("backfilled %s to %s", months[0], months[-1])
    update_statistics(warehouse)

    load_stats = accepted_df.groupBy(month_start()).agg(
        expr("sum(copies - 1) AS repeated_rows"),
        count("*").alias("loaded_rows"),
        bit_xor("flight_key").alias("key_xor"),
    )
    reject_counts = rejects.groupBy(month_start().alias("refused_month")).count()
    skipped_count = when(in_months("month_start", existing_months), col("staged_rows"))
    return (
        counts.withColumn("skipped_rows", skipped_count)
        .join(load_stats, "month_start", "left")
        .join(reject_counts, expr("month_start <=> refused_month"), "left")
        .fillna(0)
        .withColumnRenamed("count", "quarantined_rows")
        .select(
            *counts.columns, "skipped_rows", "quarantined_rows", *load_stats.columns[1:]
        )
    )
