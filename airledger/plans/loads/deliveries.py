"""Batch ingestion of archives and historical files into the warehouse."""

import logging
from collections.abc import Collection
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airledger.errors import LoadError
from airledger.schemas import BIGINT, DATE, STRING, columns
from airledger.session import create_local_df, scratch_folder
from airledger.sources.archives import extract_archives, list_archives, save_downloads
from airledger.sources.csv_lines import read_numbered_lines, save_lines, split_lines
from airledger.sources.tables import read_table
from airledger.sources.versioned import Table
from airledger.warehouse.backfill import backfill
from airledger.warehouse.file_loads import (
    load_validated_files,
    load_files_strict,
    ingest_archives,
)
from airledger.warehouse.monthly import load_all_archives, load_staged
from airledger.warehouse.staging import read_staged
from airledger.warehouse.store import DIMENSIONS, STAR_SCHEMA, Warehouse

log = logging.getLogger(__name__)

_MONTH_REPORT_SCHEMA = columns(
    month_start=DATE,
    status=STRING,
    staged_rows=BIGINT,
    dates_added=BIGINT,
    carriers_added=BIGINT,
    airports_added=BIGINT,
    airframes_added=BIGINT,
    flights_added=BIGINT,
)
_RESTART_REPORT_SCHEMA = columns(
    table_name=STRING,
    rows_before=BIGINT,
    rows_after_stop=BIGINT,
    rows_after_restart=BIGINT,
    rows_after_rerun=BIGINT,
)


def archive_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each downloaded archive into its own directory and list its contents.

    Returns one row per member file with its size and SHA-256, or a single row for an archive that
    is 'unreadable' or 'empty'.
    """
    download_dir = _save_downloads_to_scratch(spark, data_dir)
    extract_dir = scratch_folder(spark, "extracted")
    return extract_archives(
        list_archives(spark, download_dir), download_dir, extract_dir
    ).drop("member_path")


def new_archive_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest numbered lines incrementally, opening only archives for months not yet loaded.

    Returns one row per line with status 'ok', or a single row for an archive that is 'ignored'
    (because of its name), 'skipped' (month already loaded), 'unreadable' or 'empty'.
    """
    warehouse = Warehouse.working_copy(spark, data_dir, "fact_flight")
    return ingest_archives(warehouse, _save_downloads_to_scratch(spark, data_dir))


def drift_checked_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a directory of CSV files, rejecting any that cannot be parsed by column position.

    Returns one row per file with its verdict ('bad_terminator', 'shifted', 'ragged' or 'accepted'),
    its staged, invalid and loaded row counts, and an XOR checksum of the loaded keys.
    """
    warehouse = Warehouse.working_copy(spark, data_dir, *STAR_SCHEMA)
    input_dir = scratch_folder(spark, "delivery")
    save_lines(read_table(spark, data_dir, "flight_csv_lines"), input_dir)
    return load_validated_files(warehouse, read_numbered_lines(spark, input_dir))


def strict_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files in strict mode, rejecting a whole file if any value fails type conversion.

    Returns one row per file with its status ('no_rows', 'refused' or 'loaded'), error count, first
    error and its line number, loaded row count, and an XOR checksum of the loaded keys.
    """
    return load_files_strict(
        Warehouse(spark), read_table(spark, data_dir, "flight_csv_lines")
    )


def landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines by position, overwrite the landing table, and return the staged view.

    All 109 columns remain strings. Headers and blank lines are stored but excluded from the view.
    """
    lines = read_table(spark, data_dir, "flight_csv_lines")
    return Warehouse.working_copy(spark, data_dir, "raw_flights").land(
        split_lines(lines)
    )


def monthly_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landing, dimension, fact and statistics loads for each month's archives.

    Returns one row per month with its status ('loaded', 'skipped', 'failed', 'no_rows' or
    'bad_archive') and the number of rows added to each table.
    """
    warehouse = Warehouse.working_copy(spark, data_dir, *STAR_SCHEMA)
    report_rows = (
        (
            run.month,
            run.status,
            run.staged_rows,
            *run.members_added.values(),
            run.flights_added,
        )
        for run in load_all_archives(
            warehouse, _save_downloads_to_scratch(spark, data_dir)
        )
    )
    return create_local_df(spark, report_rows, _MONTH_REPORT_SCHEMA)


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill multiple months of historical files in one resumable run, quarantining bad rows.

    Returns one row per month with counts of skipped, quarantined, duplicate and loaded rows, and
    an XOR checksum of the loaded keys.
    """
    warehouse = Warehouse.working_copy(spark, data_dir, *STAR_SCHEMA)
    return backfill(warehouse, read_table(spark, data_dir, "flight_csv_lines"))


def monthly_load_restart(
    spark: SparkSession, data_dir: str, year: int = 2006, month: int = 1
) -> DataFrame:
    """Simulate recovery: interrupt a monthly load, restart it, rerun it, and report row counts.

    The first run fails after the month's files are written but before they are committed. Every run
    and every count reopens the warehouse, so it sees only persisted state.
    """
    path = Warehouse.working_copy(spark, data_dir, *STAR_SCHEMA).path
    staged = read_staged(spark, data_dir)
    table_names = (*DIMENSIONS, "fact_flight")
    snapshots = [_labelled_rows(Warehouse(spark, path), table_names, run=0)]
    for run, warehouse_cls in enumerate(
        (_FailingWarehouse, Warehouse, Warehouse), start=1
    ):
        try:
            with suppress(_SimulatedFailure):
                load_staged(warehouse_cls(spark, path), staged, year, month)
        except LoadError as error:
            log.error("%s", error)
        snapshots.append(_labelled_rows(Warehouse(spark, path), table_names, run))

    # Table versions are immutable, so all four snapshots can be counted in one job.
    count_rows = (
        reduce(DataFrame.union, snapshots).groupBy("name", "run").count().collect()
    )
    counts = {(row.name, row.run): row["count"] for row in count_rows}
    report_rows = (
        (name, *(counts.get((name, run), 0) for run in range(4)))
        for name in table_names
    )
    return create_local_df(spark, report_rows, _RESTART_REPORT_SCHEMA)


def _labelled_rows(
    warehouse: Warehouse, table_names: Collection[str], run: int
) -> DataFrame:
    """Return a (name, run) row for each committed row in the given tables."""
    tables = (
        warehouse.read(name).select(lit(name).alias("name")) for name in table_names
    )
    return reduce(DataFrame.union, tables).withColumn("run", lit(run))


def _save_downloads_to_scratch(spark: SparkSession, data_dir: str) -> str:
    download_dir = scratch_folder(spark, "downloads")
    save_downloads(read_table(spark, data_dir, "flight_archives"), download_dir)
    return download_dir


class _SimulatedFailure(Exception):
    """Injected failure that interrupts the first run of the recovery simulation."""


class _FailingTable(Table):
    def commit(self, parts, mark=None) -> None:
        raise _SimulatedFailure(f"stopped before committing to {self.path}")


class _FailingWarehouse(Warehouse):
    """A warehouse whose fact table accepts writes but fails on commit."""

    def table(self, name: str, *layout) -> Table:
        table = super().table(name, *layout)
        if name != "fact_flight":
            return table
        return _FailingTable(self.spark, table.path, table.schema, table.month_column)
