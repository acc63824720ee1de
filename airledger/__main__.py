"""Command-line interface. Run ``python -m airledger --help`` for usage."""

import argparse
import csv
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from airledger.catalog import QUERIES
from airledger.errors import LoadError, NoRowsForMonthError
from airledger.session import get_session
from airledger.sources.archives import ARCHIVE_NAME_PATTERN
from airledger.sources.csv_lines import read_lines, read_numbered_lines, split_lines
from airledger.warehouse.backfill import backfill
from airledger.warehouse.fact import upsert
from airledger.warehouse.file_loads import (
    load_validated_files,
    load_files_strict,
    ingest_archives,
)
from airledger.warehouse.monthly import load_all_archives, load_archives
from airledger.warehouse.routing import replay_quarantine
from airledger.warehouse.selection import ALL_FLIGHTS, Selection
from airledger.warehouse.statistics import update_statistics
from airledger.warehouse.store import Warehouse
from airledger.warehouse.upkeep import enrich_dimensions


def month(text: str) -> tuple[int, int]:
    """Parse a string such as '2006-01' into (year, month)."""
    parsed = datetime.strptime(text, "%Y-%m")
    return parsed.year, parsed.month


def parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(
        prog="airledger", description="A flight on-time warehouse."
    )
    subparsers = root.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        cmd.set_defaults(run=handler)
        if needs_warehouse:
            cmd.add_argument("warehouse", help="the warehouse folder")
        return cmd

    setup_cmd = add_command("setup", _run_setup)
    setup_cmd.add_argument(
        "--adopt", help="start from the <table>.parquet files in this folder"
    )

    load_cmd = add_command("load", _run_load)
    intake_cmd = add_command("intake", _run_intake)
    for cmd in (load_cmd, intake_cmd):
        cmd.add_argument("archives", help="the folder of downloaded archives")
        cmd.add_argument(
            "--pattern",
            default=ARCHIVE_NAME_PATTERN,
            help="finds year and month in names",
        )
    load_cmd.add_argument(
        "--month", type=month, metavar="YYYY-MM", help="else every month is loaded"
    )
    load_cmd.add_argument(
        "--force", action="store_true", help="replace months that are loaded"
    )
    load_cmd.add_argument(
        "--skip-early", action="store_true", help="do not unpack loaded months"
    )

    files_cmd = add_command("load-files", _run_load_files)
    files_cmd.add_argument("folder", help="the folder of delivered CSV files")
    files_cmd.add_argument(
        "--strict", action="store_true", help="check values, into strict_flights"
    )

    backfill_cmd = add_command("backfill", _run_backfill)
    for cmd in (backfill_cmd, add_command("upsert", _run_upsert)):
        cmd.add_argument("files", nargs="+", help="files, folders or patterns")
    add_command("replay", _run_replay)
    add_command("enrich", _run_enrich)
    add_command("list", _run_list, needs_warehouse=False)

    query_cmd = add_command("query", _run_query, needs_warehouse=False)
    query_cmd.add_argument("name", choices=sorted(QUERIES), metavar="name")
    query_cmd.add_argument("data", help="a warehouse, or a folder of <table>.parquet")
    query_cmd.add_argument(
        "options", nargs="*", metavar="option=value", help="as shown by 'list'"
    )
    for flag, name in (("--from", "first"), ("--to", "last")):
        query_cmd.add_argument(
            flag, dest=name, type=date.fromisoformat, help=f"{name} day selected"
        )
    query_cmd.add_argument("--carrier", type=int, help="select this carrier id")
    query_cmd.add_argument("--origin", type=int, help="select this origin airport id")

    sql_cmd = add_command("sql", _run_sql)
    sql_cmd.add_argument("statement")
    for cmd in (files_cmd, backfill_cmd, query_cmd, sql_cmd):
        cmd.add_argument(
            "--out", help="a new folder for the result as Parquet; else it is printed"
        )
    return root


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("airledger").setLevel(logging.INFO)
    try:
        args.run(args)
    except LoadError as error:
        print(f"{error.status}: {error}", file=sys.stderr)
        return 1
    return 0


def _run_setup(args: argparse.Namespace) -> None:
    """Create any missing tables."""
    warehouse = Warehouse(get_session(), args.warehouse)
    if args.adopt:
        warehouse.adopt(args.adopt)
    warehouse.setup()


def _run_load(args: argparse.Namespace) -> None:
    """Load one month, or every month, from ZIP archives."""
    warehouse = _open_warehouse(args)
    options = args.force, args.pattern, args.skip_early
    if args.month:
        reports = [load_archives(warehouse, args.archives, *args.month, *options)]
    else:
        reports = load_all_archives(warehouse, args.archives, *options)
    if not reports:
        raise NoRowsForMonthError(
            f"{args.archives} holds no archive named like {args.pattern}"
        )
    for report in reports:
        print(
            f"{report.month:%Y-%m} {report.status}, {report.flights_added} flights added"
        )
    if failed_months := [
        f"{report.month:%Y-%m}" for report in reports if not report.succeeded
    ]:
        raise LoadError(f"not loaded: {', '.join(failed_months)}")


def _run_intake(args: argparse.Namespace) -> None:
    """Store raw lines from new archives for file validation and streaming ingestion."""
    ingested_df = ingest_archives(_open_warehouse(args), args.archives, args.pattern)
    _write_output(
        ingested_df.select("archive_name", "status")
        .distinct()
        .groupBy("status")
        .count()
    )


def _run_load_files(args: argparse.Namespace) -> None:
    """Load CSV files, rejecting any with schema drift."""
    warehouse = _open_warehouse(args)
    load_fn = load_files_strict if args.strict else load_validated_files
    report_df = load_fn(warehouse, read_numbered_lines(warehouse.spark, args.folder))
    _write_output(report_df.orderBy("file_name"), args.out)
    if num_rejected := report_df.filter(
        ~report_df[1].isin("accepted", "loaded", "no_rows")
    ).count():
        raise LoadError(f"{num_rejected} files were not loaded")


def _run_backfill(args: argparse.Namespace) -> None:
    """Backfill missing months from CSV files."""
    warehouse = _open_warehouse(args)
    report_df = backfill(warehouse, read_lines(warehouse.spark, args.files))
    _write_output(report_df.orderBy("month_start"), args.out)


def _run_upsert(args: argparse.Namespace) -> None:
    """Upsert corrections and late-arriving rows from CSV files by flight key."""
    warehouse = _open_warehouse(args)
    staged = warehouse.land(split_lines(read_lines(warehouse.spark, args.files)))
    _write_output(upsert(warehouse, staged).groupBy("action").count())
    update_statistics(warehouse)


def _run_replay(args: argparse.Namespace) -> None:
    """Repair quarantined rows and load those that now pass validation."""
    warehouse = _open_warehouse(args)
    _write_output(replay_quarantine(warehouse).groupBy("outcome").count())
    update_statistics(warehouse)


def _run_enrich(args: argparse.Namespace) -> None:
    """Update carrier names, holidays, airport versions and aircraft statistics."""
    enrich_dimensions(_open_warehouse(args))


def _run_list(args: argparse.Namespace) -> None:
    """List the built-in queries and their options."""
    for name, query in sorted(QUERIES.items()):
        options = "".join(
            f" [{key}={value}]" for key, value in _get_query_defaults(query).items()
        )
        options += " [--from --to --carrier --origin]" * _accepts_selection(query)
        print(f"{name:30}{query.__doc__.splitlines()[0]}{options}")


def _run_query(args: argparse.Namespace) -> None:
    """Run a built-in query."""
    query = QUERIES[args.name]
    options = _get_query_defaults(query)
    for key, _, value in (option.partition("=") for option in args.options):
        option_type = type(options.get(key))
        if key not in options or (option_type is int and not value.isdecimal()):
            raise SystemExit(
                f"{args.name} cannot take {key}={value}; its options are {options}"
            )
        options[key] = (
            value.split(",")
            if option_type is tuple
            else int(value) if option_type is int else value
        )
    selection = Selection(args.first, args.last, args.carrier, args.origin)
    if selection != ALL_FLIGHTS:
        if not _accepts_selection(query):
            raise SystemExit(f"{args.name} takes no selection")
        options["selection"] = selection
    _write_output(query(get_session(), args.data, **options), args.out)


def _run_sql(args: argparse.Namespace) -> None:
    """Run a SQL query against the warehouse tables and the staged_flights view."""
    warehouse = Warehouse(get_session(), args.warehouse)
    warehouse.register_views()
    _write_output(warehouse.spark.sql(args.statement), args.out)


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(get_session(), args.warehouse)
    warehouse.setup()
    return warehouse


def _get_query_defaults(query: Callable) -> dict:
    parameters = inspect.signature(query).parameters.values()
    optional_params = (
        param for param in parameters if param.default is not param.empty
    )
    return {
        param.name: param.default
        for param in optional_params
        if param.name != "selection"
    }


def _accepts_selection(query: Callable) -> bool:
    return "selection" in inspect.signature(query).parameters


def _write_output(df: DataFrame, output_dir: str | None = None) -> None:
    """Write `df` as Parquet, or stream it to stdout as CSV one partition at a time."""
    if output_dir:
        df.write.parquet(output_dir)
    else:
        writer = csv.writer(sys.stdout, lineterminator="\n")
        writer.writerow(df.columns)
        writer.writerows(df.toLocalIterator())


if __name__ == "__main__":
    sys.exit(main())
