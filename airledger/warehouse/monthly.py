"""The monthly load: archives -> landing -> dimensions -> fact -> statistics.

Every step commits independently and is idempotent. To recover from any failure, rerun the same
month.
"""

import logging
import uuid
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from airledger.errors import BadArchiveError, LoadError
from airledger.functions.dates import in_months
from airledger.operators.months import get_distinct_months
from airledger.session import run_with_prefetch, run_concurrently
from airledger.sources.archives import (
    ARCHIVE_NAME_PATTERN,
    extract_archives,
    list_archives,
)
from airledger.sources.csv_lines import read_lines, split_lines
from airledger.sources.files import escape_glob
from airledger.sources.versioned import WriteResult
from airledger.warehouse.dimensions import load_dimensions
from airledger.warehouse.fact import prepare_month, publish_month
from airledger.warehouse.statistics import update_statistics
from airledger.warehouse.store import DIMENSIONS, Warehouse

log = logging.getLogger(__name__)


@dataclass
class MonthReport:
    """The status and row counts of one month's load, updated as each step completes."""

    month: date
    status: str = "started"
    staged_rows: int = 0
    members_added: dict[str, int] = field(
        default_factory=lambda: dict.fromkeys(DIMENSIONS, 0)
    )
    flights_added: int = 0

    @property
    def succeeded(self) -> bool:
        return self.status in ("loaded", "skipped")


def load_archives(
    warehouse: Warehouse,
    folder: str,
    year: int,
    month: int,
    force: bool = False,
    pattern: str = ARCHIVE_NAME_PATTERN,
    skip_early: bool = False,
) -> MonthReport:
    """Load one month from its archives in `folder`; raise a `LoadError` if it is rejected.

    `pattern` matches archive names, capturing year and month as its first two groups. An already
    loaded month is skipped unless `force` is set. A skipped month is still staged and loaded into
    the dimensions, unless `skip_early` is set, in which case its archives are not opened.
    """
    warehouse.setup()
    report = MonthReport(date(year, month, 1))
    if _get_pending_months(warehouse, [report], skip_early and not force):
        archives = list_archives(warehouse.spark, folder, pattern)
        land_month = _extract_month_archives(warehouse, folder, archives, [report])
        _load(warehouse, land_month(report.month), report, force)
    update_statistics(warehouse)
    return report


def load_all_archives(
    warehouse: Warehouse,
    folder: str,
    force: bool = False,
    pattern: str = ARCHIVE_NAME_PATTERN,
    skip_early: bool = False,
) -> list[MonthReport]:
    """Load every month that has archives in `folder`, in calendar order; see `load_archives`.

    A rejected month is logged as an error and reported without blocking later months. Archives are
    not splittable, so those of all months are extracted in parallel up front. Statistics depend
    only on the final state of the fact table, so they are updated once, at the end.
    """
    warehouse.setup()
    archives = list_archives(warehouse.spark, folder, pattern)
    reports = [
        MonthReport(month) for month in get_distinct_months(archives, "month_start")
    ]
    pending = _get_pending_months(warehouse, reports, skip_early and not force)
    land_month = _extract_month_archives(warehouse, folder, archives, pending)

    def prepare_draft(
        report: MonthReport, landing_future: Future[DataFrame]
    ) -> WriteResult | None:
        return _prepare(warehouse, landing_future.result(), report, force)

    # Landing, preparing and publishing are pipelined, each at most one month ahead of the next
    # step. Each in-flight month reads its own version of the landing table.
    landing_futures = run_with_prefetch(
        warehouse.spark, (partial(land_month, report.month) for report in pending)
    )
    prepare_tasks = (
        partial(prepare_draft, *args)
        for args in zip(pending, landing_futures, strict=True)
    )
    for report, draft_future in zip(
        pending, run_with_prefetch(warehouse.spark, prepare_tasks), strict=True
    ):
        try:
            _publish(warehouse, draft_future.result(), report)
        except LoadError as error:
            log.error("%s", error)
            report.status = error.status
    if any(report.succeeded for report in reports):
        update_statistics(warehouse)
    return reports


def load_staged(
    warehouse: Warehouse, staged: DataFrame, year: int, month: int, force: bool = False
) -> MonthReport:
    """Load one month from rows that are already staged; raise a `LoadError` if it is rejected."""
    warehouse.setup()
    report = MonthReport(date(year, month, 1))
    _load(warehouse, staged, report, force)
    update_statistics(warehouse)
    return report


def _get_pending_months(
    warehouse: Warehouse, reports: list[MonthReport], skip_loaded: bool
) -> list[MonthReport]:
    if skip_loaded:
        loaded_months = get_distinct_months(
            warehouse.table("fact_flight").read([r.month for r in reports])
        )
        for report in reports:
            if report.month in loaded_months:
                report.status = "skipped"
    return [report for report in reports if not report.succeeded]


def _extract_month_archives(
    warehouse: Warehouse, folder: str, archives: DataFrame, reports: list[MonthReport]
) -> Callable[[date], DataFrame]:
    """Extract the archives for the months in `reports`; return a function that lands one month."""
    extract_dir = f"{warehouse.path}/extracted/{uuid.uuid4().hex}"
    selected_archives = archives.filter(
        in_months("month_start", [report.month for report in reports])
    )
    manifest = extract_archives(selected_archives, folder, extract_dir, by_month=True)
    monthly_stats = manifest.groupBy("month_start").agg(
        expr("count_if(endswith(member_name, '.csv'))"),
        expr("count_if(status = 'unreadable')"),
        expr("min(archive_name) FILTER (WHERE status = 'unreadable')"),
    )
    stats_by_month = {month: stats for month, *stats in monthly_stats.collect()}

    def land_month(month: date) -> DataFrame:
        csv_count, unreadable_count, first_unreadable = stats_by_month.get(
            month, (0, 0, None)
        )
        if unreadable_count:
            raise BadArchiveError(
                f"{month:%Y-%m} refused: cannot unpack {first_unreadable} ({unreadable_count} in all)"
            )
        paths = [f"{escape_glob(extract_dir)}/{month}/*/*.csv"] if csv_count else []
        return warehouse.land(split_lines(read_lines(warehouse.spark, paths)))

    return land_month


def _load(
    warehouse: Warehouse, staged: DataFrame, report: MonthReport, force: bool
) -> None:
    _publish(warehouse, _prepare(warehouse, staged, report, force), report)


def _prepare(
    warehouse: Warehouse, staged: DataFrame, report: MonthReport, force: bool
) -> WriteResult | None:
    """Count the staged rows, load the dimensions and write the month's draft concurrently."""

    def count_rows() -> None:
        report.staged_rows = staged.count()

    def update_dimensions() -> None:
        report.members_added = load_dimensions(warehouse, staged)

    write_draft = partial(prepare_month, warehouse, staged, report.month, force)
    return run_concurrently(
        warehouse.spark, count_rows, update_dimensions, write_draft
    )[-1]


def _publish(
    warehouse: Warehouse, draft: WriteResult | None, report: MonthReport
) -> None:
    report.status, report.flights_added = publish_month(warehouse, draft, report.month)
