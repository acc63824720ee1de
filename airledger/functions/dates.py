"""Date expressions that are independent of the session time zone."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

MINUTES_PER_DAY = 24 * 60


def date_literal(day: date | None) -> Column:
    """Return a date literal. Unlike ``lit``, this handles any source year and null dates."""
    return expr(f"DATE '{day}'" if day else "CAST(NULL AS date)")


def month_start(day: str = "flight_date") -> Column:
    """Truncate `day` to the first of the month, aliased as month_start."""
    return expr(f"trunc({day}, 'month') AS month_start")


def year_of(day: str = "flight_date") -> Column:
    """Extract the calendar year from `day`, aliased as yr."""
    return expr(f"year({day}) AS yr")


def in_months(day: str, months: Collection[date | str]) -> Column:
    """Check whether `day` is in one of `months`, using a range for Parquet predicate pushdown."""
    month_starts = [f"DATE '{month}'" for month in sorted(map(str, months))]
    if not month_starts:
        return lit(False)
    return expr(
        f"{day} >= {month_starts[0]} AND {day} <= last_day({month_starts[-1]})"
        f" AND trunc({day}, 'month') IN ({', '.join(month_starts)})"
    )
