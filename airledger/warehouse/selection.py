"""The filter context of a report: a date range, a carrier and an origin, each optional."""

from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airledger.functions.dates import date_literal
from airledger.sources.tables import read_table

_DAY = timedelta(1)


@dataclass(frozen=True)
class Selection:
    """A flight filter on date range (`first` to `last`, inclusive), carrier and origin airport."""

    first: date | None = None
    last: date | None = None
    carrier_id: int | None = None
    origin_airport_id: int | None = None

    @property
    def condition(self) -> Column:
        """The filter condition, built from comparisons that support Parquet predicate pushdown."""
        filters = (
            (self.first, col("flight_date") >= date_literal(self.first)),
            (self.last, col("flight_date") <= date_literal(self.last)),
            (self.carrier_id, col("carrier_id") == self.carrier_id),
            (
                self.origin_airport_id,
                col("origin_airport_id") == self.origin_airport_id,
            ),
        )
        return reduce(
            and_,
            (predicate for value, predicate in filters if value is not None),
            lit(True),
        )

    def touches(self, month: date) -> bool:
        """Return whether the date range overlaps the month that starts on `month`."""
        return (self.first or month).replace(day=1) <= month <= (self.last or month)

    def a_year_earlier(self) -> "Selection":
        """Shift the date range back one year, preserving a February month-end as the end date."""
        first = self.first and _one_year_earlier(self.first)
        return replace(
            self,
            first=first,
            last=self.last and _one_year_earlier(self.last + _DAY) - _DAY,
        )


ALL_FLIGHTS = Selection()


def read_flights(
    spark: SparkSession, data_dir: str, *selections: Selection
) -> DataFrame:
    """Read flights matching any of `selections`, pruning monthly partitions where they exist."""

    def is_month_selected(month: date) -> bool:
        return any(selection.touches(month) for selection in selections)

    flights = read_table(spark, data_dir, "fact_flight", is_month_selected)
    return flights.filter(
        reduce(or_, (selection.condition for selection in selections))
    )


def _one_year_earlier(day: date) -> date:
    return date(day.year - 1, day.month, 1) + (day.day - 1) * _DAY
