"""Clean raw landing data and parse it into typed flight records.

*Staged* rows are landing rows with headers and blank rows removed and empty strings set to null.
*Parsed* rows are staged rows converted to the fact table schema. A parsed row is *valid* if the
fact table would accept it.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    count,
    expr,
    lit,
    trunc,
)

from airledger.functions import parsing
from airledger.functions.dates import date_literal
from airledger.schemas import (
    AIRPORT_FIELDS,
    FACT_COLUMNS,
    FACT_FLIGHT,
    RAW_COLUMNS,
    SMALLINT,
)
from airledger.sources.tables import read_table

MAX_TAIL_LENGTH = 10

CLOCK_SOURCES = {
    "sched_dep_time": "crs_dep_time",
    "sched_arr_time": "crs_arr_time",
    "wheels_off_time": "wheels_off",
    "wheels_on_time": "wheels_on",
}
FLAGS = ("cancelled", "diverted", "div_reached_dest")
MEASURES = tuple(
    field.name
    for field in FACT_FLIGHT
    if field.dataType == SMALLINT and field.name not in CLOCK_SOURCES
)

# The source column and parser for each fact column except flight_key.
SOURCE_COLUMNS = (
    {name: name for name in FACT_COLUMNS[1:]}
    | {
        "carrier_id": "dot_id_reporting_airline",
        "flight_number": "flight_number_reporting_airline",
    }
    | CLOCK_SOURCES
)
PARSERS = {
    "flight_date": parsing.parse_date,
    **dict.fromkeys(
        ("carrier_id", "origin_airport_id", "dest_airport_id"), parsing.parse_id
    ),
    "tail_number": parsing.parse_tail,
    "flight_number": parsing.parse_integer,
    **dict.fromkeys(CLOCK_SOURCES, parsing.parse_hhmm),
    **dict.fromkeys(MEASURES, parsing.parse_measure),
    **dict.fromkeys(FLAGS, parsing.parse_flag),
    "div_airport_landings": parsing.parse_small_count,
}

# Uniquely identifies a scheduled flight; scheduled_hhmm is crs_dep_time parsed as an integer.
NATURAL_KEY = (
    "flight_date",
    "carrier_id",
    "flight_number",
    "origin_airport_id",
    "scheduled_hhmm",
)

# Conditions on parsed rows; never null. LONG_TAIL also applies to staged rows.
MISSING_KEY = (
    "(carrier_id IS NULL OR origin_airport_id IS NULL OR dest_airport_id IS NULL)"
)
LONG_TAIL = f"coalesce(length(tail_number) > {MAX_TAIL_LENGTH}, false)"
IS_VALID = f"NOT (flight_date IS NULL OR {MISSING_KEY} OR {LONG_TAIL})"
REQUIRED_COLUMNS = ("flight_date", "carrier_id", "origin_airport_id", "dest_airport_id")
VALIDATED_COLUMNS = (*REQUIRED_COLUMNS, "tail_number")

# CSV header names of the raw columns, lowercased and without underscores.
HEADER_NAMES = (
    "year",
    "quarter",
    "month",
    *(name.replace("_", "") for name in RAW_COLUMNS[3:]),
)

# Conditions on landing rows.
IS_HEADER = "lower(rtrim(yr)) = 'year'"
IS_STAGED = f"yr <> '' AND NOT {IS_HEADER}"

# The staged row as a struct, for the quarantine table.
SOURCE_ROW = f"struct({', '.join(RAW_COLUMNS)})"


def staged_rows(raw: DataFrame, *column_names: str) -> DataFrame:
    """Convert landing rows to staged rows, selecting `column_names` (default: all columns)."""
    select_exprs = (
        f"{parsing.empty_as_null(name)} AS {name}" if name in RAW_COLUMNS else name
        for name in column_names or raw.columns
    )
    return raw.filter(IS_STAGED).selectExpr(*select_exprs)


def read_staged(spark: SparkSession, data_dir: str, *column_names: str) -> DataFrame:
    """Read raw_flights from `data_dir` as staged rows."""
    return staged_rows(read_table(spark, data_dir, "raw_flights"), *column_names)


def parse_expr(name: str) -> str:
    """Return SQL that parses a fact column or natural key component from a staged row."""
    if name == "flight_key":
        return _flight_key(*map(parse_expr, NATURAL_KEY))
    if name == "scheduled_hhmm":
        return parsing.parse_integer("crs_dep_time")
    return PARSERS[name](SOURCE_COLUMNS[name])


def aliased_parse_expr(name: str) -> str:
    """Return `parse_expr(name)` aliased to the fact column name."""
    return f"{parse_expr(name)} AS {name}"


def is_dated_in(months: Collection[date]) -> Column:
    """Check whether a staged row's flight_date is in `months`, ignoring yr and mnth; never null."""
    month = trunc(expr(parse_expr("flight_date")), "month")
    # Arrays are not inlined by codegen, so all months reuse the same compiled parsing code.
    target_months = array(*map(date_literal, months)).cast("array<date>")
    return (
        coalesce(array_contains(target_months, month), lit(False))
        if months
        else lit(False)
    )


def count_staged_dates(staged: DataFrame) -> DataFrame:
    """Return flight_date and `count` per distinct date string, parsing each string only once."""
    return (
        staged.groupBy("flight_date")
        .count()
        .selectExpr(aliased_parse_expr("flight_date"), "count")
    )


def parse_staged_rows(
    staged: DataFrame, *column_names: str, **extra_columns: str
) -> DataFrame:
    """Parse staged rows into the given fact columns (default: all); unparseable values become null.

    `extra_columns` maps additional column names to SQL expressions over the staged row.
    """
    column_names = column_names or FACT_COLUMNS
    columns_to_parse = dict.fromkeys(
        (*column_names, *NATURAL_KEY) if "flight_key" in column_names else column_names
    )
    value_exprs = parsing.build_select_exprs(
        {name: parse_expr(name) for name in columns_to_parse if name != "flight_key"}
    )
    extra_exprs = (f"{sql} AS {name}" for name, sql in extra_columns.items())
    key_expr = f"{_flight_key(*NATURAL_KEY)} AS flight_key"
    output_exprs = (key_expr if name == "flight_key" else name for name in column_names)
    return staged.selectExpr(*value_exprs, *extra_exprs).selectExpr(
        *output_exprs, *extra_columns
    )


def count_airport_mentions(
    staged: DataFrame, *fields: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Count `mentions` of each combination of raw airport `fields` across origins and destinations.

    `keep` lists additional staged columns to group by.
    """
    side_exprs = (
        ", ".join(
            f"{AIRPORT_FIELDS[field].format(side=side)} AS {field}" for field in fields
        )
        for side in ("origin", "dest")
    )
    airports = staged.selectExpr(
        *keep, "inline(array(struct({}), struct({})))".format(*side_exprs)
    )
    return airports.groupBy(*keep, *fields).agg(count("*").alias("mentions"))


def _flight_key(date_expr: str, *numeric_exprs: str) -> str:
    return parsing.hash_key(
        f"replace(CAST({date_expr} AS string), '-')", *numeric_exprs
    )
