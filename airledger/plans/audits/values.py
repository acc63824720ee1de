"""Profiling of raw staged values: their formats and the data lost in type conversion."""

import math
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    expr,
    length,
    posexplode,
    rtrim,
    when,
)

from airledger.functions import parsing
from airledger.functions.measures import CAUSE_COLUMNS
from airledger.schemas import RAW_COLUMNS
from airledger.session import materialize, scratch_folder
from airledger.sources.json_arrays import write_json_arrays
from airledger.warehouse.clock_migration import clock_failure_counts
from airledger.warehouse.quarantine import as_json
from airledger.warehouse.staging import (
    CLOCK_SOURCES,
    MEASURES,
    PARSERS,
    SOURCE_COLUMNS,
    read_staged,
    parse_staged_rows,
)

# Spark reads and unpivots narrow rows several times faster per value than a row of 109 columns.
_COLUMNS_PER_SCAN = 28


def text_frequencies(staged: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Return value counts for `columns` as ordinal, text, frequency and column_name.

    Nulls are not counted. Each column gets one null row with frequency 0 so that it always appears.
    Downstream expressions are evaluated once per distinct value instead of once per row.
    """
    ordinals = staged.sparkSession.range(len(columns), numPartitions=1)
    unpivoted = ordinals.selectExpr(
        "int(id) AS ordinal", "string(NULL) AS text", "0 AS frequency"
    )
    num_scans = math.ceil(len(columns) / _COLUMNS_PER_SCAN)
    for scan in range(num_scans):
        values = staged.select(posexplode(array(*columns[scan::num_scans]))).filter(
            "col IS NOT NULL"
        )
        unpivoted = unpivoted.union(
            values.selectExpr(f"pos * {num_scans} + {scan}", "col", "1")
        )
    return (
        unpivoted.groupBy("ordinal", "text")
        .agg(F.sum("frequency").alias("frequency"))
        .selectExpr("*", f"split('{' '.join(columns)}', ' ')[ordinal] AS column_name")
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 109 staged columns: null count, distinct count, min, max and maximum length.

    Use this to choose column types and sizes. Distinct counts are exact. Min and max are
    lexicographic, so '999.00' is greater than '2475.00'.
    """
    staged = read_staged(spark, data_dir)
    by_column = text_frequencies(staged, RAW_COLUMNS).groupBy("column_name", "ordinal")
    return by_column.agg(
        (staged.count() - F.sum("frequency")).alias("null_rows"),
        count("text").alias("distinct_values"),
        F.min("text").alias("min_text"),
        F.max("text").alias("max_text"),
        F.max(length("text")).alias("max_length"),
    )


def numeric_conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per measure that a strict cast or the permissive load would lose or change.

    This verifies that measures fit small integer types. strict_failures counts non-integers and
    not_numeric counts values that are not valid decimals either. On load, `fractional` values are
    truncated and out_of_range values become null.
    """
    value_counts = text_frequencies(read_staged(spark, data_dir, *MEASURES), MEASURES)
    # Rounding needs only three decimal places, so this works even for numbers that fit no type.
    fraction = r"CAST(concat('0.', regexp_extract(text, r'\.(\d{0,3})'), '0') AS decimal(3, 2))"
    parsed = value_counts.selectExpr(
        "*",
        f"{parsing.matches_pattern('text', parsing.DECIMAL_PATTERN)} AS is_decimal",
        f"""if(column_name = 'div_airport_landings',
            {parsing.parse_small_count("text")}, {parsing.parse_measure("text")}) AS value""",
    )
    conditions = {
        "filled": "text IS NOT NULL",
        "strict_failures": f"text IS NOT NULL AND {parsing.parse_integer('text')} IS NULL",
        "not_numeric": "NOT is_decimal",
        "fractional": f"is_decimal AND {fraction} NOT IN (0, 1)",
        "out_of_range": "is_decimal AND value IS NULL",
    }
    return parsed.groupBy("column_name").agg(
        *(
            expr(f"sum(if({cond}, frequency, 0)) AS {name}")
            for name, cond in conditions.items()
        ),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values that the fact load converts to null, with row counts per source column.

    The load never fails on a bad value. Not every entry is an error: the unknown tail number
    sentinel and unparseable times are listed too. `strict_file_load` rejects files for the others.
    """
    columns_by_parser = defaultdict(list)
    for name, source_col in SOURCE_COLUMNS.items():
        columns_by_parser[PARSERS[name]].append(source_col)
    null_checks = (
        when(F.col("column_name").isin(columns), expr(parser("text")).isNull())
        for parser, columns in columns_by_parser.items()
    )
    value_counts = text_frequencies(
        read_staged(spark, data_dir), tuple(SOURCE_COLUMNS.values())
    )
    # Spark would push a filter on the text alone below the aggregation and parse every row.
    lost_rows = when(coalesce(*null_checks), F.col("frequency")).alias("lost_rows")
    return value_counts.select("column_name", "text", lost_rows).filter("lost_rows > 0")


def time_conversion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversion failures in each of the four time columns.

    Run this before dropping the raw strings. Missing times are not failures; '2400' and '930' are.
    """
    staged = read_staged(spark, data_dir, *CLOCK_SOURCES.values())
    return staged.agg(count("*").alias("staged_rows"), *clock_failure_counts())


def midnight_time_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the times that load as null because midnight is written as '2400'.

    The flight date and key are unchanged, so the result can be joined to the fact table.
    """
    midnight_count = " + ".join(
        f"int({col} <=> '2400')" for col in CLOCK_SOURCES.values()
    )
    time_exprs = {
        name: parsing.parse_hhmm(parsing.normalize_midnight(source_col))
        for name, source_col in CLOCK_SOURCES.items()
    }
    staged = read_staged(spark, data_dir)
    repaired = parse_staged_rows(
        staged,
        "flight_key",
        "flight_date",
        **time_exprs,
        repaired_clocks=midnight_count,
    )
    return repaired.filter("repaired_clocks > 0 AND flight_date IS NOT NULL")


def tail_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged tail numbers by length, to size the column and spot sentinel or invalid values.

    Trailing spaces are ignored. Rows without a tail number have a null length, and sentinel_rows
    counts those with the unknown aircraft sentinel.
    """
    tail_counts = (
        read_staged(spark, data_dir, "tail_number").groupBy("tail_number").count()
    )
    return tail_counts.groupBy(length(rtrim("tail_number")).alias("tail_length")).agg(
        F.sum("count").alias("staged_rows"),
        count("tail_number").alias("distinct_tails"),
        expr(
            f"sum(if(tail_number = '{parsing.UNKNOWN_TAIL}', count, 0)) AS sentinel_rows"
        ),
    )


def cancellation_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw cancelled flag and its consistency with the cancellation code.

    Returns one row per (flag, code) pair. A pair is `consistent` if it has a code exactly when the
    flag is '1.00'. flag_rows counts all rows with the same flag value.
    """
    pair_counts = _count_combinations(spark, data_dir, "cancelled", "cancellation_code")
    return pair_counts.selectExpr(
        "*",
        "sum(staged_rows) OVER (PARTITION BY cancelled) AS flag_rows",
        "(cancelled <=> '1.00') = (cancellation_code IS NOT NULL) AS consistent",
    )


def diversion_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each combination of values in the diversion summary columns.

    The patterns show what the columns mean, such as which stay empty when a flight never arrives.
    Values are compared as raw strings.
    """
    return _count_combinations(
        spark,
        data_dir,
        "diverted",
        "div_airport_landings",
        "div_reached_dest",
        "div_actual_elapsed_time",
        "div_arr_delay",
        "div_distance",
    )


def delay_cause_spot_check(
    spark: SparkSession, data_dir: str, examples: int = 20
) -> DataFrame:
    """Return distinct examples of the raw arrival delay and its five cause columns.

    Only rows that report a cause are included. The selection is nondeterministic and may change
    between runs.
    """
    staged = read_staged(spark, data_dir, "arr_delay", *CAUSE_COLUMNS)
    return staged.filter("carrier_delay IS NOT NULL").distinct().limit(examples)


def flight_json_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the fact table's raw source columns as JSON for staged rows with diversion data.

    The output is written to the new directory `folder`, with one JSON array per file.
    """
    column_list = ", ".join(SOURCE_COLUMNS.values())
    staged = read_staged(spark, data_dir, *SOURCE_COLUMNS.values())
    json_rows = parse_staged_rows(
        staged.filter("div_airport_landings IS NOT NULL"),
        "flight_key",
        "flight_date",
        field_count=" + ".join(
            f"int({col} IS NOT NULL)" for col in SOURCE_COLUMNS.values()
        ),
        flight_json=as_json(f"struct({column_list})"),
    )
    materialized = materialize(json_rows)
    write_json_arrays(
        materialized, "flight_json", folder or scratch_folder(spark, "flight-json")
    )
    return materialized


def _count_combinations(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    staged = read_staged(spark, data_dir, *columns)
    return staged.groupBy(*columns).agg(count("*").alias("staged_rows"))
