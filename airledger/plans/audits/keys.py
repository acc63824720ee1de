"""Validation of staged data against the fact table and its constraints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit, struct

from airledger.functions.dates import in_months, month_start
from airledger.functions.measures import totals
from airledger.operators.months import (
    fill_missing_months,
    get_distinct_months,
    get_spanned_months,
)
from airledger.schemas import FACT_COLUMNS
from airledger.session import materialize
from airledger.sources.tables import read_table
from airledger.warehouse.constraints import (
    ENFORCED_FOREIGN_KEYS,
    VIOLATION_COLUMNS,
    FOREIGN_KEYS,
    count_monthly_violations,
    find_orphan_keys,
)
from airledger.warehouse.staging import (
    VALIDATED_COLUMNS,
    NATURAL_KEY,
    is_dated_in,
    parse_expr,
    read_staged,
    count_staged_dates,
    parse_staged_rows,
)

_HAS_VALID_DATE = f"{parse_expr('flight_date')} IS NOT NULL"


def month_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a normal or forced load would succeed for each month in the staged range.

    This is a dry run. The verdict is 'load', 'no_rows', 'fail' (see the violation counts) or,
    unless forced, 'skip' for a month that is already in the fact table.
    """
    staged = parse_staged_rows(
        read_staged(spark, data_dir).filter(_HAS_VALID_DATE),
        "flight_key",
        *VALIDATED_COLUMNS,
    )
    flights = read_table(spark, data_dir, "fact_flight")
    fact_counts = flights.groupBy(month_start()).agg(count("*").alias("loaded_rows"))
    forced_verdict = f"if(staged_rows = 0, 'no_rows', if({' + '.join(VIOLATION_COLUMNS)} > 0, 'fail', 'load'))"
    return (
        fill_missing_months(count_monthly_violations(staged))
        .join(fact_counts, "month_start", "left")
        .fillna(0, ["loaded_rows"])
        .selectExpr(
            "*",
            f"if(staged_rows > 0 AND loaded_rows > 0, 'skip', {forced_verdict}) AS verdict",
            f"{forced_verdict} AS forced_verdict",
        )
    )


def duplicate_flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the flight keys that a plain insert would duplicate.

    One version indicates a duplicate load, several indicate conflicting source records, and
    `collision` means that different flights hash to the same key. Full rows are parsed only for
    months with duplicate keys.
    """
    staged = read_staged(spark, data_dir).filter(_HAS_VALID_DATE)
    collision_checks = (
        f"min({col}) < max({col}) OR count({col}) % count(*) > 0" for col in NATURAL_KEY
    )
    fact_keys = read_table(spark, data_dir, "fact_flight").selectExpr(
        "flight_key", "true AS in_fact"
    )
    duplicate_keys = materialize(
        parse_staged_rows(staged, "flight_key", *NATURAL_KEY)
        .groupBy("flight_key")
        .agg(
            F.min("flight_date").alias("first_flight_date"),
            F.max("flight_date").alias("last_flight_date"),
            count("*").alias("staged_rows"),
            expr(" OR ".join(collision_checks)).alias("collision"),
        )
        .join(fact_keys, "flight_key", "left")
        .filter("staged_rows > 1 OR in_fact")
    )
    staged_duplicates = duplicate_keys.filter("staged_rows > 1")
    months = get_spanned_months(
        staged_duplicates, "first_flight_date", "last_flight_date"
    )
    key_matches = expr(f"{parse_expr('flight_key')} = flight_key")
    duplicate_rows = staged.filter(is_dated_in(months)).join(
        staged_duplicates, key_matches, "semi"
    )
    version_count = count_distinct(struct(*FACT_COLUMNS)).alias("versions")
    versions = (
        parse_staged_rows(duplicate_rows).groupBy("flight_key").agg(version_count)
    )
    defaults = {"versions": 1, "in_fact": False, "collision": False}
    return (
        duplicate_keys.join(versions, "flight_key", "left")
        .select("flight_key", "first_flight_date", "staged_rows", *defaults)
        .fillna(defaults)
    )


def orphan_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List referenced dates, carriers, airports and tail numbers missing from the dimensions.

    Checks both staging and the fact table, with one row per missing value. Any orphan other than a
    tail number would block a fact load that ran before the dimension loads.
    """

    def build_report(source_table: str, df: DataFrame) -> DataFrame:
        orphans = find_orphan_keys(
            df, lambda name: read_table(spark, data_dir, name), (*FOREIGN_KEYS,)
        )
        return orphans.select(
            lit(source_table).alias("source_table"),
            "*",
            F.col("column_name").isin(*ENFORCED_FOREIGN_KEYS).alias("blocks_load"),
        )

    staged = parse_staged_rows(read_staged(spark, data_dir), *FOREIGN_KEYS)
    flights = read_table(spark, data_dir, "fact_flight")
    return build_report("raw_flights", staged).union(
        build_report("fact_flight", flights)
    )


def staging_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts, keys and values between staging and the fact table for each month.

    Full rows are compared only for months present on both sides. Staging-only months need just
    their keys, and fact-only months are just counted.
    """
    staged = read_staged(spark, data_dir)
    flights = read_table(spark, data_dir, "fact_flight")
    staged_months = get_distinct_months(count_staged_dates(staged))
    shared_months = get_distinct_months(
        flights.filter(in_months("flight_date", staged_months))
    )

    def tag_source(df: DataFrame, is_staged: bool) -> DataFrame:
        counts = (
            f"{int(is_staged)}L AS staged_rows",
            f"{int(not is_staged)}L AS fact_rows",
        )
        return df.select(
            month_start(), "flight_key", *map(expr, ("struct(*) AS row", *counts))
        )

    def aggregate_by_key(df: DataFrame, *extra_aggs: Column) -> DataFrame:
        by_key = df.groupBy("month_start", "flight_key")
        return by_key.agg(*totals("staged_rows", "fact_rows"), *extra_aggs)

    # Union and aggregate both sides to avoid a skewed join on a hot key.
    staged_rows = tag_source(
        parse_staged_rows(staged.filter(is_dated_in(shared_months))), is_staged=True
    )
    fact_rows = tag_source(
        flights.filter(in_months("flight_date", shared_months)), is_staged=False
    )
    compared = aggregate_by_key(
        staged_rows.union(fact_rows), expr("min(row) <> max(row) AS differs")
    )
    new_rows = staged.filter(is_dated_in(set(staged_months) - set(shared_months)))
    staged_only = aggregate_by_key(
        tag_source(
            parse_staged_rows(new_rows, "flight_key", "flight_date"), is_staged=True
        )
    )
    fact_only = tag_source(
        flights.filter(~in_months("flight_date", shared_months)), is_staged=False
    )
    return (
        compared.unionByName(staged_only, allowMissingColumns=True)
        .unionByName(fact_only.drop("row"), allowMissingColumns=True)
        .groupBy("month_start")
        .agg(
            *totals("staged_rows"),
            expr("count_if(staged_rows > 0) AS staged_keys"),
            *totals("fact_rows"),
            expr("count_if(fact_rows = 0) AS staged_only_keys"),
            expr("count_if(staged_rows = 0) AS fact_only_keys"),
            expr("count_if(staged_rows > 0 AND fact_rows > 0) AS shared_keys"),
            expr("count_if(fact_rows > 0 AND differs) AS changed_keys"),
        )
    )


def carrier_code_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two-character codes used by multiple airlines, with each airline's flight date range.

    Codes are reassigned after mergers, which is why carriers are keyed by id. `holders` counts the
    ids seen with the code in staging or in the dimension.
    """
    date_range_aggs = (
        F.min("first_flight_date").alias("first_flight_date"),
        F.max("last_flight_date").alias("last_flight_date"),
    )
    date_exprs = ("flight_date AS first_flight_date", "flight_date AS last_flight_date")
    staged = read_staged(spark, data_dir)
    staged = parse_staged_rows(
        staged, "carrier_id", "flight_date", iata="iata_code_reporting_airline"
    )
    carriers = read_table(spark, data_dir, "dim_carrier")
    carrier_records = (
        staged.selectExpr("carrier_id", "iata", *date_exprs)
        .union(
            read_table(spark, data_dir, "fact_flight").selectExpr(
                "carrier_id", "NULL", *date_exprs
            )
        )
        .union(carriers.selectExpr("carrier_id", "iata", "NULL", "NULL"))
    )
    date_ranges = materialize(
        carrier_records.groupBy("carrier_id", "iata").agg(*date_range_aggs)
    )
    carrier_codes = date_ranges.filter("carrier_id IS NOT NULL AND iata <> ''").select(
        "iata", "carrier_id"
    )
    reused = (
        carrier_codes.groupBy("iata")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    return (
        carrier_codes.join(reused, "iata")
        .join(
            carriers.select("carrier_id", "airline_name", "active_through"),
            "carrier_id",
            "left",
        )
        .join(date_ranges.groupBy("carrier_id").agg(*date_range_aggs), "carrier_id")
        .select(
            "iata",
            "carrier_id",
            "holders",
            "airline_name",
            "active_through",
            "first_flight_date",
            "last_flight_date",
        )
    )
