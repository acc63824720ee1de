"""Continuous ingestion of flight files into a table with one current row per flight."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from airledger.operators.months import get_distinct_months
from airledger.schemas import BIGINT, FACT_FLIGHT, STRING, columns
from airledger.session import materialize, run_concurrently
from airledger.sources.csv_lines import split_lines
from airledger.sources.tables import stream_table
from airledger.sources.versioned import Table
from airledger.streaming.batches import MicroBatch, start
from airledger.warehouse.quarantine import (
    VALIDATION_RULES,
    append_rejects,
    as_json,
    first_failed_rule,
)
from airledger.warehouse.staging import (
    IS_VALID,
    SOURCE_ROW,
    SOURCE_COLUMNS,
    staged_rows,
    parse_staged_rows,
)
from airledger.warehouse.store import Warehouse

CURRENT_FLIGHTS = columns(
    FACT_FLIGHT, file_name=STRING, line_no=BIGINT, deliveries=BIGINT
)


def ingest_lines(
    warehouse: Warehouse, lines: DataFrame | Table, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream or table of (file_name, line_no, line_text) rows into current_flights.

    For each flight key, keep the record with the highest (file_name, line_no), regardless of
    ingestion order. The key includes the date, so a batch rewrites only the months it contains.
    Invalid rows are quarantined.
    """
    flights = warehouse.table("current_flights", CURRENT_FLIGHTS, "flight_date")
    quarantine = warehouse.table("bad_rows")

    def process_batch(batch: MicroBatch) -> None:
        parsed_df = materialize(_parse_and_validate(batch.rows))

        def upsert_flights() -> None:
            valid_df = parsed_df.filter("line_text IS NULL").select(
                CURRENT_FLIGHTS.names
            )
            months = [] if batch.is_in(flights) else get_distinct_months(valid_df)
            if months:
                merged = _get_latest_records(flights.read(months).union(valid_df))
                flights.replace_months(merged, months, batch.mark)

        def quarantine_invalid_rows() -> None:
            if not batch.is_in(quarantine):
                invalid_df = split_lines(parsed_df.filter("line_text IS NOT NULL"))
                rejects = staged_rows(invalid_df).selectExpr(
                    "'flight_csv_lines' AS source_table",
                    f"{first_failed_rule(VALIDATION_RULES)} AS failed_rule",
                    f"{as_json(SOURCE_ROW)} AS row_data",
                )
                append_rejects(quarantine, rejects, batch.mark)

        run_concurrently(warehouse.spark, upsert_flights, quarantine_invalid_rows)

    return start(lines, flights, process_batch, every)


def stream_fact_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream flight files into an empty table and return the latest record for each flight.

    `deliveries` counts the source lines for each flight. The stream stops once all available data
    is processed; use `ingest_lines` to run continuously.
    """
    warehouse = Warehouse(spark, target)
    ingest_lines(
        warehouse, stream_table(spark, data_dir, "flight_csv_lines")
    ).awaitTermination()
    return warehouse.read("current_flights")


def _parse_and_validate(lines: DataFrame) -> DataFrame:
    """Parse lines into typed rows.

    Only invalid rows retain line_text, so that all their fields can be extracted for quarantine.
    """
    lineage_cols = {name: name for name in ("file_name", "line_no", "line_text")}
    staged = staged_rows(
        split_lines(lines, *lineage_cols, only=("yr", *SOURCE_COLUMNS.values()))
    )
    invalid_line = expr(f"if({IS_VALID}, NULL, line_text)")
    return parse_staged_rows(staged, **lineage_cols, deliveries="1L").withColumn(
        "line_text", invalid_line
    )


def _get_latest_records(df: DataFrame) -> DataFrame:
    value_cols = CURRENT_FLIGHTS.names[1:-1]
    latest = max_by(struct(*value_cols), struct("file_name", "line_no")).alias("winner")
    merged = df.groupBy("flight_key").agg(
        latest, F.sum("deliveries").alias("deliveries")
    )
    return merged.select("flight_key", "winner.*", "deliveries")
