"""Loads that validate each file separately, so that one bad file does not block the batch.

They operate on numbered lines: rows of file_name, line_no and line_text.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    concat_ws,
    count,
    expr,
    lit,
    lower,
    replace,
    size,
    str_to_map,
    struct,
    when,
)

from airledger.functions.dates import in_months
from airledger.operators.months import get_distinct_months
from airledger.schemas import FACT_COLUMNS, FACT_FLIGHT, RAW_COLUMNS, STRING, columns
from airledger.session import materialize, run_concurrently
from airledger.sources.archives import (
    ARCHIVE_NAME_PATTERN,
    archive_lines,
    list_archives,
)
from airledger.sources.csv_lines import (
    all_fields,
    field_count,
    first_field,
    split_lines,
    strip_trailing_cr,
)
from airledger.warehouse import staging
from airledger.warehouse.dimensions import load_dimensions
from airledger.warehouse.quarantine import (
    VALIDATION_RULES,
    as_json,
    quarantine_rejects,
    first_failed_rule,
)
from airledger.warehouse.staging import (
    IS_VALID,
    SOURCE_COLUMNS,
    staged_rows,
    parse_staged_rows,
)
from airledger.warehouse.statistics import update_statistics
from airledger.warehouse.store import Warehouse

log = logging.getLogger(__name__)

STRICT_FLIGHTS = columns(FACT_FLIGHT, file_name=STRING)

_LINEAGE_COLUMNS = {"file_name": "file_name", "line_no": "line_no"}


def ingest_archives(
    warehouse: Warehouse, folder: str, pattern: str = ARCHIVE_NAME_PATTERN
) -> DataFrame:
    """Append the lines of new archives to flight_csv_lines for file validation and streaming.

    Files are named ``<archive>/<member>``. An archive is not opened if its name has no month
    ('ignored'), its month is already in the fact table ('skipped'), or an earlier run ingested it
    ('stored'). Returns the rows of `archive_lines`, plus one status row per unopened archive.
    """
    lines_table = warehouse.table("flight_csv_lines")
    archives = list_archives(warehouse.spark, folder, pattern)
    loaded_months = get_distinct_months(
        warehouse.table("fact_flight").read(
            get_distinct_months(archives, "month_start")
        )
    )
    ingested = lines_table.read().selectExpr(
        "substring_index(file_name, '/', 1) AS archive_name"
    )
    status = (
        when(col("month_start").isNull(), "ignored")
        .when(in_months("month_start", loaded_months), "skipped")
        .when(col("count") > 0, "stored")
    )
    archives = archives.join(
        ingested.groupBy("archive_name").count(), "archive_name", "left"
    )
    archives = materialize(archives.withColumn("status", status))

    rows = archive_lines(archives.filter("status IS NULL"), folder)
    file_name = concat_ws("/", "archive_name", "member_name")
    lines_table.append(rows.filter("status = 'ok'").withColumn("file_name", file_name))
    unopened = archives.filter("status IS NOT NULL")
    return rows.union(unopened.selectExpr("archive_name", "''", "0", "status", "NULL"))


def validate_files(lines: DataFrame) -> DataFrame:
    """Check whether each file can be parsed by position, returning its `verdict` and staged_rows.

    The verdict is 'bad_terminator' if a line has an embedded CR, 'shifted' if a header has a known
    column in the wrong position, or 'ragged' if rows differ in field count. Any other file is
    'accepted', even if it has missing, extra or renamed columns, or no header.
    """
    line = col("line_text")
    positions = {name: index for index, name in enumerate(staging.HEADER_NAMES)}
    positions |= {name: index for index, name in enumerate(RAW_COLUMNS[:3])}
    position_map = str_to_map(
        lit(",".join(f"{name}:{index}" for name, index in positions.items()))
    )

    def is_misplaced(field: Column, index: Column) -> Column:
        return position_map[lower(replace(field, lit("_")))].cast("int") != index

    is_shifted = when(
        expr(staging.IS_HEADER), size(F.filter(all_fields(line), is_misplaced)) > 0
    )
    status = (
        when(bool_or(line.contains("\r")), "bad_terminator")
        .when(bool_or("shifted"), "shifted")
        .when(F.min("width") < F.max("width"), "ragged")
        .otherwise("accepted")
    )
    return (
        lines.withColumn("line_text", strip_trailing_cr(line))
        .withColumn("yr", first_field(line))
        .withColumn("shifted", is_shifted)
        .withColumn("width", when(expr(staging.IS_STAGED), field_count(line)))
        .groupBy("file_name")
        .agg(status.alias("verdict"), count("width").alias("staged_rows"))
    )


def load_validated_files(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Append new flights to the fact table from the files that pass `validate_files`.

    Rejected files are logged as errors, and none of their rows are stored. Duplicate keys are
    resolved by keeping the row with the highest (file_name, line_no), and invalid rows are
    quarantined. The load is idempotent. Returns the validation results with each file's
    unfit_rows, loaded_rows and key_xor.
    """
    warehouse.setup()
    fact = warehouse.table("fact_flight")
    validation_results = materialize(validate_files(lines))
    rejected_files = validation_results.filter("verdict <> 'accepted'")
    _log_file_errors(rejected_files, "%s is held back: %s", "file_name", "verdict")
    accepted_lines = lines.join(rejected_files, "file_name", "left_anti")
    staged = materialize(staged_rows(split_lines(accepted_lines, *_LINEAGE_COLUMNS)))
    rule_expr = expr(first_failed_rule(VALIDATION_RULES))
    invalid_rows = staged.withColumn("failed_rule", rule_expr).filter(
        "failed_rule IS NOT NULL"
    )

    def get_new_flights() -> DataFrame:
        valid_rows = materialize(parse_staged_rows(staged, **_LINEAGE_COLUMNS)).filter(
            IS_VALID
        )
        latest_lines = valid_rows.groupBy("flight_key").agg(
            F.max(struct(*_LINEAGE_COLUMNS)).alias("line")
        )
        new_lines = latest_lines.join(fact.read(), "flight_key", "left_anti").select(
            "line.*"
        )
        return materialize(
            valid_rows.join(new_lines, list(_LINEAGE_COLUMNS), "left_semi")
        )

    def write_rejects() -> None:
        rejects = invalid_rows.selectExpr(
            "failed_rule", f"{as_json(staging.SOURCE_ROW)} AS row_data"
        )
        quarantine_rejects(
            warehouse.table("bad_rows"),
            rejects,
            "flight_csv_lines",
            "load",
            accepted_lines,
        )

    flights, *_ = run_concurrently(
        warehouse.spark,
        get_new_flights,
        write_rejects,
        lambda: load_dimensions(warehouse, staged),
    )
    fact.append(flights)
    update_statistics(warehouse)
    invalid_counts = invalid_rows.groupBy("file_name").agg(
        count("*").alias("unfit_rows")
    )
    report = validation_results.join(invalid_counts, "file_name", "left")
    return report.join(_summarize_loaded_files(flights), "file_name", "left").fillna(0)


def load_files_strict(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Append each error-free file to strict_flights, rejecting all other files entirely.

    Errors are an unparseable date, number or flag, a missing date, carrier or airport, or a tail
    number that is too long. Invalid clock times and placeholder tail numbers are not errors. Each
    rejected file is logged with its first error. A file whose name is already in the table is not
    reloaded. Returns one row per file.
    """
    table = warehouse.table("strict_flights", STRICT_FLIGHTS, "flight_date")
    rows = materialize(_with_validation_errors(lines))
    line_error = when(col("faults") > 0, struct("line_no", "fault.*"))
    file_stats = rows.groupBy("file_name").agg(
        count("*").alias("staged_rows"),
        F.sum("faults").alias("faults"),
        F.min(line_error).alias("first"),
    )
    report = materialize(
        lines.select("file_name")
        .distinct()
        .join(file_stats, "file_name", "left")
        .fillna(0, ["staged_rows", "faults"])
        .selectExpr(
            "file_name",
            "if(staged_rows = 0, 'no_rows', if(faults > 0, 'refused', 'loaded')) AS status",
            "staged_rows",
            "faults",
            *(
                f"first.{name} AS fault_{name}"
                for name in ("line_no", "column", "text")
            ),
        )
    )
    rejected_files = report.filter("status = 'refused'")
    _log_file_errors(
        rejected_files,
        "%s is refused: line %d has %s %r",
        "file_name",
        *report.columns[-3:],
    )

    existing_files = table.read().select("file_name").distinct()
    new_files = materialize(
        report.filter("status = 'loaded'").join(
            existing_files, "file_name", "left_anti"
        )
    )
    table.append(rows.join(new_files, "file_name", "left_semi"))
    return report.join(
        _summarize_loaded_files(table.read()), "file_name", "left"
    ).fillna(0, ["loaded_rows", "key_xor"])


def _with_validation_errors(lines: DataFrame) -> DataFrame:
    """Parse lines, adding `faults` (error count) and `fault` (first error's column and text)."""
    checked_columns = [
        name for name in SOURCE_COLUMNS if name not in staging.CLOCK_SOURCES
    ]
    checked_columns.sort(key=lambda name: RAW_COLUMNS.index(SOURCE_COLUMNS[name]))
    error_conditions = (
        {
            name: f"{name} IS NULL AND text_{name} IS NOT NULL"
            for name in checked_columns
        }
        | {name: f"{name} IS NULL" for name in staging.REQUIRED_COLUMNS}
        | {"tail_number": staging.LONG_TAIL}
    )
    when_clauses = (
        f"WHEN {condition} THEN named_struct('column', '{SOURCE_COLUMNS[name]}', 'text', text_{name})"
        for name, condition in error_conditions.items()
    )
    staged = staged_rows(
        split_lines(lines, *_LINEAGE_COLUMNS, only=("yr", *SOURCE_COLUMNS.values()))
    )
    raw_text_columns = {
        f"text_{name}": SOURCE_COLUMNS[name] for name in checked_columns
    }
    return parse_staged_rows(staged, **_LINEAGE_COLUMNS, **raw_text_columns).selectExpr(
        *FACT_COLUMNS,
        *_LINEAGE_COLUMNS,
        f"{' + '.join(f'int({condition})' for condition in error_conditions.values())} AS faults",
        f"CASE {' '.join(when_clauses)} END AS fault",
    )


def _summarize_loaded_files(flights: DataFrame) -> DataFrame:
    aggregates = count("*").alias("loaded_rows"), bit_xor("flight_key").alias("key_xor")
    return flights.groupBy("file_name").agg(*aggregates)


def _log_file_errors(files: DataFrame, message: str, *column_names: str) -> None:
    """Log an error for each file, fetching one partition at a time to limit driver memory use."""
    for row in files.select(*column_names).toLocalIterator():
        log.error(message, *row)
