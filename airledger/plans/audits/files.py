"""Pre-load checks for source files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    count,
    count_if,
    get,
    length,
    lit,
    min_by,
    split,
    when,
    zeroifnull,
)

from airledger.schemas import RAW_COLUMNS
from airledger.sources.csv_lines import (
    all_fields,
    field_count,
    first_field,
    strip_trailing_cr,
)
from airledger.sources.tables import read_table
from airledger.warehouse.staging import HEADER_NAMES, IS_HEADER, IS_STAGED


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header and field counts with the expected 109-column schema.

    The load maps fields by position, so a missing, extra or reordered column would silently put
    values into the wrong columns.
    """
    line = col("line_text")
    lines = read_table(spark, data_dir, "flight_csv_lines").withColumn(
        "line_text", strip_trailing_cr(line)
    )
    has_bad_field_count = ~field_count(line).isin(
        len(RAW_COLUMNS), len(RAW_COLUMNS) + 1
    )
    # Shuffle the line text for headers only.
    line_stats = (
        lines.withColumn("yr", first_field(line))
        .groupBy("file_name", when(F.expr(IS_HEADER), line).alias("header"))
        .agg(
            F.min("line_no").alias("line_no"),
            count_if(F.expr(IS_STAGED)).alias("staged_rows"),
            count_if(F.expr(IS_STAGED) & has_bad_field_count).alias("odd_width_rows"),
        )
    )
    file_stats = line_stats.groupBy("file_name").agg(
        min_by("header", "line_no").alias("header"),
        F.sum("staged_rows").alias("staged_rows"),
        F.sum("odd_width_rows").alias("odd_width_rows"),
    )

    drift = _header_drift(col("fields"), col("names"))
    change_count = (
        array_size("missing_columns") + col("extra_columns") + col("moved_columns")
    )
    return (
        file_stats.withColumn("fields", all_fields(col("header")))
        .withColumn(
            "names", F.expr("transform(fields, field -> lower(replace(field, '_')))")
        )
        .withColumn("has_header", col("header").isNotNull())
        .withColumns(
            {name: when(col("has_header"), expr) for name, expr in drift.items()}
        )
        .select("file_name", "has_header", *drift, "staged_rows", "odd_width_rows")
        .withColumn("drifted", zeroifnull(change_count) + col("odd_width_rows") > 0)
    )


def _header_drift(fields: Column, normalized_names: Column) -> dict[str, Column]:
    """Build expressions that list a header's missing columns and count extra and moved ones."""
    raw_names, expected = (
        split(lit(" ".join(cols)), " ") for cols in (RAW_COLUMNS, HEADER_NAMES)
    )

    def is_mismatch(i: Column) -> Column:
        return ~get(expected, i).eqNullSafe(get(normalized_names, i))

    def is_present(i: Column) -> Column:
        return array_contains(normalized_names, expected[i])

    def is_extra(field: Column, i: Column) -> Column:
        return (
            (field != "")
            & is_mismatch(i)
            & ~array_contains(expected, normalized_names[i])
        )

    return {
        "missing_columns": F.filter(
            raw_names, lambda _, i: is_mismatch(i) & ~is_present(i)
        ),
        "extra_columns": array_size(F.filter(fields, is_extra)),
        "moved_columns": array_size(
            F.filter(raw_names, lambda _, i: is_mismatch(i) & is_present(i))
        ),
    }


def line_ending_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each file as one text column to find wrong line endings, trailing commas and footers.

    This also works on files that fail to load. A file with CR-only line endings is read as one very
    long line and reported with the terminator 'CR'.
    """
    line, text = col("line_text"), col("text")
    lines = read_table(spark, data_dir, "flight_csv_lines").withColumn(
        "text", strip_trailing_cr(line)
    )
    file_stats = lines.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if(line.endswith("\r")).alias("crlf_lines"),
        count_if(text.contains("\r")).alias("inner_cr_lines"),
        count_if(text == "").alias("blank_lines"),
        count_if(text.endswith(",")).alias("trailing_comma_lines"),
        count_if(text.contains("rows selected")).alias("footer_lines"),
        F.max(length(text)).alias("longest_line"),
    )
    terminator_expr = """CASE
        WHEN inner_cr_lines > 0 THEN 'CR'
        WHEN crlf_lines = 0 THEN 'LF'
        WHEN crlf_lines = line_count THEN 'CRLF'
        ELSE 'mixed'
    END AS terminator"""
    return file_stats.selectExpr("file_name", terminator_expr, *file_stats.columns[1:])
