"""Read source CSV lines and parse them by position into the 109 raw columns.

Files are read as text first and parsed afterwards. LF is the only line separator, so a stray CR
cannot split a row. Large files can be read in parallel, and a file that fails to load can still be
inspected as a single text column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    from_csv,
    inline,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    substring,
    transform,
    when,
)

from airledger.schemas import RAW_COLUMNS, STRING, TABLES, columns
from airledger.session import create_empty_df, materialize
from airledger.sources.files import Folder, escape_glob, save_files

MAX_VALUE_LENGTH = 255

# Inside double quotes a comma is literal, and a backslash escapes a quote or a backslash.
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": "\\", "mode": "PERMISSIVE"}
_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
_FIELD = rf"(?:{_QUOTED}|[^,]*+)"

# Spark's parser fails on a line with 20,480 fields, such as a whole file that lacks LFs.
_SAFE_LINE_BYTES = 20_000


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the files, directories or globs in `paths` as (file_name, line_text) rows."""
    if not paths:
        return create_empty_df(spark, columns(file_name=STRING, line_text=STRING))
    lines = spark.read.text(list(paths), lineSep="\n")
    return lines.selectExpr("_metadata.file_name", "value AS line_text")


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in `folder` as file_name, line_no (1-based) and line_text.

    Large files are still read in parallel: each task numbers its own input split, and offsets come
    from a running total of per-split line counts. File names that are percent-encoded, as written
    by `save_lines`, are decoded.
    """
    if not Folder(spark, folder).names():
        return create_empty_df(spark, TABLES["flight_csv_lines"])
    name_expr = "_metadata.file_name"
    # Decode twice: Spark returns the name as part of a URI, which adds a level of encoding.
    for _ in range(2):
        name_expr = (
            f"coalesce(try_url_decode(replace({name_expr}, '+', '%2B')), {name_expr})"
        )
    lines = materialize(
        spark.read.text(escape_glob(folder), lineSep="\n").selectExpr(
            f"{name_expr} AS file_name",
            "_metadata.file_block_start AS stretch",
            "monotonically_increasing_id() AS place",
            "value AS line_text",
        )
    )
    running_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("stretch")
    )
    split_offsets = materialize(
        lines.groupBy("file_name", "stretch")
        .agg(count("*").alias("lines"), F.max("place").alias("last_place"))
        .select(
            "file_name", "stretch", (running_count - col("last_place")).alias("shift")
        )
    )
    lines_with_offsets = lines.join(split_offsets, ["file_name", "stretch"])
    return lines_with_offsets.selectExpr(
        "file_name", "place + shift AS line_no", "line_text"
    )


def save_lines(lines: DataFrame, folder: str) -> None:
    """Reassemble numbered lines into files in `folder`, writing each file from a single task."""
    sorted_lines = lines.repartition("file_name").sortWithinPartitions(
        "file_name", "line_no"
    )
    save_files(
        sorted_lines.selectExpr("file_name", "binary(concat(line_text, '\\n'))"), folder
    )


def strip_trailing_cr(line: Column) -> Column:
    """Remove the trailing CR left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_lines(
    lines: DataFrame, *keep_cols: str, only: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Parse `line_text` and return `keep_cols` followed by the raw columns in `only`.

    Fields are mapped by position, regardless of any header. Missing and empty fields become null,
    extra fields are dropped, and long values are truncated.
    """
    line = col("_line")
    lines = lines.withColumn("_line", strip_trailing_cr(col("line_text")))
    leading_fields = regexp_extract(line, rf"(?s)\A(?:{_FIELD}(?:,|\z)){{0,110}}", 0)
    safe_line = when(octet_length(line) < _SAFE_LINE_BYTES, line).otherwise(
        leading_fields
    )
    # The `spare` column captures the empty field after the usual trailing comma.
    schema = ", ".join(f"{name} string" for name in (*RAW_COLUMNS, "spare"))
    # Wrap from_csv in a generator so each line is parsed once, regardless of downstream filters.
    parsed = lines.select(
        *keep_cols, inline(array(from_csv(safe_line, schema, _CSV_OPTIONS)))
    )
    truncated_cols = (
        f"substr({name}, 1, {MAX_VALUE_LENGTH}) AS {name}" for name in only
    )
    return parsed.selectExpr(*keep_cols, *truncated_cols)


def all_fields(line: Column) -> Column:
    """Split a line into an array of all its fields, unquoted; empty fields are empty strings."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(rf"(?s)({_FIELD}),"))
    return transform(fields, _unquote)


def first_field(line: Column) -> Column:
    """Return the first field of a line, unquoted."""
    return _unquote(regexp_extract(line, rf"(?s)\A{_FIELD}", 0))


def field_count(line: Column) -> Column:
    """Count the fields in a line, ignoring commas inside quotes."""
    stripped = regexp_replace(line, rf'(?s)"(?<![^,]"){_QUOTED[1:]}', "")
    return octet_length(stripped) - octet_length(replace(stripped, lit(","))) + 1


def _unquote(field: Column) -> Column:
    unescaped = regexp_replace(
        substr(field, lit(2), length(field) - 2), r'\\(["\\])', "$1"
    )
    value = when(field.rlike(rf"(?s)\A{_QUOTED}\z"), unescaped).otherwise(field)
    return substring(value, 1, MAX_VALUE_LENGTH)
