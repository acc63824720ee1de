"""DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    from_json,
    get,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    when,
)

from airledger.llm.arrays import text_slices
from airledger.session import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col_name), lit(""))


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, overwriting any columns with the same names."""
    temp_col = unused_column_name(df, "record")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = 1 << 20,
    column: str = "text",
) -> Column:
    """Apply `func` to `column` as a scalar Arrow UDF, about `slice_bytes` of text per call."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[batch_slice])
                for batch_slice in text_slices(texts, slice_bytes)
            ]
        )

    # Mark as nondeterministic so filter pushdown does not evaluate the UDF a second time.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()(
        sanitize_text(column)
    )


def materialize_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared scratch storage and let Spark clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def bisect_right_expr(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count elements <= `value` by binary search in an ascending array of up to `max_length`."""
    steps = [1 << bit for bit in reversed(range(max_length.bit_length()))]

    def advance(acc: Column, step: Column) -> Column:
        return when(get(sorted_array, acc + step - 1) <= value, acc + step).otherwise(
            acc
        )

    return aggregate(array_literal(steps, "int"), lit(0), advance)


def hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to a double in [0, 1)."""
    return shiftrightunsigned(hash_col, 11) / float(1 << 53)
