"""A sink for consumers that require JSON arrays rather than JSON Lines."""

from pyspark.sql import DataFrame

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_POSITION = f"monotonically_increasing_id() & {2**33 - 1}"


def write_json_arrays(
    df: DataFrame, column: str, folder: str, objects_per_file: int = 100_000
) -> None:
    """Write the JSON objects in `column` to a new directory, with one valid JSON array per file.

    Objects are streamed one per line, without a shuffle or collect. A task cannot know which
    object is its last, so the closing bracket is emitted with each file's first object and then
    moved to the end of that file by sorting within the partition.
    """
    if df.isEmpty():
        df.sparkSession.range(1, numPartitions=1).selectExpr("'[]'").write.text(folder)
        return

    is_first = f"position % {objects_per_file} = 0"
    element = f"struct(2 * position AS place, concat(if({is_first}, '[', ','), {column}) AS line)"
    footer = f"struct(2 * (position + {objects_per_file}) - 1 AS place, ']' AS line)"
    lines = (
        df.selectExpr(column, f"{_POSITION} AS position")
        .selectExpr(
            f"inline(if({is_first}, array({element}, {footer}), array({element})))"
        )
        .sortWithinPartitions("place")
        .select("line")
    )
    lines.write.option("maxRecordsPerFile", objects_per_file + 1).text(folder)
