"""Save monthly ZIP archives and extract them in parallel.

Extraction tasks only stream an archive's bytes to files. Parsing and casting are deferred to a
later scan of those files, which can split even a single very large member across all executors.
"""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from airledger.session import materialize
from airledger.sources import file_tasks
from airledger.sources.files import Folder, save_files

# ontime_YEAR_MONTH_SERIAL.zip, with the month written without a leading zero.
ARCHIVE_NAME_PATTERN = r"ontime_((?!0000)[0-9]{4})_([1-9]|1[0-2])_[0-9]+\.zip"

_BYTES_PER_TASK = 16 << 20


def save_downloads(downloads: DataFrame, folder: str) -> None:
    """Write each (archive_name, zip_bytes) row to a file in `folder`."""
    save_files(downloads.select("archive_name", "zip_bytes"), folder)


def list_archives(
    spark: SparkSession, folder: str, pattern: str = ARCHIVE_NAME_PATTERN
) -> DataFrame:
    """List the files in `folder` with archive_name, size and, if `pattern` matches, month_start.

    Unlike Spark's file sources, this includes empty files, which indicate failed downloads.
    """
    task = partial(
        file_tasks.list_folder, source=Folder(spark, folder).uri, pattern=pattern
    )
    single_row = spark.range(1, numPartitions=1)
    return materialize(
        single_row.mapInArrow(task, from_arrow_schema(file_tasks.ARCHIVES))
    )


def extract_archives(
    archives: DataFrame, folder: str, target: str, by_month: bool = False
) -> DataFrame:
    """Extract the listed `archives` in `folder` to one directory each and return their members.

    Directories are created under `target`, or under a month subdirectory such as 2006-01-01 if
    `by_month` is set. Each file member produces a row with status 'ok' and its extracted location
    in member_path. An 'unreadable' or 'empty' archive produces one status row and no directory.
    """
    destination = Folder(archives.sparkSession, target)
    task = partial(file_tasks.extract, target=destination.uri, by_month=by_month)
    listing = _run_archive_tasks(archives, folder, task, file_tasks.LISTING)
    return listing.withColumn(
        "member_path", concat(lit(f"{destination.path}/"), "member_path")
    )


def archive_lines(archives: DataFrame, folder: str) -> DataFrame:
    """Read the .csv members of the listed `archives` as lines numbered from 1, with status 'ok'.

    An 'unreadable' or 'empty' archive produces a single row with that status instead.
    """
    lines = _run_archive_tasks(
        archives, folder, file_tasks.read_lines, file_tasks.LINES
    )
    failed_archives = materialize(lines.where("status <> 'ok'"))
    return lines.join(failed_archives, "archive_name", "left_anti").union(
        failed_archives
    )


def _run_archive_tasks(
    archives: DataFrame, folder: str, task: Callable, schema: pa.Schema
) -> DataFrame:
    """Balance archives across partitions by size, apply `task` and materialize its output."""
    spark = archives.sparkSession
    count, size = archives.agg(F.count("*"), zeroifnull(F.sum("size"))).first()
    num_tasks = max(
        1,
        min(count, max(spark.sparkContext.defaultParallelism, size // _BYTES_PER_TASK)),
    )
    partitioned = archives.repartitionById(
        num_tasks, (col("position") * num_tasks).cast("int")
    )
    task = partial(task, source=Folder(spark, folder).uri)
    return materialize(partitioned.mapInArrow(task, from_arrow_schema(schema)))
