"""Read input tables by name from a data directory.

A data directory either contains ``<name>.parquet`` files or directories, or is a warehouse written
by this library. Every query supports both layouts.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airledger.schemas import TABLES
from airledger.sources.files import Folder, stream_files
from airledger.sources.versioned import Partition, Table


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    wanted: Callable[[date], bool] | None = None,
) -> DataFrame:
    """Read the table `name` with its declared schema.

    If the table is partitioned by month, partitions that fail the `wanted` predicate are pruned.
    """
    if _is_versioned(spark, data_dir, name):
        table = Table(spark, f"{data_dir}/{name}", TABLES[name])
        return table.read_pruned(wanted) if wanted else table.read()
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def list_table_partitions(
    spark: SparkSession, data_dir: str, name: str
) -> list[Partition]:
    """Return the partitions of the table `name`, or an empty list if it does not exist."""
    folder = Folder(spark, data_dir)
    if folder.has(f"{name}.parquet"):
        return [Partition(f"{folder.path}/{name}.parquet")]
    return Table(spark, f"{data_dir}/{name}").parts


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame | Table:
    """Return the table `name` as a streaming source.

    For a Parquet directory, return a file stream that also picks up new files. For a warehouse,
    return the versioned table itself, so the job can consume its committed versions.
    """
    if _is_versioned(spark, data_dir, name):
        return Table(spark, f"{data_dir}/{name}", TABLES[name])
    return stream_files(
        spark, TABLES[name], files_per_batch, f"{data_dir}/{name}.parquet"
    )


def _is_versioned(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Folder(spark, data_dir).has(f"{name}/versions")
