"""Spark session setup, shared scratch storage and helpers for running jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import chain, pairwise
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

SCRATCH_SETTING = "spark.checkpoint.dir"

# Performance tuning only; these settings do not affect results.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, and casting a wide row generates one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A monthly load generates more than the default 100 classes, which the next load can reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds jars, and a class loader per session slows down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # List and sketch aggregates have hundreds of groups per task; by default Spark falls back to
    # sort-based aggregation after 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with the recommended settings."""
    builder = SparkSession.builder.appName("airledger").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory shared by all executors.

    The directory is set by ``spark.checkpoint.dir``. The setting is optional only in local mode,
    where all tasks share the same disk.
    """
    root = (
        spark.conf.get(SCRATCH_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {SCRATCH_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="airledger-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/airledger/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared scratch storage as Parquet and read it back.

    Use this to reuse a result across steps or to truncate its lineage. Unlike a cache, the files
    survive executor loss and give the optimizer accurate sizes for planning downstream joins.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "step")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.range(1).select().to(schema).limit(0)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently, wait for all, and return their results in order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def run_with_prefetch(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> Iterator[Future[Result]]:
    """Yield futures for Spark jobs run sequentially in the background, one ahead of the caller."""
    with ThreadPoolExecutor(1) as pool:
        futures = (pool.submit(inheritable_thread_target(spark)(job)) for job in jobs)
        for future, _ in pairwise(chain(futures, [None])):
            yield future
