"""File utilities for any filesystem accessible through the session's Hadoop configuration."""

import re
import uuid
from collections import defaultdict
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airledger.sources import file_tasks

cloudpickle.register_pickle_by_value(file_tasks)


class Folder:
    """A directory on the local disk, HDFS or an object store. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        location = self._new_path(str(path))
        self._store = location.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._location = self._store.makeQualified(location)

    @property
    def path(self) -> str:
        """The fully qualified path, including the filesystem scheme."""
        return self._location.toString()

    @property
    def uri(self) -> str:
        """The full path as an escaped URI, for libraries other than Hadoop."""
        return self._location.toUri().toString()

    def has(self, name: str) -> bool:
        return self._store.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._store.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._store.listStatus(self._location)
        )

    def read_text(self, name: str) -> str:
        stream = self._store.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise `FileExistsError` if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        target = self._child(name)
        stream = self._store.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._store.exists(target) or not self._store.rename(temp_path, target):
            raise FileExistsError(target.toString())

    def _child(self, name: str):
        return self._new_path(self._location, name)


def save_files(df: DataFrame, folder: str) -> None:
    """Write (name, bytes) rows to files in `folder`, percent-encoding the file names.

    Rows for the same file must be consecutive within a single partition.
    """
    task = partial(file_tasks.save, target=Folder(df.sparkSession, folder).uri)
    df.mapInArrow(task, "unused int").write.format("noop").mode("append").save()


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\{},*?\[\]])", r"\\\1", path)


def stream_files(
    spark: SparkSession, schema: StructType, files_per_batch: int, *paths: str
) -> DataFrame:
    """Read the Parquet files or directories at `paths` as one stream, including new arrivals."""
    # A file stream accepts a single path or glob, so combine each filesystem's paths into one glob.
    paths_by_root = defaultdict(list)
    for path in paths:
        root, subpath = re.fullmatch(
            r"([^/]*(?://[^/]*)?/)(.*)", Folder(spark, path).path
        ).groups()
        paths_by_root[root].append(escape_glob(subpath))
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    streams = (
        reader.parquet(f"{root}{{{','.join(subpaths)}}}")
        for root, subpaths in paths_by_root.items()
    )
    return reduce(DataFrame.union, streams)
