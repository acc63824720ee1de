"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes before it writes, and append mode exposes files one at a time, so a
failed job leaves a corrupt table. Here every write goes to a new directory and becomes visible
only when a numbered JSON manifest listing the table's directories is published. Data is never
modified in place or deleted, so readers are isolated from running loads.
"""

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc
from pyspark.sql.types import StructType

from airledger.errors import ConcurrentWriteError
from airledger.functions.dates import date_literal, in_months
from airledger.session import create_empty_df
from airledger.sources.files import Folder, escape_glob

_MONTH_PARTITION_COLUMN = "part_month"


@dataclass(frozen=True)
class Partition:
    """A Parquet directory covering either a single month or all except `replaced_months`."""

    path: str
    month: str | None = None
    replaced_months: list[str] = field(default_factory=list)


class WriteResult(NamedTuple):
    """The partitions, rows and row count of a write, which can be inspected before committing."""

    parts: list[Partition]
    rows: DataFrame
    count: int


class Table:
    """A snapshot of a table taken when it is opened, plus changes made through this instance.

    With `month_column`, rows are partitioned by the month of that date, so individual months can
    be read and overwritten. Without `schema`, the table uses the schema of its last full overwrite.
    A `mark` is key-value metadata committed atomically with the rows, such as a streaming batch
    ID. A restarted job reads `marks` to find out what it has already processed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        month_column: str | None = None,
    ):
        self.spark = spark
        self.path = Folder(spark, path).path
        self.schema = schema
        self.month_column = month_column
        self.version = 0
        self.parts: list[Partition] = []
        self.marks: dict = {}
        self._fixed_schema = schema is not None
        self._versions = Folder(spark, f"{self.path}/versions")
        manifest_files = [
            name for name in self._versions.names() if name.endswith(".json")
        ]
        if manifest_files:
            self._open(int(manifest_files[-1].removesuffix(".json")))

    @property
    def exists(self) -> bool:
        return self.version > 0

    def create(self, parts: Collection[Partition] = ()) -> None:
        """Create the table if it does not exist, registering `parts` without copying their files."""
        if not self.exists:
            self.commit(list(parts))

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read all rows, or only those in `months`, pruning other months before file listing."""
        if months is None:
            return self._scan(self.parts)
        month_keys = {None, *map(str, months)}
        parts = [part for part in self.parts if part.month in month_keys]
        return self._scan(parts).filter(in_months(self.month_column, months))

    def read_from(self, start_month: date) -> DataFrame:
        """Read the rows from `start_month` onwards."""
        df = self.read_pruned(lambda month: month >= start_month)
        return df.filter(col(self.month_column) >= date_literal(start_month))

    def read_pruned(self, predicate: Callable[[date], bool]) -> DataFrame:
        """Read the table, pruning monthly partitions that fail `predicate`; rows are not filtered."""
        return self._scan(
            [
                p
                for p in self.parts
                if not p.month or predicate(date.fromisoformat(p.month))
            ]
        )

    def reopened(self) -> "Table":
        """Return a new snapshot of the table at its latest version."""
        return Table(self.spark, self.path, self.schema, self.month_column)

    def version_stream(self, versions_per_batch: int = 1000) -> DataFrame:
        """Return a stream with one `version` row for each existing or future commit."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", versions_per_batch)
        manifests = reader.text(f"{escape_glob(self._versions.path)}/*.json")
        return manifests.selectExpr(
            "int(substring_index(_metadata.file_name, '.', 1)) AS version"
        )

    def added_in(self, versions: Collection[int]) -> DataFrame:
        """Read the rows written by `versions`, including any that were later overwritten."""
        added_parts = []
        for version in versions:
            old_paths = {part.path for part in self._parts_of(version - 1)}
            added_parts += [
                part for part in self._parts_of(version) if part.path not in old_paths
            ]
        return self._scan(added_parts)

    def months_changed_since(self, version: int) -> list[date] | None:
        """Return the months that may have changed since `version`, or None if all may have."""
        if not version:
            return None
        old_parts = self._parts_of(version)
        if {p.path for p in old_parts if not p.month} != {
            p.path for p in self.parts if not p.month
        }:
            return None
        previous, current = (
            {
                (part.path, month)
                for part in parts
                for month in (part.month, *part.replaced_months)
            }
            for parts in (old_parts, self.parts)
        )
        return sorted({date.fromisoformat(month) for _, month in previous ^ current})

    def draft(self, df: DataFrame, regroup: bool = True) -> WriteResult:
        """Write uncommitted rows for a later `append` or `replace_months`.

        `regroup` rebalances the rows by month, which is unnecessary for a single month.
        """
        observation = Observation()
        parts = self._write(df, regroup, observation)
        return WriteResult(parts, self._scan(parts), observation.get["rows"])

    def append(
        self, data: DataFrame | WriteResult, mark: dict | None = None
    ) -> WriteResult:
        """Append rows, filling missing columns with null. Empty input creates no new version."""
        result = data if isinstance(data, WriteResult) else self.draft(data)
        if result.count:
            self.commit(self.parts + result.parts, mark)
        return result

    def replace(self, df: DataFrame, mark: dict | None = None) -> DataFrame:
        """Overwrite the table and return its new contents. `df` may be derived from this table."""
        if not self._fixed_schema:
            self.schema = df.schema.toNullable()
        self.commit(self._write(df), mark)
        return self.read()

    def replace_months(
        self,
        data: DataFrame | WriteResult,
        months: Collection[date],
        mark: dict | None = None,
    ) -> None:
        """Overwrite exactly `months` with `data`. A month with no input rows becomes empty."""
        month_keys = set(map(str, months))
        parts = (
            data.parts
            if isinstance(data, WriteResult)
            else self._write(data, len(month_keys) > 1)
        )
        unexpected_months = sorted({part.month for part in parts} - month_keys)
        if unexpected_months:
            raise ValueError(
                f"rows lie outside the months to replace: {unexpected_months}"
            )
        retained_parts = [
            (
                part
                if part.month
                else replace(
                    part, replaced_months=sorted({*part.replaced_months, *month_keys})
                )
            )
            for part in self.parts
            if part.month not in month_keys
        ]
        self.commit(retained_parts + parts, mark)

    def commit(self, parts: list[Partition], mark: dict | None = None) -> None:
        """Commit `parts` as the next version, failing if a concurrent writer committed it first."""
        marks = self.marks | (mark or {})
        manifest = {
            "schema": self.schema.jsonValue(),
            "month_column": self.month_column,
            "parts": [asdict(part) for part in parts],
            "marks": marks,
        }
        try:
            self._versions.publish_text(
                f"{self.version + 1:010}.json", json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} changed after version {self.version}"
            ) from error
        self.version, self.parts, self.marks = self.version + 1, parts, marks

    def _files(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _scan(self, parts: list[Partition]) -> DataFrame:
        scans = [
            self._files(part.path).filter(
                ~in_months(self.month_column, part.replaced_months)
            )
            for part in parts
            if part.replaced_months
        ]
        unfiltered_paths = [part.path for part in parts if not part.replaced_months]
        if unfiltered_paths:
            scans.append(self._files(*unfiltered_paths))
        return (
            reduce(DataFrame.union, scans)
            if scans
            else create_empty_df(self.spark, self.schema)
        )

    def _write(
        self,
        df: DataFrame,
        regroup: bool = True,
        observation: Observation | None = None,
    ) -> list[Partition]:
        output_dir = f"{self.path}/data/{uuid.uuid4().hex}"
        df = df.to(self.schema)
        if self.month_column:
            df = df.withColumn(
                _MONTH_PARTITION_COLUMN, trunc(self.month_column, "month")
            )
            # Rebalance to avoid small files while still splitting skewed months across tasks.
            df = df.hint("rebalance", _MONTH_PARTITION_COLUMN) if regroup else df
        if observation:
            # Observe in the write stage so that retried tasks are not double-counted.
            df = df.observe(observation, F.count("*").alias("rows"))
        if not self.month_column:
            df.write.parquet(output_dir)
            return [Partition(output_dir)]
        df.write.partitionBy(_MONTH_PARTITION_COLUMN).parquet(output_dir)
        return [
            Partition(
                f"{output_dir}/{name}",
                month=name.removeprefix(f"{_MONTH_PARTITION_COLUMN}="),
            )
            for name in Folder(self.spark, output_dir).names()
            if name.startswith(f"{_MONTH_PARTITION_COLUMN}=")
        ]

    def _content(self, version: int) -> dict:
        return json.loads(self._versions.read_text(f"{version:010}.json"))

    def _parts_of(self, version: int) -> list[Partition]:
        return (
            [Partition(**part) for part in self._content(version)["parts"]]
            if version
            else []
        )

    def _open(self, version: int) -> None:
        manifest = self._content(version)
        self.version = version
        self.schema = self.schema or StructType.fromJson(manifest["schema"])
        self.month_column = self.month_column or manifest["month_column"]
        self.parts = [Partition(**part) for part in manifest["parts"]]
        self.marks = manifest["marks"]
