"""Warehouse storage: a root directory with one subdirectory per table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airledger.schemas import BOOLEAN, CARRIER_REFERENCE, DIM_CARRIER, TABLES, columns
from airledger.session import create_local_df, scratch_folder
from airledger.sources.tables import list_table_partitions
from airledger.sources.versioned import Table
from airledger.warehouse.staging import staged_rows

DIMENSIONS = ("dim_date", "dim_carrier", "dim_airport", "dim_airframe")
STAR_SCHEMA = ("carrier_reference", *DIMENSIONS, "fact_flight")
ALL_TABLES = (
    "raw_flights",
    *STAR_SCHEMA,
    "bad_rows",
    "holiday_calendar",
    "airport_utc_offsets",
)
STAGING_VIEW = "staged_flights"

# is_inferred flags inferred members: placeholder carriers whose real name has not arrived yet.
_STORED_SCHEMAS = TABLES | {"dim_carrier": columns(DIM_CARRIER, is_inferred=BOOLEAN)}
_MONTH_COLUMNS = {"fact_flight": "flight_date"}

# Major US carriers of the early 2000s: DOT id, code, name, acquirer's code, last operating date.
US_CARRIERS = (
    (19386, "NW", "Northwest Airlines", "DL", date(2009, 12, 31)),
    (19393, "WN", "Southwest Airlines", None, None),
    (19704, "CO", "Continental Airlines", "UA", date(2011, 12, 31)),
    (19790, "DL", "Delta Air Lines", None, None),
    (19805, "AA", "American Airlines", None, None),
    (19930, "AS", "Alaska Airlines", None, None),
    (19977, "UA", "United Airlines", None, None),
    (19991, "HP", "America West Airlines", "US", date(2005, 12, 31)),
    (20355, "US", "US Airways", None, None),
    (20398, "MQ", "Envoy Air", None, None),
)


class Warehouse:
    """A collection of tables stored under `path`, which defaults to a new scratch directory.

    Each table is read from a snapshot taken when this instance first accesses it.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path or scratch_folder(spark, "warehouse")).rstrip("/")
        self._tables: dict[str, Table] = {}

    @classmethod
    def working_copy(
        cls, spark: SparkSession, data_dir: str, *table_names: str
    ) -> "Warehouse":
        """Create a scratch warehouse with shallow clones of `table_names` from `data_dir`.

        No data is copied, and `data_dir` is never modified.
        """
        warehouse = cls(spark)
        warehouse.adopt(data_dir, table_names)
        return warehouse

    def table(
        self,
        name: str,
        schema: StructType | None = None,
        month_column: str | None = None,
    ) -> Table:
        """Return a standard or custom table by name. A new table is created on its first write."""
        if name not in self._tables:
            self._tables[name] = Table(
                self.spark,
                f"{self.path}/{name}",
                schema or _STORED_SCHEMAS.get(name),
                month_column or _MONTH_COLUMNS.get(name),
            )
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def adopt(self, data_dir: str, table_names: Sequence[str] = ALL_TABLES) -> None:
        """Create any missing tables in `table_names` from their existing files in `data_dir`."""
        for name in table_names:
            if partitions := list_table_partitions(self.spark, data_dir, name):
                self.table(name).create(partitions)

    def setup(self) -> None:
        """Create any missing standard tables, leaving existing tables unchanged."""
        carriers = self.table("carrier_reference")
        if not carriers.exists:
            carriers.replace(
                create_local_df(self.spark, US_CARRIERS, CARRIER_REFERENCE)
            )
        for name in ALL_TABLES:
            self.table(name).create()

    def land(self, raw_df: DataFrame, delivery_id: str | None = None) -> DataFrame:
        """Overwrite the landing table, register its staged rows as a temp view and return them.

        Text is split once here, so later steps read only the Parquet columns they need. The write
        is skipped if the table already holds `delivery_id`.
        """
        landing_table = self.table("raw_flights")
        already_loaded = (
            delivery_id is not None
            and landing_table.marks.get("delivery") == delivery_id
        )
        landing_df = (
            landing_table.read()
            if already_loaded
            else landing_table.replace(raw_df, {"delivery": delivery_id})
        )
        staged_df = staged_rows(landing_df)
        staged_df.createOrReplaceTempView(STAGING_VIEW)
        return staged_df

    def register_views(self) -> None:
        """Register the standard tables and the staged rows as temp views for ``spark.sql``."""
        for name in ALL_TABLES:
            self.read(name).createOrReplaceTempView(name)
        staged_rows(self.read("raw_flights")).createOrReplaceTempView(STAGING_VIEW)
