"""Daily carrier KPIs that remain correct with late, out-of-order or duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.measures import aggregate_measures
from airledger.operators.months import get_distinct_months
from airledger.schemas import BIGINT, BINARY, DATE, FACT_COLUMNS, FACT_FLIGHT, columns
from airledger.session import materialize
from airledger.sources.tables import stream_table
from airledger.sources.versioned import Table
from airledger.streaming.batches import MicroBatch, start
from airledger.warehouse.staging import IS_VALID, staged_rows, parse_staged_rows
from airledger.warehouse.store import Warehouse

_COUNTS = (
    "flights",
    "cancelled_flights",
    "diverted_flights",
    "flown",
    "on_time_departures",
    "on_time_arrivals",
)
DAILY_KPIS = columns(
    flight_date=DATE, carrier_id=BIGINT, **dict.fromkeys(_COUNTS, BIGINT)
)

# For each distinct parsed row, store only the KPI inputs and a hash of the full row.
_KPI_INPUT_COLUMNS = (
    "flight_date",
    "carrier_id",
    "cancelled",
    "diverted",
    "dep_delay",
    "arr_delay",
)
SEEN_FLIGHTS = columns(
    digest=BINARY, **{name: FACT_FLIGHT[name].dataType for name in _KPI_INPUT_COLUMNS}
)
# tail_number is the only free-text column; the last field distinguishes NULL from the text 'null'.
_DIGEST = (
    f"unhex(sha2(string(struct({', '.join(FACT_COLUMNS)}, tail_number IS NULL)), 256))"
)

# Every batch appends files to the months it affects, so compact them periodically.
BATCHES_PER_COMPACTION = 50


def maintain_daily_kpis(
    warehouse: Warehouse, raw: DataFrame | Table, every: str | None = None
) -> StreamingQuery:
    """Update daily_kpis from a stream or table of raw rows, deduplicating them after parsing.

    Each batch appends its unseen rows to seen_flights and recomputes the affected months from that
    table. Both steps are idempotent, so replaying a batch is safe.
    """
    seen = warehouse.table("seen_flights", SEEN_FLIGHTS, "flight_date")
    kpis = warehouse.table("daily_kpis", DAILY_KPIS, "flight_date")

    def process_batch(batch: MicroBatch) -> None:
        flights = parse_staged_rows(staged_rows(batch.rows))
        hashed_df = flights.selectExpr(
            f"{_DIGEST} AS digest", *_KPI_INPUT_COLUMNS, f"{IS_VALID} AS fit"
        )
        valid_df = materialize(hashed_df).filter("fit").drop("fit")
        months = get_distinct_months(valid_df)
        if months:
            seen.append(
                valid_df.distinct().join(seen.read(months), "digest", "left_anti")
            )
            if (batch.number + 1) % BATCHES_PER_COMPACTION == 0:
                seen.replace_months(seen.read(months), months)
            daily_df = aggregate_measures(
                seen.read(months), ["flight_date", "carrier_id"], *_COUNTS
            )
            kpis.replace_months(daily_df, months)

    return start(raw, kpis, process_batch, every)


def stream_daily_kpis(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream staged rows into a table of KPIs per day and carrier, and return it.

    Invalid rows are excluded. The stream stops once all available data is processed; use
    `maintain_daily_kpis` to run continuously.
    """
    warehouse = Warehouse(spark, target)
    maintain_daily_kpis(
        warehouse, stream_table(spark, data_dir, "raw_flights")
    ).awaitTermination()
    return warehouse.read("daily_kpis")
