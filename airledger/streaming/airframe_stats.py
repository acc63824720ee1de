"""Lifetime aircraft statistics, updated incrementally from new and changed flights."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.dates import month_start
from airledger.functions.measures import totals
from airledger.schemas import BIGINT, DATE, SMALLINT, STRING, columns
from airledger.sources.tables import stream_table
from airledger.sources.versioned import Table
from airledger.streaming.batches import MicroBatch, start
from airledger.warehouse.legs import flown_legs
from airledger.warehouse.store import Warehouse

# The last two columns are only tiebreakers for selecting the latest leg.
AIRFRAME_STATE = columns(
    tail_number=STRING,
    first_flight_date=DATE,
    last_flight_date=DATE,
    total_flights=BIGINT,
    total_block_minutes=BIGINT,
    total_distance=BIGINT,
    last_airport_id=BIGINT,
    last_carrier_id=BIGINT,
    last_dep_time=SMALLINT,
    last_flight_key=BIGINT,
)
_LEG_ORDER = ("last_flight_date", "last_dep_time", "last_flight_key")


def maintain_airframe_stats(
    warehouse: Warehouse, flights: DataFrame | Table, every: str | None = None
) -> StreamingQuery:
    """Update airframe_state from a fact table or a stream of new flights arriving in any order.

    Each flight becomes a partial aggregate that is merged using min, max and sum, so a batch
    processes only its own rows plus one row per aircraft. Loads can also overwrite months of a fact
    table, so for that source monthly aggregates are stored in airframe_months, and changed months
    are recomputed rather than incremented.
    """
    state = warehouse.table("airframe_state", AIRFRAME_STATE)

    def merge_new_flights(batch: MicroBatch) -> None:
        if not batch.is_in(state):
            state.replace(
                _merged(state.read().unionByName(_single_flight_states(batch.rows))),
                batch.mark,
            )

    def recompute_changed_months(_: MicroBatch) -> None:
        fact = flights.reopened()
        monthly_state = warehouse.table(
            "airframe_months", AIRFRAME_STATE, "last_flight_date"
        )
        changed_months = fact.months_changed_since(
            monthly_state.marks.get("fact_version", 0)
        )
        updates = _merged(
            _single_flight_states(fact.read(changed_months)),
            month_start("last_flight_date"),
        )
        if changed_months is None:
            monthly_state.replace(updates, {"fact_version": fact.version})
        elif changed_months:
            monthly_state.replace_months(
                updates, changed_months, {"fact_version": fact.version}
            )
        state.replace(_merged(monthly_state.read()))

    process_batch = (
        recompute_changed_months if isinstance(flights, Table) else merge_new_flights
    )
    return start(flights, state, process_batch, every)


def stream_airframe_stats(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the fact table to compute each aircraft's lifetime statistics and last known position.

    The last position comes from the latest scheduled leg, regardless of ingestion order. The stream
    stops once all available data is processed; use `maintain_airframe_stats` to run continuously.
    """
    warehouse = Warehouse(spark, target)
    flights = stream_table(spark, data_dir, "fact_flight")
    maintain_airframe_stats(warehouse, flights).awaitTermination()
    return warehouse.read("airframe_state").drop("last_dep_time", "last_flight_key")


def _single_flight_states(flights: DataFrame) -> DataFrame:
    return flown_legs(
        flights, "carrier_id", "actual_elapsed_time", "distance"
    ).selectExpr(
        "tail_number",
        "flight_date AS first_flight_date",
        "flight_date AS last_flight_date",
        "1 AS total_flights",
        "actual_elapsed_time AS total_block_minutes",
        "distance AS total_distance",
        "dest_airport_id AS last_airport_id",
        "carrier_id AS last_carrier_id",
        "sched_dep_time AS last_dep_time",
        "flight_key AS last_flight_key",
    )


def _merged(states: DataFrame, *extra_group_cols: Column) -> DataFrame:
    merged = states.groupBy("tail_number", *extra_group_cols).agg(
        F.min("first_flight_date").alias("first_flight_date"),
        *totals("total_flights", "total_block_minutes", "total_distance"),
        F.max(struct(*_LEG_ORDER, "last_airport_id", "last_carrier_id")).alias(
            "latest"
        ),
    )
    return merged.select("*", "latest.*")
