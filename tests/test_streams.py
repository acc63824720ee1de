"""Test that streams match batch results regardless of order, batching, restarts and duplicates."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from airledger import sql
from airledger.sources.tables import stream_table
from airledger.streaming import batches, stream_airframe_stats, stream_daily_kpis
from airledger.streaming.airframe_stats import maintain_airframe_stats
from airledger.streaming.daily_kpis import maintain_daily_kpis
from airledger.streaming.fact_ingest import ingest_lines
from airledger.warehouse.fact import load_month, upsert
from airledger.warehouse.staging import staged_rows
from airledger.warehouse.store import Warehouse
from tests import made_up, plain
from tests.compare import assert_same_table, run_duckdb_query
from tests.made_up import make_raw_row

# Query name -> (streaming job, source table, target table).
JOBS = {
    "stream_fact_ingest": (ingest_lines, "flight_csv_lines", "current_flights"),
    "stream_daily_kpis": (maintain_daily_kpis, "raw_flights", "daily_kpis"),
    "stream_airframe_stats": (maintain_airframe_stats, "fact_flight", "airframe_state"),
}


@pytest.mark.parametrize("name", JOBS)
def test_stream_recovers_from_failure_between_write_and_checkpoint(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("airledger.streaming.daily_kpis.BATCHES_PER_COMPACTION", 2)
    job, source, target = JOBS[name]
    rows = made_up.make_edge_case_tables()[source]
    random.Random(8).shuffle(rows)
    source_dir = tmp_path / f"{source}.parquet"
    source_dir.mkdir()

    def write_source_files(*parts: int) -> None:
        for part in parts:
            pq.write_table(
                made_up.make_arrow_table(source, rows[part::3]),
                source_dir / f"{part}.parquet",
            )

    def run_stream() -> Warehouse:
        stream_df = stream_table(spark, str(tmp_path), source, files_per_batch=1)
        job(Warehouse(spark, tmp_path / "warehouse"), stream_df).awaitTermination()
        return Warehouse(spark, tmp_path / "warehouse")

    def start_and_fail_on_second_batch(
        stream_df, table, process_batch, trigger_interval
    ):
        def process_then_fail(batch):
            process_batch(batch)
            if batch.number == 1:
                raise InterruptedError("made-up stop before Spark records the batch")

        return batches.start(stream_df, table, process_then_fail, trigger_interval)

    write_source_files(0, 1)
    expected_failure = pytest.raises(StreamingQueryException, match="made-up stop")
    with monkeypatch.context() as patch, expected_failure:
        patch.setattr(f"{job.__module__}.start", start_and_fail_on_second_batch)
        run_stream()
    write_source_files(2)
    run_stream()
    warehouse = run_stream()

    expected = run_duckdb_query(sql.statement(name), awkward_dir)
    assert_same_table(warehouse.read(target).select(expected.column_names), expected)
    if source == "flight_csv_lines":
        staged = filter(
            plain.is_staged, (plain.parse_raw_line(row["line_text"]) for row in rows)
        )
        invalid_count = sum(not plain.is_valid(plain.parse_row(row)) for row in staged)
        quarantined_df = warehouse.read("bad_rows")
        assert (
            quarantined_df.count()
            == quarantined_df.select("quarantine_id").distinct().count()
            == invalid_count
        )


def test_running_and_restarted_streams_reflect_upserts_reloads_and_appends(
    spark, warehouse, tmp_path
):
    def stage(*rows: dict):
        return staged_rows(made_up.make_df(spark, "raw_flights", list(rows)))

    def assert_statistics(*expected: tuple) -> None:
        running_query.processAllAvailable()
        running_state_df = Warehouse(spark, tmp_path / "running").read("airframe_state")
        for state_df in (
            running_state_df,
            stream_airframe_stats(spark, warehouse.path, tmp_path / "again"),
        ):
            actual = state_df.select(
                "tail_number", "total_flights", "total_block_minutes"
            ).collect()
            assert sorted(actual) == list(expected)

    fact_stream_df = stream_table(spark, warehouse.path, "fact_flight")
    running_query = maintain_airframe_stats(
        Warehouse(spark, tmp_path / "running"), fact_stream_df, "0 seconds"
    )
    try:
        upsert(
            warehouse,
            stage(
                make_raw_row(number=1),
                make_raw_row(number=2, tail_number="N2"),
                make_raw_row("2006-02-01"),
            ),
        )
        assert_statistics(("N1", 2, 120), ("N2", 1, 60))
        load_month(
            warehouse, stage(make_raw_row(number=1)), date(2006, 1, 1), force=True
        )
        assert_statistics(("N1", 2, 120))
        upsert(warehouse, stage(make_raw_row("2006-02-01", actual_elapsed_time="5.00")))
        late_row = made_up.make_flight(
            7, date(2006, 1, 9), tail_number="N1", actual_elapsed_time=100
        )
        warehouse.table("fact_flight").append(
            made_up.make_df(spark, "fact_flight", [late_row])
        )
        assert_statistics(("N1", 3, 165))
    finally:
        running_query.stop()


def test_daily_kpis_include_all_batches_ingested_since_last_run(
    spark, warehouse, tmp_path
):
    for flight_numbers, expected_count in (([1], 1), ([2, 1, 3], 3)):
        for flight_number in flight_numbers:
            warehouse.land(
                made_up.make_df(
                    spark, "raw_flights", [make_raw_row(number=flight_number)]
                )
            )
        assert (
            stream_daily_kpis(spark, warehouse.path, tmp_path / "out").first().flights
            == expected_count
        )
