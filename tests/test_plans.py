"""Tests for physical plan properties that determine query cost on large datasets."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from airledger.catalog import QUERIES
from airledger.plans.network.causal import compute_congestion_exposures
from airledger.sources.tables import read_table
from airledger.warehouse.fact import deduplicate_flights
from airledger.warehouse.staging import read_staged, parse_staged_rows

# Query name -> (max columns scanned, max shuffles).
PLAN_BUDGETS = {
    "aircraft_turnarounds": (8, 1),
    "airframe_cycles": (5, 1),
    "airport_city_search": (6, 1),
    "delay_cause_attribution": (7, 1),
    "delay_chain_roots": (12, 1),
    "kpi_cards": (6, 3),
    "late_aircraft_propagation": (10, 1),
    "midnight_time_repair": (9, 0),
    "on_time_performance": (5, 1),
    "taxi_queue_congestion": (6, 4),
    "time_conversion_failures": (5, 1),
    "worst_cause_drilldown": (10, 3),
}

# Query name -> (table, expected number of scans across all steps of the query).
SCANS = {
    "dashboard_refresh": ("fact_flight.parquet", 1),
    # Four column-pruned scans (one per dimension), plus one to parse the month and compute keys.
    "fact_month_load": ("raw_flights.parquet", 5),
    "fact_forced_reload": ("raw_flights.parquet", 5),
}

# The JVM does not JIT-compile methods larger than this.
MAX_METHOD_BYTES = 8000


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_query_scans_once_and_stays_within_plan_budget(spark, sample_dir, capsys, name):
    QUERIES[name](spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    max_columns, max_shuffles = PLAN_BUDGETS[name]
    assert len(read_schema.split(",")) <= max_columns
    assert len(re.findall(r"\(\d+\) Exchange", plan)) <= max_shuffles
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_exposure_leg_sort_stage_has_no_other_sorts_or_aggregates(
    spark, awkward_dir, capsys
):
    compute_congestion_exposures(
        read_table(spark, awkward_dir, "fact_flight")
    ).explain()
    downstream_plan, _ = capsys.readouterr().out.split(
        "Exchange hashpartitioning(tail_number", 1
    )
    stage_plan = downstream_plan.rpartition("Exchange")[2]
    assert re.findall(r"- (Sort|\w+Aggregate)\b", stage_plan) == ["Sort"]


@pytest.fixture
def steps(spark, monkeypatch) -> list:
    """Capture every DataFrame that is collected or written to Parquet during the test."""
    captured_dfs, df_class = [], type(spark.range(0))
    write = DataFrameWriter.parquet
    collect = df_class.collect
    monkeypatch.setattr(
        df_class, "collect", lambda df: captured_dfs.append(df) or collect(df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: captured_dfs.append(writer._df) or write(writer, path),
    )
    return captured_dfs


@pytest.mark.parametrize("name", SCANS)
def test_multi_step_job_has_expected_source_scan_count(
    spark, awkward_dir, steps, capsys, name
):
    QUERIES[name](spark, awkward_dir)
    for df in steps:
        df.explain("formatted")
    plans = capsys.readouterr().out
    table, expected_scans = SCANS[name]
    assert len(re.findall(f"Location: .*{table}", plans)) == expected_scans
    assert plans.count("sha2(") <= 1


def test_deduplication_compares_full_rows_only_for_duplicate_keys(
    spark, awkward_dir, steps, capsys
):
    deduplicated_df = deduplicate_flights(
        parse_staged_rows(read_staged(spark, awkward_dir))
    )
    sort_agg_dfs = [
        df for df in steps if df.explain() or "SortAgg" in capsys.readouterr().out
    ]
    compared_df = spark.read.parquet(
        *(file for df in sort_agg_dfs for file in df.inputFiles())
    )
    assert (
        compared_df.count()
        == sum(row.copies for row in deduplicated_df.collect() if row.copies > 1)
        > 0
    )


def test_row_parsing_codegen_stays_under_jit_limit(spark, sample_dir, capsys):
    parse_staged_rows(read_staged(spark, sample_dir)).explain("codegen")
    (max_method_size,) = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < int(max_method_size) < MAX_METHOD_BYTES
