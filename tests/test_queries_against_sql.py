"""Test that every query with a SQL equivalent returns the same columns and rows as DuckDB."""

from datetime import date
from functools import partial

import pytest

from airledger import sql
from airledger.catalog import QUERIES
from airledger.operators.skew import MAX_GROUP_ROWS_SETTING
from airledger.session import run_concurrently
from airledger.warehouse.store import Warehouse
from tests.compare import assert_same_table, run_duckdb_query

# Query name -> group size limit low enough to slice some groups in the edge-case tables.
SLICING = {
    "aircraft_turnarounds": 120,
    "airframe_operator_history": 120,
    "airframe_wear_ranking": 3,
    "airport_turnaround_summary": 120,
    "continuous_hops_update": 120,
    "dashboard_drillthrough": 10,
    "delay_carryover_regression": 120,
    "delay_chain_roots": 120,
    "delay_concentration": 10,
    "late_aircraft_propagation": 120,
    "utc_turnarounds": 80,
    "worst_routes": 10,
}


@pytest.mark.parametrize("name", sorted(sql.find_sql_files()))
def test_query_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    def assert_matches_duckdb(data_dir: str) -> None:
        expected = run_duckdb_query(sql.statement(name), data_dir)
        assert expected.num_rows > 0 or data_dir == empty_dir
        assert_same_table(QUERIES[name](spark, data_dir), expected)

    # Small jobs spend most of their time waiting, so check the three datasets concurrently.
    run_concurrently(
        spark,
        *(
            partial(assert_matches_duckdb, path)
            for path in (sample_dir, awkward_dir, empty_dir)
        )
    )


@pytest.mark.parametrize("name", SLICING)
def test_slicing_large_groups_preserves_results(spark, awkward_dir, small_tasks, name):
    spark.conf.set(MAX_GROUP_ROWS_SETTING, SLICING[name])
    expected = run_duckdb_query(sql.statement(name), awkward_dir)
    assert_same_table(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "name",
    [
        "holiday_performance",
        "utc_turnarounds",
        "stream_airframe_stats",
        "fact_forced_reload",
    ],
)
def test_query_on_warehouse_matches_query_on_source_files(
    spark, awkward_dir, tmp_path, name
):
    warehouse = Warehouse(spark, tmp_path / "ware, house")
    warehouse.adopt(awkward_dir)
    fact_table = warehouse.table("fact_flight")
    months = [date(2004, 3, 1), date(2005, 1, 1)]
    fact_table.replace_months(fact_table.read(months), months)
    expected = run_duckdb_query(sql.statement(name), awkward_dir)
    assert_same_table(QUERIES[name](spark, warehouse.path), expected)


def test_stream_on_empty_warehouse_returns_no_rows(spark, warehouse):
    assert QUERIES["stream_airframe_stats"](spark, warehouse.path).isEmpty()
