"""Tests for reports filtered by date range, carrier and origin airport."""

from datetime import date
from pathlib import Path

import pytest

from airledger.__main__ import main
from airledger.plans import reports
from airledger.warehouse.selection import Selection
from tests import made_up
from tests.made_up import make_flight

SPRING = Selection(
    date(2005, 2, 10), date(2005, 3, 5), carrier_id=1, origin_airport_id=10
)


@pytest.fixture
def history(spark, warehouse) -> str:
    """Return a warehouse path with two matching flights, one prior-year flight and near misses."""
    rows = [
        make_flight(1, date(2005, 2, 10), arr_delay=30, weather_delay=30),
        make_flight(2, date(2005, 3, 5), arr_delay=0, dest_airport_id=30),
        make_flight(3, date(2004, 2, 29), arr_delay=0),
        make_flight(4, date(2005, 2, 9)),
        make_flight(5, date(2005, 3, 6)),
        make_flight(6, date(2004, 3, 6)),
        make_flight(7, date(2005, 3, 1), carrier_id=2),
        make_flight(8, date(2005, 3, 1), origin_airport_id=11),
        make_flight(9, date(2005, 1, 31)),
        make_flight(10, date(2005, 4, 1)),
    ]
    fact_table = warehouse.table("fact_flight")
    fact_table.append(made_up.make_df(spark, "fact_flight", rows))
    for file in fact_table.read([date(2005, 1, 1), date(2005, 4, 1)]).inputFiles():
        Path.from_uri(file).write_bytes(
            b"made-up damage, which any read of this month would meet"
        )
    return warehouse.path


def test_rankings_and_drillthrough_read_only_selected_months(spark, history):
    routes_df = reports.worst_routes(spark, history, SPRING)
    assert sorted(routes_df.select("dest_airport_id", "on_time_rank").collect()) == [
        (20, 1),
        (30, 2),
    ]
    drillthrough_df = reports.dashboard_drillthrough(spark, history, SPRING)
    assert set(
        drillthrough_df.select(
            *drillthrough_df.columns[1:6], "on_time_rank", "weather_delay"
        ).collect()
    ) == {
        ("total", None, None, None, 2, 1, 30),
        ("carrier", 1, None, None, 2, 1, 30),
        ("airport", None, 10, None, 2, 1, 30),
        ("route", None, 10, 20, 1, 1, 30),
        ("route", None, 10, 30, 1, 2, 0),
    }


def test_kpi_cards_compare_date_range_year_over_year(spark, history):
    cards_df = reports.kpi_cards(spark, history, SPRING).filter("kpi = 'flights'")
    assert set(cards_df.collect()) == {
        (2005, carrier_id, "flights", 2, 1, 1) for carrier_id in (1, None)
    }
    quarterly_cards_df = reports.sliced_kpi_cards(spark, history, ("yr", "qtr"), SPRING)
    assert quarterly_cards_df.filter("kpi = 'on_time_arr_rate'").first()[3:] == (
        0.5,
        1,
        -0.5,
    )


def test_prior_year_selection_covers_full_february_across_leap_years():
    month_ends = (date(2005, 2, 28), date(2004, 2, 29), date(2003, 2, 28))
    februaries = [
        Selection(month_end.replace(day=1), month_end) for month_end in month_ends
    ]
    assert [selection.a_year_earlier() for selection in februaries[:2]] == februaries[
        1:
    ]


def test_cli_accepts_selection_flags_only_for_supported_queries(history, capsys):
    flags = ["--from", "2005-03-01", "--to", "2005-03-31", "--origin", "11"]
    assert main(["query", "on_time_performance", history, *flags]) == 0
    assert capsys.readouterr().out.splitlines()[1:] == ["1,2005-03-01,1,0,0,0.0,0.0"]
    with pytest.raises(SystemExit, match="takes no selection"):
        main(["query", "shock_timeline", history, *flags])
