"""Test report, analysis and audit queries on small synthetic datasets with hand-computed results.

Each case consists of a query name, a SQL clause applied to its result, and the expected rows.
"""

from datetime import date
from decimal import Decimal

import pytest

from airledger.catalog import QUERIES
from tests import made_up, plain
from tests.made_up import HEADER, to_csv_line, make_file_lines, make_raw_row

SELECT_ALL = "SELECT *"
UNKNOWN = (None, None)
JAN_04, FEB_04, MAR_04 = (date(2004, month, 1) for month in (1, 2, 3))
JAN_05, FEB_05, MAR_05 = (date(2005, month, 1) for month in (1, 2, 3))
JAN_06, FEB_06, MAR_06 = (date(2006, month, 1) for month in (1, 2, 3))
DAY_1, DAY_2, DAY_3 = (date(2005, 1, day) for day in (1, 2, 3))
STAGED_DAY = date(2006, 1, 5)

AIRPORTS = [
    {"airport_id": 10, "iata": "AAA", "city_name": "Aville", "state_name": "North"},
    {"airport_id": 20, "iata": "BBB"},
]
CARRIER_ONE = {"carrier_id": 1, "iata": "Q1", "airline_name": "One"}


def make_leg(
    key, day, carrier, origin, dest, tail=None, delays=UNKNOWN, clocks=UNKNOWN, **extra
):
    columns = ("carrier_id", "origin_airport_id", "dest_airport_id", "tail_number")
    columns += ("dep_delay", "arr_delay", "sched_dep_time", "sched_arr_time")
    values = dict(
        zip(columns, (carrier, origin, dest, tail, *delays, *clocks), strict=True)
    )
    return made_up.make_flight(key, day, **values, **extra)


DIVERTED_REACHED_DEST = {
    "div_reached_dest": True,
    "div_airport_landings": 2,
    "div_arr_delay": 90,
}
DIVERTED_REACHED_DEST |= {"div_actual_elapsed_time": 200, "crs_elapsed_time": 120}
DIVERTED_NOT_REACHED_DEST = {
    "div_reached_dest": False,
    "div_airport_landings": 9,
    "div_distance": 50,
}

# Covers boundary delays (+/-10 and +/-11), a null flag, a null delay, missing months and rank ties.
REPORT_TABLES = {
    "fact_flight": [
        make_leg(1, JAN_04, 1, 10, 20, "N1", (10, -10)),
        make_leg(
            2, JAN_04, 1, 10, 20, "N1", (11, 15), carrier_delay=5, weather_delay=10
        ),
        make_leg(3, MAR_04, 2, 10, 30, None, (0, 0), cancelled=True),
        make_leg(4, DAY_1, 1, 10, 20, "N1", (-11, 20), carrier_delay=20),
        make_leg(
            5,
            DAY_1,
            1,
            20,
            10,
            "N2",
            (-10, None),
            diverted=True,
            **DIVERTED_REACHED_DEST,
        ),
        make_leg(6, DAY_2, 1, 20, 10, None, (0, 0), cancelled=None, nas_delay=3),
        make_leg(7, MAR_05, 2, 10, 30, None, (0, 40), weather_delay=0),
        make_leg(
            8,
            MAR_05,
            2,
            30,
            10,
            cancelled=True,
            diverted=True,
            **DIVERTED_NOT_REACHED_DEST,
        ),
    ],
    "dim_airport": AIRPORTS,
    "dim_carrier": [CARRIER_ONE],
    "holiday_calendar": [{"holiday_date": DAY_1}] * 2,
}
EXPECTED_REPORTS = {
    ("on_time_performance", SELECT_ALL): [
        (1, JAN_04, 2, 1, 1, 0.5, 0.5),
        (1, JAN_05, 2, 1, 0, 0.5, 0),
        (2, MAR_04, 0, 0, 0, None, None),
        (2, MAR_05, 1, 1, 0, 1, 0),
    ],
    ("flights_year_over_year", SELECT_ALL): [
        (1, JAN_04, 2, None, None),
        (1, JAN_05, 3, 2, 0.5),
        (2, MAR_04, 1, None, None),
        (2, MAR_05, 2, 1, 1),
    ],
    ("kpi_cards", "WHERE yr = 2005 AND carrier_id = 2 |> SELECT kpi, cy, py, yoy"): [
        ("flights", 2, 1, 1),
        ("cancelled_flights", 1, 1, 0),
        ("diverted_flights", 1, 0, None),
        ("cancellation_rate", 0.5, 1, -0.5),
        ("diversion_rate", 0.5, 0, None),
        ("on_time_dep_rate", 1, None, None),
        ("on_time_arr_rate", 0, None, None),
    ],
    (
        "kpi_cards",
        "WHERE carrier_id IS NULL AND kpi = 'on_time_dep_rate' |> SELECT yr, cy, yoy",
    ): [
        (2004, 0.5, None),
        (2005, 2 / 3, 1 / 3),
    ],
    ("sliced_kpi_cards", "WHERE kpi = 'flights' |> DROP is_weekend, kpi"): [
        (2004, None, 3, None, None),
        (2005, None, 2, 3, -1 / 3),
        (2005, "North", 3, None, None),
    ],
    ("dashboard_refresh", "WHERE carrier_id IS NULL AND origin_airport_id IS NULL"): [
        (None, None, None, 8, 5, 2, 2, 2, 0.6, 0.2, 25, 10, 3, 0, 0),
        (2004, None, None, 3, 2, 1, 0, 1, 0.5, 0.5, 5, 10, 0, 0, 0),
        (2005, None, None, 5, 3, 1, 2, 2, 2 / 3, 0, 20, 0, 3, 0, 0),
    ],
    ("cancel_divert_gauges", SELECT_ALL): [
        (2004, 1, "North", 3, 1, 0, 1 / 3, 0),
        (2005, 1, "North", 2, 0, 0, 0, 0),
        (2005, 1, None, 3, 1, 2, 1 / 3, 2 / 3),
    ],
    ("cancellation_benchmark", "WHERE origin_airport_id <> 20"): [
        (2004, 10, 1, 2, 0, 3, 1, 0, 0, 1 / 3),
        (2004, 10, 2, 1, 1, 3, 1, 1, 1, 1 / 3),
        (2005, 10, 1, 1, 0, 2, 0, None, 0, 0),
        (2005, 10, 2, 1, 0, 2, 0, None, 0, 0),
        (2005, 30, 2, 1, 1, 1, 1, 1, 1, 1),
    ],
    ("carrier_airport_benchmark", SELECT_ALL): [
        (1, 10, 3, 1 / 3, 0.5, 0.5, 0.6),
        (1, 20, 1, 1, 1, 0.5, 0.6),
        (2, 10, 1, 1, 0.5, 1, 0.6),
    ],
    ("mix_adjusted_carrier_ranking", "WHERE yr = 2005"): [
        (2005, 1, 2, 0.5, 0.5, 0, 1, 1),
        (2005, 2, 1, 1, 1, 0, 2, 1),
    ],
    ("airport_role_performance", SELECT_ALL): [
        (10, "AAA", 5, 3, 1, 1, 2, 0.5, 0),
        (20, "BBB", 2, 3, 0, 0, 0, 1, 1 / 3),
        (30, None, 1, 2, 1, 1, 0, None, 0),
    ],
    ("airport_delay_box", SELECT_ALL): [
        (10, "dep_delay", "AAA", 4, -11, -2.75, 5, 10.25, 11, 2.5),
        (10, "arr_delay", "AAA", 4, -10, 8.75, 17.5, 25, 40, 16.25),
        (20, "dep_delay", "BBB", 1, -10, -10, -10, -10, -10, -10),
    ],
    (
        "approx_delay_percentiles",
        "SELECT yr, flights, min_delay, p25, p99, max_delay",
    ): [
        (2004, 2, -10, -10, 15, 15),
        (2005, 2, 20, 20, 40, 40),
    ],
    ("worst_airports", SELECT_ALL): [
        (10, "AAA", "Aville", 5, 4, 0.5, 0.2, 1, 2),
        (20, "BBB", None, 2, 1, 1, 0, 2, 3),
        (30, None, None, 1, 0, None, 1, None, 1),
    ],
    ("worst_carriers", SELECT_ALL): [
        (2004, 1, "One", 2, 2, 0.5, 0, 1, 2),
        (2004, 2, None, 1, 0, None, 1, None, 1),
        (2005, 1, "One", 3, 2, 0, 0, 1, 2),
        (2005, 2, None, 2, 1, 0, 0.5, 1, 1),
    ],
    ("worst_routes", SELECT_ALL): [
        (10, 20, "AAA", "BBB", 3, 3, 1 / 3, 0, 3, 3),
        (10, 30, "AAA", None, 2, 1, 0, 0.5, 1, 2),
        (20, 10, "BBB", "AAA", 2, 1, 0, 0, 1, 3),
        (30, 10, None, "AAA", 1, 0, None, 1, None, 1),
    ],
    ("worst_cause_drilldown", "WHERE cause = 'carrier' |> DROP cause"): [
        ("airport", 1, None, 20, None, 1, 0, 0, None),
        ("airport", 2, None, 10, None, 4, 0.25, 25, 5 / 7),
        ("carrier", 1, 2, None, None, 1, 0, 0, None),
        ("carrier", 2, 1, None, None, 4, 0.25, 25, 5 / 7),
        ("route", 1, None, 10, 30, 1, 0, 0, None),
        ("route", 2, None, 20, 10, 1, 0, 0, None),
        ("route", 3, None, 10, 20, 3, 1 / 3, 25, 5 / 7),
    ],
    ("delay_cause_attribution", "WHERE minutes IS NOT NULL"): [
        (1, JAN_04, "carrier", 5, 1, 1 / 3),
        (1, JAN_04, "weather", 10, 1, 2 / 3),
        (1, JAN_05, "carrier", 20, 1, 20 / 23),
        (1, JAN_05, "nas", 3, 1, 3 / 23),
        (2, MAR_05, "weather", 0, 0, None),
    ],
    ("delay_cause_coverage", SELECT_ALL): [
        (JAN_04, 1, 1, 0, 0, 1, 0, 0, 0),
        (MAR_04, 2, 0, 0, 0, 0, 0, 0, 0),
        (JAN_05, 1, 1, 0, 0, 1, 0, 0, 1),
        (MAR_05, 2, 1, 0, 1, 0, 0, 40, 0),
    ],
    ("delay_concentration", SELECT_ALL): [
        ("airport", 1, 10, None, 4, 75, 1, 0.8),
        ("airport", 2, 20, None, 1, 0, 1, 1),
        ("route", 1, 10, 30, 1, 40, 40 / 75, 0.2),
        ("route", 2, 10, 20, 3, 35, 1, 0.8),
        ("route", 3, 20, 10, 1, 0, 1, 1),
    ],
    ("dominant_cause_by_season", SELECT_ALL): [
        ("carrier", 1, "winter", "carrier", 25, 38, 25 / 38, False),
        ("airport", 10, "winter", "carrier", 25, 35, 25 / 35, False),
        ("airport", 20, "winter", "nas", 3, 3, 1, False),
    ],
    ("diversion_outcomes", SELECT_ALL): [(10, 2, 1, 1, 0, 1, 90, 80, 50)],
    ("holiday_performance", SELECT_ALL): [
        (1, True, 2, 1, 2, 0, 0, 20),
        (1, False, 3, 2, 1.5, 0, 0.5, 2.5),
        (2, False, 3, 2, 1.5, 2 / 3, 0, 40),
    ],
    (
        "star_schema_export",
        "WHERE flight_key IN (1, 8) |> SELECT airline_name, dest_state_name",
    ): [
        ("One", None),
        (None, "North"),
    ],
    ("shock_timeline", "WHERE month(month_start) <= 2"): [
        (JAN_04, 2, 2, 0, 0, None, None, None, False),
        (FEB_04, 0, 0, 0, None, -1, None, 2, True),
        (JAN_05, 3, 2, 0, 0, None, 0, 0, False),
        (FEB_05, 0, 0, 0, None, -1, None, 0, False),
    ],
    ("shock_recovery", SELECT_ALL): [(10, JAN_05, 2 / 12, 1, MAR_05, 2)],
    ("network_shape_change", SELECT_ALL): [(JAN_05, 1, 1, 0, 0.5, 0.5)],
}

# One aircraft with a cancelled leg, an overnight leg, a carrier change and an itinerary break.
FLEET_TABLES = {
    "fact_flight": [
        make_leg(
            1,
            DAY_1,
            1,
            10,
            20,
            "N1",
            (30, 50),
            (480, 540),
            weather_delay=50,
            distance=100,
        )
        | {"actual_elapsed_time": 70, "crs_elapsed_time": 120},
        make_leg(
            2, DAY_1, 1, 20, 30, "N1", (60, -5), (570, 630), late_aircraft_delay=40
        )
        | {"actual_elapsed_time": 55},
        make_leg(3, DAY_1, 1, 30, 99, "N1", clocks=(600, 700), cancelled=True),
        make_leg(
            4, DAY_1, 1, 30, 10, "N1", (5, None), (1380, 30), late_aircraft_delay=5
        )
        | {"crs_elapsed_time": 70},
        make_leg(5, DAY_2, 2, 10, 20, "N1", clocks=(400, None), diverted=True),
        make_leg(6, DAY_2, 2, 40, 10, "N1", clocks=(900, 960)),
        make_leg(7, DAY_1, 3, 10, 20),
        make_leg(8, DAY_2, 1, 10, 20, "N0"),
    ],
    "dim_carrier": [
        CARRIER_ONE | {"merged_into": "Q2", "active_through": MAR_05},
        {"carrier_id": 2, "iata": "Q2", "airline_name": "Two"},
    ],
    "airport_utc_offsets": [
        {"airport_id": airport, "valid_from": DAY_1, "utc_offset_minutes": minutes}
        for airport, minutes in ((10, -300), (20, -360), (30, -300))
    ],
}
EXPECTED_FLEET = {
    ("aircraft_turnarounds", SELECT_ALL): [
        (1, "N1", DAY_1, 20, 540, DAY_1, 570, 30),
        (2, "N1", DAY_1, 30, 630, DAY_1, 1380, 750),
        (4, "N1", DAY_1, 10, 30, DAY_2, 400, 1810),
    ],
    ("utc_turnarounds", "SELECT flight_key, next_flight_key, turnaround_minutes"): [
        (1, 2, 30),
        (2, 4, None),
        (4, 5, 390),
    ],
    (
        "flight_utc_timeline",
        "WHERE sched_minutes > 0 |> SELECT arrival_date, elapsed_mismatch",
    ): [
        (DAY_1, 0),
        (DAY_2, None),
        (DAY_2, 20),
    ],
    ("airport_turnaround_summary", SELECT_ALL): [
        (20, 1, 1, 30, 30, 30, 1),
        (30, 1, 1, 750, 750, 750, 0),
    ],
    ("airframe_cycles", SELECT_ALL): [
        ("N1", DAY_1, DAY_2, 6, 125, 100, 20, Decimal("20.83"), 1),
        ("N0", DAY_2, DAY_2, 1, None, None, None, None, 1),
        (None, DAY_1, DAY_1, 1, None, None, None, None, 3),
    ],
    ("airframe_wear_ranking", SELECT_ALL): [
        (1, 2005, "N1", 3, 1, 125 / 60, 3, 125 / 60, 1),
        (1, 2005, "N0", 1, 1, None, 1, None, 2),
        (2, 2005, "N1", 2, 1, None, 2, None, 1),
    ],
    ("airframe_operator_history", "WHERE tail_number = 'N1'"): [
        ("N1", 1, 1, DAY_1, DAY_1, 3, 125),
        ("N1", 5, 2, DAY_2, DAY_2, 2, None),
    ],
    ("carrier_fleet_roster", SELECT_ALL): [
        (1, 2, 0, "N1, N0"),
        (2, 1, 1, "N1"),
        (3, 0, 0, None),
    ],
    ("carrier_station_fleet", "WHERE origin_airport_id = 10"): [
        (1, 10, 2, "N0, N1", 4),
        (2, 10, 1, "N1", 2),
        (3, 10, 0, None, 0),
    ],
    ("delay_chain_roots", SELECT_ALL): [(1, "N1", 10, "weather", 2, 45, 10)],
    ("late_aircraft_propagation", "WHERE flight_key <= 5"): [
        (1, "N1", None, None, 30, 0, 30, None),
        (2, "N1", 1, 50, 60, 50, 10, 40),
        (4, "N1", 2, -5, 5, 0, 5, 5),
        (5, "N1", None, None, None, 0, 0, None),
    ],
    ("delay_carryover_regression", SELECT_ALL): [(1, 2, None, None, None, None)],
    ("itinerary_breaks", SELECT_ALL): [
        (1, JAN_05, 2, 0, 2, 0, 0, 1),
        (2, JAN_05, 2, 0, 1, 1, 0, 0.5),
    ],
    ("merged_carrier_reliability", SELECT_ALL): [
        (2, 2005, "Two", 2, 7, 1 / 7, 1 / 6),
        (3, 2005, None, 1, 1, 0, 0),
    ],
}

# Covers delay propagation (a later departure, a same-minute departure and no propagation), a taxi
# queue spanning a month boundary, and a carrier that stops operating.
NETWORK_TABLES = {
    "fact_flight": [
        make_leg(1, DAY_1, 1, 10, 20, None, (10, 15), (600, None)),
        make_leg(2, DAY_1, 1, 20, 30, None, (1, 15), (601, None)),
        make_leg(3, DAY_2, 1, 10, 20, None, (20, 15), (600, None)),
        make_leg(4, DAY_2, 1, 20, 30, None, (3, 15), (600, None)),
        make_leg(5, DAY_3, 1, 10, 20, None, (30, 14), (600, None)),
        make_leg(6, DAY_3, 1, 20, 30, None, (2, 15), (601, None)),
        make_leg(
            7, date(2005, 1, 31), 1, 50, 10, None, (0, 0), (1430, None), taxi_out=30
        ),
        make_leg(8, FEB_05, 1, 50, 10, None, (0, 0), (10, None), taxi_out=10),
        make_leg(9, FEB_05, 1, 50, 10, None, (-5, 0), (15, None), taxi_out=20),
        make_leg(10, FEB_05, 1, 50, 10, None, (0, 0), (20, None), taxi_out=6),
        make_leg(11, FEB_04, 2, 10, 20),
        make_leg(12, MAR_04, 2, 10, 20),
    ]
}
EXPECTED_NETWORK = {
    ("congestion_spillover", SELECT_ALL): [(10, 20, 3, 20, 2, 0.5)],
    ("daily_delay_reach", "SELECT flight_date, airport_id, hops"): [
        *((day, 10, 0) for day in (DAY_1, DAY_2, DAY_3)),
        (DAY_1, 20, 1),
        (DAY_1, 30, 2),
        (DAY_2, 20, 1),
    ],
    ("taxi_queue_congestion", SELECT_ALL): [
        (50, 0, 1, 30, 1),
        (50, 1, 1, 6, 0.2),
        (50, 2, 2, 15, 0.5),
    ],
    ("flights_year_over_year", "WHERE carrier_id = 2"): [
        (2, FEB_04, 1, None, None),
        (2, MAR_04, 1, None, None),
        (2, FEB_05, 0, 1, -1),
    ],
}

# Covers a header, an exact duplicate, a conflicting row with the same key, an already loaded row
# and a row with an invalid date.
CANCELLED_ROW = make_raw_row(
    "2006-03-01", 7, tail_number="UNKNOW", cancelled="1.00", cancellation_code="B"
)
CANCELLED_ROW |= {
    "arr_delay": "NA",
    "crs_dep_time": "930",
    "dot_id_reporting_airline": "2",
}
UNDATED = make_raw_row(
    "bad", "x", tail_number="N1  ", arr_delay="40000.00", cancellation_code="A"
)
UNDATED |= {
    "diverted": "1.00",
    "div_airport_landings": "1",
    "div1_total_gtime": "12.00",
}
UNDATED |= {"div1_airport": "CCC", "div1_airport_id": "30"}
DRIFTED_HEADER = HEADER | {"origin": "Dest", "dest": "Origin", "dep_time": "Other"}
AUDIT_TABLES = {
    "raw_flights": [
        HEADER,
        *[make_raw_row(origin_city_name="Newport, QA", dest_airport_seq_id="2001")] * 2,
        make_raw_row(dest_airport_seq_id="2001", dest_airport_id="61234")
        | {"arr_delay": "12.75", "wheels_on": "2400"},
        CANCELLED_ROW,
        UNDATED,
    ],
    "fact_flight": [plain.parse_row(CANCELLED_ROW), made_up.make_flight(9, MAR_06)],
    "dim_date": [{"flight_date": STAGED_DAY}, {"flight_date": MAR_06}],
    "dim_airport": AIRPORTS,
    "dim_carrier": [CARRIER_ONE],
    "dim_airframe": [{"tail_number": "N1"}],
    "flight_csv_lines": make_file_lines("a", ["x,\r", "\r", "2 rows selected"])
    + make_file_lines("b", [to_csv_line(DRIFTED_HEADER), to_csv_line(make_raw_row())]),
}
EXPECTED_AUDITS = {
    ("airport_city_search", SELECT_ALL): [("AAA", "10", None, None, "Newport, QA")],
    ("airport_key_instability", SELECT_ALL): [(10, 2, 0, 1, 2), (20, 2, 1, 1, 0)],
    ("airport_route_lookup", SELECT_ALL): [("AAA", 10, "BBB", 61234)],
    ("airport_seq_conflicts", SELECT_ALL): [
        (1, "2001", 2, 3, ["20"]),
        (2, None, 1, 2, ["20"]),
    ],
    ("cancellation_code_profile", SELECT_ALL): [
        ("0.00", None, 3, 4, True),
        ("0.00", "A", 1, 4, False),
        ("1.00", "B", 1, 1, True),
    ],
    ("cancellation_reasons", SELECT_ALL): [(2, MAR_06, "weather", 1, 1)],
    ("carrier_code_reuse", SELECT_ALL): [
        ("Q1", 1, 2, "One", None, STAGED_DAY, MAR_06),
        ("Q1", 2, 2, None, None, MAR_06, MAR_06),
    ],
    ("conversion_losses", "SELECT text, lost_rows"): [
        (text, 1) for text in ("bad", "x", "UNKNOW", "NA", "40000.00", "930", "2400")
    ],
    ("diversion_airports", SELECT_ALL): [(30, "CCC", 1, 1, 0, 12)],
    ("diversion_shapes", SELECT_ALL): [(*[None] * 6, 4), ("1.00", "1", *[None] * 4, 1)],
    ("duplicate_flight_keys", "DROP flight_key"): [
        (STAGED_DAY, 3, 2, False, False),
        (MAR_06, 1, 1, True, False),
    ],
    (
        "flight_json_export",
        "SELECT field_count, get_json_object(flight_json, '$.tail_number')",
    ): [(12, "N1  ")],
    ("line_ending_diagnosis", "WHERE file_name = 'a'"): [
        ("a", "mixed", 3, 2, 0, 1, 1, 1, 15)
    ],
    ("midnight_time_repair", "DROP flight_key"): [(STAGED_DAY, 540, None, None, 0, 1)],
    ("month_load_gate", SELECT_ALL): [
        (JAN_06, 3, 0, 0, 1, 0, "fail", "fail"),
        (FEB_06, 0, 0, 0, 0, 0, "no_rows", "no_rows"),
        (MAR_06, 1, 0, 0, 0, 2, "skip", "load"),
    ],
    ("numeric_conversion_audit", "WHERE column_name IN ('arr_delay', 'taxi_in')"): [
        ("arr_delay", 5, 5, 1, 1, 1, 5, 12),
        ("taxi_in", 0, 0, 0, 0, 0, None, None),
    ],
    ("orphan_reference_report", SELECT_ALL): [
        ("raw_flights", "carrier_id", "2", 1, True),
        ("raw_flights", "dest_airport_id", "61234", 1, True),
        ("raw_flights", "tail_number", "N1  ", 1, False),
        ("fact_flight", "carrier_id", "2", 1, True),
    ],
    ("schema_drift_report", SELECT_ALL): [
        ("a", False, None, None, None, 2, 2, True),
        ("b", True, ["dep_time"], 1, 2, 1, 0, True),
    ],
    (
        "staging_column_profile",
        "WHERE column_name IN ('arr_delay', 'qtr') |> DROP ordinal",
    ): [
        ("arr_delay", 0, 4, "12.75", "NA", 8),
        ("qtr", 5, 0, None, None, None),
    ],
    ("staging_fact_reconciliation", SELECT_ALL): [
        (JAN_06, 3, 1, 0, 1, 0, 0, 0),
        (MAR_06, 1, 1, 2, 0, 1, 1, 0),
    ],
    ("staging_key_cardinality", SELECT_ALL): [(5, 1, 1, 0, 0, 2, 1, 1, 7)],
    ("tail_length_histogram", SELECT_ALL): [(2, 4, 2, 0), (6, 1, 1, 1)],
    ("time_conversion_failures", SELECT_ALL): [(5, 1, 0, 0, 1)],
}

EXAMPLES = {
    "reports": (REPORT_TABLES, EXPECTED_REPORTS),
    "fleet": (FLEET_TABLES, EXPECTED_FLEET),
    "network": (NETWORK_TABLES, EXPECTED_NETWORK),
    "audits": (AUDIT_TABLES, EXPECTED_AUDITS),
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> dict[str, str]:
    return {
        name: made_up.write_tables(tmp_path_factory.mktemp(name), **tables)
        for name, (tables, _) in EXAMPLES.items()
    }


def normalize_rows(rows) -> list[list]:
    def normalize_value(value):
        return round(value, 9) + 0.0 if type(value) in (int, float) else value

    return sorted(([normalize_value(value) for value in row] for row in rows), key=repr)


@pytest.mark.parametrize(
    ("example", "name", "clause", "expected"),
    [
        pytest.param(example, name, clause, rows, id=f"{example}-{name}")
        for example, (_, cases) in EXAMPLES.items()
        for (name, clause), rows in cases.items()
    ],
)
def test_query_returns_expected_rows(spark, folders, example, name, clause, expected):
    result_df = QUERIES[name](spark, folders[example])
    actual_df = spark.sql(f"FROM {{result}} |> {clause}", result=result_df)
    assert normalize_rows(actual_df.collect()) == normalize_rows(expected)
