"""Test approximate and statistical queries on synthetic flights with known ground truth."""

import json
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from airledger.plans import audits, fleet, network, reports
from airledger.plans.fleet.risk import build_risk_examples
from airledger.plans.network.breaks import daily_traffic
from airledger.plans.network.causal import compute_congestion_exposures
from airledger.schemas import ROUTE
from airledger.sources.json_arrays import write_json_arrays
from tests import made_up
from tests.compare import run_duckdb_query, collect_rows
from tests.made_up import make_flight

START = date(2004, 1, 1)


@pytest.mark.parametrize(
    "query",
    [
        reports.approx_fleet_counts,
        audits.delay_cause_spot_check,
        network.airport_delay_influence,
        network.structural_break_detection,
        network.congestion_causal_effect,
        fleet.late_arrival_risk_model,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("scale", ["awkward", "sf0.1"])
def test_fleet_counts_are_within_five_percent(spark, awkward_dir, data_root, scale):
    data_dir = awkward_dir if scale == "awkward" else str(data_root / scale)
    sql = """
        SELECT carrier_id, year(flight_date) AS yr, month(flight_date) AS mnth, count(*),
            count(DISTINCT tail_number), count(DISTINCT (origin_airport_id, dest_airport_id))
        FROM fact_flight GROUP BY carrier_id, ROLLUP (yr, mnth)"""
    expected = [
        tuple(row.values()) for row in run_duckdb_query(sql, data_dir).to_pylist()
    ]
    estimates = {
        row[:3]: row[3:]
        for row in reports.approx_fleet_counts(spark, data_dir).collect()
    }
    assert len(estimates) == len(expected)
    for row in expected:
        flight_count, *approx_counts = estimates[row[:3]]
        assert flight_count == row[3]
        assert approx_counts == [
            pytest.approx(exact, rel=0.05, abs=min(exact, 2)) for exact in row[4:]
        ]


def test_delay_influence_matches_closed_form_pagerank(spark, awkward_dir):
    flights = made_up.make_edge_case_tables()["fact_flight"]
    ids = sorted(
        {row[f"{side}_airport_id"] for row in flights for side in ("origin", "dest")}
    )
    delay_matrix = np.zeros((len(ids), len(ids)))
    for row in flights:
        origin = ids.index(row["origin_airport_id"])
        dest = ids.index(row["dest_airport_id"])
        if row["cancelled"] is False and origin != dest:
            delay_matrix[origin, dest] += max(row["arr_delay"] or 0, 0)
    inbound_delay = delay_matrix.sum(axis=0)
    transition = np.where(
        inbound_delay > 0, delay_matrix / np.maximum(inbound_delay, 1), 1 / len(ids)
    )
    teleport = np.full(len(ids), 0.15 / len(ids))
    influence = np.linalg.solve(np.eye(len(ids)) - 0.85 * transition, teleport)
    actual = np.array(
        sorted(network.airport_delay_influence(spark, awkward_dir).collect())
    )
    assert actual == pytest.approx(
        np.column_stack([ids, delay_matrix.sum(axis=1), inbound_delay, influence])
    )


def test_spot_check_samples_twenty_distinct_staged_rows(spark, awkward_dir):
    sample_df = audits.delay_cause_spot_check(spark, awkward_dir)
    rows = made_up.make_edge_case_tables()["raw_flights"]
    staged = {tuple(row[name] or None for name in sample_df.columns) for row in rows}
    sampled = set(map(tuple, sample_df.collect()))
    assert len(sampled) == 20 and sampled <= staged and all(row[1] for row in sampled)


def test_exported_files_are_json_arrays_of_bounded_length(spark, awkward_dir, tmp_path):
    def read_arrays(name: str) -> list[list]:
        return [
            json.loads(path.read_text()) for path in (tmp_path / name).glob("part-*")
        ]

    export_df = audits.flight_json_export(spark, awkward_dir, str(tmp_path / "whole"))
    write_json_arrays(
        export_df, "flight_json", str(tmp_path / "split"), objects_per_file=7
    )
    write_json_arrays(
        export_df.repartition(5), "flight_json", str(tmp_path / "tasks"), 10
    )
    write_json_arrays(export_df.limit(0), "flight_json", str(tmp_path / "none"))
    expected = sorted(
        json.dumps(json.loads(row.flight_json)) for row in export_df.collect()
    )
    for name in ("whole", "split", "tasks"):
        assert (
            sorted(json.dumps(obj) for array in read_arrays(name) for obj in array)
            == expected
        )
    assert max(map(len, read_arrays("split"))) == 7
    assert read_arrays("none") == [[]]


def test_detects_injected_breaks_without_false_positives(spark, tmp_path):
    rng = np.random.default_rng(9)
    days = np.arange(500)
    seasonality = np.where(days % 7 < 5, 1.0, 0.6) * (1 + 0.05 * np.sin(days / 58))
    daily_rates = {
        "steady": 30 * seasonality,
        "halved": 30 * seasonality * np.where(days < 200, 1, 0.5),
        "closed": 2 * seasonality * (days < 300),
        "opened": 2 * seasonality * (days >= 120),
        "thin and halved": 1.5 * seasonality * np.where(days < 250, 1, 0.5),
        "too thin": 0.05 * seasonality,
    }
    departures = [
        (START + timedelta(int(day)), airport)
        for airport, rates in enumerate(daily_rates.values())
        for day in np.repeat(days, rng.poisson(rates))
    ]
    rows = [
        make_flight(key, day, origin_airport_id=airport)
        for key, (day, airport) in enumerate(departures)
    ]
    data_dir = made_up.write_tables(tmp_path, fact_flight=rows)
    breaks_df = network.structural_break_detection(spark, data_dir)
    actual = sorted(
        breaks_df.filter("level = 'airport'").collect(), key=lambda row: row.entity_id
    )
    outcomes = [(row.entity_id, row.direction or row.status) for row in actual]
    assert outcomes == list(
        enumerate(["steady", "drop", "drop", "rise", "drop", "too_thin"])
    )
    break_days = [
        (row.break_date - START).days for row in actual if row.status == "break"
    ]
    assert break_days[:3] == pytest.approx([200, 300, 120], abs=5)
    assert break_days[3] == pytest.approx(250, abs=30)
    assert actual[1].relative_change == pytest.approx(-0.5, abs=0.07)


def test_sample_traffic_drop_is_highest_scoring_network_break(spark, sample_dir):
    breaks_df = network.structural_break_detection(spark, sample_dir).filter(
        "level = 'network'"
    )
    top_break = max(breaks_df.collect(), key=lambda row: row.score)
    assert (top_break.month_start, top_break.direction) == (date(2004, 6, 1), "drop")


def estimate_simulated_effects(
    spark, tmp_path, true_effects: dict[int, float], days: int
) -> dict:
    rng = np.random.default_rng(10)
    rows = []
    for offset in range(days):
        day = START + timedelta(offset)
        weather = rng.normal(0, 25)
        for source, effect in true_effects.items():
            congestion = weather + rng.normal(0, 15)
            for aircraft in range(6):
                tail = f"{source}-{aircraft}"
                hub = 8 + aircraft % 2
                schedule_bias = 20 * (source == 2)
                downstream_delay = weather + effect * congestion + schedule_bias
                legs = (
                    (400, source, hub, congestion),
                    (700, hub, 99, downstream_delay),
                )
                for dep_time, *route, delay in legs:
                    leg = dict(zip(ROUTE, route), sched_dep_time=dep_time)
                    delay = round(delay + rng.normal(0, 3))
                    rows.append(
                        make_flight(
                            len(rows), day, tail_number=tail, dep_delay=delay, **leg
                        )
                    )
    data_dir = made_up.write_tables(tmp_path, fact_flight=rows)
    effects_df = network.congestion_causal_effect(spark, data_dir)
    return {row.source_airport_id: row for row in effects_df.collect()}


def test_causal_effect_from_ten_days_is_flagged_unreliable(spark, tmp_path):
    estimate = estimate_simulated_effects(spark, tmp_path, {1: 0.6, 2: 0.0}, days=10)[1]
    assert (estimate.compared_days, estimate.reliable) == (10, False)
    assert (
        abs(estimate.effect - 0.6) < 3 * estimate.standard_error < 0.3
        and estimate.caused_minutes > 0
    )


def test_causal_effect_controls_for_weather_and_schedule_confounders(spark, tmp_path):
    true_effects = {1: 0.6, 2: 0.0, 3: 0.0, 4: 0.0}
    estimates = estimate_simulated_effects(spark, tmp_path, true_effects, days=150)
    assert all(row.reliable for row in estimates.values())
    assert {
        source: estimates[source].effect for source in true_effects
    } == pytest.approx(true_effects, abs=0.08)
    assert all(estimates[source].unadjusted_effect > 0.6 for source in true_effects)
    assert (
        estimates[None].turnarounds == 150 * 24
        and 0 < estimates[None].standard_error < 0.05
    )


def test_exposures_match_brute_force(spark, small_tasks):
    flights = made_up.make_edge_case_tables()["fact_flight"]
    operated = [row for row in flights if row["cancelled"] is False]
    with_dep_delay = [row for row in operated if row["dep_delay"] is not None]

    def sort_key(row: dict) -> tuple:
        dep_time = -1 if row["sched_dep_time"] is None else row["sched_dep_time"]
        return row["tail_number"], row["flight_date"], dep_time, row["flight_key"]

    expected = defaultdict(lambda: np.zeros(4))
    legs = sorted(
        (row for row in operated if row["tail_number"] is not None), key=sort_key
    )
    for inbound, outbound in pairwise(legs):
        tail, day = sort_key(outbound)[:2]
        source, receiver = (inbound[column] for column in ROUTE)
        is_turnaround = (
            sort_key(inbound)[:2] == (tail, day)
            and receiver == outbound["origin_airport_id"]
        )
        source_rows = (
            row for row in with_dep_delay if row["origin_airport_id"] == source
        )
        month_rows = [
            row for row in source_rows if f"{row['flight_date']:%Y%m}" == f"{day:%Y%m}"
        ]
        peer_rows = [
            row
            for row in month_rows
            if row["flight_date"] == day and row["tail_number"] != tail
        ]
        if (
            is_turnaround
            and source != receiver
            and outbound["dep_delay"] is not None
            and peer_rows
        ):
            peer_mean, month_mean = (
                np.mean([row["dep_delay"] for row in rows])
                for rows in (peer_rows, month_rows)
            )
            excess = peer_mean - month_mean
            expected[day, source, receiver] += (
                1,
                excess,
                max(excess, 0),
                outbound["dep_delay"],
            )

    actual = compute_congestion_exposures(
        made_up.make_df(spark, "fact_flight", flights)
    ).collect()
    assert {row[:3] for row in actual} == set(expected) and len(actual) > 20
    assert all(row[3:] == pytest.approx(expected[row[:3]]) for row in actual)


def test_exposure_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr("airledger.operators.skew.ROWS_PER_TASK", 4)
    parallelism = spark.sparkContext.defaultParallelism
    legs = [("A", 1, 2, 10), ("A", 2, 3, 7), ("B", 1, 2, 30), ("B", 2, 3, 8)]
    for days in (2 * parallelism, 4 * parallelism):
        rows = []
        for offset, (tail, *route, delay) in product(range(days), legs):
            leg = dict(zip(ROUTE, route), tail_number=tail, dep_delay=delay)
            rows.append(make_flight(len(rows), START + timedelta(offset), **leg))
        exposures_df = compute_congestion_exposures(
            made_up.make_df(spark, "fact_flight", rows)
        )
        assert [row[1:] for row in exposures_df.collect()] == [
            (1, 2, 2, 0, 10, 15)
        ] * days
        assert exposures_df.rdd.getNumPartitions() == days


def test_daily_traffic_fills_date_gaps_and_counts_only_operated_flights(spark):
    flights = made_up.make_edge_case_tables()["fact_flight"]
    expected = Counter(
        (level, row.get(key), row["flight_date"])
        for row in flights
        for level, key in (
            ("network", None),
            ("carrier", "carrier_id"),
            ("airport", ROUTE[0]),
        )
        if row["cancelled"] is False
    )
    actual = daily_traffic(made_up.make_df(spark, "fact_flight", flights)).collect()
    assert {row[:3]: row[3] for row in actual if row[3]} == expected
    dates = [row["flight_date"] for row in flights]
    assert set(Counter(row[:2] for row in actual).values()) == {
        (max(dates) - min(dates)).days + 1
    }


def test_risk_model_learns_injected_signal_and_scores_edge_cases(spark, tmp_path):
    rng = np.random.default_rng(11)
    rows = made_up.make_edge_case_tables()["fact_flight"]
    rows.append(
        make_flight(
            9, date(2005, 12, 1), carrier_id=777, origin_airport_id=888, arr_delay=0
        )
    )
    for offset in range(720):
        aircraft = {"tail_number": "SHUTTLE", "arr_delay": int(rng.choice((0, 90)))}
        for leg in (0, 1):
            schedule = {
                "sched_dep_time": 500 + 100 * leg,
                "sched_arr_time": 570 + 100 * leg,
            }
            key = 10 + 2 * offset + leg
            day = START + timedelta(offset)
            rows.append(
                make_flight(key, day, dest_airport_id=10, **aircraft, **schedule)
            )
    data_dir = made_up.write_tables(tmp_path, fact_flight=rows)
    scores = fleet.late_arrival_risk_model(spark, data_dir).collect()

    labeled = (
        row
        for row in rows
        if row["cancelled"] is False and row["arr_delay"] is not None
    )
    holdout_keys = [
        row["flight_key"] for row in labeled if row["flight_date"] >= date(2005, 7, 1)
    ]
    assert sorted(row.flight_key for row in scores) == sorted(holdout_keys)
    assert all(0 <= row.late_probability <= 1 for row in scores)
    second_legs = [row for row in scores if row.flight_key in range(11, 1450, 2)]
    assert len(second_legs) > 100
    assert all((row.late_probability > 0.5) == row.is_late for row in second_legs)


def test_risk_model_beats_constant_baseline_on_holdout(spark, sample_dir):
    scores = collect_rows(fleet.late_arrival_risk_model(spark, sample_dir))
    flights = pq.read_table(f"{sample_dir}/fact_flight.parquet").to_pylist()
    labeled = [
        row
        for row in flights
        if row["cancelled"] is False and row["arr_delay"] is not None
    ]
    holdout_rows = (row for row in labeled if row["flight_date"] >= date(2005, 7, 1))
    holdout_labels = {row["flight_key"]: row["arr_delay"] >= 15 for row in holdout_rows}
    base_rate = np.mean(
        [
            row["arr_delay"] >= 15
            for row in labeled
            if row["flight_key"] not in holdout_labels
        ]
    )

    assert len(scores) == len(holdout_labels)
    assert {row["flight_key"]: row["is_late"] for row in scores} == holdout_labels
    probabilities, labels = np.array(
        [(row["late_probability"], row["is_late"]) for row in scores]
    ).T
    assert np.all((probabilities >= 0) & (probabilities <= 1))
    assert np.mean((probabilities - labels) ** 2) < 0.85 * np.mean(
        (base_rate - labels) ** 2
    )


def test_risk_features_use_only_delays_from_strictly_earlier_legs(spark):
    def build_features(late_keys: set[int]) -> dict:
        dep_times = {1: 300, 2: 600, 3: 600, 4: 900}
        leg = {"tail_number": "N1", "dest_airport_id": 10, "sched_arr_time": 580}
        rows = [
            make_flight(
                key, sched_dep_time=dep_time, arr_delay=90 * (key in late_keys), **leg
            )
            for key, dep_time in dep_times.items()
        ]
        features_df = build_risk_examples(
            made_up.make_df(spark, "fact_flight", rows)
        ).drop("is_late")
        return {row.flight_key: row for row in features_df.collect()}

    baseline = build_features(set())
    assert build_features({2, 4}) == baseline
    assert build_features({1})[2] != baseline[2]
