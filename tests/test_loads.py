"""Tests for warehouse state after successful, rejected, interrupted and repeated loads."""

import json
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from airledger.errors import (
    ConstraintViolationError,
    NoRowsForMonthError,
    NoValidDatesError,
)
from airledger.plans.loads import (
    clock_time_migration,
    fact_forced_reload,
    fact_month_load,
)
from airledger.sources.versioned import Table
from airledger.warehouse import dimensions, routing
from airledger.warehouse.airport_history import update_airport_history
from airledger.warehouse.backfill import backfill
from airledger.warehouse.clock_migration import (
    EARLY_FACT,
    build_early_fact,
    migrate_clocks,
)
from airledger.warehouse.fact import load_month, upsert
from airledger.warehouse.report_summary import rebuild_summary, refresh_summary
from airledger.warehouse.staging import CLOCK_SOURCES, staged_rows
from airledger.warehouse.statistics import update_statistics
from airledger.warehouse.store import ALL_TABLES, US_CARRIERS, Warehouse
from tests import made_up, plain
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import make_raw_row

JANUARY, FEBRUARY, MARCH = (date(2006, month, 1) for month in (1, 2, 3))


@pytest.fixture
def stage(spark):
    return lambda *rows: staged_rows(made_up.make_df(spark, "raw_flights", list(rows)))


def reopened(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.path)


def read_stored_values(warehouse: Warehouse, table_name: str, column: str) -> list:
    return sorted(row[column] for row in reopened(warehouse).read(table_name).collect())


def load(warehouse, staged_df, month=JANUARY, force=False):
    dimensions.load_dimensions(warehouse, staged_df)
    return load_month(warehouse, staged_df, month, force)


def test_setup_seeds_carriers_and_preserves_existing_data(spark, warehouse, stage):
    assert load(warehouse, stage(make_raw_row())) == ("loaded", 1)
    reopened_warehouse = reopened(warehouse)
    reopened_warehouse.setup()
    reopened_warehouse.register_views()
    assert (
        spark.sql("SELECT * FROM fact_flight JOIN dim_date USING (flight_date)").count()
        == 1
    )
    assert read_stored_values(warehouse, "dim_carrier", "carrier_id") == [
        1,
        *(row[0] for row in US_CARRIERS),
    ]
    assert all(reopened_warehouse.table(name).exists for name in ALL_TABLES)


def test_dimension_loads_are_idempotent(warehouse, stage):
    staged_df = stage(
        make_raw_row("2006-01-01"),
        make_raw_row("2006-01-04", tail_number="UNKNOW"),
        make_raw_row("bad"),
    )
    assert list(dimensions.load_dimensions(warehouse, staged_df).values()) == [
        4,
        11,
        2,
        1,
    ]
    assert list(
        dimensions.load_dimensions(reopened(warehouse), staged_df).values()
    ) == [0, 0, 0, 0]
    with pytest.raises(NoValidDatesError):
        dimensions.load_dates(warehouse, stage(make_raw_row("bad")))


def test_calendar_includes_date_skipped_by_session_time_zone(spark, request):
    config_key = "spark.sql.session.timeZone"
    request.addfinalizer(
        partial(spark.conf.set, config_key, spark.conf.get(config_key))
    )
    spark.conf.set(config_key, "Pacific/Apia")
    day = dimensions.build_calendar(
        spark, date(2011, 12, 30), date(2011, 12, 30)
    ).first()
    assert (day.day_name, day.month_name, day.is_weekend) == (
        "Friday",
        "December",
        False,
    )


def test_merge_carrier_list_resolves_inferred_carriers(spark, warehouse, stage):
    dimensions.load_carriers(warehouse, stage(make_raw_row()))
    inferred_carriers = warehouse.read("dim_carrier").filter("is_inferred").collect()
    assert [row.airline_name for row in inferred_carriers] == ["Unknown carrier 1"]
    reference_rows = [{"carrier_id": 1, "iata": "Q1", "airline_name": "One"}]
    warehouse.table("carrier_reference").append(
        made_up.make_df(spark, "carrier_reference", reference_rows)
    )
    for expected in ({"updated", "unchanged"}, {"unchanged"}):
        merged_df = dimensions.merge_carrier_list(warehouse)
        assert {row.action for row in merged_df.collect()} == expected
    assert reopened(warehouse).read("dim_carrier").filter("is_inferred").isEmpty()


def test_mark_holidays_sets_and_clears_flags(spark, warehouse, stage):
    dimensions.load_dates(
        warehouse, stage(make_raw_row("2006-01-01"), make_raw_row("2006-01-03"))
    )
    for holiday in (2, 3):
        holidays = [{"holiday_date": date(2006, 1, holiday)}] * 2
        dimensions.mark_holidays(
            warehouse, made_up.make_df(spark, "holiday_calendar", holidays)
        )
        flags = (
            reopened(warehouse).read("dim_date").select("dt", "is_holiday").collect()
        )
        assert sorted(flags) == [(day, day == holiday) for day in (1, 2, 3)]


@pytest.mark.parametrize(
    ("bad", "message"),
    [
        (make_raw_row(number=2), "1 repeated_keys"),
        (make_raw_row(number=3, dest_airport_id="NA"), "1 missing_key_rows"),
        (make_raw_row(number=3, tail_number="ELEVENCHARS"), "1 long_tail_rows"),
    ],
)
def test_constraint_violation_preserves_existing_month(warehouse, stage, bad, message):
    load(warehouse, stage(make_raw_row(number=1)))
    with pytest.raises(ConstraintViolationError, match=message):
        load(warehouse, stage(make_raw_row(number=2), bad), force=True)
    assert read_stored_values(warehouse, "fact_flight", "flight_number") == [1]


def test_load_rejects_unknown_foreign_keys_and_empty_months(warehouse, stage):
    load(warehouse, stage(make_raw_row(number=1)))
    orphans_df = stage(
        *(make_raw_row(number=n, dest_airport_id=f"9{n % 7}") for n in range(9))
    )
    with pytest.raises(
        ConstraintViolationError, match=r"dest_airport_id 90 \(7 such values in 9 rows"
    ):
        load_month(warehouse, orphans_df, JANUARY, force=True)
    for force in (False, True):
        with pytest.raises(NoRowsForMonthError):
            load(warehouse, stage(make_raw_row("2006-02-01")), force=force)
    assert read_stored_values(warehouse, "fact_flight", "flight_number") == [1]


def test_rejected_loads_log_errors_and_report_unchanged_fact_table(
    spark, tmp_path, caplog
):
    rows = [make_raw_row("2005-12-01")] * 2 + [
        make_raw_row("2006-01-01", origin_airport_id=None)
    ]
    existing_flight = made_up.make_flight(7, date(2005, 12, 9))
    data_dir = made_up.write_tables(
        tmp_path, raw_flights=rows, fact_flight=[existing_flight]
    )
    assert fact_month_load(spark, data_dir).isEmpty()
    assert [row.key_xor for row in fact_forced_reload(spark, data_dir).collect()] == [7]
    rejection_log_levels = [
        record.levelname for record in caplog.records if "refused" in record.message
    ]
    assert rejection_log_levels == ["ERROR"] * 2


def test_upsert_rewrites_only_changed_months(warehouse, stage):
    staged_df = stage(
        make_raw_row("2006-01-01", 1),
        make_raw_row("2006-02-01", 2, arr_delay=None),
        *[make_raw_row("2006-02-01", 3)] * 2,
        make_raw_row("2006-02-01", 4),
        make_raw_row("2006-02-01", 4, tail_number="N2"),
        make_raw_row(None, 5),
    )
    upsert(
        warehouse,
        stage(
            make_raw_row("2006-01-01", 1),
            make_raw_row("2006-02-01", 2),
            make_raw_row("2006-02-01", 9),
        ),
    )
    january_files = warehouse.table("fact_flight").read([JANUARY]).inputFiles()

    actions = sorted(row.action for row in upsert(warehouse, staged_df).collect())
    assert actions == ["inserted", "unchanged", "updated"]
    assert warehouse.table("fact_flight").read([JANUARY]).inputFiles() == january_files

    version = warehouse.table("fact_flight").version
    assert {row.action for row in upsert(warehouse, staged_df).collect()} == {
        "unchanged"
    }
    assert warehouse.table("fact_flight").version == version
    assert read_stored_values(warehouse, "fact_flight", "flight_number") == [1, 2, 3, 9]
    assert read_stored_values(warehouse, "bad_rows", "failed_rule") == [
        *["conflicting versions"] * 2,
        "unparseable FlightDate",
    ]


def test_resumed_backfill_matches_uninterrupted_run(
    spark, warehouse, tmp_path, monkeypatch
):
    rows = [make_raw_row(f"2006-0{month}-01", month) for month in (1, 1, 2, 3)]
    rows += [make_raw_row("2006-01-02", tail_number="ELEVENCHARS")]
    rows += [make_raw_row("2006-03-02", dest_airport_id=""), make_raw_row(None)]
    lines_df = made_up.make_df(
        spark,
        "flight_csv_lines",
        made_up.make_file_lines("f", list(map(made_up.to_csv_line, rows))),
    )
    original_replace_months = Table.replace_months

    def fail_on_february(table, flights_df, months):
        if FEBRUARY in months:
            raise InterruptedError
        original_replace_months(table, flights_df, months)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_months", fail_on_february)
        backfill(warehouse, lines_df, months_per_commit=1)
    assert read_stored_values(warehouse, "fact_flight", "flight_number") == [1]

    raw_version = reopened(warehouse).table("raw_flights").version
    report_df = backfill(reopened(warehouse), lines_df)
    assert reopened(warehouse).table("raw_flights").version == raw_version
    report_df = report_df.select("month_start", "skipped_rows", "loaded_rows")
    assert set(report_df.collect()) == {
        (JANUARY, 3, 0),
        (FEBRUARY, 0, 1),
        (MARCH, 0, 1),
        (None, 0, 0),
    }
    baseline_warehouse = Warehouse(spark, tmp_path / "undisturbed")
    backfill(baseline_warehouse, lines_df)
    for name in ALL_TABLES:
        actual, expected = (
            collect_rows(store.read(name).drop("quarantine_id", "quarantined_at"))
            for store in (reopened(warehouse), baseline_warehouse)
        )
        assert_same_rows(actual, expected)


def test_statistics_cover_full_history_but_read_only_changed_months(warehouse, stage):
    def refresh_lifetime_stats() -> tuple:
        update_statistics(warehouse)
        airframe = warehouse.read("dim_airframe").filter("tail_number = 'N1'").first()
        tail_numbers = (
            warehouse.read("dim_carrier").filter("carrier_id = 1").first().tail_numbers
        )
        return airframe.total_flights, airframe.total_block_minutes, tail_numbers

    load(warehouse, stage(make_raw_row("2006-01-01")))
    assert refresh_lifetime_stats() == (1, 60, "N1")
    for file in warehouse.read("fact_flight").inputFiles():
        Path.from_uri(file).write_bytes(
            b"made-up damage, which any read of January would meet"
        )

    load(
        warehouse,
        stage(make_raw_row("2006-02-01"), make_raw_row("2006-02-02", tail_number="N2")),
        FEBRUARY,
    )
    assert refresh_lifetime_stats() == refresh_lifetime_stats() == (2, 120, "N1, N2")
    load(
        warehouse,
        stage(make_raw_row("2006-02-01", actual_elapsed_time="10.00")),
        FEBRUARY,
        force=True,
    )
    assert refresh_lifetime_stats() == (2, 70, "N1")


@pytest.mark.parametrize(
    ("job", "rules"), [(routing.route_rows, 2), (routing.quarantine_wheels_times, 1)]
)
def test_quarantine_skips_reruns_and_processes_new_batches_in_full(
    warehouse, stage, job, rules
):
    invalid_row = make_raw_row(number=2, tail_number="UNKNOW", wheels_on="2400")
    shifted_row = make_raw_row(dest=None, dest_city_name="BBB")
    batches = [
        [make_raw_row(), invalid_row],
        [invalid_row, make_raw_row()],
        [make_raw_row(), *[invalid_row] * 3],
        [shifted_row, invalid_row],
    ]
    quarantine_counts = [
        job(reopened(warehouse), stage(*rows)).count() for rows in batches
    ]
    assert quarantine_counts == [rules, 0, 3 * rules, rules]
    quarantined_rows = reopened(warehouse).read("bad_rows").collect()
    assert (
        len(quarantined_rows)
        == len({row.quarantine_id for row in quarantined_rows})
        == sum(quarantine_counts)
    )
    assert json.loads(quarantined_rows[0].row_data) == {
        name: text for name, text in invalid_row.items() if text
    }


def test_routing_accepts_valid_rows_and_does_not_reuse_ids_after_replay(
    spark, warehouse, stage
):
    repairable_row = make_raw_row(number=2, wheels_on="2400")
    existing_bad_row = {"quarantine_id": 70, "row_data": json.dumps(repairable_row)}
    warehouse.table("bad_rows").append(
        made_up.make_df(spark, "bad_rows", [existing_bad_row])
    )
    ids = [70]
    for flight_number in (3, 4):
        routing.replay_quarantine(reopened(warehouse))
        routing.route_rows(
            reopened(warehouse),
            stage(repairable_row, make_raw_row(number=flight_number)),
        )
        ids += read_stored_values(warehouse, "bad_rows", "quarantine_id")
    assert len(ids) == 3 and ids == sorted(set(ids))
    assert collect_rows(reopened(warehouse).read("accepted_flights")) == [
        plain.parse_row(make_raw_row(number=4))
    ]


def test_replay_deduplicates_flights_and_keeps_invalid_rows_quarantined(
    warehouse, stage
):
    repairable_row = make_raw_row(
        "unknown", mnth="2", day_of_month="3", wheels_off="2400", dest_airport_id="55"
    )
    routing.route_rows(
        warehouse, stage(repairable_row, make_raw_row(origin_airport_id="NA"))
    )
    outcomes = sorted(
        row.outcome for row in routing.replay_quarantine(warehouse).collect()
    )
    assert outcomes == ["repeat", "replayed", "unfit"]
    assert [
        row.outcome for row in routing.replay_quarantine(reopened(warehouse)).collect()
    ] == ["unfit"]
    expected = plain.parse_row(
        repairable_row | {"flight_date": "2006-02-03", "wheels_off": "0000"}
    )
    assert collect_rows(reopened(warehouse).read("fact_flight")) == [expected]
    assert read_stored_values(warehouse, "dim_airport", "airport_id") == [10, 55]


def test_airport_history_adds_versions_only_for_new_changes(warehouse, stage):
    january_df = stage(
        make_raw_row("2006-01-01"),
        *(make_raw_row(f"2006-01-0{day}", origin="NEW") for day in (2, 3)),
    )
    february_df = stage(make_raw_row("2006-02-01"))
    for staged_df, expected_count in (
        (january_df, 2),
        (january_df, 2),
        (february_df, 3),
        (january_df, 3),
    ):
        history_df = update_airport_history(reopened(warehouse), staged_df).filter(
            "airport_id = 10"
        )
        assert history_df.count() == expected_count
    assert sorted(
        history_df.select("version_no", "iata", "valid_to", "is_current").collect()
    ) == [
        (1, "AAA", date(2006, 1, 2), False),
        (2, "NEW", FEBRUARY, False),
        (3, "AAA", None, True),
    ]


def test_airport_history_inserts_late_arriving_changes_in_date_order(warehouse, stage):
    for day, code in (
        ("2006-01-01", "AAA"),
        ("2006-03-01", "NEW"),
        ("2006-02-01", "MID"),
    ):
        history_df = update_airport_history(
            reopened(warehouse), stage(make_raw_row(day, origin=code))
        )
    versions_df = history_df.filter("airport_id = 10").select(
        "version_no", "iata", "valid_to"
    )
    assert sorted(versions_df.collect()) == [
        (1, "AAA", FEBRUARY),
        (2, "MID", MARCH),
        (3, "NEW", None),
    ]


def test_clock_migration_preserves_rows_and_ids(warehouse, stage):
    build_early_fact(
        warehouse,
        stage(
            make_raw_row(),
            make_raw_row(),
            make_raw_row(wheels_off="930"),
            make_raw_row(None),
        ),
    )
    ids = read_stored_values(warehouse, EARLY_FACT, "row_id")
    for _ in range(2):
        migrate_clocks(reopened(warehouse))
    assert (
        read_stored_values(warehouse, EARLY_FACT, "row_id") == ids
        and len(set(ids)) == 3
    )
    assert not set(reopened(warehouse).read(EARLY_FACT).columns) & set(
        CLOCK_SOURCES.values()
    )
    (row_data,) = read_stored_values(warehouse, "bad_rows", "row_data")
    assert json.loads(row_data)["wheels_off"] == "930"


def test_migrated_rows_match_python_reference(spark, awkward_dir):
    migrated_rows = collect_rows(clock_time_migration(spark, awkward_dir))
    assert len({row.pop("row_id") for row in migrated_rows}) == len(migrated_rows)
    expected = []
    for row in filter(plain.is_staged, made_up.make_edge_case_tables()["raw_flights"]):
        parsed_row = plain.parse_row(row | {"tail_number": None})
        if plain.is_valid(parsed_row):
            parsed_row["tail_number"] = (row["tail_number"] or "").strip(" ") or None
            for name in ("dep_delay", "arr_delay"):
                parsed_row[name] = plain.to_bounded_int(
                    plain.parse_exact_decimal(row[name])
                )
            parse_failures = (
                row[source_col] and parsed_row[name] is None
                for name, source_col in CLOCK_SOURCES.items()
            )
            parsed_row["failed_clocks"] = sum(map(bool, parse_failures))
            expected.append({name: parsed_row[name] for name in migrated_rows[0]})
    assert_same_rows(migrated_rows, expected)


def test_refresh_summary_rewrites_only_recent_months(spark, warehouse):
    def make_flights_df(*days: date):
        rows = [made_up.make_flight(key, day) for key, day in enumerate(days)]
        return made_up.make_df(spark, "fact_flight", rows)

    initial_summary_df = rebuild_summary(
        warehouse, make_flights_df(JANUARY, FEBRUARY, MARCH)
    )
    warehouse.table("fact_flight").append(
        make_flights_df(JANUARY, JANUARY, FEBRUARY, date(2006, 2, 20))
    )
    for _ in range(2):
        summary_df = refresh_summary(warehouse, since=date(2006, 2, 15))
        assert sorted(
            summary_df.select("month_start", "flights", "refreshed").collect()
        ) == [
            (JANUARY, 1, False),
            (FEBRUARY, 2, True),
        ]
    assert len(set(summary_df.inputFiles()) & set(initial_summary_df.inputFiles())) == 1
