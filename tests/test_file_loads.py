"""Test loads with per-file validation, using synthetic files with injected errors."""

from collections import defaultdict
from datetime import date
from functools import reduce
from operator import xor

import pyarrow.parquet as pq
import pytest

from airledger.__main__ import main
from airledger.plans import audits, loads
from airledger.schemas import RAW_COLUMNS
from airledger.sources.csv_lines import read_numbered_lines, save_lines
from airledger.streaming import stream_fact_ingest
from airledger.warehouse.file_loads import load_files_strict, ingest_archives
from airledger.warehouse.staging import CLOCK_SOURCES, REQUIRED_COLUMNS, SOURCE_COLUMNS
from airledger.warehouse.store import Warehouse
from tests import made_up, plain
from tests.made_up import HEADER, to_csv_line, make_file_lines, make_raw_row

DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


def read_lines_by_file(data_dir: str) -> dict[str, list[tuple[int, str]]]:
    files = defaultdict(list)
    for row in pq.read_table(f"{data_dir}/flight_csv_lines.parquet").to_pylist():
        files[row["file_name"]].append((row["line_no"], row["line_text"]))
    return {name: sorted(lines) for name, lines in sorted(files.items())}


def expected_verdict(lines: list[str]) -> str:
    expected_cols = [name.lower() for name in HEADER.values()]
    rows = [
        (plain.parse_raw_line(line), plain.split_fields(line.removesuffix("\r")))
        for line in lines
    ]
    headers = [
        fields
        for row, fields in rows
        if (row["yr"] or "").rstrip(" ").lower() == "year"
    ]
    header_cols = (
        (i, name.lower().replace("_", ""))
        for header in headers
        for i, name in enumerate(header)
    )
    if any("\r" in line[:-1] for line in lines):
        return "bad_terminator"
    if any(
        name in expected_cols and expected_cols.index(name) != i
        for i, name in header_cols
    ):
        return "shifted"
    field_counts = {len(fields) for row, fields in rows if plain.is_staged(row)}
    return "ragged" if len(field_counts) > 1 else "accepted"


def find_invalid_columns(row: dict) -> list[str]:
    parsed_row = plain.parse_row(row)
    invalid_cols = {
        source_col
        for name, source_col in SOURCE_COLUMNS.items()
        if name not in (*CLOCK_SOURCES, "tail_number")
        and parsed_row[name] is None
        and (row[source_col] or name in REQUIRED_COLUMNS)
    }
    invalid_cols |= {"tail_number"} if len(row["tail_number"] or "") > 10 else set()
    return sorted(invalid_cols, key=RAW_COLUMNS.index)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_drift_checked_load_matches_python_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    existing_keys = set(
        pq.read_table(f"{data_dir}/fact_flight.parquet")["flight_key"].to_pylist()
    )
    file_stats, last_file_by_key = {}, {}
    for name, numbered_lines in read_lines_by_file(data_dir).items():
        lines = [line for _, line in numbered_lines]
        staged = [
            plain.parse_row(raw)
            for raw in map(plain.parse_raw_line, lines)
            if plain.is_staged(raw)
        ]
        accepted = staged if expected_verdict(lines) == "accepted" else []
        file_stats[name] = (
            expected_verdict(lines),
            len(staged),
            sum(not plain.is_valid(row) for row in accepted),
        )
        last_file_by_key |= {
            row["flight_key"]: name for row in accepted if plain.is_valid(row)
        }
    new_keys = defaultdict(list)
    for key in last_file_by_key.keys() - existing_keys:
        new_keys[last_file_by_key[key]].append(key)
    expected = [
        (name, *file_stats[name], len(new_keys[name]), reduce(xor, new_keys[name], 0))
        for name in file_stats
    ]
    assert sorted(loads.drift_checked_load(spark, data_dir).collect()) == expected


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_strict_load_matches_python_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for name, lines in read_lines_by_file(data_dir).items():
        rows = [
            (line_no, row)
            for line_no, line in lines
            if plain.is_staged(row := plain.parse_raw_line(line))
        ]
        errors = [
            (line_no, field, row[field] or None)
            for line_no, row in rows
            for field in find_invalid_columns(row)
        ]
        keys = [plain.parse_row(row)["flight_key"] for _, row in rows if not errors]
        status = "refused" if errors else "loaded" if rows else "no_rows"
        first_error = [*errors, [None] * 3][0]
        load_stats = (len(keys), reduce(xor, keys, 0))
        expected.append(
            (name, status, len(rows), len(errors), *first_error, *load_stats)
        )
    assert sorted(loads.strict_file_load(spark, data_dir).collect()) == expected


def test_file_with_shifted_columns_is_reported_and_not_loaded(spark, tmp_path, caplog):
    swapped_header = HEADER | {"origin": "Dest", "dest": "Origin"}
    files = {
        "good.csv": [
            HEADER,
            make_raw_row(),
            make_raw_row(arr_delay="9.00"),
            make_raw_row("bad"),
        ],
        "shifted.csv": [swapped_header, make_raw_row(number=2, origin_airport_id="77")],
    }
    (tmp_path / "in").mkdir()
    for name, rows in files.items():
        (tmp_path / "in" / name).write_text("\n".join(map(to_csv_line, rows)))
    for _ in range(2):
        assert (
            main(["load-files", str(tmp_path / "warehouse"), str(tmp_path / "in")]) == 1
        )
    assert "shifted.csv is held back: shifted" in caplog.text
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    assert [row.arr_delay for row in warehouse.read("fact_flight").collect()] == [9]
    assert {row.airport_id for row in warehouse.read("dim_airport").collect()} == {
        10,
        20,
    }
    assert (
        warehouse.read("bad_rows").count()
        == warehouse.read("dim_airframe").first()[3]
        == 1
    )


def test_strict_load_rejects_entire_invalid_file_and_is_idempotent(
    spark, warehouse, caplog
):
    bad_rows = [
        make_raw_row(number=3),
        make_raw_row(number=4, distance="40000.00", arr_delay="NA"),
    ]
    good_rows = [
        make_raw_row(tail_number="UNKNOW", wheels_on="2400", taxi_in="12.75")
    ] * 2
    lines = make_file_lines("bad", [*map(to_csv_line, bad_rows)]) + make_file_lines(
        "good", [*map(to_csv_line, good_rows)]
    )
    for _ in range(2):
        report_df = load_files_strict(
            warehouse, made_up.make_df(spark, "flight_csv_lines", lines)
        )
        assert sorted(report_df.collect()) == [
            ("bad", "refused", 2, 2, 2, "arr_delay", "NA", 0, 0),
            ("good", "loaded", 2, 0, None, None, None, 2, 0),
        ]
    assert "bad is refused: line 2 has arr_delay 'NA'" in caplog.text


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, request):
    lines = make_file_lines(
        "a b+c%41/_d.csv", [f"line {n}\r" * (n % 3) for n in range(700)]
    )
    save_lines(made_up.make_df(spark, "flight_csv_lines", lines[::-1]), str(tmp_path))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes"))
    actual = read_numbered_lines(spark, str(tmp_path)).collect()
    assert sorted(actual) == [tuple(line.values()) for line in lines]


def test_ingestion_reports_all_archives_and_feeds_audits_and_streaming(
    spark, warehouse, tmp_path
):
    csv_line = to_csv_line(make_raw_row())
    members = [
        ("a.csv", "replaced"),
        ("a.csv", f"\ufeffx\r\n\n{csv_line}\n"),
        ("b.CSV", "no"),
    ]
    archives = {
        "notes.zip": b"",
        "ontime_2005_1_1.zip": b"made-up damage",
        "ontime_2006_1_1.zip": made_up.zip_members(*members, ("d/c.csv", "last")),
        "ontime_2006_1_2.zip": made_up.zip_members(("a.csv", "")),
        "ontime_2006_1_3.zip": made_up.zip_members(
            ("a.csv", csv_line), ("z", "intact"), method=0
        ).replace(b"intact", b"broken"),
    }
    expected = [
        ("notes.zip", "", 0, "ignored", None),
        ("ontime_2005_1_1.zip", "", 0, "skipped", None),
        ("ontime_2006_1_1.zip", "a.csv", 1, "ok", "\ufeffx\r"),
        ("ontime_2006_1_1.zip", "a.csv", 2, "ok", ""),
        ("ontime_2006_1_1.zip", "a.csv", 3, "ok", csv_line),
        ("ontime_2006_1_1.zip", "d/c.csv", 1, "ok", "last"),
        ("ontime_2006_1_2.zip", "", 0, "empty", None),
        ("ontime_2006_1_3.zip", "", 0, "unreadable", None),
    ]
    archive_rows = [
        {"archive_name": name, "zip_bytes": data} for name, data in archives.items()
    ]
    flights = [made_up.make_flight(1, date(2005, 1, 9))]
    data_dir = made_up.write_tables(
        tmp_path, flight_archives=archive_rows, fact_flight=flights
    )
    assert sorted(loads.new_archive_intake(spark, data_dir).collect()) == expected

    for name, content in archives.items():
        (tmp_path / name).write_bytes(content)
    for status in ("ok", "stored"):
        ingested_df = ingest_archives(warehouse, str(tmp_path))
        assert (
            ingested_df.filter("archive_name = 'ontime_2006_1_1.zip'").first().status
            == status
        )
    audit_df = audits.line_ending_diagnosis(spark, warehouse.path).select(
        "file_name", "line_count"
    )
    assert sorted(audit_df.collect()) == [
        ("ontime_2006_1_1.zip/a.csv", 3),
        ("ontime_2006_1_1.zip/d/c.csv", 1),
    ]
    assert [
        row.line_no for row in stream_fact_ingest(spark, warehouse.path).collect()
    ] == [3]
