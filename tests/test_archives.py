"""Test archive extraction and the monthly load against pure-Python reference implementations."""

import hashlib
import re
import zipfile
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airledger.errors import BadArchiveError
from airledger.plans.loads import archive_extract, landing_load, monthly_warehouse_load
from airledger.sources.archives import extract_archives, list_archives, save_downloads
from airledger.sources.tables import read_table
from airledger.warehouse.monthly import load_all_archives, load_archives
from airledger.warehouse.store import STAGING_VIEW
from tests import made_up, plain
from tests.compare import assert_same_rows, collect_rows

DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse_month(name: str) -> date | None:
    match = re.fullmatch(r"ontime_(\d{4})_([1-9]|1[012])_\d+\.zip", name)
    return match and date(int(match[1]), int(match[2]), 1)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_listing_matches_zipfile(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for archive in table(data_dir, "flight_archives"):
        members = plain.read_zip_members(archive["zip_bytes"])
        status = "ok" if members else "unreadable" if members is None else "empty"
        expected += [
            {
                "archive_name": archive["archive_name"],
                "member_name": name,
                "month_start": parse_month(archive["archive_name"]),
                "status": status,
                "member_bytes": len(content) if members else None,
                "member_sha256": (
                    hashlib.sha256(content).hexdigest() if members else None
                ),
            }
            for name, content in (members or {"": b""}).items()
        ]
    assert_same_rows(collect_rows(archive_extract(spark, data_dir)), expected)


def test_extracted_files_match_listed_checksums_on_every_run(
    spark, awkward_dir, tmp_path
):
    download_dir = str(tmp_path / "down loads")
    output_dir = tmp_path / "out" / "extracted"
    save_downloads(read_table(spark, awkward_dir, "flight_archives"), download_dir)
    for _ in range(2):
        listing_df = extract_archives(
            list_archives(spark, download_dir), download_dir, str(output_dir)
        )
        members = listing_df.filter("status = 'ok'").collect()
        checksums = {
            Path(row.member_path.removeprefix("file:")): row.member_sha256
            for row in members
        }
        output_files = [path for path in output_dir.parent.rglob("*") if path.is_file()]
        assert {
            path: hashlib.sha256(path.read_bytes()).hexdigest() for path in output_files
        } == checksums
        assert len(list(output_dir.iterdir())) == len(
            {row.archive_name for row in members}
        )


@pytest.mark.parametrize(
    "method", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_STORED]
)
def test_corrupt_archives_are_reported_without_failing_the_job(spark, tmp_path, method):
    valid_zip = made_up.zip_members(
        ("a.csv", "made-up text " * 9), ("b.csv", "more"), method=method
    )
    corrupt_zips = {
        f"{offset}.zip": valid_zip[:offset]
        + bytes([valid_zip[offset] ^ 0xFF])
        + valid_zip[offset + 1 :]
        for offset in range(len(valid_zip))
    }
    for name, content in corrupt_zips.items():
        (tmp_path / name).write_bytes(content)
    archives_df = list_archives(spark, str(tmp_path))
    listing = extract_archives(
        archives_df, str(tmp_path), str(tmp_path / "out")
    ).collect()
    assert {row.archive_name: row.status == "unreadable" for row in listing} == {
        name: plain.read_zip_members(content) is None
        for name, content in corrupt_zips.items()
    }


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_landing_load_matches_python_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    raw_rows = (
        plain.parse_raw_line(line["line_text"])
        for line in table(data_dir, "flight_csv_lines")
    )
    assert_same_rows(
        collect_rows(landing_load(spark, data_dir)),
        list(filter(plain.is_staged, raw_rows)),
    )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_monthly_load_matches_python_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)

    def read_keys(name: str) -> set:
        return {next(iter(row.values())) for row in table(data_dir, name)}

    dim_keys = {
        "dates_added": read_keys("dim_date"),
        "carriers_added": read_keys("dim_carrier"),
        "airports_added": read_keys("dim_airport"),
        "airframes_added": read_keys("dim_airframe"),
    }
    loaded_months = {
        row["flight_date"].replace(day=1) for row in table(data_dir, "fact_flight")
    }
    archives = table(data_dir, "flight_archives")
    expected = []
    for month in sorted(
        {parse_month(archive["archive_name"]) for archive in archives} - {None}
    ):
        month_archives = (
            archive
            for archive in archives
            if parse_month(archive["archive_name"]) == month
        )
        extracted = [
            plain.read_zip_members(archive["zip_bytes"]) for archive in month_archives
        ]
        report = {"month_start": month, "status": "bad_archive", "staged_rows": 0}
        report |= dict.fromkeys([*dim_keys, "flights_added"], 0)
        expected.append(report)
        if None in extracted:
            continue
        csv_files = (
            data
            for members in extracted
            for name, data in members.items()
            if name.endswith(".csv")
        )
        raw_rows = (
            plain.parse_raw_line(line)
            for data in csv_files
            for line in data.decode().split("\n")
        )
        rows = [plain.parse_row(row) for row in raw_rows if plain.is_staged(row)]
        dates = sorted(row["flight_date"] for row in rows if row["flight_date"])
        day_offsets = range((dates[-1] - dates[0]).days + 1) if dates else ()
        incoming_keys = (
            {dates[0] + timedelta(offset) for offset in day_offsets},
            {row["carrier_id"] for row in rows} | read_keys("carrier_reference"),
            {row[f"{side}_airport_id"] for row in rows for side in ("origin", "dest")},
            {row["tail_number"] for row in rows},
        )
        for (name, existing), incoming in zip(dim_keys.items(), incoming_keys):
            report[name] = len(incoming - existing - {None})
            existing |= incoming
        dated_rows = (row for row in rows if row["flight_date"])
        batch = [
            row for row in dated_rows if row["flight_date"].replace(day=1) == month
        ]
        has_unique_keys = len({row["flight_key"] for row in batch}) == len(batch)
        is_valid_batch = has_unique_keys and all(map(plain.is_valid, batch))
        status = (
            "skipped"
            if month in loaded_months
            else "loaded" if is_valid_batch else "failed"
        )
        report |= {"status": status if batch else "no_rows", "staged_rows": len(rows)}
        report["flights_added"] = len(batch) if report["status"] == "loaded" else 0
    assert_same_rows(collect_rows(monthly_warehouse_load(spark, data_dir)), expected)


def test_monthly_load_end_to_end(spark, warehouse, tmp_path):
    def write_archive(*rows: dict) -> None:
        (tmp_path / "ontime_2006_1_1.zip").write_bytes(made_up.zip_rows(list(rows)))

    def load(force: bool = False):
        return load_archives(warehouse, str(tmp_path), 2006, 1, force)

    write_archive(
        made_up.make_raw_row(number=1), made_up.make_raw_row(number=2, tail_number="N2")
    )
    assert (load().status, load().status) == ("loaded", "skipped")
    assert (
        warehouse.read("dim_carrier").filter("carrier_id = 1").first().tail_numbers
        == "N1, N2"
    )

    write_archive(made_up.make_raw_row(number=3, actual_elapsed_time="75.00"))
    assert load(force=True).flights_added == spark.table(STAGING_VIEW).count() == 1
    assert (
        warehouse.read("dim_carrier").filter("carrier_id = 1").first().tail_numbers
        == "N1"
    )
    airframes_df = warehouse.read("dim_airframe").select(
        "tail_number", "total_block_minutes"
    )
    assert dict(airframes_df.collect()) == {"N1": 75, "N2": 60}

    (tmp_path / "ontime_2006_1_2.zip").write_bytes(b"made-up damage")
    with pytest.raises(BadArchiveError, match="ontime_2006_1_2.zip"):
        load(force=True)
    assert [row.flight_number for row in warehouse.read("fact_flight").collect()] == [3]


def test_skip_early_does_not_open_archives_for_loaded_months(warehouse, tmp_path):
    (tmp_path / "ontime_2006_1_1.zip").write_bytes(
        made_up.zip_rows([made_up.make_raw_row()])
    )
    load_archives(warehouse, str(tmp_path), 2006, 1, skip_early=True)
    (tmp_path / "ontime_2006_1_2.zip").write_bytes(b"made-up damage")
    (tmp_path / "ontime_2006_2_1.zip").write_bytes(
        made_up.zip_rows([made_up.make_raw_row("2006-02-01")])
    )
    reports = load_all_archives(warehouse, str(tmp_path), skip_early=True)
    assert [(report.status, report.staged_rows) for report in reports] == [
        ("skipped", 0),
        ("loaded", 1),
    ]


def test_archive_positions_balance_partitions_by_size(spark, tmp_path):
    for index, size in enumerate([1000] * 4 + [10] * 400):
        (tmp_path / f"ontime_2006_1_{index}.zip").write_bytes(b"x" * size)
    bytes_per_partition = Counter()
    for archive in list_archives(spark, str(tmp_path)).collect():
        bytes_per_partition[int(archive.position * 4)] += archive.size
    assert list(bytes_per_partition.values()) == pytest.approx([2000] * 4, abs=1200)
