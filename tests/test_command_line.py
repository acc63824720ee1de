import pyarrow.parquet as pq

from airledger.__main__ import main
from airledger.catalog import QUERIES
from airledger.warehouse.store import Warehouse
from tests import made_up
from tests.made_up import make_raw_row


def test_list_prints_all_queries(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        QUERIES
    )


def test_load_upsert_and_query_end_to_end(spark, tmp_path, capsys):
    def write_csv(name: str, *rows: dict) -> str:
        (tmp_path / name).write_text("\n".join(map(made_up.to_csv_line, rows)))
        return str(tmp_path / name)

    warehouse_dir = str(tmp_path / "warehouse")
    out_dir = str(tmp_path / "out")
    (tmp_path / "ontime_2006_1_1.zip").write_bytes(
        made_up.zip_rows([make_raw_row(), make_raw_row(number=2)])
    )
    bad_date_row = make_raw_row("?", mnth="3", day_of_month="1")

    assert main(["load", warehouse_dir, str(tmp_path)]) == 0
    assert "2006-01 loaded, 2 flights added" in capsys.readouterr().out
    assert main(["load", warehouse_dir, str(tmp_path), "--month", "2006-02"]) == 1
    assert main(["load", warehouse_dir, str(tmp_path / "mistyped")]) == 1
    assert (
        main(
            [
                "backfill",
                warehouse_dir,
                write_csv("old.csv", make_raw_row("2005-01-01"), bad_date_row),
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "upsert",
                warehouse_dir,
                write_csv("fix.csv", make_raw_row(number=2, arr_delay="50.00")),
            ]
        )
        == 0
    )
    assert main(["replay", warehouse_dir]) == 0
    assert main(["query", "on_time_performance", warehouse_dir, "--out", out_dir]) == 0

    monthly_rows = pq.read_table(out_dir).to_pylist()
    rates = {
        f"{row['month_start']:%Y-%m}": row["on_time_arr_rate"] for row in monthly_rows
    }
    assert rates == {"2005-01": 1.0, "2006-01": 0.5, "2006-03": 1.0}

    sql = "SELECT iata, count(*) AS n FROM fact_flight JOIN dim_carrier USING (carrier_id)"
    assert (
        main(["sql", warehouse_dir, f"{sql} GROUP BY iata", "--out", f"{out_dir}-sql"])
        == 0
    )
    assert pq.read_table(f"{out_dir}-sql").to_pylist() == [{"iata": "Q1", "n": 4}]

    assert main(["enrich", warehouse_dir]) == 0
    assert (
        Warehouse(spark, warehouse_dir).read("dim_airframe").first().max_continuous_hops
        == 1
    )
    assert Warehouse(spark, warehouse_dir).read("dim_airport_history").count() == 2

    for _ in range(2):
        assert (
            main(
                [
                    "query",
                    "star_schema_export",
                    warehouse_dir,
                    f"target={out_dir}-reporting",
                ]
            )
            == 0
        )
    assert Warehouse(spark, f"{out_dir}-reporting").read("flight_export").count() == 4

    group_by_arg = "by=origin_iata,month_name"
    assert (
        main(
            [
                "query",
                "sliced_kpi_cards",
                warehouse_dir,
                group_by_arg,
                "--out",
                f"{out_dir}-cards",
            ]
        )
        == 0
    )
    cards = [
        tuple(row.values()) for row in pq.read_table(f"{out_dir}-cards").to_pylist()
    ]
    assert (2006, "AAA", "January", "flights", 2, 1, 1) in cards


def test_load_accepts_custom_archive_name_pattern(spark, tmp_path, capsys):
    (tmp_path / "Flights (2006-1).zip").write_bytes(made_up.zip_rows([make_raw_row()]))
    (tmp_path / "Flights (2006-2).zip").write_bytes(b"made-up damage")
    pattern = r"Flights \((\d+)-(\d+)\)\.zip"
    assert (
        main(["load", str(tmp_path / "warehouse"), str(tmp_path), "--pattern", pattern])
        == 1
    )
    assert capsys.readouterr().out.splitlines() == [
        "2006-01 loaded, 1 flights added",
        "2006-02 bad_archive, 0 flights added",
    ]
