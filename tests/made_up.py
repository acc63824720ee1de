"""Builders for small test tables. All flights, names and malformed values are synthetic."""

import io
import json
import random
import warnings
import zipfile
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from airledger.functions.measures import CAUSE_COLUMNS
from airledger.schemas import FACT_COLUMNS, RAW_COLUMNS, TABLES
from airledger.warehouse.staging import CLOCK_SOURCES, FLAGS, MEASURES
from tests import plain

NOON = datetime(2006, 8, 1, 12, tzinfo=UTC)

DATE_TEXTS = (
    *("2006-01-05", " 2006-01-05 ", "20060105", "1/5/2006", "01/05/2006", "2004-02-29"),
    *(
        "0001-01-01",
        "2006-02-30",
        "2005-02-29",
        "2006-13-01",
        "0000-01-01",
        "2006",
        "2006-1-5",
    ),
    *(
        "13/1/2006",
        "2006-01-05 00:00",
        "2006-01-05\n",
        "\t2006-01-05",
        "1/5/06",
        "٢٠٠٦-01-05",
    ),
    *("unknown", "", None),
)
NUMBER_TEXTS = (
    *(
        "15.00",
        "-5.00",
        "0.00",
        "-0.00",
        "1.00",
        "1",
        "007",
        " 7 ",
        "+7",
        "5.",
        ".5",
        "-.995",
    ),
    *(
        "-5.99",
        "5.996",
        "5.994",
        "12.75",
        "0.004",
        "9.995",
        "10.00",
        "255.99",
        "256.00",
        "-1.00",
    ),
    *(
        "32767.99",
        "32767.995",
        "-32768.99",
        "-32769",
        "40000.00",
        "2147483647",
        "2147483648",
    ),
    *(
        "-2147483648",
        "9" * 45,
        "0" * 45 + "5",
        "1." + "0" * 45,
        "1,204.00",
        "1e2",
        "1.2.3",
        ".",
    ),
    *(
        "1５.00",
        "1５1",
        "1e2.00",
        "1.5.00",
        ".00",
        "-.00",
        "/.00",
        "1 1",
        "1\x7f",
        "9" * 45 + ".00",
    ),
    *("-", "- 5", "5 .00", "\t5", "5\n", "５", "NA", "NaN", "5d", " ", "", None),
)
CLOCK_TEXTS = (
    *(
        "0000",
        "0922",
        "2359",
        "2400",
        "2401",
        "930",
        "0960",
        "09:30",
        " 0930",
        "0930\n",
        "09A0",
    ),
    *("+930", "", None),
)
TAIL_TEXTS = (
    "N1",
    "n1",
    "N1 ",
    " N1",
    "Ñ2",
    "   ",
    "UNKNOW",
    "unknow",
    "UNKNOW ",
    "",
    None,
)
CITY_TEXTS = (
    *(
        "Portvale, QA",
        "NEWPORT, QB",
        "Pört, QC",
        'Old "Field", QD',
        "Back\\slash, QE",
        "QF",
    ),
    *("😀, QG", "Trailing, QH  ", "x" * 255, "", None),
)

HEADER = {name: name.title().replace("_", "") for name in RAW_COLUMNS} | {
    "yr": "Year",
    "qtr": "Quarter",
    "mnth": "Month",
}


def make_flight(key: int, day: date = date(2005, 1, 1), **overrides) -> dict:
    """Build a `fact_flight` row."""
    defaults = {
        "carrier_id": 1,
        "origin_airport_id": 10,
        "dest_airport_id": 20,
        "cancelled": False,
    }
    return (
        dict.fromkeys(FACT_COLUMNS)
        | defaults
        | {"flight_key": key, "flight_date": day}
        | overrides
    )


def make_raw_row(day: str | None = "2006-01-05", number: int = 1, **overrides) -> dict:
    """Build a `raw_flights` row that loads cleanly unless `overrides` make it invalid."""
    defaults = {
        "yr": "2006",
        "flight_date": day,
        "dot_id_reporting_airline": "1",
        "iata_code_reporting_airline": "Q1",
        "tail_number": "N1",
        "flight_number_reporting_airline": str(number),
        "origin_airport_id": "10",
        "origin": "AAA",
        "origin_city_name": "Aville, QA",
        "dest_airport_id": "20",
        "dest": "BBB",
        "crs_dep_time": "0900",
        "arr_delay": "5.00",
        "actual_elapsed_time": "60.00",
        "cancelled": "0.00",
    }
    return dict.fromkeys(RAW_COLUMNS) | defaults | overrides


def to_csv_line(row: dict) -> str:
    def format_field(text):
        if text is None or text.replace(".", "").isalnum():
            return text or ""
        return (
            '"'
            + text.replace("\\", "\\\\").replace('"', '\\"').replace("\n", " ")
            + '"'
        )

    return "".join(f"{format_field(text)}," for text in row.values())


def make_file_lines(name: str, lines: list[str]) -> list[dict]:
    numbered = enumerate(lines, start=1)
    return [
        {"file_name": name, "line_no": number, "line_text": line}
        for number, line in numbered
    ]


def zip_members(
    *members: tuple[str, bytes | str], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", method
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def zip_rows(rows: list[dict], name: str = "flights.csv") -> bytes:
    return zip_members(
        (name, "\n".join(map(to_csv_line, [HEADER, *rows]))),
        ("readme.html", "2006,1,<p>"),
    )


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))


def make_df(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every table to `folder` as Parquet and return the path. Omitted tables are empty."""
    for name in TABLES:
        table = make_arrow_table(name, tables.get(name, []))
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=100)
    return str(folder)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build small tables with many ties, nulls, duplicates, gaps and extreme values."""
    rng = random.Random(seed)
    raw_rows = _edge_case_staging(rng)
    parsed = (plain.parse_row(row) for row in raw_rows if plain.is_staged(row))
    december_rows = [
        row
        for row in parsed
        if plain.is_valid(row) and row["flight_date"] < date(2006, 1, 1)
    ]
    flights = [
        *_edge_case_flights(rng),
        *december_rows[:8],
        *(row | {"arr_delay": 999} for row in december_rows[8:12]),
        december_rows[12] | {"flight_date": date(2005, 6, 1)},
    ]
    lines = _edge_case_lines(raw_rows)
    return {
        "fact_flight": flights,
        "raw_flights": raw_rows,
        "flight_csv_lines": lines,
        "flight_archives": _edge_case_archives(raw_rows),
        "bad_rows": _edge_case_quarantine(raw_rows),
        **_edge_case_dimensions(),
    }


_AIRPORTS = (10, 20, 30, 40, 61234, 61234, 61234)
_SEQ_IDS = ("6123401", "06123401", "77", "-123456", "x", "")


def _edge_case_flights(rng: random.Random) -> list[dict]:
    starts = "2003-11-29 2003-12-30 2004-03-01 2004-11-29 2005-01-01 2005-07-04".split()
    days = [
        date.fromisoformat(day) + timedelta(offset)
        for day in starts
        for offset in (0, 1, 2, 4)
    ]
    delays = (None, -32768, -11, -10, 0, 10, 11, 14, 15, 15, 20, 60, 60, 32767)
    minutes_of_day = (None, 0, 300, 300, 420, 600, 601, 780, 900, 1200, 1439)
    rows = [
        make_flight(
            rng.getrandbits(64) - 2**63,
            rng.choice(days),
            carrier_id=rng.choice((1, 1, 1, 2, 3, 4, 5, 99)),
            origin_airport_id=rng.choice(_AIRPORTS),
            dest_airport_id=rng.choice(_AIRPORTS),
            tail_number=rng.choice(
                ("HOT", "HOT", "HOT", "N1", "n1", "N1 ", "", "Ñ2", "😀", None)
            ),
            **{name: rng.choice(minutes_of_day) for name in CLOCK_SOURCES},
            **{
                name: rng.choice(delays)
                for name in MEASURES
                if name not in CAUSE_COLUMNS
            },
            **{
                name: rng.choice((None, None, 0, 0, 5, 10, 15, -5))
                for name in CAUSE_COLUMNS
            },
            **{
                name: rng.choice((None, True, False, False, False, False))
                for name in FLAGS
            },
        )
        | {"div_airport_landings": rng.choice((None, 0, 1, 2, 5, 9))}
        for _ in range(1200)
    ]
    return [
        *rows,
        make_flight(
            1, carrier_id=6, origin_airport_id=50, dest_airport_id=60, cancelled=True
        ),
        make_flight(2, carrier_id=7, origin_airport_id=70, tail_number="ONCE"),
    ]


def _edge_case_staging(rng: random.Random) -> list[dict]:
    def make_random_row(day: str | None, number: int) -> dict:
        overrides = {name: rng.choice(NUMBER_TEXTS) for name in (*MEASURES, *FLAGS)}
        overrides |= {name: rng.choice(CLOCK_TEXTS) for name in CLOCK_SOURCES.values()}
        for side in ("origin", "dest"):
            airport = rng.choice(("10", " 20", "+020", "61234", "61234", "77", "88"))
            overrides |= {
                f"{side}_airport_id": airport,
                f"{side}_airport_seq_id": rng.choice(_SEQ_IDS),
                f"{side}_city_market_id": rng.choice(("1", "01", None)),
                side: rng.choice(("AAA", "aaa", "TOOLONG", "", None)),
                f"{side}_city_name": rng.choice(CITY_TEXTS),
                f"{side}_state_fips": rng.choice(
                    ("9", "10", "99999" if airport == "88" else None)
                ),
                f"{side}_state_name": rng.choice(("Qa", "Q" * 40, None)),
            }
        return make_raw_row(
            day,
            number,
            dot_id_reporting_airline=rng.choice(("1", "001", "2", "8", "41", "42")),
            iata_code_reporting_airline=rng.choice(("Q1", "q1", "Q2", "", None)),
            tail_number=rng.choice(TAIL_TEXTS),
            cancellation_code=rng.choice(("A", "", None)),
            **overrides,
        )

    def make_diversion_fields(n: int) -> dict:
        prefix = f"div{1 + n % 5}"
        return {
            "div5_airport_id": "10",
            f"{prefix}_airport": ("CCC", "ccc", "")[n % 3],
            f"{prefix}_airport_id": ("30", " 030", "40", "x", "", None, "30")[n % 7],
            f"{prefix}_total_gtime": NUMBER_TEXTS[n],
            f"{prefix}_wheels_off": ("0900", "")[n % 2],
            f"{prefix}_tail_num": TAIL_TEXTS[n % len(TAIL_TEXTS)],
        }

    months = ("2005-12", "2006-01", "2006-03")
    rows = [
        make_random_row(f"{month}-0{1 + n % 3}", n)
        for month in months
        for n in range(40)
    ]
    march_rows = rows[-40:]
    return [
        *rows,
        *march_rows[:5],
        *[march_rows[5]] * 30,
        *(row | {"arr_delay": "777.00"} for row in march_rows[3:9]),
        *(row | {"tail_number": "ELEVENCHARS"} for row in march_rows[9:11]),
        # Key collision: two different flights produce the same key string, and so the same key.
        make_raw_row("2006-03-09", 10, origin_airport_id="20", crs_dep_time=None),
        make_raw_row(
            "2006-03-09", flight_number_reporting_airline=None, crs_dep_time="20"
        ),
        *(
            make_random_row(text, 500 + n)
            for n, text in enumerate(DATE_TEXTS)
            if text != "0001-01-01"
        ),
        *(
            make_raw_row("2006-05-01", n, dest_airport_id=text)
            for n, text in enumerate(NUMBER_TEXTS)
        ),
        make_raw_row(
            "2006-05-02",
            dot_id_reporting_airline="43",
            iata_code_reporting_airline=None,
        ),
        make_raw_row("2006-05-03", dot_id_reporting_airline="1.00"),
        *(
            make_raw_row(
                "2006-05-07",
                n,
                cancelled="1.00",
                cancellation_code="ABCDa "[n % 6],
                **make_diversion_fields(n),
            )
            for n in range(len(NUMBER_TEXTS))
        ),
        make_raw_row("2006-05-04", yr=" "),
        make_raw_row("2006-05-05", yr=""),
        make_raw_row("2006-05-06", yr="YEAR  "),
        dict.fromkeys(RAW_COLUMNS) | {"yr": "(3 rows selected)"},
        dict.fromkeys(RAW_COLUMNS),
        HEADER,
    ]


def _edge_case_lines(raw_rows: list[dict]) -> list[dict]:
    header = to_csv_line(HEADER)
    rows = [to_csv_line(row) for row in raw_rows]
    drifted_header = header.replace(
        "DepDelay,DepDelayMinutes", "DepDelayMinutes,dep_DELAY"
    )
    drifted_header = drifted_header.replace("TaxiIn", "Taxi") + "More,,__"
    files = {
        "a.csv": [header, *rows[:100], "", header],
        "B.csv": [f"{line}\r" for line in (header, *rows[100:])],
        "corrected.csv": [
            to_csv_line(row | {"distance": "1.00"}) for row in raw_rows[45:50]
        ],
        "cr_only.csv": ["\r".join([header, *rows, *rows]) + "\r"],
        "cr_only_headless.csv": ["\r".join(rows[60:] * 3)],
        "drifted.csv": [drifted_header, rows[70] + ",,", rows[71][:-1]],
        "mixed.csv": [rows[72] + "\r", ",".join(rows[73].split(",")[:7]), "\r", header],
        "renamed_only.csv": [header.replace("Year", '"year "', 1)],
        "long.csv": [
            to_csv_line(
                make_raw_row(
                    "2006-07-01", origin_city_name="é, " * 9000, distance="3.00"
                )
            )
        ],
    }
    return [
        line for name, lines in files.items() for line in make_file_lines(name, lines)
    ]


def _edge_case_archives(raw_rows: list[dict]) -> list[dict]:
    january_zip = zip_rows(raw_rows[40:60])
    uncompressed_zip = zip_members(("a.csv", "0123456789"), method=zipfile.ZIP_STORED)
    archives = {
        "ontime_2005_12_1.zip": zip_rows(raw_rows[:40]),
        "ontime_2006_1_2.zip": january_zip,
        "ontime_2006_1_3.zip": zip_rows(
            [*raw_rows[60:80], make_raw_row("2006-02-02")], "../_more/x*.csv"
        ),
        "ontime_2006_1_4.zip": zip_members(),
        "ontime_2006_3_5.zip": zip_rows(raw_rows[80:140]),
        "ontime_2006_4_6.zip": january_zip[: len(january_zip) // 2],
        "ontime_2006_4_7.zip": zip_rows(
            [make_raw_row("2006-04-01", tail_number="NEVER")]
        ),
        "ontime_2006_5_8.zip": zip_rows([make_raw_row(None, tail_number="UNDATED")]),
        "ontime_2006_6_9.zip": b"",
        "ontime_2006_10_10.zip": zip_members(("readme.html", "")),
        "ontime_2006_13_11.zip": january_zip,
        "_odd name/%41:é.zip": zip_members(
            ("d/", ""), ("d/x", "old"), ("d/x", "new\r\n"), ("d", "")
        ),
        "..": zip_members(("only/", "")),
        "bad_checksum.zip": uncompressed_zip.replace(b"0123456789", b"0123456780"),
        "long_name.zip": zip_members(
            ("é" * 120 + ".csv", "a"), ("è" + "é" * 119 + ".csv", "b")
        ),
        "headless.zip": january_zip[40:],
    }
    return [
        {"archive_name": name, "fetched_at": NOON, "zip_bytes": content}
        for name, content in archives.items()
    ]


def _edge_case_quarantine(raw_rows: list[dict]) -> list[dict]:
    def to_json(row: dict) -> str:
        return json.dumps(
            {name: text for name, text in row.items() if text is not None}
        )

    valid_json = to_json(make_raw_row("2006-02-01"))
    payloads = [
        *map(to_json, raw_rows[:16] + raw_rows[100:]),
        to_json(
            make_raw_row(
                "unknown", yr="2006", mnth=" 2", day_of_month="03", wheels_off="2400"
            )
        ),
        to_json(make_raw_row(None, yr="2006", mnth="2", day_of_month="30")),
        to_json(
            make_raw_row("2006-02-04", yr="Year", wheels_on="2400", crs_arr_time="2400")
        ),
        to_json(
            make_raw_row("2006-02-05", extra="ignored")
            | {"dot_id_reporting_airline": 1}
        ),
        *(
            valid_json[:-1],
            f"{valid_json} x",
            f"{valid_json},{valid_json}",
            f"[{valid_json}]",
            valid_json.replace('"', "'"),
        ),
        *("{}", " {} ", "null", "5", '"text"', ""),
    ]
    return [
        {
            "quarantine_id": 1000 - 3 * i,
            "source_table": "raw_flights",
            "failed_rule": "missing key",
            "row_data": payload,
            "quarantined_at": NOON,
        }
        for i, payload in enumerate(payloads)
    ]


def _edge_case_dimensions() -> dict[str, list[dict]]:
    def make_rows(name: str, *values: tuple) -> list[dict]:
        return [dict(zip(TABLES[name].names, row)) for row in values]

    old_date = date(2001, 1, 1)
    stale_stats = (old_date, old_date, 1, 1, 1, Decimal(1), 1, Decimal(1))
    return {
        "dim_date": make_rows(
            "dim_date",
            (date(2005, 1, 1), 2005, 1, 53, 1, 1, "Saturday", "January", True, True),
            (date(2005, 12, 2), 1999, 9, 9, 9, 9, "Stale", "Stale", True, False),
        ),
        "dim_carrier": make_rows(
            "dim_carrier",
            (1, "Q1", "One", "Q2", date(2003, 1, 1), "OLD", 1),
            (2, "Q2", "Two", "Q3", date(2004, 1, 1), None, None),
            (3, "Q2", "Two again", "Q1", None, None, None),
            (4, "Q3", "Three", "Q2", date(2005, 1, 1), None, None),
            (5, "Q3", "Three too", "Q3", date(2005, 1, 1), None, None),
            (6, "Q6", "Six", "Q6", date(2005, 1, 1), "KEPT", 9),
            (9, "", "Nine", None, old_date, None, None),
        ),
        "carrier_reference": make_rows(
            "carrier_reference",
            (1, "Q1", "One", "Q2", date(2003, 1, 1)),
            (2, "Q2", "TWO", None, None),
            (9, "", "Nine", None, old_date),
            (8, "Q8", "Eight", None, None),
        ),
        "dim_airport": make_rows(
            "dim_airport",
            (10, None, None, "AAA", "Aville, QA", None, 1, None, "Qa"),
            (20, 2001, 5, None, None, 1, None, "QB", None),
            (30, None, None, "CCC", "Cville, QA", None, 1, None, "qa"),
            (61234, None, None, "HUB", "Portvale, QA", None, 1, None, "Qa"),
            (90, None, None, None, None, None, None, None, None),
        ),
        "dim_airframe": make_rows(
            "dim_airframe",
            *((tail, *stale_stats) for tail in ("IDLE", "ONCE", "HOT")),
            *((tail,) for tail in ("N1", "N1 ", "")),
        ),
        "airport_utc_offsets": make_rows(
            "airport_utc_offsets",
            (10, old_date, -300),
            (10, date(2004, 11, 30), -240),
            (20, date(2004, 1, 1), 600),
            (61234, old_date, -660),
        ),
        "holiday_calendar": make_rows(
            "holiday_calendar",
            (date(2005, 7, 4), "Summer day"),
            (date(2005, 7, 4), None),
            (date(2005, 12, 2), "Winter day"),
        ),
    }
