import random
from datetime import date

import pytest

from airledger.functions import parsing
from airledger.schemas import RAW_COLUMNS, STRING, columns
from airledger.session import create_local_df
from airledger.sources.csv_lines import all_fields, field_count, read_lines, split_lines
from airledger.warehouse.staging import staged_rows, parse_staged_rows
from tests import made_up, plain
from tests.compare import assert_same_rows, collect_rows


def random_texts(alphabet: str, max_length: int, count: int = 2000) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(count)
    ]


NUMBERS = [*made_up.NUMBER_TEXTS, *random_texts("00995123.. +-e", 8)]
PARSERS = {
    "date": (
        parsing.parse_date,
        plain.day,
        [*made_up.DATE_TEXTS, *random_texts("00112/", 9)],
    ),
    "integer": (parsing.parse_integer, plain.parse_integer, NUMBERS),
    "measure": (parsing.parse_measure, plain.parse_measure, NUMBERS),
    "unrounded": (
        parsing.parse_unrounded_measure,
        lambda text: plain.to_bounded_int(plain.parse_exact_decimal(text)),
        NUMBERS,
    ),
    "flag": (parsing.parse_flag, plain.parse_flag, NUMBERS),
    "clock": (
        parsing.parse_hhmm,
        plain.parse_clock,
        [*made_up.CLOCK_TEXTS, *(f"{number:04}" for number in range(2600))],
    ),
}


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize("kind", PARSERS)
def test_parser_matches_python_reference(spark, any_ansi_mode, kind):
    parser, reference_parser, inputs = PARSERS[kind]
    df = create_local_df(spark, [[text] for text in inputs], columns(text=STRING))
    parsed_rows = collect_rows(df.selectExpr("text", f"{parser('text')} AS value"))
    assert {row["text"]: row["value"] for row in parsed_rows} == {
        text: reference_parser(text) for text in inputs
    }


def test_flight_key_is_sha256_suffix(spark):
    key_fields = {"dot_id_reporting_airline": "19805", "origin_airport_id": "12478"}
    rows = [
        made_up.make_raw_row("2002-03-01", **key_fields),
        made_up.make_raw_row("3/4/2002", **key_fields),
    ]
    keys_df = parse_staged_rows(
        made_up.make_df(spark, "raw_flights", rows), "flight_date", "flight_key"
    )
    assert dict(keys_df.collect()) == {
        date(2002, 3, 1): 1678472184712123097,
        date(2002, 3, 4): -5300830154724227395,
    }


def test_parsed_rows_match_python_reference(spark):
    rows = made_up.make_edge_case_tables()["raw_flights"]
    parsed_df = parse_staged_rows(
        staged_rows(made_up.make_df(spark, "raw_flights", rows))
    )
    assert_same_rows(
        collect_rows(parsed_df),
        [plain.parse_row(row) for row in rows if plain.is_staged(row)],
    )


def test_split_lines_matches_python_reference(spark):
    rng = random.Random(2)
    values = [*random_texts('a1, "\\\r#\0é😀', 6, 200), None, "", "x" * 300]
    lines = [
        made_up.to_csv_line(dict(enumerate(rng.choices(values, k=num_fields)))) + suffix
        for num_fields in (1, 2, 108, 109, 110, 30_000)
        for suffix in ("", "\r", "last", '"a\\b"', "a\\b")
        for _ in range(1 if num_fields > 200 else 8)
    ]
    lines_df = made_up.make_df(
        spark, "flight_csv_lines", made_up.make_file_lines("f", ["", *lines])
    )
    actual = {
        row.pop("line_no"): row
        for row in collect_rows(split_lines(lines_df, "line_no"))
    }
    assert actual == {
        line_no: plain.parse_raw_line(line)
        for line_no, line in enumerate(["", *lines], 1)
    }

    lf_lines_df = lines_df.filter(~lines_df.line_text.endswith("\r"))
    for text, fields, count in lf_lines_df.select(
        "line_text",
        all_fields(lf_lines_df.line_text),
        field_count(lf_lines_df.line_text),
    ).collect():
        assert fields == plain.split_fields(text)
        assert count == len(fields)


def test_read_lines_splits_on_lf_only(spark, tmp_path):
    (tmp_path / "f.csv").write_bytes(b'2006,"a\rb"\r\n2007,,""\n\n2008')
    df = split_lines(read_lines(spark, [str(tmp_path)]), "file_name")
    assert df.columns == ["file_name", *RAW_COLUMNS]
    assert [tuple(row[:4]) for row in df.collect()] == [
        ("f.csv", "2006", "a\rb", None),
        ("f.csv", "2007", None, None),
        ("f.csv", None, None, None),
        ("f.csv", "2008", None, None),
    ]
