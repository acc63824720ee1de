"""Pure-Python reference implementation of the raw data parsing and validation rules."""

import hashlib
import io
import re
import zipfile
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

from airledger.schemas import FACT_COLUMNS, RAW_COLUMNS
from airledger.warehouse.staging import CLOCK_SOURCES, FLAGS, MEASURES

_DATE_PATTERNS = (
    r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)",
    r"(?P<y>\d{4})(?P<m>\d\d)(?P<d>\d\d)",
    r"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>\d{4})",
)


def _match(pattern: str, text: str | None):
    return re.fullmatch(pattern, (text or "").strip(" "), re.ASCII)


def day(text):
    for pattern in _DATE_PATTERNS:
        if match := _match(pattern, text):
            try:
                return date(int(match["y"]), int(match["m"]), int(match["d"]))
            except ValueError:
                return None
    return None


def parse_integer(text):
    return (
        int(text)
        if _match(r"[+-]?\d+", text) and -(2**31) <= int(text) < 2**31
        else None
    )


def parse_exact_decimal(text):
    return Decimal(text) if _match(r"[+-]?(\d+\.?\d*|\.\d+)", text) else None


def parse_rounded_decimal(text):
    number = parse_exact_decimal(text)
    with localcontext(prec=500):
        return (
            None if number is None else number.quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


def to_bounded_int(number, min_value=-32768, max_value=32767):
    return (
        int(number)
        if number is not None and min_value <= int(number) <= max_value
        else None
    )


def parse_measure(text):
    return to_bounded_int(parse_rounded_decimal(text))


def parse_flag(text):
    number = parse_rounded_decimal(text)
    return None if number is None or abs(number) >= 10 else number != 0


def parse_clock(text):
    if (
        text
        and re.fullmatch("[0-9]{4}", text)
        and int(text[:2]) < 24
        and int(text[2:]) < 60
    ):
        return int(text[:2]) * 60 + int(text[2:])
    return None


def parse_row(raw: dict) -> dict:
    tail_number = raw["tail_number"]
    row = {
        "flight_date": day(raw["flight_date"]),
        "carrier_id": parse_integer(raw["dot_id_reporting_airline"]),
        "origin_airport_id": parse_integer(raw["origin_airport_id"]),
        "dest_airport_id": parse_integer(raw["dest_airport_id"]),
        "tail_number": None if tail_number in ("", "UNKNOW") else tail_number,
        "flight_number": parse_integer(raw["flight_number_reporting_airline"]),
        **{
            name: parse_clock(raw[source_col])
            for name, source_col in CLOCK_SOURCES.items()
        },
        **{name: parse_measure(raw[name]) for name in MEASURES},
        **{name: parse_flag(raw[name]) for name in FLAGS},
    }
    row["div_airport_landings"] = to_bounded_int(
        parse_rounded_decimal(raw["div_airport_landings"]), 0, 255
    )
    key_parts = (
        row["flight_date"] and row["flight_date"].isoformat().replace("-", ""),
        row["carrier_id"],
        row["flight_number"],
        row["origin_airport_id"],
        parse_integer(raw["crs_dep_time"]),
    )
    digest = hashlib.sha256(
        "|".join(str(part) for part in key_parts if part is not None).encode()
    )
    row["flight_key"] = int.from_bytes(digest.digest()[-8:], signed=True)
    return {name: row[name] for name in FACT_COLUMNS}


def is_staged(raw: dict) -> bool:
    return bool(raw["yr"]) and raw["yr"].rstrip(" ").lower() != "year"


def is_valid(row: dict) -> bool:
    required = ("flight_date", "carrier_id", "origin_airport_id", "dest_airport_id")
    return (
        all(row[name] is not None for name in required)
        and len(row["tail_number"] or "") <= 10
    )


def split_fields(line: str) -> list[str]:
    line = line.removesuffix("\r")
    fields, in_quotes, position = [""], False, 0
    while position < len(line):
        char = line[position]
        if (
            in_quotes
            and char == "\\"
            and line[position + 1 : position + 2] in ('"', "\\")
        ):
            position += 1
            fields[-1] += line[position]
        elif char == '"' and (in_quotes or not fields[-1]):
            in_quotes = not in_quotes
        elif char == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += char
        position += 1
    return [field[:255] for field in fields]


def parse_raw_line(line: str) -> dict:
    values = split_fields(line) + [""] * len(RAW_COLUMNS)
    return {name: value or None for name, value in zip(RAW_COLUMNS, values)}


def read_zip_members(content: bytes) -> dict[str, bytes] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            entries = [entry for entry in archive.infolist() if not entry.is_dir()]
            return {entry.filename: archive.read(entry) for entry in entries}
    except Exception:
        return None
