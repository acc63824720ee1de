"""Explicit schemas for every table. Schemas are never inferred from data."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DECIMAL = DecimalType(10, 2)
DATE = DateType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from `base_schemas` followed by one nullable field per keyword argument."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in column_types.items()]
    )


# Airport attributes and their raw column name templates; `side` is "origin" or "dest".
AIRPORT_FIELDS = {
    "airport_id": "{side}_airport_id",
    "airport_seq_id": "{side}_airport_seq_id",
    "city_market_id": "{side}_city_market_id",
    "iata": "{side}",
    "city_name": "{side}_city_name",
    "state_code": "{side}_state",
    "state_fips": "{side}_state_fips",
    "state_name": "{side}_state_name",
    "wac": "{side}_wac",
}

DIVERSION_STOPS = range(1, 6)

# The 109 columns of the source CSV, in file order.
RAW_COLUMNS = (
    *"yr qtr mnth day_of_month day_of_week flight_date reporting_airline".split(),
    *"dot_id_reporting_airline iata_code_reporting_airline tail_number".split(),
    "flight_number_reporting_airline",
    *(
        field.format(side=side)
        for side in ("origin", "dest")
        for field in AIRPORT_FIELDS.values()
    ),
    *"crs_dep_time dep_time dep_delay dep_delay_minutes dep_del15 departure_delay_groups".split(),
    *"dep_time_blk taxi_out wheels_off wheels_on taxi_in crs_arr_time arr_time arr_delay".split(),
    *"arr_delay_minutes arr_del15 arrival_delay_groups arr_time_blk cancelled".split(),
    *"cancellation_code diverted crs_elapsed_time actual_elapsed_time air_time flights".split(),
    *"distance distance_group carrier_delay weather_delay nas_delay security_delay".split(),
    *"late_aircraft_delay first_dep_time total_add_gtime longest_add_gtime".split(),
    *"div_airport_landings div_reached_dest div_actual_elapsed_time div_arr_delay".split(),
    "div_distance",
    *(
        f"div{stop}_{field}"
        for stop in DIVERSION_STOPS
        for field in (
            *"airport airport_id airport_seq_id wheels_on".split(),
            *"total_gtime longest_gtime wheels_off tail_num".split(),
        )
    ),
)

RAW_FLIGHTS = columns(**dict.fromkeys(RAW_COLUMNS, STRING))

# Units: times of day in minutes after local midnight, delays and durations in minutes, and
# distances in miles.
FACT_FLIGHT = columns(
    flight_key=BIGINT,
    flight_date=DATE,
    carrier_id=BIGINT,
    origin_airport_id=BIGINT,
    dest_airport_id=BIGINT,
    tail_number=STRING,
    flight_number=INT,
    sched_dep_time=SMALLINT,
    sched_arr_time=SMALLINT,
    wheels_off_time=SMALLINT,
    wheels_on_time=SMALLINT,
    dep_delay=SMALLINT,
    arr_delay=SMALLINT,
    taxi_out=SMALLINT,
    taxi_in=SMALLINT,
    air_time=SMALLINT,
    crs_elapsed_time=SMALLINT,
    actual_elapsed_time=SMALLINT,
    distance=SMALLINT,
    carrier_delay=SMALLINT,
    weather_delay=SMALLINT,
    nas_delay=SMALLINT,
    security_delay=SMALLINT,
    late_aircraft_delay=SMALLINT,
    cancelled=BOOLEAN,
    diverted=BOOLEAN,
    div_arr_delay=SMALLINT,
    div_airport_landings=SMALLINT,
    div_reached_dest=BOOLEAN,
    div_actual_elapsed_time=SMALLINT,
    div_distance=SMALLINT,
    total_add_gtime=SMALLINT,
    longest_add_gtime=SMALLINT,
)
FACT_COLUMNS = tuple(FACT_FLIGHT.names)
ROUTE = ("origin_airport_id", "dest_airport_id")

DIM_DATE = columns(
    flight_date=DATE,
    yr=SMALLINT,
    qtr=SMALLINT,
    week_of_year=SMALLINT,
    mnth=SMALLINT,
    dt=SMALLINT,
    day_name=STRING,
    month_name=STRING,
    is_weekend=BOOLEAN,
    is_holiday=BOOLEAN,
)

CARRIER_REFERENCE = columns(
    carrier_id=BIGINT,
    iata=STRING,
    airline_name=STRING,
    merged_into=STRING,
    active_through=DATE,
)

DIM_CARRIER = columns(CARRIER_REFERENCE, tail_numbers=STRING, total_airframes=INT)

DIM_AIRPORT = columns(
    airport_id=BIGINT,
    airport_seq_id=BIGINT,
    city_market_id=BIGINT,
    iata=STRING,
    city_name=STRING,
    wac=SMALLINT,
    state_fips=SMALLINT,
    state_code=STRING,
    state_name=STRING,
)

DIM_AIRFRAME = columns(
    tail_number=STRING,
    first_flight_date=DATE,
    last_flight_date=DATE,
    total_flights=INT,
    total_block_minutes=BIGINT,
    total_distance=BIGINT,
    avg_block_minutes_per_cycle=DECIMAL,
    max_continuous_hops=INT,
    avg_continuous_hops=DECIMAL,
)

BAD_ROWS = columns(
    quarantine_id=BIGINT,
    source_table=STRING,
    failed_rule=STRING,
    row_data=STRING,
    quarantined_at=TIMESTAMP,
)

TABLES = {
    "raw_flights": RAW_FLIGHTS,
    "fact_flight": FACT_FLIGHT,
    "dim_date": DIM_DATE,
    "dim_carrier": DIM_CARRIER,
    "dim_airport": DIM_AIRPORT,
    "dim_airframe": DIM_AIRFRAME,
    "bad_rows": BAD_ROWS,
    "carrier_reference": CARRIER_REFERENCE,
    "flight_archives": columns(
        archive_name=STRING, fetched_at=TIMESTAMP, zip_bytes=BINARY
    ),
    "flight_csv_lines": columns(file_name=STRING, line_no=BIGINT, line_text=STRING),
    "airport_utc_offsets": columns(
        airport_id=BIGINT, valid_from=DATE, utc_offset_minutes=SMALLINT
    ),
    "holiday_calendar": columns(holiday_date=DATE, holiday_name=STRING),
}
