"""Convert local flight dates and times to UTC timestamps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, lead, least, unix_date

from airledger.functions.dates import MINUTES_PER_DAY
from airledger.functions.measures import FLOWN
from airledger.sources.tables import read_table

# A flight crossing the date line may arrive from one day before to two days after its departure date.
_ARRIVAL_DAYS = range(-1, 3)
_MIN_VALID_FROM = -(2**31)


def flight_utc_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's scheduled and actual times in UTC and its local arrival date.

    The schedule has no arrival date, so the arrival is the first occurrence of the scheduled local
    arrival time after departure. elapsed_mismatch is the resulting duration minus the published
    one. Values are null when a required time or UTC offset is missing. Only flown flights have
    actual times.
    """
    offsets = read_table(spark, data_dir, "airport_utc_offsets")
    flights = read_table(spark, data_dir, "fact_flight")
    flights = flights.withColumn("day", unix_date("flight_date").cast("long"))
    flights = _with_utc_offsets(flights, offsets, "origin", range(1))
    flights = _with_utc_offsets(flights, offsets, "dest", _ARRIVAL_DAYS)

    arrival_candidates = {
        shift: f"(day + {shift}) * {MINUTES_PER_DAY} + sched_arr_time - dest_offset_{index}"
        for index, shift in enumerate(_ARRIVAL_DAYS)
    }
    valid_arrivals = (
        f"if({minute} > departure, {minute}, NULL)"
        for minute in arrival_candidates.values()
    )
    day_shift_cases = (
        f"WHEN {minute} THEN {shift}" for shift, minute in arrival_candidates.items()
    )
    departure = expr(f"day * {MINUTES_PER_DAY} + sched_dep_time - origin_offset_0")
    return (
        flights.withColumn("departure", departure)
        .withColumn("arrival", least(*map(expr, valid_arrivals)))
        .selectExpr(
            "flight_key",
            "timestamp_seconds(departure * 60) AS sched_dep_utc",
            "timestamp_seconds(arrival * 60) AS sched_arr_utc",
            f"date_add(flight_date, CASE arrival {' '.join(day_shift_cases)} END) AS arrival_date",
            "int(arrival - departure) AS sched_minutes",
            "int(arrival - departure) - crs_elapsed_time AS elapsed_mismatch",
            f"if({FLOWN}, timestamp_seconds((departure + dep_delay) * 60), NULL) AS actual_dep_utc",
            f"if({FLOWN}, timestamp_seconds((arrival + arr_delay) * 60), NULL) AS actual_arr_utc",
        )
    )


def _with_utc_offsets(
    flights: DataFrame, offsets: DataFrame, role: str, day_shifts: range
) -> DataFrame:
    """Add <role>_offset_<index> columns with the airport's UTC offset on `day` plus each shift.

    Offsets are converted to validity intervals, including a null-offset interval before the first
    record. Each interval also holds the next offset changes, so a flight matches at most one row in
    the range join regardless of the number of shifts.
    """
    airport_window = Window.partitionBy("airport_id").orderBy("since_0")
    changes = offsets.selectExpr(
        "airport_id",
        "unix_date(valid_from) AS since_0",
        "utc_offset_minutes AS minutes",
    )
    intervals = changes.union(
        changes.selectExpr("airport_id", f"{_MIN_VALID_FROM}", "NULL").distinct()
    )
    intervals = intervals.select(
        "airport_id",
        *(
            lead("since_0", n).over(airport_window).alias(f"since_{n}")
            for n in range(len(day_shifts) + 1)
        ),
        *(
            lead("minutes", n).over(airport_window).alias(f"minutes_{n}")
            for n in range(len(day_shifts))
        ),
    )
    first_day_sql = f"day + {day_shifts[0]}"
    in_interval_sql = (
        f"{first_day_sql} >= since_0 AND (since_1 IS NULL OR {first_day_sql} < since_1)"
    )

    def build_offset_sql(index: int) -> str:
        descending_indices = reversed(range(index + 1))
        cases = (
            f"WHEN {first_day_sql} + {index} >= since_{n} THEN minutes_{n}"
            for n in descending_indices
        )
        return f"CASE {' '.join(cases)} END AS {role}_offset_{index}"

    joined = flights.join(
        intervals, expr(f"{role}_airport_id = airport_id AND {in_interval_sql}"), "left"
    )
    return joined.selectExpr(
        *flights.columns, *map(build_offset_sql, range(len(day_shifts)))
    )
