"""Airport history (SCD Type 2). The main dimension keeps only the first-seen attributes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lead, lit, row_number, struct

from airledger.functions.parsing import parse_id, parse_integer
from airledger.schemas import BIGINT, BOOLEAN, DATE, INT, STRING, columns
from airledger.session import materialize
from airledger.warehouse.staging import count_airport_mentions, parse_expr
from airledger.warehouse.store import Warehouse

TRACKED_COLUMNS = ("iata", "city_name", "state_name")

AIRPORT_HISTORY = columns(
    airport_id=BIGINT,
    version_no=INT,
    **dict.fromkeys(TRACKED_COLUMNS, STRING),
    valid_from=DATE,
    valid_to=DATE,
    is_current=BOOLEAN,
)
AIRPORT_DAYS = columns(
    airport_id=BIGINT,
    valid_from=DATE,
    mentions=BIGINT,
    **dict.fromkeys(TRACKED_COLUMNS, STRING),
)


def daily_airport_states(staged: DataFrame) -> DataFrame:
    """Return the most frequent (code, city, state) per airport and day, taking the max on ties."""
    counts = count_airport_mentions(
        staged, "airport_id", *TRACKED_COLUMNS, keep=["flight_date"]
    )
    airport_id = expr(parse_id("airport_id")).alias("airport_id")
    return (
        counts.groupBy(
            airport_id,
            expr(parse_expr("flight_date")).alias("valid_from"),
            *TRACKED_COLUMNS,
        )
        .agg(F.sum("mentions").alias("mentions"))
        .groupBy("airport_id", "valid_from")
        .agg(F.max(struct("mentions", *TRACKED_COLUMNS)).alias("state"))
        .dropna(subset=["airport_id", "valid_from"])
        .select("airport_id", "valid_from", "state.*")
    )


def update_airport_history(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Update the SCD Type 2 history of all airports in a single commit.

    Versions are derived from the daily snapshots in airport_days, so late-arriving days are ordered
    correctly and reruns add no versions. If two loads cover the same day, the snapshot with the
    higher `mentions` count is kept, or the newer one on a tie. An airport with no history is seeded
    from its dim_airport row.
    """
    history = warehouse.table("dim_airport_history", AIRPORT_HISTORY)
    snapshot_table = warehouse.table("airport_days", AIRPORT_DAYS)
    existing_df = snapshot_table.read().union(history.read().to(AIRPORT_DAYS))
    seed_df = warehouse.read("dim_airport").join(existing_df, "airport_id", "left_anti")
    snapshots = snapshot_table.replace(
        existing_df.union(seed_df.to(AIRPORT_DAYS))
        .withColumn("is_new", lit(False))
        .unionByName(daily_airport_states(staged).withColumn("is_new", lit(True)))
        .groupBy("airport_id", "valid_from")
        .agg(F.max(struct("mentions", "is_new", *TRACKED_COLUMNS)).alias("state"))
        .select("airport_id", "valid_from", "state.*")
    )

    # Each airport has at most one row per day here, so busy airports do not skew the window.
    window = Window.partitionBy("airport_id").orderBy("valid_from")
    attributes = struct(*TRACKED_COLUMNS)
    versions = (
        snapshots.withColumn(
            "repeats", attributes.eqNullSafe(lag(attributes).over(window))
        )
        .filter("NOT repeats")
        .withColumn("version_no", row_number().over(window))
        .withColumn("valid_to", lead("valid_from").over(window))
        .withColumn("is_current", col("valid_to").isNull())
    )
    return history.replace(versions)


def airport_versions(staged: DataFrame) -> DataFrame:
    """Return the distinct attribute combinations for each airport sequence ID.

    seq_repeated flags sequence IDs that have multiple combinations and so cannot be used as a key.
    """
    fields = (
        "airport_seq_id",
        "city_market_id",
        "iata",
        "city_name",
        "wac",
        "state_fips",
    )
    raw_df = count_airport_mentions(staged, *fields, "state_code", "state_name")
    city_expr = "left(city_name, length(rtrim(city_name)) - 4)"
    parsed_df = raw_df.selectExpr(
        f"{parse_id('airport_seq_id')} AS airport_seq_id",
        f"bigint(left(string({parse_id('airport_seq_id')}), 5)) AS airport_id",
        f"{parse_id('city_market_id')} AS city_market_id",
        "left(iata, 5) AS iata",
        f"left({city_expr}, 50) AS city_name",
        f"{parse_integer('wac')} AS wac",
        f"{parse_integer('state_fips')} AS state_fips",
        "left(state_code, 5) AS state_code",
        "left(state_name, 30) AS state_name",
    )
    versions = materialize(parsed_df.distinct()).filter("airport_seq_id IS NOT NULL")
    duplicate_flags = versions.groupBy("airport_seq_id").agg(
        (count("*") > 1).alias("seq_repeated")
    )
    return versions.join(duplicate_flags, "airport_seq_id")
