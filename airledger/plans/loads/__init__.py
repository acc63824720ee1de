"""Load jobs that run against a working copy of a data directory.

Each job runs the same steps as a production load, but on a temporary warehouse seeded with the
data directory's tables, and returns the result. The data directory is not modified.
"""

from airledger.plans.loads.deliveries import (
    archive_extract,
    drift_checked_load,
    history_backfill,
    landing_load,
    monthly_load_restart,
    monthly_warehouse_load,
    new_archive_intake,
    strict_file_load,
)
from airledger.plans.loads.dimensions import (
    airframe_stats_update,
    airport_history_scd2,
    airport_version_dimension,
    carrier_attribute_merge,
    carrier_stats_update,
    continuous_hops_update,
    dim_airframe_key_load,
    dim_airport_load,
    dim_carrier_load,
    dim_date_load,
    route_dimension_build,
)
from airledger.plans.loads.flights import (
    clock_time_migration,
    fact_forced_reload,
    fact_month_load,
    fact_upsert,
    quarantine_replay,
    quarantine_routing,
    wheels_time_quarantine,
)

__all__ = [
    "airframe_stats_update",
    "airport_history_scd2",
    "airport_version_dimension",
    "archive_extract",
    "carrier_attribute_merge",
    "carrier_stats_update",
    "clock_time_migration",
    "continuous_hops_update",
    "dim_airframe_key_load",
    "dim_airport_load",
    "dim_carrier_load",
    "dim_date_load",
    "drift_checked_load",
    "fact_forced_reload",
    "fact_month_load",
    "fact_upsert",
    "history_backfill",
    "landing_load",
    "monthly_load_restart",
    "monthly_warehouse_load",
    "new_archive_intake",
    "quarantine_replay",
    "quarantine_routing",
    "route_dimension_build",
    "strict_file_load",
    "wheels_time_quarantine",
]
