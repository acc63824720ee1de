"""Read-only data quality checks for source files, staged values and keys."""

from airledger.plans.audits.airports import (
    airport_city_search,
    airport_key_instability,
    airport_route_lookup,
    airport_seq_conflicts,
    staging_key_cardinality,
)
from airledger.plans.audits.files import line_ending_diagnosis, schema_drift_report
from airledger.plans.audits.keys import (
    carrier_code_reuse,
    duplicate_flight_keys,
    month_load_gate,
    orphan_reference_report,
    staging_fact_reconciliation,
)
from airledger.plans.audits.values import (
    cancellation_code_profile,
    conversion_losses,
    delay_cause_spot_check,
    diversion_shapes,
    flight_json_export,
    midnight_time_repair,
    numeric_conversion_audit,
    staging_column_profile,
    tail_length_histogram,
    time_conversion_failures,
)

__all__ = [
    "airport_city_search",
    "airport_key_instability",
    "airport_route_lookup",
    "airport_seq_conflicts",
    "cancellation_code_profile",
    "carrier_code_reuse",
    "conversion_losses",
    "delay_cause_spot_check",
    "diversion_shapes",
    "duplicate_flight_keys",
    "flight_json_export",
    "line_ending_diagnosis",
    "midnight_time_repair",
    "month_load_gate",
    "numeric_conversion_audit",
    "orphan_reference_report",
    "schema_drift_report",
    "staging_column_profile",
    "staging_fact_reconciliation",
    "staging_key_cardinality",
    "tail_length_histogram",
    "time_conversion_failures",
]
