"""The reporting layer: measures, benchmarks, rankings, causes and exports."""

from airledger.plans.reports.benchmarks import (
    cancellation_benchmark,
    carrier_airport_benchmark,
    mix_adjusted_carrier_ranking,
)
from airledger.plans.reports.causes import (
    delay_cause_attribution,
    delay_cause_coverage,
    dominant_cause_by_season,
    worst_cause_drilldown,
)
from airledger.plans.reports.disruptions import (
    cancellation_reasons,
    diversion_airports,
    diversion_outcomes,
)
from airledger.plans.reports.distributions import (
    airport_delay_box,
    approx_delay_percentiles,
    approx_fleet_counts,
)
from airledger.plans.reports.drillthrough import dashboard_drillthrough
from airledger.plans.reports.exports import star_schema_export
from airledger.plans.reports.kpis import (
    airport_role_performance,
    cancel_divert_gauges,
    dashboard_refresh,
    flights_year_over_year,
    holiday_performance,
    kpi_cards,
    on_time_performance,
    sliced_kpi_cards,
)
from airledger.plans.reports.rankings import (
    delay_concentration,
    worst_airports,
    worst_carriers,
    worst_routes,
)

__all__ = [
    "airport_delay_box",
    "airport_role_performance",
    "approx_delay_percentiles",
    "approx_fleet_counts",
    "cancel_divert_gauges",
    "cancellation_benchmark",
    "cancellation_reasons",
    "carrier_airport_benchmark",
    "dashboard_drillthrough",
    "dashboard_refresh",
    "delay_cause_attribution",
    "delay_cause_coverage",
    "delay_concentration",
    "diversion_airports",
    "diversion_outcomes",
    "dominant_cause_by_season",
    "flights_year_over_year",
    "holiday_performance",
    "kpi_cards",
    "mix_adjusted_carrier_ranking",
    "on_time_performance",
    "sliced_kpi_cards",
    "star_schema_export",
    "worst_airports",
    "worst_carriers",
    "worst_cause_drilldown",
    "worst_routes",
]
