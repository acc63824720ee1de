"""Aircraft and carrier analyses: utilisation, turnarounds and delay propagation."""

from airledger.plans.fleet.itineraries import (
    airframe_operator_history,
    itinerary_breaks,
)
from airledger.plans.fleet.mergers import merged_carrier_reliability
from airledger.plans.fleet.propagation import (
    delay_carryover_regression,
    delay_chain_roots,
    late_aircraft_propagation,
)
from airledger.plans.fleet.risk import late_arrival_risk_model
from airledger.plans.fleet.turnarounds import (
    aircraft_turnarounds,
    airport_turnaround_summary,
    utc_turnarounds,
)
from airledger.plans.fleet.utilisation import (
    airframe_cycles,
    airframe_wear_ranking,
    carrier_fleet_roster,
    carrier_station_fleet,
)

__all__ = [
    "aircraft_turnarounds",
    "airframe_cycles",
    "airframe_operator_history",
    "airframe_wear_ranking",
    "airport_turnaround_summary",
    "carrier_fleet_roster",
    "carrier_station_fleet",
    "delay_carryover_regression",
    "delay_chain_roots",
    "itinerary_breaks",
    "late_aircraft_propagation",
    "late_arrival_risk_model",
    "merged_carrier_reliability",
    "utc_turnarounds",
]
