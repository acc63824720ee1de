"""Network-wide analyses: shocks, structural breaks and congestion propagation."""

from airledger.plans.network.breaks import structural_break_detection
from airledger.plans.network.causal import congestion_causal_effect
from airledger.plans.network.congestion import (
    airport_delay_influence,
    congestion_spillover,
    daily_delay_reach,
    taxi_queue_congestion,
)
from airledger.plans.network.shocks import (
    network_shape_change,
    shock_recovery,
    shock_timeline,
)
from airledger.plans.network.timeline import flight_utc_timeline

__all__ = [
    "airport_delay_influence",
    "congestion_causal_effect",
    "congestion_spillover",
    "daily_delay_reach",
    "flight_utc_timeline",
    "network_shape_change",
    "shock_recovery",
    "shock_timeline",
    "structural_break_detection",
    "taxi_queue_congestion",
]
