"""Structured Streaming jobs that incrementally update warehouse tables as data arrives.

A job restarted with the same `target` warehouse resumes from its checkpoint and reads only new
files. Its source must therefore be append-only: rewritten files would be double-counted.
"""

from airledger.streaming.airframe_stats import stream_airframe_stats
from airledger.streaming.daily_kpis import stream_daily_kpis
from airledger.streaming.fact_ingest import stream_fact_ingest

__all__ = [
    "stream_airframe_stats",
    "stream_daily_kpis",
    "stream_fact_ingest",
]
