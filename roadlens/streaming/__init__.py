"""Structured Streaming jobs over arriving unit rows."""

from roadlens.streaming.bursts import read_report_bursts, start_report_bursts
from roadlens.streaming.units import (
    read_alerts,
    read_daily_casualties,
    read_ingested,
    read_late_report_counts,
    read_upserted,
    read_watermarked_daily,
    start_daily_casualties,
    start_daily_casualties_watermarked,
    start_fatal_unit_alerts,
    start_ingest,
    start_late_report_monitor,
    start_upsert,
    unit_arrivals,
)

__all__ = [
    "read_alerts",
    "read_daily_casualties",
    "read_ingested",
    "read_late_report_counts",
    "read_report_bursts",
    "read_upserted",
    "read_watermarked_daily",
    "start_daily_casualties",
    "start_daily_casualties_watermarked",
    "start_fatal_unit_alerts",
    "start_ingest",
    "start_late_report_monitor",
    "start_report_bursts",
    "start_upsert",
    "unit_arrivals",
]
