"""Incremental and streaming upkeep of the typed readings and the monthly exceedance table."""

from pulsebands.streaming.readings import (
    add_reading_lines,
    incremental_observation_merge,
    ingest_reading_stream,
    kept_readings,
    monthly_exceedance_stream,
)

__all__ = [
    "add_reading_lines",
    "incremental_observation_merge",
    "ingest_reading_stream",
    "kept_readings",
    "monthly_exceedance_stream",
]
