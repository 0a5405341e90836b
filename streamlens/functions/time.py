"""Durations and epoch-aligned tumbling windows as column arithmetic."""

from __future__ import annotations

import re
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}


def duration_micros(d: str | timedelta | int | float) -> int:
    """Microseconds in a duration given as ``"5 seconds"``, a timedelta or a number of seconds."""
    if isinstance(d, timedelta):
        return int(round(d.total_seconds() * 1_000_000))
    if isinstance(d, (int, float)):
        return int(round(d * 1_000_000))
    total = 0
    for amount, unit in re.findall(r"(-?\d+(?:\.\d+)?)\s*([a-z]+)", d.strip().lower()):
        unit = unit.rstrip("s") if unit not in ("ms", "us") else unit
        unit = {"ms": "millisecond", "us": "microsecond", "sec": "second", "min": "minute"}.get(unit, unit)
        if unit not in _UNITS:
            raise ValueError(f"unknown duration unit in {d!r}")
        total += int(round(float(amount) * _UNITS[unit]))
    if total < 0:
        raise ValueError(f"duration must not be negative: {d!r}")
    return total


def tumbling_start(ts: Column, size: str | timedelta | int | float) -> Column:
    """Start of the epoch-aligned, half-open tumbling window holding ``ts``."""
    us = F.unix_micros(ts)
    size_us = F.lit(duration_micros(size))
    return F.timestamp_micros(us - F.pmod(us, size_us))
