"""Small builders of record tables for tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

BASE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    """The instant ``seconds`` after 2024-01-01 00:00:00 UTC."""
    return BASE + timedelta(seconds=seconds)


def ms(seconds: float) -> int:
    return int((at(seconds).timestamp()) * 1000)


RECORD_SCHEMA = "partition int, offset long, ts timestamp, key string, value string"
LINE_SCHEMA = "partition int, offset long, ts timestamp, value string"


def records(spark, rows, schema=RECORD_SCHEMA):
    return spark.createDataFrame(rows, schema)


def micros(dt) -> int:
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return int(dt.timestamp() * 1_000_000)


def seconds_after_base(dt) -> float:
    return (micros(dt) - micros(BASE)) / 1_000_000
