"""Epoch-aligned tumbling buckets and UTC formatting."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the tumbling window of ``seconds`` that holds ``ts``.

    Windows are half-open [start, start + length) and aligned to the Unix
    epoch in UTC, so a time exactly on a boundary opens a new window and a
    24-hour window is a UTC day in any session time zone.  A null time gives
    null.  Unlike ``window()``, the expression keeps null-time rows, so one
    aggregation can feed both windowed and all-time statistics.
    """
    micros = F.unix_micros(ts)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def plus_seconds(ts: Column, seconds: int) -> Column:
    """``ts`` moved forward by a whole number of seconds."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds * 1_000_000))


def format_utc(ts: Column, pattern: str) -> Column:
    """Render an instant as UTC text, whatever the session time zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, pattern)
