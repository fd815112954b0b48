"""Trace time helpers.

Trace times are DOUBLE seconds since trace second 0. Calendar values are
derived by arithmetic from the trace origin, so they never depend on the
session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trace second 0 is 2026-03-02 00:00:00 UTC, a Monday.
TRACE_ORIGIN = _dt.datetime(2026, 3, 2, tzinfo=_dt.timezone.utc)
TRACE_ORIGIN_EPOCH = int(TRACE_ORIGIN.timestamp())
TRACE_ORIGIN_DATE = TRACE_ORIGIN.date()

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
HOURS_PER_WEEK = 168


def trace_ts(seconds: Column) -> Column:
    """Trace seconds to a TIMESTAMP instant (NULL stays NULL)."""
    micros = ((seconds + F.lit(TRACE_ORIGIN_EPOCH)) * F.lit(1_000_000)).cast("long")
    return F.timestamp_micros(micros)


def hour_start_ts(hour: Column) -> Column:
    """Start instant of trace hour ``hour``."""
    return F.timestamp_seconds(F.lit(TRACE_ORIGIN_EPOCH) + hour * F.lit(SECONDS_PER_HOUR))


def hour_start_epoch(hour: Column) -> Column:
    """Unix seconds at the start of trace hour ``hour``."""
    return F.lit(TRACE_ORIGIN_EPOCH) + hour.cast("long") * F.lit(SECONDS_PER_HOUR)


def hour_day(hour: Column) -> Column:
    """UTC date on which trace hour ``hour`` starts."""
    return F.date_add(F.lit(TRACE_ORIGIN_DATE), F.floor(hour / 24).cast("int"))


def hour_of_day(hour: Column) -> Column:
    return F.pmod(hour, F.lit(24)).cast("int")


def day_of_week(hour: Column) -> Column:
    """1 = Monday ... 7 = Sunday; trace hour 0 is a Monday."""
    return (F.pmod(F.floor(hour / 24), F.lit(7)) + 1).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP instant, independent of session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_minute(ts: Column) -> Column:
    """Instant truncated to its minute."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(60_000_000)) * F.lit(60_000_000))


def epoch_seconds(ts: Column) -> Column:
    """TIMESTAMP instant to fractional unix seconds."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def hour_grid(keys, bounds, first: str = "_first", last: str = "_last"):
    """Every key row paired with every hour from ``first`` to ``last``.

    ``bounds`` is a one-row frame (an aggregate), broadcast to the keys; each
    key row is then exploded over the hour range, so the grid is generated
    in place rather than by a product of two shuffled sides.
    """
    return keys.crossJoin(F.broadcast(bounds)).select(
        *keys.columns, F.explode(F.sequence(F.col(first).cast("long"), F.col(last).cast("long"))).alias("hour")
    )
