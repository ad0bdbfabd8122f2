"""Timing columns: record age, remaining wait, release time and the schedule audit.

All times are epoch milliseconds as BIGINT. ``ts_ms`` is the record's own
timestamp, ``arrival_ms`` the moment it was consumed (the processing clock).
A record waits until it is ``delay_ms`` old, measured from ``ts_ms``; a record
that is already that old (or older) waits 1 ms, so nothing is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DELAY_MS = 60_000
MIN_WAIT_MS = 1


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def epoch_ms(ts) -> Column:
    """Epoch milliseconds of a TIMESTAMP, truncated down (floor) to whole ms."""
    return F.unix_millis(_c(ts))


def age_ms(ts_ms="ts_ms", arrival_ms="arrival_ms") -> Column:
    """Age at arrival; negative for records stamped after their arrival."""
    return _c(arrival_ms) - _c(ts_ms)


def overdue(ts_ms="ts_ms", arrival_ms="arrival_ms", delay_ms=DEFAULT_DELAY_MS) -> Column:
    """True when the record is older than the delay (an age equal to it is not overdue)."""
    return age_ms(ts_ms, arrival_ms) > _lit(delay_ms)


def wait_ms(ts_ms="ts_ms", arrival_ms="arrival_ms", delay_ms=DEFAULT_DELAY_MS) -> Column:
    """Remaining wait: the rest of the delay, or 1 ms once the record is that old."""
    return F.greatest(_lit(delay_ms) - age_ms(ts_ms, arrival_ms), F.lit(MIN_WAIT_MS)).cast("bigint")


def release_ms(ts_ms="ts_ms", arrival_ms="arrival_ms", delay_ms=DEFAULT_DELAY_MS) -> Column:
    """Release time: max(ts_ms + delay, arrival_ms + 1)."""
    return F.greatest(_c(ts_ms) + _lit(delay_ms), _c(arrival_ms) + F.lit(MIN_WAIT_MS)).cast("bigint")


def used_s(wait, delay_ms=DEFAULT_DELAY_MS) -> Column:
    """Whole seconds of the delay already used at arrival, truncated toward zero."""
    return _trunc_div(_lit(delay_ms) - _c(wait), 1000)


def wait_s(wait) -> Column:
    """Whole seconds still to wait, truncated toward zero."""
    return _trunc_div(_c(wait), 1000)


def _trunc_div(x: Column, d: int) -> Column:
    # integral division that truncates toward zero, as Java's long division does
    return (F.signum(x) * F.floor(F.abs(x) / F.lit(d))).cast("bigint")


def floor_to(ms, step_ms: int) -> Column:
    """Round an epoch-ms value down to a multiple of ``step_ms``."""
    return (F.floor(_c(ms) / F.lit(step_ms)) * F.lit(step_ms)).cast("bigint")


def utc_date(ms) -> Column:
    """UTC calendar date of an epoch-ms value, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_c(ms) / F.lit(86_400_000)).cast("int"))


def with_timing(df, delay_ms=DEFAULT_DELAY_MS):
    """Add age_ms, overdue, wait_ms and release_ms to a frame with ts_ms and arrival_ms."""
    return (
        df.withColumn("age_ms", age_ms())
        .withColumn("overdue", overdue(delay_ms=delay_ms))
        .withColumn("wait_ms", wait_ms(delay_ms=delay_ms))
        .withColumn("release_ms", release_ms(delay_ms=delay_ms))
    )
