"""Epoch-millisecond arithmetic.

Versions are always kept as integers: they may be 0, in the wrong unit or far in the future, and
such values cannot be safely converted to timestamps.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def epoch_ms(moment: str | date) -> int:
    """Convert a date or ISO timestamp to epoch milliseconds; the time zone defaults to UTC."""
    parsed = datetime.fromisoformat(str(moment))
    tz_aware = parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
    return (tz_aware - _EPOCH) // timedelta(milliseconds=1)


def instant(milliseconds: int) -> Column:
    """Convert epoch milliseconds to a timestamp literal."""
    return F.timestamp_millis(F.lit(milliseconds))


def floor_to(value: Column | str, step: int) -> Column:
    """Round `value` down (towards negative infinity) to a multiple of `step`."""
    value = F.col(value) if isinstance(value, str) else value
    return value - F.pmod(value, F.lit(step))


def ms_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in whole milliseconds."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(1000)
    )


def current_second_literal() -> Column:
    """Return the current time in whole seconds as a literal, so task retries are deterministic."""
    return F.lit(datetime.now(timezone.utc).replace(microsecond=0))
