"""Time arithmetic on ``timestamp_ntz`` values holding UTC.

All helpers use ``timestampdiff`` and ``timestampadd`` against the epoch, which never consult the session
time zone, so results are the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

# Reference time of the reports when none is given: the end of the data's activity span.
DEFAULT_NOW = _dt.datetime(2024, 6, 1, 0, 0, 0)


def ts_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or an ISO text."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    # Built from text so that no session time zone is applied on the way in.
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a ``timestamp_ntz``."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), ts)


def from_epoch_micros(us: Column) -> Column:
    """The ``timestamp_ntz`` that lies ``us`` microseconds after the epoch."""
    return F.timestamp_add("MICROSECOND", us, F.expr(EPOCH))


def epoch_seconds_floor(ts: Column) -> Column:
    """Whole seconds since the epoch, fraction dropped (floor)."""
    return F.floor(epoch_micros(ts) / F.lit(MICROS_PER_SECOND)).cast("bigint")


def truncate(ts: Column, unit_micros: int) -> Column:
    """Truncate a ``timestamp_ntz`` to a whole multiple of ``unit_micros`` since the epoch."""
    us = epoch_micros(ts)
    return from_epoch_micros(us - F.pmod(us, F.lit(unit_micros)))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, fraction kept."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(float(MICROS_PER_SECOND))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Difference of the two times' whole epoch seconds."""
    return epoch_seconds_floor(end) - epoch_seconds_floor(start)


def minus_hours(now, hours: float) -> Column:
    return F.timestamp_add("MICROSECOND", F.lit(-int(hours * MICROS_PER_HOUR)), ts_literal(now))

