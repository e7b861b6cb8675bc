"""Clock helpers.

Jobs never read the wall clock: each takes an ``as_of`` timestamp.  Elapsed
minutes and hours are counted as calendar boundaries crossed, computed from the
wall-clock fields of ``timestamp_ntz`` values, so 10:00:59 to 10:15:00 is 15
minutes and the result does not depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

AS_OF = "2026-07-01 12:00:00"


def as_of_value(as_of: str | _dt.datetime | None) -> _dt.datetime:
    if as_of is None:
        as_of = AS_OF
    if isinstance(as_of, _dt.datetime):
        return as_of
    return _dt.datetime.fromisoformat(str(as_of))


def ts_lit(as_of: str | _dt.datetime | None) -> Column:
    """The ``as_of`` instant as a ``timestamp_ntz`` literal."""
    return F.lit(as_of_value(as_of)).cast("timestamp_ntz")


def date_lit(as_of: str | _dt.datetime | None) -> Column:
    return F.lit(as_of_value(as_of).date())


def minutes_between(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (negative when end is earlier)."""
    return (
        F.datediff(F.to_date(end), F.to_date(start)).cast("bigint") * 1440
        + (F.hour(end) * 60 + F.minute(end))
        - (F.hour(start) * 60 + F.minute(start))
    )


def at_time_of_day(day: Column, seconds: Column) -> Column:
    """``timestamp_ntz`` of a date plus seconds since midnight."""
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        (seconds / 3600).cast("int"), ((seconds % 3600) / 60).cast("int"),
        (seconds % 60).cast("decimal(8,6)"),
    )


def hhmm(seconds: Column) -> Column:
    """'HH:mm' text of seconds since midnight."""
    return F.format_string(
        "%02d:%02d", F.floor(seconds / 3600).cast("int"), F.floor((seconds % 3600) / 60).cast("int")
    )


def minus_months(ts: Column, months: int) -> Column:
    """``ts`` moved back by calendar months, keeping the time of day."""
    return ts - F.make_ym_interval(F.lit(0), F.lit(months))
