"""Time bucketing that does not depend on the session time zone.

Epoch arithmetic on ``unix_seconds`` gives UTC days and hours whatever
``spark.sql.session.timeZone`` is, and stays inside whole-stage codegen.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def round_timestamp(ts: Column | str, unit: str) -> Column:
    """Start of the UTC second, minute, hour or day holding ``ts``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    step = _UNITS[unit]
    return F.timestamp_seconds(F.floor(F.unix_seconds(col) / step) * step)


def date_end(day: Column | str) -> Column:
    """Midnight UTC after a date, as a timestamp."""
    col = F.col(day) if isinstance(day, str) else day
    return F.timestamp_seconds((F.unix_date(col).cast("long") + 1) * 86400)


def utc(text: str) -> datetime:
    """A timezone-aware UTC literal, e.g. ``utc('2024-04-01')``; pushes down as a filter."""
    value = datetime.fromisoformat(text)
    return value.replace(tzinfo=timezone.utc) if value.tzinfo is None else value
