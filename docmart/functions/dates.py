"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    micros = F.unix_micros(ts.cast("timestamp"))
    day = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(day.cast("int"))


def week_start(day: Column) -> Column:
    """Monday of the ISO week holding ``day`` (a date)."""
    # dayofweek: Sunday = 1 ... Saturday = 7, so Monday maps to 0 days back
    return F.date_sub(day, ((F.dayofweek(day) + 5) % 7).cast("int"))
