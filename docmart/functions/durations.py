"""Exact decimal arithmetic on durations.

Durations are stored in minutes with two decimals, rounded half away from
zero per row; means are the exact decimal sum over the count, rounded once.
Everything stays in decimal arithmetic: a double would round 60.3 seconds
to 1.00 minutes instead of 1.01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES = "decimal(10,2)"
TOTAL_MINUTES = "decimal(20,2)"
_MICROS_PER_MINUTE = 60_000_000


def micros_between(start: Column, end: Column) -> Column:
    """end - start in microseconds (a zone-less timestamp is read as UTC)."""
    return F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))


def minutes_between(start: Column, end: Column) -> Column:
    """(end - start) in minutes, rounded half away from zero to two places.

    NULL if either side is NULL, and for spans of over 190 years, which the column
    can't hold; negative spans stay negative. The decimal
    quotient keeps nine places, far below the 1/60,000,000 spacing of
    microsecond inputs, so the final rounding is exact.
    """
    micros = micros_between(start, end).cast("decimal(20,0)")
    return F.round(micros / F.lit(_MICROS_PER_MINUTE), 2).try_cast(MINUTES)


def seconds_between(start: Column, end: Column) -> Column:
    """(end - start) in whole seconds, truncated toward zero."""
    micros = micros_between(start, end)
    return (F.signum(micros) * F.floor(F.abs(micros) / F.lit(1_000_000))).cast("long")


def exact_mean(total: Column, count: Column, type_name: str = MINUTES) -> Column:
    """sum / count of decimals, rounded half away from zero to two places.

    NULL when the count is 0. ``avg`` is not used: on decimals it goes
    through a double and rounds to six places first.
    """
    divisor = F.when(count > 0, count).cast("decimal(20,0)")
    return F.round(total.cast("decimal(20,2)") / divisor, 2).cast(type_name)
