"""Calendar buckets over zone-less timestamps.

Times are stored without a zone and are never shifted: hour and weekday are
read from the stored clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airgrid import spec


def reading_date(ts: Column) -> Column:
    """Calendar date of a stored timestamp."""
    return F.to_date(ts)


def day_type(ts: Column) -> Column:
    """'Weekend' on Saturday or Sunday, else 'Weekday'."""
    return F.when(F.dayofweek(F.to_date(ts)).isin(1, 7), F.lit(spec.WEEKEND)).otherwise(
        F.lit(spec.WEEKDAY)
    )


def time_of_day(ts: Column) -> Column:
    """Daytime for hours 6 to 18 inclusive, night otherwise."""
    return F.when(F.hour(ts).between(6, 18), F.lit(spec.DAYTIME)).otherwise(
        F.lit(spec.NIGHTTIME)
    )


def time_period(ts: Column) -> Column:
    """Traffic period of the hour: morning rush, evening rush, late night, off-peak."""
    h = F.hour(ts)
    return (
        F.when(h.between(7, 10), F.lit(spec.MORNING_RUSH))
        .when(h.between(17, 21), F.lit(spec.EVENING_RUSH))
        .when(h.between(22, 23) | h.between(0, 4), F.lit(spec.LATE_NIGHT))
        .otherwise(F.lit(spec.OFF_PEAK))
    )


def day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the stored date; zone-free."""
    return F.unix_date(F.to_date(ts))
