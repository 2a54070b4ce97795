"""Date and time expressions over ``timestamp_ntz`` values, independent of time zone and locale."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTHS = "January February March April May June July August September October November December".split()
_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

DELIVERY_HOUR = 8


def timestamp_ntz_lit(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the datetime in the system time zone."""
    return F.lit(moment.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def delivery_time(day: Column) -> Column:
    """Return the day's delivery cutoff timestamp. Payments after the cutoff are future-dated."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(DELIVERY_HOUR))


def epoch_seconds(moment: Column) -> Column:
    """Return the seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return (
        (moment - timestamp_ntz_lit(datetime(1970, 1, 1)))
        .cast("decimal(18, 6)")
        .cast("double")
    )


def month_name(moment: Column) -> Column:
    """Return the full English month name."""
    return F.get(F.lit(_MONTHS), F.month(moment) - 1)


def weekday_name(moment: Column) -> Column:
    """Return the full English weekday name."""
    return F.get(F.lit(_WEEKDAYS), F.weekday(moment))


def is_weekend(moment: Column) -> Column:
    """Return true for Saturday and Sunday."""
    return F.weekday(moment) >= _WEEKDAYS.index("Saturday")


def month_index(moment: Column) -> Column:
    """Return a month index that increases by 1 each calendar month, including across year boundaries."""
    return F.year(moment) * 12 + F.month(moment) - 1


def month_label(index: Column) -> Column:
    """Format a ``month_index`` as yyyy-MM."""
    year = F.floor(index / 12)
    month = F.pmod(index, 12) + 1
    return F.when(index.isNotNull(), F.format_string("%04d-%02d", year, month))
