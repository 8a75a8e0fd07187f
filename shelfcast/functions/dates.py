"""Calendar features and date bitmap helpers."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    dayofmonth,
    lit,
    month,
    shiftright,
    trunc,
    unix_date,
    weekday,
    weekofyear,
    when,
    year,
)


def utc_now() -> Column:
    """Return the current UTC time as a ``timestamp_ntz`` literal, matching how tables store timestamps."""
    return lit(
        datetime.datetime.now(datetime.UTC).replace(tzinfo=None).isoformat()
    ).cast("timestamp_ntz")


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Extract the year, month, ISO week, day of month and weekday (0 is Monday)."""
    return {
        "year": year(date),
        "month": month(date),
        "week": weekofyear(date),
        "day": dayofmonth(date),
        "weekday": weekday(date),
    }


def month_start(date: Column | str) -> Column:
    """Return the first day of the date's month."""
    return trunc(date, "month").alias("month_start")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date, "week").alias("week_start")


def day_block(date: Column | str) -> Column:
    """Return the index of the 64-day block containing the date."""
    return shiftright(unix_date(date), 6)


def day_bit(date: Column | str) -> Column:
    """Return the single-bit mask for the date within its 64-day block.

    Aggregating a block with ``bit_or`` gives an exact bitmap of its dates. Unlike a distinct count, map-side
    aggregation reduces this to one row per 64 days before the shuffle.
    """
    return call_function(
        "shiftleft", lit(1).cast("long"), unix_date(date).bitwiseAND(63)
    )


def bits_after(block: Column, date: Column | str) -> Column:
    """Return a bitmask of the days in ``block`` that fall after ``date``."""
    later_days_mask = call_function(
        "shiftleft", lit(-2).cast("long"), unix_date(date).bitwiseAND(63)
    )
    return (
        when(block > day_block(date), -1)
        .when(block == day_block(date), later_days_mask)
        .otherwise(0)
    )
