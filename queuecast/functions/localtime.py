"""Park-local time expressions, independent of the session time zone.

A *wall-clock* value is a long holding the park's local time as microseconds since 1970-01-01 00:00.
It takes one time zone conversion, and every local field then needs only integer arithmetic. Spark's ``hour``,
``to_date`` and ``date_format`` are avoided because they depend on the session time zone.

An *operating day* runs from 06:00 to 05:59, so hours after midnight belong to the previous date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MINUTES_PER_DAY = 1440
DAY_START_HOUR = 6
SLOT_MINUTES = 15
SLOT = SLOT_MINUTES * MINUTE


def to_wall_clock(instant: Column | str, zone_col: str = "time_zone") -> Column:
    """Convert ``instant`` to a wall-clock value, using the IANA time zone in column ``zone_col``."""
    return F.unix_micros(F.from_utc_timestamp(instant, F.col(zone_col)))


def local_to_instant(
    day: Column | str, time_micros: Column | int, zone_col: str = "time_zone"
) -> Column:
    """Convert a local date and time of day (``time_micros`` microseconds since midnight) to an instant.

    A time in a DST gap is shifted forward by the gap length; an ambiguous time resolves to the earlier instant.
    """
    wall_clock = F.unix_date(day).cast("long") * DAY + time_micros
    return F.to_utc_timestamp(F.timestamp_micros(wall_clock), F.col(zone_col))


def local_time(wall_clock: Column) -> Column:
    """Convert a wall-clock value to ``timestamp_ntz``."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + wall_clock * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def local_date(wall_clock: Column) -> Column:
    """Return the local calendar date of a wall-clock value."""
    return F.date_from_unix_date(F.floor(wall_clock / DAY).cast("int"))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC calendar date of an instant."""
    return local_date(F.unix_micros(instant))


def dates_between(start: Column, end: Column) -> Column:
    """Return the array of dates from ``start`` to ``end`` inclusive, or null if ``end`` is before ``start``."""
    days = F.sequence(F.unix_date(start), F.unix_date(end))
    return F.when(
        start <= end, F.transform(days, lambda day: F.date_from_unix_date(day))
    )


def micros_since_midnight(wall_clock: Column) -> Column:
    """Return the microseconds since local midnight."""
    return F.pmod(wall_clock, F.lit(DAY))


def minute_of_day(wall_clock: Column) -> Column:
    """Return the whole minutes since local midnight, 0-1439."""
    return (micros_since_midnight(wall_clock) / MINUTE).cast("int")


def hour_of_day(wall_clock: Column) -> Column:
    """Return the local hour, 0-23."""
    return (micros_since_midnight(wall_clock) / HOUR).cast("int")


def decimal_hour(wall_clock: Column) -> Column:
    """Return hour + minute / 60, so 09:30 is 9.5 and 01:00 is 1.0."""
    return hour_of_day(wall_clock) + minute_of_day(wall_clock) % 60 / 60


def operating_day(wall_clock: Column) -> Column:
    """Return the local date, or the previous date for times before 06:00."""
    return local_date(wall_clock - DAY_START_HOUR * HOUR)


def mins_since_6am(wall_clock: Column) -> Column:
    """Return the whole wall-clock minutes since the start of the operating day, 0-1439."""
    return minute_of_day(wall_clock - DAY_START_HOUR * HOUR)


def clock_hour(minutes_into_day: Column) -> Column:
    """Convert minutes since the start of the operating day to the local hour, 0-23."""
    return ((minutes_into_day / 60).cast("int") + DAY_START_HOUR) % 24


def elapsed_time(start: Column | str, end: Column | str, unit: int) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional units, unaffected by DST transitions."""
    return (F.unix_micros(end) - F.unix_micros(start)) / unit


def slot_index(instant: Column | str) -> Column:
    """Return the index of the 15-minute slot containing ``instant``, counted from the Unix epoch."""
    return F.floor(F.unix_micros(instant) / SLOT).cast("int")


def slot_start(number: Column) -> Column:
    """Return the start timestamp of the 15-minute slot with the given index."""
    return F.timestamp_micros(number.cast("long") * SLOT)


def is_slot_boundary(instant: Column | str) -> Column:
    """Return whether ``instant`` falls exactly on a 15-minute boundary."""
    return F.unix_micros(instant) % SLOT == 0


def nearest_slot(instant: Column | str, minutes: int = SLOT_MINUTES) -> Column:
    """Truncate seconds, then round to the nearest multiple of ``minutes``: 10:07:59 gives 10:00, 10:08 gives 10:15."""
    n_slots = F.rint(F.floor(F.unix_micros(instant) / MINUTE) / minutes)
    return F.timestamp_micros(n_slots.cast("long") * (minutes * MINUTE))


def format_clock_fields(*fields: Column) -> Column:
    """Format hours, minutes and optional seconds as ``HH:MM[:SS]``; null if any field is null."""
    padded = [F.lpad(field.cast("int").cast("string"), 2, "0") for field in fields]
    return F.concat(padded[0], *(F.concat(F.lit(":"), field) for field in padded[1:]))


def format_time(wall_clock: Column) -> Column:
    """Format the time of day as ``HH:MM:SS``."""
    return F.substring(
        F.substring_index(local_time(wall_clock).cast("string"), " ", -1), 1, 8
    )


def format_zoned_timestamp(instant: Column | str, wall_clock: Column) -> Column:
    """Format an instant as ISO 8601 local time with a UTC offset, such as ``2025-11-02T01:15:00-05:00``."""
    offset = (wall_clock - F.unix_micros(instant)) / MINUTE
    return F.concat(
        local_date(wall_clock).cast("string"),
        F.lit("T"),
        format_time(wall_clock),
        F.when(offset < 0, "-").otherwise("+"),
        format_clock_fields(F.abs(offset) / 60, F.abs(offset) % 60),
    )
