"""Strict parsers for text fields in source feeds. Each returns null for unrecognized input.

Spark's casts are lenient: they trim, accept partial dates and assume the session time zone. So a regex
validates the format, and the cast only checks calendar validity and converts the value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from queuecast.functions.localtime import format_clock_fields

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_OFFSET = r"(?:Z|[+-](?:(?:0\d|1[0-7]):?[0-5]\d|18:?00))"
_FREEFORM_TIME = (
    r"\A(\d\d?)(?:(?:[:.]|(?=\d\d\z))([0-5]\d))?(?:[:.]([0-5]\d)| *((?i)[ap]m))?\z"
)

# Maximum difference between a timestamp string's date and its local date or operating day in any time zone.
ZONE_MARGIN_DAYS = 2

# Placeholders for a missing value in manually entered time fields.
NULL_TOKENS = ("", "na", "null", "none")


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def zoned_instant(
    text: Column, assumed_zone: Column | None = None, strict: bool = False
) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.fraction]`` plus ``Z``, ``+/-HH:MM`` or ``+/-HHMM``, truncating to milliseconds.

    Args:
        text: The string column to parse.
        assumed_zone: The IANA time zone for values without an offset. If omitted, such values are invalid.
        strict: Fail the job on invalid input instead of returning null.
    """
    local_pattern = rf"{_DATE}T{_TIME}(?:\.\d{{1,9}})?"
    zoned_text = F.when(_full_match(text, local_pattern + _OFFSET), text)
    if assumed_zone is not None:
        zoned_text = zoned_text.when(
            _full_match(text, local_pattern), F.concat(text, F.lit(" "), assumed_zone)
        )
    instant = F.timestamp_millis(F.unix_millis(zoned_text.try_cast("timestamp")))
    if strict:
        return F.coalesce(
            instant,
            F.when(
                text.isNotNull(),
                F.raise_error(F.concat(F.lit("unreadable time: "), text)),
            ),
        )
    return instant


def may_be_in_date_range(
    zoned: Column, start: dt.date, end: dt.date | None = None
) -> Column:
    """Return false for timestamp strings that fall outside ``start`` to ``end`` (inclusive) in every time zone.

    The strings start with a date, so this is a plain comparison that supports Parquet predicate pushdown and
    avoids reading and parsing irrelevant years.
    """
    meets_lower_bound = zoned >= F.date_sub(F.lit(start), ZONE_MARGIN_DAYS).cast(
        "string"
    )
    if end is None or end.year == dt.MAXYEAR:
        return meets_lower_bound
    return meets_lower_bound & (
        zoned < F.date_add(F.lit(end), ZONE_MARGIN_DAYS + 1).cast("string")
    )


def offset_minutes(zoned: Column) -> Column:
    """Extract the signed UTC offset in minutes from a string accepted by :func:`zoned_instant`."""
    hhmm = F.substring(F.replace(zoned, F.lit(":")), -5, 5).try_cast("int")
    return F.when(zoned.endswith("Z"), 0).otherwise(
        (hhmm / 100).cast("int") * 60 + hhmm % 100
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in ``YYYY-MM-DD`` format."""
    return F.when(_full_match(text, _DATE), text.try_cast("date"))


def day_key(key: Column) -> Column:
    """Parse a date key given as a date, a ``YYYY-MM-DD`` string, or a ``YYYYMMDD`` string or number."""
    return parse_iso_date(
        F.regexp_replace(key.cast("string"), r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3")
    )


def parse_integer(text: Column) -> Column:
    """Parse an integer of one to nine digits with an optional minus sign."""
    return F.when(_full_match(text, r"-?\d{1,9}"), text.try_cast("int"))


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, case-insensitively."""
    return F.when(_full_match(text, "(?i)true|false"), text.try_cast("boolean"))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(" \t\n\x0b\f\r"))


def clock_time(text: Column) -> Column:
    """Normalize an ISO datetime or a time like ``7pm``, ``7:30 pm``, ``1930``, ``9.30``, ``19:30:15`` to ``HH:MM:SS``."""
    is_local_datetime = (
        _full_match(text, f"{_DATE}T{_TIME}") & text.try_cast("date").isNotNull()
    )
    is_datetime = is_local_datetime | zoned_instant(text).isNotNull()
    return F.when(is_datetime, F.substring(text, 12, 8)).otherwise(
        _parse_freeform_time(text)
    )


def _parse_freeform_time(text: Column) -> Column:
    hour, minute, second, am_pm = (
        F.regexp_extract(text, _FREEFORM_TIME, group) for group in range(1, 5)
    )
    hour, am_pm = hour.try_cast("int"), F.lower(am_pm)
    hour = (
        F.when((am_pm == "am") & (hour == 12), 0)
        .when((am_pm == "pm") & (hour != 12), hour + 12)
        .otherwise(hour)
    )
    # A bare number such as "7" is ambiguous: it could be AM or PM.
    is_unambiguous = (minute != "") | (am_pm != "")
    minute, second = (
        F.coalesce(field.try_cast("int"), F.lit(0)) for field in (minute, second)
    )
    return F.when(
        is_unambiguous & (hour <= 23), format_clock_fields(hour, minute, second)
    )
