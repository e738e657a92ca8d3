"""Holidays that affect park attendance, and column expressions to identify them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from queuecast.functions.constants import map_lookup

NO_HOLIDAY = "NONE"

# Holiday codes and their display names, in calendar order.
HOLIDAY_NAMES = {
    "NYD": "New Year's Day",
    "MLK": "Martin Luther King Jr. Day",
    "PRS": "Presidents' Day",
    "PMP": "Presidents' Day / Mardi Gras (Presidents' Day)",
    "PMM": "Presidents' Day / Mardi Gras (Mardi Gras)",
    "MGR": "Mardi Gras",
    "ASH": "Ash Wednesday",
    "GFR": "Good Friday",
    "EST": "Easter Saturday",
    "ESS": "Easter Sunday",
    "ESM": "Easter Monday",
    "MEM": "Memorial Day",
    "IND": "Independence Day",
    "LAB": "Labor Day",
    "COL": "Columbus Day",
    "HAL": "Halloween",
    "NJC": "Jersey Week",
    "VET": "Veterans Day",
    "THK": "Thanksgiving",
    "CME": "Christmas Eve",
    "CMD": "Christmas Day",
    "BOX": "Boxing Day",
    "NYE": "New Year's Eve",
    NO_HOLIDAY: "None",
}

# Holidays on a fixed month and day. They are not shifted when they fall on a weekend.
FIXED_DATES = {
    "01-01": "NYD",
    "07-04": "IND",
    "10-31": "HAL",
    "11-11": "VET",
    "12-24": "CME",
    "12-25": "CMD",
    "12-26": "BOX",
    "12-31": "NYE",
}

# Holidays on given ISO weekdays within a seven-day range: (code, start month-day, end month-day, weekdays).
FLOATING_DATES = [
    ("MLK", "01-15", "01-21", [1]),
    ("PRS", "02-15", "02-21", [1]),
    ("MEM", "05-25", "05-31", [1]),
    ("LAB", "09-01", "09-07", [1]),
    ("COL", "10-08", "10-14", [1]),
    ("NJC", "11-02", "11-08", [2, 3, 4, 5, 6]),
    ("THK", "11-22", "11-28", [4]),
]

# Holidays keyed by their offset in days from Easter Sunday.
EASTER_OFFSETS = {-47: "MGR", -46: "ASH", -2: "GFR", -1: "EST", 0: "ESS", 1: "ESM"}


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def easter_sunday(year: Column) -> Column:
    """Return Gregorian Easter: the first Sunday after the paschal full moon, computed from the epact."""
    golden_number = year % 19 + 1
    century = F.floor(year / 100) + 1
    dropped_leap_days = F.floor(3 * century / 4) - 12
    lunar_correction = F.floor((8 * century + 5) / 25) - 5
    epact = F.pmod(
        11 * golden_number + 20 + lunar_correction - dropped_leap_days, F.lit(30)
    )
    days_after_equinox = (
        F.when(epact == 24, 28)
        .when((epact == 25) & (golden_number > 11), 27)
        .otherwise((53 - epact) % 30)
    )
    full_moon = F.date_add(
        F.make_date(year, F.lit(3), F.lit(21)), days_after_equinox.cast("int")
    )
    return F.next_day(full_moon, "Sunday")


def holiday_code(day: Column, days_from_easter: Column) -> Column:
    """Return the holiday code for ``day``, without considering adjacent days."""
    month_day = F.substring(day.cast("string"), -5, 5)
    weekday = iso_weekday(day)
    floating_codes = [
        F.when(month_day.between(start, end) & weekday.isin(weekdays), code)
        for code, start, end, weekdays in FLOATING_DATES
    ]
    return F.coalesce(
        map_lookup(month_day, FIXED_DATES),
        *floating_codes,
        map_lookup(days_from_easter, EASTER_OFFSETS),
        F.lit(NO_HOLIDAY),
    )
