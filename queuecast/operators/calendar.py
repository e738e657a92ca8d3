"""Calendar dimensions: dates, holidays, date groups and seasons.

Each has one row per day since 2005 and grows by about 365 rows a year, so it is always safe to broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from queuecast.clock import HORIZON_YEARS
from queuecast.functions.constants import map_lookup
from queuecast.functions.holidays import (
    HOLIDAY_NAMES,
    NO_HOLIDAY,
    easter_sunday,
    holiday_code,
    iso_weekday,
)

FIRST_DATE = dt.date(2005, 1, 1)

HOLIDAY_COLUMNS = ["park_date", "holidaycode", "holidayname"]
DATE_GROUP_COLUMNS = ["park_date", "date_group_id"]
SEASON_COLUMNS = ["park_date", "season", "season_year"]

# Date group overrides for holidays whose group is not derived from the holiday name.
HOLIDAY_GROUPS = {
    "MLK": "MARTIN_LUTHER_KING_DAY",
    "PMP": "PRESIDENTS_DAY_WITH_MARDI_GRAS",
    "PMM": "MARDI_GRAS_WITH_PRESIDENTS_DAY",
}

# Holiday season rules, highest priority first: (season, holiday codes, days before, days after).
HOLIDAY_SEASONS = [
    ("MLK_JR_DAY", ["MLK"], 3, 2),
    ("PRESIDENTS_DAY", ["PRS", "PMP", "PMM"], 3, 2),
    ("MARDI_GRAS", ["MGR"], 3, 2),
    ("MEMORIAL_DAY", ["MEM"], 3, 2),
    ("LABOR_DAY", ["LAB"], 3, 2),
    ("THANKSGIVING", ["THK"], 1, 1),
    ("CHRISTMAS", ["CME", "CMD", "BOX", "NYE", "NYD"], 1, 1),
    ("EASTER", ["GFR", "EST", "ESS", "ESM"], 1, 1),
    ("JERSEY_WEEK", ["NJC"], 1, 1),
    ("HALLOWEEN", ["HAL"], 1, 1),
    ("VETERANS_DAY", ["VET"], 1, 1),
    ("COLUMBUS_DAY", ["COL"], 1, 1),
]

# The Presidents' Day and Mardi Gras seasons are merged when they are within this many days of each other.
OVERLAP_DAYS = 3


class DateRange(NamedTuple):
    """An inclusive date range; empty if ``last`` is before ``first``."""

    first: dt.date
    last: dt.date


def calendar_range(today: dt.date) -> DateRange:
    """Return the dimensions' date range, ending at yesterday plus the horizon (February 29 is clamped to 28)."""
    yesterday = today - dt.timedelta(days=1)
    day = 28 if (yesterday.month, yesterday.day) == (2, 29) else yesterday.day
    return DateRange(
        FIRST_DATE, dt.date(yesterday.year + HORIZON_YEARS, yesterday.month, day)
    )


def date_spine(spark: SparkSession, date_range: DateRange) -> DataFrame:
    """Generate one ``park_date`` row for each day in the range."""
    offsets = spark.range(
        0, (date_range.last - date_range.first).days + 1, numPartitions=1
    )
    return offsets.select(
        F.date_add(F.lit(date_range.first), F.col("id").cast("int")).alias("park_date")
    )


def build_date_dimension(dates: DataFrame, today: dt.date) -> DataFrame:
    """Build the date dimension: date parts, English labels and calendar-period offsets from ``today``."""
    park_date = F.col("park_date")
    year = F.year(park_date)
    month = F.month(park_date)
    quarter = F.quarter(park_date)
    month_short = F.monthname(park_date)
    weekday_short = F.dayname(park_date)
    year_offset = year - today.year
    return dates.select("park_date").withColumns(
        {
            "year": year,
            "month": month,
            "day": F.day(park_date),
            "day_of_week": iso_weekday(park_date),
            "quarter": quarter,
            "week_of_year": F.weekofyear(park_date),
            "day_of_year": F.dayofyear(park_date),
            "month_name": F.date_format(park_date, "MMMM"),
            "month_mmm": month_short,
            "month_m": F.substring(month_short, 1, 1),
            "day_of_week_name": F.date_format(park_date, "EEEE"),
            "day_of_week_ddd": weekday_short,
            "day_of_week_d": F.substring(weekday_short, 1, 1),
            "month_year_mmm_yyyy": F.date_format(park_date, "MMM-yyyy"),
            "quarter_year_q_yyyy": F.format_string("Q%d-%d", quarter, year),
            "year_yy": F.format_string("'%02d", year % 100),
            "cur_day_offset": F.datediff(park_date, F.lit(today)),
            "cur_month_offset": year_offset * 12 + month - today.month,
            "cur_quarter_offset": year_offset * 4 + quarter - F.quarter(F.lit(today)),
            "cur_year_offset": year_offset,
            "future_date": F.when(park_date > today, "Future").otherwise("Past"),
            "ytd_flag": F.dayofyear(park_date) <= F.dayofyear(F.lit(today)),
            "mtd_flag": F.day(park_date) <= today.day,
            "output_file_label": F.format_string(
                "%d_%02d%s", year, month, F.upper(month_short)
            ),
        }
    )


def classify_dates(dates: DataFrame) -> DataFrame:
    """Assign a holiday, date group and season to each date. The dates must be consecutive."""
    park_date = F.col("park_date")
    return (
        dates.select(park_date, F.year(park_date).alias("year"))
        .withColumn(
            "days_from_easter", F.datediff(park_date, easter_sunday(F.col("year")))
        )
        .withColumn("holidaycode", holiday_code(park_date, F.col("days_from_easter")))
        .withColumn("holidaycode", _merge_adjacent_holidays())
        .withColumn("holidayname", map_lookup(F.col("holidaycode"), HOLIDAY_NAMES))
        .withColumns({"date_group_id": _date_group(), "season": _season()})
        .transform(_merge_overlapping_seasons)
        .select(
            *HOLIDAY_COLUMNS,
            "date_group_id",
            "season",
            _season_year().alias("season_year"),
        )
    )


def _year_window() -> WindowSpec:
    # Partitioning by year is safe: the days on both sides of the year boundary are always the Christmas peak.
    return Window.partitionBy("year").orderBy("park_date")


def _merge_adjacent_holidays() -> Column:
    code = F.col("holidaycode")
    return (
        F.when((code == "PRS") & (F.lead(code).over(_year_window()) == "MGR"), "PMP")
        .when((code == "MGR") & (F.lag(code).over(_year_window()) == "PRS"), "PMM")
        .otherwise(code)
    )


def _easter_relative_season() -> Column:
    season = F.when(F.col("days_from_easter") < 0, "BEFORE_EASTER").otherwise(
        "AFTER_EASTER"
    )
    return F.when(F.month("park_date").between(3, 4), season)


def _date_group() -> Column:
    """Return the ID that groups a date with comparable dates in other years."""
    park_date = F.col("park_date")
    code = F.col("holidaycode")
    week = F.when(F.day(park_date) > 21, "4OR5").otherwise(
        F.ceil(F.day(park_date) / 7).cast("string")
    )
    return F.upper(
        F.coalesce(
            map_lookup(code, HOLIDAY_GROUPS),
            F.when(
                code == "NJC", F.concat(F.lit("JERSEY_WEEK_"), F.dayname(park_date))
            ),
            F.when(code != NO_HOLIDAY, F.translate("holidayname", " '", "_")),
            F.when(
                (F.month(park_date) == 12) & (F.day(park_date) >= 27),
                F.format_string("DEC%d", F.day(park_date)),
            ),
            F.concat_ws(
                "_",
                _easter_relative_season(),
                F.monthname(park_date),
                F.concat(F.lit("WEEK"), week),
                F.dayname(park_date),
            ),
        )
    )


def _holiday_season() -> Column:
    """Return the highest-priority holiday season whose window includes the date."""
    ranks_by_window = defaultdict(dict)
    for rank, (_, codes, days_before, days_after) in enumerate(HOLIDAY_SEASONS):
        ranks_by_window[days_before, days_after].update(dict.fromkeys(codes, rank))
    min_ranks = [
        F.min(map_lookup(F.col("holidaycode"), ranks)).over(
            _year_window().rowsBetween(-days_after, days_before)
        )
        for (days_before, days_after), ranks in ranks_by_window.items()
    ]
    return map_lookup(
        F.least(*min_ranks),
        {rank: rule[0] for rank, rule in enumerate(HOLIDAY_SEASONS)},
    )


def _season() -> Column:
    month = F.month("park_date")
    day_of_month = F.day("park_date")
    is_peak = ((month == 12) & (day_of_month >= 27)) | (
        (month == 1) & (day_of_month == 1)
    )
    default_season = (
        F.when(month == 5, "SPRING")
        .when(month.between(6, 8), "SUMMER")
        .when(month.between(9, 11), "AUTUMN")
        .otherwise("WINTER")
    )
    return F.coalesce(
        F.when(is_peak, "CHRISTMAS_PEAK"),
        _holiday_season(),
        _easter_relative_season(),
        default_season,
    )


def _merge_overlapping_seasons(days: DataFrame) -> DataFrame:
    season = F.col("season")
    overlap_window = _year_window().rowsBetween(-OVERLAP_DAYS, OVERLAP_DAYS)
    overlaps = (season == "PRESIDENTS_DAY") & F.max(season == "MARDI_GRAS").over(
        overlap_window
    )
    merged_season = F.when(
        F.max("overlaps").over(overlap_window), "PRESIDENTS_DAY_MARDI_GRAS"
    ).otherwise(season)
    return days.withColumn("overlaps", overlaps).withColumn("season", merged_season)


def _season_year() -> Column:
    started_prior_year = F.col("season").startswith("CHRISTMAS") & (
        F.month("park_date") == 1
    )
    return F.concat_ws(
        "_", "season", (F.col("year") - started_prior_year.cast("int")).cast("string")
    )
