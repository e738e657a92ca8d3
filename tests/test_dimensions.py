"""Tests for the calendar, imputed park hours and the slot grid, using hand-computed expected values."""

import pytest

from queuecast.clock import RunClock
from queuecast.operators import hours
from queuecast.operators.calendar import (
    DateRange,
    calendar_range,
    classify_dates,
    date_spine,
)
from queuecast.operators.slots import build_slot_grid
from queuecast.parks import default_parks
from queuecast.schemas import PARK_HOURS
from tests.support import day, instant, collect_sorted_tuples

CALENDAR_ROWS = [
    ("2023-02-20", "PMP", "PRESIDENTS_DAY_WITH_MARDI_GRAS", "PRESIDENTS_DAY_2023"),
    ("2023-02-21", "PMM", "MARDI_GRAS_WITH_PRESIDENTS_DAY", "PRESIDENTS_DAY_2023"),
    ("2024-01-01", "NYD", "NEW_YEARS_DAY", "CHRISTMAS_PEAK_2023"),
    ("2024-01-02", "NONE", "JAN_WEEK1_TUE", "CHRISTMAS_2023"),
    ("2024-01-03", "NONE", "JAN_WEEK1_WED", "WINTER_2024"),
    ("2024-01-12", "NONE", "JAN_WEEK2_FRI", "MLK_JR_DAY_2024"),
    ("2024-02-12", "NONE", "FEB_WEEK2_MON", "MARDI_GRAS_2024"),
    ("2024-02-13", "MGR", "MARDI_GRAS", "PRESIDENTS_DAY_MARDI_GRAS_2024"),
    ("2024-02-21", "NONE", "FEB_WEEK3_WED", "PRESIDENTS_DAY_MARDI_GRAS_2024"),
    ("2024-02-22", "NONE", "FEB_WEEK4OR5_THU", "WINTER_2024"),
    ("2024-03-28", "NONE", "BEFORE_EASTER_MAR_WEEK4OR5_THU", "EASTER_2024"),
    ("2024-03-31", "ESS", "EASTER_SUNDAY", "EASTER_2024"),
    ("2024-04-03", "NONE", "AFTER_EASTER_APR_WEEK1_WED", "AFTER_EASTER_2024"),
    ("2024-07-04", "IND", "INDEPENDENCE_DAY", "SUMMER_2024"),
    ("2024-11-01", "NONE", "NOV_WEEK1_FRI", "JERSEY_WEEK_2024"),
    ("2024-11-02", "NJC", "JERSEY_WEEK_SAT", "JERSEY_WEEK_2024"),
    ("2024-12-27", "NONE", "DEC27", "CHRISTMAS_PEAK_2024"),
]


def test_classifies_holidays_date_groups_and_seasons(spark):
    classified_df = classify_dates(
        date_spine(spark, DateRange(day("2023-01-01"), day("2024-12-31")))
    )
    rows = set(
        collect_sorted_tuples(
            classified_df, "park_date", "holidaycode", "date_group_id", "season_year"
        )
    )
    assert {(day(date), *rest) for date, *rest in CALENDAR_ROWS} <= rows


def test_calendar_ends_two_years_after_previous_day(spark):
    assert calendar_range(day("2025-11-12")).last == day("2027-11-11")
    assert calendar_range(day("2024-03-01")).last == day("2026-02-28")
    assert date_spine(spark, calendar_range(day("2001-01-01"))).isEmpty()


def test_imputes_missing_hours_from_latest_valid_donor_in_date_group(spark):
    def make_hours_row(row_no, date, opening_time, closing_time):
        opening, closing = (
            f"{date}T{time}:00-05:00" for time in (opening_time, closing_time)
        )
        return row_no, day(date), "mk", opening, opening, closing, closing, 1, 0

    feed_rows = [
        make_hours_row(1, "2021-01-13", "08:30", "01:00"),
        make_hours_row(2, "2022-01-12", "07:00", "22:00"),
        make_hours_row(3, "2023-01-11", "09:00", "16:00"),
    ]
    date_range = DateRange(day("2020-01-01"), day("2025-01-31"))
    calendar_df = classify_dates(date_spine(spark, date_range)).filter(
        "date_group_id = 'JAN_WEEK2_WED'"
    )
    published_df = hours.published_hours(
        spark.createDataFrame(feed_rows, PARK_HOURS), default_parks(spark)
    )
    filled_df = hours.fill_hours(
        hours.build_park_day_spine(published_df, date_range), published_df, calendar_df
    )
    assert collect_sorted_tuples(
        filled_df,
        "park_date",
        "closing_time",
        "hours_open",
        "emh_morning",
        "is_valid_donor",
        "source",
    ) == [
        (
            day("2020-01-08"),
            instant("2020-01-08T21:00-05:00"),
            12.0,
            0,
            False,
            "DEFAULT",
        ),
        (
            day("2021-01-13"),
            instant("2021-01-14T01:00-05:00"),
            16.5,
            1,
            True,
            "OFFICIAL",
        ),
        (
            day("2022-01-12"),
            instant("2022-01-12T22:00-05:00"),
            15.0,
            1,
            False,
            "OFFICIAL",
        ),
        (
            day("2023-01-11"),
            instant("2023-01-11T16:00-05:00"),
            7.0,
            1,
            False,
            "OFFICIAL",
        ),
        (day("2024-01-10"), instant("2024-01-11T01:00-05:00"), 16.5, 1, False, "DONOR"),
        (day("2025-01-08"), instant("2025-01-09T01:00-05:00"), 16.5, 1, False, "DONOR"),
    ]


@pytest.mark.parametrize(
    ("run_time", "first_day"), [("05:59", "2024-01-10"), ("06:00", "2024-01-11")]
)
def test_slot_grid_starts_on_next_operating_day_and_handles_dst(
    spark, run_time, first_day
):
    park_df = default_parks(spark).filter("park_code = 'MK'")
    grid_df = build_slot_grid(
        park_df, RunClock.parse(f"2024-01-10T{run_time}:00-05:00")
    )
    slots_per_day = dict(collect_sorted_tuples(grid_df.groupBy("park_date").count()))
    assert (min(slots_per_day), max(slots_per_day)) == (
        day(first_day),
        day("2026-01-09"),
    )
    assert [
        slots_per_day[day(date)] for date in ("2024-01-11", "2024-03-09", "2024-11-02")
    ] == [85, 81, 89]
