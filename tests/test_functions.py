"""Edge-case tests for the column expressions."""

import datetime as dt
import math
from zoneinfo import ZoneInfo

import pytest
from dateutil.easter import easter
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from queuecast.clock import RunClock
from queuecast.functions import localtime, parsing, waits
from queuecast.functions.holidays import easter_sunday
from queuecast.functions.numeric import round_half_even
from queuecast.schemas import THRESHOLD_COLUMNS
from tests.support import day, instant


@pytest.fixture(scope="module")
def check(spark):
    """Return a helper that asserts a single-column expression maps each input to its expected output."""

    def check_cases(function, input_type, cases):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {input_type}"
        )
        output_df = input_df.withColumn("time_zone", F.lit("America/New_York")).select(
            function(F.col("value"))
        )
        assert dict(zip(cases, output_df.toArrow()[0].to_pylist())) == cases

    return check_cases


def test_zoned_instant_requires_exact_format_and_valid_time(check):
    valid = [
        "2024-01-10T09:00:00-05:00",
        "2024-01-10T14:00:00Z",
        "2024-01-11T08:00:00+1800",
    ]
    invalid = [
        *(
            f"2024-01-10T09:00:00{suffix}"
            for suffix in [
                "",
                "z",
                "Z\n",
                "+18:01",
                "+05:60",
                "+05",
                ".Z",
                ".0123456789Z",
            ]
        ),
        *(
            f"{date}T09:00:00Z"
            for date in [
                "2023-02-29",
                "0000-01-01",
                "2024-1-10",
                " 2024-01-10",
                "２024-01-10",
            ]
        ),
        *(
            f"2024-01-10{time}Z"
            for time in ["T24:00:00", "T09:00:60", " 09:00:00", "T09:00"]
        ),
        "",
        None,
    ]
    truncated = {"1969-12-31T23:59:59.999999999Z": instant("1969-12-31T23:59:59.999Z")}
    cases = (
        dict.fromkeys(valid, instant("2024-01-10T14:00:00Z"))
        | dict.fromkeys(invalid)
        | truncated
    )
    check(parsing.zoned_instant, "string", cases)


def test_strict_parsing_requires_time_zone_when_offset_is_missing(check):
    cases = {"2024-07-01T09:00:00.5": instant("2024-07-01T13:00:00.5Z"), None: None}
    check(
        lambda text: parsing.zoned_instant(text, F.col("time_zone"), strict=True),
        "string",
        cases,
    )
    with pytest.raises(PySparkException, match="unreadable time: 2024-07-01"):
        check(lambda text: parsing.zoned_instant(text, strict=True), "string", cases)


def test_offset_minutes_preserves_sign(check):
    offsets = {"Z": 0, "+05:30": 330, "-0030": -30, ".5-08:00": -480}
    check(
        parsing.offset_minutes,
        "string",
        {f"2024-01-10T09:00:00{suffix}": n for suffix, n in offsets.items()},
    )


def test_clock_time_parses_manually_entered_formats(check):
    valid = {
        "7pm": "19:00:00",
        "12 AM": "00:00:00",
        "12:05pm": "12:05:00",
        "930": "09:30:00",
        "9.30": "09:30:00",
    }
    invalid = [
        "25:00",
        "13pm",
        "7",
        "7:5",
        "1975",
        "730pm",
        "7:30:00 pm",
        "2023-02-29T07:00:00",
        "dusk",
    ]
    iso_timestamps = {
        "2024-01-10T23:15:07.9+09:00": "23:15:07",
        "2024-01-10T23:15:07": "23:15:07",
    }
    check(parsing.clock_time, "string", valid | iso_timestamps | dict.fromkeys(invalid))


def test_day_key_parses_strings_integers_and_dates(check):
    leap_day = day("2024-02-29")
    check(
        parsing.day_key,
        "string",
        {"2024-02-29": leap_day, "20240229": leap_day, "20230229": None, "2024": None},
    )
    check(parsing.day_key, "int", {20240229: leap_day, 240229: None})
    check(parsing.day_key, "date", {leap_day: leap_day})


def test_operating_day_rolls_over_at_6am(check):
    def format_day_and_minute(ts):
        wall_clock = localtime.to_wall_clock(ts)
        return F.concat_ws(
            " ",
            localtime.operating_day(wall_clock),
            localtime.mins_since_6am(wall_clock),
        )

    before = instant("2024-01-10T05:59:59-05:00")
    after = instant("2024-01-10T06:00:00-05:00")
    check(
        format_day_and_minute,
        "timestamp",
        {before: "2024-01-09 1439", after: "2024-01-10 0"},
    )


def test_dst_gap_shifts_forward_and_overlap_uses_earlier_instant(check):
    def instant_at(minutes):
        return lambda date: localtime.local_to_instant(date, minutes * localtime.MINUTE)

    check(
        instant_at(150),
        "date",
        {day("2024-03-10"): instant("2024-03-10T03:30:00-04:00")},
    )
    check(
        instant_at(90),
        "date",
        {day("2024-11-03"): instant("2024-11-03T01:30:00-04:00")},
    )


def test_nearest_slot_ignores_seconds_and_can_roll_over_to_next_day(check):
    cases = {
        "10T10:07:59": "10T10:00",
        "10T10:08:00": "10T10:15",
        "10T23:53:00": "11T00:00",
    }
    timestamp_cases = {
        instant(f"2024-01-{ts}Z"): instant(f"2024-01-{slot}Z")
        for ts, slot in cases.items()
    }
    check(localtime.nearest_slot, "timestamp", timestamp_cases)
    five_minute_cases = {
        instant("2024-01-10T10:08:00Z"): instant("2024-01-10T10:10:00Z")
    }
    check(
        lambda ts: localtime.nearest_slot(ts, minutes=5), "timestamp", five_minute_cases
    )


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2_000_000_000), min_size=100, max_size=200, unique=True))
def test_zoned_timestamp_format_matches_python_and_round_trips(check, seconds):
    timestamps = [dt.datetime.fromtimestamp(n, dt.UTC) for n in seconds]
    iso_strings = {
        ts: ts.astimezone(ZoneInfo("America/New_York")).isoformat() for ts in timestamps
    }
    check(
        lambda ts: localtime.format_zoned_timestamp(ts, localtime.to_wall_clock(ts)),
        "timestamp",
        iso_strings,
    )
    check(
        parsing.zoned_instant, "string", {text: ts for ts, text in iso_strings.items()}
    )


def test_easter_sunday_matches_dateutil_for_gregorian_years(check):
    check(easter_sunday, "int", {year: easter(year) for year in range(1583, 4100)})


def test_ties_round_to_even(check):
    check(
        lambda value: round_half_even(value, 1),
        "double",
        {0.25: 0.2, 0.75: 0.8, -0.25: -0.2, None: None},
    )


def test_posted_waits_round_up_to_multiple_of_five_and_skip_100(check):
    cases = {-7.0: 0, 0.1: 5, 95.0: 95, 95.1: 105, 100.0: 105, 101.0: 105}
    invalid = dict.fromkeys([math.nan, math.inf, -2e9, None])
    check(
        lambda score: waits.round_wait(score, F.lit("POSTED")),
        "double",
        cases | invalid,
    )
    check(
        lambda score: waits.round_wait(score, F.lit("ACTUAL")),
        "double",
        {-3.0: 0, 2.5: 2, 3.5: 4, 100.0: 100},
    )


def test_recency_weight_has_two_year_half_life(check):
    check(waits.recency_weight, "int", {0: 1.0, 365: 0.7071, 730: 0.5, -730: 2.0})


@pytest.mark.parametrize(
    ("last_bound", "levels"),
    [(90.0, [1, 2, 9, 10]), (999.0, [None] * 4), (None, [None] * 4)],
)
def test_crowd_level_requires_all_nine_thresholds(spark, last_bound, levels):
    thresholds = dict(zip(THRESHOLD_COLUMNS, [*range(10, 90, 10), last_bound]))
    days_df = spark.createDataFrame(
        [(10.0,), (10.1,), (90.0,), (90.1,), (None,)], "average double"
    )
    input_df = days_df.withColumns(
        {name: F.lit(threshold) for name, threshold in thresholds.items()}
    )
    assert [
        row[0] for row in input_df.select(waits.crowd_level("average")).collect()
    ] == [*levels, None]


def test_labels_use_twelve_hour_clock(check):
    cases = {
        212: "25 # @ 9:32 a.m.",
        365: "25 # @ 12:05 p.m.",
        1080: "25 # @ 12:00 a.m.",
    }
    check(lambda x: waits.point_label(x, F.lit(25)), "int", cases)
    assert [waits.hour_column_name(hour) for hour in (0, 12, 23)] == [
        "hour_midnight",
        "hour_12pm",
        "hour_11pm",
    ]


def test_run_clock_requires_offset_and_uses_utc_date():
    assert RunClock.parse("2025-11-11T22:00:00-05:00").today == day("2025-11-12")
    with pytest.raises(ValueError, match="offset"):
        RunClock.parse("2025-11-12T08:00:00")
