"""Tests for the opening hours revision report. The hours and observations are synthetic."""

from dataclasses import replace

import pytest
from queuecast.plans.hours_revisions import record_hours_revisions, report_revisions
from queuecast.schemas import PARK_HOURS, WAIT_FACTS_SCHEMA
from tests.support import day, collect_sorted_tuples, unreadable


@pytest.fixture
def hours(spark):
    def make_hours_df(*rows):
        """Build numbered park hours rows from (day in November, opening, closing, extended morning hours flag)."""
        records = []
        for row_number, (date, opening, closing, flag) in enumerate(rows):
            times = (
                f"2025-11-{date}T{time}:00-05:00"
                for time in (opening, opening, closing, closing)
            )
            records.append((row_number, day(f"2025-11-{date}"), "aa", *times, flag, 0))
        return spark.createDataFrame(records, PARK_HOURS)

    return make_hours_df


def test_report_compares_current_hours_with_original_hours(world, warehouse, hours):
    original = [(date, "09:00", "21:00", 0) for date in ("05", "06", "07", "08")]
    revised = [
        ("05", "08:30", "21:00", 0),
        ("06", "10:00", "21:00", 0),
        ("07", "noon", "22:00", 0),
    ]
    inputs = replace(world, overrides={"park_hours": hours(*original, *revised)})
    waits = [
        ("12:00", 30, "POSTED"),
        ("12:00", 35, "POSTED"),
        ("13:00", 40, "POSTED"),
        ("13:00", 8888, "ACTUAL"),
    ]
    observations = [
        ("AA1", f"2025-11-05T{time}:00-05:00", *rest) for time, *rest in waits
    ]
    warehouse["wait_facts"].replace(
        world.spark.createDataFrame(observations, WAIT_FACTS_SCHEMA)
    )

    def collect_report():
        return collect_sorted_tuples(
            report_revisions(inputs, warehouse).drop(
                "park_code", "opening_time", "closing_time"
            )
        )

    assert collect_report() == [
        (day("2025-11-05"), 2, -30, 0, True, 1, 2),
        (day("2025-11-06"), 2, 60, 0, True, 0, 0),
    ]
    extended = ("05", "08:30", "23:00", 0)
    flagged = ("08", "09:00", "21:00", 1)
    new_day = ("09", "07:00", "21:00", 0)
    record_hours_revisions(
        hours(extended, original[1], flagged, new_day), "desk", warehouse
    )
    with unreadable(warehouse.path, "wait_facts", "settled_observations"):
        assert collect_report() == [
            (day("2025-11-05"), 3, -30, 120, True, 1, 2),
            (day("2025-11-08"), 2, 0, 0, True, 0, 0),
        ]
