"""Tests for forecasting from stored history and restating its opening hours. The ingested hours are synthetic."""

from dataclasses import replace

import pytest
from queuecast.plans.hours_revisions import record_hours_revisions, with_hours_revisions
from queuecast.schemas import PARK_HOURS
from queuecast.sources.workspace import materialize
from tests.support import day

# Keep enough of the forecast horizon to cover a newly published day and the comparable day of the next year.
RETAINED_DAYS_FILTER = "id_park_day_id < '2026-01-08' OR id_park_day_id BETWEEN '2027-01-01' AND '2027-01-07'"


@pytest.fixture(scope="module")
def history(world):
    return materialize(world.features.rows().filter(RETAINED_DAYS_FILTER), "history")


def make_hours_row(park_code, date, opening_time, closing_time, offset):
    return (
        day(date),
        park_code,
        *[f"{date}T{opening_time}{offset}"] * 2,
        *[f"{date}T{closing_time}{offset}"] * 2,
        0,
        0,
    )


def test_resent_revision_is_deduplicated_and_does_not_override_later_revision(
    world, warehouse
):
    def record_and_get_opening_hour(source, opening_hour):
        rows = [
            (
                1,
                *make_hours_row(
                    "aa", "2025-11-11", f"{opening_hour:02}:00:00", "21:00:00", "-05:00"
                ),
            )
        ]
        record_hours_revisions(
            world.spark.createDataFrame(rows, PARK_HOURS), source, warehouse
        )
        revised_df = with_hours_revisions(world, warehouse).published_hours
        assert revised_df.count() == world.published_hours.count()
        return (
            revised_df.filter("park_code = 'AA' AND park_date = '2025-11-11'")
            .first()
            .opening_hour
        )

    revisions = [("feed", 10), ("desk", 11), ("feed", 10), ("feed", 8), ("feed", 10)]
    assert [record_and_get_opening_hour(*revision) for revision in revisions] == [
        10,
        11,
        11,
        8,
        10,
    ]
    assert warehouse["hours_revisions"].read().count() == 4
