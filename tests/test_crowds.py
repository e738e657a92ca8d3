"""Tests for crowd thresholds and merging crowd calendar versions."""

import datetime as dt

import numpy as np
from queuecast.operators.crowds import merge_calendar
from queuecast.queries import crowds
from queuecast.schemas import (
    CROWD_CALENDAR_SCHEMA,
    ENTITY_DAY_KEY,
    MIDDAY_AVERAGE_COLUMN,
    THRESHOLD_COLUMNS,
)
from tests.small_world import generate_test_dataset
from tests.support import day, collect_sorted_tuples

MULTIPLES_OF_TEN = [10.0 * n for n in range(1, 11)]


def test_merge_keeps_latest_version_published_before_each_date(spark):
    def make_calendar_rows(code, effective_day, days):
        return [
            (
                code,
                dt.date(2025, 1, n),
                1.0,
                dt.date(2025, 1, effective_day),
                *MULTIPLES_OF_TEN[:9],
                1,
            )
            for n in days
        ]

    stored_rows = (
        make_calendar_rows("old", 8, [8, 10, 11])
        + make_calendar_rows("old", 9, [10])
        + make_calendar_rows("old", 10, [12])
    )
    new_rows = make_calendar_rows("old", 10, [9, 10, 11, 12]) + make_calendar_rows(
        "first", 10, [9, 11]
    )
    merged_df = merge_calendar(
        *(
            spark.createDataFrame(rows, CROWD_CALENDAR_SCHEMA)
            for rows in (stored_rows, new_rows)
        )
    )
    rows = collect_sorted_tuples(merged_df, *ENTITY_DAY_KEY, "effective_date", "origin")
    assert [
        (code, date.day, effective_date.day, origin)
        for code, date, effective_date, origin in rows
    ] == [
        ("first", 9, 10, "new"),
        ("first", 11, 10, "new"),
        ("old", 10, 9, "stored"),
        ("old", 11, 10, "new"),
        ("old", 12, 10, "stored"),
    ]


def test_calendar_refresh_matches_reference_merge(spark, world_dir):
    today = day("2025-11-12")
    stored_rows = generate_test_dataset()["stored_calendar"]
    threshold_rows = collect_sorted_tuples(
        crowds.crowd_thresholds(spark, world_dir), "entity_code", *THRESHOLD_COLUMNS
    )
    thresholds_by_entity = {code: thresholds for code, *thresholds in threshold_rows}

    def get_crowd_level(code, wait):
        return (
            None
            if 999.0 in thresholds_by_entity[code]
            else 1 + sum(threshold < wait for threshold in thresholds_by_entity[code])
        )

    averages = collect_sorted_tuples(crowds.forecast_daily_averages(spark, world_dir))
    new_rows = [
        (
            code,
            date,
            wait,
            today,
            *thresholds_by_entity[code],
            get_crowd_level(code, wait),
        )
        for code, date, _, wait in averages
    ]
    candidates = [(*row, "new") for row in new_rows] + [
        (*row, "stored") for row in stored_rows
    ]
    latest_by_key = {
        row[:2]: row
        for row in sorted(candidates, key=lambda row: row[3])
        if row[3] < row[1]
    }
    assert collect_sorted_tuples(crowds.crowd_calendar_refresh(spark, world_dir)) == [
        latest_by_key[key] for key in sorted(latest_by_key)
    ]


def test_observed_levels_cluster_entity_days_by_nearest_mean(spark, world_dir):
    averages = (
        crowds.observed_daily_averages(spark, world_dir)
        .toPandas()
        .groupby("entity_code")[MIDDAY_AVERAGE_COLUMN]
    )
    level_stats = (
        crowds.observed_crowd_thresholds(spark, world_dir)
        .toPandas()
        .sort_values("crowd_level")
    )
    assert set(level_stats.entity_code) == {
        code for code, values in averages if values.nunique() >= 10
    }
    for code, levels in level_stats.groupby("entity_code"):
        values = averages.get_group(code)
        cluster_ids = np.abs(
            values.to_numpy()[:, None] - levels.mean_avg.to_numpy()
        ).argmin(axis=1)
        expected = values.groupby(cluster_ids).agg(["count", "min", "mean", "max"])
        np.testing.assert_allclose(
            levels[["n_days", "min_avg", "mean_avg", "max_avg"]], expected
        )
        assert set(levels.entity_days) == {len(values)}
