"""Tests for statistics, sketches and chart data against hand-computed or brute-force expected values."""

import datetime as dt
import random
import statistics

import pytest
from queuecast.queries import readings
from queuecast.queries.definitions import SQL_FOLDER, load_definitions
from tests.support import day, instant, collect_sorted_tuples, run_sql

SQL_DEFINITIONS = load_definitions(SQL_FOLDER)
NOON = instant("2024-01-10T12:00:00-05:00")


def assert_quantiles_are_close(estimates_pdf, values_pdf, group_cols, value_col):
    groups = dict(list(values_pdf.groupby(group_cols)[value_col]))
    assert len(estimates_pdf) == len(groups) > 0
    for row in estimates_pdf.to_dict("records"):
        group = groups[tuple(row[key] for key in group_cols)]
        assert row["n_obs"] == len(group)
        for quantile_col in estimates_pdf.columns[len(group_cols) + 1 :]:
            q = int(quantile_col[1:3]) / 100
            assert (group < row[quantile_col]).mean() <= q + 0.01 and (
                group <= row[quantile_col]
            ).mean() >= q - 0.01


def test_approx_distinct_counts_are_within_two_percent(spark, world_dir):
    exact_counts_sql = f"""
        SELECT
            park_code, year(park_date), count(*),
            count(DISTINCT (entity_code, wait_time_type, observed_at)), count(DISTINCT (entity_code, park_date))
        FROM ({SQL_DEFINITIONS["timed_readings"]}) WHERE source = 'facts' GROUP BY ALL ORDER BY ALL"""
    expected_rows = [
        tuple(row.values()) for row in run_sql(exact_counts_sql, world_dir).to_pylist()
    ]
    for actual, expected in zip(
        collect_sorted_tuples(readings.approx_fact_coverage(spark, world_dir)),
        expected_rows,
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.02)
