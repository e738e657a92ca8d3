"""Tests that scores packed into per-day arrays until write time produce the same rows as unpacked scores."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from queuecast.functions.localtime import slot_index
from queuecast.operators import forecasts
from queuecast.operators.slots import packed_slots
from queuecast.queries import DEFAULT_CLOCK
from queuecast.schemas import FORECAST_LOG_SCHEMA, SERIES_DAY_KEY
from queuecast.sources.tables import empty_table
from tests.support import collect_sorted_tuples

FIRST_NOON = dt.datetime(2025, 11, 13, 12, tzinfo=dt.UTC)


@pytest.fixture
def scored_days(spark):
    """Return three days of four slots per series, covering each wait type and both modeled and derived series."""
    series_values = "('A', 'POSTED', false), ('A', 'ACTUAL', true), ('B', 'POSTED', true), ('C', 'PRIORITY', false)"
    series_df = spark.sql(
        f"FROM VALUES {series_values} AS series(id_entity_code, meta_wait_time_type, is_derived)"
    )
    first_slot = slot_index(F.lit(FIRST_NOON)) + 96 * F.col("day")
    return series_df.withColumn("day", F.explode(F.lit([0, 1, 2]))).select(
        *series_df.columns,
        F.date_add(F.lit(FIRST_NOON.date()), "day").alias("id_park_day_id"),
        F.sequence(first_slot + 3, first_slot).alias("points"),
        F.lit([97.2, -3.0, float("nan"), 12.5]).alias("estimates"),
        F.lit([45, 30, 15, 0]).alias("pred_mins_since_6am"),
    )


def test_published_packed_scores_match_unpacked_scores(scored_days, warehouse):
    stored_df = warehouse.publish(
        "scores", forecasts.pack_scores(scored_days), clustered=True
    )
    assert (
        stored_df.count() == 48
        and stored_df.exceptAll(
            forecasts.unpack_scores(scored_days)[stored_df.columns]
        ).isEmpty()
    )


def test_packed_merge_rounds_resolves_conflicts_and_partitions_per_slot(
    spark, scored_days, warehouse
):
    log_table = warehouse["forecast_log"]
    cutoff = FIRST_NOON + dt.timedelta(minutes=15)
    layout = replace(
        log_table.layout,
        is_open=F.col("meta_observed_at") > cutoff,
        sizes={202511: 8, 20251199: 40},
    )
    slots_except_first = packed_slots(
        F.array_min("points") + 1, F.array_max("points")
    ).alias("slots")
    conflicts_df = scored_days.filter("id_park_day_id = '2025-11-14'").select(
        *SERIES_DAY_KEY, slots_except_first
    )
    merge_args = (
        empty_table(spark, FORECAST_LOG_SCHEMA),
        scored_days,
        conflicts_df,
        DEFAULT_CLOCK,
        layout,
    )
    stored_df = log_table.replace(
        forecasts.merge_scored_days(*merge_args, packed=True),
        clustered=True,
        layout=layout,
    ).read()
    assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(
        forecasts.merge_scored_days(*merge_args), *stored_df.columns
    )
    assert stored_df.count() == 44
    finalized_df = spark.read.parquet(f"{log_table.folder.uri}/*/table_period=202511")
    assert [
        ts for (ts,) in collect_sorted_tuples(finalized_df, "meta_observed_at")
    ] == [FIRST_NOON] * 4 + [cutoff] * 4
