"""Queries for forecast and observed crowd levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuecast.clock import RunClock
from queuecast.models import thresholds
from queuecast.operators import crowds
from queuecast.plans.inputs import Inputs
from queuecast.plans.state import update_daily_averages
from queuecast.plans.warehouse import Warehouse
from queuecast.queries import DEFAULT_CLOCK
from queuecast.schemas import ENTITY_DAY_KEY, MIDDAY_AVERAGE_COLUMN


def _forecast_averages(inputs: Inputs) -> DataFrame:
    return crowds.forecast_daily_averages(
        inputs.table("stored_forecasts"), inputs.profiles
    )


def _publish_averages_and_thresholds(
    inputs: Inputs, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    averages_df = warehouse.publish(
        "forecast_daily_averages", _forecast_averages(inputs)
    )
    return averages_df, warehouse.publish(
        "crowd_thresholds", thresholds.crowd_thresholds(averages_df, inputs.clock.today)
    )


def forecast_daily_averages(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Compute the mean midday posted wait forecast per standby entity and day."""
    averages_df = _forecast_averages(Inputs(spark, data_dir, clock))
    return Warehouse.scratch(spark).publish("forecast_daily_averages", averages_df)


def crowd_thresholds(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Compute the upper bounds of each standby entity's crowd levels by clustering its forecast daily averages."""
    _, thresholds_df = _publish_averages_and_thresholds(
        Inputs(spark, data_dir, clock), Warehouse.scratch(spark)
    )
    return thresholds_df


def forecast_crowd_levels(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Assign each forecast day a crowd level from 1 to 10 using the entity's latest published thresholds."""
    inputs = Inputs(spark, data_dir, clock)
    levels_df = crowds.assign_crowd_levels(
        _forecast_averages(inputs),
        crowds.get_latest_thresholds(inputs.table("stored_calendar")),
    )
    return levels_df.select(
        *ENTITY_DAY_KEY, MIDDAY_AVERAGE_COLUMN, "effective_date", "crowd_level"
    )


def crowd_calendar_refresh(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Build today's edition from the forecast log and merge it into the calendar, freezing current and past days."""
    inputs = Inputs(spark, data_dir, clock)
    warehouse = Warehouse.scratch(spark)
    stored_df, (averages_df, thresholds_df) = inputs.state(
        "stored_calendar"
    ), _publish_averages_and_thresholds(inputs, warehouse)
    merged_df = crowds.merge_calendar(
        stored_df, crowds.assign_crowd_levels(averages_df, thresholds_df)
    )
    return warehouse.publish(
        "crowd_calendar",
        merged_df,
        like=stored_df.unionByName(averages_df, allowMissingColumns=True),
    )


def calendar_point_in_time(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return each day's crowd level from the calendar edition in effect as of the previous day."""
    return crowds.get_effective_editions(
        Inputs(spark, data_dir, clock).table("stored_calendar")
    )


def observed_daily_averages(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Compute the mean observed midday posted wait per standby entity and operating day."""
    averages_df = Inputs(spark, data_dir, clock).observed_daily_averages()
    return Warehouse.scratch(spark).publish("observed_daily_averages", averages_df)


def incremental_daily_averages(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Write the observed averages, then recompute only the days affected by the pending deliveries."""
    inputs = Inputs(spark, data_dir, clock)
    averages_table = Warehouse.scratch(spark)["observed_daily_averages"]
    averages_table.replace(inputs.observed_daily_averages())
    return update_daily_averages(
        averages_table, inputs.facts, inputs.table("wait_arrivals"), inputs.profiles
    )


def observed_crowd_levels(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Assign each observed day a crowd level from 1 to 10 using the entity's latest published thresholds."""
    inputs = Inputs(spark, data_dir, clock)
    averages_df = inputs.observed_daily_averages()
    levels_df = crowds.observed_crowd_levels(
        averages_df, crowds.get_latest_thresholds(inputs.state("stored_calendar"))
    )
    return Warehouse.scratch(spark).publish("observed_crowd_levels", levels_df)


def observed_crowd_thresholds(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Cluster each entity's full observed history into ten levels for comparison with the forecast bands."""
    return thresholds.crowd_bands(
        Inputs(spark, data_dir, clock).observed_daily_averages()
    )


def crowd_level_agreement(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Compare the published and observed daily crowd levels per park."""
    inputs = Inputs(spark, data_dir, clock)
    calendar_df = inputs.table("stored_calendar")
    averages_df = inputs.observed_daily_averages(
        inputs.facts_around(calendar_df, calendar_df["id_park_day_id"])
    )
    return crowds.compute_level_agreement(calendar_df, averages_df, inputs.profiles)


def park_crowd_calendar(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Roll up the entity calendars to one crowd value per park and day."""
    inputs = Inputs(spark, data_dir, clock)
    return crowds.build_park_calendar(inputs.table("stored_calendar"), inputs.profiles)
