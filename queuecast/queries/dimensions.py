"""Queries for the calendar, entity, event and opening hours dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.clock import RunClock
from queuecast.functions.localtime import utc_date
from queuecast.operators import calendar, changes, hours
from queuecast.operators.distribution import join_dimension
from queuecast.operators.observations import (
    deduplicate_readings,
    filter_valid_readings,
    with_local_time,
)
from queuecast.plans.dimensions import build_entity_profiles, build_event_dimension
from queuecast.plans.inputs import Inputs
from queuecast.plans.warehouse import Warehouse
from queuecast.queries import DEFAULT_CLOCK
from queuecast.schemas import PARK_DAY_KEY
from queuecast.sources.workspace import materialize


def _latest_delivery_date(inputs: Inputs) -> dt.date:
    """Return the UTC date of the most recent feed file, or the run date if there are no files."""
    latest_date = (
        inputs.table("feed_files").agg(utc_date(F.max("modified_at"))).first()[0]
    )
    return latest_date or inputs.clock.today


def _publish_calendar(inputs: Inputs, table_name: str, columns: list[str]) -> DataFrame:
    dates_df = calendar.date_spine(
        inputs.spark, calendar.calendar_range(_latest_delivery_date(inputs))
    )
    return Warehouse.scratch(inputs.spark).publish(
        table_name, calendar.classify_dates(dates_df).select(columns)
    )


def dim_date(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Build the date dimension up to two years past the latest delivery, with date parts, labels and offsets from that day."""
    reference_date = _latest_delivery_date(Inputs(spark, data_dir, clock))
    dates_df = calendar.date_spine(spark, calendar.calendar_range(reference_date))
    return Warehouse.scratch(spark).publish(
        "dim_date", calendar.build_date_dimension(dates_df, reference_date)
    )


def dim_holidays(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the holiday code and name for each date."""
    return _publish_calendar(
        Inputs(spark, data_dir, clock), "dim_holidays", calendar.HOLIDAY_COLUMNS
    )


def dim_date_groups(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the date group for each date, used to match comparable days across years."""
    return _publish_calendar(
        Inputs(spark, data_dir, clock), "dim_date_groups", calendar.DATE_GROUP_COLUMNS
    )


def dim_seasons(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the season for each date, with holidays extended to the surrounding days."""
    return _publish_calendar(
        Inputs(spark, data_dir, clock), "dim_seasons", calendar.SEASON_COLUMNS
    )


def entity_profiles(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return each entity's park, property, time zone, queue type and wait types."""
    warehouse = Warehouse.scratch(spark)
    return warehouse.publish(
        "entity_profiles",
        build_entity_profiles(Inputs(spark, data_dir, clock), warehouse),
    )


def dim_events(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return special-event days with each event's definition and local start and end times."""
    warehouse = Warehouse.scratch(spark)
    return warehouse.publish(
        "dim_events", build_event_dimension(Inputs(spark, data_dir, clock), warehouse)
    )


def dim_park_hours(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the published opening hours as one typed row per park and day."""
    inputs = Inputs(spark, data_dir, clock)
    published_hours_df = hours.published_hours(inputs.table("park_hours"), inputs.parks)
    return Warehouse.scratch(spark).publish(
        "dim_park_hours", published_hours_df.select(hours.HOURS_COLUMNS)
    )


def donor_park_hours(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return opening hours for every park and date, imputing unpublished hours from the latest comparable (donor) day."""
    filled_hours_df = Inputs(spark, data_dir, clock).filled_hours
    return Warehouse.scratch(spark).publish(
        "donor_park_hours", filled_hours_df.select(hours.FILLED_HOURS_COLUMNS)
    )


def hours_provenance(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Report whether each park day's hours were published, imputed from a donor day or set to the default."""
    inputs = Inputs(spark, data_dir, clock)
    provenance_df = hours.hours_provenance(
        inputs.park_days, inputs.published_hours, inputs.calendar
    )
    return Warehouse.scratch(spark).publish("hours_provenance", provenance_df)


def hours_revision_report(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Report park days with revised hours, the size of each change, and the number of affected series and observations."""
    inputs = Inputs(spark, data_dir, clock)
    revised_days_df = materialize(
        hours.find_revised_days(inputs.table("park_hours"), inputs.parks),
        "revised-days",
    )
    readings_df = with_local_time(filter_valid_readings(inputs.facts, inputs.profiles))
    affected_df = deduplicate_readings(
        join_dimension(
            readings_df, revised_days_df.select(PARK_DAY_KEY), PARK_DAY_KEY, "left_semi"
        )
    )
    return changes.with_learnable_counts(
        revised_days_df, changes.summarise_observed_days(affected_df)
    )


def donor_hours_backtest(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Backtest donor-day imputation against the published hours, per park and year."""
    inputs = Inputs(spark, data_dir, clock)
    return hours.backtest_donors(inputs.published_hours, inputs.calendar)
