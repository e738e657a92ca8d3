"""Queries that populate, audit and export the forecast log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.clock import RunClock
from queuecast.operators import forecasts
from queuecast.operators.hours import fill_hours
from queuecast.plans.forecast_log import start_log, upsert_forecasts
from queuecast.plans.inputs import Inputs
from queuecast.plans.warehouse import Warehouse
from queuecast.queries import DEFAULT_CLOCK
from queuecast.schemas import MODEL_SLOT_KEY
from queuecast.sources import exports

FORECAST_COLUMNS = [
    *MODEL_SLOT_KEY,
    "id_park_day_id",
    "predicted_wait_time",
    "model_name",
]


def _load_completed_forecasts(inputs: Inputs) -> DataFrame:
    return forecasts.complete_forecasts(inputs.table("model_scores"))


def completed_forecasts(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Round raw scores to the increments on wait-time signs and derive a missing POSTED or ACTUAL series from the other."""
    return _load_completed_forecasts(Inputs(spark, data_dir, clock)).select(
        *FORECAST_COLUMNS, "is_derived"
    )


def forecast_log_merge(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Upsert the current run's forecasts into a copy of the forecast log, keeping the latest run for each slot."""
    inputs = Inputs(spark, data_dir, clock)
    log_table = start_log(
        Warehouse.scratch(spark)["forecast_log"],
        inputs.state("stored_forecasts"),
        clock,
    )
    upsert_forecasts(log_table, _load_completed_forecasts(inputs), clock.today)
    return log_table.read().select(*FORECAST_COLUMNS, "model_run_date")


def forecast_revisions(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Measure how much the current run's forecasts differ from the stored ones, per series and day."""
    inputs = Inputs(spark, data_dir, clock)
    return forecasts.compute_forecast_revisions(
        inputs.state("stored_forecasts"), _load_completed_forecasts(inputs)
    )


def forecast_coverage_audit(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Find the days on which a series' stored forecasts have missing or empty slots."""
    inputs = Inputs(spark, data_dir, clock)
    return forecasts.find_coverage_gaps(
        inputs.table("stored_forecasts"), inputs.profiles
    )


def standby_site_export(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Write posted and actual forecasts side by side as monthly CSV files, and return the exported rows."""
    inputs = Inputs(spark, data_dir, clock)
    export_folder = Warehouse.scratch(spark).folder("site/standby")
    return exports.export_standby(
        inputs.table("stored_forecasts"), inputs.profiles, export_folder
    )


def priority_site_export(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Write priority return-time forecasts as monthly CSV files, and return the exported rows."""
    inputs = Inputs(spark, data_dir, clock)
    export_folder = Warehouse.scratch(spark).folder("site/priority")
    return exports.export_priority(
        inputs.table("stored_forecasts"), inputs.profiles, export_folder
    )


def best_visit_slots(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the three slots within opening hours with the lowest posted wait forecast, per entity and upcoming day."""
    inputs = Inputs(spark, data_dir, clock)
    upcoming_days_df = inputs.park_days.filter(F.col("park_date") >= clock.today)
    hours_df = fill_hours(upcoming_days_df, inputs.published_hours, inputs.calendar)
    return forecasts.find_best_visit_slots(
        inputs.table("stored_forecasts"), inputs.profiles, hours_df, clock.today
    )
