"""Reports on observed wait times and forecast accuracy."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.clock import RunClock
from queuecast.functions.localtime import utc_date
from queuecast.operators import accuracy, comparisons, curves, descriptives, sketches
from queuecast.operators.calendar import build_date_dimension
from queuecast.operators.columns import strip_role_prefixes
from queuecast.operators.events import event_dimension
from queuecast.operators.features import filter_training_rows
from queuecast.plans.charts import daily_curves
from queuecast.plans.forecast_log import start_log
from queuecast.plans.inputs import Inputs
from queuecast.plans.observed import ObservationStore
from queuecast.plans.published_inputs import PublishedInputs
from queuecast.plans.series_reports import update_series_reports
from queuecast.plans.state import insert_new_rows, upsert_report_log
from queuecast.plans.warehouse import Warehouse, run_in_parallel
from queuecast.queries import DEFAULT_CLOCK
from queuecast.schemas import MODEL_SERIES_KEY, SERIES_KEY, WAIT_FACTS_SCHEMA
from queuecast.sources.workspace import materialize


def _load_error_pairs(spark: SparkSession, data_dir: str, clock: RunClock) -> DataFrame:
    inputs = Inputs(spark, data_dir, clock)
    forecasts_df = inputs.table("stored_forecasts")
    return accuracy.error_pairs(
        inputs.observations_around(forecasts_df, utc_date("meta_observed_at")),
        forecasts_df,
    )


def descriptive_summary(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Upsert each modelled series' counts, time span, wait distribution and 24-hour profile into the descriptive log."""
    inputs = Inputs(spark, data_dir, clock)
    log_table = Warehouse.scratch(spark)["descriptive_log"]
    modelled_series_df = strip_role_prefixes(
        filter_training_rows(inputs.features.observed)
        .select(MODEL_SERIES_KEY)
        .distinct()
    )
    upsert_report_log(
        log_table,
        descriptives.descriptive_summary(
            inputs.active_observations, modelled_series_df, clock.today
        ),
    )
    return log_table.read()


def forecast_error_pairs(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Join each observation to the forecast for its nearest slot and compute the errors."""
    return _load_error_pairs(spark, data_dir, clock).select(accuracy.PAIR_COLUMNS)


def accuracy_summary(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Upsert each series' absolute error distribution and 24-hour error profile into the accuracy log."""
    log_table = Warehouse.scratch(spark)["accuracy_log"]
    upsert_report_log(
        log_table,
        accuracy.accuracy_summary(
            _load_error_pairs(spark, data_dir, clock), clock.today
        ),
    )
    return log_table.read()


def accuracy_log_append(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = DEFAULT_CLOCK,
    days_back: Sequence[int] = (2, 1, 0, 1),
) -> DataFrame:
    """Return the accuracy log after replaying several nightly runs: by default three, then a rerun of yesterday's.

    Each run uses only observations from before its run time, and a rerun overwrites only its own date.
    """
    error_pairs_df = materialize(
        _load_error_pairs(spark, data_dir, clock), "error-pairs"
    )
    log_table = Warehouse.scratch(spark)["accuracy_log"]
    for run_clock in map(clock.days_earlier, days_back):
        upsert_report_log(
            log_table,
            accuracy.accuracy_summary(
                error_pairs_df.filter(F.col("observed_at") < run_clock.instant),
                run_clock.today,
            ),
        )
    return log_table.read().select(
        *SERIES_KEY, "summary_date", "n_obs", "mean_abs_error"
    )


def incremental_series_reports(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Write the descriptive and accuracy reports, then update both incrementally from the pending deliveries.

    Returns the union of both stored reports, with the number of days the deliveries changed for each series.
    """
    inputs = Inputs(spark, data_dir, clock)
    warehouse = Warehouse.scratch(spark)
    facts_table = warehouse["wait_facts"]
    log_table = warehouse["forecast_log"]
    store = ObservationStore(warehouse)
    forecasts_df = inputs.state("stored_forecasts")
    run_in_parallel(
        spark,
        lambda: facts_table.replace(inputs.facts),
        lambda: start_log(log_table, forecasts_df, clock),
    )
    update_series_reports(PublishedInputs.over(inputs, warehouse), warehouse)
    version_before = store.version()
    insert_new_rows(
        facts_table, inputs.table("wait_arrivals").select(WAIT_FACTS_SCHEMA.names)
    )
    update_series_reports(PublishedInputs.over(inputs, warehouse), warehouse)

    def read_report(report_name: str, measure: str) -> DataFrame:
        report_df = (
            warehouse[f"{report_name}_report"]
            .read()
            .drop("missing_pct", "summary_date")
        )
        renamed_df = report_df.toDF(
            *(re.sub(f"_{measure}$", "_value", name) for name in report_df.columns)
        )
        return renamed_df.select(F.lit(report_name).alias("report"), "*")

    combined_df = read_report("descriptive", "wait").unionByName(
        read_report("accuracy", "abs_error"), allowMissingColumns=True
    )
    changed_day_counts_df = (
        store.changed_days(version_before).groupBy(SERIES_KEY).count()
    )
    return combined_df.join(changed_day_counts_df, SERIES_KEY, "left").select(
        *combined_df.columns, F.zeroifnull("count").alias("n_changed_days")
    )


def error_summary(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Compute each series' mean observed wait, mean forecast, and mean absolute and relative error."""
    return accuracy.error_summary(_load_error_pairs(spark, data_dir, clock))


def accuracy_by_lead_time(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Summarise forecast error by lead time, the number of days between the model run and the forecast date."""
    return accuracy.accuracy_by_lead_time(_load_error_pairs(spark, data_dir, clock))


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Compute approximate central and tail error quantiles by property, wait type and hour."""
    return sketches.estimate_error_quantiles(_load_error_pairs(spark, data_dir, clock))


def curve_day_choice(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Select each entity's latest day with enough observed and forecast points to plot its curve."""
    inputs = Inputs(spark, data_dir, clock)
    return curves.choose_days(
        inputs.observations, inputs.state("stored_forecasts"), inputs.profiles
    )


def daily_curve_points(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the observed points, predicted points and axis limits for each entity's daily wait curve."""
    inputs = Inputs(spark, data_dir, clock)
    observations_df = materialize(
        inputs.observations.select(curves.OBSERVATION_COLUMNS), "observations"
    )
    points_df = daily_curves(
        observations_df, inputs.state("stored_forecasts"), inputs.profiles
    )
    return Warehouse.scratch(spark).publish("curve_points", points_df)


def curve_labels(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Label the observed actual waits on each daily curve, dropping labels that would be too close together."""
    return curves.label_points(daily_curve_points(spark, data_dir, clock))


def priority_sellout_summary(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Summarise how often and how early each priority queue sells out, by season."""
    inputs = Inputs(spark, data_dir, clock)
    return descriptives.sellout_summary(inputs.observations, inputs.calendar)


def posted_actual_ratio(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Compare each entity's observed ratio of actual to posted waits with the fixed ratio of 0.78."""
    return comparisons.posted_actual_ratio(Inputs(spark, data_dir, clock).observations)


def date_group_wait_profile(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Compute the typical wait per date group and hour, weighting recent years more heavily."""
    return descriptives.date_group_profile(
        filter_training_rows(Inputs(spark, data_dir, clock).observed_features)
    )


def season_wait_rollup(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Roll up waits per season at the entity, park, property and overall levels."""
    inputs = Inputs(spark, data_dir, clock)
    return descriptives.season_rollup(inputs.observations, inputs.calendar)


def year_to_date_comparison(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Compare each entity's year-to-date midday waits with the same period in previous years."""
    inputs = Inputs(spark, data_dir, clock)
    averages_df = inputs.observed_daily_averages()
    return comparisons.compare_year_to_date(
        averages_df, build_date_dimension(inputs.dates, clock.today)
    )


def event_day_effect(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Compare each entity's midday waits on special-event days with non-event days in the same season."""
    inputs = Inputs(spark, data_dir, clock)
    events_df = event_dimension(
        inputs.table("event_days"), inputs.table("park_events"), inputs.parks
    )
    averages_df = inputs.observed_daily_averages()
    return comparisons.event_day_effect(
        averages_df, inputs.profiles, events_df, inputs.calendar
    )


def approx_wait_quantiles(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Compute approximate monthly wait quantiles per park and wait type over the full history."""
    return sketches.estimate_wait_quantiles(Inputs(spark, data_dir, clock).observations)
