"""Cleaning jobs and data quality audits for the raw readings and feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuecast.clock import RunClock
from queuecast.operators import audits, cleaning, entities, observations, sketches
from queuecast.plans.inputs import Inputs
from queuecast.plans.observed import ObservationStore
from queuecast.plans.state import insert_new_rows
from queuecast.plans.warehouse import Warehouse
from queuecast.queries import DEFAULT_CLOCK
from queuecast.schemas import SIGN_COLUMN, WAIT_FACTS_SCHEMA
from queuecast.sources import feeds
from queuecast.sources.workspace import materialize


def latest_observation_report(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Publish each entity's latest observation time as CSV. The nightly run uses this to select its entities."""
    inputs = Inputs(spark, data_dir, clock)
    report_df = entities.latest_observations(inputs.facts, inputs.parks)
    return Warehouse.scratch(spark).publish("latest_observations", report_df)


def active_entity_slices(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Write each active entity's raw readings as an independently readable slice, and return totals per slice."""
    inputs = Inputs(spark, data_dir, clock)
    slices_df = entities.build_entity_slices(
        inputs.facts, materialize(inputs.active_codes, "active-codes")
    )
    return entities.compute_slice_totals(
        Warehouse.scratch(spark).publish("entity_slices", slices_df)
    )


def clean_observations(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return observations deduplicated by series and timestamp, with their local time and operating day."""
    return observations.select_output_columns(
        Inputs(spark, data_dir, clock).observations
    )


def history_outlier_filter(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Write the history with outliers removed, and return the outliers with their rejection reason."""
    observations_df = materialize(
        clean_observations(spark, data_dir, clock), "observations"
    )
    valid_df, outliers_df = observations.split_outliers(observations_df)
    Warehouse.scratch(spark)["plausible_history"].replace(valid_df)
    return outliers_df.select(
        *observations.OBSERVATION_KEY, "observed_wait_time", "reason"
    )


def unknown_entity_codes(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the codes in the fact table that match no entity, with the reason."""
    inputs = Inputs(spark, data_dir, clock)
    return entities.find_unknown_codes(inputs.facts, inputs.profiles, inputs.parks)


def retrain_worklist(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Identify the series that the pending deliveries change, so that unchanged series can skip retraining."""
    inputs = Inputs(spark, data_dir, clock)
    return observations.count_delivery_changes(
        inputs.facts, inputs.table("wait_arrivals"), inputs.profiles
    )


def observation_change_feed(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Load the fact table into the observation store, apply the pending deliveries, and return their change feed rows.

    An insert has ``sign`` 1. An update that lowers a wait has two rows: the new value with 1 and the old with -1.
    """
    inputs = Inputs(spark, data_dir, clock)
    warehouse = Warehouse.scratch(spark)
    facts_table = warehouse["wait_facts"].replace(inputs.facts)
    store = ObservationStore(warehouse)
    store.advance("wait_facts", inputs.profiles)
    version_before = store.version()
    insert_new_rows(
        facts_table, inputs.table("wait_arrivals").select(WAIT_FACTS_SCHEMA.names)
    )
    store.advance("wait_facts", inputs.profiles)
    changes_df = store.changes_since(version_before)
    return changes_df.select(
        *observations.OBSERVATION_KEY, "park_date", "observed_wait_time", SIGN_COLUMN
    )


def clean_timestamps(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Parse each reading's timestamp string and write the rows partitioned by parse status."""
    cleaned_df = cleaning.clean_timestamps(Inputs(spark, data_dir, clock).facts)
    # Skip the shuffle and let each task write its own rows per status: three keys give too little parallelism.
    return Warehouse.scratch(spark).publish(
        "clean_timestamps", cleaned_df, clustered=True
    )


def clean_clock_times(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Normalise manually entered event times to 24-hour format, writing valid and rejected values to separate partitions."""
    event_days_df = Inputs(spark, data_dir, clock).table("event_days")
    cleaned_df = cleaning.clean_clock_times(
        event_days_df, ["event_opening_time", "event_closing_time"]
    )
    return Warehouse.scratch(spark).publish(
        "clean_clock_times", cleaned_df, clustered=True
    )


def clean_day_keys(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Parse the event day keys, which come in two formats, into dates."""
    return cleaning.clean_day_keys(
        Inputs(spark, data_dir, clock).table("event_days"), "event_date"
    )


def fact_quality_audit(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Count each entity's raw readings by outcome: unparseable, wrong type, duplicate or retained."""
    inputs = Inputs(spark, data_dir, clock)
    return audits.audit_fact_quality(inputs.facts, inputs.profiles, clock)


def late_arrival_audit(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Report how late each delivery's readings arrived and how many were already loaded."""
    inputs = Inputs(spark, data_dir, clock)
    delivered_df = audits.summarise_delivered_readings(
        inputs.table("wait_arrivals"), inputs.facts
    )
    return audits.audit_late_arrivals(materialize(delivered_df, "delivered-readings"))


def opening_hours_coverage(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Measure each series' observation coverage of daily opening hours, which explains gaps in its hourly profile."""
    inputs = Inputs(spark, data_dir, clock)
    return audits.audit_opening_hours_coverage(inputs.observations, inputs.filled_hours)


def approx_fact_coverage(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Compute approximate distinct counts of readings and entity days in the fact table, per park and year."""
    inputs = Inputs(spark, data_dir, clock)
    return sketches.estimate_fact_coverage(inputs.facts, inputs.parks)


def feed_column_check(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Validate each feed file's header against the feed's required columns."""
    return feeds.check_columns(
        feeds.archived_headers(Inputs(spark, data_dir, clock).table("feed_files"))
    )


def feed_freshness(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return the latest CSV file in each feed folder and its age at run time."""
    return feeds.freshness(Inputs(spark, data_dir, clock).table("feed_files"), clock)
