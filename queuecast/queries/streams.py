"""Streaming queries. Each runs until all currently available input has been processed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.clock import RunClock
from queuecast.operators import entities
from queuecast.plans.forecast_log import start_log
from queuecast.plans.inputs import Inputs
from queuecast.plans.warehouse import Warehouse
from queuecast.queries import DEFAULT_CLOCK
from queuecast.queries.forecasts import FORECAST_COLUMNS
from queuecast.schemas import INPUT_SCHEMAS
from queuecast.streaming import ingest, live
from queuecast.streaming.jobs import read_deliveries


def _read_input_stream(inputs: Inputs, name: str = "wait_arrivals") -> DataFrame:
    return read_deliveries(inputs.spark, inputs.path(name), INPUT_SCHEMAS[name])


def stream_fact_ingest(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Insert each incoming observation exactly once into a copy of the fact table and return the inserted rows."""
    inputs = Inputs(spark, data_dir, clock)
    warehouse = Warehouse.scratch(spark)
    facts = warehouse["wait_facts"].replace(inputs.facts)
    version_before = facts.version()
    ingest.fact_ingest(_read_input_stream(inputs), warehouse).catch_up()
    return facts.read_since(version_before)


def stream_latest_observations(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Update the latest-observation report from the stream, flagging active entities and changed timestamps."""
    inputs = Inputs(spark, data_dir, clock)
    warehouse = Warehouse.scratch(spark)
    initial_df = warehouse.publish(
        "latest_observations", entities.latest_observations(inputs.facts, inputs.parks)
    )
    updated_df = ingest.latest_observations(
        _read_input_stream(inputs), inputs.parks, warehouse
    ).catch_up()
    previous_timestamps_df = initial_df.select(
        "entity_code", F.col("latest_observed_at").alias("earlier")
    )
    return updated_df.join(previous_timestamps_df, "entity_code", "left").select(
        *updated_df.columns,
        entities.is_active(clock).alias("is_active"),
        (~F.col("latest_observed_at").eqNullSafe(F.col("earlier"))).alias(
            "was_advanced"
        ),
    )


def stream_feature_enrichment(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Enrich incoming observations with the calendar and opening-hours predictors."""
    inputs = Inputs(spark, data_dir, clock)
    return ingest.feature_enrichment(
        _read_input_stream(inputs), inputs, Warehouse.scratch(spark)
    ).catch_up()


def stream_daily_crowd_levels(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Incrementally compute the midday average and crowd level per entity and day."""
    inputs = Inputs(spark, data_dir, clock)
    load_calendar = partial(inputs.state, "stored_calendar")
    return live.build_daily_crowd_levels_job(
        _read_input_stream(inputs),
        inputs.profiles,
        load_calendar,
        Warehouse.scratch(spark),
    ).catch_up()


def stream_slot_averages(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Incrementally compute the average wait per series and 15-minute slot."""
    inputs = Inputs(spark, data_dir, clock)
    return (
        live.build_slot_averages_job(
            _read_input_stream(inputs), inputs.profiles, Warehouse.scratch(spark)
        )
        .catch_up()
        .drop("utc_date")
    )


def stream_forecast_accuracy(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Track the daily error of the stored forecasts against incoming observations."""
    inputs = Inputs(spark, data_dir, clock)
    load_forecast_log = partial(inputs.table, "stored_forecasts")
    return live.build_forecast_accuracy_job(
        _read_input_stream(inputs),
        inputs.profiles,
        load_forecast_log,
        Warehouse.scratch(spark),
    ).catch_up()


def stream_forecast_log(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Round incoming model scores and merge them into a copy of the forecast log."""
    inputs = Inputs(spark, data_dir, clock)
    warehouse = Warehouse.scratch(spark)
    start_log(warehouse["forecast_log"], inputs.state("stored_forecasts"), clock)
    log_df = ingest.forecast_logging(
        _read_input_stream(inputs, "model_scores"), lambda: clock.today, warehouse
    ).catch_up()
    return log_df.select(*FORECAST_COLUMNS, "model_run_date")


def stream_sellout_episodes(
    spark: SparkSession, data_dir: str, clock: RunClock = DEFAULT_CLOCK
) -> DataFrame:
    """Detect the intervals during which a priority queue continuously reports sold out."""
    inputs = Inputs(spark, data_dir, clock)
    return (
        live.sellout_episodes(
            _read_input_stream(inputs), inputs.profiles, Warehouse.scratch(spark)
        )
        .catch_up()
        .drop("utc_date")
    )
