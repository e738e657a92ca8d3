"""Clean raw readings into observations: one wait per series and timestamp, with park-local time columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.functions.localtime import (
    DAY,
    local_time,
    mins_since_6am,
    operating_day,
    to_wall_clock,
)
from queuecast.functions.parsing import zoned_instant
from queuecast.operators.distribution import (
    with_columns_evaluated_once,
    join_dimension,
    repartition_by_file_size,
)
from queuecast.operators.entities import is_valid_wait_type
from queuecast.schemas import SERIES_KEY, SOLD_OUT_CODE, WAIT_FACTS_SCHEMA

OBSERVATION_KEY = [*SERIES_KEY, "observed_at"]
LOCATION_COLUMNS = ["park_code", "property_code", "time_zone"]

# Waits outside these bounds are outliers.
LOWEST_PLAUSIBLE_WAIT = -100
HIGHEST_PLAUSIBLE_WAIT = 1000

_WEEK_COLUMN = "observed_at_week"


def enrich_readings(facts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inner-join readings to entity profiles for their location, and parse ``observed_at`` (null if invalid)."""
    readings = facts.withColumn(
        "entity_code", F.upper("entity_code")
    ).withColumnRenamed("wait_time_minutes", "observed_wait_time")
    enriched = join_dimension(
        readings,
        profiles.select("entity_code", "wait_time_types", *LOCATION_COLUMNS),
        "entity_code",
    )
    return with_columns_evaluated_once(
        enriched, observed_at=zoned_instant(F.col("observed_at"))
    )


def filter_valid_readings(facts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Keep readings with a known entity, a parseable timestamp and a valid wait type. Supports streaming input."""
    is_valid = F.col("observed_at").isNotNull() & is_valid_wait_type()
    return enrich_readings(facts, profiles).filter(is_valid).drop("wait_time_types")


def with_local_time(readings: DataFrame) -> DataFrame:
    """Add the wall-clock time, the operating day (``park_date``) and the minutes since that day started."""
    wall_clock = F.col("wall_clock")
    return with_columns_evaluated_once(
        readings, wall_clock=to_wall_clock("observed_at")
    ).withColumns(
        {
            "park_date": operating_day(wall_clock),
            "mins_since_6am": mins_since_6am(wall_clock),
        }
    )


def deduplicate_readings(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate readings to one observation per series and timestamp, keeping the minimum wait.

    Duplicates are rare, so rows are repartitioned before grouping; otherwise map-side aggregation would buffer nearly
    every row a task scans. Partitioning by entity and week spreads the busiest queue across tasks and keeps adjacent
    readings together, which improves later partial aggregations and the compression of files and shuffles.
    """
    min_wait = F.min("observed_wait_time").alias("observed_wait_time")
    with_week = readings.withColumn(
        _WEEK_COLUMN, F.floor(F.unix_micros("observed_at") / (7 * DAY))
    )
    grouped = repartition_by_file_size(
        with_week, ["entity_code", _WEEK_COLUMN]
    ).groupBy(*OBSERVATION_KEY, *LOCATION_COLUMNS, _WEEK_COLUMN)
    return with_local_time(grouped.agg(min_wait, *aggregates).drop(_WEEK_COLUMN))


def clean_observations(facts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Validate and deduplicate raw readings. Rows are not filtered by wait value or date range."""
    return deduplicate_readings(filter_valid_readings(facts, profiles))


def select_output_columns(observations: DataFrame) -> DataFrame:
    """Select the published columns, converting ``wall_clock`` to ``local_time`` and dropping helper columns."""
    local_time_col = local_time(F.col("wall_clock")).alias("local_time")
    return observations.select(
        *OBSERVATION_KEY,
        "observed_wait_time",
        "park_code",
        local_time_col,
        "park_date",
        "mins_since_6am",
    )


def has_wait_minutes() -> Column:
    """Return whether the wait is a value in minutes, rather than null or the sold-out code."""
    return F.col("observed_wait_time") < SOLD_OUT_CODE


def is_plausible_wait() -> Column:
    """Return whether the wait is neither negative nor implausibly long."""
    return F.col("observed_wait_time").between(0, HIGHEST_PLAUSIBLE_WAIT)


def split_outliers(observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split observations into those with an in-range or null wait, and outliers with a rejection ``reason``."""
    wait = F.col("observed_wait_time")
    reason = (
        F.when(wait < LOWEST_PLAUSIBLE_WAIT, "too_low")
        .when(wait == SOLD_OUT_CODE, "sold_out")
        .when(wait > HIGHEST_PLAUSIBLE_WAIT, "too_high")
    )
    return observations.filter(reason.isNull()), observations.filter(
        reason.isNotNull()
    ).withColumn("reason", reason)


def count_delivery_changes(
    facts: DataFrame, new_facts: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Count the observations that a delivery adds or changes per series. Resent readings count as neither."""
    existing = facts.select(*WAIT_FACTS_SCHEMA.names, F.lit(True).alias("is_loaded"))
    incoming = new_facts.select(
        *WAIT_FACTS_SCHEMA.names, F.lit(False).alias("is_loaded")
    )
    observations = deduplicate_readings(
        filter_valid_readings(existing.unionByName(incoming), profiles),
        F.bool_or("is_loaded").alias("existed"),
        F.min(F.when(F.col("is_loaded"), F.col("observed_wait_time"))).alias(
            "wait_before"
        ),
    )
    is_added = ~F.col("existed")
    is_changed = F.col("existed") & ~F.col("wait_before").eqNullSafe(
        F.col("observed_wait_time")
    )
    return observations.groupBy(*SERIES_KEY).agg(
        F.count_if("existed").alias("n_before"),
        F.count_if(is_added).alias("n_added"),
        F.count_if(is_changed).alias("n_changed"),
        F.bool_or(is_added | is_changed).alias("needs_retraining"),
        F.min(F.when(is_added | is_changed, F.col("park_date"))).alias(
            "first_affected_day"
        ),
    )
