"""The crowd calendar: midday averages, crowd levels from 1 to 10, and edition history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuecast.functions.localtime import hour_of_day, to_wall_clock
from queuecast.functions.numeric import round_half_even
from queuecast.functions.waits import crowd_level
from queuecast.operators.distribution import (
    with_columns_evaluated_once,
    deduplicate_by_rank,
    join_dimension,
)
from queuecast.operators.entities import filter_standby_entities
from queuecast.operators.forecasts import with_entity_location
from queuecast.operators.observations import filter_valid_readings, with_local_time
from queuecast.schemas import (
    CROWD_CALENDAR_SCHEMA,
    ENTITY_DAY_KEY,
    MIDDAY_AVERAGE_COLUMN,
    POSTED,
    SERIES_DAY_KEY,
    THRESHOLD_COLUMNS,
)
from queuecast.sources.tables import require_columns

# Midday is 11:00-17:59 for forecasts, and 11:00-17:00 for observations.
FORECAST_MIDDAY_HOURS = (11, 17)
OBSERVED_MIDDAY_MINUTES = (300, 660)


def forecast_daily_averages(
    forecast_log: DataFrame,
    profiles: DataFrame,
    hours: tuple[int, int] = FORECAST_MIDDAY_HOURS,
) -> DataFrame:
    """Compute each standby entity's daily mean posted forecast over the inclusive range of local ``hours``."""
    posted = forecast_log.filter(F.col("meta_wait_time_type") == POSTED)
    return select_midday_averages(
        summarise_log_days(posted, filter_standby_entities(profiles), hours)
    )


def summarise_log_days(
    forecast_log: DataFrame,
    profiles: DataFrame,
    hours: tuple[int, int] = FORECAST_MIDDAY_HOURS,
) -> DataFrame:
    """Compute ``n_rows`` and posted midday statistics per series and day, in the profile's ``time_zone``, if any."""
    hour = F.when(
        F.col("meta_wait_time_type") == POSTED,
        hour_of_day(to_wall_clock("meta_observed_at")),
    )
    is_midday = F.col("hour").between(*hours)
    midday_wait = F.when(is_midday, F.col("predicted_wait_time"))
    return (
        with_columns_evaluated_once(
            with_entity_location(forecast_log, profiles, "left"), hour=hour
        )
        .groupBy(*SERIES_DAY_KEY, "time_zone")
        .agg(
            F.count("*").alias("n_rows"),
            F.bool_or(is_midday).alias("has_midday"),
            F.count(midday_wait).alias("n_slots"),
            round_half_even(F.avg(midday_wait), 1).alias(MIDDAY_AVERAGE_COLUMN),
        )
    )


def select_midday_averages(daily_summary: DataFrame) -> DataFrame:
    """Select the daily midday averages from the output of :func:`summarise_log_days`."""
    with_midday = daily_summary.filter("has_midday").withColumnRenamed(
        "id_entity_code", "entity_code"
    )
    return with_midday.select(*ENTITY_DAY_KEY, "n_slots", MIDDAY_AVERAGE_COLUMN)


def is_midday_posted_wait(minutes: tuple[int, int] = OBSERVED_MIDDAY_MINUTES) -> Column:
    """Return a predicate that matches non-null posted waits observed during midday."""
    is_midday = F.col("mins_since_6am").between(*minutes)
    return (
        (F.col("wait_time_type") == POSTED)
        & F.col("observed_wait_time").isNotNull()
        & is_midday
    )


def filter_midday_readings(facts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Keep the valid readings used in midday averages. Filtering before deduplication avoids shuffling the rest."""
    posted = facts.filter(
        (F.col("wait_time_type") == POSTED) & F.col("wait_time_minutes").isNotNull()
    )
    return with_local_time(filter_valid_readings(posted, profiles)).filter(
        is_midday_posted_wait()
    )


def observed_daily_averages(
    observations: DataFrame, minutes: tuple[int, int] = OBSERVED_MIDDAY_MINUTES
) -> DataFrame:
    """Compute each standby entity's mean posted wait over the given ``minutes`` of each operating day."""
    return (
        observations.filter(is_midday_posted_wait(minutes))
        .groupBy("entity_code", F.col("park_date").alias("id_park_day_id"))
        .agg(
            F.count("*").alias("n_obs"),
            round_half_even(F.avg("observed_wait_time"), 1).alias(
                MIDDAY_AVERAGE_COLUMN
            ),
        )
    )


def get_latest_thresholds(calendar: DataFrame) -> DataFrame:
    """Return the thresholds from the last day of each entity's latest edition."""
    editions = calendar.select(*ENTITY_DAY_KEY, "effective_date", *THRESHOLD_COLUMNS)
    return deduplicate_by_rank(
        editions, ["entity_code"], F.struct("effective_date", "id_park_day_id")
    ).drop("id_park_day_id")


def assign_crowd_levels(
    averages: DataFrame, thresholds: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each entity's thresholds and the day's ``crowd_level``; ``how="left"`` keeps entities without thresholds."""
    require_columns(
        averages, [*ENTITY_DAY_KEY, MIDDAY_AVERAGE_COLUMN], "the daily averages"
    )
    bounds = thresholds.select("entity_code", "effective_date", *THRESHOLD_COLUMNS)
    return join_dimension(averages, bounds, "entity_code", how).withColumn(
        "crowd_level", crowd_level(MIDDAY_AVERAGE_COLUMN)
    )


def observed_crowd_levels(averages: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Assign each observed day a crowd level and a label like ``CL7``; both are null without valid thresholds."""
    label = F.concat(F.lit("CL"), F.col("crowd_level").cast("string")).alias(
        "crowd_label"
    )
    return assign_crowd_levels(averages, thresholds, "left").select(
        *ENTITY_DAY_KEY, MIDDAY_AVERAGE_COLUMN, "crowd_level", label
    )


def _is_effective_before_day() -> Column:
    return F.col("effective_date") < F.col("id_park_day_id")


def get_effective_editions(calendar: DataFrame) -> DataFrame:
    """Return, per entity and day, the latest edition effective before that day and the count of such editions."""
    prior_editions = calendar.filter(_is_effective_before_day())
    return deduplicate_by_rank(
        prior_editions,
        ENTITY_DAY_KEY,
        F.col("effective_date"),
        F.count("*").alias("n_editions"),
    )


def merge_calendar(stored: DataFrame, new_edition: DataFrame) -> DataFrame:
    """Upsert a new edition into the stored calendar; ``origin`` records the source of each row.

    Only editions effective before a day apply to it, so a day's level cannot change from that day on.
    An entity that is new to the calendar has no history to preserve, so all its rows are inserted.
    """
    require_columns(stored, CROWD_CALENDAR_SCHEMA.names, "the stored calendar")
    combined = stored.select(
        *CROWD_CALENDAR_SCHEMA.names, F.lit("stored").alias("origin")
    ).unionByName(
        new_edition.select(*CROWD_CALENDAR_SCHEMA.names, F.lit("new").alias("origin"))
    )
    existing_entities = (
        stored.select("entity_code").distinct().withColumn("is_known", F.lit(True))
    )
    eligible = join_dimension(
        combined, existing_entities, "entity_code", "left"
    ).filter(F.col("is_known").isNull() | _is_effective_before_day())
    return deduplicate_by_rank(
        eligible.drop("is_known"),
        ENTITY_DAY_KEY,
        F.struct("effective_date", F.col("origin") == "stored"),
    )


def compute_level_agreement(
    calendar: DataFrame, observed_averages: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Build a per-park confusion matrix of published versus observed crowd levels, using the same thresholds."""
    observed = observed_averages.select(
        *ENTITY_DAY_KEY, F.col(MIDDAY_AVERAGE_COLUMN).alias("observed_average")
    )
    level_pairs = (
        get_effective_editions(calendar)
        .join(observed, ENTITY_DAY_KEY)
        .select(
            "entity_code",
            F.col("crowd_level").alias("published_level"),
            crowd_level("observed_average").alias("observed_level"),
        )
        .dropna()
    )
    return (
        join_dimension(
            level_pairs, profiles.select("entity_code", "park_code"), "entity_code"
        )
        .groupBy("park_code", "published_level", "observed_level")
        .agg(F.count("*").alias("n_days"))
        .withColumn(
            "share",
            F.col("n_days")
            / F.sum("n_days").over(Window.partitionBy("park_code", "published_level")),
        )
    )


def build_park_calendar(calendar: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate the calendar's standby entities per park and day, ranking each month's days from least crowded."""
    calendar_entities = (
        filter_standby_entities(profiles)
        .filter("is_in_calendar")
        .select("entity_code", "park_code")
    )
    entity_levels = get_effective_editions(calendar).filter(
        F.col(MIDDAY_AVERAGE_COLUMN).isNotNull() & F.col("crowd_level").isNotNull()
    )
    park_month_window = Window.partitionBy(
        "park_code", F.trunc("id_park_day_id", "month")
    ).orderBy("mean_level", "id_park_day_id")
    return (
        join_dimension(entity_levels, calendar_entities, "entity_code")
        .groupBy("park_code", "id_park_day_id")
        .agg(
            F.count("*").alias("n_entities"),
            F.avg(MIDDAY_AVERAGE_COLUMN).alias("mean_wait"),
            F.avg("crowd_level").alias("mean_level"),
            F.min_by(
                "entity_code", F.struct(-F.col(MIDDAY_AVERAGE_COLUMN), "entity_code")
            ).alias("busiest_entity"),
        )
        .withColumn("quiet_rank", F.row_number().over(park_month_window))
    )
