"""Comparisons within an entity's history: year over year, event versus non-event days, and actual versus posted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuecast.functions.localtime import HOUR, MINUTE, elapsed_time
from queuecast.functions.numeric import weighted_mean
from queuecast.operators.distribution import join_dimension, skew_join
from queuecast.operators.forecasts import ACTUAL_TO_POSTED_RATIO
from queuecast.operators.observations import is_plausible_wait
from queuecast.schemas import ACTUAL, MIDDAY_AVERAGE_COLUMN, POSTED

# As-of join tolerance: a posted wait older than this is considered stale.
MAX_POSTED_AGE_MINUTES = 30
_ASOF_JOIN_PERIOD = 6 * HOUR


def compare_year_to_date(
    daily_averages: DataFrame, date_dimension: DataFrame
) -> DataFrame:
    """Compare each entity's year-to-date mean midday wait with the same period of the prior year, for every year."""
    ytd_dates = date_dimension.filter("ytd_flag").select(
        F.col("park_date").alias("id_park_day_id"), "year"
    )
    prior_year_window = (
        Window.partitionBy("entity_code").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        daily_averages.join(F.broadcast(ytd_dates), "id_park_day_id")
        .groupBy("entity_code", "year")
        # Sum whole tenths to avoid floating-point error, so a zero mean is exactly zero in any summation order.
        .agg(
            F.count("*").alias("n_days"),
            (F.avg(F.rint(F.col(MIDDAY_AVERAGE_COLUMN) * 10)) / 10).alias("ytd_mean"),
        )
        .withColumn("prior_ytd_mean", F.max("ytd_mean").over(prior_year_window))
        .withColumn("ratio_to_prior", F.try_divide("ytd_mean", "prior_ytd_mean"))
    )


def event_day_effect(
    daily_averages: DataFrame,
    profiles: DataFrame,
    events: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Compare the mean midday wait on event days with non-event days in the same seasons, per entity and event."""
    seasons = calendar.select(F.col("park_date").alias("id_park_day_id"), "season")
    entity_days = join_dimension(
        daily_averages, profiles.select("entity_code", "property_code"), "entity_code"
    ).join(F.broadcast(seasons), "id_park_day_id")
    event_days = events.select(
        F.col("property").alias("property_code"),
        F.col("date").alias("id_park_day_id"),
        "event_code",
    ).distinct()
    season_stats = (
        skew_join(entity_days, event_days, ["property_code", "id_park_day_id"], "left")
        .groupBy("entity_code", "season", "event_code")
        .agg(F.count("*").alias("n_days"), F.avg(MIDDAY_AVERAGE_COLUMN).alias("mean"))
    )
    non_event_mean = F.max(F.when(F.col("event_code").isNull(), F.col("mean")))
    return (
        season_stats.withColumn(
            "baseline", non_event_mean.over(Window.partitionBy("entity_code", "season"))
        )
        .dropna(subset=["event_code", "baseline"])
        .groupBy("entity_code", "event_code")
        .agg(
            F.sum("n_days").alias("n_days"),
            weighted_mean(F.col("mean"), F.col("n_days")).alias("event_mean"),
            weighted_mean(F.col("baseline"), F.col("n_days")).alias("baseline_mean"),
        )
    )


def asof_join_posted_waits(observations: DataFrame) -> DataFrame:
    """Match each plausible ``actual`` wait to the latest ``posted`` wait at that time, or null if missing or stale.

    The as-of join uses a window partitioned by entity and six-hour period, so no partition holds an entity's
    full history. A posted reading near the end of a period is duplicated into the next one.
    """
    wait = F.col("observed_wait_time")
    is_posted = F.col("wait_time_type") == POSTED
    readings = observations.filter(
        F.col("wait_time_type").isin(POSTED, ACTUAL) & is_plausible_wait()
    )
    valid_from = F.unix_micros("observed_at")
    valid_to = F.when(
        is_posted, valid_from + MAX_POSTED_AGE_MINUTES * MINUTE
    ).otherwise(valid_from)
    periods = F.sequence(
        F.floor(valid_from / _ASOF_JOIN_PERIOD), F.floor(valid_to / _ASOF_JOIN_PERIOD)
    )
    asof_window = (
        Window.partitionBy("entity_code", "period")
        .orderBy("observed_at", ~is_posted)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_posted = F.last(
        F.when(is_posted, F.struct("observed_at", wait)), ignorenulls=True
    ).over(asof_window)
    is_recent = (
        elapsed_time("sign.observed_at", "observed_at", MINUTE)
        <= MAX_POSTED_AGE_MINUTES
    )
    return (
        readings.withColumn("period", F.explode(periods))
        .withColumn("sign", latest_posted)
        .filter(~is_posted)
        .select(
            "entity_code",
            "observed_at",
            wait.alias("actual"),
            F.when(is_recent, F.col("sign.observed_wait_time")).alias("posted"),
        )
    )


def posted_actual_ratio(observations: DataFrame) -> DataFrame:
    """Compute each entity's actual-to-posted ratio, and the mean absolute error of both it and the fixed ratio."""
    actual, posted = F.col("actual"), F.col("posted")
    n_paired = F.when(posted.isNotNull(), F.col("count"))
    entity_window = Window.partitionBy("entity_code")
    # Each wait has only 1,001 possible values, which bounds the number of distinct pairs per entity.
    pair_counts = (
        asof_join_posted_waits(observations)
        .groupBy("entity_code", actual, posted)
        .count()
    )
    ratio = F.try_divide(
        F.sum(actual * n_paired).over(entity_window),
        F.sum(posted * n_paired).over(entity_window),
    )
    return (
        pair_counts.withColumn("ratio", ratio)
        .groupBy("entity_code")
        .agg(
            F.sum("count").alias("n_actual"),
            F.sum(n_paired).alias("n_pairs"),
            F.max("ratio").alias("ratio"),
            weighted_mean(
                F.abs(actual - ACTUAL_TO_POSTED_RATIO * posted), n_paired
            ).alias("mae_fixed_ratio"),
            weighted_mean(F.abs(actual - F.col("ratio") * posted), n_paired).alias(
                "mae_own_ratio"
            ),
        )
        .filter(F.col("n_pairs") > 0)
    )
