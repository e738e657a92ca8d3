"""Data quality audits of the raw readings: validity, duplicates, late arrivals and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.clock import RunClock
from queuecast.functions.localtime import HOUR, elapsed_time
from queuecast.functions.numeric import single_bit_mask
from queuecast.functions.parsing import zoned_instant
from queuecast.operators.distribution import (
    with_columns_evaluated_once,
    prefilter_by_keys,
    skew_join,
)
from queuecast.operators.entities import is_valid_wait_type
from queuecast.operators.observations import OBSERVATION_KEY, enrich_readings
from queuecast.operators.statistics import exact_median
from queuecast.schemas import (
    HOURS_TIME_COLUMNS,
    PARK_DAY_KEY,
    SERIES_KEY,
    WAIT_FACTS_SCHEMA,
)

LATE_THRESHOLD_HOURS = 48
_LAG_BUCKET_HOURS = 0.25


def _count_readings_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n_readings")).otherwise(0))


def audit_fact_quality(
    facts: DataFrame, profiles: DataFrame, clock: RunClock
) -> DataFrame:
    """Count, per entity, the readings that have an invalid timestamp or wait type, are duplicates, or are retained."""
    wait = F.col("observed_wait_time")
    observed_at = F.col("observed_at")
    per_observation = (
        enrich_readings(facts, profiles)
        .groupBy(
            *OBSERVATION_KEY,
            F.coalesce(is_valid_wait_type(), F.lit(False)).alias("type_fits"),
        )
        .agg(
            F.count("*").alias("n_readings"),
            F.min(wait).alias("least"),
            F.max(wait).alias("greatest"),
        )
    )
    is_valid = observed_at.isNotNull() & F.col("type_fits")
    metrics = {
        "n_rows": F.sum("n_readings"),
        "n_bad_time": _count_readings_where(observed_at.isNull()),
        "n_wrong_type": _count_readings_where(
            observed_at.isNotNull() & ~F.col("type_fits")
        ),
        "n_repeats": _count_readings_where(is_valid) - F.count_if(is_valid),
        "n_kept": F.count_if(is_valid),
        "n_conflicts": F.count_if(is_valid & (F.col("least") != F.col("greatest"))),
        "n_null_waits": F.count_if(is_valid & F.col("least").isNull()),
        "n_future": F.count_if(is_valid & (observed_at > clock.instant)),
    }
    per_entity = per_observation.groupBy("entity_code").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return profiles.join(per_entity, "entity_code", "left").select(
        "entity_code", *(F.zeroifnull(name).alias(name) for name in metrics)
    )


def summarise_delivered_readings(arrivals: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the row count, lag and presence in the fact table of each distinct reading in each delivery."""
    # A struct join key is null-safe on its fields. Both sides are deduplicated before the join.
    reading = F.struct(*WAIT_FACTS_SCHEMA.names).alias("reading")
    delivered = arrivals.groupBy(reading, "source_file", "delivered_at").agg(
        F.count("*").alias("n_readings")
    )
    candidates = prefilter_by_keys(facts, arrivals.select(WAIT_FACTS_SCHEMA.names))
    loaded = candidates.select(reading).distinct().withColumn("is_loaded", F.lit(True))
    lag = elapsed_time(
        zoned_instant(F.col("reading.observed_at")), "delivered_at", HOUR
    )
    return with_columns_evaluated_once(
        delivered.join(loaded, "reading", "left"), lag_hours=lag
    ).drop("reading", "delivered_at")


def audit_late_arrivals(delivered: DataFrame) -> DataFrame:
    """Report lag statistics and already-loaded counts for each delivery in :func:`summarise_delivered_readings`."""
    lag = F.col("lag_hours")
    per_file = delivered.groupBy("source_file").agg(
        F.sum("n_readings").alias("n_rows"),
        _count_readings_where(F.col("is_loaded")).alias("n_already_loaded"),
        _count_readings_where(lag.isNull()).alias("n_bad_time"),
        _count_readings_where(lag > LATE_THRESHOLD_HOURS).alias("n_late"),
        F.max(lag).alias("max_lag_hours"),
    )
    medians = exact_median(
        delivered, ["source_file"], "lag_hours", "n_readings", _LAG_BUCKET_HOURS
    )
    return per_file.join(medians, "source_file", "left").select(
        *per_file.columns[:-1],
        F.col("median").alias("median_lag_hours"),
        "max_lag_hours",
    )


def audit_opening_hours_coverage(
    observations: DataFrame, hours: DataFrame
) -> DataFrame:
    """Count, per series and day, the hours between opening and closing that have at least one observation."""
    observed_at = F.col("observed_at")
    non_null_waits = observations.filter(F.col("observed_wait_time").isNotNull())
    schedule = hours.select(
        *PARK_DAY_KEY, *HOURS_TIME_COLUMNS, F.col("source").alias("hours_source")
    )
    is_open = (observed_at >= F.col("opening_time")) & (
        observed_at < F.col("closing_time")
    )
    hour_bit = F.when(
        is_open,
        single_bit_mask(F.floor(elapsed_time("opening_time", observed_at, HOUR))),
    ).otherwise(0)
    is_outside_hours = ~observed_at.between(
        F.col("opening_time_with_emh"), F.col("closing_time_with_emh_or_party")
    )
    metrics = {
        "n_obs": F.count("*"),
        "n_open_hours": F.max(
            F.greatest(
                F.ceil(elapsed_time("opening_time", "closing_time", HOUR)), F.lit(0)
            )
        ),
        "n_covered_hours": F.bit_count(F.bit_or(hour_bit)).cast("long"),
        "n_outside_hours": F.count_if(is_outside_hours),
    }
    return (
        skew_join(non_null_waits, schedule, PARK_DAY_KEY)
        .groupBy(*SERIES_KEY, *PARK_DAY_KEY, "hours_source")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(*SERIES_KEY, "park_date", *metrics, "hours_source")
    )
