"""Approximate dashboard metrics from mergeable sketches, whose size is independent of a group's row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.functions.localtime import clock_hour, operating_day, to_wall_clock
from queuecast.functions.parsing import zoned_instant
from queuecast.operators.distribution import with_columns_evaluated_once, join_dimension
from queuecast.operators.entities import extract_park_code
from queuecast.operators.observations import has_wait_minutes

# Quantiles have a relative rank error of at most 0.1%; distinct counts have a standard error of 0.8%.
QUANTILE_ACCURACY = 1000
HLL_PRECISION = 14


def _approx_quantiles(
    value_col: str, percentiles: Sequence[int], suffix: str
) -> list[Column]:
    estimates = F.percentile_approx(
        value_col, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return [
        estimates[i].cast("double").alias(f"p{percentile}_{suffix}")
        for i, percentile in enumerate(percentiles)
    ]


def _approx_count_distinct(*columns: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*columns), HLL_PRECISION))


def estimate_wait_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate wait quantiles per park, wait type and month, excluding null and sold-out waits."""
    return (
        observations.filter(has_wait_minutes())
        .groupBy(
            "park_code",
            "wait_time_type",
            F.trunc("park_date", "month").alias("month_start"),
        )
        .agg(
            F.count("*").alias("n_obs"),
            *_approx_quantiles("observed_wait_time", (25, 50, 75, 95), "wait"),
        )
    )


def estimate_error_quantiles(pairs: DataFrame) -> DataFrame:
    """Estimate the p50, p75 and p95 absolute error per property, wait type and local hour."""
    local_hour = clock_hour(F.col("mins_since_6am")).alias("local_hour")
    return pairs.groupBy("property_code", "wait_time_type", local_hour).agg(
        F.count("*").alias("n_obs"),
        *_approx_quantiles("abs_error", (50, 75, 95), "abs_error"),
    )


def estimate_fact_coverage(facts: DataFrame, parks: DataFrame) -> DataFrame:
    """Count rows with a valid timestamp and estimate distinct readings and entity days, per park and year."""
    normalised = facts.withColumn("entity_code", F.upper("entity_code"))
    with_parks = join_dimension(
        with_columns_evaluated_once(
            normalised, park_code=extract_park_code("entity_code")
        ),
        parks,
        "park_code",
    )
    parsed = with_columns_evaluated_once(
        with_parks, observed_at=zoned_instant(F.col("observed_at"))
    ).dropna(subset="observed_at")
    return (
        with_columns_evaluated_once(
            parsed, park_date=operating_day(to_wall_clock("observed_at"))
        )
        .groupBy("park_code", F.year("park_date").alias("year"))
        .agg(
            F.count("*").alias("n_rows"),
            _approx_count_distinct(
                "entity_code", "wait_time_type", "observed_at"
            ).alias("approx_readings"),
            _approx_count_distinct("entity_code", "park_date").alias(
                "approx_entity_days"
            ),
        )
    )
