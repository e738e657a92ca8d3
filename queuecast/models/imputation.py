"""Impute gaps in one wait type's history from a reference series observed at the same time.

A standby queue's POSTED and ACTUAL waits are each other's reference. A priority queue has only one series, so
its reference is the park's mean posted wait. Each series gets a linear regression of ``log(1 + wait)`` on
``log(1 + guide_wait)``, the log reference wait, shrunk towards the fixed ratio when there are few paired slots.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuecast.functions.localtime import nearest_slot, operating_day, to_wall_clock
from queuecast.operators.distribution import (
    join_dimension,
    skew_join,
    repartition_by_file_size,
)
from queuecast.operators.forecasts import ACTUAL_TO_POSTED_RATIO
from queuecast.operators.observations import is_plausible_wait
from queuecast.schemas import ACTUAL, PARK_DAY_KEY, POSTED, PRIORITY, SERIES_KEY

# Weight of the fixed-ratio prior, as an equivalent number of paired slots.
PRIOR_SLOT_COUNT = 5

_ENTITY_DAY_KEY = ["entity_code", "park_date"]


def mean_wait_per_slot(observations: DataFrame) -> DataFrame:
    """Compute each series' mean plausible ``wait`` per slot, or null if the slot has only sentinel codes.

    A slot belongs to the operating day in which it starts, regardless of the day its readings were taken on.
    """
    wait = F.col("observed_wait_time")
    with_slot = observations.filter(wait.isNotNull()).select(
        *SERIES_KEY,
        "park_code",
        "time_zone",
        wait,
        nearest_slot("observed_at").alias("slot_at"),
    )
    # Colocate each day's slots so they compress well in this shuffle and all later ones.
    with_park_date = with_slot.withColumn(
        "park_date", operating_day(to_wall_clock("slot_at"))
    )
    by_slot = repartition_by_file_size(with_park_date, _ENTITY_DAY_KEY).groupBy(
        *SERIES_KEY, *PARK_DAY_KEY, "slot_at"
    )
    means = by_slot.agg(F.avg(F.when(is_plausible_wait(), wait)).alias("wait"))
    return means.select(*SERIES_KEY, "park_code", "slot_at", "wait", "park_date")


def join_reference_waits(slots: DataFrame) -> DataFrame:
    """Return each series' slots that have a reference wait (``guide_wait``), with its own ``wait`` unless ``is_gap``.

    A priority queue gets reference waits for every day from its first reading to its last, even days with no readings.
    """
    wait_type = F.col("wait_time_type")
    measured_slots = slots.filter(F.col("wait").isNotNull())
    park_curves = (
        measured_slots.filter(wait_type == POSTED)
        .groupBy(*PARK_DAY_KEY, "slot_at")
        .agg(F.avg("wait").alias("guide_wait"))
        .groupBy(*PARK_DAY_KEY)
        .agg(F.collect_list(F.struct("slot_at", "guide_wait")).alias("curve"))
    )
    date_ranges = (
        slots.filter(wait_type == PRIORITY)
        .groupBy(*SERIES_KEY, "park_code")
        .agg(
            F.min("park_date").alias("first_day"), F.max("park_date").alias("last_day")
        )
    )
    park_references = (
        skew_join(park_curves, date_ranges, "park_code")
        .filter(F.col("park_date").between(F.col("first_day"), F.col("last_day")))
        .select(
            *SERIES_KEY,
            *PARK_DAY_KEY,
            F.inline("curve"),
            F.lit(f"PARK_{POSTED}").alias("guide"),
        )
    )
    priority_slots = slots.filter(wait_type == PRIORITY).withColumn(
        "is_gap", F.lit(False)
    )
    join_keys = [*SERIES_KEY, *PARK_DAY_KEY, "slot_at"]
    return _join_standby_reference_waits(slots).unionByName(
        park_references.join(priority_slots, join_keys, "left").fillna({"is_gap": True})
    )


def _join_standby_reference_waits(slots: DataFrame) -> DataFrame:
    """Pair standby waits for :func:`join_reference_waits`. Both share an entity and slot, so one shuffle is enough."""
    wait_type = F.col("wait_time_type")
    slot_window = Window.partitionBy("slot_at", *_ENTITY_DAY_KEY, "park_code")

    def get_counterpart_value(value: Column) -> Column:
        actual, posted = (
            F.max(F.when(wait_type == kind, value)).over(slot_window)
            for kind in (ACTUAL, POSTED)
        )
        return F.when(wait_type == POSTED, actual).otherwise(posted)

    paired_slots = repartition_by_file_size(
        slots.filter(wait_type != PRIORITY), _ENTITY_DAY_KEY
    ).select(
        "entity_code",
        F.when(wait_type == POSTED, ACTUAL).otherwise(POSTED).alias("wait_time_type"),
        *PARK_DAY_KEY,
        "slot_at",
        wait_type.alias("guide"),
        F.col("wait").alias("guide_wait"),
        get_counterpart_value(F.col("wait")).alias("wait"),
        get_counterpart_value(F.lit(True)).isNull().alias("is_gap"),
    )
    return paired_slots.filter(F.col("guide_wait").isNotNull()).sortWithinPartitions(
        *SERIES_KEY, "slot_at"
    )


def fit_imputation_models(slots_with_reference: DataFrame) -> DataFrame:
    """Fit a linear model per series, returning its ``intercept``, ``slope`` and training sample size ``n_pairs``.

    Uses closed-form ridge regression on sums that are partially aggregated before the shuffle.
    """
    y = F.log1p("wait")
    x = F.when(y.isNotNull(), F.log1p("guide_wait"))
    n, wait_type = F.count(y), F.col("wait_time_type")
    slope = (F.zeroifnull(F.regr_sxy(y, x)) + PRIOR_SLOT_COUNT) / (
        F.zeroifnull(F.regr_sxx(y, x)) + PRIOR_SLOT_COUNT
    )
    prior_log_ratio = F.when(wait_type == ACTUAL, 1).when(
        wait_type == POSTED, -1
    ) * math.log(ACTUAL_TO_POSTED_RATIO)
    log_ratio = F.coalesce(
        (F.zeroifnull(F.sum(y - x)) + PRIOR_SLOT_COUNT * prior_log_ratio)
        / (n + PRIOR_SLOT_COUNT),
        F.avg(y - x),
    )
    intercept = log_ratio + (1 - slope) * F.zeroifnull(F.avg(x))
    return (
        slots_with_reference.groupBy(*SERIES_KEY)
        .agg(n.alias("n_pairs"), intercept.alias("intercept"), slope.alias("slope"))
        .dropna()
    )


def add_imputed_waits(slots_with_reference: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``imputed_wait`` to the slots of each series that has a fitted model."""
    estimate = F.expm1(F.col("intercept") + F.col("slope") * F.log1p("guide_wait"))
    return join_dimension(slots_with_reference, models, SERIES_KEY).select(
        *slots_with_reference.columns,
        "n_pairs",
        F.greatest(estimate, F.lit(0.0)).alias("imputed_wait"),
    )


def fill_gaps(slots_with_reference: DataFrame, park_hours: DataFrame) -> DataFrame:
    """Impute a wait for every slot in which a series has no reading but its reference series does.

    ``is_open`` indicates whether the slot is within extended opening hours, and is null if those are unknown.
    """
    imputed = add_imputed_waits(
        slots_with_reference.filter("is_gap"),
        fit_imputation_models(slots_with_reference),
    )
    opening = F.col("opening_time_with_emh")
    closing = F.col("closing_time_with_emh_or_party")
    is_open = F.col("slot_at").between(opening, closing).alias("is_open")
    return skew_join(
        imputed,
        park_hours.select(*PARK_DAY_KEY, opening, closing),
        PARK_DAY_KEY,
        "left",
    ).select(
        *SERIES_KEY,
        "slot_at",
        "park_date",
        "guide",
        "guide_wait",
        "imputed_wait",
        "n_pairs",
        is_open,
    )
