"""Median baseline forecast, used as the benchmark for the trained models and as their fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.functions.localtime import clock_hour, hour_of_day
from queuecast.operators.distribution import (
    with_columns_evaluated_once,
    disable_broadcast,
    repartition_by_keys,
)
from queuecast.operators.features import FeatureSet, filter_training_rows
from queuecast.operators.quantiles import weighted_medians
from queuecast.operators.slots import unpack_slots
from queuecast.schemas import MODEL_SERIES_KEY, MODEL_SLOT_KEY
from queuecast.sources.workspace import materialize

_HOURS_PER_DAY = 24


def median_forecast(features: FeatureSet) -> DataFrame:
    """Predict each future slot as its series' median wait for that weekday and hour, falling back to the series median.

    Medians are computed from counts per distinct wait. They are shuffled once per series, to the partition that
    already holds its future days. The days are sorted and exploded into slots after the join.
    """
    weekday = F.weekday("id_park_day_id").alias("weekday")
    hour_of_week = F.weekday("id_park_day_id") * _HOURS_PER_DAY + clock_hour(
        F.col("pred_mins_since_6am")
    )
    counts = filter_training_rows(features.observed).groupBy(
        *MODEL_SERIES_KEY, hour_of_week.alias("hour_of_week"), "target"
    )
    counts = materialize(counts.count(), "wait-counts")
    hourly_medians = (
        weighted_medians(
            counts, [*MODEL_SERIES_KEY, "hour_of_week"], "target", "median"
        )
        .groupBy(*MODEL_SERIES_KEY)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("hour_of_week", "median"))
            ).alias("medians")
        )
    )
    # Spark map lookups are linear scans, so convert the map to an array indexed by hour of week.
    medians_array = F.transform(
        F.sequence(F.lit(0), F.lit(7 * _HOURS_PER_DAY - 1)),
        lambda hour: F.try_element_at("medians", hour),
    )
    series_counts = counts.groupBy(*MODEL_SERIES_KEY, "target").agg(
        F.sum("count").alias("count")
    )
    series_medians = weighted_medians(
        series_counts, MODEL_SERIES_KEY, "target", "series_median"
    )
    medians = series_medians.join(
        hourly_medians.withColumn("medians", medians_array), MODEL_SERIES_KEY
    )
    future_days = (
        repartition_by_keys(
            features.future.select(
                *MODEL_SERIES_KEY, "id_park_day_id", weekday, "slots", "time_zone"
            ),
            MODEL_SERIES_KEY,
        )
        .join(disable_broadcast(medians), MODEL_SERIES_KEY)
        .withColumn(
            "medians",
            F.slice("medians", F.col("weekday") * _HOURS_PER_DAY + 1, _HOURS_PER_DAY),
        )
        .sortWithinPartitions(*MODEL_SERIES_KEY, F.desc("id_park_day_id"))
    )
    hourly_median = F.get("medians", hour_of_day(F.col("wall_clock")))
    slots = with_columns_evaluated_once(
        unpack_slots(future_days, "meta_observed_at"), hourly_median=hourly_median
    )
    return slots.select(
        *MODEL_SLOT_KEY,
        "id_park_day_id",
        F.coalesce("hourly_median", "series_median").alias("predicted_wait_time"),
        F.when(F.isnotnull("hourly_median"), "weekday_hour")
        .otherwise("series")
        .alias("basis"),
    )
