"""Model features: calendar, time-of-day and opening-hours predictors, and a recency weight.

A feature row is either an observation or a *placeholder*: a future slot to forecast, with a null target.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.clock import HORIZON_YEARS, RunClock
from queuecast.functions.localtime import (
    DAY,
    MINUTE,
    SLOT,
    SLOT_MINUTES,
    elapsed_time,
    mins_since_6am,
    slot_start,
    to_wall_clock,
)
from queuecast.functions.waits import recency_weight
from queuecast.operators.columns import get_predictor_columns
from queuecast.operators.distribution import (
    with_columns_evaluated_once,
    hint_shuffle_hash_if_large,
    skew_join,
)
from queuecast.operators.entities import explode_entity_series
from queuecast.operators.observations import OBSERVATION_KEY
from queuecast.operators.packing import PACKED_PREFIX, pack
from queuecast.operators.slots import (
    build_free_future_days,
    free_slots,
    explode_future_dates,
    horizon_bounds,
    is_regular_day,
    is_slot_of_day,
    slot_count,
    slot_wall_clock,
    unpack_slots,
)
from queuecast.schemas import MODEL_SERIES_KEY, PARK_DAY_KEY, PREDICTORS, SERIES_KEY
from queuecast.sources.layout import STANDS_FOR, TableLayout

FEATURE_COLUMNS = [
    "id_park_day_id",
    "id_entity_code",
    "meta_property_code",
    "meta_park_code",
    "meta_observed_at",
    "meta_wait_time_type",
    "target",
    *PREDICTORS,
    "wgt_geo_decay",
]

# Valid target range for training. The sold-out sentinel value is above this range.
LOWEST_TARGET, HIGHEST_TARGET = -100, 7000

# Upper bound on the number of 15-minute slots between the run time and the end of the forecast horizon.
_MAX_HORIZON_SLOTS = 367 * HORIZON_YEARS * DAY // SLOT

_SCHEDULE_COLUMNS = [
    *PARK_DAY_KEY,
    "opening_time",
    "opening_hour",
    "closing_hour",
    "hours_open",
    "emh_morning",
    "emh_evening",
]
_FEATURE_RENAMES = {
    "park_date": "id_park_day_id",
    "entity_code": "id_entity_code",
    "property_code": "meta_property_code",
    "park_code": "meta_park_code",
    "observed_at": "meta_observed_at",
    "wait_time_type": "meta_wait_time_type",
    "observed_wait_time": "target",
    "date_group_id": "pred_dategroupid",
    "season": "pred_season",
    "season_year": "pred_season_year",
    "opening_hour": "pred_park_open_hour",
    "closing_hour": "pred_park_close_hour",
    "hours_open": "pred_park_hours_open",
    "emh_morning": "pred_emh_morning",
    "emh_evening": "pred_emh_evening",
}


def drop_empty_future_observations(
    observations: DataFrame, clock: RunClock
) -> DataFrame:
    """Drop observations with a null wait time on a future slot, since the slot's placeholder replaces them."""
    is_future_slot = F.col("park_date").between(
        *horizon_bounds(clock)
    ) & is_slot_of_day("observed_at", "park_date")
    return observations.filter(
        F.col("observed_wait_time").isNotNull() | ~is_future_slot
    )


def build_placeholder_days(
    observations: DataFrame, profiles: DataFrame, clock: RunClock
) -> DataFrame:
    """Build the future days for each series in ``profiles``, excluding slots that already have a wait time."""
    future_observations = observations.filter(
        F.col("observed_wait_time").isNotNull() & (F.col("observed_at") > clock.instant)
    )
    return build_free_future_days(
        explode_entity_series(profiles),
        future_observations,
        SERIES_KEY,
        "observed_at",
        clock,
    )


def add_future_placeholders(
    observations: DataFrame, profiles: DataFrame, clock: RunClock
) -> DataFrame:
    """Union the observations with a placeholder row for each future slot that has no wait time."""
    observed = drop_empty_future_observations(observations, clock).withColumn(
        "is_placeholder", F.lit(False)
    )
    placeholders = unpack_slots(
        build_placeholder_days(observations, profiles, clock), "observed_at"
    ).withColumns(
        {"observed_wait_time": F.lit(None).cast("int"), "is_placeholder": F.lit(True)}
    )
    columns = [*OBSERVATION_KEY, "observed_wait_time", "is_placeholder"]
    return observed.select(columns).unionByName(placeholders.select(columns))


def feature_park_days(
    observations: DataFrame, profiles: DataFrame, clock: RunClock
) -> DataFrame:
    """Return the distinct observed and future park days for which features need opening hours."""
    future = explode_future_dates(
        profiles.select("park_code", "time_zone").distinct(), ["park_code"], clock
    )
    return (
        observations.select(PARK_DAY_KEY)
        .unionByName(future.select(PARK_DAY_KEY))
        .distinct()
    )


def select_hours_predictors(hours: DataFrame) -> DataFrame:
    """Select each park day's ``opening_time`` and hours predictors, renamed to match the feature table."""
    return hours.select(_SCHEDULE_COLUMNS).withColumnsRenamed(_FEATURE_RENAMES)


def with_day_predictors(
    df: DataFrame, calendar: DataFrame, hours: DataFrame
) -> DataFrame:
    """Add the day-level predictors and rename columns to match the feature table.

    A dimension's predictors are null where it has no matching day or park. Supports streaming.
    """
    calendar_predictors = calendar.select(
        "park_date", "date_group_id", "season", "season_year"
    )
    return (
        skew_join(
            df,
            hint_shuffle_hash_if_large(hours.select(_SCHEDULE_COLUMNS)),
            PARK_DAY_KEY,
            "left",
        )
        .join(F.broadcast(calendar_predictors), "park_date", "left")
        .withColumn("property_code", F.upper("property_code"))
        .withColumnsRenamed(_FEATURE_RENAMES)
    )


def build_observation_features(
    observations: DataFrame, calendar: DataFrame, hours: DataFrame, clock: RunClock
) -> DataFrame:
    """Build one feature row per observation. Supports streaming."""
    return _with_clock_features(
        with_day_predictors(observations, calendar, hours),
        to_wall_clock(F.lit(clock.instant)),
    )


def minutes_since_opening(instant: Column) -> Column:
    """Return the time from the row's ``opening_time`` to ``instant``, rounded to whole minutes."""
    return F.rint(elapsed_time("opening_time", instant, MINUTE)).cast("int")


def future_slot_columns() -> dict[str, Column]:
    """Return a future day's free slots as ``points`` and their two time-of-day predictors as parallel arrays."""
    return {
        "points": free_slots(),
        "pred_mins_since_6am": _map_free_slots(
            lambda slot_at: mins_since_6am(slot_wall_clock(slot_at)), SLOT_MINUTES
        ),
        "pred_mins_since_park_open": _map_free_slots(
            minutes_since_opening, SLOT_MINUTES
        ),
    }


def _map_free_slots(
    func: Callable[[Column], Column], step: int | dt.timedelta
) -> Column:
    """Apply ``func`` to each free slot of a future day, latest first. On most days values are ``step`` apart."""
    is_evenly_spaced = is_regular_day() & (F.unix_micros("opening_time") % MINUTE == 0)
    bounds = (func(slot_start(F.col(bound))) for bound in ("slots.last", "slots.first"))
    per_slot_values = F.transform(free_slots(), lambda slot: func(slot_start(slot)))
    return F.when(is_evenly_spaced, F.sequence(*bounds, F.lit(-step))).otherwise(
        per_slot_values
    )


def _recency_weight_at(wall_clock: Column, run_wall_clock: Column) -> Column:
    return recency_weight((run_wall_clock - wall_clock) / DAY)


def _slot_weights(
    spark: SparkSession, clock: RunClock, run_wall_clock: Column
) -> Column:
    """Return the recency weights of a future day's free slots, latest first.

    Weights depend only on a slot's lead time, so regular days use a slice of a single precomputed array.
    """
    run_offset_in_slot = F.unix_micros(F.lit(clock.instant)) % SLOT
    slot_offsets = F.sequence(F.lit(_MAX_HORIZON_SLOTS * SLOT), F.lit(0), F.lit(-SLOT))
    precomputed_weights = (
        spark.range(1)
        .select(
            F.transform(
                slot_offsets,
                lambda offset: _recency_weight_at(offset, run_offset_in_slot),
            )
        )
        .scalar()
    )
    lead_time = (
        slot_wall_clock(slot_start(F.col("slots.last")))
        - run_wall_clock
        + run_offset_in_slot
    )
    slots_ahead = F.floor(lead_time / SLOT).cast("int")
    is_precomputed = (
        is_regular_day()
        & (lead_time % SLOT == 0)
        & slots_ahead.between(slot_count(), _MAX_HORIZON_SLOTS)
    )
    per_slot_weights = F.transform(
        _map_free_slots(slot_wall_clock, SLOT),
        lambda wall_clock: _recency_weight_at(wall_clock, run_wall_clock),
    )
    return F.when(
        is_precomputed,
        F.slice(
            precomputed_weights, _MAX_HORIZON_SLOTS + 1 - slots_ahead, slot_count()
        ),
    ).otherwise(per_slot_weights)


def _with_clock_features(df: DataFrame, run_wall_clock: Column) -> DataFrame:
    return df.withColumns(
        {
            "pred_mins_since_6am": mins_since_6am(F.col("wall_clock")),
            "pred_mins_since_park_open": minutes_since_opening(
                F.col("meta_observed_at")
            ),
            "wgt_geo_decay": _recency_weight_at(F.col("wall_clock"), run_wall_clock),
        }
    ).select(FEATURE_COLUMNS)


def with_minutes_to_close(features: DataFrame) -> DataFrame:
    """Add an optional predictor: whole minutes until the park closes, negative after closing."""
    minutes = 60 * F.col("pred_park_hours_open") - F.col("pred_mins_since_park_open")
    return features.withColumn("pred_mins_to_close", F.rint(minutes).cast("int"))


def has_all_predictors(features: DataFrame) -> Column:
    """Return whether all of a feature row's predictors are non-null."""
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in get_predictor_columns(features))
    )


def is_training_row(features: DataFrame) -> Column:
    """Return whether a feature row is valid for training: its target is in range and no predictor is null."""
    return F.col("target").between(LOWEST_TARGET, HIGHEST_TARGET) & has_all_predictors(
        features
    )


def filter_training_rows(features: DataFrame) -> DataFrame:
    """Return the feature rows that are valid for training."""
    return features.filter(is_training_row(features))


@dataclass(frozen=True)
class FeatureSet:
    """The feature table, with its placeholders still packed by day (see :mod:`queuecast.operators.slots`).

    Attributes:
        observed: One feature row per observation.
        future: One row per series and future day, with the day's predictors and packed ``slots``.
        series: One row per series.
        clock: The run clock used as the reference time for recency weights.
    """

    observed: DataFrame
    future: DataFrame
    series: DataFrame
    clock: RunClock

    @classmethod
    def build(
        cls,
        observations: DataFrame,
        profiles: DataFrame,
        calendar: DataFrame,
        hours: DataFrame,
        clock: RunClock,
    ) -> FeatureSet:
        """Build features for the entities in ``profiles`` from their observations."""
        observed = build_observation_features(
            drop_empty_future_observations(observations, clock), calendar, hours, clock
        )
        future = with_day_predictors(
            build_placeholder_days(observations, profiles, clock), calendar, hours
        )
        return cls(
            observed,
            future,
            explode_entity_series(profiles).select(SERIES_KEY).toDF(*MODEL_SERIES_KEY),
            clock,
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> FeatureSet:
        """Apply ``func`` to observed and future rows. It may use only the series, day and day-level predictors."""
        return replace(self, observed=func(self.observed), future=func(self.future))

    def day_sizes(self) -> DataFrame:
        """Return each row's date and unpacked row count, for sizing a layout without unpacking."""
        observed = self.observed.select("id_park_day_id", F.lit(1).alias(STANDS_FOR))
        return observed.union(self.future.select("id_park_day_id", slot_count()))

    def clustered(self, layout: TableLayout = TableLayout()) -> FeatureSet:
        """Cluster rows by the output partitions of a sized layout. Placeholders are shuffled while still packed."""
        future = layout.cluster_packed(self.future).sortWithinPartitions(
            *MODEL_SERIES_KEY, F.desc("id_park_day_id")
        )
        return replace(self, observed=layout.cluster(self.observed), future=future)

    def placeholders(self, packed: bool = False) -> DataFrame:
        """Return one feature row with a null target per slot to forecast, optionally ``packed`` by day for writing."""
        days = self.future.withColumn("target", F.lit(None).cast("int"))
        run_wall_clock = F.col("run_wall_clock")
        days = with_columns_evaluated_once(
            days, run_wall_clock=to_wall_clock(F.lit(self.clock.instant))
        )
        if not packed:
            return _with_clock_features(
                unpack_slots(days, "meta_observed_at"), run_wall_clock
            )
        array_columns = {
            name: array
            for name, array in future_slot_columns().items()
            if name in PREDICTORS
        } | {
            "meta_observed_at": _map_free_slots(
                lambda slot_at: slot_at, dt.timedelta(minutes=SLOT_MINUTES)
            ),
            "wgt_geo_decay": _slot_weights(
                days.sparkSession, self.clock, run_wall_clock
            ),
        }
        packed_days = pack(days.filter(F.size(free_slots()) > 0), **array_columns)
        return packed_days.select(
            *FEATURE_COLUMNS, *(PACKED_PREFIX + name for name in array_columns)
        )

    def rows(self, packed: bool = False) -> DataFrame:
        """Return the full feature table of observations and placeholders, the latter optionally ``packed`` by day."""
        return self.observed.unionByName(
            self.placeholders(packed), allowMissingColumns=packed
        )

    def split_counts(self) -> DataFrame:
        """Count each series' scoring rows, training rows, and excluded rows by reason."""
        target = F.col("target")
        split = (
            F.when(target.isNull(), "blank")
            .when(~target.between(LOWEST_TARGET, HIGHEST_TARGET), "out_of_range")
            .when(~has_all_predictors(self.observed), "incomplete")
            .otherwise("train")
        )
        observed = self.observed.select(
            *MODEL_SERIES_KEY, split.alias("use"), F.lit(1).alias("n"), "wgt_geo_decay"
        )
        future = self.future.select(
            *MODEL_SERIES_KEY,
            F.lit("score").alias("use"),
            F.size(free_slots()).alias("n"),
        )

        def sum_for_split(column: str, split_name: str) -> Column:
            return F.sum(F.when(F.col("use") == split_name, F.col(column)).otherwise(0))

        split_names = ("score", "blank", "out_of_range", "incomplete", "train")
        counts = [sum_for_split("n", name).alias(f"n_{name}") for name in split_names]
        return (
            observed.unionByName(future, allowMissingColumns=True)
            .groupBy(*MODEL_SERIES_KEY)
            .agg(*counts, sum_for_split("wgt_geo_decay", "train").alias("train_weight"))
        )
