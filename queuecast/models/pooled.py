"""A pooled wait time model for all entities, which also forecasts cold-start queues with no history.

The log wait is modelled as a level plus shared calendar and time-of-day effects. Each series has its
own level per hour; a new series falls back to the mean levels of its wait type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuecast.functions.numeric import deterministic_mean
from queuecast.models.effects import (
    condition_key_names,
    condition_keys,
    condition_labels,
    condition_labels_from_keys,
    fit_effects,
    total_effect,
)
from queuecast.operators.columns import strip_role_prefixes
from queuecast.operators.distribution import join_dimension
from queuecast.operators.quantiles import weighted_medians
from queuecast.schemas import MODEL_SERIES_KEY, MODEL_SLOT_KEY
from queuecast.sources.workspace import materialize

# Prior weight, in rows, used to shrink each hourly level towards its series level.
PRIOR_ROW_COUNT = 5

_WAIT_TYPE_COLUMN = "meta_wait_time_type"
# Log waits are summed as fixed-point integers, so the sum is exact and independent of row order.
_FIXED_POINT_SCALE = 1_000_000


def _hour_bucket() -> Column:
    return F.floor(F.col("pred_mins_since_6am") / 60).alias("hour")


@dataclass(frozen=True)
class PooledModel:
    """A fitted pooled wait time model.

    Attributes:
        levels: One row per series, with its ``series_level`` and ``hourly_levels``.
        effects: The fitted effect of each condition.
    """

    levels: DataFrame
    effects: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame) -> PooledModel:
        """Fit a single model on the unencoded training rows of all series."""
        log_wait = F.rint(
            F.log1p(F.greatest("target", F.lit(0))) * _FIXED_POINT_SCALE
        ).cast("long")
        aggregates = train_df.groupBy(
            *MODEL_SERIES_KEY, _hour_bucket(), *condition_keys()
        ).agg(F.count("*").alias("n"), F.sum(log_wait).alias("total"))
        aggregates = materialize(aggregates, "pooled-cells")
        levels = materialize(_compute_series_levels(aggregates), "pooled-levels")

        fitted_total = F.rint(
            F.try_element_at("hourly_levels", F.col("hour")) * _FIXED_POINT_SCALE
        ).cast("long") * F.col("n")
        residuals = (
            join_dimension(aggregates, levels, MODEL_SERIES_KEY)
            .groupBy(_WAIT_TYPE_COLUMN, *condition_key_names())
            .agg(
                (
                    F.sum(F.col("total") - fitted_total)
                    / F.sum("n")
                    / _FIXED_POINT_SCALE
                ).alias("label"),
                F.sum("n").alias("weight"),
            )
            .select(
                condition_labels_from_keys(F.col(_WAIT_TYPE_COLUMN)).alias(
                    "conditions"
                ),
                "label",
                "weight",
            )
            .withColumn("offset", F.lit(0.0))
        )
        return cls(levels, fit_effects(residuals, "gaussian"))

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``is_new_series`` and ``predicted_wait`` to the unencoded feature rows of known wait types."""
        level = F.coalesce(
            F.try_element_at("hourly_levels", _hour_bucket()),
            "series_level",
            F.try_element_at("typical_hourly_levels", _hour_bucket()),
            "typical_level",
        )
        wait = F.greatest(
            F.expm1(
                level
                + total_effect(condition_labels(F.col(_WAIT_TYPE_COLUMN)), self.effects)
            ),
            F.lit(0.0),
        )
        return (
            join_dimension(features, self.levels, MODEL_SERIES_KEY, "left")
            .join(
                F.broadcast(_mean_levels_by_wait_type(self.levels)), _WAIT_TYPE_COLUMN
            )
            .select(
                *features.columns,
                F.isnull("series_level").alias("is_new_series"),
                wait.alias("predicted_wait"),
            )
        )


def _mean_levels_by_wait_type(levels: DataFrame) -> DataFrame:
    """Return one row for each of the three wait types, with the mean levels of its series."""
    return (
        levels.select(
            _WAIT_TYPE_COLUMN, F.explode("hourly_levels").alias("hour", "level")
        )
        .groupBy(_WAIT_TYPE_COLUMN, "hour")
        .agg(deterministic_mean(F.col("level")).alias("level"))
        .groupBy(_WAIT_TYPE_COLUMN)
        .agg(
            deterministic_mean(F.col("level")).alias("typical_level"),
            F.map_from_entries(F.collect_list(F.struct("hour", "level"))).alias(
                "typical_hourly_levels"
            ),
        )
    )


def _compute_series_levels(aggregates: DataFrame) -> DataFrame:
    series_window = Window.partitionBy(*MODEL_SERIES_KEY)
    hourly_level = (
        F.col("total") / _FIXED_POINT_SCALE + PRIOR_ROW_COUNT * F.col("series_level")
    ) / (F.col("n") + PRIOR_ROW_COUNT)
    return (
        aggregates.groupBy(*MODEL_SERIES_KEY, "hour")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .withColumn(
            "series_level",
            F.sum("total").over(series_window)
            / F.sum("n").over(series_window)
            / _FIXED_POINT_SCALE,
        )
        .groupBy(*MODEL_SERIES_KEY, "series_level")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", hourly_level))).alias(
                "hourly_levels"
            )
        )
    )


def compare_with_median_baseline(
    model: PooledModel, train_df: DataFrame, holdout_df: DataFrame
) -> DataFrame:
    """Return each holdout row's prediction and baseline: the series median, or the wait type median for a new series."""
    counts = train_df.groupBy(*MODEL_SERIES_KEY, "target").count()
    series_medians = weighted_medians(
        counts, MODEL_SERIES_KEY, "target", "series_median"
    )
    type_counts = counts.groupBy(_WAIT_TYPE_COLUMN, "target").agg(
        F.sum("count").alias("count")
    )
    type_medians = weighted_medians(
        type_counts, [_WAIT_TYPE_COLUMN], "target", "type_median"
    )
    joined = join_dimension(
        model.predict(holdout_df), series_medians, MODEL_SERIES_KEY, "left"
    ).join(F.broadcast(type_medians), _WAIT_TYPE_COLUMN)
    baseline = F.coalesce("series_median", "type_median").alias("baseline_wait")
    return strip_role_prefixes(
        joined.select(
            *MODEL_SLOT_KEY, "target", "is_new_series", baseline, "predicted_wait"
        )
    )
