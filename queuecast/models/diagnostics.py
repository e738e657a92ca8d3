"""Diagnostics for the stored wait models: training error and feature importance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuecast.functions.numeric import weighted_mean
from queuecast.models.boosting import total_weight_units, filter_successful_models
from queuecast.operators.columns import get_predictor_columns
from queuecast.schemas import DAY_PREDICTORS, MODEL_SERIES_KEY


def training_report(
    models: DataFrame, training_rows: DataFrame, series: DataFrame
) -> DataFrame:
    """Report each series' training status and the weighted MAE of its model and of the best constant baseline."""
    model_metrics = models.select(*MODEL_SERIES_KEY, "n_train", "train_mae", "failure")
    status = (
        F.when(F.isnull("n_train"), "no_training_rows")
        .when(F.isnull("failure"), "trained")
        .otherwise("failed")
    )
    return (
        series.join(model_metrics, MODEL_SERIES_KEY, "left")
        .join(_constant_baseline_error(training_rows), MODEL_SERIES_KEY, "left")
        .select(
            *MODEL_SERIES_KEY,
            status.alias("status"),
            F.zeroifnull("n_train").alias("n_train"),
            F.when(F.isnull("failure"), F.col("baseline_mae")).alias("baseline_mae"),
            "train_mae",
        )
    )


def _constant_baseline_error(training_rows: DataFrame) -> DataFrame:
    """Compute each series' weighted MAE around its weighted median, the constant that minimises that error."""
    weight, target = F.col("weight"), F.col("target")
    series_window = Window.partitionBy(*MODEL_SERIES_KEY)
    return (
        training_rows.groupBy(*MODEL_SERIES_KEY, target)
        .agg(total_weight_units(training_rows).alias("weight"))
        .withColumn(
            "reaches_half",
            2 * F.sum(weight).over(series_window.orderBy(target))
            >= F.sum(weight).over(series_window),
        )
        .withColumn(
            "median", F.min(F.when(F.col("reaches_half"), target)).over(series_window)
        )
        .groupBy(*MODEL_SERIES_KEY)
        .agg(
            weighted_mean(F.abs(target - F.col("median")), weight).alias("baseline_mae")
        )
    )


def feature_importance(models: DataFrame, training_rows: DataFrame) -> DataFrame:
    """Return each predictor's share of the total split gain and its distinct training value count, per series."""
    total_gain = F.aggregate(
        "feature_gains", F.lit(0.0), lambda total, gain: total + gain
    ).alias("all_gains")
    gain_by_name = F.explode(F.map_from_arrays("predictors", "feature_gains")).alias(
        "feature", "gain"
    )
    gains = filter_successful_models(models).select(
        *MODEL_SERIES_KEY, total_gain, gain_by_name
    )
    importances = gains.select(
        *MODEL_SERIES_KEY,
        "feature",
        F.zeroifnull(F.try_divide("gain", "all_gains")).alias("importance"),
    )
    return _count_distinct_values(training_rows).join(
        importances, [*MODEL_SERIES_KEY, "feature"]
    )


def _count_distinct_values(training_rows: DataFrame) -> DataFrame:
    """Count distinct values per series and predictor. Day-level predictors repeat, so deduplicate them before unpivoting."""
    day_predictors = [
        name for name in get_predictor_columns(training_rows) if name in DAY_PREDICTORS
    ]
    other_predictors = [
        name
        for name in get_predictor_columns(training_rows)
        if name not in day_predictors
    ]
    predictor_groups = [
        (
            training_rows.select(*MODEL_SERIES_KEY, *day_predictors).distinct(),
            day_predictors,
        ),
        (training_rows, other_predictors),
    ]
    unpivoted = (
        df.select(
            *MODEL_SERIES_KEY, *(F.col(name).cast("double") for name in names)
        ).unpivot(MODEL_SERIES_KEY, names, "feature", "value")
        for df, names in predictor_groups
        if names
    )
    values = reduce(lambda left, right: left.union(right), unpivoted)
    return values.groupBy(*MODEL_SERIES_KEY, "feature").agg(
        F.count_distinct("value").alias("n_values")
    )
