"""Sell-out probability model for priority queues. The wait models exclude sold-out readings from training."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.models.backtests import split_at
from queuecast.models.effects import (
    condition_keys,
    condition_labels,
    condition_labels_from_keys,
    fit_effects,
    total_effect,
)
from queuecast.operators.columns import strip_role_prefixes
from queuecast.operators.distribution import join_dimension
from queuecast.operators.features import has_all_predictors
from queuecast.schemas import PRIORITY, SOLD_OUT_CODE

# Prior weight, in rows, used to shrink each entity's sell-out rate towards the overall rate.
PRIOR_ROW_COUNT = 20


def build_sellout_examples(features: DataFrame) -> DataFrame:
    """Return the PRIORITY feature rows that have a target and all predictors, labelled with ``is_sold_out``."""
    is_complete = F.col("target").isNotNull() & has_all_predictors(features)
    is_example = (F.col("meta_wait_time_type") == PRIORITY) & is_complete
    return features.filter(is_example).withColumn(
        "is_sold_out", F.col("target") == SOLD_OUT_CODE
    )


def _log_odds(probability: Column) -> Column:
    clipped = F.least(F.greatest(probability, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(clipped / (1 - clipped))


def predict_sellout_probabilities(examples: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on the days before ``cutoff`` and predict the sell-out probability of each remaining example.

    A logistic regression adds shared calendar and time-of-day effects to a per-entity log-odds offset. An entity
    with no training rows falls back to the overall sell-out rate, which is also the baseline.
    """
    train_df, holdout_df = split_at(examples, cutoff)
    sellout_rate = F.avg(F.col("is_sold_out").cast("int"))
    overall_rate = F.lit(train_df.agg(sellout_rate).first()[0]).cast("double")

    smoothed_rate = (F.count_if("is_sold_out") + PRIOR_ROW_COUNT * overall_rate) / (
        F.count("*") + PRIOR_ROW_COUNT
    )
    offsets = train_df.groupBy("id_entity_code").agg(
        _log_odds(smoothed_rate).alias("offset")
    )
    aggregates = train_df.groupBy("id_entity_code", *condition_keys()).agg(
        sellout_rate.alias("label"), F.count("*").alias("weight")
    )
    regression_df = join_dimension(aggregates, offsets, "id_entity_code").withColumn(
        "conditions", condition_labels_from_keys()
    )
    effects = fit_effects(
        regression_df.select("conditions", "label", "weight", "offset"), "binomial"
    )

    log_odds = F.coalesce("offset", _log_odds(overall_rate)) + total_effect(
        condition_labels(), effects
    )
    scored = join_dimension(
        holdout_df.filter(overall_rate.isNotNull()), offsets, "id_entity_code", "left"
    ).select(
        "id_entity_code",
        "meta_observed_at",
        "is_sold_out",
        overall_rate.alias("baseline_probability"),
        (1 / (1 + F.exp(-log_odds))).alias("probability"),
    )
    return strip_role_prefixes(scored)
