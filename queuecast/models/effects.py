"""Generalised linear models over categorical condition labels, such as ``season=SUMMER``.

MLlib fits them in a few passes over the data. A model has one effect (coefficient) per condition. Conditions
describe only the calendar and time of day, so there are a few hundred effects regardless of data volume.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.functions.constants import map_lookup
from queuecast.sources.workspace import materialize

INTERCEPT = "intercept"

# Approximate regularisation strength, in rows. Shrinks effects towards zero so rare conditions do not overfit.
PRIOR_ROWS = 30

# Round effects so they do not depend on the order in which MLlib aggregates partitions.
_EFFECT_DECIMALS = 6


def condition_labels(prefix: Column | None = None) -> Column:
    """Build a feature row's array of condition labels from its predictors, each starting with ``prefix`` if given."""
    return _to_label_array(_condition_values(), prefix)


def condition_keys() -> list[Column]:
    """Return compact columns that determine a row's :func:`condition_labels` and are much cheaper to group by."""
    return [value.alias(name) for name, value in _condition_values().items()]


def condition_key_names() -> list[str]:
    """Return the column names of :func:`condition_keys`."""
    return list(_condition_values())


def condition_labels_from_keys(prefix: Column | None = None) -> Column:
    """Build the :func:`condition_labels` from a row's :func:`condition_keys` columns."""
    return _to_label_array(
        {name: F.col(name) for name in condition_key_names()}, prefix
    )


def _condition_values() -> dict[str, Column]:
    weekday = F.regexp_extract("pred_dategroupid", "_(MON|TUE|WED|THU|FRI|SAT|SUN)$", 1)
    return {
        "day": F.when(weekday != "", weekday).otherwise("HOLIDAY"),
        "season": F.col("pred_season"),
        "hours_since_6am": F.floor(F.col("pred_mins_since_6am") / 60),
        "hours_since_opening": F.floor(F.col("pred_mins_since_park_open") / 60),
        "hours_to_close": F.floor(
            F.col("pred_park_hours_open") - F.col("pred_mins_since_park_open") / 60
        ),
        "early_entry": F.col("pred_emh_morning") != 0,
        "late_evening": F.col("pred_emh_evening") != 0,
    }


def _to_label_array(values: dict[str, Column], prefix: Column | None) -> Column:
    prefixes = [] if prefix is None else [prefix, F.lit(":")]
    return F.array(
        *(
            F.concat(*prefixes, F.lit(f"{name}="), value.cast("string"))
            for name, value in values.items()
        )
    )


def fit_effects(training_df: DataFrame, family: str) -> dict[str, float]:
    """Fit a GLM of ``label`` on ``conditions`` with a known ``offset``, weighting rows by ``weight``."""
    training_df = materialize(training_df, "regression-cells")
    vocabulary = sorted(
        row[0]
        for row in training_df.select(F.explode("conditions")).distinct().collect()
    )
    if not vocabulary:
        return {INTERCEPT: 0.0}
    vectorised_df = CountVectorizerModel.from_vocabulary(
        vocabulary, "conditions", "features"
    ).transform(training_df)
    penalty = PRIOR_ROWS / training_df.agg(F.sum("weight")).first()[0]
    model = GeneralizedLinearRegression(
        family=family,
        regParam=penalty,
        weightCol="weight",
        offsetCol="offset",
        tol=1e-3,
    ).fit(vectorised_df)
    effects = {INTERCEPT: model.intercept, **dict(zip(vocabulary, model.coefficients))}
    return {
        name: round(float(effect), _EFFECT_DECIMALS) for name, effect in effects.items()
    }


def total_effect(row_conditions: Column, effects: dict[str, float]) -> Column:
    """Sum the intercept and the effects of a row's conditions. Unseen conditions contribute zero."""
    return F.aggregate(
        row_conditions,
        F.lit(effects[INTERCEPT]),
        lambda total, name: total + F.zeroifnull(map_lookup(name, effects)),
    )
