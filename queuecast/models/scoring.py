"""Batch scoring with the stored wait models. Each model is cogrouped with a bounded group of its rows or days."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from queuecast.models import trees
from queuecast.models.boosting import (
    TREE_ARRAYS,
    to_float_array,
    build_result_schema,
    filter_successful_models,
)
from queuecast.operators.columns import get_predictor_columns
from queuecast.operators.distribution import join_dimension, repartition_by_keys
from queuecast.operators.features import future_slot_columns
from queuecast.operators.forecasts import pack_scores, unpack_scores
from queuecast.operators.slots import estimate_slot_partitions
from queuecast.schemas import MODEL_SERIES_KEY
from queuecast.sources.workspace import materialize

MODEL_NAME = "boosted_trees"
ROWS_PER_GROUP = 200_000
# Target size of a scoring task: about this many rows, or this many models if each has few rows.
ROWS_PER_TASK, MODELS_PER_TASK = 1_000_000, 500

_MODEL_COLUMNS = ["predictors", "n_trees", "base", *TREE_ARRAYS]


def score_future(
    models: DataFrame, future_days: DataFrame, packed: bool = False
) -> DataFrame:
    """Return a raw ``predicted_wait_time`` per series and free slot of the encoded future days, or ``packed`` by day."""
    return (pack_scores if packed else unpack_scores)(score_days(models, future_days))


def score_days(
    models: DataFrame, future_days: DataFrame, kept: Sequence[str] = ()
) -> DataFrame:
    """Return the free slots (``points``), their ``estimates`` and the ``kept`` columns per modelled series and future day.

    Days are expanded into slots only after the shuffle, and the calendar bounds the number of days per series.
    """
    n_partitions = estimate_slot_partitions(models)
    passthrough_cols = [*MODEL_SERIES_KEY, "id_park_day_id", "meta_park_code", *kept]
    slot_cols = (array.alias(name) for name, array in future_slot_columns().items())
    days = (
        repartition_by_keys(future_days, MODEL_SERIES_KEY, n_partitions)
        .sortWithinPartitions(*MODEL_SERIES_KEY, F.desc("id_park_day_id"))
        .select(
            *(name for name in passthrough_cols if name in future_days.columns),
            *get_predictor_columns(future_days),
            *slot_cols,
        )
    )
    schema = build_result_schema(
        days.select(passthrough_cols), "points array<int>, estimates array<double>"
    )
    arrow_schema = to_arrow_schema(schema)

    def score_series(series_days: pa.Table, model: pa.Table) -> pa.Table:
        if not series_days.num_rows or not model.num_rows:
            return arrow_schema.empty_table()
        slot_counts = pc.list_value_length(series_days["points"]).to_numpy()
        predictions = _predict(
            model, series_days, np.repeat(np.arange(len(slot_counts)), slot_counts)
        )
        daily_predictions = pa.ListArray.from_arrays(
            np.append(0, slot_counts.cumsum()).astype(np.int32), predictions
        )
        return pa.table(
            [
                *series_days.select([*passthrough_cols, "points"]).columns,
                daily_predictions,
            ],
            schema=arrow_schema,
        )

    grouped_models = repartition_by_keys(
        _select_usable_models(models, MODEL_SERIES_KEY), MODEL_SERIES_KEY, n_partitions
    ).groupBy(MODEL_SERIES_KEY)
    scored = (
        days.groupBy(MODEL_SERIES_KEY)
        .cogroup(grouped_models)
        .applyInArrow(score_series, schema)
    )
    return scored.withColumn("model_name", F.lit(MODEL_NAME))


def score_rows(
    models: DataFrame,
    features: DataFrame,
    keys: Sequence[str] = tuple(MODEL_SERIES_KEY),
    rows_per_group: int = ROWS_PER_GROUP,
    rounds: Sequence[int] = (),
) -> DataFrame:
    """Add ``predicted_wait_time`` to the encoded feature rows whose key has a model; ``features`` is scanned twice.

    Large keys are salted into several groups, and the model is replicated to each. If ``rounds`` is given, the result
    is an array of staged predictions, each using at most the corresponding number of trees.
    """
    keys, salted_keys = list(keys), [*keys, "row_group"]
    key_counts = materialize(features.groupBy(keys).count(), "key-sizes")
    n_keys, n_rows = key_counts.agg(F.count("*"), F.zeroifnull(F.sum("count"))).first()
    n_partitions = n_keys // MODELS_PER_TASK + n_rows // ROWS_PER_TASK + 1
    groups_per_key = key_counts.select(
        *keys, F.ceil(F.col("count") / rows_per_group).alias("n_groups")
    )
    salted_rows = join_dimension(features, groups_per_key, keys).select(
        *features.columns,
        F.pmod(F.xxhash64(*features.columns), "n_groups").alias("row_group"),
    )
    salt_values = F.explode(F.sequence(F.lit(0), F.col("n_groups") - 1))
    replicated_models = join_dimension(
        _select_usable_models(models, keys), groups_per_key, keys
    ).withColumn("row_group", salt_values)
    schema = build_result_schema(
        features, f"predicted_wait_time {'array<double>' if rounds else 'double'}"
    )
    arrow_schema = to_arrow_schema(schema)

    def score_group(group_rows: pa.Table, model: pa.Table) -> pa.Table:
        if not group_rows.num_rows or not model.num_rows:
            return arrow_schema.empty_table()
        predictions = (
            _predict_staged(model, group_rows, rounds)
            if rounds
            else _predict(model, group_rows)
        )
        return pa.table([*group_rows.columns[:-1], predictions], schema=arrow_schema)

    grouped = [
        repartition_by_keys(df, salted_keys, n_partitions).groupBy(salted_keys)
        for df in (salted_rows, replicated_models)
    ]
    return grouped[0].cogroup(grouped[1]).applyInArrow(score_group, schema)


def _select_usable_models(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    return filter_successful_models(models).select(*keys, *_MODEL_COLUMNS)


def _deserialize_model(model: pa.Table) -> tuple[list[str], trees.Ensemble]:
    predictors, n_trees, base = (model[name][0].as_py() for name in _MODEL_COLUMNS[:3])
    return predictors, trees.Ensemble(
        base,
        *(
            model[name][0].values.to_numpy().reshape(n_trees, -1)
            for name in TREE_ARRAYS
        ),
    )


def _predict_staged(
    model: pa.Table, rows: pa.Table, rounds: Sequence[int]
) -> pa.ListArray:
    """Return each row's predictions for every tree count in ``rounds``. Leaf masks are looked up only once."""
    predictors, ensemble = _deserialize_model(model)
    mask_lookups = [
        trees.lookup_leaf_masks(ensemble, feature, to_float_array(rows[name]))
        for feature, name in enumerate(predictors)
    ]

    def predict_truncated(n_trees: int) -> np.ndarray:
        truncated = trees.Ensemble(
            ensemble.base, *(array[:n_trees] for array in ensemble[1:])
        )
        return trees.predict_from_leaf_masks(
            truncated,
            [(masks[:, :n_trees], indices) for masks, indices in mask_lookups],
        )

    predictions = np.column_stack(
        [predict_truncated(n_trees) for n_trees in rounds]
    ).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(predictions) + 1, len(rounds), np.int32), predictions
    )


def _predict(
    model: pa.Table, rows: pa.Table, slot_row_indices: np.ndarray | None = None
) -> np.ndarray:
    """Predict per row, or per slot if ``slot_row_indices`` is given. Array predictors then hold one value per slot."""
    predictors, ensemble = _deserialize_model(model)
    if slot_row_indices is None:
        return trees.predict(
            ensemble, [to_float_array(rows[name]) for name in predictors]
        )
    slot_lookups, row_masks = [], []
    for feature, name in enumerate(predictors):
        if pa.types.is_list(rows[name].type):
            slot_lookups.append(
                trees.lookup_leaf_masks(
                    ensemble, feature, to_float_array(pc.list_flatten(rows[name]))
                )
            )
        else:
            masks, indices = trees.lookup_leaf_masks(
                ensemble, feature, to_float_array(rows[name])
            )
            row_masks.append(masks[indices])
    # Most predictors are constant within a day, so their masks are combined once per day rather than per slot.
    return trees.predict_from_leaf_masks(
        ensemble, [(np.bitwise_and.reduce(row_masks), slot_row_indices), *slot_lookups]
    )
