"""Train one boosted-tree wait model per series, using all of its rows.

Rows with identical predictors and target are merged into one weighted row. Nearly every series fits in a single task,
which merges its rows locally, and all such series are trained in one job. Series that are still too large after
merging stay distributed and share the jobs that compute their aggregates (see :mod:`queuecast.models.large_series`).
The aggregates are sums of whole numbers, so both paths produce identical trees.

The model table has one row per series, with the trees stored in plain array columns.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from queuecast.functions.waits import WEIGHT_DECIMALS
from queuecast.models import trees
from queuecast.models.large_series import (
    FIT_NUMBER,
    build_shard_blocks,
    run_distributed_fits,
)
from queuecast.models.trees import BoostingSettings
from queuecast.operators.columns import get_predictor_columns, get_weight_column
from queuecast.operators.distribution import join_dimension, repartition_by_keys
from queuecast.schemas import DAY_PREDICTORS, MODEL_SERIES_KEY
from queuecast.sources.workspace import materialize

DEFAULT_SETTINGS = BoostingSettings()
# A merged row uses about 400 bytes during fitting.
ROWS_PER_TASK = 1_000_000
# Approximate number of large series trained per batch. Each needs up to 2 MB where its histograms are aggregated.
LARGE_FITS_AT_ONCE = 64
TREE_ARRAYS = ["split_features", "split_thresholds", "leaf_values"]

# Fit durations vary widely, so use several tasks per core to balance the load.
_TASKS_PER_CORE = 3
# Approximate number of rows that each task sorts by series.
_ROWS_SORTED = 250_000
_WEIGHT_UNITS = 10**WEIGHT_DECIMALS
_SUMS = ("n_rows", "weight_units")
_FITTED_COLUMNS = (
    "n_train bigint, predictors array<string>, train_mae double, feature_gains array<double>, n_trees int, base double,"
    " split_features array<smallint>, split_thresholds array<double>, leaf_values array<double>, failure string"
)


def fit_models(
    rows: DataFrame,
    keys: Sequence[str] = tuple(MODEL_SERIES_KEY),
    settings: BoostingSettings = DEFAULT_SETTINGS,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Fit one model per key to predict ``target`` from all ``pred_`` columns, which must be numeric.

    Errors are weighted by the first ``wgt_`` column, or uniformly if there is none. A key column named after a setting,
    such as ``quantile`` or ``depth``, overrides that setting. A failed fit records its error in ``failure`` and
    does not affect other keys. ``rows_per_task`` only controls how the work is distributed.
    """
    spark, keys, predictors = rows.sparkSession, list(keys), get_predictor_columns(rows)
    weighted_rows = rows.select(*keys, *predictors, "target", *_single_row_totals(rows))
    merged_rows, large_keys, n_rows = _preaggregate_large_keys(
        weighted_rows, keys, rows_per_task
    )
    n_large = 0 if large_keys is None else large_keys.count()
    schema = build_result_schema(rows.select(keys), _FITTED_COLUMNS)
    arrow_schema = to_arrow_schema(schema)

    def fit_in_task(table: pa.Table) -> pa.Table:
        key = {name: table[name][0].as_py() for name in keys}
        result = trees.run_fit(
            _fit(predictors, settings, key),
            _to_shard(_merge_duplicate_rows(table, predictors), predictors),
        )
        return pa.Table.from_pylist(
            [{**key, "n_train": pc.sum(table["n_rows"]).as_py(), **result}],
            arrow_schema,
        )

    def fit_on_cluster(key_batch: pa.Table) -> DataFrame:
        numbered_keys = spark.createDataFrame(
            key_batch.select(keys).append_column(
                FIT_NUMBER, pa.array(range(len(key_batch)))
            )
        )
        n_tasks = max(
            spark.sparkContext.defaultParallelism,
            pc.sum(key_batch["n_merged"]).as_py() // ROWS_PER_TASK,
        )
        batch_rows = merged_rows.join(F.broadcast(numbered_keys), keys)
        day_predictors = [name for name in predictors if name in DAY_PREDICTORS]
        blocks = build_shard_blocks(
            batch_rows,
            partial(_to_shard, predictors=predictors),
            n_tasks,
            alike_in=day_predictors,
        )
        key_records = key_batch.to_pylist()
        fits = {
            fit_number: _fit(predictors, settings, key)
            for fit_number, key in enumerate(key_records)
        }
        results = run_distributed_fits(
            blocks, fits, task_size=rows_per_task / ROWS_PER_TASK
        )
        model_table = pa.Table.from_pylist(
            [
                record | results[fit_number]
                for fit_number, record in enumerate(key_records)
            ],
            arrow_schema,
        )
        return materialize(spark.createDataFrame(model_table), "large-models")

    small_key_rows = (
        join_dimension(merged_rows, large_keys, keys, "left_anti")
        if n_large
        else merged_rows
    )
    partitioned = repartition_by_keys(
        small_key_rows,
        keys,
        max(
            _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
            n_rows // _ROWS_SORTED,
        ),
    )
    models = partitioned.groupBy(keys).applyInArrow(fit_in_task, schema)
    n_batches = math.ceil(n_large / LARGE_FITS_AT_ONCE)
    for batch_index in range(n_batches):
        if len(
            key_batch := large_keys.where(
                F.pmod(F.xxhash64(*keys), F.lit(n_batches)) == batch_index
            ).toArrow()
        ):
            models = models.union(fit_on_cluster(key_batch))
    return models


def total_weight_units(rows: DataFrame) -> Column:
    """Sum the row weights in whole ten-thousandths, so the result does not depend on summation order."""
    return F.sum(_weight_units(rows))


def build_result_schema(passthrough_df: DataFrame, added_columns: str) -> StructType:
    """Build a task's output schema: the pass-through columns followed by ``added_columns``, given as DDL."""
    return StructType(
        [*passthrough_df.schema, *StructType.fromDDL(added_columns)]
    ).toNullable()


def to_float_array(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column to float64. Nulls become negative infinity, so they take the left branch at every split."""
    return column.cast(pa.float64()).fill_null(-np.inf).to_numpy()


def filter_successful_models(models: DataFrame) -> DataFrame:
    """Return the models that were fitted successfully."""
    return models.where(F.col("failure").isNull())


def _weight_units(rows: DataFrame) -> Column:
    return F.rint(get_weight_column(rows) * _WEIGHT_UNITS)


def _single_row_totals(rows: DataFrame) -> list[Column]:
    return [
        F.lit(1).cast("long").alias("n_rows"),
        _weight_units(rows).alias("weight_units"),
    ]


def _preaggregate_large_keys(
    rows: DataFrame, keys: list[str], rows_per_task: int
) -> tuple[DataFrame, DataFrame | None, int]:
    """Merge duplicate rows on the cluster for keys with more than ``rows_per_task`` rows.

    Returns:
        The rows of all keys, the sizes of the keys that still exceed the limit (None if no key needed merging),
        and the input row count.
    """
    key_sizes = materialize(rows.groupBy(keys).count(), "key-sizes")
    n_rows, max_key_size = (
        value or 0 for value in key_sizes.agg(F.sum("count"), F.max("count")).first()
    )
    if max_key_size <= rows_per_task:
        return rows, None, n_rows
    keys_to_merge = materialize(
        key_sizes.where(F.col("count") > rows_per_task), "long-keys"
    )
    grouped = join_dimension(rows, keys_to_merge, keys, "left_semi").groupBy(
        rows.drop(*_SUMS).columns
    )
    merged_rows = materialize(
        grouped.agg(*(F.sum(name).alias(name) for name in _SUMS)), "merged-rows"
    )
    merged_sizes = merged_rows.groupBy(keys).agg(
        F.count("*").alias("n_merged"), F.sum("n_rows").alias("n_train")
    )
    large_keys = materialize(
        merged_sizes.where(F.col("n_merged") > rows_per_task), "large-keys"
    )
    return (
        join_dimension(rows, keys_to_merge, keys, "left_anti").unionByName(merged_rows),
        large_keys,
        n_rows,
    )


def _merge_duplicate_rows(rows: pa.Table, predictors: list[str]) -> pa.Table:
    """Aggregate to one row per combination of predictors and target. Adding 0.0 normalises -0.0 to 0.0."""
    values = {
        name: to_float_array(rows[name]) + 0.0 for name in [*predictors, "target"]
    }
    grouped = pa.table(values | {name: rows[name] for name in _SUMS}).group_by(
        list(values), use_threads=False
    )
    merged = grouped.aggregate([(name, "sum") for name in _SUMS])
    return pa.table(
        {name: merged[name] for name in values}
        | {name: merged[f"{name}_sum"] for name in _SUMS}
    )


def _to_shard(rows: pa.Table | pa.RecordBatch, predictors: list[str]) -> trees.Shard:
    names = [*predictors, "target", "weight_units", "n_rows"]
    *columns, target, weight_units, row_counts = (
        to_float_array(rows[name]) for name in names
    )
    return trees.Shard(columns, target, weight_units, row_counts)


def _fit(
    predictors: list[str], settings: BoostingSettings, key: dict
) -> trees.FitCoroutine:
    try:
        settings = dataclasses.replace(
            settings, **{name: key[name] for name in key if hasattr(settings, name)}
        )
        scaled_settings = dataclasses.replace(
            settings, min_leaf_weight=settings.min_leaf_weight * _WEIGHT_UNITS
        )
        ensemble, gains, train_mae = yield from trees.fit_coroutine(scaled_settings)
    except (ArithmeticError, ValueError) as error:
        return {"failure": f"{type(error).__name__}: {error}"}
    return {
        "predictors": predictors,
        "train_mae": train_mae,
        "feature_gains": gains / _WEIGHT_UNITS,
        "n_trees": len(ensemble.leaf_values),
        "base": ensemble.base,
        "split_features": ensemble.split_features.ravel().astype(np.int16),
        "split_thresholds": ensemble.split_thresholds.ravel(),
        "leaf_values": ensemble.leaf_values.ravel(),
    }
