"""Tests for the cost of fitting a model on rows that stay distributed across the cluster."""

from functools import partial
from unittest import mock

import numpy as np
import pytest

from queuecast.models import boosting, large_series, trees
from tests.support import collect_sorted_tuples, settings


def make_blocks_for_two_fits(spark):
    df = spark.range(1000).selectExpr(
        "id % 2 AS fit_number",
        "id AS pred_x",
        "id % 7 + id DIV 100 AS target",
        "1 AS weight_units",
        "1 AS n_rows",
    )
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "2k"}):
        return large_series.build_shard_blocks(
            df, partial(boosting._to_shard, predictors=["pred_x"]), n_tasks=2
        )


def test_small_batches_are_combined_into_one_block_per_fit_and_task(spark):
    assert collect_sorted_tuples(make_blocks_for_two_fits(spark), "fit_number") == [
        (0,),
        (0,),
        (1,),
        (1,),
    ]


def test_driver_aggregation_matches_shuffle_aggregation(spark, monkeypatch):
    blocks = make_blocks_for_two_fits(spark)
    stump_settings = trees.BoostingSettings(max_rounds=1, depth=1)
    driver_result = large_series.run_distributed_fits(
        blocks, {number: trees.fit_coroutine(stump_settings) for number in (0, 1)}
    )
    monkeypatch.setattr(large_series, "CELLS_ADDED_ON_DRIVER", 0)
    np.testing.assert_equal(
        driver_result,
        large_series.run_distributed_fits(
            blocks, {number: trees.fit_coroutine(stump_settings) for number in (0, 1)}
        ),
    )


def make_low_cardinality_series(spark):
    """Return 3,000 observations with only 60 distinct predictor combinations, and a function to build their shard."""
    df = spark.range(3000).selectExpr(
        "0L AS fit_number",
        "id % 5 AS pred_day",
        "id % 12 AS pred_x",
        "id % 5 * 9 + id % 12 + id % 7 AS target",
        "1 + id % 3 AS weight_units",
        "1 AS n_rows",
    )
    return df, partial(boosting._to_shard, predictors=["pred_day", "pred_x"])


def test_pooling_shard_rows_does_not_change_trees(spark, monkeypatch):
    df, to_shard = make_low_cardinality_series(spark)
    unpooled_ensemble = trees.fit_ensemble(
        to_shard(df.toArrow()), trees.BoostingSettings()
    )
    monkeypatch.setattr(trees, "POOLED_FROM_ROWS", 1)
    pooled_shard = to_shard(df.toArrow())
    np.testing.assert_equal(
        trees.fit_ensemble(pooled_shard, trees.BoostingSettings()), unpooled_ensemble
    )
    assert pooled_shard.n_pools == 60


@pytest.mark.parametrize(("pools_per_task", "passes_per_tree"), [(3000, 2), (10, 4)])
def test_each_tree_takes_two_passes_unless_pool_limit_is_exceeded(
    spark, monkeypatch, pools_per_task, passes_per_tree
):
    (df, to_shard), two_tree_settings = make_low_cardinality_series(
        spark
    ), trees.BoostingSettings(max_rounds=2, depth=3)
    pass_spy = mock.Mock(wraps=large_series._next_answers)
    monkeypatch.setattr(large_series, "_next_answers", pass_spy)
    monkeypatch.setattr(large_series, "POOLS_PER_TASK", pools_per_task)
    blocks = large_series.build_shard_blocks(
        df, to_shard, n_tasks=2, alike_in=["pred_day"]
    )
    fitted = large_series.run_distributed_fits(
        blocks, {0: trees.fit_coroutine(two_tree_settings)}
    )
    np.testing.assert_equal(
        fitted[0], trees.fit_ensemble(to_shard(df.toArrow()), two_tree_settings)
    )
    assert pass_spy.call_count == 2 + 2 * passes_per_tree


def test_shallow_fit_keeps_all_trees_when_running_ahead_of_deep_fit(spark, monkeypatch):
    monkeypatch.setattr(large_series, "TREES_BETWEEN_STORES", 1)
    monkeypatch.setattr(large_series, "POOLS_PER_TASK", 0)
    df, to_shard = make_low_cardinality_series(spark)
    deep = trees.BoostingSettings(max_rounds=2, depth=4)
    shallow = trees.BoostingSettings(max_rounds=4, depth=1)
    combined_df = df.union(df.selectExpr("1L AS fit_number", "* EXCEPT (fit_number)"))
    fits = {0: trees.fit_coroutine(deep), 1: trees.fit_coroutine(shallow)}
    fitted = large_series.run_distributed_fits(
        large_series.build_shard_blocks(combined_df, to_shard, n_tasks=1), fits
    )
    np.testing.assert_equal(
        fitted[1], trees.fit_ensemble(to_shard(df.toArrow()), shallow)
    )
