"""Tests for the numerical routines in training and clustering tasks against naive reference implementations."""

import copy
import dataclasses

import numpy as np
import pytest
from hypothesis import settings

from queuecast.models import trees
from queuecast.models.trees import predict

DEFAULT_SETTINGS = trees.BoostingSettings()


def make_training_data(n_rows, seed=0):
    """Generate two informative features, a noise feature and a constant feature, with about 2% outlier targets."""
    rng = np.random.default_rng(seed)
    columns = [
        rng.uniform(0, 900, n_rows),
        rng.integers(0, 7, n_rows).astype(float),
        rng.normal(size=n_rows),
        np.ones(n_rows),
    ]
    signal = 40 * np.sin(columns[0] / 300) + 25 * (columns[1] >= 5)
    return (
        columns,
        signal,
        np.where(rng.random(n_rows) < 0.02, 5000, signal + rng.normal(0, 4, n_rows)),
    )


def fit(columns, target, weight, boosting_settings):
    return trees.fit_ensemble(trees.Shard(columns, target, weight), boosting_settings)


class RandomlyRepartitionedShards:
    """Training data that is randomly repartitioned for every aggregation request."""

    def __init__(self, columns, target, weight):
        self.table = np.array([*columns, target, weight])
        self.random = np.random.default_rng(5)

    def shards(self):
        partitions = np.array_split(
            self.random.permutation(self.table, axis=1),
            self.random.integers(2, 5),
            axis=1,
        )
        return [
            trees.Shard(list(partition[:-2]), *partition[-2:])
            for partition in partitions
        ]

    def tally(self, map_fn):
        keys, values = map(np.concatenate, zip(*map(map_fn, self.shards())))
        unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
        return unique_keys, np.bincount(inverse_indices, values)

    def total(self, map_fn, size):
        return sum(map(map_fn, self.shards()))


def reference_predict(ensemble, row):
    prediction = ensemble.base
    for features, thresholds, leaves in zip(
        ensemble.split_features, ensemble.split_thresholds, ensemble.leaf_values
    ):
        node = 0
        while node < len(features):
            node = 2 * node + 1 + (row[features[node]] >= thresholds[node])
        prediction += leaves[node - len(features)]
    return prediction


@pytest.mark.parametrize("depth", [1, 3, 6])
def test_vectorized_predictions_and_training_error_match_tree_traversal(depth):
    columns, _, target = make_training_data(1500)
    ensemble, _, train_mae = fit(
        columns,
        target,
        np.ones(1500),
        dataclasses.replace(DEFAULT_SETTINGS, depth=depth),
    )
    assert np.abs(
        target - [reference_predict(ensemble, row) for row in zip(*columns)]
    ).mean() == pytest.approx(train_mae)
    test_columns = [
        np.append(column, [-np.inf, 1e9])
        for column in make_training_data(100, seed=1)[0]
    ]
    np.testing.assert_allclose(
        predict(ensemble, test_columns),
        [reference_predict(ensemble, row) for row in zip(*test_columns)],
    )


def test_fit_is_bitwise_identical_regardless_of_partitioning():
    columns, _, target = make_training_data(1500)
    weight = np.random.default_rng(1).integers(1, 4, 1500).astype(float)
    np.testing.assert_equal(
        trees.fit_ensemble(
            RandomlyRepartitionedShards(columns, target, weight), DEFAULT_SETTINGS
        ),
        fit(columns, target, weight, DEFAULT_SETTINGS),
    )


def test_merged_duplicate_rows_fit_as_well_as_distinct_rows():
    hours = np.arange(24.0)
    target = np.rint(50 + 40 * np.sin(hours / 4))
    row_counts = np.full(24, 1000.0)
    *_, merged_mae = trees.fit_ensemble(
        trees.Shard([hours], target, row_counts, row_counts), DEFAULT_SETTINGS
    )
    jittered_target = np.repeat(target, 1000) + np.random.default_rng(0).normal(
        0, 0.001, 24_000
    )
    *_, distinct_mae = fit(
        [np.repeat(hours, 1000)], jittered_target, np.ones(24_000), DEFAULT_SETTINGS
    )
    baseline_mae = np.abs(target - np.median(target)).mean()
    assert (
        merged_mae < 0.05 * baseline_mae
        and merged_mae < distinct_mae + 0.01 * baseline_mae
    )


def test_checkpointed_shard_reproduces_fit_from_recent_trees_only():
    columns, _, target = make_training_data(1500)
    expected = fit(columns, target, np.ones(1500), DEFAULT_SETTINGS)
    checkpointed_shard = trees.Shard(columns, target, np.ones(1500))
    coroutine = trees.fit_coroutine(DEFAULT_SETTINGS)
    request = next(coroutine)
    with pytest.raises(StopIteration) as exc_info:
        while True:
            request = coroutine.send(
                request.put_to(copy.deepcopy(checkpointed_shard))
            ).with_last_trees(4)
            if request.progress.n_trees % 4 == 0:
                checkpointed_shard.caught_up(request.progress)
    np.testing.assert_equal(exc_info.value.value, expected)
    assert len(expected[0].leaf_values) > 30


def test_root_split_maximizes_gain_among_valid_splits():
    columns, _, target = make_training_data(100)
    weight = np.random.default_rng(2).uniform(0.2, 1, 100)
    stump_settings = dataclasses.replace(
        DEFAULT_SETTINGS, depth=1, max_rounds=1, subsample=1.0
    )
    ensemble, gains, _ = fit(columns, target, weight, stump_settings)

    def score_node(mask):
        return (weight * np.sign(target - ensemble.base) / 2)[mask].sum() ** 2 / weight[
            mask
        ].sum()

    best_gain, best_feature, best_threshold = max(
        (
            score_node(column < threshold)
            + score_node(column >= threshold)
            - score_node(column == column),
            feature,
            threshold,
        )
        for feature, column in enumerate(columns)
        for threshold in np.unique(column)
        if min(weight[column < threshold].sum(), weight[column >= threshold].sum())
        >= DEFAULT_SETTINGS.min_leaf_weight
    )
    assert ensemble.split_features[0, 0] == best_feature
    assert np.array_equal(
        columns[best_feature] < ensemble.split_thresholds[0, 0],
        columns[best_feature] < best_threshold,
    )
    assert gains.sum() == pytest.approx(best_gain)


def test_fit_is_robust_to_outliers_and_stops_early():
    columns, _, target = make_training_data(5000)
    ensemble, gains, _ = fit(columns, target, np.ones(5000), DEFAULT_SETTINGS)
    test_columns, signal, _ = make_training_data(1000, seed=1)
    assert np.abs(predict(ensemble, test_columns) - signal).mean() < 1.5
    assert len(ensemble.leaf_values) < DEFAULT_SETTINGS.max_rounds
    assert gains[0] > gains[2] > gains[3] == 0


@pytest.mark.parametrize("quantile", [0.1, 0.9])
def test_quantile_predictions_are_calibrated_on_held_out_data(quantile):
    columns, _, target = make_training_data(5000)
    ensemble, _, _ = fit(
        columns,
        target,
        np.ones(5000),
        dataclasses.replace(DEFAULT_SETTINGS, quantile=quantile),
    )
    test_columns, _, test_target = make_training_data(2000, seed=1)
    assert (test_target < predict(ensemble, test_columns)).mean() == pytest.approx(
        quantile, abs=0.04
    )


@pytest.mark.parametrize(("weight", "expected"), [([1, 1, 5], 90), ([0, 0, 0], 20)])
def test_insufficient_split_weight_yields_constant_model_near_weighted_median(
    weight, expected
):
    columns = [np.array([1.0, 2.0, 3.0])]
    ensemble, gains, _ = fit(
        columns, np.array([10.0, 20.0, 90.0]), np.array(weight, float), DEFAULT_SETTINGS
    )
    assert ensemble.base == expected
    assert not gains.any()
    assert len(set(predict(ensemble, columns))) == 1


def test_skips_split_search_for_low_weight_nodes_and_histograms_for_larger_siblings(
    monkeypatch,
):
    columns, _, target = make_training_data(400)
    original_best_splits = trees._best_splits
    original_count = trees._ShardTreeState.count
    searched_weights = []
    row_fractions = []

    def best_splits_spy(weight, *args):
        searched_weights.extend(weight.sum(axis=1) / len(columns))
        return original_best_splits(weight, *args)

    def count_spy(tree_state, rows, *args):
        row_fractions.append((tree_state.level, len(rows) / len(tree_state.sample)))
        return original_count(tree_state, rows, *args)

    monkeypatch.setattr(trees, "_best_splits", best_splits_spy)
    monkeypatch.setattr(trees._ShardTreeState, "count", count_spy)
    fit(columns, target, np.ones(400), DEFAULT_SETTINGS)
    assert min(searched_weights) >= 2 * DEFAULT_SETTINGS.min_leaf_weight
    assert max(fraction for level, fraction in row_fractions if level) <= 0.5
