"""Tests for the condition features used to train the shared models."""

from pyspark.sql import functions as F

from queuecast.models.effects import (
    condition_keys,
    condition_labels,
    condition_labels_from_keys,
)
from queuecast.operators.features import filter_training_rows
from tests.support import collect_sorted_tuples


def test_grouping_by_condition_keys_matches_grouping_by_labels(world):
    training_df = filter_training_rows(world.observed_features)
    prefix = F.col("meta_wait_time_type")
    key_counts_df = (
        training_df.groupBy(prefix, *condition_keys())
        .count()
        .select(condition_labels_from_keys(prefix), "count")
    )
    assert collect_sorted_tuples(key_counts_df) == collect_sorted_tuples(
        training_df.groupBy(condition_labels(prefix).alias("conditions")).count()
    )
