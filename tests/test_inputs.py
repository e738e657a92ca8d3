"""Tests for the input table views that jobs read from."""

from queuecast.plans.inputs import Inputs
from tests.support import collect_sorted_tuples


def test_features_for_one_wait_type_skip_cleaning_other_types(world):
    uncached_inputs = Inputs(world.spark, world.folder, world.clock)
    priority_rows = collect_sorted_tuples(
        uncached_inputs.observed_features_of("PRIORITY")
    )
    assert priority_rows and priority_rows == collect_sorted_tuples(
        world.observed_features.filter("meta_wait_time_type = 'PRIORITY'")
    )
    assert "active_observations" not in vars(uncached_inputs)
