"""Tests for partitioning during encoder fitting."""

import re

from queuecast.operators import distribution
from queuecast.operators.encoding import fit_feature_set_encoders


def test_level_aggregation_partition_count_scales_with_input_size(
    world, monkeypatch, capsys
):
    def get_partition_counts() -> list[int]:
        fit_feature_set_encoders(features_df).explain()
        plan_above_union = capsys.readouterr().out.partition("Union")[0]
        assert "ENSURE_REQUIREMENTS" not in plan_above_union
        return [
            int(count)
            for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan_above_union)
        ]

    features_df = world.features
    default_counts = get_partition_counts()
    monkeypatch.setattr(distribution, "FILE_BYTES_PER_TASK", 100)
    assert len(default_counts) == 2 and min(get_partition_counts()) > 10 * max(
        default_counts
    )
