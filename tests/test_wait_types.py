"""Tests for a wait type defined only in configuration, using synthetic readings derived from posted waits."""

import json

import pytest

from queuecast.operators.entities import format_wait_types


@pytest.mark.parametrize(
    "wait_types",
    [{"express": ["A"]}, {"standby": []}, {"standby": "A"}, {"standby": ["A,B"]}],
)
def test_rejects_malformed_config(wait_types):
    with pytest.raises(ValueError):
        format_wait_types(wait_types)
