"""Predefined jobs that run against a directory of input tables.

Each job takes ``(spark, data_dir, clock=DEFAULT_CLOCK)`` and returns a DataFrame. Inputs are read-only:
jobs publish their output to a new warehouse in the session's scratch directory. To persist state
between runs, call :mod:`queuecast.plans` with your own warehouse.

The ``sql`` directory contains DuckDB SQL reference implementations of most of these jobs, used by the tests.
"""

from queuecast.clock import RunClock

DEFAULT_CLOCK = RunClock.parse("2025-11-12T08:00:00Z")
