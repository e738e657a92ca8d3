"""Rounding and aggregation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale, round to the nearest integer with ties to even, and scale back.

    ``bround`` operates on a double's decimal representation and gives different results near ties.
    """
    scale = 10.0**decimals
    # Small negative values round to -0.0; adding zero normalizes that to 0.0.
    return F.rint(value * scale) / scale + 0.0


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate function: return the weighted mean, or null if the weights sum to zero."""
    return F.try_divide(F.sum(value.cast("double") * weight), F.sum(weight))


def deterministic_sum(value: Column) -> Column:
    """Aggregate function: sum values rounded to ten decimal places, so the result is independent of row order."""
    return F.sum(value.cast("decimal(28, 10)")).cast("double")


def deterministic_mean(value: Column) -> Column:
    """Aggregate function: return a mean that is exactly reproducible regardless of partitioning."""
    return F.try_divide(deterministic_sum(value), F.count(value))


def single_bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only bit ``position`` modulo 64 set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
