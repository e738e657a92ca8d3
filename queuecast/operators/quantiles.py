"""Exact quantiles over pre-aggregated value counts.

Spark's ``percentile`` builds and serialises a value map for every group in every task, which dominates the runtime of
jobs with millions of small groups. This module ranks values by cumulative count, so a quantile needs only two minima.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

_COUNT_SO_FAR = "count_so_far"
_COUNT_OF_GROUP = "count_of_group"


def group_with_ranks(
    counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str = "count"
) -> GroupedData:
    """Add cumulative and total counts and group by ``keys``, for use with :func:`ranked_quantile`.

    Each row represents ``count_col`` occurrences of the value in ``value_col``, which must not be null.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    start = Window.unboundedPreceding
    cumulative_window, group_window = (
        window.rowsBetween(start, end)
        for end in (Window.currentRow, Window.unboundedFollowing)
    )
    rank_columns = {
        _COUNT_SO_FAR: F.sum(count_col).over(cumulative_window),
        _COUNT_OF_GROUP: F.sum(count_col).over(group_window),
    }
    return counts.withColumns(rank_columns).groupBy(*keys)


def ranked_quantile(value_col: str, probability: float) -> Column:
    """Return an aggregate over :func:`group_with_ranks` for the interpolated quantile, matching ``percentile``."""

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col(_COUNT_SO_FAR) > index, F.col(value_col))).cast(
            "double"
        )

    position = (F.col(_COUNT_OF_GROUP) - 1) * float(probability)
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )


def weighted_medians(
    counts: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median of ``value_col`` per key, weighted by the ``count`` column, as ``output_col``."""
    return group_with_ranks(counts, keys, value_col).agg(
        ranked_quantile(value_col, 0.5).alias(output_col)
    )
