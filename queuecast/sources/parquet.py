"""Encoding options for the Parquet files that this library writes."""

from __future__ import annotations

import contextlib
import threading
from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession

# The v2 writer falls back to delta encoding where dictionary encoding is ineffective, as with a series' timestamps.
# Size statistics add overhead to every value written, and Spark does not read them.
PARQUET_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.size.statistics.enabled": "false",
}

_TIMESTAMP_TYPE_KEY = "spark.sql.parquet.outputTimestampType"

_lock = threading.Lock()
_active_write_counts: Counter[SparkSession] = Counter()
_original_timestamp_types: dict[SparkSession, str] = {}


def is_searched(column: str) -> bool:
    """Return whether scans may use a column's min/max statistics for data skipping. False for predictors and weights."""
    return not column.startswith(("pred_", "wgt_"))


def disable_model_statistics_options(columns: Iterable[str]) -> dict[str, str]:
    """Return write options that disable min/max statistics for the columns not used for data skipping."""
    return {
        f"parquet.column.statistics.enabled#{name}": "false"
        for name in columns
        if not is_searched(name)
    }


@contextlib.contextmanager
def instants_as_integers(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure the session to write timestamps as INT64 microseconds.

    Spark's default, INT96, is larger, slower to encode and has no statistics. No write option overrides it, so the
    session config is changed, then restored when the last overlapping block exits.
    """
    with _lock:
        if not _active_write_counts[spark]:
            _original_timestamp_types[spark] = spark.conf.get(_TIMESTAMP_TYPE_KEY)
            spark.conf.set(_TIMESTAMP_TYPE_KEY, "TIMESTAMP_MICROS")
        _active_write_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_write_counts[spark] -= 1
            if not _active_write_counts[spark]:
                del _active_write_counts[spark]
                spark.conf.set(
                    _TIMESTAMP_TYPE_KEY, _original_timestamp_types.pop(spark)
                )
