"""The warehouse, a directory of published tables, and the storage layout of each table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from queuecast.schemas import MODEL_SERIES_KEY, SERIES_KEY
from queuecast.sources.filesystem import Folder
from queuecast.sources.layout import TableLayout
from queuecast.sources.published import ConcurrentWriteError, PublishedTable
from queuecast.sources.workspace import new_scratch_path

# Number of small writes that may accumulate in a date partition before the last job to write compacts them.
SMALL_WRITES = 8

logger = logging.getLogger(__name__)

_PER_SERIES = TableLayout(
    bucket_of="id_entity_code", order_by=[*MODEL_SERIES_KEY, "-meta_observed_at"]
)
_PER_SERIES_AND_MONTH = replace(_PER_SERIES, dated_by="id_park_day_id")
_PER_ENTITY = TableLayout(bucket_of="entity_code", order_by=["entity_code"])
_SERIES_DAYS = TableLayout(dated_by="id_park_day_id", order_by=MODEL_SERIES_KEY)
_REPORTS = TableLayout(dated_by="summary_date", order_by=SERIES_KEY)
_BY_DAY = TableLayout(order_by=["id_park_day_id", "entity_code"])


def _daily_update_layout(day: str) -> TableLayout:
    """Return a layout for tables updated a day at a time, which keeps each rewrite small regardless of table size."""
    return replace(
        _PER_ENTITY, dated_by=day, busy_day_rows=50_000, rows_per_bucket=500_000
    )


# Tables not listed here are stored as unpartitioned, unsorted Parquet.
LAYOUTS = {
    "wait_facts": TableLayout(dated_by="observed_at", order_by=["entity_code"]),
    "settled_observations": replace(
        _daily_update_layout("park_date"), order_by=SERIES_KEY
    ),
    "observed_days": TableLayout(dated_by="park_date", order_by=SERIES_KEY),
    "wait_histograms": _PER_ENTITY,
    "error_histograms": _PER_ENTITY,
    "all_error_histograms": _PER_ENTITY,
    "latest_observations": TableLayout(file_format="csv"),
    "entity_slices": _PER_ENTITY,
    "clean_timestamps": TableLayout(["status"]),
    "clean_clock_times": TableLayout(["status"]),
    "plausible_history": replace(_PER_ENTITY, order_by=[*SERIES_KEY, "-observed_at"]),
    "features": _PER_SERIES,
    "history": _PER_SERIES_AND_MONTH,
    "history_days": _SERIES_DAYS,
    "model_input": _PER_SERIES,
    "training_rows": _PER_SERIES,
    "scoring_rows": _PER_SERIES,
    "scores": _PER_SERIES,
    "forecast_log": _PER_SERIES_AND_MONTH,
    "log_days": _SERIES_DAYS,
    "wait_models": TableLayout(
        bucket_of="id_entity_code", rows_per_bucket=16, order_by=MODEL_SERIES_KEY
    ),
    "feature_importance": replace(
        _PER_SERIES, order_by=[*MODEL_SERIES_KEY, "-importance"]
    ),
    "forecast_daily_averages": _BY_DAY,
    "observed_daily_averages": replace(_BY_DAY, dated_by="id_park_day_id"),
    "crowd_thresholds": TableLayout(order_by=["entity_code"]),
    "crowd_calendar": replace(_PER_ENTITY, order_by=["entity_code", "id_park_day_id"]),
    "descriptive_log": _REPORTS,
    "accuracy_log": _REPORTS,
    "curve_points": TableLayout(
        order_by=["entity_code", "curve", "x", "wait_time_type", "point_at"]
    ),
    "live_features": TableLayout(dated_by="id_park_day_id"),
    "live_crowd_levels": _daily_update_layout("id_park_day_id"),
    "live_crowd_levels_readings": _daily_update_layout("id_park_day_id"),
    "live_accuracy": _daily_update_layout("park_day_id"),
    "live_accuracy_readings": _daily_update_layout("park_day_id"),
    "live_slots": _daily_update_layout("utc_date"),
    "live_slots_readings": _daily_update_layout("utc_date"),
    "sold_out_hours": _daily_update_layout("utc_date"),
    "sold_out_hours_readings": _daily_update_layout("utc_date"),
    "sellout_episodes": _daily_update_layout("utc_date"),
}


@dataclass(frozen=True)
class Warehouse:
    """Provides access to published tables by name, e.g. ``warehouse["forecast_log"].read()``."""

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def __getitem__(self, name: str) -> PublishedTable:
        return PublishedTable(self.spark, f"{self.path}/{name}", LAYOUTS.get(name))

    def folder(self, name: str) -> Folder:
        """Return a subdirectory for files that do not belong to a table."""
        return Folder(self.spark, f"{self.path}/{name}")

    def publish(
        self,
        name: str,
        df: DataFrame,
        clustered: bool = False,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Overwrite a table and read it back. If ``df`` is expensive to count, pass ``like`` to size the layout instead."""
        table = self[name]
        layout = table.layout.sized_for(df if like is None else like)
        return table.replace(df, clustered=clustered, layout=layout).read()

    def publish_once(
        self, name: str, label: str, build_fn: Callable[[], DataFrame]
    ) -> PublishedTable:
        """Build and overwrite a table, unless a write with this label has already completed."""
        table = self[name]
        return table if table.has(label) else table.replace(build_fn(), label)

    def keep_compact(self, *table_names: str) -> None:
        """Compact small writes in the given tables, skipping missing ones. Jobs call this for the tables they append to.

        Compaction changes no rows, versions or labels, so on a concurrent write conflict it is deferred to the next call.
        """
        for table in filter(
            PublishedTable.exists, (self[name] for name in table_names)
        ):
            try:
                table.compact_small_writes(SMALL_WRITES)
            except ConcurrentWriteError as exc:
                logger.warning("%s; its small writes stay apart for now", exc)


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently so that small jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
