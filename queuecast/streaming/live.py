"""Streaming aggregations over incoming readings.

A reading may arrive a year late, be duplicated, or lower a wait time that was already aggregated, and it
must still be counted exactly once. A watermark would drop such rows, and without one the streaming state
would grow unbounded. Each aggregation therefore stores its readings in a dedicated table, partitioned by
time and entity bucket, and a micro-batch recomputes only the aggregate rows that it affects.

Tables refreshed by the nightly run are passed as loader functions and reloaded for every micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queuecast.functions.localtime import MINUTE, elapsed_time, nearest_slot, utc_date
from queuecast.operators import accuracy, crowds
from queuecast.operators.distribution import (
    build_value_filter,
    prefilter_by_keys,
    skew_join,
    build_range_filter,
)
from queuecast.operators.observations import (
    OBSERVATION_KEY,
    LOCATION_COLUMNS,
    has_wait_minutes,
    deduplicate_readings,
    filter_valid_readings,
    with_local_time,
)
from queuecast.plans.warehouse import Warehouse, run_in_parallel
from queuecast.schemas import (
    ENTITY_DAY_KEY,
    MIDDAY_AVERAGE_COLUMN,
    MODEL_SLOT_KEY,
    PRIORITY,
    SERIES_KEY,
    SOLD_OUT_CODE,
)
from queuecast.sources.workspace import materialize
from queuecast.streaming.jobs import StreamJob

# Session gap: sold-out readings at most this far apart belong to the same episode.
EPISODE_GAP_MINUTES = 60

_READING_COLUMNS = [*OBSERVATION_KEY, "observed_wait_time"]
_EPISODE_GAP_MICROS = EPISODE_GAP_MINUTES * MINUTE
_ENTITY_PERIOD_KEY = ["entity_code", "period"]
_EPISODE_SCHEMA = "entity_code string, started_at timestamp, ended_at timestamp, n_readings long, utc_date date"


def _build_aggregation_job(
    name: str,
    warehouse: Warehouse,
    stream_df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Build a job that maintains table ``name`` as ``aggregate`` applied to all of ``stream_df`` received so far.

    ``aggregate`` must return one row per value of ``keys`` and ignore duplicate readings.
    """
    readings_table = warehouse[f"{name}_readings"]
    summary_table = warehouse[name]

    def process_batch(batch_df: DataFrame) -> None:
        batch_keys_df = batch_df.select(*keys).distinct()
        affected_df = batch_df
        if readings_table.exists():
            history_df = prefilter_by_keys(
                readings_table.read_partitions_of(batch_df), batch_keys_df
            )
            affected_df = batch_df.unionByName(
                skew_join(history_df, batch_keys_df, list(keys), "left_semi")
            )
        run_in_parallel(
            batch_df.sparkSession,
            lambda: readings_table.append(
                batch_df.distinct(), layout=readings_table.layout.sized_for(batch_df)
            ),
            lambda: summary_table.upsert(
                aggregate(affected_df), batch_keys_df, like=batch_keys_df
            ),
        )

    return StreamJob(
        name, warehouse, stream_df, process_batch, side_tables=[f"{name}_readings"]
    )


def build_daily_crowd_levels_job(
    source_df: DataFrame,
    profiles_df: DataFrame,
    load_calendar: Callable[[], DataFrame],
    warehouse: Warehouse,
) -> StreamJob:
    """Build a job that maintains each entity's daily midday average and crowd level in ``live_crowd_levels``."""
    readings_df = crowds.filter_midday_readings(source_df, profiles_df)

    def aggregate(df: DataFrame) -> DataFrame:
        thresholds_df = crowds.get_latest_thresholds(
            load_calendar().filter(build_value_filter(df, "entity_code"))
        )
        crowd_levels_df = crowds.assign_crowd_levels(
            crowds.observed_daily_averages(deduplicate_readings(df)),
            thresholds_df,
            "left",
        )
        return crowd_levels_df.select(
            *ENTITY_DAY_KEY, "n_obs", MIDDAY_AVERAGE_COLUMN, "crowd_level"
        )

    stream_df = readings_df.select(
        *_READING_COLUMNS, *LOCATION_COLUMNS, F.col("park_date").alias("id_park_day_id")
    )
    return _build_aggregation_job(
        "live_crowd_levels", warehouse, stream_df, ENTITY_DAY_KEY, aggregate
    )


def build_slot_averages_job(
    source_df: DataFrame, profiles_df: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Build a job that maintains wait statistics per series and 15-minute slot in ``live_slots``.

    Distinct wait times with the same timestamp are all counted.
    """
    keys = [*SERIES_KEY, "slot_at", "utc_date"]
    stream_df = (
        filter_valid_readings(source_df, profiles_df)
        .filter(has_wait_minutes())
        .select(*_READING_COLUMNS, nearest_slot("observed_at").alias("slot_at"))
        .withColumn("utc_date", utc_date("slot_at"))
    )

    def aggregate(df: DataFrame) -> DataFrame:
        wait_time = F.col("observed_wait_time")
        agg_exprs = (
            F.count("*").alias("n_readings"),
            F.avg(wait_time).alias("mean_wait"),
            F.max(wait_time).alias("max_wait"),
        )
        return df.distinct().groupBy(*keys).agg(*agg_exprs)

    return _build_aggregation_job("live_slots", warehouse, stream_df, keys, aggregate)


def prune_forecasts_for_readings(
    forecast_log_df: DataFrame, readings_df: DataFrame
) -> DataFrame:
    """Return a superset of the forecasts for the readings' nearest slots, pruning the scan by entity and time."""
    slots_df = readings_df.select(*SERIES_KEY, nearest_slot("observed_at")).toDF(
        *MODEL_SLOT_KEY
    )
    candidates_df = forecast_log_df.filter(
        build_value_filter(slots_df, "id_entity_code")
        & build_range_filter(slots_df, "meta_observed_at")
    )
    return prefilter_by_keys(candidates_df, slots_df)


def build_forecast_accuracy_job(
    source_df: DataFrame,
    profiles_df: DataFrame,
    load_forecast_log: Callable[[], DataFrame],
    warehouse: Warehouse,
) -> StreamJob:
    """Build a job that maintains each series' daily error against the logged forecasts in ``live_accuracy``."""
    keys = [*SERIES_KEY, "park_day_id"]
    readings_df = with_local_time(
        filter_valid_readings(source_df, profiles_df).filter(has_wait_minutes())
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return accuracy.daily_accuracy(
            accuracy.error_pairs(
                deduplicate_readings(df),
                prune_forecasts_for_readings(load_forecast_log(), df),
            )
        )

    stream_df = readings_df.select(
        *_READING_COLUMNS, *LOCATION_COLUMNS, F.col("park_date").alias("park_day_id")
    )
    return _build_aggregation_job(
        "live_accuracy", warehouse, stream_df, keys, aggregate
    )


def sellout_episodes(
    source_df: DataFrame, profiles_df: DataFrame, warehouse: Warehouse
) -> StreamJob:
    """Build a job that sessionizes sold-out readings from priority queues into ``sellout_episodes``.

    Readings in the same gap-length period always belong to the same episode, so they are pre-aggregated to
    one row per period. Sessionization then runs on at most 24 rows per entity per day. A micro-batch can change
    only the episodes that overlap one of its periods or an adjacent one, so only those are recomputed.
    Episodes are partitioned by the ``utc_date`` of their end time.
    """
    period = _get_period_index("observed_at")
    keys = ["entity_code", "period", "utc_date"]
    stream_df = (
        filter_valid_readings(source_df, profiles_df)
        .filter(
            (F.col("wait_time_type") == PRIORITY)
            & (F.col("observed_wait_time") == SOLD_OUT_CODE)
        )
        .select(
            "entity_code",
            "observed_at",
            period.alias("period"),
            utc_date("observed_at").alias("utc_date"),
        )
    )

    def aggregate(df: DataFrame) -> DataFrame:
        time_bounds = F.min("observed_at").alias("started_at"), F.max(
            "observed_at"
        ).alias("ended_at")
        return (
            df.distinct()
            .groupBy(*keys)
            .agg(*time_bounds, F.count("*").alias("n_readings"))
        )

    period_job = _build_aggregation_job(
        "sold_out_hours", warehouse, stream_df, keys, aggregate
    )

    def process_batch(batch_df: DataFrame) -> None:
        period_job.write_batch(batch_df)
        episodes_table = warehouse["sellout_episodes"]
        batch_keys_df = batch_df.select(_ENTITY_PERIOD_KEY).distinct()
        episodes_df = episodes_table.read_partitions_of(
            batch_keys_df, StructType.fromDDL(_EPISODE_SCHEMA)
        )
        affected_df = materialize(
            _get_adjacent_episode_periods(episodes_df, batch_keys_df),
            "reopened-episodes",
        )
        period_keys_df = affected_df.select(_ENTITY_PERIOD_KEY).union(batch_keys_df)
        period_keys_df = period_keys_df.withColumn(
            "utc_date",
            utc_date(F.timestamp_micros(F.col("period") * _EPISODE_GAP_MICROS)),
        )
        periods_df = (
            warehouse["sold_out_hours"]
            .read_partitions_of(period_keys_df)
            .join(period_keys_df, keys, "left_semi")
        )
        stale_keys_df = affected_df.select(
            "entity_code", "started_at", "utc_date"
        ).distinct()
        episodes_table.upsert(
            _merge_periods_into_episodes(periods_df), stale_keys_df, like=period_keys_df
        )

    return StreamJob(
        "sellout_episodes",
        warehouse,
        stream_df,
        process_batch,
        side_tables=[period_job.table, *period_job.side_tables],
    )


def _get_period_index(timestamp_col: str) -> Column:
    return F.floor(F.unix_micros(timestamp_col) / _EPISODE_GAP_MICROS)


def _get_adjacent_episode_periods(
    episodes_df: DataFrame, batch_keys_df: DataFrame
) -> DataFrame:
    """Return one row per ``period`` of each episode that overlaps or is adjacent to a period in ``batch_keys_df``."""
    periods = F.explode(
        F.sequence(_get_period_index("started_at"), _get_period_index("ended_at"))
    )
    adjacent_df = batch_keys_df.withColumn(
        "period", F.explode(F.sequence(F.col("period") - 1, F.col("period") + 1))
    )
    min_timestamp = F.timestamp_micros(
        F.lit(adjacent_df.agg(F.min("period")).first()[0]).cast("long")
        * _EPISODE_GAP_MICROS
    )
    recent_df = episodes_df.filter(
        F.col("utc_date") >= utc_date(min_timestamp)
    ).withColumn("period", periods)
    return (
        recent_df.join(adjacent_df, _ENTITY_PERIOD_KEY, "left_semi")
        .drop("period")
        .distinct()
        .withColumn("period", periods)
    )


def _merge_periods_into_episodes(periods_df: DataFrame) -> DataFrame:
    entity_window = Window.partitionBy("entity_code").orderBy("started_at")
    is_new_episode = (
        elapsed_time(F.lag("ended_at").over(entity_window), "started_at", MINUTE)
        > EPISODE_GAP_MINUTES
    )
    return (
        periods_df.withColumn("starts_anew", is_new_episode)
        .withColumn("episode", F.count_if("starts_anew").over(entity_window))
        .groupBy("entity_code", "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_readings").alias("n_readings"),
        )
        .drop("episode")
        .withColumn("utc_date", utc_date("ended_at"))
    )
