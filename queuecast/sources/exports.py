"""Export forecasts as CSV files for the website: one file per entity and operating-day month, sorted by time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.functions.localtime import to_wall_clock, format_zoned_timestamp
from queuecast.operators.distribution import (
    with_columns_evaluated_once,
    disable_broadcast,
)
from queuecast.operators.entities import filter_standby_entities
from queuecast.operators.forecasts import with_entity_location
from queuecast.schemas import ACTUAL, POSTED, PRIORITY, PRIORITY_QUEUE
from queuecast.sources.files import write_text_files
from queuecast.sources.filesystem import Folder, escape_glob


def _filter_by_wait_type(
    log_df: DataFrame, wait_type: str, value_column: str
) -> DataFrame:
    return log_df.filter(F.col("meta_wait_time_type") == wait_type).withColumnRenamed(
        "predicted_wait_time", value_column
    )


def export_standby(
    log_df: DataFrame, profiles_df: DataFrame, folder: Folder
) -> DataFrame:
    """Export the slots that have both a posted and an actual forecast, and return all rows in ``folder``.

    The join key uses the absolute timestamp, because local times repeat when daylight saving time ends.
    """
    join_keys = ["id_entity_code", "meta_observed_at"]
    posted_df = _filter_by_wait_type(
        with_entity_location(log_df, filter_standby_entities(profiles_df)),
        POSTED,
        "posted_time",
    )
    joined_df = posted_df.join(
        disable_broadcast(
            _filter_by_wait_type(log_df, ACTUAL, "actual_time").select(
                *join_keys, "actual_time"
            )
        ),
        join_keys,
    )
    return _export_forecasts(joined_df, ["posted_time", "actual_time"], folder)


def export_priority(
    log_df: DataFrame, profiles_df: DataFrame, folder: Folder
) -> DataFrame:
    """Export the return-time forecasts of priority queues, and return all rows in ``folder``."""
    priority_queues_df = profiles_df.filter(F.col("queue_type") == PRIORITY_QUEUE)
    forecasts_df = _filter_by_wait_type(
        with_entity_location(log_df, priority_queues_df),
        PRIORITY,
        "minutes_until_return",
    )
    return _export_forecasts(forecasts_df, ["minutes_until_return"], folder)


def _export_forecasts(
    forecasts_df: DataFrame, value_columns: list[str], folder: Folder
) -> DataFrame:
    export_df = with_columns_evaluated_once(
        forecasts_df, wall_clock=to_wall_clock("meta_observed_at")
    ).withColumns(
        {
            "date": F.col("id_park_day_id"),
            "entity_code": F.col("id_entity_code"),
            "status_code": F.lit(None).cast("string"),
            "forecast_at": format_zoned_timestamp(
                "meta_observed_at", F.col("wall_clock")
            ),
        }
    )
    columns = ["date", "entity_code", *value_columns, "status_code", "forecast_at"]
    file_name = F.concat(
        F.lit("forecast_"),
        F.lower("entity_code"),
        F.date_format("date", "_MM_yyyy"),
        F.lit(".csv"),
    )
    lines_df = export_df.select(
        file_name.alias("file_path"),
        F.col("meta_observed_at").alias("position"),
        F.concat(F.to_csv(F.struct(*columns)), F.lit("\n")).alias("text"),
    )
    write_text_files(lines_df, folder, preamble=",".join(columns) + "\n")
    written_df = export_df.sparkSession.read.csv(
        escape_glob(folder.uri), export_df.select(columns).schema, header=True
    )
    return written_df.select(*columns, F.col("_metadata.file_name")).fillna(
        {"status_code": ""}
    )
