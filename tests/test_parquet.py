"""Tests for the encoding of the Parquet files that the library writes."""

import pyarrow.parquet as pq
import pytest

from queuecast.sources.parquet import instants_as_integers
from queuecast.sources.workspace import materialize
from tests.support import collect_sorted_tuples, settings

TIMESTAMP_TYPE_KEY = "spark.sql.parquet.outputTimestampType"


def test_timestamps_are_delta_encoded_regardless_of_session_config(spark, warehouse):
    slots_df = spark.range(0, 5000, numPartitions=1).selectExpr(
        "timestamp_seconds(1760000000 + 900 * id) AS slot_at"
    )
    with settings(spark, {TIMESTAMP_TYPE_KEY: "INT96"}):
        for stored_df in (
            materialize(slots_df, "slots"),
            warehouse.publish("slots", slots_df),
        ):
            (file,) = stored_df.inputFiles()
            column = pq.read_metadata(file).row_group(0).column(0)
            assert (
                column.physical_type == "INT64" and column.total_compressed_size < 5000
            )
            assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(slots_df)
        assert spark.conf.get(TIMESTAMP_TYPE_KEY) == "INT96"


def test_timestamp_config_is_restored_after_last_overlapping_write_even_on_failure(
    spark,
):
    with settings(spark, {TIMESTAMP_TYPE_KEY: "INT96"}):
        with pytest.raises(OSError), instants_as_integers(spark):
            with instants_as_integers(spark):
                pass
            assert spark.conf.get(TIMESTAMP_TYPE_KEY) == "TIMESTAMP_MICROS"
            raise OSError
        assert spark.conf.get(TIMESTAMP_TYPE_KEY) == "INT96"


def test_statistics_are_written_only_for_filter_columns(spark, warehouse):
    df = spark.range(0, 100, numPartitions=1).selectExpr(
        "id", "nullif(id % 5, 0) AS pred_x", "id / 7 AS wgt_age"
    )
    stored_df = warehouse.publish("rows", df)
    row_group = pq.read_metadata(stored_df.inputFiles()[0]).row_group(0)
    assert [row_group.column(index).is_stats_set for index in range(3)] == [
        True,
        False,
        False,
    ]
    for condition in (
        "pred_x IS NULL",
        "pred_x IS NOT NULL",
        "pred_x = 3",
        "wgt_age > 5",
    ):
        assert collect_sorted_tuples(
            stored_df.filter(condition)
        ) == collect_sorted_tuples(df.filter(condition))
