"""Tests for shuffling and partitioning during observation cleaning."""

import pytest
from pyspark.sql import functions as F

from queuecast.operators import distribution
from queuecast.operators.observations import clean_observations
from queuecast.queries import readings, reports


@pytest.mark.parametrize(
    "query",
    [
        readings.retrain_worklist,
        readings.clean_observations,
        reports.approx_wait_quantiles,
        reports.curve_day_choice,
    ],
)
def test_readings_are_not_aggregated_before_shuffle(spark, world_dir, capsys, query):
    query(spark, world_dir).explain()
    plan_lines = capsys.readouterr().out.splitlines()
    exchange_idx = next(
        i
        for i, line in enumerate(plan_lines)
        if "Exchange" in line and "observed_at" in line
    )
    assert (
        "partial_min(observed_wait_time" in plan_lines[exchange_idx - 1]
        and "Aggregate" not in plan_lines[exchange_idx + 1]
    )


def test_partition_count_scales_with_file_size(spark, tmp_path, monkeypatch):
    spark.range(0, 1000, numPartitions=1).write.parquet(str(tmp_path / "rows"))
    (file,) = tmp_path.glob("rows/*.parquet")
    monkeypatch.setattr(distribution, "FILE_BYTES_PER_TASK", file.stat().st_size / 256)
    assert (
        distribution.repartition_by_file_size(
            spark.read.parquet(str(file)), ["id"]
        ).rdd.getNumPartitions()
        == 256
    )


def test_skewed_entity_spans_partitions_with_each_day_colocated(world, monkeypatch):
    monkeypatch.setattr(distribution, "FILE_BYTES_PER_TASK", 20_000)
    cleaned_df = clean_observations(world.facts, world.profiles).where(
        "entity_code = 'AA1'"
    )
    day_partitions = cleaned_df.select(
        F.expr("unix_seconds(observed_at) DIV 86400 AS day"),
        F.spark_partition_id().alias("task"),
    )
    day_partitions = day_partitions.toPandas()
    assert (
        day_partitions.task.nunique() > 1
        and day_partitions.groupby("day").task.nunique().max() == 1
    )
