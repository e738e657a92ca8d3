"""Tests for frequency-weighted quantiles and the baseline median forecast per series and hour of week."""

from pyspark.sql import functions as F

from queuecast.models.baseline import median_forecast
from queuecast.operators.quantiles import group_with_ranks, ranked_quantile
from tests.support import collect_sorted_tuples, settings


def test_ranked_quantile_matches_spark_percentile(spark):
    counts_df = spark.range(300).selectExpr(
        "int(sqrt(id)) AS key", "hash(id) % 20 AS wait", "1 + id % 3 AS count"
    )
    quantiles = (0, 0.1, 0.5, 0.9, 1)
    actual_df = group_with_ranks(counts_df, ["key"], "wait").agg(
        *(ranked_quantile("wait", q) for q in quantiles)
    )
    expected_df = counts_df.groupBy("key").agg(
        *(F.percentile("wait", float(q), F.col("count")) for q in quantiles)
    )
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)


def test_median_forecast_uses_all_shuffle_partitions_when_broadcast_is_disabled(
    spark, world, capsys
):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "11",
        },
    ):
        forecast_df = median_forecast(world.features)
        forecast_df.explain()
        assert forecast_df.rdd.getNumPartitions() == 11
    assert "percentile" not in capsys.readouterr().out
