"""Tests for how training and scoring are distributed across Spark jobs and tasks."""

import datetime as dt
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from queuecast.models import boosting, scoring
from queuecast.sources.workspace import materialize
from tests.support import collect_sorted_tuples


@pytest.fixture
def rows(spark):
    """Return two series of 500 training rows each, mostly with duplicate feature and target values."""
    return spark.range(1000).selectExpr(
        "concat('AA', id % 2) AS id_entity_code",
        "'POSTED' AS meta_wait_time_type",
        "timestamp_seconds(id) AS meta_observed_at",
        "date_add(DATE '2025-01-01', CAST(id DIV 100 AS int)) AS id_park_day_id",
        "id % 21 AS pred_x",
        "CAST(id % 21 * 3 + id % 5 AS int) AS target",
        "0.75D AS wgt_geo_decay",
    )


def test_small_series_merges_duplicates_in_task_and_yields_same_model(rows):
    with mock.patch.object(
        boosting, "materialize", wraps=boosting.materialize
    ) as materialize_spy:
        single_task_models = collect_sorted_tuples(boosting.fit_models(rows))
    assert "merged-rows" not in [
        call.args[1] for call in materialize_spy.call_args_list
    ]
    assert single_task_models == collect_sorted_tuples(
        boosting.fit_models(rows, rows_per_task=200)
    )


def test_scoring_many_small_groups_uses_configured_shuffle_partitions(spark, rows):
    origin_col = F.explode(F.lit(list(range(100))))
    join_keys = ["id_entity_code", "meta_wait_time_type", "origin"]
    models_df = materialize(
        boosting.fit_models(rows).withColumn("origin", origin_col), "models"
    )
    test_df = rows.filter("pred_x = 0").withColumn("origin", origin_col)
    scored_df = scoring.score_rows(models_df, test_df, join_keys)
    assert scored_df.rdd.getNumPartitions() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert scored_df.count() == test_df.count()


def test_staged_predictions_match_models_trained_with_fewer_rounds(rows):
    def collect_predictions(models_df, **kwargs):
        scored_df = scoring.score_rows(models_df, rows, **kwargs)
        return [
            prediction
            for _, prediction in collect_sorted_tuples(
                scored_df, "meta_observed_at", "predicted_wait_time"
            )
        ]

    full_models, truncated_models = (
        boosting.fit_models(rows, settings=boosting.BoostingSettings(max_rounds=n))
        for n in (2000, 3)
    )
    assert collect_predictions(full_models, rounds=[2000, 3]) == [
        list(pair)
        for pair in zip(
            collect_predictions(full_models), collect_predictions(truncated_models)
        )
    ]
