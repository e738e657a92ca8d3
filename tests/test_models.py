"""Tests for the ML jobs, evaluated on holdout days and against the synthetic ground-truth wait curve."""

import dataclasses

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from queuecast.models import boosting, diagnostics, imputation, scoring, sellout, shapes
from queuecast.models import large_series as large
from queuecast.operators import forecasts
from queuecast.plans.training import Training
from queuecast.plans.warehouse import Warehouse
from queuecast.schemas import MODEL_SERIES_KEY, MODEL_SLOT_KEY, PREDICTORS
from queuecast.sources.workspace import materialize
from tests.small_world import ground_truth_wait
from tests.support import assert_same_rows, day, collect_sorted_tuples, settings

CUTOFF_DATE = day("2025-10-29")


@pytest.fixture(scope="module")
def training(world, tmp_path_factory) -> Training:
    return Training(
        world.features, Warehouse(world.spark, str(tmp_path_factory.mktemp("training")))
    )


def mean_absolute_error(pdf: pd.DataFrame, prediction_col: str) -> float:
    return (pdf[prediction_col] - pdf["target"]).abs().mean()


def replace_holdout_targets(df, target=1):
    return df.withColumn(
        "target",
        F.when(F.col("id_park_day_id") < CUTOFF_DATE, F.col("target")).otherwise(
            target
        ),
    )


def test_report_covers_all_series_and_trained_models_beat_constant_baseline(training):
    report = diagnostics.training_report(
        training.models, training.rows, training.features.series
    )
    report = report.toPandas().set_index(MODEL_SERIES_KEY)
    untrained = report[report.status == "no_training_rows"]
    assert sorted(untrained.index) == [
        ("AA3", "ACTUAL"),
        ("BB1", "ACTUAL"),
        ("CC1", "ACTUAL"),
        ("CC1", "POSTED"),
    ]
    assert untrained[["baseline_mae", "train_mae"]].isna().all(axis=None)
    assert (report.train_mae * report.n_train).sum() < 0.4 * (
        report.baseline_mae * report.n_train
    ).sum()
    for series_key, group in training.rows.toPandas().groupby(MODEL_SERIES_KEY):
        errors = [
            np.average(abs(group.target - constant), weights=group.wgt_geo_decay)
            for constant in set(group.target)
        ]
        assert (report.n_train[series_key], report.baseline_mae[series_key]) == (
            len(group),
            pytest.approx(min(errors)),
        )


def test_model_is_independent_of_partitioning_and_other_entities(spark, training):
    with settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        isolated_models = collect_sorted_tuples(
            boosting.fit_models(
                training.rows.where("id_entity_code = 'BB1'").repartition(5)
            )
        )
    assert isolated_models == collect_sorted_tuples(
        training.models.where("id_entity_code = 'BB1'")
    )


def test_distributed_fit_matches_single_task_trees_scores_and_importance(
    spark, training
):
    train_df = training.rows.where("id_entity_code = 'AA1'")
    fast_settings = dataclasses.replace(boosting.DEFAULT_SETTINGS, max_rounds=4)
    single_task_models = materialize(
        boosting.fit_models(train_df, settings=fast_settings), "models"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "20k"}):
        distributed_models = materialize(
            boosting.fit_models(train_df, settings=fast_settings, rows_per_task=1000),
            "models",
        )
    assert collect_sorted_tuples(distributed_models) == collect_sorted_tuples(
        single_task_models
    )
    assert collect_sorted_tuples(
        distributed_models, *MODEL_SERIES_KEY, "n_train"
    ) == collect_sorted_tuples(train_df.groupBy(MODEL_SERIES_KEY).count())
    assert [
        n_train > 2000
        for *_, n_train in collect_sorted_tuples(
            distributed_models, *MODEL_SERIES_KEY, "n_train"
        )
    ] == [False, True]
    assert collect_sorted_tuples(
        diagnostics.feature_importance(distributed_models, train_df)
    ) == collect_sorted_tuples(
        diagnostics.feature_importance(single_task_models, train_df)
    )

    scored_df = scoring.score_rows(distributed_models, train_df, rows_per_group=300)
    assert collect_sorted_tuples(scored_df) == collect_sorted_tuples(
        scoring.score_rows(single_task_models, train_df)
    )
    mae_by_series = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(
            distributed_models, *MODEL_SERIES_KEY, "train_mae"
        )
    }
    for series_key, group in scored_df.toPandas().groupby(MODEL_SERIES_KEY):
        mae = np.average(
            abs(group.predicted_wait_time - group.target), weights=group.wgt_geo_decay
        )
        assert mae == pytest.approx(mae_by_series[series_key])


def test_large_series_share_spark_jobs_and_failures_are_isolated(training, monkeypatch):
    train_df = training.rows.withColumn(
        "pred_season", F.when(F.col("id_entity_code") != "BB1", F.col("pred_season"))
    )
    fast_settings = dataclasses.replace(
        boosting.DEFAULT_SETTINGS, max_rounds=5, depth=2
    )
    original_answers = large._answers
    fits_per_pass = []
    monkeypatch.setattr(large, "TREES_BETWEEN_STORES", 2)
    monkeypatch.setattr(
        large,
        "_answers",
        lambda blocks, requests: fits_per_pass.append(len(requests))
        or original_answers(blocks, requests),
    )
    distributed_models = boosting.fit_models(
        train_df, settings=fast_settings, rows_per_task=1
    )
    assert collect_sorted_tuples(distributed_models) == collect_sorted_tuples(
        boosting.fit_models(train_df, settings=fast_settings)
    )
    assert fits_per_pass == [5] + [4] * (5 * 3 + 1)


def test_large_series_share_two_passes_per_tree_only_if_pools_fit_in_a_task(
    training, monkeypatch
):
    train_df = training.rows.withColumn(
        "pred_season", F.when(F.col("id_entity_code") != "BB1", F.col("pred_season"))
    )
    fast_settings = dataclasses.replace(
        boosting.DEFAULT_SETTINGS, max_rounds=2, depth=2
    )
    single_task_models = collect_sorted_tuples(
        boosting.fit_models(train_df, settings=fast_settings)
    )
    original_level_answers = large._level_answers
    fits_per_pass = []
    monkeypatch.setattr(
        large,
        "_level_answers",
        lambda blocks, requests: fits_per_pass.append(len(requests))
        or original_level_answers(blocks, requests),
    )
    assert (
        collect_sorted_tuples(
            boosting.fit_models(train_df, settings=fast_settings, rows_per_task=1)
        )
        == single_task_models
    )
    assert fits_per_pass == []
    monkeypatch.setattr(
        large, "POOLS_PER_TASK", large.POOLS_PER_TASK * boosting.ROWS_PER_TASK
    )
    assert (
        collect_sorted_tuples(
            boosting.fit_models(train_df, settings=fast_settings, rows_per_task=1)
        )
        == single_task_models
    )
    assert fits_per_pass == [4, 4]


def test_failing_series_does_not_stop_other_series(training):
    season_with_nulls = F.when(F.col("id_entity_code") != "BB1", F.col("pred_season"))
    models = materialize(
        boosting.fit_models(training.rows.withColumn("pred_season", season_with_nulls)),
        "models",
    )
    report = diagnostics.training_report(models, training.rows, training.trained_series)
    assert {
        row
        for row in collect_sorted_tuples(report, "id_entity_code", "status")
        if row[1] != "trained"
    } == {("BB1", "failed")}
    assert ("BB1",) not in collect_sorted_tuples(
        scoring.score_rows(models, training.rows), "id_entity_code"
    )


def test_future_slot_scores_track_ground_truth_and_match_row_level_scoring(training):
    scores_df = materialize(
        training.scores().where(
            "id_entity_code = 'AA1' AND meta_wait_time_type = 'POSTED'"
        ),
        "scores",
    )
    slots_df = training.encoded_features.placeholders().join(
        scores_df.select(MODEL_SERIES_KEY).distinct(), MODEL_SERIES_KEY
    )
    row_scores_df = materialize(scoring.score_rows(training.models, slots_df), "scores")
    columns = [*MODEL_SLOT_KEY, "id_park_day_id", "predicted_wait_time"]
    assert_same_rows(
        scores_df.select(columns).toArrow(), row_scores_df.select(columns).toArrow()
    )

    open_slots_df = row_scores_df.where(
        "pred_mins_since_6am BETWEEN 200 AND 880 AND id_park_day_id < '2026-11-01'"
    )
    predictions = collect_sorted_tuples(
        open_slots_df, "id_park_day_id", "pred_mins_since_6am", "predicted_wait_time"
    )
    assert (
        np.median(
            [
                abs(wait - ground_truth_wait(6 + minute / 60, date))
                for date, minute, wait in predictions
            ]
        )
        < 2
    )


def test_packed_merge_matches_row_level_merge_without_shuffling_exploded_rows(
    world, training, capsys
):
    clock = world.clock
    series_df = training.trained_series
    future_df = materialize(
        training.encoded_features.future.where("id_park_day_id < '2025-11-18'"), "days"
    )
    log_df = world.table("stored_forecasts")
    unaligned_df = log_df.withColumn(
        "meta_observed_at", F.col("meta_observed_at") + F.expr("INTERVAL 1 MINUTE")
    )
    stored_df = log_df.union(
        unaligned_df.where("id_entity_code = 'BB2' AND id_park_day_id = '2025-11-14'")
    )
    scored_df = materialize(scoring.score_days(training.models, future_df), "scores")

    planned_df = forecasts.with_derived_series(
        future_df.join(series_df, MODEL_SERIES_KEY), series_df
    )
    conflicts_df = materialize(
        forecasts.find_conflicting_days(stored_df, planned_df, clock), "contested"
    )
    merged_df = forecasts.merge_scored_days(
        stored_df,
        forecasts.with_derived_series(scored_df, series_df),
        conflicts_df,
        clock,
    )
    completed_df = forecasts.complete_forecasts(forecasts.unpack_scores(scored_df))
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(
        forecasts.merge_forecast_log(stored_df, completed_df, clock.today),
        *merged_df.columns
    )

    merged_df.select("*").explain()
    plan_lines = capsys.readouterr().out.splitlines()
    explode_index = next(
        index for index, line in enumerate(plan_lines) if "posexplode(estimates" in line
    )
    downstream_lines = [
        line for line in plan_lines[:explode_index] if not line.lstrip().startswith(":")
    ]
    assert any("Union" in line for line in downstream_lines) and not any(
        "Exchange" in line for line in downstream_lines
    )


def test_feature_importance_is_normalized_and_time_of_day_ranks_first(training):
    importance = training.store_importance().read().toPandas()
    assert set(importance.groupby(MODEL_SERIES_KEY).importance.sum().round(9)) <= {0, 1}
    assert not importance[importance.n_values == 1].importance.any()
    assert (
        importance.groupby("feature")
        .importance.sum()
        .idxmax()
        .startswith("pred_mins_since")
    )
    distinct_counts = (
        training.rows.toPandas().groupby(MODEL_SERIES_KEY)[PREDICTORS].nunique().stack()
    )
    assert (
        importance.set_index([*MODEL_SERIES_KEY, "feature"]).n_values.to_dict()
        == distinct_counts.to_dict()
    )


def test_sellout_probabilities_beat_base_rate_for_known_and_new_queues(world):
    examples_df = sellout.build_sellout_examples(world.observed_features)
    new_queue_df = examples_df.where(F.col("id_park_day_id") >= CUTOFF_DATE).withColumn(
        "id_entity_code", F.lit("BB3")
    )
    result = sellout.predict_sellout_probabilities(
        materialize(examples_df.union(new_queue_df), "examples"), CUTOFF_DATE
    ).toPandas()
    assert (
        set(result.entity_code) == {"BB2", "BB3"}
        and result.probability.between(0, 1).all()
    )
    for _, group in result.groupby("entity_code"):
        model_brier, baseline_brier = (
            ((group[name] - group.is_sold_out) ** 2).mean()
            for name in result.columns[:-3:-1]
        )
        assert model_brier < 0.4 * baseline_brier


def test_sellout_probabilities_with_no_sellouts_or_no_history(world):
    no_sellouts_df = materialize(
        sellout.build_sellout_examples(world.observed_features.where("target < 8888")),
        "examples",
    )
    assert (
        sellout.predict_sellout_probabilities(no_sellouts_df, CUTOFF_DATE)
        .toPandas()
        .probability.between(0, 0.01)
        .all()
    )
    assert sellout.predict_sellout_probabilities(
        no_sellouts_df, day("2020-01-01")
    ).isEmpty()


def test_day_shapes_are_assigned_to_nearest_of_six_centroids(world):
    shapes_df = materialize(shapes.compute_day_shapes(world.observations), "shapes")
    result = shapes.cluster_shapes(shapes_df).toPandas()
    centroids = result.groupby("shape_cluster")[shapes.SHARE_COLUMNS].mean()
    distances = np.linalg.norm(
        result[shapes.SHARE_COLUMNS].to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert (distances.argmin(axis=1) + 1 == result.shape_cluster).all()
    np.testing.assert_allclose(result[shapes.SHARE_COLUMNS].sum(axis=1), 1)

    sample_df = materialize(shapes_df.limit(3), "shapes")
    assert collect_sorted_tuples(
        shapes.cluster_shapes(sample_df.union(sample_df)), "shape_cluster"
    ) == [(1,), (1,), (2,), (2,), (3,), (3,)]


def test_imputed_waits_beat_fixed_ratio_on_holdout_slots(world):
    slots_df = materialize(imputation.mean_wait_per_slot(world.observations), "slots")
    paired_df = materialize(imputation.join_reference_waits(slots_df), "guided")
    models = imputation.fit_imputation_models(
        paired_df.where(F.col("park_date") < CUTOFF_DATE)
    )
    holdout = (
        imputation.add_imputed_waits(
            paired_df.where(F.col("park_date") >= CUTOFF_DATE), models
        )
        .toPandas()
        .dropna(subset="wait")
    )
    holdout = holdout.assign(target=holdout.wait, fixed=0.78 * holdout.guide_wait)
    actual, priority = (
        holdout[holdout.wait_time_type == wait_type]
        for wait_type in ("ACTUAL", "PRIORITY")
    )
    assert mean_absolute_error(actual, "imputed_wait") < 0.5 * mean_absolute_error(
        actual, "fixed"
    )
    assert (
        mean_absolute_error(priority, "imputed_wait")
        < 0.5 * (priority.wait - priority.wait.median()).abs().mean()
    )

    filled_df = imputation.fill_gaps(paired_df, world.filled_hours)
    assert filled_df.join(
        slots_df, ["entity_code", "wait_time_type", "slot_at"]
    ).isEmpty()
    without_actuals = filled_df.where("entity_code = 'BB1'").toPandas()
    np.testing.assert_allclose(
        without_actuals.imputed_wait + 1, 0.78 * (without_actuals.guide_wait + 1)
    )


def test_imputes_fully_missing_priority_day_and_park_without_hours(world):
    observations_df = world.observations.where(
        "NOT (entity_code = 'BB2' AND park_date = '2025-11-04')"
    )
    paired_df = imputation.join_reference_waits(
        materialize(imputation.mean_wait_per_slot(observations_df), "slots")
    )
    filled = imputation.fill_gaps(
        materialize(paired_df, "guided"), world.filled_hours
    ).toPandas()
    missing_day = filled[
        (filled.entity_code == "BB2") & (filled.park_date == day("2025-11-04"))
    ]
    assert len(missing_day) >= 8
    np.testing.assert_allclose(
        missing_day.imputed_wait, missing_day.guide_wait, rtol=0.25
    )
    without_hours = filled[filled.entity_code == "CC1"]
    assert len(without_hours) > 100 and without_hours.is_open.isna().all()
    assert set(
        filled[
            (filled.entity_code == "AA1") & (filled.park_date >= CUTOFF_DATE)
        ].is_open
    ) == {True, False}
