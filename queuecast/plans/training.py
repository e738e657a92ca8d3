"""Training pipeline with persisted stages, from features to models and forecasts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.models import boosting, diagnostics, scoring
from queuecast.models.backtests import holdout_start
from queuecast.models.pooled import PooledModel
from queuecast.models.tuning import DEFAULTS, best_settings, fit_tuned_models
from queuecast.operators.columns import get_predictor_columns
from queuecast.operators.distribution import join_dimension
from queuecast.operators.encoding import (
    attach_encoders,
    extract_encoders,
    encode,
    fit_feature_set_encoders,
)
from queuecast.operators.features import FeatureSet, filter_training_rows
from queuecast.operators.history import summarise_history
from queuecast.plans.feature_history import FeatureHistory
from queuecast.plans.warehouse import Warehouse
from queuecast.schemas import TIME_OF_DAY_PREDICTORS, MODEL_SERIES_KEY, SERIES_KEY
from queuecast.sources.published import PublishedTable
from queuecast.sources.workspace import materialize


@dataclass
class Training:
    """Lazy training pipeline. Stages are published to ``tables`` on first access, unless already written under ``label``.

    Attributes:
        tuned_settings: Per-series hyperparameters that override the defaults.
    """

    features: FeatureSet
    tables: Warehouse
    label: str = "training"
    tuned_settings: DataFrame | None = None

    @cached_property
    def encoders(self) -> DataFrame:
        """Per-entity encoders for the categorical predictors."""
        return self._step("encoders", self._fit_encoders).read()

    @cached_property
    def encoded_features(self) -> FeatureSet:
        """The features with categorical predictors encoded as numbers. Only the training rows are published."""
        return self.features.transform(lambda df: encode(df, self.encoders))

    @cached_property
    def rows(self) -> DataFrame:
        """The encoded training rows."""
        return self._step(
            "encoded_training_rows",
            lambda: encode(self._rows_to_learn(), self.encoders),
        ).read()

    @cached_property
    def models(self) -> DataFrame:
        """One model for each series that has training rows."""
        return self._step("models", self._fit).read()

    @cached_property
    def trained_series(self) -> DataFrame:
        """The keys of the series whose model was trained successfully."""
        return self._step(
            "trained_series",
            lambda: boosting.filter_successful_models(self.models).select(
                MODEL_SERIES_KEY
            ),
        ).read()

    def store_importance(self) -> PublishedTable:
        """Publish the feature importances of each model."""
        importance_df = diagnostics.feature_importance(self.models, self.rows)
        return self._step(
            "feature_importance", lambda: materialize(importance_df, "importance")
        )

    def scores(self, packed: bool = False) -> DataFrame:
        """Return the stored models' raw predictions for all future slots, optionally ``packed`` by day for writing."""
        return scoring.score_future(self.models, self.encoded_features.future, packed)

    def _step(self, name: str, build_fn: Callable[[], DataFrame]) -> PublishedTable:
        return self.tables.publish_once(name, self.label, build_fn)

    def _fit_encoders(self) -> DataFrame:
        return fit_feature_set_encoders(self.features)

    def _rows_to_learn(self) -> DataFrame:
        return filter_training_rows(self.features.observed)

    def _fit(self) -> DataFrame:
        if self.tuned_settings is None:
            return boosting.fit_models(self.rows)
        return fit_tuned_models(self.rows, self.tuned_settings)


@dataclass
class IncrementalTraining(Training):
    """Retrains only the series whose observations, training rows, predictors or hyperparameters have changed.

    :attr:`models` contains both new and reused models, distinguished by ``is_reused``. Each has its own encoder.

    Attributes:
        observed_days: Daily summary of all observations for the entities in ``features``.
        stored_models: Models from previous runs.
        history: Feature history to train on, which must already include ``features``. If None, only ``features`` is used.
    """

    observed_days: DataFrame = field(kw_only=True)
    stored_models: PublishedTable = field(kw_only=True)
    history: FeatureHistory | None = field(kw_only=True)

    @cached_property
    def worklist(self) -> DataFrame:
        """One row per series with training rows, with a hash of its model inputs (``input_digest``) and ``is_reused``.

        Computed from the daily summaries only.
        """
        return self._step("worklist", self._compare_inputs).read()

    def scored_days(self) -> DataFrame:
        """Return raw predictions for all future slots, packed by day, with the unencoded predictors."""
        future_df = self.features.future
        encoded_df = encode(
            future_df.withColumn("plain", F.struct(*get_predictor_columns(future_df))),
            extract_encoders(self.models),
        )
        scored_df = scoring.score_days(
            self.models, encoded_df, kept=["plain", *TIME_OF_DAY_PREDICTORS]
        )
        return scored_df.select("*", "plain.*").drop("plain")

    def store_new_models(self) -> None:
        """Upsert the newly trained models into ``stored_models`` by series, unless already written under ``label``."""
        if not self.stored_models.has(self.label):
            new_models_df = self.models.filter(~F.col("is_reused")).drop("is_reused")
            self.stored_models.upsert(
                new_models_df, new_models_df.select(MODEL_SERIES_KEY), self.label
            )

    def _compare_inputs(self) -> DataFrame:
        daily_summary_df = (
            self.history.days()
            if self.history
            else summarise_history(self.features.observed)
        )
        train_digests_df = (
            daily_summary_df.filter(F.col("n_train") > 0)
            .groupBy(MODEL_SERIES_KEY)
            .agg(F.bit_xor("train_digest").alias("learned"))
        )
        observed_digests_df = (
            self.observed_days.groupBy(SERIES_KEY)
            .agg(F.bit_xor("digest"))
            .toDF(*MODEL_SERIES_KEY, "observed")
        )
        predictors = sorted(
            get_predictor_columns(
                self.history.table.read() if self.history else self.features.observed
            )
        )
        input_digest = F.xxhash64(
            "learned", "observed", F.lit(",".join(predictors))
        ).alias("input_digest")
        series_df = train_digests_df.join(
            self.features.series, MODEL_SERIES_KEY, "left_semi"
        ).join(observed_digests_df, MODEL_SERIES_KEY, "left")
        series_df = series_df.select(*MODEL_SERIES_KEY, input_digest)
        if self.tuned_settings is not None:
            tuned_df = series_df.join(self.tuned_settings, MODEL_SERIES_KEY, "left")
            series_df = tuned_df.select(
                *MODEL_SERIES_KEY,
                F.xxhash64("input_digest", *DEFAULTS).alias("input_digest"),
            )
        if not self.stored_models.exists():
            return series_df.withColumn("is_reused", F.lit(False))
        successful_models_df = boosting.filter_successful_models(
            self.stored_models.read()
        )
        stored_digests_df = successful_models_df.select(
            *series_df.columns, F.lit(True).alias("is_reused")
        )
        return series_df.join(stored_digests_df, series_df.columns, "left").fillna(
            {"is_reused": False}
        )

    def _fit_encoders(self) -> DataFrame:
        return fit_feature_set_encoders(
            self.features, *([self._rows_to_learn()] if self.history else [])
        )

    def _rows_to_learn(self) -> DataFrame:
        retrain_series_df = self.worklist.filter(~F.col("is_reused"))
        features_df = (
            self.history.table.read_partitions_of(self._days_to_learn)
            if self.history
            else self.features.observed
        )
        return join_dimension(
            filter_training_rows(features_df),
            retrain_series_df,
            MODEL_SERIES_KEY,
            "left_semi",
        )

    @cached_property
    def _days_to_learn(self) -> DataFrame:
        retrain_series_df = self.worklist.filter(~F.col("is_reused"))
        return join_dimension(
            self.history.days().filter(F.col("n_train") > 0),
            retrain_series_df,
            MODEL_SERIES_KEY,
            "left_semi",
        )

    def _fit(self) -> DataFrame:
        new_models_df = join_dimension(
            attach_encoders(super()._fit(), self.encoders),
            self.worklist,
            MODEL_SERIES_KEY,
        )
        if not self.stored_models.exists():
            return new_models_df
        reused_models_df = join_dimension(
            self.stored_models.read(),
            self.worklist.filter("is_reused"),
            [*MODEL_SERIES_KEY, "input_digest"],
        )
        return new_models_df.unionByName(reused_models_df, allowMissingColumns=True)


def tune_models(features: FeatureSet, warehouse: Warehouse) -> DataFrame:
    """Tune hyperparameters per series and publish the best to ``tuned_settings`` for later nightly runs."""
    training_df = Training(features, Warehouse.scratch(warehouse.spark)).rows
    return warehouse.publish(
        "tuned_settings",
        best_settings(training_df, holdout_start(features.clock.today)),
    )


def store_pooled_model(model: PooledModel, warehouse: Warehouse) -> None:
    """Publish the pooled model, shared by all entities, to the ``pooled_levels`` and ``pooled_effects`` tables."""
    effects_table = pa.table(
        {"condition": list(model.effects), "effect": list(model.effects.values())}
    )
    warehouse["pooled_levels"].replace(model.levels)
    warehouse["pooled_effects"].replace(warehouse.spark.createDataFrame(effects_table))


def load_pooled_model(warehouse: Warehouse) -> PooledModel:
    """Load the model published by :func:`store_pooled_model`."""
    return PooledModel(
        warehouse["pooled_levels"].read(),
        dict(warehouse["pooled_effects"].read().collect()),
    )
