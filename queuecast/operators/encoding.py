"""Numeric encoding of predictors. Encoders are fitted per entity and shared across its wait types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuecast.operators.distribution import (
    with_columns_evaluated_once,
    join_dimension,
    repartition_by_keys,
    estimate_partition_count,
)
from queuecast.operators.features import FeatureSet
from queuecast.schemas import MODEL_SERIES_KEY, SERIES_KEY

UNKNOWN_LEVEL = "__unknown__"

# Epoch offsets for encoding dates and timestamps as ordinals, where 0001-01-01 is day 1.
DAYS_BEFORE_1970 = 719_163
MILLIS_BEFORE_1970 = DAYS_BEFORE_1970 * 86_400_000

# Number of series whose future days (about 200,000 in total) can be deduplicated in one task's memory.
SERIES_PER_TASK = 256

_N_HASH_BUCKETS = 32


def fit_encoders(features: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Fit ordinal encoders for each entity's string predictors, with levels sorted and the unknown level last."""
    string_columns = _predictors_of_type(features, "string")
    combinations = features.select(
        F.col("id_entity_code").alias("entity_code"), *string_columns
    ).distinct()
    # Unlike ``unpivot``, a generator preserves the partitioning by entity, which avoids another shuffle.
    feature_levels = F.array(
        *(
            F.struct(F.lit(name).alias("feature"), F.col(name).alias("level"))
            for name in string_columns
        )
    )
    levels = (
        repartition_by_keys(combinations, ["entity_code"], min_partitions)
        .select("entity_code", F.inline(feature_levels))
        .distinct()
        .withColumn("level", F.explode(F.array("level", F.lit(UNKNOWN_LEVEL))))
        .dropna()
        .distinct()
    )
    level_window = Window.partitionBy("entity_code", "feature").orderBy(
        F.col("level") == UNKNOWN_LEVEL, "level"
    )
    return levels.withColumn("code", F.row_number().over(level_window))


def fit_feature_set_encoders(features: FeatureSet, *extra_dfs: DataFrame) -> DataFrame:
    """Run :func:`fit_encoders` on the union of observations, packed placeholders and any ``extra_dfs``.

    Levels are date-derived and compress very well, so partitions sized by shuffle bytes would each hold millions of
    combinations. Instead, rows are repartitioned based on file size and series count before they are aggregated.
    """
    combined = features.observed.select(
        "id_entity_code", *_predictors_of_type(features.observed, "string")
    )
    for df in (features.future, *extra_dfs):
        combined = combined.unionByName(df, allowMissingColumns=True)
    levels = combined.select("id_entity_code", *_predictors_of_type(combined, "string"))
    n_partitions = (
        estimate_partition_count(levels) + features.series.count() // SERIES_PER_TASK
    )
    return fit_encoders(
        repartition_by_keys(levels, levels.columns, n_partitions), n_partitions
    )


def attach_encoders(models: DataFrame, encoders: DataFrame) -> DataFrame:
    """Attach each entity's codes to its models as ``encoder``, since the trees are only valid with that encoding."""
    codes = F.sort_array(F.collect_list(F.struct("feature", "level", "code"))).alias(
        "encoder"
    )
    entity_encoders = encoders.groupBy(
        F.col("entity_code").alias("id_entity_code")
    ).agg(codes)
    return join_dimension(models, entity_encoders, "id_entity_code", "left")


def extract_encoders(models: DataFrame) -> DataFrame:
    """Extract the encoders added by :func:`attach_encoders`, keyed by series."""
    return models.select(*MODEL_SERIES_KEY, F.inline("encoder")).withColumnsRenamed(
        dict(zip(MODEL_SERIES_KEY, SERIES_KEY))
    )


def encode(features: DataFrame, encoders: DataFrame) -> DataFrame:
    """Encode string predictors as ordinal codes, dates as day counts and timestamps as millisecond counts.

    Null and unseen levels get the unknown level's code. Levels are date-derived, so an entity has only a few
    hundred codes. These are collected into maps so that a single join covers all predictors.
    Encoders with a ``wait_time_type`` apply to that series only.
    """
    string_columns = _predictors_of_type(features, "string")
    encoded = features
    if string_columns:
        encoding_maps = _build_encoding_maps(encoders)
        with_codes = join_dimension(
            features, encoding_maps, encoding_maps.columns[:-1], "left"
        )
        encoded = with_columns_evaluated_once(
            with_codes, **{name: _encode_column(name) for name in string_columns}
        )
    day_counts = {
        name: F.unix_date(name) + DAYS_BEFORE_1970
        for name in _predictors_of_type(features, "date")
    }
    timestamp_millis = {
        name: F.unix_millis(name) for name in _predictors_of_type(features, "timestamp")
    }
    ntz_millis = {
        name: F.timestamp_diff(
            "MILLISECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), name
        )
        for name in _predictors_of_type(features, "timestamp_ntz")
    }
    millisecond_counts = {
        name: millis + MILLIS_BEFORE_1970
        for name, millis in (timestamp_millis | ntz_millis).items()
    }
    return encoded.withColumns(day_counts | millisecond_counts).select(features.columns)


def _predictors_of_type(features: DataFrame, type_name: str) -> list[str]:
    return [
        name
        for name, dtype in features.dtypes
        if name.startswith("pred_") and dtype == type_name
    ]


def _build_encoding_maps(encoders: DataFrame) -> DataFrame:
    """Map each entity's codes by feature, hash bucket and level. Buckets help because Spark map lookups are linear."""

    def collect_map(key: str, value: str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct(key, value))).alias("codes")

    group_keys = [name for name in SERIES_KEY if name in encoders.columns]
    return (
        repartition_by_keys(encoders, ["entity_code"])
        .groupBy(*group_keys, "feature", _hash_bucket(F.col("level")).alias("page"))
        .agg(collect_map("level", "code"))
        .groupBy(*group_keys, "feature")
        .agg(collect_map("page", "codes"))
        .groupBy(group_keys)
        .agg(collect_map("feature", "codes"))
        .withColumnsRenamed(dict(zip(SERIES_KEY, MODEL_SERIES_KEY)))
    )


def _hash_bucket(level: Column) -> Column:
    return F.pmod(F.hash(level), F.lit(_N_HASH_BUCKETS))


def _encode_column(name: str) -> Column:
    buckets = F.try_element_at("codes", F.lit(name))
    lookup_levels = F.col(name), F.lit(UNKNOWN_LEVEL)
    return F.coalesce(
        *(
            F.try_element_at(F.try_element_at(buckets, _hash_bucket(level)), level)
            for level in lookup_levels
        )
    )
