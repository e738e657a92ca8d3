"""Post-process raw model scores, merge them into the forecast log, and run checks on the log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuecast.clock import RunClock
from queuecast.functions.localtime import (
    dates_between,
    is_slot_boundary,
    operating_day,
    slot_index,
    slot_start,
    to_wall_clock,
)
from queuecast.functions.waits import round_wait
from queuecast.operators.distribution import (
    with_columns_evaluated_once,
    join_dimension,
    disable_broadcast,
    repartition_by_keys,
    build_range_filter,
)
from queuecast.operators.entities import filter_standby_entities
from queuecast.operators.packing import pack, unpack_where
from queuecast.operators.slots import (
    has_all_slots,
    has_free_slot,
    is_slot_of_day,
    slot_bounds,
    exclude_slots,
)
from queuecast.schemas import (
    ACTUAL,
    ENTITY_DAY_KEY,
    MODEL_SERIES_KEY,
    MODEL_SLOT_KEY,
    POSTED,
    PRIORITY,
    SERIES_DAY_KEY,
)
from queuecast.sources.layout import TableLayout
from queuecast.sources.tables import require_columns

# Typical ratio of the actual wait time to the posted wait time.
ACTUAL_TO_POSTED_RATIO = 0.78


def round_scores(scores: DataFrame) -> DataFrame:
    """Filter scores to the three default wait types and round them for display. Supports streaming."""
    wait_type = F.col("meta_wait_time_type")
    supported_scores = scores.filter(wait_type.isin(POSTED, ACTUAL, PRIORITY))
    return supported_scores.withColumn(
        "predicted_wait_time", round_wait(F.col("predicted_wait_time"), wait_type)
    )


def complete_forecasts(
    scores: DataFrame, scored_series: DataFrame | None = None
) -> DataFrame:
    """Round the scores and derive an entirely missing POSTED or ACTUAL series from its counterpart.

    Args:
        scores: Raw scores per series and slot.
        scored_series: The series present in ``scores``, of any wait type. If omitted, only scores of the three
            default wait types are kept, and finding the series requires an extra pass over the data.
    """
    if scored_series is None:
        scores = scored_series = scores.filter(
            F.col("meta_wait_time_type").isin(POSTED, ACTUAL, PRIORITY)
        )
    return _round_completed(with_derived_series(scores, scored_series))


def with_derived_series(df: DataFrame, scored_series: DataFrame) -> DataFrame:
    """Copy POSTED rows as ACTUAL, or vice versa, where only one is scored. Copies are flagged ``is_derived``."""
    wait_type = F.col("meta_wait_time_type")
    unpaired_entities = (
        scored_series.filter(wait_type.isin(POSTED, ACTUAL))
        .groupBy("id_entity_code")
        .agg(
            (F.bool_or(wait_type == POSTED) != F.bool_or(wait_type == ACTUAL)).alias(
                "is_lone"
            )
        )
        .filter("is_lone")
    )
    needs_copy = F.col("is_lone") & wait_type.isin(POSTED, ACTUAL)
    output_wait_type = F.when(
        F.col("is_derived"), _counterpart_wait_type(wait_type)
    ).otherwise(wait_type)
    return (
        join_dimension(df, unpaired_entities, "id_entity_code", "left")
        .withColumn(
            "is_derived",
            F.explode(
                F.when(needs_copy, F.lit([False, True])).otherwise(F.lit([False]))
            ),
        )
        .withColumn("meta_wait_time_type", output_wait_type)
        .drop("is_lone")
    )


def _counterpart_wait_type(wait_type: Column) -> Column:
    return F.when(wait_type == POSTED, ACTUAL).otherwise(POSTED)


def _convert_score(score: Column, wait_type: Column) -> Column:
    source_score = round_wait(score, _counterpart_wait_type(wait_type))
    return F.when(wait_type == ACTUAL, source_score * ACTUAL_TO_POSTED_RATIO).otherwise(
        source_score / ACTUAL_TO_POSTED_RATIO
    )


def _round_completed(scores: DataFrame) -> DataFrame:
    """Round scores. Derived scores are first rounded as their source wait type and converted by the fixed ratio."""
    wait_type = F.col("meta_wait_time_type")
    score = F.col("predicted_wait_time")
    converted = _convert_score(score, wait_type)
    unrounded = scores.withColumn(
        "predicted_wait_time", F.when(F.col("is_derived"), converted).otherwise(score)
    )
    return unrounded.withColumn("predicted_wait_time", round_wait(score, wait_type))


def _round_completed_days(scored_days: DataFrame) -> DataFrame:
    """Round ``estimates`` arrays like :func:`_round_completed`, choosing the rule once per day instead of per slot."""

    def round_estimates(wait_type: Column) -> Column:
        converted = F.transform(
            "estimates", lambda score: _convert_score(score, wait_type)
        )
        unrounded = F.when(F.col("is_derived"), converted).otherwise(F.col("estimates"))
        return F.transform(unrounded, lambda score: round_wait(score, wait_type))

    is_not_posted = F.col("meta_wait_time_type") != POSTED
    rounded = F.when(is_not_posted, round_estimates(F.lit(ACTUAL))).otherwise(
        round_estimates(F.lit(POSTED))
    )
    return scored_days.withColumn("estimates", rounded)


def pack_scores(scored_days: DataFrame) -> DataFrame:
    """Return the rows of :func:`unpack_scores` packed into one row per day for writing."""
    score_arrays = {
        "predicted_wait_time": F.col("estimates"),
        "meta_observed_at": F.transform("points", slot_start),
    }
    predictor_arrays = {
        name: F.col(name) for name in _per_slot_predictor_columns(scored_days)
    }
    return pack(
        scored_days.filter(F.size("points") > 0), **score_arrays, **predictor_arrays
    ).drop("points", "estimates")


def _per_slot_predictor_columns(scored_days: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in scored_days.dtypes
        if name.startswith("pred_") and dtype.startswith("array")
    ]


def unpack_scores(scored_days: DataFrame) -> DataFrame:
    """Explode daily rows with the parallel arrays ``points`` (slot indexes) and ``estimates`` to one row per slot.

    Array-typed predictors are unpacked by position as well.
    """
    slots = scored_days.select(
        "*", F.posexplode("estimates").alias("position", "predicted_wait_time")
    )
    timestamped = slots.withColumn(
        "meta_observed_at", slot_start(F.get("points", "position"))
    )
    unpacked = timestamped.withColumns(
        {
            name: F.get(name, "position")
            for name in _per_slot_predictor_columns(scored_days)
        }
    )
    return unpacked.drop("points", "estimates", "position")


def find_conflicting_days(
    stored: DataFrame, planned_days: DataFrame, clock: RunClock
) -> DataFrame:
    """Return the series days with a stored future forecast that the current run does not overwrite.

    A stored forecast is retained if its run is at least as recent, or if ``planned_days`` has no slot for it.
    ``slots`` holds the slots that the current run does write on that day, or null if there are none. Stored rows are
    aggregated by day before any shuffle.
    """
    slot_idx = slot_index("meta_observed_at")
    stored_future = stored.filter(F.col("meta_observed_at") > clock.instant)
    stored_days = stored_future.groupBy(SERIES_DAY_KEY).agg(
        F.min(slot_idx).alias("earliest"),
        F.max(slot_idx).alias("latest"),
        F.bool_and(is_slot_boundary("meta_observed_at")).alias("all_on_slots"),
    )
    up_to_date = stored_future.filter(F.col("model_run_date") >= clock.today)
    writable_slots = exclude_slots(
        planned_days.select(*SERIES_DAY_KEY, "slots"),
        up_to_date,
        SERIES_DAY_KEY,
        "meta_observed_at",
    )
    is_superseded = F.col("all_on_slots") & has_all_slots(
        F.col("earliest"), F.col("latest")
    )
    return (
        stored_days.join(writable_slots, SERIES_DAY_KEY, "left")
        .filter(~is_superseded.eqNullSafe(True))
        .select(*SERIES_DAY_KEY, "slots")
    )


def merge_scored_days(
    stored: DataFrame,
    scored_days: DataFrame,
    conflicting_days: DataFrame,
    clock: RunClock,
    layout: TableLayout = TableLayout(),
    packed: bool = False,
) -> DataFrame:
    """Upsert packed scores from :func:`with_derived_series`, with the same result as :func:`merge_forecast_log`.

    New slots are unpacked and rounded after the last shuffle, and only retained stored rows are shuffled.
    The result is clustered for the sized ``layout``. For writing, days that are entirely new and fall within a single
    output partition can stay ``packed``.
    """
    timestamped = scored_days.withColumn(
        "meta_observed_at", slot_start(F.array_min("points"))
    )
    days = layout.cluster_packed(
        join_dimension(timestamped, conflicting_days, SERIES_DAY_KEY, "left")
    )
    if packed:
        is_open = F.lit(False) if layout.is_open is None else layout.is_open
        packed_days = pack_scores(
            _round_completed_days(days.withColumn("begins_open", is_open))
        )
        slots = unpack_where(
            packed_days, F.isnotnull("slots") | (F.col("begins_open") != is_open)
        )
    else:
        slots = _round_completed(
            unpack_scores(
                days.sortWithinPartitions(*MODEL_SERIES_KEY, F.desc("id_park_day_id"))
            )
        )
    new_rows = slots.filter(F.isnull("slots") | has_free_slot("meta_observed_at"))
    new_rows = new_rows.drop("slots", "is_derived", "begins_open").withColumn(
        "model_run_date", F.lit(clock.today)
    )

    is_past = F.col("meta_observed_at") <= clock.instant
    conflict_candidates = join_dimension(
        stored.filter(
            ~is_past & build_range_filter(conflicting_days, "id_park_day_id")
        ),
        conflicting_days,
        SERIES_DAY_KEY,
    )
    retained_future = conflict_candidates.filter(
        ~has_free_slot("meta_observed_at").eqNullSafe(True)
    ).drop("slots")
    retained = layout.cluster(stored.filter(is_past).unionByName(retained_future))
    return retained.unionByName(new_rows, allowMissingColumns=True)


def merge_forecast_log(
    stored: DataFrame, forecasts: DataFrame, run_date: dt.date, min_partitions: int = 1
) -> DataFrame:
    """Upsert ``forecasts`` with the given run date, keeping the latest run per slot and the stored row on ties.

    A series has at most 96 slots a day, so one task can sort it. Series are spread over at least ``min_partitions``.
    """
    new_rows = forecasts.drop("is_derived").withColumns(
        {"model_run_date": F.lit(run_date), "is_new": F.lit(True)}
    )
    combined = stored.withColumn("is_new", F.lit(False)).unionByName(
        new_rows, allowMissingColumns=True
    )
    dedup_window = Window.partitionBy(*MODEL_SERIES_KEY).orderBy(
        F.desc("meta_observed_at"), F.desc("model_run_date"), "is_new"
    )
    is_superseded = (
        F.lag("meta_observed_at")
        .over(dedup_window)
        .eqNullSafe(F.col("meta_observed_at"))
    )
    flagged = repartition_by_keys(
        combined, MODEL_SERIES_KEY, min_partitions
    ).withColumn("is_superseded", is_superseded)
    return flagged.filter(~F.col("is_superseded")).drop("is_new", "is_superseded")


def compute_forecast_revisions(stored: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Summarize the differences between new and stored forecasts per series and day."""
    previous = stored.select(
        *MODEL_SLOT_KEY, F.col("predicted_wait_time").cast("long").alias("stored_wait")
    )
    change = F.col("predicted_wait_time") - F.col("stored_wait")
    return (
        forecasts.join(disable_broadcast(previous), MODEL_SLOT_KEY, "left")
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            F.count("*").alias("n_slots"),
            F.count(change).alias("n_compared"),
            F.count_if(change != 0).alias("n_changed"),
            F.avg(change).alias("mean_change"),
            F.max(F.abs(change)).alias("max_abs_change"),
        )
    )


def with_entity_location(
    forecast_log: DataFrame, profiles: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the forecast log to ``profiles`` to add each entity's ``park_code`` and ``time_zone``."""
    require_columns(
        forecast_log,
        [*MODEL_SLOT_KEY, "id_park_day_id", "predicted_wait_time"],
        "the forecast log",
    )
    locations = profiles.select(
        F.col("entity_code").alias("id_entity_code"), "park_code", "time_zone"
    )
    return join_dimension(forecast_log, locations, "id_entity_code", how)


def filter_posted_forecasts(forecast_log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the POSTED forecasts of standby entities, with ``entity_code``, ``park_code`` and ``time_zone``."""
    enriched = with_entity_location(forecast_log, filter_standby_entities(profiles))
    return enriched.filter(F.col("meta_wait_time_type") == POSTED).withColumnRenamed(
        "id_entity_code", "entity_code"
    )


def find_coverage_gaps(forecast_log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the days within each series' date range that have missing slots or null predictions."""
    enriched = with_entity_location(forecast_log, profiles)
    date_ranges = enriched.groupBy(*MODEL_SERIES_KEY, "time_zone").agg(
        F.min("id_park_day_id").alias("first_day"),
        F.max("id_park_day_id").alias("last_day"),
    )
    first_slot, last_slot = slot_bounds("id_park_day_id")
    expected_counts = (
        repartition_by_keys(date_ranges, MODEL_SERIES_KEY)
        .withColumn(
            "id_park_day_id",
            F.explode(dates_between(F.col("first_day"), F.col("last_day"))),
        )
        .withColumn("n_expected", (last_slot - first_slot + 1).cast("long"))
    )
    actual_counts = (
        with_columns_evaluated_once(
            enriched, id_park_day_id=operating_day(to_wall_clock("meta_observed_at"))
        )
        .filter(is_slot_of_day("meta_observed_at", "id_park_day_id"))
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            F.count("*").alias("n_found"),
            F.count_if(F.col("predicted_wait_time").isNull()).alias("n_null"),
        )
    )
    coverage = expected_counts.join(actual_counts, SERIES_DAY_KEY, "left").select(
        *SERIES_DAY_KEY,
        "n_expected",
        (F.col("n_expected") - F.zeroifnull("n_found")).alias("n_missing"),
        F.zeroifnull("n_null").alias("n_null"),
    )
    return coverage.filter((F.col("n_missing") > 0) | (F.col("n_null") > 0))


def find_best_visit_slots(
    forecast_log: DataFrame,
    profiles: DataFrame,
    hours: DataFrame,
    start_date: dt.date,
    slots_per_day: int = 3,
) -> DataFrame:
    """Return the slots within opening hours with the shortest POSTED forecast, per standby entity and upcoming day."""
    wait = F.col("predicted_wait_time")
    slot_at = F.col("meta_observed_at")
    upcoming = filter_posted_forecasts(forecast_log, profiles).filter(
        wait.isNotNull() & (F.col("id_park_day_id") >= start_date)
    )
    opening_hours = hours.select(
        "park_code",
        F.col("park_date").alias("id_park_day_id"),
        "opening_time",
        "closing_time",
    )
    candidates = upcoming.join(opening_hours, ["park_code", "id_park_day_id"]).filter(
        (slot_at >= F.col("opening_time")) & (slot_at < F.col("closing_time"))
    )
    rank_window = Window.partitionBy(*ENTITY_DAY_KEY).orderBy(wait, slot_at)
    full_day_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return candidates.select(
        *ENTITY_DAY_KEY,
        F.row_number().over(rank_window).alias("slot_rank"),
        slot_at.alias("slot_at"),
        wait,
        (F.max(wait).over(full_day_window).cast("long") - wait).alias("minutes_saved"),
    ).filter(F.col("slot_rank") <= slots_per_day)
