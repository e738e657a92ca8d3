"""Entity operators: build profiles, map entities to parks, and identify active entities."""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.clock import RunClock
from queuecast.functions.localtime import local_date, to_wall_clock
from queuecast.functions.parsing import may_be_in_date_range, zoned_instant
from queuecast.operators.distribution import (
    FILTER_TERMS,
    deduplicate_by_rank,
    join_dimension,
)
from queuecast.schemas import PRIORITY_QUEUE, STANDBY_QUEUE, DEFAULT_WAIT_TYPES

WaitTypes = Mapping[str, Sequence[str]]


def extract_park_code(entity_code: Column | str) -> Column:
    """Extract the park code by removing the digits from an entity code."""
    return F.translate(entity_code, "0123456789", "")


def is_valid_wait_type() -> Column:
    """Return whether a row's ``wait_time_type`` exactly matches one of its entity's ``wait_time_types``."""
    return F.find_in_set("wait_time_type", "wait_time_types") > 0


def format_wait_types(wait_types: WaitTypes) -> dict[str, str]:
    """Map each queue type to its comma-separated wait types, using the defaults for omitted queue types."""
    for queue_type, names in wait_types.items():
        if queue_type not in DEFAULT_WAIT_TYPES:
            raise ValueError(
                f"{queue_type!r} is no queue type; there are {', '.join(DEFAULT_WAIT_TYPES)}"
            )
        if (
            isinstance(names, str)
            or not names
            or not all(name and "," not in name for name in names)
        ):
            raise ValueError(
                f"{queue_type} queues need a list of wait types without commas, not {names!r}"
            )
    return {
        queue: ",".join(dict.fromkeys(names))
        for queue, names in {**DEFAULT_WAIT_TYPES, **wait_types}.items()
    }


def build_entity_profiles(
    entities: DataFrame, parks: DataFrame, wait_types: WaitTypes = DEFAULT_WAIT_TYPES
) -> DataFrame:
    """Build one row per entity of a known park, with its property, time zone, queue type and wait types."""
    wait_types_by_queue = format_wait_types(wait_types)
    is_priority = F.col("fastpass_booth")
    return join_dimension(_deduplicate_entities(entities), parks, "park_code").select(
        "entity_code",
        "entity_name",
        "park_code",
        "property_code",
        "time_zone",
        F.when(is_priority, PRIORITY_QUEUE)
        .otherwise(STANDBY_QUEUE)
        .alias("queue_type"),
        F.when(is_priority, wait_types_by_queue[PRIORITY_QUEUE])
        .otherwise(wait_types_by_queue[STANDBY_QUEUE])
        .alias("wait_time_types"),
        "extinct_on",
        F.coalesce(F.col("crowd_calendar_group") > 0, F.lit(False)).alias(
            "is_in_calendar"
        ),
        F.coalesce("single_rider", F.lit(False)).alias("is_single_rider"),
    )


def find_entities_with_unknown_park(entities: DataFrame, parks: DataFrame) -> DataFrame:
    """Return the entities that have no profile because their park is not configured."""
    unmatched = join_dimension(
        _deduplicate_entities(entities), parks, "park_code", "left_anti"
    )
    return unmatched.select("entity_code", "entity_name", "park_code", "row_no")


def _deduplicate_entities(entities: DataFrame) -> DataFrame:
    normalized = (
        entities.filter(F.col("code").isNotNull())
        .withColumn("entity_code", F.upper("code"))
        .drop("code", "land")
    )
    deduplicated = deduplicate_by_rank(
        normalized, ["entity_code"], F.bitwise_not("row_no")
    )
    return deduplicated.withColumn("park_code", extract_park_code("entity_code"))


def filter_standby_entities(profiles: DataFrame) -> DataFrame:
    """Filter profiles to standby queues, the only queue type with crowd levels."""
    return profiles.filter(F.col("queue_type") == STANDBY_QUEUE)


def explode_entity_series(profiles: DataFrame) -> DataFrame:
    """Explode profiles to one row per entity and wait type, including types with no observations."""
    wait_type = F.explode(F.split("wait_time_types", ",")).alias("wait_time_type")
    return profiles.select(
        "entity_code", wait_type, "park_code", "property_code", "time_zone"
    )


def get_latest_timestamps(facts: DataFrame) -> DataFrame:
    """Return the latest parseable timestamp per upper-cased entity code, or null if none. Supports streaming."""
    return facts.groupBy(F.upper("entity_code").alias("entity_code")).agg(
        F.max(zoned_instant(F.col("observed_at"))).alias("latest_observed_at")
    )


def add_latest_local_date(latest_timestamps: DataFrame, parks: DataFrame) -> DataFrame:
    """Filter to observed entity codes of known parks and add the local date of their latest timestamp."""
    observed = latest_timestamps.filter(
        F.col("latest_observed_at").isNotNull()
    ).withColumn("park_code", extract_park_code("entity_code"))
    return join_dimension(observed, parks, "park_code").select(
        "entity_code",
        "latest_observed_at",
        local_date(to_wall_clock("latest_observed_at")).alias(
            "latest_observation_date"
        ),
    )


def latest_observations(facts: DataFrame, parks: DataFrame) -> DataFrame:
    """Return the latest observation time per entity code of a known park, including codes not in the entity table."""
    return add_latest_local_date(get_latest_timestamps(facts), parks)


def is_active(clock: RunClock) -> Column:
    """Return whether a row of :func:`latest_observations` is recent enough for the entity to be forecast."""
    return F.col("latest_observation_date") >= clock.active_since


def active_codes(facts: DataFrame, parks: DataFrame, clock: RunClock) -> DataFrame:
    """Return the entity codes observed within the last three days."""
    recent = facts.filter(
        may_be_in_date_range(F.col("observed_at"), clock.active_since)
    )
    return (
        latest_observations(recent, parks)
        .filter(is_active(clock))
        .select("entity_code")
    )


def filter_entity_readings(facts: DataFrame, entity_code: str) -> DataFrame:
    """Return the raw readings for an upper-case code. Listing its case variants, if few, enables predicate pushdown."""
    candidate_chars = [
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if char.upper() in entity_code
    ]

    def generate_case_variants(remaining: str) -> Iterator[str]:
        if not remaining:
            yield ""
        for char in (
            char for char in candidate_chars if remaining.startswith(char.upper())
        ):
            yield from (
                char + suffix
                for suffix in generate_case_variants(
                    remaining.removeprefix(char.upper())
                )
            )

    variants = list(
        itertools.islice(generate_case_variants(entity_code), FILTER_TERMS + 1)
    )
    prefiltered = (
        facts.filter(F.col("entity_code").isin(variants))
        if len(variants) <= FILTER_TERMS
        else facts
    )
    return prefiltered.filter(F.upper("entity_code") == entity_code)


def build_entity_slices(facts: DataFrame, codes: DataFrame) -> DataFrame:
    """Return all raw readings for the given entities, with entity codes upper-cased."""
    readings = facts.withColumn("entity_code", F.upper("entity_code"))
    return join_dimension(
        readings, codes, "entity_code", "left_semi"
    ).withColumnRenamed("wait_time_minutes", "observed_wait_time")


def compute_slice_totals(slices: DataFrame) -> DataFrame:
    """Compute control totals per slice for reconciliation with the fact table."""
    return slices.groupBy("entity_code").agg(
        F.count("*").alias("n_rows"),
        F.count("observed_wait_time").alias("n_waits"),
        F.sum("observed_wait_time").alias("wait_sum"),
    )


def find_unknown_codes(
    facts: DataFrame, profiles: DataFrame, parks: DataFrame
) -> DataFrame:
    """Return the fact table's entity codes that have no profile, with the reason: unknown park or unknown entity."""
    variant_counts = (
        facts.filter(F.col("entity_code").isNotNull()).groupBy("entity_code").count()
    )
    code_counts = variant_counts.groupBy(
        F.upper("entity_code").alias("entity_code")
    ).agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_spellings"))
    unmatched = join_dimension(
        code_counts, profiles.select("entity_code"), "entity_code", "left_anti"
    )
    reason = F.when(F.col("time_zone").isNull(), "unknown_park").otherwise(
        "unknown_entity"
    )
    return join_dimension(
        unmatched.withColumn("park_code", extract_park_code("entity_code")),
        parks,
        "park_code",
        "left",
    ).select("entity_code", reason.alias("reason"), "n_rows", "n_spellings")
