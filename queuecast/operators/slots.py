"""Build and filter the 15-minute forecast slots.

A two-year horizon has about 62,000 slots per series, far more than most series have observations. Slots
are therefore packed into one row per operating day. Joins and shuffles operate on these day rows, and the
slots are exploded last, in the task that uses them. A day row's ``slots`` struct has these fields:

* ``first`` and ``last``: the indices of the day's first and last slot.
* ``offset``: the zone's UTC offset; null on DST transition days, which have 81 or 89 slots.
* ``taken_0`` and ``taken_1``: a 128-bit mask of the occupied slots, which are excluded. A day has fewer
  than 128 slots, so each slot index modulo 128 maps to a unique bit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.clock import HORIZON_YEARS, RunClock
from queuecast.functions.localtime import (
    DAY,
    DAY_START_HOUR,
    HOUR,
    SLOT,
    dates_between,
    local_to_instant,
    is_slot_boundary,
    local_date,
    local_time,
    operating_day,
    slot_index,
    slot_start,
    to_wall_clock,
)
from queuecast.functions.numeric import single_bit_mask
from queuecast.operators.distribution import (
    with_columns_evaluated_once,
    skew_join,
    repartition_by_keys,
)

# A day's slots run from 06:00 to 03:00 on the next date, inclusive.
FIRST_SLOT_TIME = DAY_START_HOUR * HOUR
LAST_SLOT_TIME = DAY + 3 * HOUR

# Each task sorts the unpacked slots of this many series (about a million rows) in memory.
SERIES_PER_TASK = 16

_OCCUPIED_MASK_FIELDS = ("taken_0", "taken_1")


def slot_bounds(day: Column | str) -> tuple[Column, Column]:
    """Return the indices of an operating day's first and last slot in the row's ``time_zone``."""
    return slot_index(local_to_instant(day, FIRST_SLOT_TIME)), slot_index(
        local_to_instant(day, LAST_SLOT_TIME)
    )


def is_slot_of_day(instant: Column | str, day: Column | str) -> Column:
    """Return whether ``instant`` is the start of a slot in operating day ``day``."""
    return is_slot_boundary(instant) & slot_index(instant).between(*slot_bounds(day))


def horizon_bounds(clock: RunClock) -> tuple[Column, Column]:
    """Return the first and last forecast date in local time: the next operating day, and yesterday plus two years."""
    now = to_wall_clock(F.lit(clock.instant))
    return F.date_add(operating_day(now), 1), F.add_months(
        F.date_sub(local_date(now), 1), 12 * HORIZON_YEARS
    )


def explode_future_dates(
    df: DataFrame, keys: Sequence[str], clock: RunClock
) -> DataFrame:
    """Explode each row into one row per ``park_date`` in the horizon. Requires a ``time_zone`` column."""
    return repartition_by_keys(df, keys).withColumn(
        "park_date", F.explode(dates_between(*horizon_bounds(clock)))
    )


def build_future_days(df: DataFrame, keys: Sequence[str], clock: RunClock) -> DataFrame:
    """Return the rows of :func:`explode_future_dates` with a ``slots`` struct covering the whole day."""
    first, last = slot_bounds("park_date")
    days = with_columns_evaluated_once(
        explode_future_dates(df, keys, clock), first=first, last=last
    )
    first, last = F.col("first"), F.col("last")
    first_wall_clock = F.unix_date("park_date").cast("long") * DAY + FIRST_SLOT_TIME
    has_constant_offset = last - first == (LAST_SLOT_TIME - FIRST_SLOT_TIME) // SLOT
    offset = F.when(
        has_constant_offset, first_wall_clock - F.unix_micros(slot_start(first))
    )
    return days.withColumn("slots", packed_slots(first, last, offset)).drop(
        "first", "last"
    )


def build_free_future_days(
    df: DataFrame,
    occupied: DataFrame,
    keys: Sequence[str],
    instant_col: str,
    clock: RunClock,
) -> DataFrame:
    """Like :func:`build_future_days`, but exclude the slots that ``occupied`` has for each ``park_date``.

    The occupied slots are joined to ``df`` before it is exploded by date, which avoids shuffling the day rows.
    """
    in_horizon = occupied.filter(
        is_slot_boundary(instant_col)
        & F.col("park_date").between(*horizon_bounds(clock))
    )
    daily_masks = in_horizon.groupBy(*keys, "park_date").agg(
        F.struct(*aggregate_slot_bitmasks(instant_col)).alias("bits")
    )
    masks_by_date = F.map_from_entries(
        F.collect_list(F.struct("park_date", "bits"))
    ).alias("taken_by_date")
    days = build_future_days(
        skew_join(df, daily_masks.groupBy(*keys).agg(masks_by_date), keys, "left"),
        keys,
        clock,
    )
    masks = (
        F.zeroifnull(F.try_element_at("taken_by_date", "park_date")[field]).alias(field)
        for field in _OCCUPIED_MASK_FIELDS
    )
    return days.withColumn(
        "slots", F.struct("slots.first", "slots.last", "slots.offset", *masks)
    ).drop("taken_by_date")


def packed_slots(first: Column, last: Column, offset: Column | None = None) -> Column:
    """Build the ``slots`` struct for a range of slots that are all free."""
    empty_masks = (
        F.lit(0).cast("long").alias(field) for field in _OCCUPIED_MASK_FIELDS
    )
    return F.struct(
        first.alias("first"),
        last.alias("last"),
        F.lit(offset).cast("long").alias("offset"),
        *empty_masks,
    )


def exclude_slots(
    days: DataFrame, occupied: DataFrame, keys: Sequence[str], instant_col: str
) -> DataFrame:
    """Exclude the slots in ``occupied`` from the day rows; ``keys`` identify a day.

    The occupied slots are aggregated into per-day bitmasks before the shuffle.
    """
    return exclude_slots_by_bitmask(
        days,
        occupied.filter(is_slot_boundary(instant_col))
        .groupBy(*keys)
        .agg(*aggregate_slot_bitmasks(instant_col)),
        keys,
    )


def aggregate_slot_bitmasks(instant: Column | str) -> list[Column]:
    """Return aggregates that build a day's slot bitmask from ``instant``, which must be a slot boundary or null."""
    index = slot_index(instant)
    return [
        F.bit_or(F.when(_bitmask_word_index(index) == i, single_bit_mask(index))).alias(
            field
        )
        for i, field in enumerate(_OCCUPIED_MASK_FIELDS)
    ]


def exclude_slots_by_bitmask(
    days: DataFrame, daily_masks: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Exclude slots from the day rows using per-day bitmasks from :func:`aggregate_slot_bitmasks`."""
    merged_masks = (
        F.col(f"slots.{field}").bitwiseOR(F.zeroifnull(field)).alias(field)
        for field in _OCCUPIED_MASK_FIELDS
    )
    slots = F.struct("slots.first", "slots.last", "slots.offset", *merged_masks)
    return (
        days.join(daily_masks.select(*keys, *_OCCUPIED_MASK_FIELDS), list(keys), "left")
        .withColumn("slots", slots)
        .drop(*_OCCUPIED_MASK_FIELDS)
    )


def _bitmask_word_index(slot: Column) -> Column:
    return F.bit_get(slot, F.lit(6))


def _is_free(slot: Column) -> Column:
    mask_word = F.when(
        _bitmask_word_index(slot) == 0, F.col("slots.taken_0")
    ).otherwise(F.col("slots.taken_1"))
    return mask_word.bitwiseAND(single_bit_mask(slot)) == 0


def _all_slots_free() -> Column:
    return (F.col("slots.taken_0") == 0) & (F.col("slots.taken_1") == 0)


def has_free_slot(instant: Column | str) -> Column:
    """Return whether ``instant`` is a free slot of the day row; null if ``slots`` is null."""
    index = slot_index(instant)
    return (
        is_slot_boundary(instant)
        & index.between(F.col("slots.first"), F.col("slots.last"))
        & _is_free(index)
    )


def has_all_slots(first: Column, last: Column) -> Column:
    """Return whether a day row has no occupied slots and covers the indices from ``first`` to ``last``."""
    return (
        _all_slots_free()
        & (F.col("slots.first") <= first)
        & (last <= F.col("slots.last"))
    )


def is_regular_day() -> Column:
    """Return whether a day row's slots are evenly spaced, with no occupied slots and no DST transition."""
    return _all_slots_free() & F.col("slots.offset").isNotNull()


def slot_count() -> Column:
    """Return the number of slots in a day row, including occupied ones."""
    return F.col("slots.last") - F.col("slots.first") + 1


def free_slots() -> Column:
    """Return the indices of a day row's free slots, in descending order."""
    indices = F.sequence("slots.last", "slots.first")
    return F.when(_all_slots_free(), indices).otherwise(F.filter(indices, _is_free))


def slot_wall_clock(slot_at: Column) -> Column:
    """Return the wall-clock time of a day row's slot. A time zone lookup is only needed on DST transition days."""
    return F.coalesce(
        F.unix_micros(slot_at) + F.col("slots.offset"), to_wall_clock(slot_at)
    )


def estimate_slot_partitions(series: DataFrame) -> int:
    """Estimate the number of partitions needed for the future slots of these series."""
    return series.count() // SERIES_PER_TASK + 1


def unpack_slots(days: DataFrame, instant_col: str) -> DataFrame:
    """Explode day rows into one row per free slot, latest first, with its timestamp and ``wall_clock``."""
    return (
        days.withColumn("slot", F.explode(F.sequence("slots.last", "slots.first")))
        .filter(_is_free(F.col("slot")))
        .withColumn(instant_col, slot_start(F.col("slot")))
        .withColumn("wall_clock", slot_wall_clock(F.col(instant_col)))
        .drop("slot", "slots")
    )


def build_slot_grid(parks: DataFrame, clock: RunClock) -> DataFrame:
    """Build one row per park and slot in the forecast horizon, using each park's time zone."""
    days = build_future_days(
        parks.select("park_code", "time_zone"), ["park_code"], clock
    )
    return unpack_slots(days, "slot_at").select(
        "park_code",
        "slot_at",
        "park_date",
        local_time(F.col("wall_clock")).alias("local_time"),
    )
