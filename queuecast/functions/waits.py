"""Business rules for individual wait times: display rounding, recency weights, crowd levels and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from queuecast.functions.localtime import DAY_START_HOUR, clock_hour
from queuecast.functions.numeric import round_half_even
from queuecast.schemas import NO_THRESHOLD_SENTINEL, POSTED, THRESHOLD_COLUMNS

HALF_LIFE_DAYS = 730.0
WEIGHT_DECIMALS = 4
POSTED_WAIT_STEP = 5
MAX_ABS_SCORE = 1e9

# Hours of the day in operating-day order.
OPERATING_HOURS = [(DAY_START_HOUR + offset) % 24 for offset in range(24)]


def round_wait(score: Column, wait_type: Column) -> Column:
    """Round a score for display to guests; return null for null, NaN and out-of-range values.

    Posted waits round up to a multiple of five, with 100 shown as 105. Other waits round to the nearest minute.
    """
    posted_wait = F.ceil(score / POSTED_WAIT_STEP) * POSTED_WAIT_STEP
    rounded = (
        F.when(wait_type != POSTED, F.rint(score))
        .when(posted_wait == 100, 105)
        .otherwise(posted_wait)
    )
    return F.when(
        F.abs(score) <= MAX_ABS_SCORE, F.greatest(rounded, F.lit(0)).cast("int")
    )


def recency_weight(age_days: Column, half_life_days: float = HALF_LIFE_DAYS) -> Column:
    """Return an exponential decay weight with the given half-life; future-dated rows get a weight above 1."""
    return round_half_even(
        F.pow(F.lit(0.5), age_days / half_life_days), WEIGHT_DECIMALS
    )


def crowd_level(avg_col: str) -> Column:
    """Bucket column ``avg_col`` into levels 1 to 10 using the row's nine upper bounds, ``cl1_max`` to ``cl9_max``.

    The level is null if the average is null or any bound is null or ``NO_THRESHOLD_SENTINEL``.
    """
    has_thresholds = " AND ".join(
        f"{bound} <> {NO_THRESHOLD_SENTINEL}" for bound in THRESHOLD_COLUMNS
    )
    when_clauses = " ".join(
        f"WHEN {avg_col} <= {bound} THEN {level}"
        for level, bound in enumerate(THRESHOLD_COLUMNS, 1)
    )
    return F.expr(
        f"IF({avg_col} IS NOT NULL AND {has_thresholds}, CASE {when_clauses} ELSE 10 END, NULL)"
    )


def hour_column_name(hour: int) -> str:
    """Return the report column name for an hour, such as ``hour_6am``, ``hour_12pm`` or ``hour_midnight``."""
    if hour == 0:
        return "hour_midnight"
    return f"hour_{hour % 12 or 12}{'am' if hour < 12 else 'pm'}"


def point_label(minutes_into_day: Column, wait: Column) -> Column:
    """A chart label such as ``25 # @ 9:32 a.m.``."""
    hour = clock_hour(minutes_into_day)
    am_pm = F.when(hour < 12, "a.m.").otherwise("p.m.")
    return F.format_string(
        "%d # @ %d:%02d %s", wait, (hour + 11) % 12 + 1, minutes_into_day % 60, am_pm
    )
