"""Clean published park opening hours and impute hours for unpublished days.

Missing hours are imputed from a *donor*: the park's latest earlier day in the same date group
that had typical hours. This as-of join is implemented as a window partitioned by park and date
group; each partition holds at most two days per calendar year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from queuecast.functions.localtime import (
    DAY,
    HOUR,
    MINUTE,
    MINUTES_PER_DAY,
    dates_between,
    decimal_hour,
    elapsed_time,
    hour_of_day,
    local_to_instant,
    minute_of_day,
    micros_since_midnight,
    to_wall_clock,
)
from queuecast.functions.numeric import round_half_even
from queuecast.functions.parsing import zoned_instant
from queuecast.operators.calendar import DateRange
from queuecast.operators.distribution import (
    with_columns_evaluated_once,
    deduplicate_by_rank,
    join_dimension,
    repartition_by_keys,
)
from queuecast.schemas import (
    HOURS_FLAG_COLUMNS,
    HOURS_TIME_COLUMNS,
    PARK_DAY_KEY,
    PARK_HOURS,
)
from queuecast.sources.tables import require_columns

HOURS_COLUMNS = [
    *PARK_DAY_KEY,
    *HOURS_TIME_COLUMNS,
    *HOURS_FLAG_COLUMNS,
    "opening_hour",
    "closing_hour",
    "hours_open",
]
FILLED_HOURS_COLUMNS = [*HOURS_COLUMNS, "is_valid_donor"]
REVISION_COLUMN = "revision"

# Fallback hours for days with no donor.
DEFAULT_OPENING_HOUR, DEFAULT_CLOSING_HOUR = 9, 21

# Very early openings and afternoon closings are one-off schedules, so those days are not valid donors.
EARLIEST_DONOR_OPENING_HOUR = 8
EARLY_CLOSING_HOURS = (14, 17)


def get_latest_valid_hours(park_hours: DataFrame) -> DataFrame:
    """Return the latest complete, parseable row per park and day, with its times parsed as timestamps."""
    return deduplicate_by_rank(
        _parse_valid_rows(park_hours), PARK_DAY_KEY, F.col("row_no")
    )


def _parse_valid_rows(park_hours: DataFrame) -> DataFrame:
    require_columns(park_hours, PARK_HOURS.names, "park_hours")
    normalized = park_hours.select(
        F.upper("park").alias("park_code"),
        F.col("hours_date").alias("park_date"),
        "row_no",
        *HOURS_TIME_COLUMNS,
        *HOURS_FLAG_COLUMNS,
    )
    return with_columns_evaluated_once(
        normalized, **{name: zoned_instant(F.col(name)) for name in HOURS_TIME_COLUMNS}
    ).dropna()


def published_hours(
    park_hours: DataFrame, parks: DataFrame, revisions: DataFrame | None = None
) -> DataFrame:
    """Return the valid hours for each known park and day, with the park's time zone.

    ``revisions`` holds valid hours with a positive ``revision`` number. A day's highest revision overrides its row.
    """
    latest = get_latest_valid_hours(park_hours)
    if revisions is not None:
        unrevised = latest.drop("row_no").withColumn(REVISION_COLUMN, F.lit(0))
        latest = deduplicate_by_rank(
            unrevised.union(revisions.select(unrevised.columns)),
            PARK_DAY_KEY,
            F.col(REVISION_COLUMN),
        )
    with_time_zone = join_dimension(
        latest, parks.select("park_code", "time_zone"), "park_code"
    )
    return _with_metrics(with_time_zone).select(*HOURS_COLUMNS, "time_zone")


def find_revised_days(
    park_hours: DataFrame, parks: DataFrame, revisions: DataFrame | None = None
) -> DataFrame:
    """Return the park days whose :func:`published_hours` differ from the first version, with the shift in minutes.

    ``n_versions`` counts a day's valid rows and revisions. Days that were changed and then reverted are excluded.
    """
    versions = _parse_valid_rows(park_hours).withColumn(REVISION_COLUMN, F.lit(0))
    if revisions is not None:
        versions = versions.union(
            revisions.withColumn("row_no", F.lit(0)).select(versions.columns)
        )
    regular_columns = ["opening_time", "closing_time"]
    extended_hours = F.struct(
        *(
            name
            for name in [*HOURS_TIME_COLUMNS, *HOURS_FLAG_COLUMNS]
            if name not in regular_columns
        )
    ).alias("extended")
    schedule = F.struct(*regular_columns, extended_hours)
    version_order = F.struct(REVISION_COLUMN, "row_no")
    days = versions.groupBy(PARK_DAY_KEY).agg(
        F.count("*").alias("n_versions"),
        F.min_by(schedule, version_order).alias("first"),
        F.max_by(schedule, version_order).alias("latest"),
    )
    changed = join_dimension(
        days.filter(F.col("first") != F.col("latest")),
        parks.select("park_code"),
        "park_code",
        "left_semi",
    )
    return changed.select(
        *PARK_DAY_KEY,
        "n_versions",
        "latest.opening_time",
        "latest.closing_time",
        elapsed_time("first.opening_time", "latest.opening_time", MINUTE).alias(
            "opening_shift_minutes"
        ),
        elapsed_time("first.closing_time", "latest.closing_time", MINUTE).alias(
            "closing_shift_minutes"
        ),
        (F.col("first.extended") != F.col("latest.extended")).alias(
            "extended_hours_changed"
        ),
    )


def build_park_day_spine(published: DataFrame, date_range: DateRange) -> DataFrame:
    """Build a date spine over ``date_range`` for every park that publishes hours."""
    exploded_dates = F.explode(
        dates_between(F.lit(date_range.first), F.lit(date_range.last))
    )
    return repartition_by_keys(
        published.select("park_code").distinct(), ["park_code"]
    ).withColumn("park_date", exploded_dates)


def hours_provenance(
    days: DataFrame, published: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the ``source`` and ``donor_date`` of the hours for each given park day that is in the calendar."""
    return _with_own_or_donor_schedule(days, published, calendar).select(
        *PARK_DAY_KEY, "donor_date", "source"
    )


def fill_hours(days: DataFrame, published: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return published or imputed hours for the given park days, with their ``source`` and ``donor_date``.

    Days outside the calendar and parks with no published hours are dropped.
    """
    time_zones = published.select("park_code", "time_zone").distinct()
    schedules = join_dimension(
        _with_own_or_donor_schedule(days, published, calendar), time_zones, "park_code"
    ).fillna(_default_schedule())
    timestamped = with_columns_evaluated_once(
        schedules,
        **{
            name: local_to_instant("park_date", _seconds_since_midnight(name))
            for name in HOURS_TIME_COLUMNS
        },
    )
    return (
        _with_metrics(timestamped)
        .withColumns(
            {
                "hours_open": round_half_even(F.col("hours_open"), 2),
                "is_valid_donor": (F.col("source") == "OFFICIAL")
                & F.col("is_valid_donor"),
            }
        )
        .select(*FILLED_HOURS_COLUMNS, "source", "donor_date")
    )


def _with_own_or_donor_schedule(
    days: DataFrame, published: DataFrame, calendar: DataFrame
) -> DataFrame:
    """As-of join each day to its own published schedule or the latest valid donor's, using a union and a window."""
    date = F.col("park_date")
    candidate = F.col("offer")
    schedule = F.struct(
        date.alias("schedule_date"),
        *HOURS_TIME_COLUMNS,
        *HOURS_FLAG_COLUMNS,
        "is_valid_donor",
    ).alias("offer")
    timeline = days.select(PARK_DAY_KEY).unionByName(
        _to_local_schedules(published).select(*PARK_DAY_KEY, schedule), True
    )
    as_of_window = (
        _date_group_window()
        .orderBy(date, candidate.isNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest, donor = (
        F.last(column, True).over(as_of_window)
        for column in (candidate, F.when(candidate["is_valid_donor"], candidate))
    )
    schedule_date = F.col("chosen.schedule_date")
    source = (
        F.when(schedule_date == date, "OFFICIAL")
        .when(schedule_date < date, "DONOR")
        .otherwise("DEFAULT")
    )
    donor_date = F.when(schedule_date < date, schedule_date)
    return (
        timeline.join(F.broadcast(calendar.select(date, "date_group_id")), "park_date")
        .withColumns({"latest": latest, "donor": donor})
        .filter(candidate.isNull())
        .withColumn(
            "chosen",
            F.when(F.col("latest.schedule_date") == date, F.col("latest")).otherwise(
                F.col("donor")
            ),
        )
        .select(
            *PARK_DAY_KEY,
            "chosen.*",
            source.alias("source"),
            donor_date.alias("donor_date"),
        )
    )


def backtest_donors(published: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute the error of imputed hours against published hours, per park and year."""
    opening = minute_of_day(F.col("opening_time"))
    closing = minute_of_day(F.col("closing_time"))
    closing = F.when(closing < opening, closing + MINUTES_PER_DAY).otherwise(closing)
    prior_donor_date = _latest_donor_date().over(
        _date_group_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    actuals = (
        _to_local_schedules(published)
        .join(
            F.broadcast(calendar.select("park_date", "date_group_id")),
            "park_date",
            "left",
        )
        .withColumn(
            "donor_date", F.when(F.col("date_group_id").isNotNull(), prior_donor_date)
        )
        .select(
            *PARK_DAY_KEY,
            "donor_date",
            opening.alias("true_opening"),
            closing.alias("true_closing"),
        )
    )
    open_error = F.abs(opening - F.col("true_opening"))
    close_error = F.abs(closing - F.col("true_closing"))
    imputed = _join_schedule_for_date(actuals, F.col("donor_date"), published)
    return imputed.groupBy("park_code", F.year("park_date").alias("year")).agg(
        F.count("*").alias("n_days"),
        F.count("donor_date").alias("n_with_donor"),
        F.count_if(open_error + close_error == 0).alias("n_exact"),
        F.avg(open_error).alias("open_mae_minutes"),
        F.avg(close_error).alias("close_mae_minutes"),
    )


def _with_metrics(hours: DataFrame) -> DataFrame:
    return hours.withColumns(
        {
            "opening_hour": decimal_hour(to_wall_clock("opening_time")),
            "closing_hour": decimal_hour(to_wall_clock("closing_time")),
            "hours_open": elapsed_time("opening_time", "closing_time", HOUR),
        }
    )


def _to_local_schedules(published: DataFrame) -> DataFrame:
    """Convert published timestamps to local times of day so that a schedule can be applied to any date."""
    local_times = with_columns_evaluated_once(
        published,
        **{
            name: micros_since_midnight(to_wall_clock(name))
            for name in HOURS_TIME_COLUMNS
        },
    )
    has_typical_opening = (
        hour_of_day(F.col("opening_time")) >= EARLIEST_DONOR_OPENING_HOUR
    )
    closes_early = hour_of_day(F.col("closing_time")).between(*EARLY_CLOSING_HOURS)
    return local_times.select(
        *PARK_DAY_KEY,
        *HOURS_TIME_COLUMNS,
        *HOURS_FLAG_COLUMNS,
        (has_typical_opening & ~closes_early).alias("is_valid_donor"),
    )


def _date_group_window() -> WindowSpec:
    return Window.partitionBy("park_code", "date_group_id").orderBy("park_date")


def _latest_donor_date() -> Column:
    return F.max(F.when(F.col("is_valid_donor"), F.col("park_date")))


def _join_schedule_for_date(
    days: DataFrame, date: Column, published: DataFrame
) -> DataFrame:
    """Join each day to its park's published schedule for ``date``, falling back to the default schedule."""
    schedules = _to_local_schedules(published).withColumnRenamed(
        "park_date", "schedule_date"
    )
    joined = join_dimension(
        days.withColumn("schedule_date", date),
        schedules,
        ["park_code", "schedule_date"],
        "left",
    )
    return joined.fillna(_default_schedule())


def _default_schedule() -> dict[str, int]:
    hours = {
        name: (
            DEFAULT_OPENING_HOUR if name.startswith("opening") else DEFAULT_CLOSING_HOUR
        )
        for name in HOURS_TIME_COLUMNS
    }
    return {name: hour * HOUR for name, hour in hours.items()} | dict.fromkeys(
        HOURS_FLAG_COLUMNS, 0
    )


def _seconds_since_midnight(column_name: str) -> Column:
    """Return a scheduled time as an offset from midnight. A closing time before opening rolls over to the next day."""
    time = F.col(column_name)
    return (
        time
        if column_name.startswith("opening")
        else F.when(time < F.col("opening_time"), time + DAY).otherwise(time)
    )
