"""The input tables for a run, and the derived views shared by most jobs."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.clock import RunClock
from queuecast.functions.parsing import may_be_in_date_range
from queuecast.operators import calendar, crowds, entities, hours, observations
from queuecast.operators.features import (
    FeatureSet,
    feature_park_days,
    build_observation_features,
)
from queuecast.parks import default_parks
from queuecast.plans.warehouse import run_in_parallel
from queuecast.schemas import INPUT_SCHEMAS, PARK_DAY_KEY
from queuecast.sources.filesystem import Folder, escape_glob
from queuecast.sources.tables import (
    conform_to_schema,
    empty_table,
    read_csv,
    read_parquet,
)
from queuecast.sources.workspace import materialize

WAIT_TYPES_FILE = "wait_types.json"


@dataclass
class Inputs:
    """A folder with a ``<name>.parquet`` or ``<name>.csv`` per input table, read at a given run time.

    Properties are built lazily, so a job only needs the tables that it reads.

    Attributes:
        overrides: DataFrames, keyed by table name, to use instead of reading from the folder.
        wait_types: The wait types of each queue type. Defaults to the folder's ``wait_types.json``, such as
            ``{"standby": ["POSTED", "ACTUAL", "ESTIMATED"]}``, and falls back to the built-in types.
    """

    spark: SparkSession
    folder: str
    clock: RunClock
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)
    wait_types: entities.WaitTypes | None = None

    def _files_of(self, name: str) -> list[str]:
        folder = Folder(self.spark, self.folder)
        return [
            f"{folder.uri}/{file}"
            for file in (f"{name}.parquet", f"{name}.csv")
            if folder.exists(file)
        ]

    def has(self, name: str) -> bool:
        """Return whether an input table exists."""
        return name in self.overrides or bool(self._files_of(name))

    def path(self, name: str) -> str:
        """Return the path of an input table; raise ``FileNotFoundError`` if it is missing."""
        files = self._files_of(name)
        if not files:
            raise FileNotFoundError(f"{self.folder} has no table {name}")
        return files[0]

    def table(self, name: str) -> DataFrame:
        """Read an input table in its declared schema; raise if the table or one of its columns is missing."""
        if name in self.overrides:
            return conform_to_schema(self.overrides[name], INPUT_SCHEMAS[name], name)
        path = self.path(name)
        read = read_csv if path.endswith(".csv") else read_parquet
        return read(self.spark, escape_glob(path), INPUT_SCHEMAS[name])

    def state(self, name: str) -> DataFrame:
        """Read a state table from earlier runs, or return an empty table if it is missing, as on a first run."""
        return (
            self.table(name)
            if self.has(name)
            else empty_table(self.spark, INPUT_SCHEMAS[name])
        )

    @cached_property
    def facts(self) -> DataFrame:
        """The raw readings."""
        return self.table("wait_facts")

    @cached_property
    def parks(self) -> DataFrame:
        """Each park's property and time zone."""
        return self.table("parks") if self.has("parks") else default_parks(self.spark)

    @cached_property
    def profiles(self) -> DataFrame:
        """The profiles of all listed entities that belong to a known park."""
        folder = Folder(self.spark, self.folder)
        wait_types = self.wait_types
        if wait_types is None:
            wait_types = (
                json.loads(folder.read_text(WAIT_TYPES_FILE))
                if folder.exists(WAIT_TYPES_FILE)
                else {}
            )
        return entities.build_entity_profiles(
            self.table("entities"), self.parks, wait_types
        )

    @cached_property
    def observations(self) -> DataFrame:
        """The cleaned observations of all profiled entities."""
        return observations.clean_observations(self.facts, self.profiles)

    def facts_around(self, df: DataFrame, date: Column) -> DataFrame:
        """Prefilter :attr:`facts` to the date range of ``df`` to save work. May include rows outside the range."""
        min_date, max_date = df.agg(F.min(date), F.max(date)).first()
        return self.facts.filter(
            F.lit(False)
            if min_date is None
            else may_be_in_date_range(F.col("observed_at"), min_date, max_date)
        )

    def observations_around(self, df: DataFrame, date: Column) -> DataFrame:
        """Return the cleaned observations from :meth:`facts_around`."""
        return observations.clean_observations(
            self.facts_around(df, date), self.profiles
        )

    def observed_daily_averages(self, facts: DataFrame | None = None) -> DataFrame:
        """Compute each standby entity's daily midday average from ``facts``, which defaults to all readings."""
        midday_readings = crowds.filter_midday_readings(
            self.facts if facts is None else facts, self.profiles
        )
        return crowds.observed_daily_averages(
            observations.deduplicate_readings(midday_readings)
        )

    @cached_property
    def dates(self) -> DataFrame:
        """The date spine for the dimensions."""
        return calendar.date_spine(
            self.spark, calendar.calendar_range(self.clock.today)
        )

    @cached_property
    def calendar(self) -> DataFrame:
        """Each date's holiday, date group and season."""
        return calendar.classify_dates(self.dates)

    @cached_property
    def stored_calendar(self) -> DataFrame:
        """:attr:`calendar`, materialized for jobs that join it repeatedly."""
        return materialize(self.calendar, "calendar")

    @cached_property
    def hours_revisions(self) -> DataFrame | None:
        """Numbered revisions of the input opening hours, or None if there are none."""
        return self.overrides.get("hours_revisions")

    @cached_property
    def published_hours(self) -> DataFrame:
        """The parks' published opening hours with the latest revisions applied; materialized."""
        revisions = self.hours_revisions
        input_hours = (
            self.table("park_hours") if revisions is None else self.state("park_hours")
        )
        return materialize(
            hours.published_hours(input_hours, self.parks, revisions), "published-hours"
        )

    @cached_property
    def park_days(self) -> DataFrame:
        """One row per calendar date for each park that publishes hours."""
        return hours.build_park_day_spine(
            self.published_hours, calendar.calendar_range(self.clock.today)
        )

    @cached_property
    def filled_hours(self) -> DataFrame:
        """Gap-filled opening hours for all :attr:`park_days`."""
        return hours.fill_hours(self.park_days, self.published_hours, self.calendar)

    def prepare_hours(self) -> DataFrame:
        """Precompute the table that :meth:`hours_of` reads. This can run before the days are known."""
        return self.published_hours

    def hours_of(self, days: DataFrame, dates: DataFrame) -> DataFrame:
        """Return gap-filled opening hours for the given park days; ``dates`` is a materialized :attr:`calendar`."""
        return hours.fill_hours(days, self.published_hours, dates)

    @cached_property
    def active_codes(self) -> DataFrame:
        """The entity codes that are still being observed, including those missing from the entity list."""
        return entities.active_codes(self.facts, self.parks, self.clock)

    @cached_property
    def active_profiles(self) -> DataFrame:
        """The profiles of the entities to forecast; materialized."""
        return materialize(
            self.profiles.join(self.active_codes, "entity_code", "left_semi"),
            "active-profiles",
        )

    @cached_property
    def active_observations(self) -> DataFrame:
        """The observations of the entities to forecast; materialized."""
        return materialize(
            observations.clean_observations(self.facts, self.active_profiles),
            "observations",
        )

    @cached_property
    def feature_hours(self) -> DataFrame:
        """Opening hours for only the days on which active entities are observed or forecast; materialized."""
        active_observations, published_hours, dates = run_in_parallel(
            self.spark,
            lambda: self.active_observations,
            lambda: self.published_hours,
            lambda: self.stored_calendar,
        )
        days = feature_park_days(active_observations, self.active_profiles, self.clock)
        return materialize(
            hours.fill_hours(days, published_hours, dates), "feature-hours"
        )

    @cached_property
    def observed_features(self) -> DataFrame:
        """Feature rows for the active entities' observations, for jobs that do not need future slots."""
        filled_hours = self.feature_hours
        return build_observation_features(
            self.active_observations, self.stored_calendar, filled_hours, self.clock
        )

    def observed_features_of(self, wait_type: str) -> DataFrame:
        """Build :attr:`observed_features` for one wait type, skipping cleaning and hours filling for the others."""

        def materialize_observations() -> DataFrame:
            readings = self.facts.filter(F.col("wait_time_type") == wait_type)
            return materialize(
                observations.clean_observations(readings, self.active_profiles),
                "observations",
            )

        observed, dates, _ = run_in_parallel(
            self.spark,
            materialize_observations,
            lambda: self.stored_calendar,
            self.prepare_hours,
        )
        filled_hours = materialize(
            self.hours_of(observed.select(PARK_DAY_KEY).distinct(), dates),
            "feature-hours",
        )
        return build_observation_features(observed, dates, filled_hours, self.clock)

    @cached_property
    def features(self) -> FeatureSet:
        """The active entities' observations and future slots, with their feature columns."""
        filled_hours = self.feature_hours
        dates = self.stored_calendar
        return FeatureSet.build(
            self.active_observations,
            self.active_profiles,
            dates,
            filled_hours,
            self.clock,
        )
