"""Setup job: build and publish the dimension tables that the forecasts depend on."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.clock import RunClock
from queuecast.operators import calendar, entities, events, hours
from queuecast.operators.distribution import deduplicate_by_rank, join_dimension
from queuecast.plans.hours_revisions import record_hours_revisions, with_hours_revisions
from queuecast.plans.inputs import Inputs
from queuecast.plans.warehouse import Warehouse, run_in_parallel
from queuecast.schemas import PARK_HOURS
from queuecast.sources import feeds
from queuecast.sources.files import copy_files
from queuecast.sources.published import PublishedTable
from queuecast.sources.strict_csv import read_csv_files
from queuecast.sources.tables import conform_to_schema
from queuecast.sources.workspace import materialize

_DIMENSION_FILES = "dimension_files"
_HOURS_DIMENSIONS = {"dim_park_hours", "donor_park_hours"}
_LANDING = "landing"


def build_entity_dimension(landing_folder: str, warehouse: Warehouse) -> DataFrame:
    """Union the entity files, whose schemas differ, and quarantine their malformed lines.

    An unreadable file is quarantined as a whole, and its existing rows in ``dim_entity`` are carried forward.
    """
    files = read_csv_files(feeds.ENTITIES.files(warehouse.spark, landing_folder))
    unreadable_files = files.headers.filter("is_unreadable").select(
        "file_path", F.lit(feeds.UNREADABLE).alias("reason")
    )
    rejected = feeds.malformed_lines(files).unionByName(
        unreadable_files, allowMissingColumns=True
    )
    unreadable_files = warehouse.publish("entity_quarantine", rejected).filter(
        F.col("reason") == feeds.UNREADABLE
    )
    entity_rows = feeds.entity_rows(files)
    existing = warehouse["dim_entity"].read_or_empty(entity_rows.schema)
    return entity_rows.unionByName(
        join_dimension(existing, unreadable_files, "file_path", "left_semi")
    )


def build_entity_profiles(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Build the entity profiles, and report entities whose park is unknown."""
    unmatched_entities = entities.find_entities_with_unknown_park(
        inputs.table("entities"), inputs.parks
    )
    warehouse["entities_of_unknown_parks"].replace(unmatched_entities)
    return inputs.profiles


def build_event_dimension(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Join special events to their dates, and report event definitions whose property is unknown."""
    definitions = inputs.table("park_events")
    warehouse["events_of_unknown_properties"].replace(
        events.events_of_unknown_properties(definitions, inputs.parks)
    )
    return events.event_dimension(inputs.table("event_days"), definitions, inputs.parks)


def republish_metatable(landing_folder: str, warehouse: Warehouse) -> DataFrame:
    """Copy the metatable files unchanged to the warehouse's dimension files folder, and read the copies back."""
    source_files = feeds.METATABLE.files(warehouse.spark, landing_folder)
    target_folder = warehouse.folder(_DIMENSION_FILES)
    copy_files(source_files.listing, source_files.landing, target_folder)
    return source_files.texts_in(target_folder)


def load_hours_folder(landing_folder: str, warehouse: Warehouse) -> DataFrame:
    """Publish the opening-hours files as one typed table, and report files with missing columns."""
    source_files = feeds.PARK_HOURS.files(warehouse.spark, landing_folder)
    if source_files.listing.isEmpty():
        raise FileNotFoundError(
            f"{landing_folder}/{source_files.feed} is missing or holds no CSV file"
        )
    files = read_csv_files(source_files)
    warehouse["refused_hours_files"].replace(
        feeds.refused_files(files, feeds.PARK_HOURS)
    )
    return warehouse.publish("landed_park_hours", feeds.hours_rows(files))


def landed_park_hours(landing_folder: str, warehouse: Warehouse) -> DataFrame:
    """Load landed hours in the ``park_hours`` schema, keeping the last row per park and day by file path and line."""
    hours_rows = load_hours_folder(landing_folder, warehouse).withColumnRenamed(
        "park_date", "hours_date"
    )
    file_order = F.struct("file_path", "line_no")
    latest = deduplicate_by_rank(
        hours_rows.withColumn("park", F.upper("park_code")),
        ["park", "hours_date"],
        file_order,
    )
    return conform_to_schema(
        latest.withColumn("row_no", F.col("line_no")), PARK_HOURS, "the landed hours"
    )


def record_landed_hours(landing_folder: str, warehouse: Warehouse) -> None:
    """Log the landed hours as revisions. No files are opened if the listing is empty or unchanged."""
    listing = feeds.PARK_HOURS.files(warehouse.spark, landing_folder).listing
    digest = listing.agg(F.bit_xor(F.xxhash64(*listing.columns))).first()[0]
    label = f"{_LANDING}_{digest}"
    if (
        digest is not None
        and warehouse["hours_revisions"].last_label(_LANDING) != label
    ):
        landed_hours = landed_park_hours(landing_folder, warehouse)
        all_files_readable = (
            warehouse["refused_hours_files"]
            .read()
            .filter(F.col("reason") == feeds.UNREADABLE)
            .isEmpty()
        )
        record_hours_revisions(
            landed_hours, _LANDING, warehouse, label if all_files_readable else ""
        )


def landed_entities(landing_folder: str, warehouse: Warehouse) -> DataFrame:
    """Load landed entities in the ``entities`` schema, keeping the first row per code by file path and line."""
    entity_rows = build_entity_dimension(landing_folder, warehouse)
    deduplicated = (
        entity_rows.groupBy(F.upper("code"))
        .agg(F.min(F.struct(*feeds.ENTITY_COLUMNS)).alias("first"))
        .select("first.*")
    )
    return deduplicated.withColumnsRenamed({"name": "entity_name", "line_no": "row_no"})


def with_landed_tables(
    inputs: Inputs, landing_folder: str, warehouse: Warehouse
) -> Inputs:
    """Fall back to the landing folder for the entities and opening hours if the inputs lack them."""
    landed_tables = {
        name: materialize(load(landing_folder, warehouse), name)
        for name, load in {
            "entities": landed_entities,
            "park_hours": landed_park_hours,
        }.items()
        if not inputs.has(name)
    }
    return replace(inputs, overrides={**inputs.overrides, **landed_tables})


def build_dimension_label(dimension: str, clock: RunClock, warehouse: Warehouse) -> str:
    """Build a dimension's commit label from the run date and, for hours dimensions, the revision log version."""
    revision = (
        warehouse["hours_revisions"].version() if dimension in _HOURS_DIMENSIONS else 0
    )
    return f"setup-{clock.today}-{revision}"


def publish_dimensions(
    inputs: Inputs,
    landing_folder: str | None,
    warehouse: Warehouse,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Publish the ten dimensions for the run date, or those in ``only``, and return their row counts and date ranges.

    ``dim_entity`` and ``metatable_publish`` come from the landing folder. Any opening hours there are logged as
    revisions first, and all logged revisions are applied to the two hours dimensions.

    Each commit is labelled with the run date. Rerunning after an interruption builds only the missing tables,
    and rerunning after a complete run builds nothing, unless the hours have been revised since.
    """
    if landing_folder and (only is None or set(only) & _HOURS_DIMENSIONS):
        record_landed_hours(landing_folder, warehouse)
    labels = {
        name: build_dimension_label(name, inputs.clock, warehouse)
        for name in ["dim_date", *_HOURS_DIMENSIONS]
    }
    inputs = with_hours_revisions(inputs, warehouse)
    classified_dates = inputs.calendar
    builders = {
        "dim_date": lambda: calendar.build_date_dimension(
            inputs.dates, inputs.clock.today
        ),
        "dim_holidays": lambda: classified_dates.select(calendar.HOLIDAY_COLUMNS),
        "dim_date_groups": lambda: classified_dates.select(calendar.DATE_GROUP_COLUMNS),
        "dim_seasons": lambda: classified_dates.select(calendar.SEASON_COLUMNS),
        "dim_entity": lambda: build_entity_dimension(landing_folder, warehouse),
        "entity_profiles": lambda: build_entity_profiles(inputs, warehouse),
        "dim_park_hours": lambda: inputs.published_hours.select(hours.HOURS_COLUMNS),
        "dim_events": lambda: build_event_dimension(inputs, warehouse),
        "metatable_publish": lambda: republish_metatable(landing_folder, warehouse),
        "donor_park_hours": lambda: inputs.filled_hours.select(
            hours.FILLED_HOURS_COLUMNS
        ),
    }
    builders = {
        name: build for name, build in builders.items() if only is None or name in only
    }
    jobs = [
        partial(
            warehouse.publish_once, name, labels.get(name, labels["dim_date"]), build
        )
        for name, build in builders.items()
    ]
    return reduce(
        DataFrame.unionByName,
        map(_summarise_dimension, builders, run_in_parallel(inputs.spark, *jobs)),
    )


def _summarise_dimension(name: str, published: PublishedTable) -> DataFrame:
    df = published.read()
    date_columns = [
        column for column in ("park_date", "date") if (column, "date") in df.dtypes
    ]
    date = F.col(date_columns[0]) if date_columns else F.lit(None).cast("date")
    return df.select(
        F.lit(name).alias("table_name"),
        F.count("*").alias("n_rows"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
    )
