"""The opening-hours revision log, which overrides the input hours in all later setup and nightly runs.

``hours_revisions`` is append-only. Each row holds a park day's hours and their ``source``, and the latest row takes
precedence. Revisions therefore persist after their source files are removed.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.operators.changes import with_learnable_counts
from queuecast.operators.distribution import deduplicate_by_rank, except_distinct
from queuecast.operators.hours import (
    REVISION_COLUMN,
    find_revised_days,
    get_latest_valid_hours,
)
from queuecast.plans.inputs import Inputs
from queuecast.plans.observed import ObservationStore
from queuecast.plans.warehouse import Warehouse
from queuecast.schemas import PARK_DAY_KEY
from queuecast.sources.published import VERSION, retry_on_conflict
from queuecast.sources.workspace import materialize


def record_hours_revisions(
    park_hours: DataFrame, source: str, warehouse: Warehouse, label: str = ""
) -> None:
    """Log the latest valid row for each park day, unless it matches the last row logged by the same ``source``.

    Resending rows therefore adds nothing, and does not revert later corrections from another source.
    """
    log = warehouse["hours_revisions"]
    incoming = (
        get_latest_valid_hours(park_hours)
        .drop("row_no")
        .withColumn("source", F.lit(source))
    )

    def append_revisions() -> None:
        existing = incoming.limit(0)
        if log.exists():
            existing = deduplicate_by_rank(
                log.read_versioned().filter(F.col("source") == source),
                PARK_DAY_KEY,
                F.col(VERSION),
            )
        new_revisions = materialize(
            except_distinct(incoming, existing), "revised-hours"
        )
        if label or not new_revisions.isEmpty():
            log.append(new_revisions, label)

    retry_on_conflict(append_revisions)
    warehouse.keep_compact("hours_revisions")


def read_hours_revisions(warehouse: Warehouse) -> DataFrame | None:
    """Read all logged revisions, numbered in commit order, or return None if the log does not exist."""
    log = warehouse["hours_revisions"]
    return (
        log.read_versioned().withColumnRenamed(VERSION, REVISION_COLUMN)
        if log.exists()
        else None
    )


def with_hours_revisions(inputs: Inputs, warehouse: Warehouse) -> Inputs:
    """Return the inputs with the current snapshot of the revision log applied."""
    revisions = read_hours_revisions(warehouse)
    if revisions is None:
        return inputs
    return replace(inputs, overrides={**inputs.overrides, "hours_revisions": revisions})


def report_revisions(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Publish ``hours_revision_report``: each park day whose hours have changed, with its observation counts.

    Changes include both later input rows and logged revisions. Counts come from the daily observation summary.
    """
    store = ObservationStore(warehouse)
    store.advance("wait_facts", inputs.profiles)
    revised_days = find_revised_days(
        inputs.state("park_hours"), inputs.parks, read_hours_revisions(warehouse)
    )
    return warehouse.publish(
        "hours_revision_report", with_learnable_counts(revised_days, store.days())
    )
