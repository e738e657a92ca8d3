"""Idempotent updates to the state tables that persist between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.functions.localtime import dates_between
from queuecast.functions.parsing import ZONE_MARGIN_DAYS
from queuecast.operators import crowds
from queuecast.operators.distribution import (
    deduplicate_by_rank,
    join_dimension,
    except_distinct,
    bloom_prefilter_by_keys,
)
from queuecast.operators.observations import deduplicate_readings
from queuecast.schemas import (
    ENTITY_DAY_KEY,
    MIDDAY_AVERAGE_COLUMN,
    SERIES_KEY,
    WAIT_FACTS_SCHEMA,
)
from queuecast.sources.published import PublishedTable, retry_on_conflict
from queuecast.sources.workspace import materialize


def insert_new_rows(table: PublishedTable, df: DataFrame) -> None:
    """Append the distinct rows of ``df`` that are not already in the table. Safe with concurrent writers.

    Only the partitions that the rows belong to are scanned. ``df`` is evaluated several times.
    """

    def insert() -> None:
        existing = table.read_partitions_of(df, df.schema)
        table.append_new(
            except_distinct(
                df,
                bloom_prefilter_by_keys(existing, df) if table.exists() else existing,
            )
        )

    retry_on_conflict(insert)


def upsert_latest_observations(
    report: PublishedTable, latest: DataFrame, label: str | None = None
) -> None:
    """Upsert each entity's latest observation into the report. An entity's timestamp never decreases.

    Without a ``label`` the report keeps its current one, which records how much of the fact table it covers.
    """

    def merge() -> None:
        combined = report.read_or_empty(latest.schema).unionByName(latest)
        report.replace(
            deduplicate_by_rank(combined, ["entity_code"], F.col("latest_observed_at")),
            label or report.last_label(),
        )

    retry_on_conflict(merge)


def upsert_report_log(log: PublishedTable, report: DataFrame, label: str = "") -> None:
    """Upsert a per-series report into the log, replacing earlier rows for the same series and ``summary_date``."""
    report = materialize(report, "report") if log.exists() else report
    log.upsert(report, report.select(*SERIES_KEY, "summary_date"), label)


def update_daily_averages(
    averages: PublishedTable,
    facts: DataFrame,
    new_facts: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """Incrementally update the stored observed averages, recomputing only the days affected by ``new_facts``.

    Returns:
        The full stored table, with ``change_kind`` set to ``inserted``, ``updated`` or ``unchanged``.
    """

    def prepare_midday_readings(df: DataFrame) -> DataFrame:
        readings = crowds.filter_midday_readings(
            df.select(WAIT_FACTS_SCHEMA.names), profiles
        )
        return readings.withColumn("id_park_day_id", F.col("park_date"))

    incoming = prepare_midday_readings(new_facts)
    affected_days = materialize(
        incoming.select(ENTITY_DAY_KEY).distinct(), "touched-days"
    )
    # Filter on the raw timestamp's date prefix to discard most of the fact table before parsing.
    day = F.col("id_park_day_id")
    date_range = dates_between(
        F.date_sub(day, ZONE_MARGIN_DAYS), F.date_add(day, ZONE_MARGIN_DAYS)
    )
    date_prefixes = affected_days.select(
        F.explode(date_range.cast("array<string>")).alias("written_date")
    ).distinct()
    dated_facts = facts.withColumn("written_date", F.substring("observed_at", 1, 10))
    existing = prepare_midday_readings(
        join_dimension(dated_facts, date_prefixes, "written_date", "left_semi")
    )
    readings = join_dimension(
        existing, affected_days, ENTITY_DAY_KEY, "left_semi"
    ).unionByName(incoming)
    recomputed = crowds.observed_daily_averages(deduplicate_readings(readings))

    metrics = F.struct("n_obs", MIDDAY_AVERAGE_COLUMN)
    before = averages.read_or_empty(recomputed.schema).select(
        *ENTITY_DAY_KEY, metrics.alias("before")
    )
    change_kind = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") != metrics, "updated")
        .otherwise("unchanged")
    )
    after = averages.upsert(recomputed, affected_days).read()
    return (
        after.join(before, ENTITY_DAY_KEY, "left")
        .withColumn("change_kind", change_kind)
        .drop("before")
    )
