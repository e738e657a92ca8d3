"""Tests that jobs compact the tables they append to without changing results. All readings and hours are synthetic."""

import itertools
import math
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from queuecast.operators.observations import clean_observations
from queuecast.plans import warehouse as warehouses
from queuecast.plans.hours_revisions import record_hours_revisions, with_hours_revisions
from queuecast.schemas import PARK_HOURS
from queuecast.sources.compaction import select_small_folders
from queuecast.sources.filesystem import Folder
from queuecast.sources.published import ConcurrentWriteError, PublishedTable
from tests.small_world import write_table
from tests.support import day, collect_sorted_tuples, unreadable


@pytest.fixture
def eager(monkeypatch):
    monkeypatch.setattr(warehouses, "SMALL_WRITES", 3)


def format_partition_path(version, period=202511):
    return f"table_version={version:09d}/table_period={period}"


def count_period_folders(table, period=""):
    return len(
        {Path(path).parent for path in table.read().inputFiles() if period in path}
    )


@pytest.mark.parametrize("largest", [1, 1000])
def test_folder_count_and_write_amplification_grow_logarithmically(largest):
    rng = random.Random(1)
    versions = itertools.count(1)
    sizes = {}
    bytes_written = bytes_rewritten = max_folders = 0
    for _ in range(5000):
        sizes[format_partition_path(next(versions))] = size = rng.randint(1, largest)
        bytes_written += size
        if to_compact := select_small_folders(list(sizes), 8, sizes.get):
            sizes[format_partition_path(next(versions))] = size = sum(
                map(sizes.pop, to_compact)
            )
            bytes_rewritten += size
        max_folders = max(max_folders, len(sizes))
    assert sum(sizes.values()) == bytes_written
    assert max_folders < 8 + math.log2(
        bytes_written
    ) and bytes_rewritten < bytes_written * math.log2(5000)


def test_skips_size_lookup_for_open_and_cold_periods():
    cold_paths = [format_partition_path(version, 202401) for version in (1, 2, 3)]
    open_paths = [format_partition_path(version, 20251199) for version in (4, 5, 6)]
    recent_paths = [
        f"{format_partition_path(version)}/table_bucket={bucket}"
        for version in (4, 5, 6)
        for bucket in (2, 3)
    ]
    sizes = {format_partition_path(version): 10 for version in (4, 5, 6)}
    assert (
        sorted(
            select_small_folders(
                [*cold_paths, *open_paths, *recent_paths], 3, sizes.pop
            )
        )
        == recent_paths
        and not sizes
    )


def test_compacts_small_writes_without_reading_large_files(spark, warehouse, eager):
    table = warehouse["numbers"].replace(
        spark.range(20_000).select(F.xxhash64("id").alias("id"))
    )
    for i in range(3):
        table.append(spark.range(i, i + 1, numPartitions=1), f"batch{i}")
    rows_before = collect_sorted_tuples(table.read_versioned())
    with unreadable(warehouse.path, "numbers/*=000000001"):
        warehouse.keep_compact("numbers", "absent")
    assert (
        collect_sorted_tuples(table.read_versioned()) == rows_before
        and len(table.read_since(1).inputFiles()) == 1
    )
    assert (
        table.version(),
        table.last_label(),
        collect_sorted_tuples(table.read_since(3)),
    ) == (4, "batch2", [(2,)])


def test_compaction_write_conflict_is_logged_without_failing_job(
    spark, warehouse, monkeypatch, caplog
):
    def raise_write_conflict(*_):
        raise ConcurrentWriteError("overtaken")

    warehouse["numbers"].replace(spark.range(1))
    monkeypatch.setattr(PublishedTable, "compact_small_writes", raise_write_conflict)
    warehouse.keep_compact("numbers")
    assert "overtaken" in caplog.text


def test_latest_commit_lookup_uses_logarithmic_existence_checks(warehouse, monkeypatch):
    original_exists, exists_calls = Folder.exists, []
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda folder, name: exists_calls.append(name) or original_exists(folder, name),
    )
    table = warehouse["numbers"]
    assert table.version() == 0
    for commit_number in range(1, 70):
        Path(
            warehouse.path,
            f"numbers/_commits/{commit_number:09d}/{2 * commit_number:09d}-",
        ).mkdir(parents=True)
        exists_calls.clear()
        assert (
            table.version() == 2 * commit_number
            and len(exists_calls) <= 2 * commit_number.bit_length()
        )


def test_latest_hours_revision_applies_after_compaction(world, warehouse, eager):
    for closing_hour in (23, 19, 22, 20, 21):
        opening = "2025-11-10T09:00:00-05:00"
        closing = f"2025-11-10T{closing_hour}:00:00-05:00"
        row = (1, day("2025-11-10"), "AA", opening, opening, closing, closing, 0, 0)
        record_hours_revisions(
            world.spark.createDataFrame([row], PARK_HOURS), "desk", warehouse
        )
    hours_df = with_hours_revisions(world, warehouse).published_hours.filter(
        "park_code = 'AA' AND park_date = '2025-11-10'"
    )
    assert (
        collect_sorted_tuples(hours_df, "closing_hour") == [(21.0,)]
        and count_period_folders(warehouse["hours_revisions"]) <= 2
    )
