"""Tests that streaming output matches the batch result across micro-batches, a restart and a batch replay."""

from functools import partial

import pytest

from queuecast.operators.entities import latest_observations
from queuecast.queries.definitions import SQL_FOLDER, load_definitions
from queuecast.streaming import live
from tests.small_world import write_table
from tests.support import assert_same_rows, day, instant, collect_sorted_tuples, run_sql

SQL_DEFINITIONS = load_definitions(SQL_FOLDER)


def assert_matches_sql_definition(df, definition_name, dataset):
    expected = run_sql(SQL_DEFINITIONS[definition_name], dataset.folder)
    common_cols = [column for column in expected.column_names if column in df.columns]
    assert_same_rows(df.select(common_cols).toArrow(), expected.select(common_cols))


def test_single_row_batch_rewrites_only_affected_slot_partition(world, warehouse):
    job = live.build_slot_averages_job(
        world.facts.filter("observed_at LIKE '2025-1%'"), world.profiles, warehouse
    )
    job.write_batch(job.rows)
    files_before = set(warehouse["live_slots"].read().inputFiles())
    job.write_batch(job.rows.filter("observed_wait_time = 1500"))
    files_after = set(warehouse["live_slots"].read().inputFiles())
    assert len(files_before - files_after) == len(files_after - files_before) == 1
    assert any("table_period=202510" in path for path in files_before & files_after)


def test_single_day_batch_does_not_rewrite_older_episode_partitions(world, warehouse):
    job = live.sellout_episodes(world.facts, world.profiles, warehouse)
    episodes_table = warehouse["sellout_episodes"]
    job.write_batch(job.rows)
    before_df = episodes_table.read()
    job.write_batch(job.rows.filter("utc_date = '2025-11-10'"))
    assert collect_sorted_tuples(episodes_table.read()) == collect_sorted_tuples(
        before_df
    )
    (rewritten_file,) = set(before_df.inputFiles()) - set(
        episodes_table.read().inputFiles()
    )
    assert "table_period=202511" in rewritten_file and len(before_df.inputFiles()) > 5
