"""Tests for loading CSV feeds from an on-disk landing folder and exporting CSV files. All data is synthetic."""

import csv
import io
import random
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest

from queuecast.plans import dimensions
from queuecast.plans.inputs import Inputs
from queuecast.sources import exports
from queuecast.sources.files import write_text_files
from queuecast.sources.workspace import materialize
from tests.small_world import generate_test_dataset
from tests.support import day, write_files, collect_sorted_tuples


@pytest.fixture
def landing(tmp_path) -> str:
    return write_files(
        tmp_path / "landing",
        {path: text for path, _, text in generate_test_dataset()["feed_files"]},
    )


def test_load_hours_folder_requires_csv_files_and_reports_incomplete_files(
    landing, tmp_path, warehouse
):
    hours_df = dimensions.load_hours_folder(landing, warehouse)
    assert collect_sorted_tuples(hours_df, "line_no", "park_date") == [
        (1, day("2026-01-05")),
        (3, day("2026-01-05")),
    ]
    assert collect_sorted_tuples(
        warehouse["refused_hours_files"].read(), "file_path"
    ) == [("park_hours/bb.csv",)]
    for folder in (
        str(tmp_path / "absent"),
        write_files(tmp_path / "other", {"park_hours/notes.txt": "none yet"}),
    ):
        with pytest.raises(FileNotFoundError):
            dimensions.load_hours_folder(folder, warehouse)


def test_missing_entities_and_hours_fall_back_to_landing_folder(
    world, landing, warehouse
):
    parks_only_inputs = Inputs(
        world.spark, warehouse.path, world.clock, {"parks": world.parks}
    )
    write_files(
        Path(landing),
        {"entities/current_zoo_entities.csv": "code,name\naa1,Listed again\n"},
    )
    inputs = dimensions.with_landed_tables(parks_only_inputs, landing, warehouse)
    assert collect_sorted_tuples(inputs.profiles, "entity_code", "entity_name") == [
        ("AA1", " Loop, the "),
        ("BB1", None),
    ]
    assert collect_sorted_tuples(
        inputs.published_hours, "park_date", "opening_hour", "hours_open"
    ) == [(day("2026-01-05"), 9, 12)]


def test_export_writes_time_ordered_monthly_files_and_overwrites_on_rerun(
    world, warehouse
):
    forecasts_df = world.table("stored_forecasts")
    folder = warehouse.folder("site")
    exports.export_standby(forecasts_df, world.profiles, folder)
    exports.export_standby(
        forecasts_df.filter("id_park_day_id <= '2025-11-01'"), world.profiles, folder
    )

    files = sorted(Path(warehouse.path, "site").iterdir())
    assert [file.name for file in files] == [
        "forecast_aa1_10_2025.csv",
        "forecast_aa1_11_2025.csv",
    ]
    header, *rows = csv.reader(files[1].read_text().splitlines())
    assert header == [
        "date",
        "entity_code",
        "posted_time",
        "actual_time",
        "status_code",
        "forecast_at",
    ]
    assert {(row[0], row[4]) for row in rows} == {("2025-11-01", "")}
    timestamps = [row[-1] for row in rows]
    assert timestamps.index("2025-11-02T01:45:00-04:00") + 1 == timestamps.index(
        "2025-11-02T01:00:00-05:00"
    )


def test_write_text_files_rejects_path_traversal(spark, warehouse):
    chunks_df = spark.createDataFrame(
        [("../outside.csv", 0, "x")], "file_path string, position int, text string"
    )
    with pytest.raises(Exception, match="leads out of"):
        write_text_files(chunks_df, warehouse.folder("site"))
