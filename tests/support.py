"""Shared test helpers."""

from __future__ import annotations

import contextlib
import datetime as dt
import os
from collections.abc import Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from queuecast.schemas import INPUT_SCHEMAS
from queuecast.session import build_session


def start_session() -> SparkSession:
    """Start a local session whose time zone observes DST and matches no park, to expose any dependence on it."""
    test_conf = {
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", test_conf)


def data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.001``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def instant(text: str) -> dt.datetime:
    """Parse an ISO 8601 timestamp with a UTC offset."""
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    """Parse an ISO 8601 date."""
    return dt.date.fromisoformat(text)


def write_files(folder: Path, contents_by_path: dict[str, str]) -> str:
    """Write text files at the given paths relative to ``folder``."""
    for relative_path, text in contents_by_path.items():
        (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (folder / relative_path).write_bytes(text.encode())
    return str(folder)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first. Unlike with ``collect``, timestamps stay timezone-aware."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextlib.contextmanager
def unreadable(folder: str | Path, *patterns: str) -> Iterator[None]:
    """Temporarily corrupt the data files in matching subfolders so that any job that reads them fails."""
    matches = [list(Path(folder).glob(f"{pattern}/**/part-*")) for pattern in patterns]
    assert all(matches), f"no files for some of {patterns}"
    original_contents = {file: file.read_bytes() for files in matches for file in files}
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def run_sql(sql: str, folder: str, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``folder``. Keyword arguments add or override tables by name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS.keys() - tables.keys():
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~(
                is_equal
                & pc.equal(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        )
        first_mismatch = mismatches[:1]
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows, first in\n"
            f"{actual.take(first_mismatch).to_pylist()} instead of\n{expected.take(first_mismatch).to_pylist()}"
        )


def assert_matches_sql(actual: pa.Table, sql: str, folder: str) -> None:
    """Assert that a result matches the output of its reference SQL query."""
    assert_same_rows(actual, run_sql(sql, folder))
