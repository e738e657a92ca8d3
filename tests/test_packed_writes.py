"""Tests that future slots reach the write task as one packed row per day and are stored as regular rows."""

import datetime as dt
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from queuecast.operators.packing import pack, unpack
from queuecast.sources import packed_files, published
from queuecast.sources.layout import TableLayout
from queuecast.sources.published import PublishedTable
from tests.support import collect_sorted_tuples


def get_parquet_writers(df) -> set[str]:
    return {pq.read_metadata(file).created_by.split()[0] for file in df.inputFiles()}


@pytest.mark.parametrize("is_mounted", [True, False])
def test_packed_and_unpacked_rows_are_written_sorted_on_any_file_system(
    spark, tmp_path, monkeypatch, is_mounted
):
    monkeypatch.setattr(published, "is_mounted", lambda _: is_mounted)
    monkeypatch.setattr(packed_files, "ROWS_PER_GROUP", 3)
    days_df = spark.createDataFrame(
        [("A", 9, "x"), ("A", 4, None), ("B", 9, "y")],
        "code string, last int, note string",
    )
    unpacked_df = spark.createDataFrame(
        [("A", 5, 1), ("C", None, None)], "code string, n int, wait int"
    )
    packed_df = pack(
        days_df,
        n=F.sequence("last", F.col("last") - 2),
        wait=F.array(F.lit(7), F.lit(None), "last"),
    )
    combined_df = unpacked_df.unionByName(
        packed_df.drop("last"), allowMissingColumns=True
    ).coalesce(1)
    table = PublishedTable(
        spark,
        str(tmp_path / "a table"),
        TableLayout(bucket_of="code", order_by=["code", "-n"]),
    )
    stored_df = table.replace(combined_df, clustered=True).read()
    (file,) = tmp_path.glob("a table/*/*/part-*")
    assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(
        unpack(combined_df)
    )
    assert pq.ParquetFile(file).read().to_pydict() == {
        "code": list("AAAAAAABBBC"),
        "n": [9, 8, 7, 5, 4, 3, 2, 9, 8, 7, None],
        "wait": [7, None, 9, 1, 7, None, 4, 7, None, 9, None],
        "note": [*"xxx", None, None, None, None, *"yyy", None],
    }
    assert collect_sorted_tuples(stored_df.filter("code = 'B' AND n < 9"), "n") == [
        (7,),
        (8,),
    ]
