"""Tests for published tables, input tables and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from queuecast.plans.inputs import Inputs
from queuecast.plans.state import insert_new_rows
from queuecast.queries import DEFAULT_CLOCK
from queuecast.sources import layout
from queuecast.sources.filesystem import Folder
from queuecast.sources.layout import TableLayout
from queuecast.sources.published import ConcurrentWriteError, PublishedTable
from queuecast.sources.tables import MissingColumnsError
from queuecast.sources.workspace import CHECKPOINT_DIR_KEY, new_scratch_path
from tests.support import collect_sorted_tuples, unreadable


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "key string, value int")


@pytest.fixture
def table(spark, tmp_path):
    return PublishedTable(
        spark,
        str(tmp_path / "a table"),
        TableLayout(bucket_of="key", order_by=["key", "-value"]),
    )


@pytest.fixture
def overtaken(monkeypatch):
    def run_after_each_write(concurrent_job):
        """Let a concurrent job commit after each file write. Return the list that records the intercepted paths."""
        original_save, paths = DataFrameWriter.save, []

        def save_then_run_concurrent_job(writer, path, **options):
            original_save(writer, path, **options)
            paths.append(path)
            with monkeypatch.context() as patch:
                patch.setattr(DataFrameWriter, "save", original_save)
                concurrent_job(len(paths))

        monkeypatch.setattr(DataFrameWriter, "save", save_then_run_concurrent_job)
        return paths

    return run_after_each_write


def get_partition_folders(df):
    return {
        "/".join(path.split("table_version=")[1].split("/")[1:-1])
        for path in df.inputFiles()
    }


def test_missing_table_is_empty_for_read_or_empty_and_raises_on_read(table, rows):
    assert table.read_or_empty(rows().schema).isEmpty()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_edge_case_keys_and_empty_tables_round_trip(table, rows):
    edge_cases = [("", 1), ("007", 2), ("a/b=c*", 3), ("x ", None)]
    assert (
        collect_sorted_tuples(
            table.replace(rows(*edge_cases))
            .upsert(rows(edge_cases[1]), rows(edge_cases[1]).select("key"))
            .read()
        )
        == edge_cases
    )
    assert table.replace(rows()).read().dtypes == [("key", "string"), ("value", "int")]


def test_failed_write_preserves_previous_version(table, rows):
    table.replace(rows(("a", 1)), "first")
    with pytest.raises(PySparkException):
        table.replace(
            rows(("b", 2)).withColumn("value", F.raise_error(F.col("key")).cast("int")),
            "second",
        )
    uncommitted_path = f"{table.folder.uri}/table_version=000000009"
    rows(("c", 3)).write.partitionBy("key").parquet(uncommitted_path)

    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    assert (table.has("first"), table.has("second")) == (True, False)
    assert collect_sorted_tuples(table.append(rows(("d", 4))).read()) == [
        ("a", 1),
        ("d", 4),
    ]


def test_write_is_rejected_when_concurrent_writer_commits_first(
    table, rows, monkeypatch
):
    original_save = DataFrameWriter.save

    def save_with_concurrent_append(*args, **options):
        monkeypatch.undo()
        original_save(*args, **options)
        table.append(rows(("a", 1)))

    monkeypatch.setattr(DataFrameWriter, "save", save_with_concurrent_append)
    with pytest.raises(RuntimeError, match="another job"):
        table.append(rows(("b", 2)))
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_write_from_stale_snapshot_is_rejected_and_can_be_retried(spark, table, rows):
    other_writer = PublishedTable(spark, table.folder.uri, table.layout)
    table.replace(rows(("a", 1)))
    doubled_df = table.read().withColumn("value", F.col("value") * 2)
    extended_df = other_writer.read().union(rows(("b", 5)))
    other_writer.replace(extended_df)
    with pytest.raises(ConcurrentWriteError):
        table.replace(doubled_df)
    assert collect_sorted_tuples(
        table.replace(table.read().withColumn("value", F.col("value") * 2)).read()
    ) == [("a", 2), ("b", 10)]


def test_only_one_racing_claim_succeeds(spark, tmp_path, monkeypatch):
    original_exists = Folder.exists
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda folder, name: name != "claims/1" and original_exists(folder, name),
    )
    assert [Folder(spark, str(tmp_path)).claim("claims/1", name) for name in "abc"] == [
        True,
        False,
        False,
    ]


def test_conflicting_insert_retries_against_latest_version(
    spark, table, rows, monkeypatch
):
    original_save = DataFrameWriter.save
    other_writer = PublishedTable(spark, table.folder.uri, table.layout)

    def save_with_concurrent_insert(*args, **options):
        monkeypatch.undo()
        original_save(*args, **options)
        insert_new_rows(other_writer, rows(("a", 1), ("b", 2)))

    monkeypatch.setattr(DataFrameWriter, "save", save_with_concurrent_insert)
    insert_new_rows(table, rows(("b", 2), ("c", 3)))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2), ("c", 3)]


@pytest.mark.parametrize(
    "arranged",
    [TableLayout(), TableLayout(dated_by="key", bucket_of="key")],
    ids=["flat", "partitioned"],
)
def test_streaming_writer_does_not_starve_non_conflicting_insert(
    spark, tmp_path, rows, overtaken, arranged
):
    table, stream_writer = (
        PublishedTable(spark, str(tmp_path), arranged) for _ in range(2)
    )
    table.replace(rows(("2025-01-01", 0)))
    write_paths = overtaken(
        lambda n: insert_new_rows(stream_writer, rows(("2025-02-01", n)))
    )
    insert_new_rows(table, rows(("2025-01-01", 0), ("2025-02-01", None), (None, 7)))
    assert len(write_paths) == 1 and table.version() == 4
    expected = [
        (None, 7, 4),
        ("2025-01-01", 0, 1),
        ("2025-02-01", None, 4),
        ("2025-02-01", 1, 3),
    ]
    assert collect_sorted_tuples(table.read_versioned()) == expected


@pytest.mark.parametrize(
    "rival_write",
    [
        PublishedTable.append,
        PublishedTable.replace,
        lambda writer, df: writer.append(df).compact(),
    ],
    ids=["appended", "replaced", "compacted"],
)
def test_insert_does_not_duplicate_concurrently_written_row(
    spark, table, rows, overtaken, rival_write
):
    other_writer = PublishedTable(spark, table.folder.uri, table.layout)
    table.replace(rows())
    overtaken(lambda n: n == 1 and rival_write(other_writer, rows(("b", None))))
    insert_new_rows(table, rows(("b", None), ("c", 3)))
    assert collect_sorted_tuples(table.read()) == [("b", None), ("c", 3)]


def test_upsert_append_and_delete_apply_per_key(table, rows):
    snapshot_df = table.replace(rows(("a", 1), ("b", 1), ("c", 1))).read()
    table.append(rows(("a", 2), ("b", 2)))
    table.upsert(rows(("a", 3)), rows(("a", None), ("c", None)).select("key"))
    table.append(rows(("a", 4)))
    assert collect_sorted_tuples(table.read()) == [
        ("a", 3),
        ("a", 4),
        ("b", 1),
        ("b", 2),
    ]
    assert collect_sorted_tuples(snapshot_df) == [("a", 1), ("b", 1), ("c", 1)]


def test_compaction_preserves_table_and_row_versions(table, rows):
    table.replace(rows(("a", 1))).append(rows(("b", 2)), "second").compact().compact()
    assert (table.version(), table.base_version(), table.last_label()) == (
        2,
        1,
        "second",
    )
    assert len(table.read().inputFiles()) == 1 and table.read_since(2).isEmpty()
    table.append(rows(("c", 3)))
    assert collect_sorted_tuples(table.read_versioned()) == [
        ("a", 1, 1),
        ("b", 2, 2),
        ("c", 3, 5),
    ]
    assert collect_sorted_tuples(table.read_since(1)) == [("b", 2), ("c", 3)]


def test_compaction_skips_unfragmented_months_and_open_partitions(
    spark, tmp_path, rows
):
    table = PublishedTable(spark, str(tmp_path), TableLayout(dated_by="key"))
    open_rows_layout = TableLayout(dated_by="key", is_open=F.col("value") < 0)
    table.replace(
        rows(("2025-01-01", 1), ("2025-02-01", 1), ("2025-02-09", -1)),
        layout=open_rows_layout,
    )
    rows_before = collect_sorted_tuples(
        table.append(
            rows(("2025-02-02", 2), ("2025-02-09", -2)), layout=open_rows_layout
        ).read_versioned()
    )
    with unreadable(tmp_path, "*/table_period=202501", "*/table_period=20250299"):
        table.compact(min_writes=2)
    with unreadable(tmp_path, "*"):
        table.compact(min_writes=2)
    assert (
        collect_sorted_tuples(table.read_versioned()) == rows_before
        and len(table.read().inputFiles()) == 4
    )
    assert collect_sorted_tuples(table.read_since(0, up_to=1)) == [
        row[:2] for row in rows_before if row[2] == 1
    ]


def test_streaming_writer_does_not_starve_compaction(spark, table, rows, overtaken):
    stream_writer = PublishedTable(spark, table.folder.uri, table.layout)
    table.replace(rows(("a", 1))).append(rows(("b", 2)))
    write_paths = overtaken(lambda n: stream_writer.append(rows(("c", n)), "batch"))
    table.compact()
    assert (
        len(write_paths),
        table.version(),
        table.last_label(),
        len(table.read().inputFiles()),
    ) == (1, 4, "batch", 2)
    assert collect_sorted_tuples(table.read_versioned()) == [
        ("a", 1, 1),
        ("b", 2, 2),
        ("c", 1, 4),
    ]


def test_compaction_does_not_restore_concurrently_replaced_rows(
    spark, table, rows, overtaken
):
    other_writer = PublishedTable(spark, table.folder.uri, table.layout)
    table.replace(rows(("a", 1))).append(rows(("b", 2)))
    overtaken(
        lambda n: n == 1
        and other_writer.upsert(rows(("a", 5)), rows(("a", 5)).select("key"))
    )
    assert collect_sorted_tuples(table.compact().read()) == [("a", 5), ("b", 2)]


def test_upsert_rewrites_only_partitions_with_matching_rows(spark, tmp_path, rows):
    table = PublishedTable(spark, str(tmp_path), TableLayout(dated_by="key"))
    table.replace(
        rows(
            ("2025-01-01", 1),
            ("2025-02-01", 1),
            ("2025-02-02", 1),
            ("2025-03-02", 1),
            (None, 1),
        )
    )
    updates_df = rows(("2025-02-02", 2), ("2025-03-01", 2))
    with unreadable(tmp_path, "*/table_period=202501", "*/table_period=0"):
        table.upsert(updates_df, updates_df.select("key"))
    assert collect_sorted_tuples(table.read_versioned()) == [
        (None, 1, 1),
        ("2025-01-01", 1, 1),
        ("2025-02-01", 1, 2),
        ("2025-02-02", 2, 2),
        ("2025-03-01", 2, 2),
        ("2025-03-02", 1, 1),
    ]


def test_bucket_count_scales_up_to_max_and_key_lookup_reads_one_bucket_per_write(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "MAX_BUCKETS", 16)
    table = PublishedTable(
        spark,
        str(tmp_path),
        TableLayout(bucket_of="key", rows_per_bucket=100, order_by=["key"]),
    )
    for version, (n_keys, n_buckets) in enumerate([(50, 1), (350, 4), (20_000, 16)]):
        table.append(spark.range(n_keys).selectExpr("string(id) AS key"))
        assert len(get_partition_folders(table.read_since(version))) == n_buckets
    pruned_df = table.read_partitions_of(
        spark.range(7, 8).selectExpr("string(id) AS key")
    )
    assert len(pruned_df.inputFiles()) == pruned_df.filter("key = '7'").count() == 3


def test_high_volume_days_are_partitioned_by_day_and_others_by_month(spark, tmp_path):
    daily_layout = TableLayout(
        dated_by="date", busy_day_rows=100, bucket_of="id", rows_per_bucket=150
    )
    df = spark.range(240).selectExpr(
        "id", "DATE '2025-11-11' - int(greatest(id - 199, 0)) AS date"
    )
    table = PublishedTable(spark, str(tmp_path), daily_layout).replace(df)
    assert {
        name.replace("table_", "") for name in get_partition_folders(table.read())
    } == {
        "period=202510/bucket=1",
        "period=202511/bucket=1",
        "period=20251111/bucket=2",
        "period=20251111/bucket=3",
    }
    for lookup_df in (df.filter("id = 5"), df.filter("id = 205")):
        assert (
            set(collect_sorted_tuples(lookup_df))
            < set(collect_sorted_tuples(table.read_partitions_of(lookup_df)))
            < set(collect_sorted_tuples(df))
        )


def test_rows_within_files_follow_declared_sort_order(table, rows, tmp_path):
    table.replace(rows(("a", 2), ("a", 3), ("a", 1)))
    (file,) = tmp_path.rglob("part-*.parquet")
    assert pq.ParquetFile(file).read()["value"].to_pylist() == [3, 2, 1]


def test_csv_inputs_accept_any_column_order_and_case(spark, tmp_path):
    inputs = Inputs(spark, str(tmp_path), DEFAULT_CLOCK)
    assert ("TDL", "tdr", "Asia/Tokyo") in collect_sorted_tuples(inputs.parks)
    Path(tmp_path, "parks.csv").write_text(
        "TIME_ZONE,note,park_code,property_code\nAsia/Tokyo,x,AA,\n"
    )
    assert collect_sorted_tuples(inputs.table("parks")) == [("AA", None, "Asia/Tokyo")]


def test_missing_input_or_column_raises_but_missing_state_is_empty(
    spark, tmp_path, rows
):
    inputs = Inputs(spark, str(tmp_path), DEFAULT_CLOCK)
    assert inputs.state("stored_calendar").isEmpty()
    with pytest.raises(FileNotFoundError, match="wait_facts"):
        inputs.table("wait_facts")
    rows(("a", 1)).toDF("entity_code", "wait_time_minutes").write.parquet(
        str(tmp_path / "wait_facts.parquet")
    )
    with pytest.raises(MissingColumnsError, match="observed_at, wait_time_type"):
        inputs.table("wait_facts")


def test_cluster_requires_shared_checkpoint_directory():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn", applicationId="1", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert new_scratch_path(
        make_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(make_cluster_session({}), "x")
