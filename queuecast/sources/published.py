"""Versioned tables stored as plain Spark output directories, with atomic commits.

Every write goes to a new ``table_version=N`` directory. It becomes visible when its commit marker appears in
``_commits``, recording the table's schema and the directories in the new snapshot. A failed job therefore
leaves the previous snapshot readable, a job can overwrite the table it is reading, and no files are
ever deleted.

Writes use optimistic concurrency control: commits are numbered sequentially, and a write claims the number
after that of the snapshot it started from. On any file system with atomic directory renames, one of two
concurrent writes is therefore rejected. Inserts and compactions are rejected only if their data actually
conflicts, so a frequently committing stream cannot starve a long-running one.
"""

from __future__ import annotations

import bisect
import json
import logging
import random
import time
import uuid
from collections.abc import Callable
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from queuecast.operators.distribution import join_dimension, prefilter_by_keys
from queuecast.operators.packing import select_first_packed_rows, packed_columns, unpack
from queuecast.sources.compaction import select_fragmented_folders, select_small_folders
from queuecast.sources.filesystem import Folder, escape_glob
from queuecast.sources.layout import TableLayout, parse_partition_values
from queuecast.sources.packed_files import is_mounted, write_packs
from queuecast.sources.parquet import (
    PARQUET_OPTIONS,
    instants_as_integers,
    disable_model_statistics_options,
)
from queuecast.sources.tables import OFFSET_TIMESTAMP_FORMAT, empty_table

VERSION = "table_version"
COMMIT_ATTEMPTS, FIRST_PAUSE_SECONDS = 8, 0.25

# Column in compacted files that records the version that originally wrote each row.
_ROW_VERSION = "table_row_version"
_DIGITS = 9
_FORMAT_OPTIONS = {
    "parquet": PARQUET_OPTIONS,
    "csv": {
        "header": "true",
        "escape": '"',
        "timestampFormat": OFFSET_TIMESTAMP_FORMAT,
    },
}

Result = TypeVar("Result")

logger = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits first. The rejected write is not visible, so it is safe to retry."""


def retry_on_conflict(operation: Callable[[], Result]) -> Result:
    """Run a read-modify-write operation, retrying commit conflicts with exponential backoff and jitter."""
    for attempt in range(COMMIT_ATTEMPTS - 1):
        try:
            return operation()
        except ConcurrentWriteError as error:
            logger.info("%s; trying again", error)
            time.sleep(random.uniform(0, FIRST_PAUSE_SECONDS * 2**attempt))
    return operation()


class _TableSnapshot(NamedTuple):
    """Table state as of commit ``number``. ``base`` is the version of the last full overwrite."""

    number: int
    schema: StructType
    folders: list[str]
    base: int = 0

    def without(self, folders: list[str]) -> _TableSnapshot:
        return self._replace(folders=sorted(set(self.folders) - set(folders)))

    def extended(
        self, schema: StructType, version: int, folders: list[str]
    ) -> _TableSnapshot:
        merged_schema = StructType(
            [
                *schema,
                *(field for field in self.schema if field.name not in schema.names),
            ]
        )
        return _TableSnapshot(
            self.number, merged_schema, [*self.folders, *folders], self.base or version
        )


class TableSplit(NamedTuple):
    """A table split into all ``rows`` of the selected partitions and a snapshot of the ``rest``."""

    rows: DataFrame
    rest: _TableSnapshot


class PublishedTable:
    """A versioned table stored in a directory.

    Write methods return the table, so ``table.replace(df).read()`` reads back the persisted data.
    A write's ``label`` is committed with it, so a restarted job can call :meth:`has` to check whether it completed.
    A write is based on the snapshot this instance last read, or else on the latest snapshot when the write starts.

    If partitioning depends on data size, a write first counts its rows, unless it is given a ``layout`` that is already
    sized for them. ``clustered`` input is written without a shuffle. Packed rows are stored unpacked,
    and a pack must not span two partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout | None = None
    ):
        self.spark = spark
        self.layout = layout or TableLayout()
        self.folder = Folder(spark, path)
        self._last_read: _TableSnapshot | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._latest_commit() > 0

    def version(self) -> int:
        """Return the version of the latest committed write, or 0 if there is none."""
        return self._version_of(self._latest_commit())

    def base_version(self) -> int:
        """Return the version of the last full overwrite. Data derived from earlier versions is stale."""
        return self._current_state().base

    def last_label(self, prefix: str = "") -> str:
        """Return the latest commit's label, or the latest label starting with ``prefix``; empty if there is none."""
        marker = (
            self._marker_labelled(f"{escape_glob(prefix)}*")
            if prefix
            else self._latest_marker()
        )
        return marker.partition("-")[2]

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(self._marker_labelled(escape_glob(label)))

    def read(self) -> DataFrame:
        """Read the current snapshot, which later writes do not affect. Raises if the table does not exist."""
        return self.read_versioned().drop(VERSION)

    def read_versioned(
        self, since_version: int = 0, up_to: int | None = None
    ) -> DataFrame:
        """Read the current rows written after ``since_version``, including their ``table_version``.

        For exactly-once incremental reads, pass the version that will be checkpointed as ``up_to``.
        """
        snapshot = self._state_to_read()
        if since_version and since_version >= self._version_of(snapshot.number):
            # Any later directories come from compactions, which add no new rows.
            snapshot = snapshot._replace(folders=[])
        df = self._written_since(snapshot, since_version)
        return df if up_to is None else df.filter(F.col(VERSION) <= up_to)

    def read_since(self, version: int, up_to: int | None = None) -> DataFrame:
        """Read the current rows written after ``version``, without scanning earlier directories."""
        return self.read_versioned(version, up_to).drop(VERSION)

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame if the table does not exist yet."""
        snapshot = self._state_to_read(schema)
        return self._rows(snapshot, snapshot.folders)

    def read_partitions_of(
        self, df: DataFrame, default_schema: StructType | None = None
    ) -> DataFrame:
        """Read only the partitions that may contain the dates and entities in ``df``. May return additional rows."""
        snapshot = self._state_to_read(default_schema)
        return self._rows(snapshot, self._folders_for(snapshot, df))

    def part_holding(
        self,
        scope: DataFrame,
        default_schema: StructType | None = None,
        expected_label: str | None = None,
    ) -> TableSplit:
        """Split off the partitions that contain a row matching ``scope`` on all of its columns.

        Non-idempotent updates should pass ``expected_label``; they are rejected if the latest commit's label differs.
        """
        snapshot = self._state_to_read(default_schema)
        partition_cols = [VERSION, *self.layout.derived_columns]
        if expected_label is not None and self.last_label() != expected_label:
            raise ConcurrentWriteError(
                f"another job has updated {self.folder.uri} meanwhile"
            )
        if folders := self._folders_for(snapshot, scope):
            key_partitions_df = (
                self._scan(snapshot, folders)
                .select(*scope.columns, *partition_cols)
                .distinct()
            )
            matched_partitions = set(
                join_dimension(key_partitions_df, scope, scope.columns, "left_semi")
                .select(partition_cols)
                .distinct()
                .collect()
            )
            folders = [
                folder
                for folder in folders
                if tuple(parse_partition_values(folder).values()) in matched_partitions
            ]
        return TableSplit(self._rows(snapshot, folders), snapshot.without(folders))

    def replace(
        self,
        df: DataFrame,
        label: str = "",
        clustered: bool = False,
        layout: TableLayout | None = None,
    ) -> PublishedTable:
        """Overwrite the whole table with ``df``."""
        return self._add(
            _TableSnapshot(self._starting_state().number, StructType(), []),
            df,
            label,
            clustered,
            layout,
        )

    def append(
        self,
        df: DataFrame,
        label: str = "",
        clustered: bool = False,
        layout: TableLayout | None = None,
    ) -> PublishedTable:
        """Append ``df`` without rewriting existing data. Schemas are merged, and missing columns read as null."""
        return self._add(self._starting_state(), df, label, clustered, layout)

    def append_new(self, df: DataFrame) -> PublishedTable:
        """Append rows that were absent from an insert-only table when it was last read.

        If other jobs commit first, only their new rows are compared with the staged files. If no row overlaps, the
        staged files are committed after theirs, under a later version so that incremental readers do not skip them.
        """
        snapshot = self._starting_state()
        version, folders = self._write(df, False, None)
        for _ in range(COMMIT_ATTEMPTS):
            latest = self._current_state()
            if latest.number == snapshot.number or latest.base != snapshot.base:
                break
            if self._share_a_row(
                _TableSnapshot(0, df.schema, folders),
                latest,
                self._version_of(snapshot.number),
            ):
                break
            snapshot, (version, folders) = latest, self._renumber(version)
        return self._commit(
            snapshot.extended(df.schema, version, folders), f"{version:0{_DIGITS}d}-"
        )

    def replace_part(
        self,
        part: TableSplit,
        df: DataFrame,
        label: str = "",
        clustered: bool = False,
        layout: TableLayout | None = None,
    ) -> PublishedTable:
        """Overwrite the partitions selected by ``part`` with ``df``."""
        return self._add(part.rest, df, label, clustered, layout)

    def upsert(
        self,
        df: DataFrame,
        scope: DataFrame,
        label: str = "",
        like: DataFrame | None = None,
        expected_label: str | None = None,
    ) -> PublishedTable:
        """Delete the stored rows that match ``scope`` on all of its columns, and insert ``df``.

        Only partitions with a matching row are rewritten. If given, ``like`` is counted instead of ``df`` to size the layout.
        """
        part = self.part_holding(scope, df.schema, expected_label)
        unchanged_df = join_dimension(part.rows, scope, scope.columns, "left_anti")
        layout = self.layout.sized_for(
            part.rows.unionByName(
                df if like is None else like, allowMissingColumns=True
            )
        )
        return self.replace_part(
            part,
            df.unionByName(unchanged_df, allowMissingColumns=True),
            label,
            layout=layout,
        )

    def compact(self, min_writes: int = 1) -> PublishedTable:
        """Compact each closed time period whose data is spread across at least ``min_writes`` writes.

        The table version, its label and each row's version are preserved. Concurrent writes are allowed;
        the compaction is retried only if they replace a partition that it has read.
        """
        return self._rewrite(
            lambda folders: select_fragmented_folders(folders, min_writes)
        )

    def compact_small_writes(self, min_writes: int) -> PublishedTable:
        """Like :meth:`compact`, but skip data that is already large, so it is cheap enough to run after every write."""
        return self._rewrite(
            lambda folders: select_small_folders(
                folders, min_writes, self.folder.bytes_in
            )
        )

    def _rewrite(
        self, select_folders: Callable[[list[str]], list[str]]
    ) -> PublishedTable:
        def attempt_compaction() -> PublishedTable:
            snapshot, self._last_read = self._state_to_read(), None
            if not (folders_to_compact := select_folders(snapshot.folders)):
                return self
            df = self._written_since(
                snapshot._replace(folders=folders_to_compact), 0
            ).withColumnRenamed(VERSION, _ROW_VERSION)
            version, folders = self._write(
                df if self.layout.folder_columns else df.hint("rebalance"), False, None
            )
            latest = self._current_state()
            if set(folders_to_compact) <= set(latest.folders):
                snapshot = latest
            marker = self._marker_of(snapshot.number).rpartition("/")[2]
            return self._commit(
                snapshot.without(folders_to_compact).extended(
                    df.schema, version, folders
                ),
                marker,
            )

        return retry_on_conflict(attempt_compaction)

    def _latest_commit(self) -> int:
        """Find the latest commit by exponential search. Numbers have no gaps, and a stream may have too many to list."""

        def is_unused(commit_number: int) -> bool:
            return not self.folder.exists(_get_commit_folder(commit_number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def _marker_of(self, commit_number: int) -> str:
        return next(self.folder.glob(f"{_get_commit_folder(commit_number)}/[0-9]*"), "")

    def _version_of(self, commit_number: int) -> int:
        return int(
            self._marker_of(commit_number).rpartition("/")[2].partition("-")[0] or 0
        )

    def _latest_marker(self) -> str:
        """Return the latest commit's marker name, ``<version>-<label>``; empty if there is none."""
        return self._marker_of(self._latest_commit()).rpartition("/")[2]

    def _marker_labelled(self, pattern: str) -> str:
        return next(
            self.folder.glob(f"_commits/[0-9]*/{'?' * _DIGITS}-{pattern}"), ""
        ).rpartition("/")[2]

    def _current_state(self) -> _TableSnapshot:
        if not (commit_number := self._latest_commit()):
            return _TableSnapshot(0, StructType(), [])
        metadata = json.loads(self.folder.read_text(self._marker_of(commit_number)))
        return _TableSnapshot(
            commit_number,
            StructType.fromJson(metadata["schema"]),
            metadata["folders"],
            metadata["base"],
        )

    def _state_to_read(
        self, default_schema: StructType | None = None
    ) -> _TableSnapshot:
        snapshot = self._current_state()
        if not snapshot.number and default_schema is None:
            raise FileNotFoundError(f"no table has been published at {self.folder.uri}")
        self._last_read = snapshot
        return snapshot if snapshot.number else snapshot._replace(schema=default_schema)

    def _starting_state(self) -> _TableSnapshot:
        return self._last_read or self._current_state()

    def _add(
        self,
        kept: _TableSnapshot,
        df: DataFrame,
        label: str,
        clustered: bool,
        layout: TableLayout | None,
    ) -> PublishedTable:
        version, folders = self._write(df, clustered, layout)
        return self._commit(
            kept.extended(select_first_packed_rows(df).schema, version, folders),
            f"{version:0{_DIGITS}d}-{label}",
        )

    def _write(
        self, df: DataFrame, clustered: bool, layout: TableLayout | None
    ) -> tuple[int, list[str]]:
        """Stage ``df`` under a new version, and return that version and its partition directories."""
        self._last_read, layout = None, layout or self.layout.sized_for(df)
        version = retry_on_conflict(self._claim_version)
        uri = f"{self.folder.uri}/{_format_version_folder(version)}"
        if (
            packed_columns(df)
            and is_mounted(uri)
            and layout.file_format == "parquet"
            and not layout.partition_by
        ):
            write_packs(layout.arrange(df, clustered), uri, layout.folder_columns)
        else:
            with instants_as_integers(df.sparkSession):
                layout.arrange(unpack(df), clustered).write.save(
                    uri,
                    format=layout.file_format,
                    mode="append",
                    partitionBy=layout.folder_columns or None,
                    **_FORMAT_OPTIONS[layout.file_format],
                    **disable_model_statistics_options(df.columns),
                )
        return version, self._partitions_of(version)

    def _claim_version(self) -> int:
        """Reserve a version higher than that of any earlier write, committed or not."""
        version = 1 + next(
            (int(name.partition("=")[2]) for name in self.folder.glob(f"{VERSION}=*")),
            0,
        )
        if not self.folder.claim(
            _format_version_folder(version), f"_writer-{uuid.uuid4().hex}"
        ):
            raise ConcurrentWriteError(
                f"another job has just begun to write to {self.folder.uri}"
            )
        return version

    def _renumber(self, staged_version: int) -> tuple[int, list[str]]:
        """Move the files just staged by :meth:`_write` to a new version."""
        version = retry_on_conflict(self._claim_version)
        for name in self.folder.glob(
            f"{_format_version_folder(staged_version)}/[^_.]*"
        ):
            self.folder.move(name, _format_version_folder(version))
        return version, self._partitions_of(version)

    def _partitions_of(self, version: int) -> list[str]:
        partition_globs = (f"{key}=*" for key in self.layout.folder_columns)
        return list(
            self.folder.glob(
                "/".join([_format_version_folder(version), *partition_globs])
            )
        )

    def _share_a_row(
        self, staged: _TableSnapshot, committed: _TableSnapshot, since_version: int
    ) -> bool:
        concurrent_df = self._written_since(
            committed.extended(staged.schema, 0, []), since_version
        ).select(staged.schema.names)
        return (
            not prefilter_by_keys(
                self._rows(staged, self._folders_for(staged, concurrent_df)),
                concurrent_df,
            )
            .intersect(concurrent_df)
            .isEmpty()
        )

    def _commit(self, snapshot: _TableSnapshot, marker: str) -> PublishedTable:
        metadata_json = json.dumps(
            {
                "schema": snapshot.schema.jsonValue(),
                "folders": snapshot.folders,
                "base": snapshot.base,
            }
        )
        if not self.folder.claim(
            _get_commit_folder(snapshot.number + 1), marker, metadata_json
        ):
            raise ConcurrentWriteError(
                f"another job wrote to {self.folder.uri} meanwhile; this write is not committed"
            )
        return self

    def _folders_for(self, snapshot: _TableSnapshot, df: DataFrame) -> list[str]:
        if not snapshot.folders:
            return []
        partition_filter = self.layout.folders_for(df)
        return [
            folder
            for folder in snapshot.folders
            if partition_filter(parse_partition_values(folder))
        ]

    def _written_since(self, snapshot: _TableSnapshot, since_version: int) -> DataFrame:
        df = self._scan(
            snapshot,
            [
                folder
                for folder in snapshot.folders
                if parse_partition_values(folder)[VERSION] > since_version
            ],
        )
        if _ROW_VERSION in df.columns:
            df = df.filter(
                F.isnull(_ROW_VERSION) | (F.col(_ROW_VERSION) > since_version)
            )
            df = df.withColumn(VERSION, F.coalesce(_ROW_VERSION, VERSION))
        return df.drop(_ROW_VERSION, *self.layout.derived_columns)

    def _rows(self, snapshot: _TableSnapshot, folders: list[str]) -> DataFrame:
        return self._scan(snapshot, folders).drop(
            VERSION, _ROW_VERSION, *self.layout.derived_columns
        )

    def _scan(self, snapshot: _TableSnapshot, folders: list[str]) -> DataFrame:
        """Read the given directories, including their partition columns."""
        partition_fields = (
            StructField(name, IntegerType())
            for name in [VERSION, *self.layout.derived_columns]
        )
        schema = StructType([*snapshot.schema, *partition_fields])
        if not folders:
            return empty_table(self.spark, schema)
        paths = [escape_glob(f"{self.folder.uri}/{name}") for name in folders]
        options = {
            "basePath": self.folder.uri,
            **_FORMAT_OPTIONS[self.layout.file_format],
        }
        df = self.spark.read.load(
            paths, format=self.layout.file_format, schema=schema, **options
        )
        return df.select(schema.names) if self.layout.partition_by else df


def _get_commit_folder(commit_number: int) -> str:
    return f"_commits/{commit_number:0{_DIGITS}d}"


def _format_version_folder(version: int) -> str:
    return f"{VERSION}={version:0{_DIGITS}d}"
