"""Explode packs (see :mod:`queuecast.operators.packing`) and write them as ordinary flat Parquet files.

Spark's writer encodes one value at a time, so it rehashes a day's strings and opening hours for every slot. Here the
task that holds a folder's packs explodes and encodes them one column at a time.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.operators.packing import (
    PACKED_PREFIX,
    select_first_packed_rows,
    packed_columns,
)
from queuecast.sources.files import replacing, resolve_uri, run_per_partition
from queuecast.sources.parquet import is_searched

# Target number of exploded rows that a task buffers in memory and writes as one row group.
ROWS_PER_GROUP = 250_000


def is_mounted(uri: str) -> bool:
    """Return whether a task can access ``uri`` directly, without Spark's file system connectors and credentials."""
    return uri.startswith("file:")


def write_packs(
    packs_df: DataFrame, uri: str, partition_columns: Sequence[str]
) -> None:
    """Write the exploded rows of ``packs_df`` in order.

    Each Spark partition must be sorted by the integer ``partition_columns``. Files are named by Spark partition ID
    and written atomically, so a retried task overwrites its own output.
    """
    packed_names = packed_columns(packs_df)
    template_df = select_first_packed_rows(packs_df).drop(*partition_columns)
    columns = template_df.columns
    timestamp_columns = [
        name for name, dtype in template_df.dtypes if dtype == "timestamp"
    ]
    rows_per_group = ROWS_PER_GROUP
    options = {
        "use_dictionary": [name for name in columns if name not in timestamp_columns],
        "column_encoding": dict.fromkeys(timestamp_columns, "DELTA_BINARY_PACKED"),
        "write_statistics": list(filter(is_searched, columns)),
        "write_page_index": True,
        "store_schema": False,
    }

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        (filesystem, root), file_name = (
            resolve_uri(uri),
            f"part-{TaskContext.get().partitionId():05d}.parquet",
        )
        for folder, chunks in itertools.groupby(
            _split_batches_by_folder(batches, partition_columns),
            key=lambda chunk: chunk[0],
        ):
            packed_tables = _rebatch_packs(
                (batch for _, batch in chunks), packed_names, rows_per_group
            )
            row_groups = (
                _explode_packs(table, columns, packed_names) for table in packed_tables
            )
            first_row_group = next(row_groups)
            with (
                replacing(filesystem, root, "/".join([*folder, file_name])) as stream,
                pq.ParquetWriter(stream, first_row_group.schema, **options) as writer,
            ):
                for row_group in itertools.chain([first_row_group], row_groups):
                    writer.write_table(row_group)

    # Spark's Arrow conversion takes quadratic time over a run of null arrays, so give unpacked rows empty arrays.
    run_per_partition(
        packs_df.withColumns(
            {
                PACKED_PREFIX + name: F.coalesce(PACKED_PREFIX + name, F.array())
                for name in packed_names
            }
        ),
        write_partition,
    )


def _split_batches_by_folder(
    batches: Iterable[pa.RecordBatch], partition_columns: Sequence[str]
) -> Iterator[tuple[list[str], pa.RecordBatch]]:
    for batch in filter(len, batches):
        boundaries = (
            np.flatnonzero(np.diff(batch[name].to_numpy())) + 1
            for name in partition_columns
        )
        for start, end in itertools.pairwise(
            sorted({0, len(batch)}.union(*boundaries))
        ):
            yield [
                f"{name}={batch[name][start].as_py()}" for name in partition_columns
            ], batch[start:end]


def _get_pack_sizes(
    packs: pa.RecordBatch | pa.Table, packed_names: Sequence[str]
) -> np.ndarray:
    return np.maximum(
        pc.list_value_length(packs[PACKED_PREFIX + packed_names[0]]).to_numpy(), 1
    )


def _rebatch_packs(
    batches: Iterable[pa.RecordBatch], packed_names: Sequence[str], n_rows: int
) -> Iterator[pa.Table]:
    """Regroup packs into tables, flushing each once it reaches ``n_rows`` exploded rows. Packs are never split."""
    buffered, remaining_rows = [], n_rows
    for batch in batches:
        while len(batch):
            cumulative_rows = _get_pack_sizes(batch, packed_names).cumsum()
            n_packs = min(
                np.searchsorted(cumulative_rows, remaining_rows) + 1, len(batch)
            )
            buffered = [*buffered, batch[:n_packs]]
            remaining_rows = remaining_rows - cumulative_rows[n_packs - 1]
            batch = batch[n_packs:]
            if remaining_rows <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining_rows = [], n_rows
    if buffered:
        yield pa.Table.from_batches(buffered)


def _explode_packs(
    packs: pa.Table, columns: Sequence[str], packed_names: Sequence[str]
) -> pa.Table:
    pack_indices = pa.array(
        np.repeat(
            np.arange(len(packs), dtype=np.int32), _get_pack_sizes(packs, packed_names)
        )
    )

    def explode_column(name: str) -> pa.Array:
        scalars = packs[name].combine_chunks()
        if name not in packed_names:
            return (
                scalars.dictionary_encode()
                if pa.types.is_string(scalars.type)
                else scalars
            ).take(pack_indices)
        arrays = packs[PACKED_PREFIX + name].combine_chunks()
        if len(values := arrays.flatten()) == len(pack_indices):
            return values
        is_packed = pc.greater(pc.list_value_length(arrays), 0)
        return pc.replace_with_mask(
            scalars.take(pack_indices), is_packed.take(pack_indices), values
        )

    return pa.table({name: explode_column(name) for name in columns})
