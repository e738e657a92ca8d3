"""Helpers for running Python over Arrow batches of text with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Bytes of text processed at once. Intermediate arrays are up to 40 times as large. Longer texts are processed alone.
SLICE_BYTES = 1024 * 1024
# Bytes of text sent to a worker per batch. By default a batch of documents reaches tens of megabytes, and both the
# executor (off-heap) and the worker hold several copies of it.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * SLICE_BYTES

Built = TypeVar("Built")
TextKernel = Callable[[pa.Array], pa.Array]


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Broadcast ``factory`` and return a getter for use in tasks. Each Python worker caches the result across tasks."""
    broadcast_state = spark.sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "result" not in state:
            state["result"] = cloudpickle.loads(state["recipe"])()
        return state["result"]

    return get_or_create


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless the session already sets a limit. This does not affect results."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def map_text(
    spark: SparkSession,
    kernel_factory: Callable[[], TextKernel],
    return_type: str,
    column: str = "text",
) -> Column:
    """Apply the kernel built by ``kernel_factory`` to a text column, producing a column of ``return_type``.

    The kernel receives slices of the texts, with nulls replaced by empty strings, and returns one value per text.
    """
    limit_arrow_batch_size(spark)
    get_kernel = cache_per_worker(spark, kernel_factory)

    @F.arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (get_kernel()(texts) for _, texts in iter_text_slices(batch))
            pa.default_memory_pool().release_unused()

    return apply_kernel(F.col(column).cast("string"))


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches up to ``max_bytes``, for work that is more efficient on larger batches."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        if buffered and buffered_bytes + batch.nbytes > max_bytes:
            combined = pa.concat_batches(buffered)
            buffered = []
            buffered_bytes = 0
            yield combined
        buffered.append(batch)
        buffered_bytes += batch.nbytes
    if buffered:
        yield pa.concat_batches(buffered)


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row slice, texts)`` chunks of about ``target_bytes``, keeping texts whole. Nulls become empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets, _ = to_offsets_and_bytes(texts)
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_bytes, prepend=-1)).tolist()
    for row_slice in map(slice, starts, [*starts[1:], len(texts)]):
        yield row_slice, texts[row_slice]


def to_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a large string or binary array's offsets, including the end offset, and a zero-copy view of its bytes."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_offsets_and_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array from bytes and offsets; the inverse of :func:`to_offsets_and_bytes`."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def python_values(values: pa.Array) -> np.ndarray:
    """Convert Arrow strings or bytes to Python objects; several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)
