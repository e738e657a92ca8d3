"""Write files with exact names and contents from the executors.

Spark's built-in writers choose their own file names. Here each task writes a temporary file and renames it into
place, so readers never see a partial file and task retries are idempotent.
"""

from __future__ import annotations

import contextlib
import itertools
import posixpath
import re
import shutil
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame

from queuecast.operators.distribution import repartition_by_keys
from queuecast.sources.filesystem import Folder


def resolve_uri(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style folder URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), uri.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


@contextlib.contextmanager
def replacing(
    filesystem: pyarrow.fs.FileSystem, root: str, name: str
) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that replaces the named file when the block exits successfully."""
    if name.startswith("/") or ".." in name.split("/"):
        raise ValueError(f"the file name {name!r} leads out of {root}")
    target_path = f"{root}/{name}"
    temp_path = f"{posixpath.dirname(target_path)}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(posixpath.dirname(target_path))
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, target_path)


def _concat_text_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Concatenate the text of consecutive rows with the same ``file_path`` within each batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file_path"])
        texts = pc.binary_join(
            pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch["text"]), ""
        )
        yield from zip(runs.values.to_pylist(), (text.as_buffer() for text in texts))


def run_per_partition(
    df: DataFrame, action: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    """Call ``action`` on the Arrow record batches of each partition."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        action(batches)
        yield from ()

    df.mapInArrow(process_partition, "file_path string").write.format("noop").mode(
        "append"
    ).save()


def write_text_files(chunks_df: DataFrame, folder: Folder, preamble: str = "") -> None:
    """Write one UTF-8 file per ``file_path``: the preamble, then its ``text`` chunks ordered by ``position``.

    Chunks are streamed to the file, so no task holds a whole file in memory.
    """
    folder.create()
    uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        filesystem, root = resolve_uri(uri)
        for name, chunks in itertools.groupby(
            _concat_text_by_file(batches), key=lambda chunk: chunk[0]
        ):
            with replacing(filesystem, root, name) as stream:
                stream.write(preamble.encode())
                for _, text in chunks:
                    stream.write(text)

    sorted_df = repartition_by_keys(chunks_df, ["file_path"]).sortWithinPartitions(
        "file_path", "position"
    )
    run_per_partition(sorted_df.select("file_path", "text"), write_partition)


def copy_files(files_df: DataFrame, source: Folder, target: Folder) -> None:
    """Copy each listed ``file_path`` byte for byte, overwriting any existing copy."""
    target.create()
    source_uri, target_uri = source.uri, target.uri

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> None:
        (source_fs, source_root), (target_fs, target_root) = resolve_uri(
            source_uri
        ), resolve_uri(target_uri)
        for name in itertools.chain.from_iterable(
            batch["file_path"].to_pylist() for batch in batches
        ):
            with (
                source_fs.open_input_stream(
                    f"{source_root}/{name}", compression=None
                ) as input_stream,
                replacing(target_fs, target_root, name) as output_stream,
            ):
                shutil.copyfileobj(input_stream, output_stream)

    run_per_partition(
        repartition_by_keys(files_df.select("file_path"), ["file_path"]), copy_partition
    )
