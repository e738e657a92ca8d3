"""Scratch storage for intermediate tables, under the shared directory set by ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import functools
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from queuecast.sources.parquet import PARQUET_OPTIONS, instants_as_integers

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path, accessible to all executors, under this Spark application's scratch directory."""
    application_dir = f"{_get_shared_root(spark).rstrip('/')}/queuecast-{spark.sparkContext.applicationId}"
    return f"{application_dir}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, so that it is computed only once.

    Unlike a cache, the table survives executor loss, and Spark plans downstream joins using its actual size.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    with instants_as_integers(rows.sparkSession):
        rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_root()


@functools.cache
def _get_local_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="queuecast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
