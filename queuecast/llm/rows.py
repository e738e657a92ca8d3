"""Helpers for keying, sampling and filtering rows with minimal shuffling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from queuecast.sources.tables import conform_to_schema

DOCUMENT_SCHEMA = StructType().add("doc_id", LongType()).add("text", StringType())
# Composite key that distinguishes documents even when ids are null or duplicated.
ROW_KEY = ["doc_id", "text_hash"]
# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS = 1_000_000


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types in :data:`DOCUMENT_SCHEMA`."""
    return conform_to_schema(docs, DOCUMENT_SCHEMA, "documents")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return the :data:`ROW_KEY` columns and ``text``."""
    return select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))


def assign_fold(n_folds: int) -> Column:
    """Return the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, or null if the id is null."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def hash_fraction(hash_col: Column) -> Column:
    """Map a 64-bit hash to [0, 1), for deterministic sampling that does not depend on partitioning."""
    return F.shiftrightunsigned(hash_col, 11) / float(1 << 53)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint the narrow side of a join: broadcast it if it has few rows, otherwise use a shuffle hash join.

    Both strategies avoid sorting the wide side. This triggers a count, so ``df`` should be materialized.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df.hint("shuffle_hash")


def drop_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose :data:`ROW_KEY` is not in ``keys``, which should be materialized."""
    return _join_on_row_key(docs, keys, "left_anti")


def keep_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose :data:`ROW_KEY` is in ``keys``, which should be materialized."""
    return _join_on_row_key(docs, keys, "left_semi")


def _join_on_row_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(keys.select(ROW_KEY))
    same_id = docs["doc_id"].cast("long").eqNullSafe(keys["doc_id"])
    return docs.join(
        keys,
        same_id & (F.xxhash64(docs["text"].cast("string")) == keys["text_hash"]),
        how,
    )
