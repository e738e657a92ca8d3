"""Join and shuffle helpers for skewed data, where one entity accounts for a large share of the rows."""

from __future__ import annotations

import itertools
import math
import operator
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.functions.localtime import DAY
from queuecast.functions.numeric import single_bit_mask
from queuecast.sources.filesystem import Folder

# Maximum compressed size on disk for a dimension to be broadcast.
BROADCAST_FILE_BYTES = 4 * 1024 * 1024
BROADCAST_FILES = 64
# Maximum number of 8-byte key hashes to broadcast.
BROADCAST_FINGERPRINTS = 2_000_000
# Maximum number of values or ranges collected for a pushdown filter, which lets a scan skip files and pages.
FILTER_TERMS = 100
# Maximum ranges in a filter. With many more, the generated code is too large for the JVM to compile.
FILTER_RANGES = 8
# Compressed bytes on disk (about half a million readings) whose rows fit in one task's memory.
FILE_BYTES_PER_TASK = 4 * 1024 * 1024

# Maximum number of files sampled to estimate a table's size.
_FILES_MEASURED = 64


def join_dimension(
    df: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large table to a dimension, which must have no more rows than its source files.

    If those files are small, the dimension is broadcast and ``df`` is not shuffled. Spark cannot infer
    this itself once the dimension's plan contains a join. Otherwise, fall back to :func:`skew_join`.
    """
    if _can_broadcast(dimension):
        return df.join(F.broadcast(dimension), on, how)
    return skew_join(df, dimension, on, how)


def skew_join(
    df: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split the skewed partition of a hot key in ``df``.

    AQE only does so if both inputs come directly from a shuffle and no downstream step relies on the
    join's partitioning. Spark would normally reuse an upstream grouping's partitioning for ``other``, and
    the join's for a downstream grouping, leaving the hot key in one task. Recomputing the join keys
    before and after the join prevents that reuse.
    """
    join_keys = {name: F.col(name) for name in ([on] if isinstance(on, str) else on)}
    joined = df.join(
        with_columns_evaluated_once(other, **join_keys), list(join_keys), how
    )
    return with_columns_evaluated_once(joined, **join_keys).select(joined.columns)


def hint_shuffle_hash_if_large(dimension: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if a file-backed dimension is too large to broadcast, to avoid sorting the larger side.

    Each task then holds only its partition of the dimension in memory and streams the larger side.
    """
    return (
        dimension
        if not dimension.inputFiles() or _can_broadcast(dimension)
        else dimension.hint("shuffle_hash")
    )


def disable_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that is large in memory even when its files are small.

    Forecasts compress to about two bytes per row, so based on file size Spark would broadcast millions of rows.
    """
    return table.hint("merge")


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters and repeated references do not re-evaluate them.

    With ``withColumn``, the optimizer inlines the expression into every filter that it pushes down. The
    output of a single-row generator is not inlined, and it stays inside whole-stage code generation.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), F.inline(F.array(values))
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], min_partitions: int = 1
) -> DataFrame:
    """Hash-partition into a fixed number of partitions, ahead of work that is much larger than its input.

    AQE sizes partitions by input bytes and would otherwise coalesce the shuffle into a single partition.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(shuffle_partitions, min_partitions), *keys)


def repartition_by_file_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition with a partition count that scales with input file size, keeping partition sizes bounded."""
    n_partitions = estimate_partition_count(df)
    return (
        df.repartition(n_partitions, *keys)
        if n_partitions
        else repartition_by_keys(df, keys)
    )


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate a partition count from input file size: at least one per core, or 0 if there are no input files."""
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    if not files:
        return 0
    sampled_files = files[:: math.ceil(len(files) / _FILES_MEASURED)]
    n_partitions = math.ceil(
        _total_file_bytes(spark, sampled_files)
        * len(files)
        / len(sampled_files)
        / FILE_BYTES_PER_TASK
    )
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def deduplicate_by_rank(
    df: DataFrame, keys: Sequence[str], rank: Column, *aggregates: Column
) -> DataFrame:
    """Keep the row with the greatest ``rank`` per key. Partial aggregation drops duplicates before the shuffle."""
    values = F.struct(*(name for name in df.columns if name not in keys))
    grouped = df.groupBy(*keys).agg(F.max_by(values, rank).alias("winner"), *aggregates)
    return grouped.select(*keys, "winner.*", *grouped.columns[len(keys) + 1 :])


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter a large table before a join, dropping rows that cannot match ``keys`` on its columns.

    For a typical batch, a broadcast semi join on key hashes leaves very few rows to shuffle afterwards. With too many
    keys to broadcast, ``table`` is returned unchanged. ``keys`` is evaluated twice: for the count and for the join.
    """
    if keys.count() > BROADCAST_FINGERPRINTS:
        return table
    key_hash = F.xxhash64(*keys.columns)
    broadcast_hashes = F.broadcast(keys.select(key_hash.alias("wanted_fingerprint")))
    return table.join(
        broadcast_hashes, key_hash == F.col("wanted_fingerprint"), "left_semi"
    )


def bloom_prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply :func:`prefilter_by_keys`, falling back to a Bloom filter if there are too many keys to broadcast.

    Each key sets two bits in one of a fixed number of words. A row is kept if both its bits are set, so
    false positives are possible.
    """
    if (filtered := prefilter_by_keys(table, keys)) is not table:
        return filtered
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(key_hash, F.lit(BROADCAST_FINGERPRINTS))
    bit_mask = single_bit_mask(F.shiftright(key_hash, 52)).bitwiseOR(
        single_bit_mask(F.shiftright(key_hash, 58))
    )
    bloom_filter = keys.groupBy(word_index.alias("wanted_word")).agg(
        F.bit_or(bit_mask).alias("wanted_bits")
    )
    might_contain = (word_index == F.col("wanted_word")) & (
        F.col("wanted_bits").bitwiseAND(bit_mask) == bit_mask
    )
    return table.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def build_value_filter(df: DataFrame, name: str) -> Column:
    """Build a pushdown filter on column ``name`` that matches the values in ``df``, or all rows if there are too many."""
    values = [row[0] for row in df.select(name).distinct().take(FILTER_TERMS + 1)]
    return F.col(name).isin(values) if len(values) <= FILTER_TERMS else F.lit(True)


def build_range_filter(df: DataFrame, name: str) -> Column:
    """Build a pushdown filter that covers the dates or timestamps in column ``name`` of ``df`` with a few ranges.

    The widest gaps are excluded, so that a late-arriving row does not widen any range.
    """
    is_date = (name, "date") in df.dtypes
    epoch_value = F.unix_date(name) if is_date else F.unix_micros(name)
    from_epoch = F.date_from_unix_date if is_date else F.timestamp_micros
    month_bucket = F.floor(epoch_value / (32 if is_date else 32 * DAY))
    ranges = (
        df.filter(epoch_value.isNotNull())
        .groupBy(month_bucket)
        .agg(F.min(epoch_value), F.max(epoch_value))
        .take(FILTER_TERMS + 1)
    )
    if len(ranges) > FILTER_TERMS:
        return F.lit(True)
    endpoints = sorted(
        endpoint for _, first, last in ranges for endpoint in (first, last)
    )
    widest_gaps = sorted(
        zip(endpoints[1::2], endpoints[2::2]), key=lambda gap: gap[0] - gap[1]
    )[: FILTER_RANGES - 1]
    bounds = [
        from_epoch(F.lit(endpoint))
        for endpoint in sorted(
            itertools.chain(endpoints[:1], *widest_gaps, endpoints[-1:])
        )
    ]
    return reduce(
        operator.or_, map(F.col(name).between, bounds[::2], bounds[1::2]), F.lit(False)
    )


def except_distinct(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``existing``, using null-safe equality.

    A single aggregation replaces a distinct and an anti join, and removes duplicates before the shuffle.
    """
    incoming = df.withColumn("is_known", F.lit(False))
    stored = existing.select(*df.columns, F.lit(True).alias("is_known"))
    combined = (
        incoming.unionByName(stored)
        .groupBy(*df.columns)
        .agg(F.bool_or("is_known").alias("is_known"))
    )
    return combined.filter(~F.col("is_known")).drop("is_known")


def _can_broadcast(dimension: DataFrame) -> bool:
    spark = dimension.sparkSession
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    files = dimension.inputFiles()
    return (
        0 < len(files) <= BROADCAST_FILES
        and _total_file_bytes(spark, files) <= BROADCAST_FILE_BYTES
    )


def _total_file_bytes(spark: SparkSession, uris: Sequence[str]) -> int:
    path_parts = [unquote(uri).rpartition("/") for uri in uris]
    folders = {
        parent: Folder(spark, parent)
        for parent in {parent for parent, _, _ in path_parts}
    }
    return sum(folders[parent].size_of(name) for parent, _, name in path_parts)
