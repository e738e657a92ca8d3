"""Count tokens using a cache keyed by content digest, so that no text is encoded twice."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.rows import BROADCAST_ROWS, select_id_and_text
from queuecast.llm.tasks import TextKernel, map_text
from queuecast.llm.tokenizing import ID_BYTES, TokenizerFile
from queuecast.operators.distribution import (
    with_columns_evaluated_once,
    prefilter_by_keys,
    skew_join,
)
from queuecast.sources.filesystem import Folder, escape_glob
from queuecast.sources.workspace import materialize


class CountCache:
    """An append-only Parquet cache of ``digest`` and ``n_tokens`` for one tokenizer version.

    Each row is valid independently, so an interrupted or retried append can at worst store a duplicate digest.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizer: TokenizerFile):
        self._spark = spark
        self._folder = Folder(spark, f"{folder}/tokenizer_version={tokenizer.version}")
        self._folder.create()

    def read(self) -> DataFrame:
        """Read all cached counts."""
        return self._spark.read.schema("digest binary, n_tokens long").parquet(
            escape_glob(self._folder.uri)
        )

    def append(self, counts: DataFrame) -> None:
        """Append counts to the cache."""
        counts.select("digest", "n_tokens").write.mode("append").parquet(
            self._folder.uri
        )


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, cache_folder: str
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens``; both counts are 0 for a null text.

    The cache key is the SHA-256 of the normalized text. Normalization never changes a count: null becomes empty,
    and whitespace is collapsed if the tokenizer ignores it. Each distinct text missing from the cache in
    ``cache_folder`` is encoded once and its count is appended to the cache.
    """
    cache = CountCache(docs.sparkSession, cache_folder, tokenizer)
    text = F.coalesce("text", F.lit(""))
    normalized_text = (
        F.trim(F.regexp_replace(text, r"\s+", " "))
        if tokenizer.ignores_spacing
        else text
    )
    texts = select_id_and_text(docs).withColumns(
        {"n_bytes": F.octet_length(text).cast("long"), "text": normalized_text}
    )
    texts = with_columns_evaluated_once(texts, digest=F.unhex(F.sha2("text", 256)))

    digests = materialize(texts.select("doc_id", "n_bytes", "digest"), "digests")
    lookups = materialize(_lookup_cached_counts(digests, cache), "cache-lookups")
    counts = lookups.select("digest", "n_tokens").dropna()
    if not lookups.filter(F.isnull("n_tokens")).isEmpty():
        new_counts = materialize(
            _encode(_get_uncached_texts(texts, lookups), tokenizer), "new-counts"
        )
        cache.append(new_counts)
        counts = counts.union(new_counts)
    return skew_join(digests, counts, "digest").select("doc_id", "n_bytes", "n_tokens")


def _lookup_cached_counts(digests: DataFrame, cache: CountCache) -> DataFrame:
    """Return ``n_copies`` and the cached ``n_tokens`` (null on a cache miss) for each distinct digest.

    If the cache is larger than the batch, it is prefiltered before the shuffle.
    """
    cached_rows = cache.read()
    if cached_rows.count() > digests.count():
        cached_rows = prefilter_by_keys(cached_rows, digests.select("digest"))
    cached_counts = cached_rows.groupBy("digest").agg(
        F.min("n_tokens").alias("n_tokens")
    )
    return (
        digests.groupBy("digest")
        .agg(F.count("*").alias("n_copies"))
        .join(cached_counts, "digest", "left")
    )


def _get_uncached_texts(texts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return one row of ``digest`` and ``text`` per cache miss.

    In a new corpus most texts are cache misses with no duplicates. If the remaining digests are few enough to
    broadcast, a broadcast anti join selects those texts without shuffling them.
    """
    is_miss = F.isnull("n_tokens")
    is_duplicate = F.col("n_copies") > 1
    misses, hits_or_duplicates = (
        lookups.filter(cond).select("digest")
        for cond in (is_miss, ~is_miss | is_duplicate)
    )
    if hits_or_duplicates.count() > min(BROADCAST_ROWS, misses.count()):
        return _deduplicate_texts(texts, misses)
    unique_misses = texts.join(
        F.broadcast(hits_or_duplicates), "digest", "left_anti"
    ).select("digest", "text")
    return unique_misses.union(
        _deduplicate_texts(
            texts, lookups.filter(is_miss & is_duplicate).select("digest")
        )
    )


def _deduplicate_texts(texts: DataFrame, digests: DataFrame) -> DataFrame:
    """Return one text for each of ``digests``.

    Partial aggregation drops duplicates before the shuffle. If ``digests`` is small, other texts are not shuffled.
    """
    deduplicated = (
        prefilter_by_keys(texts, digests)
        .groupBy("digest")
        .agg(F.any_value("text").alias("text"))
    )
    return deduplicated.join(digests.hint("shuffle_hash"), "digest")


def _encode(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def build_count_kernel() -> TextKernel:
        encode = tokenizer.encoder()
        return lambda values: pc.divide(
            pc.binary_length(encode(values)), pa.scalar(ID_BYTES)
        )

    return texts.select(
        "digest",
        map_text(texts.sparkSession, build_count_kernel, "long").alias("n_tokens"),
    )
