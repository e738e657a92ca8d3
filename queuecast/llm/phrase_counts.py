"""Exact word and phrase counts per language, with one pass over the documents per call.

Texts are lower-cased (A-Z only), split into pieces at punctuation and line breaks, and then into words at spaces and
tabs. A phrase is an n-gram within a piece, joined by single spaces. Each task pre-aggregates its own partition, so
only counts are shuffled. Very long texts are processed in overlapping windows, and each phrase is counted in the first
window that contains its last word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.functions.hashing import splitmix64
from queuecast.llm.prefilter import build_bloom_filter, might_contain
from queuecast.llm.tasks import limit_arrow_batch_size, iter_text_slices
from queuecast.llm.words import Words, hash_strings, split_words, iter_word_windows
from queuecast.sources.workspace import materialize

SPACES, STOPS = b" \t", b".,;:!?\n\x0b\x0c\r"
UNDETERMINED = "und"
PHRASE_KEYS = ["lang", "phrase"]

Batches = Iterator[pa.RecordBatch]
# Takes the texts' languages and words, and yields (phrase length, start word indices) for the phrases to count.
PhraseSelector = Callable[[pa.Array, Words], Iterator[tuple[int, np.ndarray]]]


class PhraseCounter:
    """Counts phrases into materialized tables of ``lang``, ``phrase`` and frequency ``f``, where ``f >= min_count``."""

    def __init__(self, docs: DataFrame, min_count: int):
        limit_arrow_batch_size(docs.sparkSession)
        lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED))
        self._texts = docs.select(
            lang.alias("lang"), F.col("text").cast("string").alias("text")
        )
        self._min_count = min_count

    def words(self) -> DataFrame:
        """Count single words. The empty phrase holds each language's total word count."""

        def select_all_words(
            _langs: pa.Array, words: Words
        ) -> Iterator[tuple[int, np.ndarray]]:
            return ((n_words, np.arange(len(words.row))) for n_words in (0, 1))

        return self._count(select_all_words, 1)

    def extensions(
        self,
        lengths: Sequence[int],
        stem_filter: Broadcast,
        part_filter: Broadcast,
        part_words: int,
    ) -> DataFrame:
        """Count phrases of the given ``lengths`` that extend a phrase in ``stem_filter`` by one word on either side.

        Both filters come from :func:`build_phrase_filter`, so the result may include false positives. ``part_filter``
        must contain every frequent phrase of ``part_words`` words. A phrase with any other subphrase of that length
        cannot be frequent, so it is pruned before the shuffle.
        """

        def select_extensions(
            langs: pa.Array, words: Words
        ) -> Iterator[tuple[int, np.ndarray]]:
            word_hashes = hash_strings(words.values)
            ngram_hashes = {1: splitmix64(hash_strings(langs)[words.row] + word_hashes)}
            for n_words in range(2, max(lengths)):
                ngram_hashes[n_words] = splitmix64(
                    ngram_hashes[n_words - 1][:-1] + word_hashes[n_words - 1 :]
                )
            is_candidate = might_contain(part_filter.value, ngram_hashes[part_words])
            for n_words in range(part_words + 1, max(lengths) + 1):
                is_candidate = is_candidate[:-1] & is_candidate[1:]
                if n_words in lengths:
                    starts = np.flatnonzero(
                        is_candidate
                        & (words.piece[: 1 - n_words] == words.piece[n_words - 1 :])
                    )
                    prefix_match, suffix_match = (
                        might_contain(
                            stem_filter.value,
                            ngram_hashes[n_words - 1][starts + offset],
                        )
                        for offset in (0, 1)
                    )
                    yield n_words, starts[prefix_match | suffix_match]

        return self._count(select_extensions, max(lengths))

    def _count(self, selector: PhraseSelector, max_words: int) -> DataFrame:
        def count_partition(batches: Batches) -> Batches:
            for batch in batches:
                for rows, texts in iter_text_slices(batch["text"]):
                    yield from _count_slice(
                        batch["lang"][rows], texts, selector, max_words
                    )
                pa.default_memory_pool().release_unused()

        partial_counts = self._texts.mapInArrow(
            count_partition, "lang string, phrase string, f long"
        )
        counts = partial_counts.groupBy(PHRASE_KEYS).agg(F.sum("f").alias("f"))
        return materialize(
            counts.filter(F.col("f") >= self._min_count), "phrase-counts"
        )


def build_phrase_filter(phrases: DataFrame) -> Broadcast:
    """Build and broadcast a fixed-size Bloom filter over the (``lang``, ``phrase``) pairs."""

    def hash_phrases(batches: Batches) -> Batches:
        for batch in batches:
            words = split_words(batch["phrase"], SPACES)
            phrase_hashes = hash_strings(batch["lang"])
            word_hashes, positions = hash_strings(words.values), np.arange(
                len(words.row)
            ) - words.row.searchsorted(words.row)
            for mask in (positions == position for position in np.unique(positions)):
                phrase_hashes[words.row[mask]] = splitmix64(
                    phrase_hashes[words.row[mask]] + word_hashes[mask]
                )
            yield pa.record_batch({"key": phrase_hashes.view(np.int64)})

    bloom_filter = build_bloom_filter(
        phrases.select(PHRASE_KEYS).mapInArrow(hash_phrases, "key long"), "key"
    )
    return phrases.sparkSession.sparkContext.broadcast(bloom_filter)


def _count_slice(
    langs: pa.Array, texts: pa.Array, selector: PhraseSelector, max_words: int
) -> Batches:
    for words, n_overlap in iter_word_windows(
        texts, SPACES, STOPS, overlap=max_words - 1
    ):
        for n_words, starts in selector(langs, words):
            yield from _count_phrases(
                langs, words, starts[starts + max(n_words, 1) > n_overlap], n_words
            ).to_batches()


def _count_phrases(
    langs: pa.Array, words: Words, starts: np.ndarray, n_words: int
) -> pa.Table:
    word_columns = [
        words.values.take(starts + offset).cast(pa.string())
        for offset in range(n_words)
    ]
    phrases = (
        pc.binary_join_element_wise(*word_columns, " ")
        if word_columns
        else pa.repeat("", len(starts))
    )
    occurrences = pa.table({"lang": langs.take(words.row[starts]), "phrase": phrases})
    counts = occurrences.group_by(PHRASE_KEYS, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.select([*PHRASE_KEYS, "count_all"]).rename_columns(
        [*PHRASE_KEYS, "f"]
    )
