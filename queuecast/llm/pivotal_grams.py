"""Find all word pairs at edit distance 1 using pivotal prefix filtering (Deng, Li and Feng, SIGMOD 2014).

Bigrams are ordered by ascending frequency. A word's *prefix* is its three rarest bigrams, and its *pivots* are the two
disjoint prefix bigrams with the lowest total frequency. A single edit leaves at least one pivot intact. For a matching
pair, the intact pivot of the word whose prefix ends earlier in the ordering appears in the other word's prefix.
Candidates are therefore generated by joining pivots to prefixes, and then verified.

Position constraints are part of the join key. An edit after the first pivot preserves that pivot's offset from the
start, and any other edit preserves the second pivot's offset from the end; the characters on that side are also
unchanged. Posting lists that are still skewed are split on each half of the remaining characters, since a single edit
also leaves one half intact.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.llm.tasks import python_values
from queuecast.operators.distribution import join_dimension, disable_broadcast
from queuecast.sources.workspace import materialize

GRAM, N_PIVOTS, PREFIX_GRAMS = 2, 2, 3
SHORTEST_WORD = PREFIX_GRAMS + GRAM - 1
# Bigrams are bucketed by the low bytes of their two code points, which bounds the size of the broadcast table.
N_CELLS = 1 << 16
COMPARISONS_PER_ENTRY = 32

Batches = Iterator[pa.RecordBatch]


def find_near_pairs(
    words: DataFrame, comparisons_per_entry: int = COMPARISONS_PER_ENTRY
) -> DataFrame:
    """Return the distinct pairs of rows whose ``word`` differs by one inserted, deleted or substituted code point.

    ``words`` must be a materialized table of distinct words of at least four code points, with their counts ``n``.
    The result holds the two rows as the structs ``one`` and ``other``. Each posting list needs at most
    ``comparisons_per_entry`` comparisons per entry, unless its words differ at only one position.
    """
    entries = _uncrowded(
        _build_index_entries(_with_prefix_and_pivots(words)), comparisons_per_entry
    )

    def select_join_side(is_pivot: bool, side: str) -> DataFrame:
        renamed = (
            F.col(column).alias(f"{side}_{column}")
            for column in ("word", "n", "last_rank")
        )
        return entries.filter(F.col("is_pivot") == is_pivot).select("posting", *renamed)

    prefix_ends_earlier = F.col("one_last_rank") <= F.col("other_last_rank")
    candidates = select_join_side(True, "one").join(
        disable_broadcast(select_join_side(False, "other")), "posting"
    )
    verified = candidates.filter(
        prefix_ends_earlier & (F.levenshtein("one_word", "other_word", 1) == 1)
    )
    pair = [
        F.struct(F.col(f"{side}_word").alias("word"), F.col(f"{side}_n").alias("n"))
        for side in ("one", "other")
    ]
    return verified.select(
        F.least(*pair).alias("one"), F.greatest(*pair).alias("other")
    ).distinct()


def choose_pivots(positions: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """For each row, return the positions of the disjoint grams with the lowest total frequency, in ascending order.

    Uses dynamic programming, tracking for each gram the minimum-cost selection that ends with it.
    """
    can_follow = positions[:, :, None] - positions[:, None, :] >= GRAM
    min_costs = frequencies
    predecessors = []
    rows = np.arange(len(positions))
    for _ in range(N_PIVOTS - 1):
        candidate_costs = np.where(can_follow, min_costs[:, None, :], np.inf)
        predecessors.append(candidate_costs.argmin(axis=2))
        min_costs = frequencies + candidate_costs.min(axis=2)
    pivot_indices = [min_costs.argmin(axis=1)]
    for predecessor in reversed(predecessors):
        pivot_indices.insert(0, predecessor[rows, pivot_indices[0]])
    return np.take_along_axis(positions, np.stack(pivot_indices, axis=1), axis=1)


def _extract_bigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket ids of all bigrams as a flat array, and each word's start offset in that array."""
    low_bytes = np.frombuffer(
        "".join(python_values(words)).encode("utf-32-le"), np.uint8
    )[::4].astype(np.int64)
    lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
    word_boundaries = np.cumsum(lengths)[:-1] - 1
    return np.delete(low_bytes[:-1] << 8 | low_bytes[1:], word_boundaries), np.cumsum(
        lengths - 1
    ) - (lengths - 1)


def _count_gram_frequencies(words: DataFrame) -> np.ndarray:
    def count_bigrams(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                list(np.unique(_extract_bigrams(batch["word"])[0], return_counts=True)),
                ["cell", "n"],
            )

    totals = (
        words.select("word")
        .mapInArrow(count_bigrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), N_CELLS)


def _with_prefix_and_pivots(words: DataFrame) -> DataFrame:
    """Add each word's ``prefix`` and ``pivots`` positions, and ``last_rank``, the rank of its last prefix bigram."""
    frequencies = words.sparkSession.sparkContext.broadcast(
        _count_gram_frequencies(words)
    )

    def add_gram_columns(batches: Batches) -> Batches:
        ranks = np.argsort(np.argsort(frequencies.value, kind="stable"))
        for batch in batches:
            buckets, offsets = _extract_bigrams(batch["word"])
            word_indices = np.repeat(
                np.arange(len(offsets)), np.diff(offsets, append=len(buckets))
            )
            prefix = np.lexsort((ranks[buckets], word_indices))[
                offsets[:, None] + np.arange(PREFIX_GRAMS)
            ]
            positions = (prefix - offsets[:, None]).astype(np.int32)
            pivots = choose_pivots(positions, frequencies.value[buckets[prefix]])
            list_arrays = (
                pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])
                for matrix in (positions, pivots)
            )
            new_columns = [
                *(array.cast(pa.list_(pa.int32())) for array in list_arrays),
                ranks[buckets[prefix[:, -1]]].astype(np.int32),
            ]
            yield pa.record_batch(
                [*batch.columns, *new_columns],
                ["word", "n", "prefix", "pivots", "last_rank"],
            )

    schema = "word string, n long, prefix array<int>, pivots array<int>, last_rank int"
    return materialize(
        words.select("word", "n").mapInArrow(add_gram_columns, schema), "word-grams"
    )


def _build_index_entries(words: DataFrame) -> DataFrame:
    """Build the inverted index entries.

    ``rest`` is the part of the word not covered by the ``posting`` key, and ``width`` is its length on the prefix side
    of the join.
    """
    word = F.col("word")

    def make_entry(
        position: Column, from_start: bool, is_pivot: bool, length_delta: int = 0
    ) -> Column:
        values = {
            "position": position,
            "from_start": from_start,
            "is_pivot": is_pivot,
            "longer_by": length_delta,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in values.items()))

    pivots = [
        make_entry(F.col("pivots")[i], i == 0, True, length_delta)
        for i in range(N_PIVOTS)
        for length_delta in (-1, 0, 1)
    ]
    prefix = [
        make_entry(F.col("prefix")[i], from_start, False)
        for i in range(PREFIX_GRAMS)
        for from_start in (True, False)
    ]
    from_start = F.col("from_start")
    length = F.length(word) + F.col("longer_by")
    split_at = F.col("position") + F.when(from_start, GRAM).otherwise(0)
    head = F.left(word, split_at)
    tail = F.substr(word, split_at + 1)
    key_part = F.when(from_start, head).otherwise(tail)
    return words.select(
        "word", "n", "last_rank", F.inline(F.array(*pivots, *prefix))
    ).select(
        "word",
        "n",
        "last_rank",
        "is_pivot",
        F.xxhash64(from_start, key_part, length).alias("posting"),
        F.when(from_start, tail).otherwise(head).alias("rest"),
        (length - F.length(key_part)).alias("width"),
    )


def _uncrowded(entries: DataFrame, comparisons_per_entry: int) -> DataFrame:
    """Split skewed posting lists until none remain. Matching words that shared a list still share one of its splits."""
    balanced_dfs = []
    while True:
        n_pairs = F.count_if("is_pivot") * F.count_if(~F.col("is_pivot"))
        loads = (
            entries.filter(F.col("width") > 1)
            .groupBy("posting")
            .agg((n_pairs / F.count("*")).alias("load"))
        )
        skewed_keys = materialize(
            loads.filter(F.col("load") > comparisons_per_entry).select("posting"),
            "crowded-postings",
        )
        if skewed_keys.isEmpty():
            return functools.reduce(
                lambda acc, df: acc.unionByName(df), balanced_dfs, entries
            )
        balanced_dfs.append(
            join_dimension(entries, skewed_keys, "posting", "left_anti")
        )
        entries = materialize(
            _split_entries(
                join_dimension(entries, skewed_keys, "posting", "left_semi")
            ),
            "split-postings",
        )


def _split_entries(entries: DataFrame) -> DataFrame:
    rest = F.col("rest")
    left_width = F.shiftright("width", 1)
    right_width = F.col("width") - left_width
    halves = [
        (
            F.xxhash64("posting", F.lit(0), F.left(rest, left_width)),
            F.substr(rest, left_width + 1),
            right_width,
        ),
        (
            F.xxhash64("posting", F.lit(1), F.right(rest, right_width)),
            F.left(rest, F.length(rest) - right_width),
            left_width,
        ),
    ]
    columns = ["posting", "rest", "width"]
    structs = (
        F.struct(*(value.alias(name) for name, value in zip(columns, half)))
        for half in halves
    )
    return entries.select(*entries.drop(*columns).columns, F.inline(F.array(*structs)))
