"""A fixed-size Bloom filter over 64-bit hashes, used to drop most unmatched rows before a shuffle.

Each key sets three bits in one 64-bit word. The filter has no false negatives and never exceeds :data:`FILTER_WORDS`
words, so it is always safe to broadcast. Adding keys only raises the false positive rate: about 0.1% with a million
keys, and 5% with ten million.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.functions.numeric import single_bit_mask

FILTER_WORDS = 1 << 20
_BIT_FIELDS = (40, 46, 52)


def bloom_prefilter(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Keep the rows of ``df`` whose hash ``column`` value appears in ``keys``, plus possible false positives."""
    mask = _bit_mask(column)
    bits_match = (_word_index(column) == F.col("filter_word")) & (
        F.col("filter_bits").bitwiseAND(mask) == mask
    )
    return df.join(
        F.broadcast(_build_filter_words(keys, column)), bits_match, "left_semi"
    )


def build_bloom_filter(keys: DataFrame, column: str) -> np.ndarray:
    """Build a Bloom filter from a hash column, for use with :func:`might_contain`."""
    nonzero_words = _build_filter_words(keys, column).toArrow()
    bloom_filter = np.zeros(FILTER_WORDS, np.int64)
    bloom_filter[nonzero_words["filter_word"].to_numpy()] = nonzero_words[
        "filter_bits"
    ].to_numpy()
    return bloom_filter.view(np.uint64)


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return whether each unsigned hash might be in the filter."""
    masks = functools.reduce(
        np.bitwise_or, (np.uint64(1) << (hashes >> shift & 63) for shift in _BIT_FIELDS)
    )
    return bloom_filter[hashes & (len(bloom_filter) - 1)] & masks == masks


def _build_filter_words(keys: DataFrame, column: str) -> DataFrame:
    return keys.groupBy(_word_index(column).alias("filter_word")).agg(
        F.bit_or(_bit_mask(column)).alias("filter_bits")
    )


def _word_index(column: str) -> Column:
    return F.col(column).bitwiseAND(FILTER_WORDS - 1)


def _bit_mask(column: str) -> Column:
    bits = (
        single_bit_mask(F.shiftrightunsigned(column, shift).bitwiseAND(63))
        for shift in _BIT_FIELDS
    )
    return functools.reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
