"""Vectorised word tokenisation that avoids creating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from queuecast.llm.tasks import (
    SLICE_BYTES,
    from_offsets_and_bytes,
    to_offsets_and_bytes,
    python_values,
)

# Bytes tokenised at a time. A slice of typical texts fits in one window, so only very long texts are split.
WINDOW_BYTES = 2 * SLICE_BYTES


class Words(NamedTuple):
    """Words in input order, each with the index of its text (``row``) and its global segment index (``piece``)."""

    values: pa.Array
    row: np.ndarray
    piece: np.ndarray


def split_words(
    texts: pa.Array, word_delimiters: bytes, segment_delimiters: bytes = b""
) -> Words:
    """Split texts on both sets of ASCII delimiters and lower-case A-Z. A segment delimiter also starts a new segment."""
    offsets, data = to_offsets_and_bytes(pc.ascii_lower(texts.cast(pa.large_string())))
    in_word = ~_byte_isin(data, word_delimiters + segment_delimiters)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    word_starts = np.flatnonzero(in_word & ~continues_word[:-1])
    word_ends = np.flatnonzero(in_word & ~continues_word[1:])
    values = from_offsets_and_bytes(
        data[in_word],
        np.append(0, np.cumsum(word_ends - word_starts + 1)),
        pa.large_string(),
    )
    row_indices = np.searchsorted(offsets, word_starts, side="right") - 1
    segment_offsets = (
        np.searchsorted(
            np.flatnonzero(_byte_isin(data, segment_delimiters)), word_starts
        )
        if segment_delimiters
        else 0
    )
    return Words(values, row_indices, row_indices + segment_offsets)


def iter_word_windows(
    texts: pa.Array,
    word_delimiters: bytes,
    segment_delimiters: bytes = b"",
    overlap: int = 0,
) -> Iterator[tuple[Words, int]]:
    """Yield the result of :func:`split_words` in one or more windows of :data:`WINDOW_BYTES`, extended to a word boundary.

    Each window starts with up to ``overlap`` preceding words and is yielded with the number of words carried over.
    """
    offsets, data = to_offsets_and_bytes(texts.cast(pa.large_string()))
    separator = re.compile(b"[%s]" % re.escape(word_delimiters + segment_delimiters))
    start, segment_offset, words = 0, 0, None
    while words is None or start < len(data):
        end = (
            match.end()
            if (match := separator.search(data, start + WINDOW_BYTES))
            else len(data)
        )
        window = data[start:end]
        new_words = split_words(
            from_offsets_and_bytes(
                window, offsets.clip(start, end) - start, pa.large_string()
            ),
            word_delimiters,
            segment_delimiters,
        )
        words = (
            new_words
            if words is None
            else _concat_with_overlap(
                words,
                overlap,
                new_words._replace(piece=new_words.piece + segment_offset),
            )
        )
        yield words, len(words.row) - len(new_words.row)
        if (start := end) < len(data):
            segment_offset += np.count_nonzero(_byte_isin(window, segment_delimiters))


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string. Duplicate strings are hashed only once."""
    encoded = values.cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, python_values(encoded.dictionary)), np.uint64
    )
    return hashes[encoded.indices.to_numpy()]


def _concat_with_overlap(previous: Words, n_kept: int, current: Words) -> Words:
    values, row, piece = (column[max(0, len(column) - n_kept) :] for column in previous)
    return Words(
        pa.concat_arrays([values, current.values]),
        np.append(row, current.row),
        np.append(piece, current.piece),
    )


def _byte_isin(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    lookup_table = np.zeros(256, bool)
    lookup_table[list(byte_values)] = True
    return lookup_table[data]
