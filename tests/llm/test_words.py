"""Tests that windowed word splitting matches single-pass splitting."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from queuecast.llm import words
from queuecast.llm.words import split_words, iter_word_windows


def to_word_tuples(word_batch):
    return list(
        zip(
            word_batch.values.to_pylist(),
            word_batch.row.tolist(),
            word_batch.piece.tolist(),
        )
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.text("aBé🙂 \t.]", max_size=30), min_size=1, max_size=5),
    st.integers(1, 20),
    st.integers(0, 4),
)
def test_windows_yield_each_word_once_excluding_overlap(texts, window_bytes, overlap):
    seen = []
    sliced_texts = pa.array(["before", *texts], pa.large_string())[1:]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(words, "WINDOW_BYTES", window_bytes)
        for window, n_repeated in iter_word_windows(
            sliced_texts, b" \t", b".]", overlap
        ):
            assert n_repeated == min(overlap, len(seen))
            assert to_word_tuples(window)[:n_repeated] == seen[len(seen) - n_repeated :]
            assert len(window.row) - n_repeated <= window_bytes + len(texts)
            seen += to_word_tuples(window)[n_repeated:]
    assert seen == to_word_tuples(split_words(sliced_texts, b" \t", b".]"))
