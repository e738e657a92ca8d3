"""Test lattice scores against exhaustive segmentation and baseline scores against unigram counts."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from queuecast.llm.lattice import Lattice, PieceModel
from queuecast.llm.lm_scoring import ScoringSettings, score_documents
from queuecast.llm.tokenizing import TokenizerFile
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_sorted_rows,
    create_documents_df,
    sort_rows,
    generate_text,
)

SMALL_MODEL = PieceModel.from_weights(
    {
        b" ": 3,
        b"a": 5,
        b"b": 2,
        b"ab": 4,
        b" a": 6,
        b" aba": 1,
        b"bab": 2,
        "é".encode(): 1,
        b"A": 9,
        b"a b": 9,
    }
)
WORDS = ["abab", "a", "", "babababa", "aéz", "abab"]


@pytest.fixture(scope="module")
def vocabulary():
    return PieceModel.from_sentencepiece(TokenizerFile.load("piece_bpe_32k.model"))


def enumerate_segmentations(word_bytes):
    if not word_bytes:
        return [[]]
    prefixes = [
        (piece_id, len(piece))
        for piece_id, piece in enumerate(SMALL_MODEL.spellings)
        if word_bytes.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, length in prefixes
        for rest in enumerate_segmentations(word_bytes[length:])
    ]


def get_path_probabilities(word):
    all_paths = (
        enumerate_segmentations(f" {word}".encode())
        if word
        else [[len(SMALL_MODEL.spellings)]]
    )
    return [(path, SMALL_MODEL.probabilities[path].prod()) for path in all_paths]


def reference_tokenize(text):
    return re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    ) + [""]


def test_forward_backward_sums_over_all_segmentations():
    lattice = Lattice(SMALL_MODEL)
    words = pa.array(WORDS, pa.large_string())
    counts = np.arange(1, len(WORDS) + 1)
    marginals = [
        sum(probability for _, probability in get_path_probabilities(word))
        for word in WORDS
    ]
    expected_counts = np.zeros(len(SMALL_MODEL.probabilities))
    for word, count, marginal in zip(WORDS, counts, marginals):
        for path, probability in get_path_probabilities(word):
            np.add.at(expected_counts, path, count * probability / marginal)
    assert lattice.log_probabilities(words) == pytest.approx(np.log(marginals))
    assert lattice.expected_counts(words, counts) == pytest.approx(expected_counts)
    assert (
        b"a b" not in SMALL_MODEL.spellings
        and SMALL_MODEL.probabilities.sum() == pytest.approx(1)
    )


@pytest.mark.parametrize("broadcast_words", [0, 50, 10**6])
def test_scores_sum_over_all_tokens_regardless_of_broadcast_limit(
    spark, vocabulary, broadcast_words
):
    rows = [(i, generate_text(i, 40, "cc").title()) for i in range(30)] + EDGE_CASE_ROWS
    counts = Counter(
        token
        for doc_id, text in rows
        if doc_id is not None and doc_id % 2 == 0
        for token in reference_tokenize(text)
    )
    lattice = Lattice(vocabulary)
    denominator = counts.total() + len(counts) + 1
    expected = []
    for doc_id, text in rows:
        tokens = reference_tokenize(text)
        base_score = sum(
            math.log10((counts[token] + 1) / denominator) for token in tokens
        )
        score = lattice.log_probabilities(
            pa.array(tokens, pa.large_string())
        ).sum() / math.log(10)
        expected.append(
            (
                doc_id,
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
                base_score,
                score,
            )
        )
    settings = ScoringSettings(adaptation_passes=0, broadcast_words=broadcast_words)
    scored_df = score_documents(
        create_documents_df(spark, rows), F.col("doc_id") % 2 == 0, vocabulary, settings
    )
    assert collect_sorted_rows(scored_df) == [
        pytest.approx(row) for row in sort_rows(expected)
    ]


def test_model_is_fitted_on_training_rows_only(spark, vocabulary):
    def held_out_score(training_lang, extra_rows):
        rows = [
            (0, generate_text(999, 200, "bb")),
            *extra_rows,
            *((i, generate_text(i, 300, training_lang)) for i in range(1, 40)),
        ]
        scored_df = score_documents(
            create_documents_df(spark, rows), F.col("doc_id") > 0, vocabulary
        )
        return scored_df.filter("doc_id = 0").first().score

    in_domain_score = held_out_score("bb", [])
    assert in_domain_score == pytest.approx(
        held_out_score("bb", [(-1, generate_text(5, 5000, "cc"))]), rel=1e-12
    )
    assert in_domain_score > 0.7 * held_out_score("cc", [])


def test_falls_back_to_vocabulary_scores_without_training_rows(spark, vocabulary):
    scored_df = score_documents(
        create_documents_df(spark, [(1, None)]), F.lit(False), vocabulary
    )
    assert collect_sorted_rows(scored_df) == [
        (1, 1, 0, 0, 0.0, pytest.approx(math.log10(vocabulary.probabilities[-1])))
    ]
    assert (
        score_documents(create_documents_df(spark, []), F.lit(True), vocabulary).count()
        == 0
    )
