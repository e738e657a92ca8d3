"""Tests for benchmark overlap detection against a brute-force search over all alignments."""

import itertools
import random
import re

import numpy as np
import pytest

from queuecast.llm import decontamination
from queuecast.llm.decontamination import (
    OverlapSettings,
    benchmark_overlaps,
    drop_contaminated,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_sorted_rows,
    create_documents_df,
    sort_rows,
    generate_text,
    replace_words,
    with_conflicting_columns,
)

LONG = generate_text(1, 30, "bb")
SHORT = generate_text(2, 8, "bb")
TINY = generate_text(3, 5, "bb")
BENCHMARK_ITEMS = [
    (5, LONG),
    (1, LONG),
    (2, SHORT),
    (3, TINY),
    (4, None),
    (6, ""),
    (None, generate_text(4, 20, "bb")),
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def embed_passage(passage, seed):
    return f"{generate_text(seed, seed % 3 * 9)} {passage} {generate_text(seed + 1, seed % 2 * 9)}"


def reference_best_window_overlap(doc_text, item_text):
    doc_words, item_words = (
        np.array(re.findall(r"[^\W_]+", (text or "").lower()), object)
        for text in (doc_text, item_text)
    )
    if not set(doc_words) & set(item_words):
        return 0
    match_matrix = doc_words[:, None] == item_words
    diagonals = (
        match_matrix.diagonal(offset)
        for offset in range(1 - len(doc_words), len(item_words))
    )
    max_matches = max(
        np.convolve(diagonal, np.ones(13, int)).max() for diagonal in diagonals
    )
    return max_matches if 13 * max_matches >= 11 * min(13, len(item_words)) else 0


def find_overlaps_with_both_strategies(docs_df, benchmark_df):
    """Return the overlaps, asserting that comparing every hit and hashing with additional masks give the same result."""
    overlaps = collect_sorted_rows(
        benchmark_overlaps(
            docs_df, benchmark_df, OverlapSettings(passages_per_seed=10**9)
        )
    )
    assert (
        collect_sorted_rows(
            benchmark_overlaps(
                docs_df, benchmark_df, OverlapSettings(passages_per_seed=0)
            )
        )
        == overlaps
    )
    return overlaps


def test_overlaps_match_brute_force_alignment(spark):
    rng = random.Random(5)
    window = " ".join(LONG.split()[9:22])
    passages = [
        replace_words(window, positions)
        for positions in itertools.combinations(range(13), 2)
    ]
    passages += [
        replace_words(LONG, rng.sample(range(30), rng.randint(4, 12)))
        for _ in range(80)
    ]
    passages += [
        LONG.upper().replace(" ", "!!\n"),
        SHORT,
        replace_words(SHORT, [7]),
        TINY,
        BENCHMARK_ITEMS[-1][1],
    ]
    rows = [(i, embed_passage(passage, i)) for i, passage in enumerate(passages)] + [
        (None, LONG),
        (None, LONG),
        *EDGE_CASE_ROWS,
    ]
    expected = [
        (
            doc_id,
            max(
                reference_best_window_overlap(text, item) for _, item in BENCHMARK_ITEMS
            ),
        )
        for doc_id, text in set(rows)
    ]
    actual = find_overlaps_with_both_strategies(
        create_documents_df(spark, rows), create_benchmark_df(spark)
    )
    assert [(row[0], row[2]) for row in actual] == sort_rows(
        row for row in expected if row[1]
    )
    assert actual[0] == (None, 1, 13, 0, 24) and 90 < len(actual) < 150


def test_mismatch_tolerance_is_consistent_across_item_lengths(spark):
    items = [(n, " ".join(f"item{n}word{i}" for i in range(n))) for n in range(1, 15)]
    edits = [
        (n, positions)
        for n, _ in items
        for k in (0, 1, 2)
        for positions in itertools.combinations(range(n), k)
    ]
    rows = [
        (i, embed_passage(replace_words(items[n - 1][1], positions), i))
        for i, (n, positions) in enumerate(edits)
    ]
    actual = find_overlaps_with_both_strategies(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    expected = [
        (i, n, reference_best_window_overlap(text, items[n - 1][1]))
        for (i, text), (n, _) in zip(rows, edits)
    ]
    assert [row[:3] for row in actual] == [row for row in expected if row[2]]
    tolerated_mismatches = {(n, n - matched) for _, n, matched, *_ in actual}
    assert {
        (1, 0),
        (5, 0),
        (7, 1),
        (8, 1),
        (11, 1),
        (13, 2),
    } < tolerated_mismatches and not {(6, 1), (12, 2)} & tolerated_mismatches


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    original_verify = decontamination._verified_by_comparing
    pair_counts = []

    def spy_verify(hits_df, passages_df, settings):
        pair_counts.append(hits_df.join(passages_df, "seed").count())
        return original_verify(hits_df, passages_df, settings)

    monkeypatch.setattr(decontamination, "_verified_by_comparing", spy_verify)
    common_phrase = "which of the following is true"
    items = [
        (
            n,
            f"{generate_text(n, 4, 'bb')} {common_phrase} {generate_text(-n - 1, 9, 'cc')}",
        )
        for n in range(2000)
    ]
    rows = [
        (
            n,
            embed_passage(
                (
                    replace_words(items[n][1], [1, 11, 15])
                    if n % 100 == 0
                    else common_phrase
                ),
                n,
            ),
        )
        for n in range(2000)
    ]
    result_df = benchmark_overlaps(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert [row[:2] for row in collect_sorted_rows(result_df)] == [
        (n, n) for n in range(0, 2000, 100)
    ] and pair_counts[0] < 2000


def test_drops_only_contaminated_rows(spark):
    contaminated_rows = [
        (None, embed_passage(LONG, 1)),
        (904, LONG),
        (1, "前文。今天天气很好我们去公园散步吧！"),
    ]
    benchmark_df = create_benchmark_df(
        spark, [*BENCHMARK_ITEMS, (9, "今天天气很好，我们去公园散步")]
    )
    clean_df = drop_contaminated(
        create_documents_df(spark, EDGE_CASE_ROWS + contaminated_rows), benchmark_df
    )
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        create_documents_df(spark, EDGE_CASE_ROWS)
    )


def test_empty_benchmark_returns_no_overlaps(spark):
    result_df = benchmark_overlaps(
        create_documents_df(spark, [(1, LONG)]), create_benchmark_df(spark, [])
    )
    assert (
        not re.search(
            "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
        )
        and result_df.count() == 0
    )


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss some windows"):
        OverlapSettings(masks=("111111",))
