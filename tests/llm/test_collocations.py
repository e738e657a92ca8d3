"""Tests for collocation mining against a brute-force reference implementation."""

import random
import re
from collections import Counter, defaultdict

import pytest

from queuecast.llm import collocations, prefilter
from queuecast.llm.collocations import (
    CollocationSettings,
    split_score,
    mine_collocations,
)
from queuecast.llm.phrase_counts import PhraseCounter
from queuecast.llm.words import WINDOW_BYTES
from tests.llm.corpus import EDGE_CASE_ROWS, collect_sorted_rows, create_documents_df


def count_all_phrases(rows, max_words):
    counts = defaultdict(Counter)
    for _, text, lang in ((*row, None)[:3] for row in rows):
        for segment in re.split(
            r"[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for ngram_size in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(ngram_size)))
                )
    return counts


def reference_collocations(rows, settings):
    result = []
    for lang, freq in sorted(count_all_phrases(rows, settings.max_words).items()):
        total_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= settings.min_count
        }
        nested = {
            parent[start:stop]
            for parent in candidates
            for start in range(len(parent))
            for stop in range(start + 2, len(parent) + (start > 0))
            if 100 * freq[parent] >= settings.nested_percent * freq[parent[start:stop]]
        }
        scored = []
        for phrase in candidates - nested:
            splits = (
                (k, freq[phrase[:k]], freq[phrase[k:]]) for k in range(1, len(phrase))
            )
            score, _, left_count, right_count = min(
                (2_000_000 * freq[phrase] // sum(split[1:]), *split) for split in splits
            )
            scored.append(
                (
                    -score,
                    -freq[phrase],
                    " ".join(phrase).encode(),
                    left_count,
                    right_count,
                )
            )
        for rank, (score, neg_count, phrase, left_count, right_count) in enumerate(
            sorted(scored)[: settings.top], 1
        ):
            result.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -neg_count,
                    left_count,
                    right_count,
                    total_words,
                    -score,
                )
            )
    return result


def generate_phrase_text(seed, n_phrases):
    """Generate text from common words and fixed phrases of up to five words, with mixed punctuation and whitespace."""
    rng = random.Random(seed)
    words = [f"w{n}" for n in range(25)] + ["É", "é", "ｚ", "🙂", "Up", "a\x1cb"]
    fixed_phrases = [
        " ".join(
            rng.choices(words + [f"s{n}x{i}" for i in range(20)], k=rng.randint(2, 5))
        )
        for n in range(30)
    ]
    sampled_phrases = rng.choices(
        words + fixed_phrases, [1 / (1 + n % 31) for n in range(61)], k=n_phrases
    )
    return "".join(
        phrase + rng.choice([" "] * 20 + ["\t", "  ", ". ", "!", "\n", "\x0b"])
        for phrase in sampled_phrases
    )


ROWS = [
    *(
        (n, generate_phrase_text(n, 4000), lang)
        for n, lang in enumerate(["aa", "bb", None, "und", ""])
    ),
    *[(7, "No no no no no no. Tied pair, tied too; even pair, even too", "cc")] * 6,
    (8, "too rare", "dd"),
    *EDGE_CASE_ROWS,
]


@pytest.mark.parametrize(
    "settings",
    [
        CollocationSettings(top=12, min_count=5, first_wave=10),
        CollocationSettings(min_count=5),
        CollocationSettings(top=3, min_count=5, max_words=2),
    ],
)
def test_top_phrases_match_brute_force(spark, settings):
    assert collect_sorted_rows(
        mine_collocations(create_documents_df(spark, ROWS), settings)
    ) == reference_collocations(ROWS, settings)


def test_saturated_prefilter_and_partitioned_tie_ranking_preserve_results(
    spark, monkeypatch
):
    monkeypatch.setattr(prefilter, "FILTER_WORDS", 4)
    monkeypatch.setattr(collocations, "RANKED_PER_TASK", 1)
    rows = [
        ROWS[0],
        *[(1, ". ".join(f"left{n} right{n}" for n in range(60)), "ties")] * 5,
    ]
    settings = CollocationSettings(top=4, min_count=5, max_words=5, first_wave=40)
    assert collect_sorted_rows(
        mine_collocations(create_documents_df(spark, rows), settings)
    ) == reference_collocations(rows, settings)


def test_prunes_phrases_with_upper_bound_below_threshold(spark, monkeypatch):
    original_extensions = PhraseCounter.extensions
    extension_dfs = []

    def spy_extensions(*args, **kwargs):
        extension_dfs.append(original_extensions(*args, **kwargs))
        return extension_dfs[-1]

    monkeypatch.setattr(PhraseCounter, "extensions", spy_extensions)
    rng = random.Random(0)
    noise_text = " ".join(rng.choices("abcdef", k=20_000))
    rows = [
        (1, noise_text, "aa"),
        *[(2, "new york. los angeles. rio de janeiro", "aa")] * 30,
    ]
    result_df = mine_collocations(
        create_documents_df(spark, rows), CollocationSettings(top=3, first_wave=3)
    )
    assert [row[2] for row in collect_sorted_rows(result_df)] == [
        "los angeles",
        "new york",
        "rio de janeiro",
    ]
    assert [row.phrase for df in extension_dfs[1:] for row in df.collect()] == [
        "rio de janeiro"
    ]


def test_phrases_spanning_window_boundaries_are_counted_once(spark):
    repeated_phrase = "".join(f"{letter * 30} " for letter in "abcde")
    rows = [
        (1, repeated_phrase * (5 * WINDOW_BYTES // 2 // len(repeated_phrase)), "aa")
    ]
    settings = CollocationSettings()
    assert collect_sorted_rows(
        mine_collocations(create_documents_df(spark, rows), settings)
    ) == reference_collocations(rows, settings)


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 2**62 + 1
    left_count = 2**63 - 1
    right_count = 2**62 + 3
    counts_df = spark.createDataFrame(
        [
            (phrase_count, left_count, right_count),
            (phrase_count, phrase_count, phrase_count + 1),
        ],
        "a long, l long, r long",
    )
    assert collect_sorted_rows(counts_df.select(split_score("a", "l", "r"))) == [
        (2_000_000 * phrase_count // (left_count + right_count),),
        (999_999,),
    ]


def test_empty_input_returns_no_phrases(spark):
    result_df = mine_collocations(create_documents_df(spark, []))
    assert result_df.count() == 0 and result_df.columns == [
        "lang",
        "rank",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    ]
