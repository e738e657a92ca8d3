"""Test spelling variant grouping against brute-force edit enumeration. Misspellings are intentional test data."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from queuecast.llm import pivotal_grams
from queuecast.llm.pivotal_grams import choose_pivots
from queuecast.llm.spelling_variants import (
    VariantSettings,
    group_spelling_variants,
    extract_word_occurrences,
)
from tests.llm.corpus import EDGE_CASE_ROWS, collect_sorted_rows, create_documents_df


def reference_variants(occurrences, settings=VariantSettings()):
    raw_counts = Counter(
        word for word in occurrences if word and len(word) >= settings.min_length
    )
    counts = {
        word: count for word, count in raw_counts.items() if count >= settings.min_count
    }
    letters = ["", *set("".join(counts))]
    neighbours = {}
    forms = {}
    for word in counts:
        edits = itertools.product(range(len(word) + 1), letters, (0, 1))
        neighbours[word] = counts.keys() & {
            word[:pos] + letter + word[pos + skip :] for pos, letter, skip in edits
        } - {word}
        best = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        forms[word] = (
            best if best and counts[best] >= settings.dominance * counts[word] else None
        )

    def find_root(word):
        return find_root(forms[word]) if forms[word] else word

    return [
        (
            word,
            forms[word],
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(forms[word]),
        )
        for word in sorted(counts)
    ]


def table(spark, words):
    occurrences_df = spark.createDataFrame(
        pa.table({"word": pa.array(words, pa.string())})
    ).coalesce(3)
    return occurrences_df.withColumns(
        dict.fromkeys(["n", "form", "root", "posting", "odd.name"], F.lit("extra"))
    )


@pytest.mark.parametrize(
    "settings",
    [VariantSettings(), VariantSettings(min_length=4, comparisons_per_entry=2)],
)
def test_forms_and_neighbour_counts_match_brute_force(spark, settings):
    rng = random.Random(1)
    words = [None, "", "short"] * 3
    for alphabet, n_stems in {
        "ab": 300,
        "abé": 300,
        "abcdefghijÿ": 200,
        "aš🙂ɡ": 100,
    }.items():
        for stem in (
            "".join(rng.choices(alphabet, k=rng.randint(4, 11))) for _ in range(n_stems)
        ):
            edits = ((rng.randint(0, len(stem)), rng.randint(0, 1)) for _ in range(3))
            spellings = [
                stem,
                *(
                    stem[:pos] + rng.choice(["", *alphabet]) + stem[pos + skip :]
                    for pos, skip in edits
                ),
            ]
            words += [
                word
                for word in spellings
                for _ in range(rng.choice([1, 2, 2, 3, 20, 20]))
            ]
    expected = reference_variants(words, settings)
    assert (
        collect_sorted_rows(group_spelling_variants(table(spark, words), settings))
        == expected
    )
    assert sum(row[1] is not None for row in expected) > 300


def test_chains_resolve_to_root_and_ties_break_lexicographically(spark):
    counts = {
        "Spelling": 2000,
        "speling": 200,
        "spelinG": 0,
        "spelinq": 20,
        "spelinqs": 2,
        "ÉÉÉÉÉÉÉ": 2,
    }
    counts |= {
        "tiedbee": 20,
        "tiedaee": 20,
        "tiedcee": 2,
        "éÉÉÉÉÉÉ": 19,
        "x" * 5001: 20,
        "x" * 5000: 1,
    }
    text = "".join(
        f"{word}{separator}"
        for word, n in counts.items()
        for separator in itertools.islice(itertools.cycle("1 ş"), n)
    )
    occurrences_df = extract_word_occurrences(
        create_documents_df(
            spark, [(1, text), *(row for row in EDGE_CASE_ROWS if row[0] != 907)]
        )
    )
    variants = {
        row[0]: row[1:]
        for row in collect_sorted_rows(group_spelling_variants(occurrences_df))
    }
    assert variants["spelinqs"] == ("spelinq", "spelling", 2, 1, 20)
    assert variants["spelling"] == (None, "spelling", 2000, 1, None)
    assert variants["tiedcee"] == ("tiedaee", "tiedaee", 2, 2, 20)
    assert variants["ÉÉÉÉÉÉÉ"] == (None, "ÉÉÉÉÉÉÉ", 2, 1, None)
    assert variants["x" * 5000] == ("x" * 5001, "x" * 5001, 2, 1, 20)


def test_shared_rare_grams_do_not_cause_all_pairs_comparison(spark, monkeypatch):
    original_fn = pivotal_grams._uncrowded
    captured_dfs = []
    monkeypatch.setattr(
        pivotal_grams,
        "_uncrowded",
        lambda *args: captured_dfs.append(original_fn(*args)) or captured_dfs[0],
    )
    rng = random.Random(3)
    words = ["wxyz" + "".join(rng.choices("ab", k=20)) for _ in range(3000)] * 2
    assert collect_sorted_rows(
        group_spelling_variants(table(spark, words))
    ) == reference_variants(words)
    n_pairs = F.count_if("is_pivot") * F.count_if(~F.col("is_pivot"))
    assert (
        captured_dfs[0]
        .groupBy("posting")
        .agg(n_pairs.alias("n"))
        .agg(F.sum("n"))
        .first()[0]
        < 3000**2 / 20
    )


def test_pivots_are_lowest_cost_disjoint_grams():
    rng = np.random.default_rng(0)
    positions = rng.permuted(np.tile(np.arange(7), (300, 1)), axis=1)[:, :3]
    costs = rng.random((300, 3))
    for pivots, row_positions, row_costs in zip(
        choose_pivots(positions, costs), positions, costs
    ):
        disjoint_pairs = [
            (i, j)
            for i, j in itertools.permutations(range(3), 2)
            if row_positions[j] - row_positions[i] >= 2
        ]
        assert list(pivots) == list(
            row_positions[
                list(min(disjoint_pairs, key=lambda pair: row_costs[list(pair)].sum()))
            ]
        )


def test_empty_input_returns_no_variants(spark):
    assert (
        group_spelling_variants(
            extract_word_occurrences(create_documents_df(spark, []))
        ).count()
        == 0
    )
