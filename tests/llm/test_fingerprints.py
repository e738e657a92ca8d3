"""Test SimHash fingerprints against a bitwise reference and fingerprint matching against brute force."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from queuecast.llm import fingerprints, words
from queuecast.llm.fingerprints import (
    SearchSettings,
    fingerprint_documents,
    match_fingerprints,
    plan_permuted_tables,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_sorted_rows,
    create_documents_df,
    sort_rows,
    generate_text,
    replace_words,
)


def plain_fingerprint(text):
    counts = Counter(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))
    weighted_hashes = [
        (xxhash.xxh64_intdigest(word), min(len(word), 16) * n.bit_length())
        for word, n in counts.items()
    ]
    bit_sums = (
        sum(
            weight if word_hash >> bit & 1 else -weight
            for word_hash, weight in weighted_hashes
        )
        for bit in range(64)
    )
    return sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)


def reference_matches(ids, simhashes, radius):
    """Return each row's neighbour count within the Hamming radius and the minimum id of its connected component."""
    bits = np.array(simhashes, np.uint64)
    adjacency = reachable = np.bitwise_count(bits[:, None] ^ bits) <= radius
    while not np.array_equal(
        expanded := reachable.astype(float) @ reachable > 0, reachable
    ):
        reachable = expanded
    group_ids = [
        min((ids[i] for i in np.flatnonzero(row) if ids[i] is not None), default=None)
        for row in reachable
    ]
    return list(zip((adjacency.sum(axis=1) - 1).tolist(), group_ids))


def test_fingerprints_match_counts_and_groups_equal_reference(spark):
    text = generate_text(1, 3000)
    rows = [
        (3, text),
        (1, replace_words(text, [5])),
        (2, text.upper().replace(" ", ", ")),
        *EDGE_CASE_ROWS,
    ]
    ids = [row[0] for row in rows]
    simhashes = [plain_fingerprint(row[1]) for row in rows]
    matches = reference_matches(ids, simhashes, 3)
    expected = [
        (i, f"{simhash:016x}", *match, "extra")
        for i, simhash, match in zip(ids, simhashes, matches)
    ]
    assert collect_sorted_rows(
        fingerprint_documents(create_documents_df(spark, rows), kept=["label"])
    ) == sort_rows(expected)
    assert [row[2:4] for row in expected[:3]] == [(2, 1)] * 3


@pytest.mark.parametrize(
    ("settings", "chance_neighbours"),
    [
        (SearchSettings(), 64),
        (SearchSettings(4, longest_run=30, entries_at_once=500), 1e-3),
        (SearchSettings(0), 64),
    ],
)
def test_permuted_tables_find_each_pair_within_radius_once(
    spark, monkeypatch, settings, chance_neighbours
):
    monkeypatch.setattr(fingerprints, "CHANCE_NEIGHBOURS", chance_neighbours)
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(40)]
    simhashes = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for centre in rng.choices(centres, [20] + [1] * 39, k=600)
    ]
    signed_hashes = np.array(simhashes, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        list(enumerate(signed_hashes)), "doc_id long, fingerprint long"
    )
    expected = {
        (simhash, *match)
        for simhash, match in zip(
            signed_hashes, reference_matches(range(600), simhashes, settings.radius)
        )
    }
    assert collect_sorted_rows(match_fingerprints(fingerprints_df, settings)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("n_fingerprints", "n_tables"), [(0, 4), (10**6, 4), (10**9, 10), (10**11, 20)]
)
def test_table_plan_scales_with_input_and_tolerates_any_three_bit_flips(
    n_fingerprints, n_tables
):
    prefixes = [
        set(itertools.chain(*table))
        for table in plan_permuted_tables(n_fingerprints, 3)
    ]
    assert len(prefixes) == n_tables
    assert all(
        any(prefix.isdisjoint(bits) for prefix in prefixes)
        for bits in itertools.combinations(range(64), 3)
    )


def test_similarity_decreases_with_fraction_of_words_replaced(spark):
    replaced_counts = {"same": 0, "retouched": 20, "halved": 200, "rewritten": 400}
    texts = [generate_text(n, 400, "bb") for n in range(40)]
    rows = [
        (n, text, *(replace_words(text, range(k)) for k in replaced_counts.values()))
        for n, text in enumerate(texts)
    ]
    versions_df = spark.createDataFrame(rows, ["doc_id", "text", *replaced_counts])
    mean_similarity = (
        fingerprint_documents(versions_df, compared=list(replaced_counts))
        .toPandas()
        .filter(like="near_")
        .mean()
    )
    assert mean_similarity.tolist() == pytest.approx([1, 0.91, 0.7, 0.5], abs=0.04)


@pytest.mark.parametrize("window_bytes", [1, 50, 4000])
def test_fingerprint_is_independent_of_window_size(monkeypatch, window_bytes):
    monkeypatch.setattr(words, "WINDOW_BYTES", window_bytes)
    texts = [
        generate_text(1, 800),
        *(text or "" for doc_id, text in EDGE_CASE_ROWS if doc_id != 907),
    ]
    assert fingerprints.compute_simhashes(pa.array(texts)).view(
        np.uint64
    ).tolist() == list(map(plain_fingerprint, texts))
    assert fingerprints.compute_simhashes(pa.array(["", ""])).tolist() == [0, 0]


def test_empty_input_returns_no_fingerprints(spark):
    assert fingerprint_documents(create_documents_df(spark, [])).count() == 0
