"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import itertools
import random
import re

import pytest
import xxhash

from queuecast.llm.components import connected_components
from queuecast.llm.simhash import (
    SimHashSettings,
    link_similar_fingerprints,
    drop_near_duplicates,
    plan_grid_axes,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_sorted_rows,
    create_documents_df,
    sort_rows,
    generate_text,
    replace_words,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def partition(edges):
    components = {}
    for left, right in edges:
        merged = components.get(left, frozenset([left])) | components.get(
            right, frozenset([right])
        )
        components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(values, max_distance):
    return [
        (a, b)
        for a, b in itertools.combinations(set(values), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


ROWS = [
    *((i, generate_text(i, 60)) for i in range(20)),
    *(
        (100 + i, replace_words(generate_text(50, 300), range(0, 40 * (i % 5), 40 + i)))
        for i in range(30)
    ),
    (200, generate_text(3, 60).upper().replace(" ", "\n ")),
    (201, "two words"),
    *EDGE_CASE_ROWS,
]


def expected_groups():
    fingerprints = [reference_fingerprint(text) for _, text in ROWS]
    groups = partition(find_pairs_within_distance(fingerprints, 4))
    for (doc_id, _), fingerprint in zip(ROWS, fingerprints):
        group = groups.get(fingerprint, frozenset([fingerprint]))
        member_ids = [
            other_id
            for (other_id, _), other_fingerprint in zip(ROWS, fingerprints)
            if other_fingerprint in group
        ]
        yield doc_id, f"{fingerprint:016x}", min(
            (i for i in member_ids if i is not None), default=None
        ), len(member_ids), group


def test_groups_match_brute_force(spark):
    assert collect_sorted_rows(
        near_duplicate_groups(create_documents_df(spark, ROWS))
    ) == sort_rows(row[:4] for row in expected_groups())


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = create_documents_df(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = collect_sorted_rows(deduplicated_df)
    assert deduplicated_df.columns == docs_df.columns and set(rows) <= set(
        collect_sorted_rows(docs_df)
    )
    assert [row[:1] for row in rows] == sort_rows(
        {row[4]: row[2:3] for row in expected_groups()}.values()
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "settings",
    [SimHashSettings(block_points=20), SimHashSettings(3, 6, segment_bits=8)],
)
def test_skewed_cell_preserves_connectivity_with_fewer_edges(spark, settings):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 7)))
        for _ in range(600)
    )
    fingerprints = [
        ((rng.choice(centres) ^ mask) + 2**63) % 2**64 - 2**63 for mask in flip_masks
    ]
    edges = link_similar_fingerprints(
        spark.createDataFrame([(v,) for v in fingerprints], "fingerprint long"),
        settings,
    ).collect()
    pairs = find_pairs_within_distance(fingerprints, settings.max_distance)
    assert partition(edges) == partition(pairs) and len(set(edges)) < len(pairs)


@pytest.mark.parametrize("n_points", [10**3, 10**7, 10**10])
def test_points_within_max_distance_share_a_grid_cell_at_any_scale(n_points):
    grids = plan_grid_axes(n_points, SimHashSettings())
    assert len(grids) <= 210
    for segments in itertools.combinations(range(32), 4):
        changed_mask = sum(3 << 2 * segment for segment in segments)
        assert any(not axes_mask & changed_mask for axes_mask in grids)


def test_connected_components_handles_chain_and_star_graphs_with_small_tasks(spark):
    edges = (
        [(i, i + 1) for i in range(80)]
        + [(-5, 1000 + i) for i in range(60)]
        + [(500, 501), (501, 500)]
    )
    labels = connected_components(
        spark.createDataFrame(edges, "left long, right long"), links_per_task=50
    ).collect()
    assert (
        partition(labels) == partition(edges)
        and len({row.label for row in labels}) == 3
    )
