"""Test nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from queuecast.llm.neighbours import (
    TileSettings,
    nearest_neighbours,
    quantise,
    score_bounds,
)
from tests.llm.corpus import collect_sorted_rows, with_conflicting_columns

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [None] + [1.0] * 15,
    [math.nan] + [1.0] * 15,
    [-math.inf] + [1.0] * 15,
]


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


@pytest.mark.parametrize(
    "tiling", [TileSettings(), TileSettings(query_bytes=300, candidate_bytes=2000)]
)
def test_neighbours_match_brute_force(spark, tiling):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 16)) * rng.lognormal(size=(400, 1))).astype(
        np.float32
    )
    vectors[np.arange(400) % 3 > 0] = vectors[0] * 4
    valid_rows = list(enumerate(vectors.tolist()))
    edge_case_rows = [
        (1000 + 20 * i, vector) for i, vector in enumerate(INVALID_VECTORS)
    ] + [(None, [9.0] * 16), valid_rows[20]]
    vectors_df = table(spark, valid_rows + edge_case_rows)
    expected = []
    for query_id, query in valid_rows[::20]:
        candidates = sorted(
            (-math.fsum(map(math.prod, zip(query, v))), i)
            for i, v in valid_rows
            if i != query_id
        )
        expected += [
            (query_id, rank, i, pytest.approx(-score, rel=1e-12))
            for rank, (score, i) in enumerate(candidates[:10], 1)
        ]
    assert (
        collect_sorted_rows(
            nearest_neighbours(
                vectors_df.filter("vec_id % 20 = 0"), vectors_df, 10, tiling
            )
        )
        == expected
    )


def test_returns_all_same_dimension_candidates_when_fewer_than_k(spark):
    vectors_df = table(spark, [(0, [1.0, 2.0]), (1, [-1.0, 0.0]), (2, [1.0, 1.0, 1.0])])
    assert collect_sorted_rows(nearest_neighbours(vectors_df, vectors_df, 20)) == [
        (0, 1, 1, -1.0),
        (1, 1, 0, -1.0),
    ]
    assert nearest_neighbours(vectors_df, table(spark, []), 20).count() == 0


@pytest.mark.parametrize("n_dimensions", [1, 64, 2000])
def test_score_bounds_are_valid_and_tight(n_dimensions):
    rng = np.random.default_rng(n_dimensions)
    vectors = rng.normal(size=(200, n_dimensions)) * 10.0 ** rng.integers(
        -20, 20, (200, 1)
    )
    lower, upper = score_bounds(quantise(vectors), quantise(vectors))
    scores = vectors @ vectors.T
    norms = np.linalg.norm(vectors, axis=1)
    assert (
        (lower <= scores).all()
        and (scores <= upper).all()
        and (upper - lower < 0.06 * np.outer(norms, norms)).all()
    )
