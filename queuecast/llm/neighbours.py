"""Exact k-nearest-neighbour search by inner product, implemented as a block matrix join on int8 codes.

Vectors are quantised once, and only their codes are replicated across tiles, each of which pairs a query block with a
candidate block. The product of the codes estimates each score within a known error bound, which safely prunes nearly
all pairs. The remaining pairs are rescored on the original vectors, which are shuffled once, so the result is
identical to a brute-force search.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from queuecast.llm.tasks import from_offsets_and_bytes, to_offsets_and_bytes
from queuecast.operators.distribution import disable_broadcast, repartition_by_keys
from queuecast.sources.workspace import materialize

BLOCK_KEYS = ["n_dimensions", "candidate_block"]
TILE_KEYS = [*BLOCK_KEYS, "query_block"]
MAX_CODE = 127
# Bytes of metadata shuffled with each vector's codes: id, scale, norm and error.
CODE_OVERHEAD = 32
# Size limits for one working array in a task: total values and number of queries.
STRIP_VALUES, STRIP_QUERIES = 1 << 20, 128
# A tile lists at most this many times k candidates per query. If more remain, its whole block is scored exactly.
CANDIDATES_PER_NEIGHBOUR = 4
# Safety margin added to the error bounds, relative to a vector's norm, to cover floating-point rounding.
ROUNDING_TOLERANCE = 1e-9

_BOUNDS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "candidate_block": pa.int32(),
        "lower": pa.list_(pa.float64()),
        "upper": pa.list_(pa.float64()),
        "ids": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class TileSettings:
    """Maximum bytes of query and candidate codes that a task holds at once. These limits do not affect the result."""

    query_bytes: int = 16 * 1024 * 1024
    candidate_bytes: int = 32 * 1024 * 1024

    def blocks(
        self, query_bytes: int, candidate_bytes: int, n_tasks: int
    ) -> tuple[int, int]:
        """Return the smallest query and candidate block counts that fit the limits and still give each task a tile."""
        n_candidate_blocks = max(
            math.ceil(candidate_bytes / self.candidate_bytes), math.isqrt(2 * n_tasks)
        )
        return (
            max(
                math.ceil(query_bytes / self.query_bytes),
                n_tasks // n_candidate_blocks,
                1,
            ),
            n_candidate_blocks,
        )


class QuantisedVectors(NamedTuple):
    """Vectors approximated as ``scale * codes``, with the norms of the approximation and the quantisation error."""

    codes: np.ndarray
    scale: np.ndarray
    norm: np.ndarray
    error: np.ndarray

    def rows(self, row_slice: slice) -> QuantisedVectors:
        """Return the vectors selected by ``row_slice``."""
        return QuantisedVectors(*(values[row_slice] for values in self))


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    tiling: TileSettings = TileSettings(),
) -> DataFrame:
    """Return each query's ``k`` nearest candidates as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the inner product in double precision, with
    ties broken by the smaller id. Each query is compared with all candidates of the same dimension, except the one
    with its own id. Rows are dropped if the id is null, or if the vector is null, zero or has a null or non-finite
    component. Rows with the same id are deduplicated by keeping the lexicographically greatest vector.
    """
    queries = materialize(_filter_valid_vectors(queries), "queries")
    candidates = materialize(_filter_valid_vectors(candidates), "candidates")
    quantised_dfs = _quantise_vectors(queries), _quantise_vectors(candidates)
    n_bytes = (
        df.agg(F.sum(F.col("n_dimensions") + CODE_OVERHEAD)).first()[0] or 0
        for df in quantised_dfs
    )
    n_query_blocks, n_candidate_blocks = tiling.blocks(
        *n_bytes, queries.sparkSession.sparkContext.defaultParallelism
    )
    candidate_ids = _prune_candidates(
        _compute_tile_bounds(*quantised_dfs, n_query_blocks, n_candidate_blocks, k), k
    )

    def rescore(block_queries: pa.Table, block_candidates: pa.Table) -> pa.Table:
        return _score_exactly(block_queries, block_candidates, k)

    query_vectors = disable_broadcast(queries.withColumnRenamed("vec_id", "query_id"))
    query_groups = _repartition_and_group(
        candidate_ids.join(query_vectors, "query_id"), BLOCK_KEYS
    )
    candidate_groups = _repartition_and_group(
        candidates.withColumn("candidate_block", _assign_block(n_candidate_blocks)),
        BLOCK_KEYS,
    )
    shortlists = query_groups.cogroup(candidate_groups).applyInArrow(
        rescore, "query_id long, ids array<long>, scores array<double>"
    )
    by_query = shortlists.repartition("query_id").sortWithinPartitions("query_id")
    merged = by_query.mapInArrow(
        lambda batches: _merge_shortlists(batches, k), shortlists.schema
    )
    ranked = merged.select(
        "query_id", "scores", F.posexplode("ids").alias("position", "vec_id")
    )
    score = F.col("scores")[F.col("position")]
    return ranked.select(
        "query_id",
        (F.col("position") + 1).alias("rank"),
        "vec_id",
        score.alias("score"),
    )


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Quantise non-zero vectors to int8, scaling each row so that its largest absolute component is ``MAX_CODE``."""
    scale = np.abs(vectors).max(axis=1).astype(np.float64) / MAX_CODE
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    dequantised = codes * scale[:, None]
    norm = np.linalg.norm(dequantised, axis=1)
    return QuantisedVectors(
        codes,
        scale,
        norm,
        np.linalg.norm(vectors - dequantised, axis=1) + ROUNDING_TOLERANCE * norm,
    )


def score_bounds(
    queries: QuantisedVectors, candidates: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on all inner products, applying Cauchy-Schwarz to the quantisation errors."""
    # NumPy has no fast integer matmul. A floating-point matmul is exact as long as the sums fit in the significand.
    exact_dtype = (
        np.float32 if queries.codes.shape[1] * MAX_CODE**2 < 1 << 24 else np.float64
    )
    product = queries.codes.astype(exact_dtype) @ candidates.codes.astype(exact_dtype).T
    estimate = product * np.outer(queries.scale, candidates.scale)
    max_error = np.stack([queries.error, queries.norm + queries.error], 1) @ np.stack(
        [candidates.norm, candidates.error]
    )
    return estimate - max_error, estimate + max_error


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid = vectors.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    deduplicated = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )
    return deduplicated.withColumn("n_dimensions", F.size("embedding"))


def _quantise_vectors(vectors: DataFrame) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, batches):
            for n_dimensions in table["n_dimensions"].unique():
                group = table.filter(pc.equal(table["n_dimensions"], n_dimensions))
                codes, *metadata = quantise(_unpack_vectors(group)[1])
                packed = from_offsets_and_bytes(
                    codes.ravel(),
                    np.arange(0, codes.size + 1, codes.shape[1]),
                    pa.large_binary(),
                )
                columns = [
                    group["vec_id"],
                    group["n_dimensions"],
                    packed.cast(pa.binary()),
                    *metadata,
                ]
                yield from pa.table(
                    columns, ["vec_id", "n_dimensions", *QuantisedVectors._fields]
                ).to_batches()

    schema = "vec_id long, n_dimensions int, codes binary, scale double, norm double, error double"
    return materialize(vectors.mapInArrow(encode, schema), "codes")


def _assign_block(n_blocks: int) -> Column:
    return F.pmod(F.hash("vec_id"), F.lit(n_blocks))


def _repartition_and_group(df: DataFrame, keys: list[str]) -> GroupedData:
    return repartition_by_keys(df, keys).groupBy(keys)


def _compute_tile_bounds(
    queries: DataFrame,
    candidates: DataFrame,
    n_query_blocks: int,
    n_candidate_blocks: int,
    k: int,
) -> DataFrame:
    """Run :func:`_bound_tile` on every tile, returning one row of score bounds per query and candidate block."""

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_block_col: str,
        n_other_blocks: int,
    ) -> GroupedData:
        replicated = df.withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
        )
        return _repartition_and_group(
            replicated.withColumn(block_col, _assign_block(n_blocks)), TILE_KEYS
        )

    def compute_bounds(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _bound_tile(tile_queries, tile_candidates, k), _BOUNDS_SCHEMA
        )

    query_groups = group_by_tile(
        queries, "query_block", n_query_blocks, "candidate_block", n_candidate_blocks
    )
    candidate_groups = group_by_tile(
        candidates, "candidate_block", n_candidate_blocks, "query_block", n_query_blocks
    )
    return materialize(
        query_groups.cogroup(candidate_groups).applyInArrow(
            compute_bounds, from_arrow_schema(_BOUNDS_SCHEMA)
        ),
        "score-bounds",
    )


def _prune_candidates(tile_bounds: DataFrame, k: int) -> DataFrame:
    """Keep the ``ids`` whose upper bound is at least the query's k-th highest lower bound across all blocks.

    Returns one row per query and block with candidates left. Null ``ids`` means the whole block must be scored.
    """
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("bar"))
    lower_bounds = tile_bounds.select("query_id", F.explode("lower").alias("bar"))
    ranked = lower_bounds.withColumn("place", F.row_number().over(rank_window))
    with_threshold = tile_bounds.join(
        disable_broadcast(ranked.where(F.col("place") == k)), "query_id", "left"
    ).fillna(-math.inf, "bar")
    n_remaining = F.size(F.filter("upper", lambda upper: upper >= F.col("bar")))
    ids = F.when(
        n_remaining < CANDIDATES_PER_NEIGHBOUR * k, F.slice("ids", 1, n_remaining)
    )
    return with_threshold.where(n_remaining > 0).select(
        "query_id", "candidate_block", ids.alias("ids")
    )


def _unpack_vectors(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = vectors["embedding"].combine_chunks().flatten().to_numpy()
    return vectors["vec_id"].to_numpy(), components.reshape(len(vectors), -1)


def _unpack_codes(table: pa.Table) -> tuple[np.ndarray, QuantisedVectors]:
    _, codes = to_offsets_and_bytes(
        table["codes"].combine_chunks().cast(pa.large_binary())
    )
    metadata = (table[name].to_numpy() for name in QuantisedVectors._fields[1:])
    return table["vec_id"].to_numpy(), QuantisedVectors(
        codes.view(np.int8).reshape(len(table), -1), *metadata
    )


def _bound_tile(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` ``lower`` bounds in a tile and the unpruned ``ids``, by ``upper`` descending."""
    if not len(queries) or not len(candidates):
        return
    (query_ids, query_codes), (candidate_ids, candidate_codes) = _unpack_codes(
        queries
    ), _unpack_codes(candidates)
    block_id = candidates["candidate_block"][0].as_py()
    for chunk in _iter_slices(len(query_ids), STRIP_QUERIES):
        rows, top_candidates = [], _top_by_upper_bound(
            query_ids[chunk],
            query_codes.rows(chunk),
            candidate_ids,
            candidate_codes,
            CANDIDATES_PER_NEIGHBOUR * k,
        )
        for query_id, lower, upper, top_ids in zip(query_ids[chunk], *top_candidates):
            top_lower = np.sort(lower)[-k:]
            keep_mask = (upper >= top_lower[0]) & (top_ids != query_id)
            rows.append(
                (query_id, block_id, top_lower, upper[keep_mask], top_ids[keep_mask])
            )
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], schema=_BOUNDS_SCHEMA
        )


def _top_by_upper_bound(
    query_ids: np.ndarray,
    queries: QuantisedVectors,
    candidate_ids: np.ndarray,
    candidates: QuantisedVectors,
    limit: int,
) -> list[np.ndarray]:
    """Return the lower bounds, upper bounds and ids of each query's top candidates, by upper bound descending."""
    chunk_results = []
    for chunk in _iter_slices(len(candidate_ids), STRIP_VALUES // STRIP_QUERIES):
        lower, upper = score_bounds(queries, candidates.rows(chunk))
        self_matches = np.nonzero(query_ids[:, None] == candidate_ids[chunk])
        lower[self_matches] = upper[self_matches] = -np.inf
        top = upper.argpartition(max(0, upper.shape[1] - limit), axis=1)[:, -limit:]
        chunk_results.append(
            (
                np.take_along_axis(lower, top, 1),
                np.take_along_axis(upper, top, 1),
                candidate_ids[chunk][top],
            )
        )
    combined = [np.hstack(columns) for columns in zip(*chunk_results)]
    top = np.argsort(-combined[1], axis=1)[:, :limit]
    return [np.take_along_axis(values, top, 1) for values in combined]


def _score_exactly(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Score a block's unpruned candidates on the original vectors and return each query's top ``k``, best first."""
    if not len(queries):
        return _build_shortlist_table([])
    (ids, candidate_vectors), shortlists = (
        _unpack_vectors(candidates.sort_by("vec_id")),
        [],
    )
    for query_id, unpruned_ids, embedding in zip(
        queries["query_id"].to_numpy(), queries["ids"], queries["embedding"]
    ):
        rows = (
            ids.searchsorted(np.sort(unpruned_ids.values))
            if unpruned_ids.is_valid
            else np.flatnonzero(ids != query_id)
        )
        query_vector, chunks = embedding.values.to_numpy().astype(
            np.float64
        ), _iter_slices(len(rows), STRIP_VALUES // len(embedding) + 1)
        # Sum row by row so that identical vectors get identical scores regardless of their position.
        scores = np.concatenate(
            [
                (candidate_vectors[rows[chunk]] * query_vector).sum(axis=1)
                for chunk in chunks
            ]
        )
        top_k = np.argsort(-scores, kind="stable")[:k]
        shortlists.append((query_id, ids[rows[top_k]], scores[top_k]))
    return _build_shortlist_table(shortlists)


def _iter_slices(length: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, length, step))


def _merge_shortlists(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Merge each query's shortlists into its top ``k`` with a bounded heap. Rows of a query must be adjacent."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    merged = []
    for query_id, shortlists in itertools.groupby(rows, key=lambda row: row[0]):
        heap_entries = (
            (-score, vec_id)
            for _, ids, scores in shortlists
            for vec_id, score in zip(ids, scores)
        )
        top_k = heapq.nsmallest(k, heap_entries)
        merged.append(
            (query_id, [vec_id for _, vec_id in top_k], [-score for score, _ in top_k])
        )
        if len(merged) * k >= STRIP_VALUES:
            yield from _build_shortlist_table(merged).to_batches()
            merged = []
    yield from _build_shortlist_table(merged).to_batches()


def _build_shortlist_table(rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "ids": pa.list_(pa.int64()),
            "scores": pa.list_(pa.float64()),
        }
    )
    return pa.table(
        [[row[i] for row in rows] for i in range(len(schema))], schema=schema
    )
