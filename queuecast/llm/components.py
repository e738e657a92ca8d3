"""Connected components of a graph with 64-bit node ids, computed by iterative contraction."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.functions.hashing import splitmix64
from queuecast.operators.distribution import skew_join
from queuecast.sources.workspace import materialize

EDGE_SCHEMA = "left long, right long"
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and component ``label`` for each endpoint of the (``left``, ``right``) edges.

    A label is the id of an arbitrary node in the component. Self-loops are ignored.

    Each task runs union-find on a bounded partition of the edges. Edges are not partitioned by node, so neither
    high-degree nodes nor giant components cause skew. Each node is then merged into the first-ranked root that
    any task assigned it, and the edges remaining between merged nodes form the next, smaller graph. Roots are
    ranked in a new pseudorandom order at every level, so long chains also shrink by a constant factor.
    """
    labels_by_level: list[DataFrame] = []
    edges = materialize(edges.filter(F.col("left") != F.col("right")), "links")
    while n_edges := edges.count():
        find_roots = functools.partial(_find_local_roots, level=len(labels_by_level))
        partitioned_edges = edges.repartition(math.ceil(n_edges / links_per_task))
        roots = partitioned_edges.mapInArrow(
            find_roots, "node long, label long, priority long"
        )
        labels_by_level.append(
            materialize(
                roots.groupBy("node").agg(F.min_by("label", "priority").alias("label")),
                "labels",
            )
        )
        if n_edges <= links_per_task:
            break
        edges = materialize(_contract_edges(edges, labels_by_level[-1]), "links")
    if not labels_by_level:
        return edges.toDF("node", "label")
    return functools.reduce(
        lambda acc, labels: _relabel(labels, "label", acc), reversed(labels_by_level)
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each ``left``/``right`` index pair in place. ``roots`` maps each index to its set's minimum."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["left"].to_numpy(), batch["right"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    endpoints = np.concatenate(edge_arrays, axis=1).ravel()
    hashes = splitmix64(splitmix64(endpoints.view(np.uint64)) + np.uint64(level)).view(
        np.int64
    )
    priorities, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = np.arange(len(priorities))
    union_sets(roots, *node_indices.reshape(2, -1))
    yield pa.record_batch(
        {"node": nodes, "label": nodes[roots], "priority": priorities[roots]}
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabeled = _relabel(_relabel(edges, "left", labels), "right", labels).filter(
        F.col("left") != F.col("right")
    )
    return relabeled.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    ).distinct()


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = skew_join(df, labels.toDF(column, "merged_into"), column, "left")
    return joined.withColumn(column, F.coalesce("merged_into", column)).select(
        df.columns
    )
