"""Distributed training for series that are too large for one task, with many fits running in lockstep.

Rows are stored in a materialised table of blocks, each holding one serialised shard. The pending requests of all fits
are served together by a Spark job over the blocks. Blocks are binned once and checkpointed with their predictions
every few trees, so a task replays only the trees since the last checkpoint and the cost per tree stays constant.
Tasks are stateless, so any of them can be retried.

Regardless of how often a queue is sampled, its rows fall into a bounded number of pools: a few hundred per day. Blocks
pre-aggregate their rows by pool, and one task chooses all of a tree's splits from those sums, so a tree takes two
passes over the blocks. A fit with too many pools for one task takes one pass per level, plus one. Both paths produce
identical trees.
"""

from __future__ import annotations

import itertools
import math
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.models.trees import (
    FitCoroutine,
    ShardRequest,
    Shard,
    ValueCounts,
    compute_level_histograms,
)
from queuecast.sources.workspace import materialize

FIT_NUMBER = "fit_number"
TREES_BETWEEN_STORES = 16
# Each block replays the latest trees and builds its own histograms, so amortise that overhead over many rows.
ROWS_PER_BLOCK = 100_000
# If all tasks return at most this many cells in total, aggregate them on the driver to avoid a shuffle.
CELLS_ADDED_ON_DRIVER = 2_000_000
# A pool uses about 200 bytes during split selection.
POOLS_PER_TASK = 1_500_000

_BLOCKS = f"{FIT_NUMBER} long, n_pools long, shard binary"

Batches = Iterator[pa.RecordBatch]


def build_shard_blocks(
    rows: DataFrame,
    to_shard: Callable[[pa.Table], Shard],
    n_tasks: int,
    alike_in: Sequence[str] = (),
) -> DataFrame:
    """Materialise rows tagged with a :data:`FIT_NUMBER` as single-fit blocks, distributing each fit across all tasks.

    Rows are partitioned by the ``alike_in`` predictors, so that few pools are split across blocks.
    """

    def serialize_partition(batches: Batches) -> Batches:
        for fit_rows in _group_batches_by_fit(batches):
            yield _serialize_shard(fit_rows[FIT_NUMBER][0].as_py(), to_shard(fit_rows))

    partitioned = rows.repartition(n_tasks, *alike_in).sortWithinPartitions(
        FIT_NUMBER, *alike_in
    )
    return materialize(partitioned.mapInArrow(serialize_partition, _BLOCKS), "blocks")


def run_distributed_fits(
    blocks: DataFrame, fits: Mapping[int, FitCoroutine], task_size: float = 1.0
) -> dict[int, Any]:
    """Run each fit on its blocks and return the results keyed by fit number.

    A task processes at most ``task_size`` times :data:`POOLS_PER_TASK` pools.
    """
    requests = {fit_number: next(fit) for fit_number, fit in fits.items()}
    results = {}
    next_checkpoint, n_pools = dict.fromkeys(fits, 0), {}
    while requests:
        n_trees = {
            fit_number: request.progress.n_trees
            for fit_number, request in requests.items()
            if request.progress
        }
        # Shallow trees finish sooner, so any fit may be the first to need a checkpoint.
        if any(
            n_trees[fit_number] >= next_checkpoint[fit_number] for fit_number in n_trees
        ):
            blocks = _refresh_active_blocks(blocks, requests)
            next_checkpoint = {
                fit_number: n + TREES_BETWEEN_STORES
                for fit_number, n in n_trees.items()
            }
            n_pools = n_pools or dict(
                blocks.groupBy(FIT_NUMBER).sum("n_pools").collect()
            )
        compact_fits = {
            fit_number
            for fit_number, n in n_pools.items()
            if n <= POOLS_PER_TASK * task_size
        }
        for fit_number, responses in _next_answers(
            blocks, requests, compact_fits
        ).items():
            try:
                for response in responses:
                    requests[fit_number] = (
                        fits[fit_number]
                        .send(response)
                        .with_last_trees(TREES_BETWEEN_STORES)
                    )
            except StopIteration as stop:
                results[fit_number] = stop.value
                del requests[fit_number]
    return results


def _group_batches_by_fit(batches: Batches) -> Iterator[pa.Table]:
    """Regroup batches sorted by fit into single-fit tables of up to roughly :data:`ROWS_PER_BLOCK` rows."""
    chunks = (
        batch.filter(pc.equal(batch[FIT_NUMBER], fit_number))
        for batch in batches
        for fit_number in batch[FIT_NUMBER].unique()
    )
    for _, fit_chunks in itertools.groupby(
        chunks, key=lambda chunk: chunk[FIT_NUMBER][0].as_py()
    ):
        buffer, n_rows = [], 0
        for chunk in fit_chunks:
            if n_rows >= ROWS_PER_BLOCK:
                yield pa.Table.from_batches(buffer)
                buffer, n_rows = [], 0
            buffer.append(chunk)
            n_rows += len(chunk)
        yield pa.Table.from_batches(buffer)


def _serialize_shard(fit_number: int, shard: Shard) -> pa.RecordBatch:
    return pa.record_batch(
        {
            FIT_NUMBER: [fit_number],
            "n_pools": [shard.n_pools],
            "shard": [shard.to_bytes()],
        }
    )


def _deserialize_shards(
    batches: Batches, requests: Mapping[int, ShardRequest]
) -> Iterator[tuple[int, Shard]]:
    for batch in batches:
        for fit_number, shard in zip(batch[FIT_NUMBER].to_pylist(), batch["shard"]):
            if fit_number in requests:
                yield fit_number, Shard.from_bytes(shard.as_buffer())


def _refresh_active_blocks(
    blocks: DataFrame, questions: Mapping[int, ShardRequest]
) -> DataFrame:
    """Checkpoint the blocks of the active fits, binned and updated with the predictions of all completed trees."""

    def update_shards(batches: Batches) -> Batches:
        for fit_number, shard in _deserialize_shards(batches, questions):
            yield _serialize_shard(
                fit_number, shard.caught_up(questions[fit_number].progress)
            )

    return materialize(blocks.mapInArrow(update_shards, _BLOCKS), "blocks")


def _next_answers(
    blocks: DataFrame, questions: Mapping[int, ShardRequest], compact: set[int]
) -> dict[int, list]:
    """Return each fit's response, followed by those for the remaining tree levels if the fit is in ``compact``."""
    full_tree_requests = {
        fit_number: request
        for fit_number, request in questions.items()
        if request.method is Shard.split_histograms and fit_number in compact
    }
    responses = _level_answers(blocks, full_tree_requests) if full_tree_requests else {}
    if other_requests := {
        fit_number: request
        for fit_number, request in questions.items()
        if fit_number not in full_tree_requests
    }:
        responses |= {
            fit_number: [response]
            for fit_number, response in _answers(blocks, other_requests).items()
        }
    return responses


def _level_answers(
    blocks: DataFrame, questions: Mapping[int, ShardRequest]
) -> dict[int, list[np.ndarray]]:
    """Compute the histograms for every level of each fit's next tree. Only per-pool sums are shuffled."""

    def sample_shards(batches: Batches) -> Batches:
        for fit_number, shard in _deserialize_shards(batches, questions):
            sample = pickle.dumps(shard.sample(questions[fit_number].progress))
            yield pa.record_batch({FIT_NUMBER: [fit_number], "sample": [sample]})

    def build_histograms(table: pa.Table) -> pa.Table:
        fit_number = table[FIT_NUMBER][0].as_py()
        samples = (pickle.loads(payload.as_buffer()) for payload in table["sample"])
        levels = compute_level_histograms(samples, questions[fit_number].progress)
        return pa.table({FIT_NUMBER: [fit_number], "levels": [pickle.dumps(levels)]})

    samples_df = blocks.mapInArrow(sample_shards, f"{FIT_NUMBER} long, sample binary")
    partitioned_by_fit = samples_df.withColumn(
        "task", F.col(FIT_NUMBER).cast("int")
    ).repartitionById(max(questions) + 1, "task")
    histograms_df = partitioned_by_fit.groupBy("task").applyInArrow(
        build_histograms, f"{FIT_NUMBER} long, levels binary"
    )
    return {
        fit_number: pickle.loads(levels)
        for fit_number, levels in histograms_df.collect()
    }


def _answers(
    blocks: DataFrame, questions: Mapping[int, ShardRequest]
) -> dict[int, ValueCounts | np.ndarray]:
    """Sum each fit's responses across its blocks. Tasks pre-aggregate their results and emit only non-empty cells."""

    def compute_partial_sums(batches: Batches) -> Batches:
        for fit_number, shards in itertools.groupby(
            _deserialize_shards(batches, questions), key=lambda block: block[0]
        ):
            shard_results = (questions[fit_number].put_to(shard) for _, shard in shards)
            if questions[fit_number].size:
                amounts = sum(shard_results).astype(np.float64)
                shard_results = [(np.flatnonzero(amounts), amounts[amounts != 0])]
            for cells, amounts in shard_results:
                yield pa.record_batch(
                    [np.full(len(cells), fit_number), cells, amounts],
                    [FIT_NUMBER, "cell", "amount"],
                )

    partial_sums = blocks.mapInArrow(
        compute_partial_sums, f"{FIT_NUMBER} long, cell long, amount double"
    )
    cells_per_file = sum(request.size or math.inf for request in questions.values())
    if len(blocks.inputFiles()) * cells_per_file <= CELLS_ADDED_ON_DRIVER:
        totals = partial_sums.toArrow()
    else:
        totals = (
            partial_sums.groupBy(FIT_NUMBER, "cell")
            .sum("amount")
            .toArrow()
            .sort_by("cell")
        )
    fit_numbers, cells, amounts = (column.to_numpy() for column in totals.columns)
    responses = {}
    for fit_number, request in questions.items():
        sparse_totals = (
            cells[fit_numbers == fit_number],
            amounts[fit_numbers == fit_number],
        )
        responses[fit_number] = (
            np.bincount(*sparse_totals, request.size).astype(np.float64)
            if request.size
            else sparse_totals
        )
    return responses
