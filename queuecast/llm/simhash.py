"""Group near-duplicate documents by 64-bit SimHash fingerprint.

Similar fingerprints are found with a range join. Each fingerprint is mapped to a point whose coordinates are the
bit counts of its segments. Flipping a bit moves the point by one, so the Manhattan distance between two points is
a lower bound on the Hamming distance of their fingerprints. Points are bucketed into grid cells, pairs within
range in the same cell become candidates, and candidates are verified by exact Hamming distance.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.llm.components import EDGE_SCHEMA, connected_components, union_sets
from queuecast.llm.rows import (
    ROW_KEY,
    broadcast_if_small,
    drop_rows_by_key,
    keep_rows_by_key,
    with_row_key,
)
from queuecast.llm.tasks import map_text, python_values
from queuecast.operators.distribution import (
    with_columns_evaluated_once,
    skew_join,
    repartition_by_keys,
)
from queuecast.sources.workspace import materialize

BITS = 64
HASH_SEED = 42
# Shuffling and sorting a point costs about as much as this many comparisons inside a task.
COMPARISONS_PER_SHUFFLED_POINT = 1000
STRIP_POINTS = 128


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters. ``shingle_words`` and ``max_distance`` define the groups; the rest only tune performance.

    Two-bit segments retain 45 of a fingerprint's 64 bits of selectivity, enough for tens of billions of points.
    Cells larger than ``block_points`` are split into blocks of about that size, and a task holds two at a time.
    """

    shingle_words: int = 4
    max_distance: int = 4
    segment_bits: int = 2
    block_points: int = 4096

    def __post_init__(self) -> None:
        if self.segment_bits not in (2, 4, 8, 16):
            raise ValueError("segment_bits must be 2, 4, 8 or 16")
        if not 0 <= self.max_distance < BITS // self.segment_bits:
            raise ValueError("max_distance must be less than the number of segments")


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint``, ``component_id`` and ``component_size``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the connected component, or null if all its ids are null. Texts without words have fingerprint
    zero and therefore form one group.
    """
    return _assign_groups(docs, settings).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per group: the one with the smallest id, nulls last. Duplicates of it are also removed."""
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("text_hash") == F.col("first.text_hash")
    )
    key_counts = (
        _assign_groups(docs, settings)
        .groupBy(*ROW_KEY, is_first.alias("is_first"))
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter(~F.col("is_first") | (F.col("count") > 1)),
        "surplus-documents",
    )
    unique_docs = drop_rows_by_key(docs, duplicate_keys)
    keys_to_restore = duplicate_keys.filter("is_first")
    if keys_to_restore.isEmpty():
        return unique_docs
    min_row = F.min_by(F.struct("*"), F.to_json(F.struct("*"))).alias("one_copy")
    return unique_docs.union(
        keep_rows_by_key(docs, keys_to_restore)
        .groupBy("doc_id", "text")
        .agg(min_row)
        .select("one_copy.*")
    )


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash of UTF-8 text: the bitwise majority of its shingles' XXH64 hashes, duplicates included.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` forms one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def link_similar_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return ``left``-``right`` edges between ``fingerprint`` values, with the same components as all similar pairs.

    Every pair within range is checked, but each task emits only a spanning forest of the pairs it finds.
    """
    distinct_fingerprints = fingerprints.select("fingerprint").distinct()
    points = materialize(
        distinct_fingerprints.withColumn(
            "point", _unary_embedding(settings.segment_bits)
        ),
        "points",
    )
    grid_masks = F.array(
        *(F.lit(axes).cast("long") for axes in plan_grid_axes(points.count(), settings))
    )
    cell = F.xxhash64("axes", F.col("point").bitwiseAND(F.col("axes")))
    bucketed = points.withColumn("axes", F.explode(grid_masks)).select(
        "fingerprint", "point", cell.alias("cell")
    )

    block_counts = bucketed.groupBy("cell").agg(
        F.ceil(F.count("*") / settings.block_points).alias("n_blocks")
    )
    skewed_cells = broadcast_if_small(
        materialize(block_counts.filter(F.col("n_blocks") > 1), "crowded-cells")
    )
    blocks = bucketed.join(skewed_cells, "cell", "left").fillna(1, "n_blocks")
    blocks = with_columns_evaluated_once(
        blocks, block=F.pmod(F.xxhash64("fingerprint"), "n_blocks")
    )
    tiles = blocks.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    ).select(
        "cell",
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
        (F.col("block") <= F.col("partner")).alias("is_low"),
        "fingerprint",
        "point",
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, settings.max_distance)

    tile_key = ["cell", "low", "high"]
    return (
        repartition_by_keys(tiles, tile_key)
        .groupBy(tile_key)
        .applyInArrow(find_edges, EDGE_SCHEMA)
    )


def plan_grid_axes(n_points: int, settings: SimHashSettings) -> list[int]:
    """Return each grid's axes as a signed bit mask over the segments. Points within range share a cell in some grid.

    In this many dimensions a cell has too many neighbours to probe, so the axes are assigned round-robin to bands.
    Points at distance d differ in at most d bands, so each grid omits a different combination of d bands. More
    bands mean more grids with sparser cells; the band count with the lowest estimated cost is chosen.
    """
    width = settings.segment_bits
    distance = settings.max_distance
    segments = [((1 << width) - 1) << shift for shift in range(0, BITS, width)]
    collision_probability = math.comb(2 * width, width) / 4**width

    def estimate_cost(n_bands: int) -> float:
        expected_cell_size = n_points * collision_probability ** (
            len(segments) * (1 - distance / n_bands)
        )
        return math.comb(n_bands, distance) * (
            COMPARISONS_PER_SHUFFLED_POINT + expected_cell_size
        )

    n_bands = min(range(distance + 1, len(segments) + 1), key=estimate_cost)
    bands = [sum(segments[start::n_bands]) for start in range(n_bands)]
    masks = [
        sum(selected_bands)
        for selected_bands in itertools.combinations(bands, n_bands - distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_groups(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's key and fingerprint, the key of its group's ``first`` row, and the group size."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = python_values(texts.cast(pa.large_binary()))
        return pa.array(
            [compute_simhash(text, settings.shingle_words) for text in encoded],
            pa.int64(),
        )

    fingerprint = map_text(docs.sparkSession, lambda: compute_fingerprints, "long")
    fingerprints = materialize(
        with_row_key(docs).select(*ROW_KEY, fingerprint.alias("fingerprint")),
        "fingerprints",
    )
    labels = connected_components(
        link_similar_fingerprints(fingerprints, settings)
    ).toDF("fingerprint", "label")
    members = skew_join(fingerprints, labels, "fingerprint", "left").withColumn(
        "label", F.coalesce("label", "fingerprint")
    )
    groups = members.groupBy("label").agg(
        F.min(F.struct(F.isnull("doc_id").alias("lacks_id"), *ROW_KEY)).alias("first"),
        F.count("*").alias("component_size"),
    )
    return skew_join(members, groups, "label")


def _unary_embedding(segment_bits: int) -> Column:
    """Replace each fingerprint segment with the unary encoding of its bit count.

    The Manhattan distance between two such points is then the bit count of their XOR.
    """
    counts = {
        shift: f"bit_count(shiftrightunsigned(fingerprint, {shift}) & {(1 << segment_bits) - 1})"
        for shift in range(0, BITS, segment_bits)
    }
    return F.expr(
        " | ".join(
            f"shiftleft(shiftleft(1L, {count}) - 1, {shift})"
            for shift, count in counts.items()
        )
    )


def _find_spanning_edges(tile: pa.Table, max_distance: int) -> pa.Table:
    """Range-join a tile's two blocks, or self-join its only block, and return a spanning forest of the matches."""
    fingerprints = tile["fingerprint"].to_numpy()
    is_low = tile["is_low"].to_numpy()
    bits = fingerprints.view(np.uint64)
    points = tile["point"].to_numpy().view(np.uint64)
    low = np.flatnonzero(is_low)
    high = np.flatnonzero(~is_low)
    roots = np.arange(len(points))
    for start in range(0, len(low), STRIP_POINTS):
        left_rows = low[start : start + STRIP_POINTS]
        right_rows = high if len(high) else low[start:]
        manhattan = np.bitwise_count(points[left_rows, None] ^ points[right_rows])
        left_indices, right_indices = np.divmod(
            np.flatnonzero(manhattan <= max_distance), len(right_rows)
        )
        left = left_rows[left_indices]
        right = right_rows[right_indices]
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        union_sets(roots, left[is_match], right[is_match])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {"left": fingerprints[non_roots], "right": fingerprints[roots[non_roots]]}
    )
