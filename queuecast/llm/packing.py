"""Pack tokenised documents into fixed-length training sequences.

Packing is planned on the histogram of piece lengths, which has one entry per length regardless of corpus size
(Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021). Pieces of equal length are
interchangeable, so each is assigned a position in the plan by its rank among them.

Some length distributions pack poorly: a million copies of a text just over half a sequence long would leave a million
sequences half empty. In that case the least-filled packs are dropped, and their pieces are split to fill the largest
gaps in the remaining packs.
"""

from __future__ import annotations

import heapq
import itertools
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuecast.llm.rows import (
    ROW_KEY,
    select_id_and_text,
    keep_rows_by_key,
    with_row_key,
)
from queuecast.llm.tasks import map_text
from queuecast.llm.tokenizing import ID_BYTES, TokenizerFile
from queuecast.operators.distribution import skew_join
from queuecast.sources.workspace import materialize

SEQUENCE_TOKENS = 2048
# Fraction of total sequence capacity allowed as padding before documents are split to fill gaps.
MAX_PADDING = 0.01


class PackingPattern(NamedTuple):
    """A group of ``n_packs`` sequences, each holding pieces of the given ``lengths`` that total ``fill`` tokens."""

    fill: int
    lengths: tuple[int, ...]
    n_packs: int


class PlacementRun(NamedTuple):
    """Maps a range of tokens from pieces of one ``length`` to sequence positions.

    The ``width`` positions from ``first_offset`` in each sequence from ``first_sequence`` onwards form one contiguous
    index space. The piece of rank r starts at index ``r * length + shift``, and the run covers ``[low, high)``.
    """

    length: int
    shift: int
    low: int
    high: int
    first_sequence: int
    first_offset: int
    width: int


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece.

    The columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids``, ``sequence_id`` and ``offset``.

    A document is encoded as its token ids (little-endian unsigned 32-bit) followed by ``end_id``, so a null or empty
    text is one token. Documents longer than ``capacity`` are split into full-length pieces and a remainder; see
    :func:`place_pieces` for when other documents are split.
    """
    pieces = _split_into_pieces(_encode_documents(docs, tokenizer, end_id), capacity)
    return place_pieces(pieces.drop("text_hash"), capacity, max_padding)


def packing_manifest(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Return the rows of :func:`pack_documents` with ``ids_crc32`` instead of ``ids``, which is never materialized.

    Only documents that are split to fill gaps are tokenised a second time, to compute the checksums of their parts.
    """
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    pieces = _split_into_pieces(_encode_documents(docs, tokenizer, end_id), capacity)
    pieces = pieces.withColumns(
        {"ids_crc32": F.crc32("ids"), "uncut_length": F.col("length")}
    ).drop("ids")
    placed = materialize(place_pieces(pieces, capacity, max_padding), "places")
    is_unsplit = F.col("length") == F.col("uncut_length")
    unsplit = placed.filter(is_unsplit).select(columns)
    parts = placed.filter(~is_unsplit)
    if parts.isEmpty():
        return unsplit
    reencoded = _encode_documents(
        keep_rows_by_key(select_id_and_text(docs), parts).distinct(), tokenizer, end_id
    )
    join_key = F.struct(*ROW_KEY)
    parts = skew_join(
        parts.withColumn("key", join_key),
        reencoded.select(join_key.alias("key"), "ids"),
        "key",
    )
    return unsplit.union(
        parts.withColumn(
            "ids_crc32", F.crc32(_slice_ids("ids", "start", "length"))
        ).select(columns)
    )


def place_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, max_padding: float = MAX_PADDING
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Every row gets its own position, including
    duplicate rows. Placement does not depend on the input partitioning.

    For any length distribution, total padding is less than one sequence plus ``max_padding`` of the total capacity.
    A row that is split to meet this bound yields one row per part, with ``start``, ``length`` and any binary ``ids``
    column adjusted to that part. Setting ``max_padding`` to 1 disables splitting.
    """
    pieces = pieces.drop("sequence_id", "offset")
    materialized = materialize(pieces, "pieces").select(
        F.col("length").cast("long"), F.struct("*").alias("piece")
    )
    histogram = dict(materialized.groupBy("length").count().collect())
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")

    runs = _create_long_df(
        pieces.sparkSession,
        plan_runs(histogram, capacity, max_padding),
        list(PlacementRun._fields),
    )
    parts = _split_across_sequences(
        _rank_within_length(materialized, histogram).join(F.broadcast(runs), "length")
    )
    part = (
        F.col("piece")
        .withField("start", F.col("piece.start") + F.col("skipped"))
        .withField("length", F.col("size"))
    )
    if ("ids", "binary") in pieces.dtypes:
        part = part.withField("ids", _slice_ids("piece.ids", "skipped", "size"))
    return parts.withColumn("piece", part).select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    placed_pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, the start ``offsets`` of its pieces and its padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two, which already fits a batch shape.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padded = F.rpad(
        ids,
        (padded_length * ID_BYTES).cast("int"),
        F.lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign pieces, longest first, to the least-filled packs with room, opening new packs when none has room.

    Each length adds at most two patterns, so the result has at most ``2 * capacity`` patterns.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].fill + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(shortest.n_packs, remaining)
            heapq.heappush(
                patterns,
                PackingPattern(
                    shortest.fill + length, (*shortest.lengths, length), n_assigned
                ),
            )
            if n_assigned < shortest.n_packs:
                heapq.heappush(
                    patterns, shortest._replace(n_packs=shortest.n_packs - n_assigned)
                )
            remaining -= n_assigned
        while remaining:
            per_pack = min(capacity // length, remaining)
            n_packs, remaining = divmod(remaining, per_pack)
            heapq.heappush(
                patterns,
                PackingPattern(per_pack * length, (length,) * per_pack, n_packs),
            )
    return sorted(patterns, reverse=True)


def plan_runs(
    histogram: Mapping[int, int], capacity: int, max_padding: float = MAX_PADDING
) -> list[PlacementRun]:
    """Plan one run per distinct length in each pattern, plus runs that fill gaps.

    The number of runs is bounded by a function of ``capacity``. Within each length, pieces from dropped packs take
    the lowest ranks, followed by the unsplit pieces.
    """
    target_fill = max(1, capacity - int(max_padding * capacity))
    max_packs = -(
        -sum(length * count for length, count in histogram.items()) // target_fill
    )
    patterns, overflow_tokens = _keep_fullest_packs(
        shortest_pack_first(histogram, capacity), max_packs
    )
    runs = []
    first_sequence = 0
    next_token = overflow_tokens.copy()
    pending = sorted(overflow_tokens.items())
    for pattern in sorted(patterns):
        offset = 0
        for length, group in itertools.groupby(pattern.lengths):
            width = sum(group)
            runs.append(
                PlacementRun(
                    length,
                    -next_token[length],
                    0,
                    width * pattern.n_packs,
                    first_sequence,
                    offset,
                    width,
                )
            )
            next_token[length] += width * pattern.n_packs
            offset += width
        gap, low = capacity - pattern.fill, 0
        while pending and low < gap * pattern.n_packs:
            length, remaining = pending.pop()
            n_assigned = min(remaining, gap * pattern.n_packs - low)
            runs.append(
                PlacementRun(
                    length,
                    low + remaining - overflow_tokens[length],
                    low,
                    low + n_assigned,
                    first_sequence,
                    offset,
                    gap,
                )
            )
            if n_assigned < remaining:
                pending.append((length, remaining - n_assigned))
            low += n_assigned
        first_sequence += pattern.n_packs
    return runs


def _keep_fullest_packs(
    patterns: list[PackingPattern], n_packs: int
) -> tuple[list[PackingPattern], Counter]:
    """Return the patterns of the ``n_packs`` fullest packs, and the dropped packs' token counts by piece length."""
    kept_patterns, overflow_tokens = [], Counter()
    for pattern in sorted(patterns, reverse=True):
        if n_kept := min(pattern.n_packs, n_packs):
            kept_patterns.append(pattern._replace(n_packs=n_kept))
            n_packs -= n_kept
        if n_dropped := pattern.n_packs - n_kept:
            for length in pattern.lengths:
                overflow_tokens[length] += length * n_dropped
    return kept_patterns, overflow_tokens


def _encode_documents(
    docs: DataFrame, tokenizer: TokenizerFile, end_id: int
) -> DataFrame:
    text_ids = map_text(docs.sparkSession, tokenizer.encoder, "binary")
    ids = F.concat(text_ids, F.lit(end_id.to_bytes(ID_BYTES, "little")))
    return with_row_key(docs).select(*ROW_KEY, ids.alias("ids"))


def _split_into_pieces(encoded_docs: DataFrame, capacity: int) -> DataFrame:
    with_counts = encoded_docs.withColumn(
        "doc_tokens", (F.length("ids") / ID_BYTES).cast("long")
    )
    pieces = with_counts.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(capacity))),
    )
    pieces = pieces.withColumn(
        "length", F.least(F.col("doc_tokens") - F.col("start"), F.lit(capacity))
    )
    return pieces.select(
        *ROW_KEY,
        "start",
        "length",
        "doc_tokens",
        _slice_ids("ids", "start", "length").alias("ids"),
    )


def _slice_ids(ids_col: str, start_col: str, length_col: str) -> Column:
    return F.substring(
        ids_col,
        (F.col(start_col) * ID_BYTES + 1).cast("int"),
        (F.col(length_col) * ID_BYTES).cast("int"),
    )


def _split_across_sequences(pieces_with_runs: DataFrame) -> DataFrame:
    """Explode each (piece, run) pair into one row per sequence, covering ``size`` tokens from index ``skipped``."""
    piece_start = F.col("rank") * F.col("length") + F.col("shift")
    width = F.col("width")
    bounds = {
        "origin": piece_start,
        "low": F.greatest("low", piece_start),
        "high": F.least("high", piece_start + F.col("length")),
    }
    overlaps = pieces_with_runs.withColumns(bounds).filter(F.col("low") < F.col("high"))
    parts = overlaps.withColumn(
        "pack", F.explode(F.expr("sequence(low div width, (high - 1) div width)"))
    )
    pack_start = F.col("pack") * width
    part_start = F.greatest("low", pack_start)
    return parts.select(
        "piece",
        (part_start - F.col("origin")).alias("skipped"),
        (F.least("high", pack_start + width) - part_start).alias("size"),
        (F.col("first_sequence") + F.col("pack")).alias("sequence_id"),
        (F.col("first_offset") + part_start - pack_start).alias("offset"),
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length.

    To avoid skew, the n pieces of a length are ranked in two stages, with about sqrt(n) rows per window partition.
    """
    counts = F.broadcast(
        _create_long_df(
            pieces.sparkSession, list(histogram.items()), ["length", "n_of_length"]
        )
    )
    bucket = F.pmod(
        F.xxhash64("piece.doc_id", "piece.start"), F.ceil(F.sqrt("n_of_length"))
    )
    bucketed = pieces.join(counts, "length").select(
        "length", bucket.alias("bucket"), "piece"
    )
    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - F.col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", n_preceding.alias("before"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "bucket").orderBy("piece.doc_id", "piece.start")
    )
    return bucketed.join(bucket_offsets, ["length", "bucket"]).withColumn(
        "rank", F.col("before") + rank_in_bucket - 1
    )


def _create_long_df(
    spark: SparkSession, rows: list[tuple[int, ...]], columns: list[str]
) -> DataFrame:
    return spark.createDataFrame(
        pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)
    )
