"""Weighted SimHash document fingerprints and near-duplicate search within a Hamming radius.

For each of 64 bits, every distinct word of a text adds its weight if its hash has that bit set and subtracts it if not
(Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002). The search splits the bits into blocks.
Fingerprints within the radius differ in at most that many blocks, so they match on some subset of the rest. Each table
permutes one such subset to the front and is sorted by it, so only neighbours with an equal prefix are compared (Manku,
Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007).
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.llm.components import connected_components, union_sets
from queuecast.llm.tasks import limit_arrow_batch_size, iter_text_slices
from queuecast.llm.words import Words, hash_strings, iter_word_windows
from queuecast.operators.distribution import (
    with_columns_evaluated_once,
    join_dimension,
    disable_broadcast,
    skew_join,
    repartition_by_keys,
)
from queuecast.sources.workspace import materialize

BITS = 64
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
# Long words tend to be rare, so length is used as a proxy for rarity, capped at this many bytes. Unlike a corpus
# statistic, it keeps a text's fingerprint stable across corpora and over time.
HEAVIEST_WORD = 16
# Prefixes are sized so that a fingerprint collides with at most about this many unrelated ones.
CHANCE_NEIGHBOURS = 64

# Lookup table from byte value to the sign of each of its bits: +1 if set, otherwise -1.
_SIGNS = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1

_TERM = ["row", "hash", "length"]

# The leading blocks of a permuted table, each a range of bit positions.
TableLayout = tuple[range, ...]


@dataclass(frozen=True)
class SearchSettings:
    """Fingerprints match if they differ in at most ``radius`` bits; the other settings only affect partitioning.

    Table entries are compared in batches of about ``entries_at_once``. A run of equal prefixes longer than
    ``longest_run`` is split into parts of about that size, and each pair of parts is compared independently.
    """

    radius: int = 3
    longest_run: int = 2048
    entries_at_once: int = 50_000

    def __post_init__(self) -> None:
        if not 0 <= self.radius < BITS // 4:
            raise ValueError(f"the radius must be from 0 to {BITS // 4 - 1}")


def fingerprint_documents(
    docs: DataFrame,
    settings: SearchSettings = SearchSettings(),
    compared: Sequence[str] = (),
    kept: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint`` of ``text``, ``n_matches``, ``group_id`` and ``kept`` columns per row.

    ``n_matches`` counts the other rows within the radius, including exact duplicates. ``group_id`` is the smallest id
    in the row's connected component of matches, or null if all its ids are null. Each additional text column ``x`` in
    ``compared``, such as an earlier version, adds ``x_fingerprint`` and ``near_x``: the fraction of bits it shares
    with ``fingerprint``, which is about 0.5 for unrelated texts.

    Words are split on ASCII punctuation, spaces and control characters, with A-Z lower-cased. A word's weight is its
    length times the bit length of its count. A bit whose weights sum to zero is unset, so null texts and texts without
    words all have fingerprint zero.
    """
    texts = [
        F.col(name).cast("string").alias(f"text_{i}")
        for i, name in enumerate(["text", *compared])
    ]
    passthrough = F.struct(F.col("doc_id").cast("long").alias("doc_id"), *kept).alias(
        "carried"
    )
    fingerprints = materialize(
        _compute_fingerprints(docs.select(passthrough, *texts)), "fingerprints"
    )
    fingerprints = fingerprints.withColumnRenamed("text_0", "fingerprint")
    matches = match_fingerprints(
        fingerprints.select("carried.doc_id", "fingerprint"), settings
    )
    comparison_cols = []
    for i, name in enumerate(compared, 1):
        other_fingerprint = F.col(f"text_{i}")
        similarity = (
            1 - F.bit_count(F.col("fingerprint").bitwiseXOR(other_fingerprint)) / BITS
        )
        comparison_cols += [
            _to_hex(other_fingerprint).alias(f"{name}_fingerprint"),
            similarity.alias(f"near_{name}"),
        ]
    return skew_join(fingerprints, disable_broadcast(matches), "fingerprint").select(
        "carried.doc_id",
        _to_hex(F.col("fingerprint")).alias("fingerprint"),
        "n_matches",
        "group_id",
        *comparison_cols,
        *(F.col("carried")[name].alias(name) for name in kept),
    )


def match_fingerprints(
    df: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``n_matches`` and ``group_id`` per distinct fingerprint, given ``doc_id`` and a 64-bit ``fingerprint``.

    Fingerprints are deduplicated before the search. Tasks examine every matching pair, but return only counts and a
    spanning forest.
    """
    distinct = df.groupBy("fingerprint").agg(
        F.count("*").alias("n_copies"), F.min("doc_id").alias("first_id")
    )
    distinct = materialize(distinct, "distinct-fingerprints")
    matches = materialize(
        _search_tables(distinct.drop("first_id"), settings), "fingerprint-matches"
    )
    labels = connected_components(
        matches.select("fingerprint", "root").toDF("left", "right")
    )
    counts = matches.groupBy("fingerprint").agg(F.sum("n_others").alias("n_others"))
    labelled = counts.join(
        disable_broadcast(labels.toDF("fingerprint", "label")), "fingerprint"
    )
    members = distinct.join(disable_broadcast(labelled), "fingerprint")
    groups = members.groupBy("label").agg(F.min("first_id").alias("group_id"))
    grouped = skew_join(labelled, disable_broadcast(groups), "label")
    return distinct.join(disable_broadcast(grouped), "fingerprint", "left").select(
        "fingerprint",
        (F.col("n_copies") - 1 + F.zeroifnull("n_others")).alias("n_matches"),
        F.coalesce("group_id", "first_id").alias("group_id"),
    )


def compute_simhashes(texts: pa.Array) -> np.ndarray:
    """Return each text's SimHash as a signed int64. Weights are summed per hash byte, then expanded to its bits."""
    terms = functools.reduce(
        _merge_term_counts,
        (_count_terms(words) for words, _ in iter_word_windows(texts, SEPARATORS)),
    )
    row, hashes, lengths, counts = (column.to_numpy() for column in terms.columns)
    weights = np.minimum(lengths, HEAVIEST_WORD) * np.frexp(counts)[1]
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8)
    histograms = (
        np.bincount(row * 256 + byte, weights, 256 * len(texts)).reshape(-1, 256)
        for byte in hash_bytes.T
    )
    bit_sums = np.hstack(
        [np.einsum("tv,vb->tb", histogram, _SIGNS) for histogram in histograms]
    )
    return np.packbits(bit_sums > 0).view(np.int64)


def plan_permuted_tables(n_fingerprints: int, radius: int) -> list[TableLayout]:
    """Return the fewest tables with long enough prefixes for ``n_fingerprints``.

    There is one table for each way to omit ``radius`` blocks.
    """
    min_prefix_bits = math.log2(max(1, n_fingerprints / CHANCE_NEIGHBOURS))
    n_blocks = next(
        (
            n
            for n in range(radius + 1, BITS)
            if BITS * (n - radius) / n >= min_prefix_bits
        ),
        BITS,
    )
    blocks = [
        range(BITS * i // n_blocks, BITS * (i + 1) // n_blocks) for i in range(n_blocks)
    ]
    return list(itertools.combinations(blocks, n_blocks - radius))


def _count_terms(words: Words) -> pa.Table:
    encoded = words.values.dictionary_encode()
    row_term_keys, counts = np.unique(
        words.row << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    row = row_term_keys >> 32
    term = row_term_keys & 0xFFFFFFFF
    hashes = hash_strings(encoded.dictionary)
    lengths = pc.binary_length(encoded.dictionary).to_numpy()
    return pa.table([row, hashes[term], lengths[term], counts], [*_TERM, "n"])


def _merge_term_counts(counts: pa.Table, more: pa.Table) -> pa.Table:
    """Sum the term counts of two windows, so that a very long text needs memory only for its distinct words."""
    summed = (
        pa.concat_tables([counts, more])
        .group_by(_TERM, use_threads=False)
        .aggregate([("n", "sum")])
    )
    return summed.select([*_TERM, "n_sum"]).rename_columns(counts.column_names)


def _compute_fingerprints(df: DataFrame) -> DataFrame:
    """Replace every column except the first with its fingerprint, in a single ``mapInArrow`` pass."""
    limit_arrow_batch_size(df.sparkSession)
    schema = df.select(
        df.columns[0], *(F.lit(0).cast("long").alias(name) for name in df.columns[1:])
    ).schema

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough, *columns = batch.columns
            simhashes = (
                np.concatenate(
                    [compute_simhashes(texts) for _, texts in iter_text_slices(column)]
                )
                for column in columns
            )
            yield pa.record_batch([passthrough, *simhashes], batch.column_names)

    return df.mapInArrow(fingerprint_batches, schema)


def _to_hex(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def _table_prefix(table: TableLayout) -> Column:
    """Concatenate the table's blocks into the leading bits of the permuted fingerprint."""
    prefix = F.lit(0).cast("long")
    for block in table:
        bits = F.shiftrightunsigned(
            F.shiftleft("fingerprint", BITS - block.stop), BITS - len(block)
        )
        prefix = F.shiftleft(prefix, len(block)).bitwiseOR(bits)
    return prefix


def _search_tables(distinct: DataFrame, settings: SearchSettings) -> DataFrame:
    """Return rows of a matched ``fingerprint``, a partial match count ``n_others`` and a union-find ``root``."""
    n_fingerprints = distinct.count()
    run_keys = ["table", "prefix"]
    tables = plan_permuted_tables(n_fingerprints, settings.radius)
    entries = distinct.select(
        "*", F.posexplode(F.array(*map(_table_prefix, tables))).alias(*run_keys)
    )
    part_counts = entries.groupBy(run_keys).agg(
        F.ceil(F.count("*") / settings.longest_run).alias("n_parts")
    )
    long_runs = materialize(part_counts.filter(F.col("n_parts") > 1), "long-runs")
    n_replicated = settings.longest_run * (
        long_runs.agg(F.sum(F.col("n_parts") ** 2)).first()[0] or 0
    )
    n_groups = (
        1 + int(n_fingerprints * len(tables) + n_replicated) // settings.entries_at_once
    )

    parts = join_dimension(entries, long_runs, run_keys, "left").fillna(1, "n_parts")
    parts = with_columns_evaluated_once(
        parts, part=F.pmod(F.xxhash64("fingerprint"), "n_parts")
    )
    paired = parts.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
    )
    pair_id = F.least("part", "partner") * F.col("n_parts") + F.greatest(
        "part", "partner"
    )
    group = F.pmod(F.xxhash64(*run_keys, pair_id), F.lit(n_groups))
    grouped = paired.withColumns({"pairing": pair_id, "group": group}).drop("n_parts")
    masks = np.array(
        [sum(1 << bit for block in table for bit in block) for table in tables],
        np.uint64,
    )

    def compare_group(group_entries: pa.Table) -> pa.Table:
        return _compare_neighbours(group_entries, masks, settings.radius)

    by_group = repartition_by_keys(grouped, ["group"]).groupBy("group")
    return by_group.applyInArrow(
        compare_group, "fingerprint long, n_others long, root long"
    )


def _compare_neighbours(entries: pa.Table, masks: np.ndarray, radius: int) -> pa.Table:
    """Compare all pairs within each run, by increasing offset. A pair is counted only in its first matching table."""
    keys = ["table", "prefix", "pairing"]
    entries = entries.sort_by([(name, "ascending") for name in keys])
    table, part, partner, n_copies = (
        entries[name].to_numpy() for name in ("table", "part", "partner", "n_copies")
    )
    bits = entries["fingerprint"].to_numpy().view(np.uint64)
    run_continues = np.append(
        np.all([np.diff(entries[name].to_numpy()) == 0 for name in keys], axis=0), False
    )
    left, right, roots = (np.arange(len(bits)) for _ in range(3))
    n_others = np.zeros(len(bits), np.int64)
    while (has_next := run_continues[right]).any():
        left, right = left[has_next], right[has_next] + 1
        within_radius = np.bitwise_count(bits[left] ^ bits[right]) <= radius
        src = left[within_radius]
        dst = right[within_radius]
        first_table = ((bits[src] ^ bits[dst])[:, None] & masks == 0).argmax(axis=1)
        is_canonical = (first_table == table[src]) & (partner[src] == part[dst])
        src, dst = src[is_canonical], dst[is_canonical]
        n_others[src] += n_copies[dst]
        n_others[dst] += n_copies[src]
        union_sets(roots, src, dst)
    matched = np.flatnonzero(n_others)
    signed = bits.view(np.int64)
    return pa.table(
        {
            "fingerprint": signed[matched],
            "n_others": n_others[matched],
            "root": signed[roots[matched]],
        }
    )
