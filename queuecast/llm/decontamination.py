"""Detect benchmark passages in training documents with spaced seeds, using only built-in Spark functions.

A seed is the hash of the tokens at the 1 positions of a mask; tokens at its 0 positions are ignored (Ma, Tromp and Li,
"PatternHunter", 2002). A seed shared by a document and a benchmark item (a hit) aligns the two, and the context tokens
determine whether they overlap. A hot seed shared by many items, such as a stock phrase, is not joined to all of them:
its hits are rehashed with secondary masks, which cover enough of the context that equal hashes imply an overlap.
"""

from __future__ import annotations

import functools
import itertools
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.llm.prefilter import bloom_prefilter
from queuecast.llm.rows import ROW_KEY, drop_rows_by_key, with_row_key
from queuecast.operators.distribution import with_columns_evaluated_once, join_dimension
from queuecast.sources.workspace import materialize

# Matches a run of letters, marks and digits, or a single kana or Han character, as those scripts do not use spaces.
TOKEN = r"[\p{L}\p{M}\p{N}&&[^\x{3040}-\x{9fff}]]+|[\x{3040}-\x{9fff}]"

_VERIFIED = [*ROW_KEY, "position", "matched", "item_id"]


def _set_bit_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapSettings:
    """Overlap criteria: texts overlap if ``window`` aligned tokens match with at most ``substitutions`` mismatches.

    An item shorter than the window is compared in full, and the same fraction of its tokens may differ, rounded down:
    by default none for up to 6 tokens and one for 7 to 12. The masks must detect every overlap of a full window, which
    is validated on construction. Seeds with more than ``passages_per_seed`` passages are verified with secondary masks
    instead of direct comparison; this threshold does not affect the results.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("111111", "11001010011")
    passages_per_seed: int = 256

    def __post_init__(self) -> None:
        if self.window > 32:
            raise ValueError(
                "the tokens around a hit are compared in 64 bits, so a window has 32 tokens at most"
            )
        if any(
            set(mask) - set("01")
            or mask[0] + mask[-1] != "11"
            or len(mask) > self.window
            for mask in self.masks
        ):
            raise ValueError(
                "a mask is zeros and ones, starts and ends with a one, and fits the window"
            )
        if not self._hit_every_overlap(self.masks, self.window):
            raise ValueError(
                f"the masks miss some windows with {self.substitutions} substitutions"
            )

    def tolerated(self, length: int) -> int:
        """Return the maximum number of mismatches allowed in ``length`` aligned tokens."""
        return length * self.substitutions // self.window

    def masks_for(self, length: int) -> list[str]:
        """Return masks that detect every overlap of ``length`` tokens.

        Uses the configured masks if they suffice, otherwise the longest contiguous run guaranteed to match exactly.
        """
        usable = [mask for mask in self.masks if len(mask) <= length]
        return (
            usable
            if self._hit_every_overlap(usable, length)
            else ["1" * (length // (self.tolerated(length) + 1))]
        )

    @functools.cached_property
    def lead(self) -> int:
        """Maximum number of tokens between the start of an overlap and a seed within it."""
        return max(
            length - len(mask)
            for length in range(1, self.window + 1)
            for mask in self.masks_for(length)
        )

    def further_masks(self, mask: str, length: int) -> Iterator[int]:
        """Yield a bitmask for each set of tokens around a ``mask`` hit that an overlap of ``length`` can match on."""
        min_start = 0 if length == self.window else self.lead + len(mask) - length
        seed_positions = {self.lead + offset for offset in _set_bit_offsets(mask)}
        for start in range(min_start, self.lead + 1):
            span = set(range(start, start + length))
            for n_mismatches in range(self.tolerated(length) + 1):
                for mismatches in itertools.combinations(
                    span - seed_positions, n_mismatches
                ):
                    yield sum(1 << position for position in span.difference(mismatches))

    def _hit_every_overlap(self, masks: Sequence[str], length: int) -> bool:
        seeds = [
            {start + offset for offset in _set_bit_offsets(mask)}
            for mask in masks
            for start in range(length - len(mask) + 1)
        ]
        mismatch_sets = itertools.combinations(range(length), self.tolerated(length))
        return all(
            any(seed.isdisjoint(mismatches) for seed in seeds)
            for mismatches in mismatch_sets
        )


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return one row per distinct document that overlaps an item (``item_id``, ``text``) of ``benchmark``.

    ``matched_tokens`` is the maximum number of matching tokens in any window and ``item_id`` the smallest id with that
    count. ``first_token`` and ``last_token`` are the 0-based start positions of the first and last verified seeds.
    Case and punctuation are ignored. Null and empty texts, on either side, never match.
    """
    return _find_overlaps(docs, benchmark, settings).drop("text_hash")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`benchmark_overlaps` does not report."""
    return drop_rows_by_key(
        docs,
        materialize(
            _find_overlaps(docs, benchmark, settings).select(ROW_KEY), "contaminated"
        ),
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Find the verified overlaps and aggregate them by row key.

    Documents are tokenised once. Unmatched seeds, many times the size of the text, are filtered out before any shuffle.
    """
    items = _tokenise_texts(
        benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")),
        1,
        settings,
    )
    items = materialize(
        items.withColumn("length", F.least("n_tokens", F.lit(settings.window))),
        "benchmark-tokens",
    )
    lengths = items.agg(F.collect_set("length")).first()[0] or [settings.window]
    masks = sorted({mask for length in lengths for mask in settings.masks_for(length)})
    mask_length_pairs = [
        (masks.index(mask), length)
        for length in lengths
        for mask in settings.masks_for(length)
    ]
    index = materialize(
        _build_seed_index(
            _generate_seeds(items, masks, settings), mask_length_pairs, settings
        ),
        "benchmark-seeds",
    )

    hits = bloom_prefilter(
        _generate_seeds(
            _tokenise_texts(with_row_key(docs), 0, settings), masks, settings
        ),
        index,
        "seed",
    )
    hits = hits.select(
        *ROW_KEY, "seed", "position", _context_tokens(settings).alias("doc_tokens")
    )
    hot_seeds = (
        index.groupBy("seed", "mask", "length")
        .count()
        .filter(F.col("count") > settings.passages_per_seed)
    )
    hot_seeds = materialize(hot_seeds.drop("count"), "crowded-seeds")
    if hot_seeds.isEmpty():
        verified = _verified_by_comparing(hits, index, settings)
    else:
        hits = materialize(hits, "seed-hits")
        cold_index = join_dimension(index, hot_seeds, hot_seeds.columns, "left_anti")
        patterns = [
            (mask, n, bits)
            for mask, n in mask_length_pairs
            for bits in settings.further_masks(masks[mask], n)
        ]
        hot_inputs = join_dimension(hits, hot_seeds, "seed"), join_dimension(
            index, hot_seeds, hot_seeds.columns, "left_semi"
        )
        hash_verified = _verify_by_hash(*hot_inputs, patterns, settings)
        verified = _verified_by_comparing(hits, cold_index, settings).union(
            hash_verified
        )
    return verified.groupBy(ROW_KEY).agg(
        F.min_by(
            "item_id", F.struct(-F.col("matched"), F.isnull("item_id"), "item_id")
        ).alias("item_id"),
        F.max("matched").alias("matched_tokens"),
        F.min("position").alias("first_token"),
        F.max("position").alias("last_token"),
    )


def _build_seed_index(
    seeds: DataFrame,
    mask_length_pairs: list[tuple[int, int]],
    settings: OverlapSettings,
) -> DataFrame:
    """Index the seeds whose mask applies to their item's length, with their context, deduplicated across items."""
    valid_seeds = seeds.filter(
        F.array("mask", "length").isin(
            [F.lit(list(pair)) for pair in mask_length_pairs]
        )
    )
    passages = valid_seeds.groupBy(
        "seed", "mask", "length", _context_tokens(settings).alias("item_tokens")
    )
    return passages.agg(F.min("item_id").alias("item_id"))


def _verified_by_comparing(
    hits: DataFrame, passages: DataFrame, settings: OverlapSettings
) -> DataFrame:
    candidates = with_columns_evaluated_once(
        join_dimension(hits, passages, "seed"), agreement=_match_bitmask(settings)
    )
    is_overlap = (F.col("length") - F.col("matched")) * settings.window <= F.col(
        "length"
    ) * settings.substitutions
    return (
        with_columns_evaluated_once(candidates, matched=_max_window_matches(settings))
        .filter(is_overlap)
        .select(_VERIFIED)
    )


def _verify_by_hash(
    hits: DataFrame,
    passages: DataFrame,
    patterns: list[tuple[int, int, int]],
    settings: OverlapSettings,
) -> DataFrame:
    """Hash both sides with each pattern for their mask and length, deduplicate items by hash, and join on it."""
    pattern_col = F.explode(
        F.from_json(F.lit(json.dumps(sorted(set(patterns)))), "array<array<long>>")
    )
    patterns_df = hits.sparkSession.range(1, numPartitions=1).select(
        pattern_col.alias("row")
    )
    patterns_df = F.broadcast(
        patterns_df.selectExpr(
            "int(row[0]) AS mask", "int(row[1]) AS length", "row[2] AS bits"
        )
    )

    def with_overlap_hash(df: DataFrame, tokens_col: str) -> DataFrame:
        masked_tokens = (
            f"if(bit_get(bits, {i}) = 1, {tokens_col}[{i}], NULL)"
            for i in range(settings.lead + settings.window)
        )
        overlap_hash = F.expr(
            f"xxhash64(seed, length, bits, {', '.join(masked_tokens)})"
        )
        return with_columns_evaluated_once(
            df.join(patterns_df, ["mask", "length"]), overlap=overlap_hash
        )

    item_hashes = (
        with_overlap_hash(passages, "item_tokens")
        .groupBy("overlap")
        .agg(F.min("item_id").alias("item_id"))
    )
    item_hashes = materialize(item_hashes, "benchmark-overlaps")
    doc_hashes = with_overlap_hash(hits, "doc_tokens").select(
        *ROW_KEY, "position", F.bit_count("bits").alias("matched"), "overlap"
    )
    return join_dimension(
        bloom_prefilter(doc_hashes, item_hashes, "overlap"), item_hashes, "overlap"
    ).select(_VERIFIED)


def _tokenise_texts(
    texts: DataFrame, padding: int, settings: OverlapSettings
) -> DataFrame:
    """Replace ``text`` with hashed ``tokens`` and their count ``n_tokens``, dropping texts without tokens.

    The array is padded at both ends with ``padding``, a sentinel value that matches nothing else.
    """
    hashes = F.transform(
        F.regexp_extract_all(F.lower("text"), F.lit(TOKEN), 0),
        lambda token: F.xxhash64(token),
    )
    left_pad, right_pad = (
        F.array_repeat(F.lit(padding).cast("long"), n)
        for n in (settings.lead, settings.window)
    )
    tokenised = with_columns_evaluated_once(
        texts, tokens=F.concat(left_pad, hashes, right_pad)
    ).drop("text")
    return tokenised.withColumn(
        "n_tokens", F.size("tokens") - settings.lead - settings.window
    ).filter("n_tokens > 0")


def _generate_seeds(
    tokenised: DataFrame, masks: Sequence[str], settings: OverlapSettings
) -> DataFrame:
    """Explode to one row per token ``position`` and ``mask`` index, with its ``seed`` hash."""

    def hash_seed(mask: str) -> Column:
        tokens = (
            F.col("tokens")[F.col("position") + settings.lead + offset]
            for offset in _set_bit_offsets(mask)
        )
        return F.xxhash64(F.lit(int(mask, 2)), *tokens)

    positions = tokenised.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.col("n_tokens") - 1))
    )
    return positions.select(
        "*", F.posexplode(F.array(*map(hash_seed, masks))).alias("mask", "seed")
    )


def _context_tokens(settings: OverlapSettings) -> Column:
    return F.slice("tokens", F.col("position") + 1, settings.lead + settings.window)


def _match_bitmask(settings: OverlapSettings) -> Column:
    """Return a bitmask with one bit per context token, set where the document and the item match."""
    bits = (
        f"if(doc_tokens[{i}] = item_tokens[{i}], {1 << i}L, 0L)"
        for i in range(settings.lead + settings.window)
    )
    return F.expr(" | ".join(bits))


def _max_window_matches(settings: OverlapSettings) -> Column:
    window_masks = (
        ((1 << settings.window) - 1) << shift for shift in range(settings.lead + 1)
    )
    return F.array_max(
        F.array(
            *(F.bit_count(F.col("agreement").bitwiseAND(mask)) for mask in window_masks)
        )
    )
