"""Top-k collocation mining per language, using best-first branch and bound.

A phrase's score is the minimum Dice coefficient over its splits, in millionths. Any extension of a prefix occurs no
more often than the prefix, and can be split after the first word. So the counts of the prefix and of that word give
an upper bound on the score of all its extensions.

Unigrams all have the maximum bound and are expanded together. Each later iteration (wave) selects a beam of the best
open phrases and counts their one-word extensions in one pass over the documents. This both expands them and determines
whether they are nested in a longer phrase. The k-th best finalized score is the threshold: a phrase is pruned once its
score and bound are both below it, and the search ends when no phrase is open. Ties with the threshold are never pruned.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuecast.llm.phrase_counts import PHRASE_KEYS, PhraseCounter, build_phrase_filter
from queuecast.operators.distribution import (
    join_dimension,
    disable_broadcast,
    skew_join,
)
from queuecast.sources.workspace import materialize

SCORE_SCALE = 2_000_000
WAVE_GROWTH = 8
# Target number of tied phrases to rank per task.
RANKED_PER_TASK = 1_000_000


@dataclass(frozen=True)
class CollocationSettings:
    """Settings for mining each language's ``top`` phrases of 2 to ``max_words`` words and ``min_count``+ occurrences.

    A candidate is dropped if a longer one containing it accounts for at least ``nested_percent`` of its occurrences.
    ``first_wave`` is the initial beam width per language; it affects the number of passes, not the result.
    """

    top: int = 2000
    min_count: int = 30
    max_words: int = 4
    nested_percent: int = 80
    first_wave: int = 32_000

    def __post_init__(self) -> None:
        if min(self.top, self.min_count, self.max_words - 1, self.first_wave) < 1:
            raise ValueError(
                "phrases have two words at least, and all counts must be positive"
            )


def mine_collocations(
    docs: DataFrame, settings: CollocationSettings = CollocationSettings()
) -> DataFrame:
    """Return the top phrases per ``lang``: ``rank`` (1-based), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a`` counts the phrase, overlaps included, ``l`` and ``r`` the two sides of its lowest-scoring split, and ``n`` all
    words in the language. ``score`` is ``floor(2000000 * a / (l + r))``; ties go to the first split. Phrases are
    ranked by score, then count, then UTF-8 order. See :mod:`queuecast.llm.phrase_counts` for the tokenization rules.

    A null ``lang`` is treated as ``und``. Null and empty texts have no words, duplicate rows are all counted, and
    languages without candidates are omitted.
    """
    counter = PhraseCounter(docs, settings.min_count)
    words = counter.words()
    totals = words.filter(F.col("phrase") == "").select("lang", F.col("f").alias("n"))
    top_phrases = _rank_top_phrases(
        _search_candidates(counter, words, settings), settings.top
    )
    return join_dimension(top_phrases, totals, "lang").select(
        "lang", "rank", "phrase", F.col("f").alias("a"), "l", "r", "n", "score"
    )


def split_score(count: str, left: str, right: str) -> Column:
    """Compute ``floor(2000000 * count / (left + right))`` from three columns, exactly for any 64-bit counts."""
    return F.expr(
        f"CAST({count} AS DECIMAL(20)) * {SCORE_SCALE} DIV (CAST({left} AS DECIMAL(20)) + {right})"
    )


def _search_candidates(
    counter: PhraseCounter, words: DataFrame, settings: CollocationSettings
) -> DataFrame:
    """Run the search and return the non-nested candidates that meet their language's score threshold."""
    word_filter = build_phrase_filter(words)
    bigrams = counter.extensions([2], word_filter, word_filter, part_words=1)
    bigram_filter = build_phrase_filter(bigrams)
    counts = words.union(bigrams)
    candidates = _score_phrases(bigrams, counts, settings).drop("nests")
    expanded = nested = bigrams.select(PHRASE_KEYS).limit(0)
    for iteration in itertools.count():
        if candidates.filter("is_open").isEmpty():
            return candidates
        # Widen the beam only after enough iterations to extend earlier phrases to the maximum length.
        beam_width = max(settings.top, settings.first_wave) * WAVE_GROWTH ** (
            iteration // (settings.max_words - 2)
        )
        beam = _with_subphrases(_select_beam(candidates, beam_width)).join(
            disable_broadcast(expanded), PHRASE_KEYS, "left_anti"
        )
        beam = materialize(beam, "wave")
        lengths = beam.agg(F.collect_set(F.size(_phrase_words()) + 1)).first()[0]
        extensions = counter.extensions(
            lengths, build_phrase_filter(beam), bigram_filter, part_words=2
        )
        new_phrases = materialize(
            extensions.join(disable_broadcast(counts), PHRASE_KEYS, "left_anti"),
            "new-phrases",
        )
        scored = _score_phrases(new_phrases, counts.union(new_phrases), settings)

        counts = counts.union(scored.select(counts.columns))
        expanded = expanded.union(beam)
        nested = nested.union(scored.select("lang", F.explode("nests")))
        candidates = _prune_candidates(
            _update_candidates(
                candidates.unionByName(scored.drop("nests")), expanded, nested
            ),
            settings,
        )


def _phrase_words() -> Column:
    return F.split("phrase", " ")


def _score_phrases(
    phrases: DataFrame, counts: DataFrame, settings: CollocationSettings
) -> DataFrame:
    """Score phrases whose parts all have counts, adding the upper ``bound`` and the nested subphrases (``nests``)."""
    splits = phrases.withColumn("n_words", F.size(_phrase_words())).selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS cut"
    )
    splits = splits.selectExpr(
        "*",
        "substring_index(phrase, ' ', cut) AS head",
        "substring_index(phrase, ' ', cut - n_words) AS tail",
    )
    for part_col, count_col in {"head": "l", "tail": "r"}.items():
        splits = skew_join(
            splits,
            disable_broadcast(counts.toDF("lang", part_col, count_col)),
            ["lang", part_col],
        )
    is_first = F.col("cut") == 1
    is_last = F.col("cut") == F.col("n_words") - 1

    def nested_subphrase(at_split: Column, part_col: str, count_col: str) -> Column:
        phrase_count, subphrase_count = (
            F.col(name).cast("decimal(20)") for name in ("f", count_col)
        )
        is_nested = (F.col("n_words") > 2) & (
            100 * phrase_count >= settings.nested_percent * subphrase_count
        )
        return F.max(F.when(at_split & is_nested, F.col(part_col)))

    per_phrase = splits.groupBy(*PHRASE_KEYS, "f", "n_words").agg(
        F.count("*").alias("n_cuts"),
        F.min(
            F.struct(split_score("f", "l", "r").alias("score"), "cut", "l", "r")
        ).alias("weakest"),
        F.max(F.when(is_first, split_score("f", "l", "f"))).alias("bound"),
        F.array_compact(
            F.array(
                nested_subphrase(is_last, "head", "l"),
                nested_subphrase(is_first, "tail", "r"),
            )
        ).alias("nests"),
    )
    scored = per_phrase.filter(F.col("n_cuts") == F.col("n_words") - 1).select(
        *PHRASE_KEYS,
        "f",
        "weakest.l",
        "weakest.r",
        "weakest.score",
        "bound",
        "nests",
        (F.col("n_words") < settings.max_words).alias("is_open"),
        F.lit(False).alias("is_nested"),
    )
    return materialize(scored, "scored-phrases")


def _score_upper_bound() -> Column:
    """Return the maximum possible score of a candidate or its unexplored extensions; null if it is closed and nested."""
    return F.greatest(
        F.when(~F.col("is_nested"), F.col("score")),
        F.when(F.col("is_open"), F.col("bound")),
    )


def _filter_by_score_at_rank(
    candidates: DataFrame, reference_df: DataFrame, rank: int
) -> DataFrame:
    """Keep candidates whose upper bound reaches their language's score at ``rank`` in ``reference_df``, or 0 if none.

    The threshold is computed from a score histogram, which has at most a million bins per language.
    """
    score_window = Window.partitionBy("lang").orderBy(F.desc("score"))
    histogram = (
        reference_df.groupBy("lang", "score")
        .count()
        .withColumn("place", F.sum("count").over(score_window))
    )
    thresholds = materialize(
        histogram.filter(F.col("place") >= rank)
        .groupBy("lang")
        .agg(F.max("score").alias("bar")),
        "bars",
    )
    return (
        join_dimension(candidates, thresholds, "lang", "left")
        .filter(_score_upper_bound() >= F.zeroifnull("bar"))
        .drop("bar")
    )


def _select_beam(candidates: DataFrame, beam_width: int) -> DataFrame:
    return _filter_by_score_at_rank(
        candidates.filter("is_open"), candidates.filter("NOT is_nested"), beam_width
    )


def _prune_candidates(
    candidates: DataFrame, settings: CollocationSettings
) -> DataFrame:
    finalized = candidates.filter("NOT is_open AND NOT is_nested")
    return materialize(
        _filter_by_score_at_rank(candidates, finalized, settings.top), "candidates"
    )


def _with_subphrases(phrases: DataFrame) -> DataFrame:
    """Add all multi-word subphrases. Expanding them together yields counts for both sides of every new phrase's splits."""
    phrase_length = F.size(_phrase_words())
    starts = phrases.withColumn(
        "first", F.explode(F.sequence(F.lit(1), phrase_length - 1))
    )
    spans = starts.withColumn(
        "n_words", F.explode(F.sequence(F.lit(2), phrase_length - F.col("first") + 1))
    )
    return spans.select(
        "lang",
        F.array_join(F.slice(_phrase_words(), "first", "n_words"), " ").alias("phrase"),
    ).distinct()


def _update_candidates(
    candidates: DataFrame, expanded: DataFrame, nested: DataFrame
) -> DataFrame:
    updates = expanded.withColumn("closes", F.lit(True)).union(
        nested.withColumn("closes", F.lit(False))
    )
    updates = updates.groupBy(PHRASE_KEYS).agg(
        F.bool_or("closes").alias("closed"), F.bool_or(~F.col("closes")).alias("inside")
    )
    joined = candidates.join(disable_broadcast(updates), PHRASE_KEYS, "left").fillna(
        False, ["closed", "inside"]
    )
    flags = {
        "is_open": F.col("is_open") & ~F.col("closed"),
        "is_nested": F.col("inside"),
    }
    return materialize(
        joined.withColumns(flags).select(candidates.columns), "candidates"
    )


def _rank_top_phrases(candidates: DataFrame, top: int) -> DataFrame:
    """Rank the top phrases per language. Ties are unbounded, so take the top per hash bucket until they fit one task."""
    while True:
        max_group_size = (
            candidates.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
        )
        n_buckets = math.ceil(max_group_size / max(RANKED_PER_TASK, 4 * top))
        bucket_window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        )
        rank = F.row_number().over(
            bucket_window.orderBy(F.desc("score"), F.desc("f"), "phrase")
        )
        candidates = candidates.withColumn("rank", rank.cast("long")).filter(
            F.col("rank") <= top
        )
        if n_buckets == 1:
            return candidates
        candidates = materialize(candidates, "survivors")
