"""Group a corpus's rare spellings under frequent words at edit distance one."""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.llm.pivotal_grams import (
    COMPARISONS_PER_ENTRY,
    SHORTEST_WORD,
    find_near_pairs,
)
from queuecast.llm.rows import select_id_and_text
from queuecast.operators.distribution import disable_broadcast, skew_join
from queuecast.sources.workspace import materialize

LETTER = "[A-Za-zÀ-ÿ]"


@dataclass(frozen=True)
class VariantSettings:
    """Thresholds for grouping spelling variants.

    Words need at least ``min_length`` code points and ``min_count`` occurrences. A canonical form must be at least
    ``dominance`` times as frequent as its variant. ``comparisons_per_entry`` only tunes performance.
    """

    min_length: int = 7
    min_count: int = 2
    dominance: int = 10
    comparisons_per_entry: int = COMPARISONS_PER_ENTRY

    def __post_init__(self) -> None:
        if self.min_length < SHORTEST_WORD:
            raise ValueError(
                f"two disjoint bigrams need words of {SHORTEST_WORD} code points"
            )
        if self.dominance <= 1:
            raise ValueError("a form must be more frequent than its variants")


def extract_word_occurrences(
    docs: DataFrame, min_length: int = VariantSettings.min_length
) -> DataFrame:
    """Return ``doc_id`` and ``word`` per maximal run of at least ``min_length`` Latin-1 letters, lowercasing A-Z."""
    matches = F.regexp_extract_all("text", F.lit(f"{LETTER}{{{min_length},}}"), 0)
    raw_words = select_id_and_text(docs).select(
        "doc_id", F.explode(matches).alias("word")
    )
    return raw_words.withColumn(
        "word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    )


def group_spelling_variants(
    occurrences: DataFrame, settings: VariantSettings = VariantSettings()
) -> DataFrame:
    """Return each distinct ``word`` with its canonical ``form``, ``root``, count ``n``, ``n_near`` and ``form_n``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point; ``n_near`` is the
    neighbour count. ``form`` is the most frequent neighbour, with ties broken by code point order, provided it meets
    the ``dominance`` ratio. Otherwise both ``form`` and its count ``form_n`` are null. ``root`` is the last word in
    the chain of forms, or the word itself if it has no form.

    Every row of ``occurrences`` is counted, including duplicates. Null, short and rare words are excluded, even as
    forms.
    """
    valid_words = occurrences.select(F.col("word").cast("string").alias("word"))
    valid_words = valid_words.filter(F.length("word") >= settings.min_length)
    word_counts = valid_words.groupBy("word").agg(F.count("*").alias("n"))
    words = materialize(word_counts.filter(F.col("n") >= settings.min_count), "words")

    directions = [("one", "other"), ("other", "one")]
    symmetric_edges = F.array(
        *(F.struct(f"{src}.word", F.col(dst).alias("near")) for src, dst in directions)
    )
    edges = find_near_pairs(words, settings.comparisons_per_entry).select(
        F.inline(symmetric_edges)
    )
    most_frequent = F.min_by("near", F.struct(-F.col("near.n"), "near.word"))
    neighbours = edges.groupBy("word").agg(
        F.count("*").alias("n_near"), most_frequent.alias("commonest")
    )
    form = F.when(
        F.col("commonest.n") >= settings.dominance * F.col("n"), F.col("commonest")
    )
    word_forms = words.join(disable_broadcast(neighbours), "word", "left").select(
        "word",
        form["word"].alias("form"),
        "n",
        F.zeroifnull("n_near").alias("n_near"),
        form["n"].alias("form_n"),
    )
    word_forms = materialize(word_forms, "word-forms")
    return word_forms.join(
        disable_broadcast(_resolve_roots(word_forms)), "word", "left"
    ).select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form, using pointer jumping.

    Chains are short because counts grow geometrically along them.
    """
    roots = words.filter(F.isnotnull("form")).select(
        "word", F.col("form").alias("root")
    )
    while True:
        joined = materialize(
            skew_join(
                roots, disable_broadcast(roots.toDF("root", "further")), "root", "left"
            ),
            "roots",
        )
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.filter(F.isnotnull("further")).isEmpty():
            return roots
