"""Score documents with a subword lattice model and a word unigram baseline.

Subword pieces never cross whitespace, so a document's marginal probability is the product of its word probabilities.
The lattice therefore runs once per distinct word. Frequent words are then broadcast and looked up map-side, and only
rare words are shuffled, which keeps hot keys out of the join.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.llm.lattice import Lattice, PieceModel
from queuecast.llm.rows import select_id_and_text
from queuecast.llm.tasks import (
    TextKernel,
    coalesce_batches,
    map_text,
    cache_per_worker,
    iter_text_slices,
)
from queuecast.operators.distribution import skew_join
from queuecast.sources.workspace import materialize

# Per-token terms summed for each document: 1 if seen in training, log10(count + 1), and the lattice score.
SCORE_TERM_COLUMNS = ["n_known", "log_counts", "score"]
# Larger batches pre-aggregate more text, so the Python workers emit fewer partial counts.
COUNT_BATCH_BYTES = 16 * 1024 * 1024
# The hash table of frequent words is rebuilt for every slice, so large slices amortise the cost.
LOOKUP_BATCH_BYTES = 8 * 1024 * 1024
# The lattice uses on the order of a hundred bytes of memory per input byte.
LATTICE_BATCH_BYTES = 128 * 1024


@dataclass(frozen=True)
class ScoringSettings:
    """Settings for adapting the vocabulary to the training texts and for broadcasting frequent words.

    Each of the ``adaptation_passes`` is one expectation-maximisation (EM) step over all training words, with the
    original scores as a prior worth ``prior_pieces`` observed pieces. With zero passes they are used unchanged.
    """

    adaptation_passes: int = 1
    prior_pieces: float = 10_000.0
    broadcast_words: int = 250_000
    longest_broadcast_word: int = 64


def score_documents(
    docs: DataFrame,
    is_training: Column,
    vocabulary: PieceModel,
    settings: ScoringSettings = ScoringSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row.

    Both models are trained on the rows where ``is_training`` is true. Texts are split on ASCII whitespace, A-Z is
    lower-cased, and an end-of-text token is appended; a null text has only that token. ``score`` is the log10
    probability of the text, marginalised over all segmentations. ``base_score`` is its log10 probability under a
    unigram model with add-one smoothing: the sum of log10((c + 1) / (N + V + 1)), where c is the token's training
    count, N the number of training tokens and V the number of distinct ones. It is 0 if there are no training rows.
    """
    texts = docs.select(
        F.col("text").cast("string"),
        F.coalesce(is_training, F.lit(False)).alias("is_training"),
    )
    partial_counts = texts.mapInArrow(_count_words, "word string, count long")
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    n_tokens, vocab_size = word_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)
    ).first()
    word_scores = materialize(
        _score_words(word_counts, adapt_piece_model(vocabulary, word_counts, settings)),
        "word-scores",
    )
    return _sum_score_terms(docs, word_scores, settings).select(
        "doc_id",
        "n_tokens",
        F.col("n_known").cast("long"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_counts")
            - F.col("n_tokens") * math.log10(n_tokens + vocab_size + 1)
        ).alias("base_score"),
        "score",
    )


def adapt_piece_model(
    vocabulary: PieceModel, word_counts: DataFrame, settings: ScoringSettings
) -> PieceModel:
    """Re-estimate the piece probabilities with EM from a DataFrame of ``word`` and ``count``."""
    model = vocabulary
    for _ in range(settings.adaptation_passes):
        piece_counts = (
            _expected_piece_counts(model, word_counts)
            + settings.prior_pieces * vocabulary.probabilities
        )
        model = model._replace(probabilities=piece_counts / piece_counts.sum())
    return model


def _expected_piece_counts(model: PieceModel, word_counts: DataFrame) -> np.ndarray:
    get_lattice = cache_per_worker(
        word_counts.sparkSession, functools.partial(Lattice, model)
    )
    n_pieces = len(model.probabilities)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(n_pieces)
        for batch in batches:
            for rows, words in iter_text_slices(batch["word"], LATTICE_BATCH_BYTES):
                piece_counts += get_lattice().expected_counts(
                    words, batch["count"][rows].to_numpy()
                )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    partial_counts = word_counts.filter(F.col("count") > 0).mapInArrow(
        count_pieces, "piece long, uses double"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(totals["piece"].to_numpy(), totals["uses"].to_numpy(), n_pieces)


def _score_words(word_counts: DataFrame, model: PieceModel) -> DataFrame:
    def make_scorer() -> TextKernel:
        lattice = Lattice(model)

        def log10_probabilities(words: pa.Array) -> pa.Array:
            log_probs = [
                lattice.log_probabilities(chunk)
                for _, chunk in iter_text_slices(words, LATTICE_BATCH_BYTES)
            ]
            return pa.array(np.concatenate(log_probs) / math.log(10))

        return log10_probabilities

    return word_counts.select(
        "word",
        "count",
        F.signum("count").alias("n_known"),
        F.log10(F.col("count") + 1).alias("log_counts"),
        map_text(word_counts.sparkSession, make_scorer, "double", column="word").alias(
            "score"
        ),
    )


def _tokenise(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened, dictionary-encoded tokens of all texts and the offsets that delimit each text.

    The end-of-text token is the empty string, produced by appending a space before splitting.
    """
    space, empty = (pa.scalar(text, texts.type) for text in (" ", ""))
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    tokens = pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(trimmed, space, empty))
    )
    return tokens.flatten().dictionary_encode(), tokens.offsets.to_numpy()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the distinct words of each batch with their counts in its training texts, including zero counts."""
    for batch in coalesce_batches(batches, COUNT_BATCH_BYTES):
        for rows, texts in iter_text_slices(batch["text"], COUNT_BATCH_BYTES):
            tokens, offsets = _tokenise(texts)
            training_mask = np.repeat(
                batch["is_training"][rows].to_numpy(zero_copy_only=False),
                np.diff(offsets),
            )
            counts = np.bincount(
                tokens.indices.to_numpy()[training_mask],
                minlength=len(tokens.dictionary),
            )
            yield pa.record_batch(
                {"word": tokens.dictionary.cast(batch["text"].type), "count": counts}
            )


def _collect_frequent_words(
    word_scores: DataFrame, settings: ScoringSettings
) -> pa.Table:
    """Collect up to ``broadcast_words`` frequent words of bounded length, using a histogram to set the count cutoff."""
    eligible = word_scores.filter(
        F.octet_length("word") <= settings.longest_broadcast_word
    )
    by_bucket = eligible.groupBy(F.floor(F.log(1.1, F.col("count") + 1)).alias("level"))
    histogram = by_bucket.agg(
        F.count("*").alias("n_words"), F.max("count").alias("largest")
    ).collect()
    n_words = 0
    for bucket in sorted(histogram, reverse=True):
        n_words += bucket.n_words
        if n_words > settings.broadcast_words:
            eligible = eligible.filter(F.col("count") > bucket.largest)
            break
    return eligible.select("word", *SCORE_TERM_COLUMNS).toArrow().combine_chunks()


def _sum_score_terms(
    docs: DataFrame, word_scores: DataFrame, settings: ScoringSettings
) -> DataFrame:
    """Return ``n_tokens`` and the sums of the per-token score terms for each row of ``docs``."""
    frequent_words = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(word_scores, settings)
    )

    def sum_frequent_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lookup = frequent_words.value
        terms = {
            name: np.append(lookup[name].to_numpy(), 0.0) for name in SCORE_TERM_COLUMNS
        }
        for batch in coalesce_batches(batches, LOOKUP_BATCH_BYTES):
            for rows, texts in iter_text_slices(batch["text"], LOOKUP_BATCH_BYTES):
                tokens, offsets = _tokenise(texts)
                word_indices = pc.index_in(
                    tokens.dictionary, lookup["word"].cast(texts.type)
                ).fill_null(len(lookup))
                token_indices = word_indices.take(tokens.indices).to_numpy()
                rare_positions = np.flatnonzero(token_indices == len(lookup))
                rare_words = (
                    tokens.take(rare_positions)
                    .dictionary_decode()
                    .cast(batch["text"].type)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "n_tokens": np.diff(offsets).astype(np.int64),
                        "rare": pa.ListArray.from_arrays(
                            np.searchsorted(rare_positions, offsets).astype(np.int32),
                            rare_words,
                        ),
                        **{
                            name: np.add.reduceat(values[token_indices], offsets[:-1])
                            for name, values in terms.items()
                        },
                    }
                )

    schema = ", ".join(
        [
            "doc_id long, n_tokens long, rare array<string>",
            *(f"{name} double" for name in SCORE_TERM_COLUMNS),
        ]
    )
    frequent_sums = select_id_and_text(docs).mapInArrow(sum_frequent_terms, schema)
    frequent_sums = materialize(
        frequent_sums.withColumn("row_id", F.monotonically_increasing_id()),
        "frequent-word-sums",
    )
    rare_tokens = skew_join(
        frequent_sums.select("row_id", F.explode("rare").alias("word")),
        word_scores,
        "word",
    )
    rare_sums = rare_tokens.groupBy("row_id").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in SCORE_TERM_COLUMNS)
    )
    totals = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0.0))
        for name in SCORE_TERM_COLUMNS
    }
    return frequent_sums.join(rare_sums, "row_id", "left").withColumns(totals)
