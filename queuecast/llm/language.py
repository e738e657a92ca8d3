"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from __future__ import annotations

import functools
import logging
from collections.abc import Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuecast.llm.rows import hash_fraction, select_id_and_text
from queuecast.llm.tasks import map_text, python_values
from queuecast.operators.distribution import join_dimension
from queuecast.sources.workspace import materialize

UNDETERMINED = "und"
MIN_MARGIN = 0.02
DICTIONARY_BYTES = 128 * 1024
SAMPLE_TEXTS = 1000
# Size limit for all dictionaries combined, since every worker loads them. Beyond 512 languages each one shrinks.
TOTAL_DICTIONARY_BYTES = 512 * DICTIONARY_BYTES
PASSAGE_CHARACTERS = 256
COMPRESSION_LEVEL = 6
# Texts are compressed in chunks. Otherwise a long text would act as its own dictionary, reducing the margin.
CHUNK_BYTES = 2048
# Zstandard stores very short inputs uncompressed, regardless of the dictionary. Compressible padding prevents that.
CHUNK_PADDING = bytes(48)
LETTERS_ONLY_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)
PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

logger = logging.getLogger(__name__)


def fit_dictionaries(
    labelled: DataFrame,
    dictionary_bytes: int = DICTIONARY_BYTES,
    sample_texts: int = SAMPLE_TEXTS,
    total_bytes: int = TOTAL_DICTIONARY_BYTES,
) -> dict[str, bytes]:
    """Build a dictionary of up to ``dictionary_bytes`` per ``lang``, from about ``sample_texts`` of its distinct texts.

    Every language gets a dictionary, capped at an equal share of ``total_bytes``. Texts and passages are sampled by
    content hash, so ids, row order and duplicates have no effect. Rows with a null ``lang`` or without a letter in
    ``text`` are ignored.
    """
    valid_docs = labelled.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    )
    valid_docs = valid_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    text_counts = materialize(
        valid_docs.groupBy("lang").agg(
            F.approx_count_distinct("text").alias("n_texts")
        ),
        "languages",
    )
    if not (n_languages := text_counts.count()):
        return {}
    dictionary_bytes = min(dictionary_bytes, max(1, total_bytes // n_languages))
    sample = join_dimension(valid_docs, text_counts, "lang").filter(
        hash_fraction(F.xxhash64("text")) * F.col("n_texts") < sample_texts
    )

    passage_array = F.regexp_extract_all(
        "text", F.lit(rf"(?s)\p{{L}}.{{0,{PASSAGE_CHARACTERS - 1}}}"), 0
    )
    passages = sample.select(
        "lang", F.explode(passage_array).alias("passage")
    ).distinct()
    window = Window.partitionBy("lang").orderBy(F.xxhash64("passage"), "passage")
    with_offsets = passages.withColumn(
        "before",
        F.sum(F.octet_length("passage")).over(window) - F.octet_length("passage"),
    )
    by_lang = with_offsets.filter(F.col("before") < dictionary_bytes).groupBy("lang")
    contents = by_lang.agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("before", "passage")))["passage"], " "
        )
    )
    return {
        lang: _normalise_text(content)[:dictionary_bytes]
        for lang, content in sorted(contents.collect())
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for each row.

    ``score`` is the margin, from 0 to 1: the fraction of bytes that the best dictionary saves over the runner-up (or
    over no dictionary, if there is no runner-up). Labels whose samples are indistinguishable from the best one's, such
    as two spellings of one language, do not count as runners-up. Predictions below ``min_margin`` are ``rejected``.
    Ties go to the language that sorts first. If the text has no letters or there are no dictionaries, the prediction
    is ``und`` with score 0.
    """
    predicted = select_id_and_text(docs).select(
        "doc_id", _predict_language(docs.sparkSession, dictionaries).alias("prediction")
    )
    return predicted.select(
        "doc_id",
        "prediction.*",
        (F.col("prediction.score") < min_margin).alias("rejected"),
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`identify_languages` does not reject.

    Without dictionaries no text can be scored, so all rows are kept and a warning is logged.
    """
    if not dictionaries:
        logger.warning(
            "no language was learned, so no document is dropped for its language"
        )
        return docs
    return docs.filter(
        _predict_language(docs.sparkSession, dictionaries)["score"] >= min_margin
    )


def _predict_language(spark: SparkSession, dictionaries: Mapping[str, bytes]) -> Column:
    return map_text(
        spark,
        functools.partial(_Classifier, dict(dictionaries)),
        "lang_pred string, score double",
    )


def _normalise_text(text: str) -> bytes:
    """Reduce text to lower-case, single-spaced words. ASCII digits, punctuation and layout are weak language cues."""
    return b" ".join(text.lower().encode().translate(LETTERS_ONLY_TABLE).split())


def _split_chunks(data: bytes) -> list[bytes]:
    return [
        data[start : start + CHUNK_BYTES] + CHUNK_PADDING
        for start in range(0, len(data), CHUNK_BYTES)
    ]


def _are_alike(left: bytes, right: bytes) -> bool:
    """Return whether the samples' suffixes compress about as well with each other's prefix as with their own."""
    half = min(len(left), len(right)) // 2
    compressors = _Compressor(left[:half]), _Compressor(right[:half])
    suffixes = _split_chunks(left[-half:]), _split_chunks(right[-half:])
    self_size, cross_size = (
        sum(map(_Compressor.size_of, pair, suffixes))
        for pair in (compressors, compressors[::-1])
    )
    return self_size >= (1 - MIN_MARGIN) * cross_size


class _Compressor:
    def __init__(self, content: bytes):
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=COMPRESSION_LEVEL)
        self._zstd = zstandard.ZstdCompressor(
            level=COMPRESSION_LEVEL, dict_data=dictionary, write_content_size=False
        )
        self._overhead = len(self._zstd.compress(b""))

    def size_of(self, chunks: list[bytes]) -> int:
        return sum(len(self._zstd.compress(chunk)) - self._overhead for chunk in chunks)


class _Classifier:
    def __init__(self, dictionaries: dict[str, bytes]):
        self._compressors = {
            lang: _Compressor(content) for lang, content in dictionaries.items()
        }
        self._unaided = _Compressor(b"")
        self._are_alike = functools.cache(
            lambda left, right: _are_alike(dictionaries[left], dictionaries[right])
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._predict(text) for text in python_values(texts)], PREDICTION_TYPE
        )

    def _predict(self, text: str) -> tuple[str, float]:
        if not self._compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        chunks = _split_chunks(_normalise_text(text))
        (size, lang), *others = sorted(
            (compressor.size_of(chunks), lang)
            for lang, compressor in self._compressors.items()
        )
        runner_up_sizes = (
            other_size
            for other_size, other_lang in others
            if not self._are_alike(lang, other_lang)
        )
        return lang, max(
            0.0,
            1 - size / (next(runner_up_sizes, None) or self._unaided.size_of(chunks)),
        )
