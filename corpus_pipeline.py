"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
input table directory. All but the last preserve the schema of ``docs``. Null ids, null texts, duplicate rows and
extra columns are handled as described in :mod:`queuecast.llm`, and every stage accepts an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from queuecast.llm.decontamination import drop_contaminated
from queuecast.llm.language import drop_unidentified, fit_dictionaries
from queuecast.llm.packing import pack_documents
from queuecast.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, read_table
from queuecast.llm.secret_model import fit_secret_model
from queuecast.llm.secret_scan import label_candidates, redact_secrets
from queuecast.llm.simhash import SimHashSettings, drop_near_duplicates
from queuecast.llm.tokenizing import TokenizerFile
from queuecast.sources.workspace import materialize

# Executor memory usage is already high after four stages, so packing uses a smaller word cache at the cost of speed.
PACKING_WORD_CACHE_SIZE = 80_000


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or cannot be confidently identified as a language in ``lang``.

    A language with two labels loses no documents as a result. If all labels are null, warn and keep all documents.
    """
    return drop_unidentified(docs, fit_dictionaries(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=4, max_distance=4))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table, even with some words replaced."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in the text and recompute ``n_chars`` if it is numeric. No documents are dropped."""
    return redact_secrets(docs, fit_secret_model(label_candidates(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2048-token sequence."""
    tokenizer = TokenizerFile.load(
        PACKING_TOKENIZER, remembered_words=PACKING_WORD_CACHE_SIZE
    )
    return pack_documents(docs, tokenizer, END_OF_DOCUMENT)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
