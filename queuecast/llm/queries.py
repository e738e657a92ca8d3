"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang), ``pages`` (page_id, url), ``embeddings`` (vec_id, embedding)
and ``benchmark`` (item_id, text). Tokenizer files are read from the directory set by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuecast.llm.collocations import mine_collocations
from queuecast.llm.decontamination import benchmark_overlaps
from queuecast.llm.fingerprints import fingerprint_documents
from queuecast.llm.language import fit_dictionaries, identify_languages
from queuecast.llm.lattice import PieceModel
from queuecast.llm.license_scan import scan_licenses
from queuecast.llm.license_templates import standard_templates
from queuecast.llm.lm_scoring import score_documents
from queuecast.llm.neighbours import nearest_neighbours
from queuecast.llm.packing import packing_manifest
from queuecast.llm.rows import assign_fold
from queuecast.llm.secret_model import fit_secret_model
from queuecast.llm.secret_scan import (
    LEARNED_KIND,
    RULE_KINDS,
    label_candidates,
    scan_secrets,
)
from queuecast.llm.simhash import near_duplicate_groups
from queuecast.llm.spelling_variants import (
    group_spelling_variants,
    extract_word_occurrences,
)
from queuecast.llm.token_counts import count_tokens
from queuecast.llm.tokenizing import TokenizerFile
from queuecast.llm.url_filter import ALLOW, BLOCK, filter_urls, create_rule_table
from queuecast.sources.workspace import new_scratch_path

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
SCORING_VOCABULARY = "piece_bpe_32k.model"
QUERY_EVERY, N_NEIGHBOURS = 20, 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, using 4-word shingles and Hamming distance up to 4."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using :data:`URL_RULES`, falling back to rules mined from the pages they label."""
    return filter_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2048-token sequences, with the CRC-32 of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    return packing_manifest(
        docs, TokenizerFile.load(PACKING_TOKENIZER), END_OF_DOCUMENT
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that share 11 of 13 consecutive words with a benchmark item."""
    return benchmark_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a SHA-256 of its rule-based spans, and all spans as a string."""
    docs = read_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(docs, fit_secret_model(label_candidates(docs))).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans(LEARNED_KIND)).cast("long").alias("n_learned"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, N_NEIGHBOURS
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notices of common licences found in the documents, with their positions."""
    return scan_licenses(read_table(spark, data_dir, "documents"), standard_templates())


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on four of five folds and flagging the other as ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(5) == 0
    predictions = identify_languages(docs, fit_dictionaries(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_folder: str | None = None
) -> DataFrame:
    """Return each document's size in bytes and tokens. Starts with an empty cache if no ``cache_folder`` is given."""
    docs = read_table(spark, data_dir, "documents")
    cache_folder = cache_folder or new_scratch_path(spark, "token-counts")
    counts = count_tokens(docs, TokenizerFile.load(COUNTING_TOKENIZER), cache_folder)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, training on six of seven folds and flagging the other as ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(7) == 2
    scored = score_documents(
        docs,
        ~held_out,
        PieceModel.from_sentencepiece(TokenizerFile.load(SCORING_VOCABULARY)),
    )
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2000 collocations of two to four words that occur at least 30 times."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, its neighbour count within Hamming distance 3, and the resulting group."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repeated word of seven or more letters with its likely correction, a word ten times as frequent."""
    return group_spelling_variants(
        extract_word_occurrences(read_table(spark, data_dir, "documents"))
    )
