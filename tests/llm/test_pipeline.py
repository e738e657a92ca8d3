"""End-to-end tests of the pipeline and the predefined queries on a small Parquet dataset."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from queuecast.llm import queries
from queuecast.llm.tokenizing import TokenizerFile
from queuecast.sources.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    generate_text,
    replace_words,
)

BENCHMARK_ITEM = generate_text(77, 25, "bb")
CLEAN_ROWS = [
    (i, generate_text(i, 600, lang), lang)
    for i, lang in enumerate(list(SYLLABLES) * 10)
]
DIRTY_ROWS = [
    (100, CLEAN_ROWS[0][1], "aa"),
    (101, replace_words(CLEAN_ROWS[1][1], [0]), "bb"),
    (
        102,
        f"{generate_text(102, 90, 'bb')} {replace_words(BENCHMARK_ITEM, [9, 18])}",
        "bb",
    ),
    # Fake credential, used only for testing.
    (103, f"token=0123456789abcdef01 {generate_text(103, 90, 'cc')}", "cc"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    create_documents_df(spark, CLEAN_ROWS + DIRTY_ROWS + EDGE_CASE_ROWS).write.parquet(
        f"{path}/documents.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return path


def encode_packed_token_ids(text):
    tokenizer = tokenizers.Tokenizer.from_buffer(
        TokenizerFile.load(queries.PACKING_TOKENIZER).content
    )
    return np.array(
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
    ).tobytes()


def test_each_stage_handles_dirty_documents_and_preserves_clean_ones(spark, folder):
    docs_df, affected_ids = queries.read_table(spark, folder, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, folder), name)
        assert output_df.dtypes == docs_df.dtypes
        affected_ids.append(
            {row.doc_id for row in docs_df.exceptAll(output_df).collect()}
        )
        docs_df = output_df
    assert affected_ids == [
        {None, -7, 900, 901, 902, 908, 909},
        {100, 101, 904},
        {102},
        {103},
    ]
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert pieces_df.filter("doc_id = 103").first().ids == encode_packed_token_ids(
        f"[SECRET] {generate_text(103, 90, 'cc')}"
    )
    assert pieces_df.filter("start = 0").count() == docs_df.count()


def test_pipeline_handles_empty_input(spark, folder, tmp_path):
    for name in ("documents", "benchmark"):
        queries.read_table(spark, folder, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_queries_derive_columns_from_operator_output(spark, folder):
    query_fns = [queries.packed_pieces, queries.secret_findings, queries.token_counts]
    query_fns += [queries.language_predictions, queries.document_likelihoods]
    with ThreadPoolExecutor(len(query_fns)) as pool:
        results_by_id = pool.map(
            lambda query_fn: {
                row.doc_id: row for row in query_fn(spark, folder).collect()
            },
            query_fns,
        )
    pieces, secrets, counts, languages, scores = results_by_id
    assert pieces[103].ids_crc32 == zlib.crc32(
        encode_packed_token_ids(DIRTY_ROWS[-1][1])
    )
    spans = "assign:0:24,hex:6:24"
    assert secrets[103] == (
        103,
        1,
        0,
        1,
        hashlib.sha256(spans.encode()).hexdigest(),
        spans,
        0,
    )
    assert secrets[900] == (900, 0, 0, 0, hashlib.sha256().hexdigest(), "", 0)
    assert counts[900] == (900, 0, 0, False) and counts[907].over_limit
    for doc_id, _, lang in CLEAN_ROWS:
        checksum = zlib.crc32(str(doc_id).encode())
        assert languages[doc_id][1:3] == (checksum % 5 == 0, lang) and scores[
            doc_id
        ].held_out == (checksum % 7 == 2)
