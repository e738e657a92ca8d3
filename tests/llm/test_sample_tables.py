"""Test recall, accuracy and exact results of the predefined queries on the sample tables."""

import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from queuecast.llm import definitions, queries
from tests.support import assert_same_rows, data_dir, run_sql

SCALE = "sf0.01"


def table(name):
    return pd.read_parquet(f"{data_dir(SCALE)}/{name}.parquet")


@pytest.mark.parametrize("name", ["phrase_collocations", "spelling_variants"])
def test_query_matches_reference_sql(spark, name):
    documents = pq.read_table(f"{data_dir(SCALE)}/documents.parquet")
    expected = run_sql(
        getattr(definitions, name.upper()), data_dir(SCALE), documents=documents
    )
    assert expected.num_rows > 0
    assert_same_rows(getattr(queries, name)(spark, data_dir(SCALE)).toArrow(), expected)


def test_vector_search_has_full_recall(spark):
    vectors = table("embeddings").set_index("vec_id").embedding
    matrix = np.stack(vectors).astype(np.float64)
    scores = pd.DataFrame(matrix @ matrix.T, vectors.index, vectors.index)
    expected = {
        (i, j)
        for i in vectors.index[vectors.index % 20 == 0]
        for j in scores[i].drop(i).nlargest(20).index
    }
    assert {
        (row.query_id, row.vec_id)
        for row in queries.nearest_vectors(spark, data_dir(SCALE)).collect()
    } == expected


def test_contamination_query_flags_exactly_the_documents_containing_benchmark_items(
    spark,
):
    def normalize_text(text):
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    docs_pdf = table("documents")
    benchmark_items = table("benchmark").text.map(normalize_text)
    contaminated_ids = docs_pdf.doc_id[
        docs_pdf.text.map(normalize_text).map(
            lambda text: any(item in text for item in benchmark_items)
        )
    ]
    assert sorted(
        row.doc_id
        for row in queries.contaminated_documents(spark, data_dir(SCALE)).collect()
    ) == [*contaminated_ids]


def test_held_out_language_predictions_have_high_accuracy_and_low_rejection_rate(spark):
    predictions_pdf = (
        queries.language_predictions(spark, data_dir(SCALE))
        .toPandas()
        .merge(table("documents"))
    )
    held_out_pdf = predictions_pdf[predictions_pdf.held_out]
    assert (
        held_out_pdf.lang_pred == held_out_pdf.lang
    ).mean() >= 0.98 and held_out_pdf.rejected.mean() <= 0.02
