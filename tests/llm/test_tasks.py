"""Test that Python kernels receive complete texts in size-bounded Arrow batches."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from queuecast.llm.tasks import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    coalesce_batches,
    map_text,
)


def collect_text_and_batch_sizes(session, n_texts, text_bytes):
    """Return each text's length and the byte size of its batch, as observed inside the kernel."""

    def measure_sizes(texts):
        return pa.array(
            [
                {"text": len(text), "batch": texts.buffers()[2].size}
                for text in texts.to_pylist()
            ]
        )

    text_col = F.rpad(F.col("id").cast("string"), text_bytes, "x")
    docs_df = session.range(n_texts, numPartitions=1).select(text_col.alias("text"))
    sizes_col = map_text(session, lambda: measure_sizes, "text long, batch long")
    return docs_df.select(sizes_col.alias("seen")).select("seen.*").collect()


@pytest.mark.parametrize(
    ("n_texts", "text_bytes"), [(200, 100_000), (3, 2 * BATCH_BYTES)]
)
def test_batch_exceeds_byte_limit_by_at_most_one_text(spark, n_texts, text_bytes):
    sizes = collect_text_and_batch_sizes(spark.newSession(), n_texts, text_bytes)
    assert [row.text for row in sizes] == [text_bytes] * n_texts
    assert max(row.batch for row in sizes) < BATCH_BYTES + text_bytes


def test_respects_existing_session_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, 8 * BATCH_BYTES)
    assert (
        max(row.batch for row in collect_text_and_batch_sizes(session, 200, 100_000))
        > 4 * BATCH_BYTES
    )


def test_coalesce_batches_preserves_order_and_isolates_oversized_batch():
    texts = ["a" * 100, None, "b" * 100, "c" * 100, "d" * 1000, "e" * 100]
    batches = (
        pa.record_batch({"text": pa.array([text], pa.string())}) for text in texts
    )
    coalesced = [batch["text"].to_pylist() for batch in coalesce_batches(batches, 250)]
    assert coalesced == [texts[:3], texts[3:4], texts[4:5], texts[5:]]
    assert not list(coalesce_batches(iter([]), 250))
