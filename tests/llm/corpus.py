"""Synthetic documents and helpers for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ka ti mo ru sa ne ko mi ta yu".split(),
    "bb": "sch ber ung ein ach lich ver pf zü st".split(),
    "cc": "eau oi ment ré ou que ier ç elle aux".split(),
}
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = [
    "text_hash",
    "fingerprint",
    "label",
    "count",
    "seed",
    "tokens",
    "digest",
    "word",
    "score",
    "ids",
    "length",
]
CONFLICTING_COLUMNS += [
    "start",
    "spans",
    "row_id",
    "one_copy",
    "prediction",
    "host",
    "verdict",
    "is_training",
    "odd.name",
]


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate ``n_words`` random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int]) -> str:
    """Replace the word at each of the given positions with a placeholder."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"other{position}"
    return " ".join(words)


# Null and empty values, all kinds of whitespace, a duplicate row, a duplicate ID, and very long texts and words.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r"),
    (None, generate_text(903, 30)),
    (None, None),
    (904, generate_text(904, 40)),
    (904, generate_text(904, 40)),
    (905, generate_text(905, 25)),
    (905, generate_text(906, 25)),
    (-7, "  ÉCOLE İstanbul A b \x1c 日本語 🙂\r\n\n  end \x00 "),
    (907, generate_text(907, 30_000)),
    (908, "x" * 5000),
    (909, "12 34 !?"),
]


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text[, lang])`` tuples, plus the conflicting columns."""
    columns = list(zip(*((*row, None)[:3] for row in rows))) or [[], [], []]
    arrow_table = pa.table(
        columns,
        schema=pa.schema(
            {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
        ),
    )
    return with_conflicting_columns(spark.createDataFrame(arrow_table).coalesce(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns with conflicting names, which operators must tolerate and preserve."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted by :func:`sort_rows`."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
