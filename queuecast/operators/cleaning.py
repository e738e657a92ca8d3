"""Jobs that parse the feeds' free-form times and dates and flag invalid values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuecast.functions import parsing
from queuecast.operators.distribution import with_columns_evaluated_once


def clean_timestamps(facts: DataFrame) -> DataFrame:
    """Parse each reading's time into a timestamp and UTC offset, with status ``ok``, ``missing`` or ``rejected``."""
    raw_text = F.col("raw_text")
    raw_df = facts.select("entity_code", F.col("observed_at").alias("raw_text"))
    is_parsed = F.col("observed_at").isNotNull()
    return with_columns_evaluated_once(
        raw_df, observed_at=parsing.zoned_instant(raw_text)
    ).withColumns(
        {
            "offset_minutes": F.when(is_parsed, parsing.offset_minutes(raw_text)),
            "status": F.when(is_parsed, "ok")
            .when(raw_text != "", "rejected")
            .otherwise("missing"),
        }
    )


def clean_clock_times(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize each distinct value in ``columns`` to ``HH:MM:SS``, with status ``ok``, ``blank`` or ``rejected``."""
    raw_values = df.select(F.explode(F.array(*columns)).alias("raw_text")).dropna()
    value_counts = raw_values.groupBy("raw_text").agg(F.count("*").alias("n_values"))
    stripped = with_columns_evaluated_once(
        value_counts, text=parsing.strip_whitespace(F.col("raw_text"))
    )
    status = (
        F.when(F.col("clock_time").isNotNull(), "ok")
        .when(F.lower("text").isin(*parsing.NULL_TOKENS), "blank")
        .otherwise("rejected")
    )
    parsed = with_columns_evaluated_once(
        stripped, clock_time=parsing.clock_time(F.col("text"))
    )
    return parsed.withColumn("status", status).drop("text")


def clean_day_keys(df: DataFrame, column: str) -> DataFrame:
    """Parse each distinct key in ``column`` as a date, and label its format ``iso``, ``compact`` or ``rejected``."""
    raw_keys = df.select(F.col(column).cast("string").alias("raw_text")).dropna()
    key_format = (
        F.when(F.col("park_date").isNull(), "rejected")
        .when(F.col("raw_text").contains("-"), "iso")
        .otherwise("compact")
    )
    return (
        raw_keys.groupBy("raw_text")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("park_date", parsing.day_key(F.col("raw_text")))
        .withColumn("key_format", key_format)
    )
