"""Tests for feature encoding, column roles and the stored feature history."""

import datetime as dt

from pyspark.sql import functions as F

from queuecast.functions.parsing import zoned_instant
from queuecast.operators.columns import order_columns_by_role, strip_role_prefixes
from queuecast.operators.encoding import encode, fit_encoders
from tests.support import day, instant, collect_sorted_tuples


def test_encodes_per_entity_and_maps_unseen_levels_to_unknown(spark):
    schema = "id_entity_code string, pred_season string"
    train_df = spark.createDataFrame(
        [("A1", "winter"), ("A1", "SUMMER"), ("A1", None), ("B1", "winter")], schema
    )
    test_df = spark.createDataFrame(
        [("A1", "winter"), ("A1", "SPRING"), ("B1", "winter"), ("B1", None)], schema
    )
    assert collect_sorted_tuples(encode(test_df, fit_encoders(train_df))) == [
        ("A1", 2),
        ("A1", 3),
        ("B1", 1),
        ("B1", 2),
    ]


def test_encodes_date_and_timestamp_predictors_as_numbers(spark):
    date = day("2024-01-10")
    features_df = spark.createDataFrame(
        [
            (
                "A1",
                "x",
                date,
                instant("2024-01-10T00:00:01Z"),
                dt.datetime(2024, 1, 10, 0, 0, 2),
                date,
            )
        ],
        "id_entity_code string, pred_text string, pred_day date, pred_at timestamp, pred_ntz timestamp_ntz, id_d date",
    )
    millis = date.toordinal() * 86_400_000
    expected = [("A1", 1, date.toordinal(), millis + 1000, millis + 2000, date)]
    assert (
        collect_sorted_tuples(encode(features_df, fit_encoders(features_df)))
        == expected
    )


def test_columns_are_ordered_and_renamed_by_role(spark):
    column_names = [
        "zone",
        "wgt_a",
        "pred_b",
        "pred_a",
        "target",
        "meta_c",
        "added",
        "id_d",
    ]
    ordered_df = order_columns_by_role(
        spark.range(1).select(*(F.lit(0).alias(name) for name in column_names))
    )
    assert ordered_df.columns == [
        "id_d",
        "meta_c",
        "target",
        "pred_b",
        "pred_a",
        "wgt_a",
        "added",
        "zone",
    ]
    assert strip_role_prefixes(ordered_df, "wait").columns == [
        "d",
        "c",
        "wait",
        "b",
        "a",
        "wgt_a",
        "added",
        "zone",
    ]
