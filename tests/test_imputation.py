"""Tests for matching each slot to the reference series used to impute it."""

from queuecast.models.imputation import join_reference_waits
from tests.support import collect_sorted_tuples


def test_standby_series_are_paired_without_a_join(spark, capsys):
    slots_df = spark.sql(
        """SELECT 'AA1' AS entity_code, wait_time_type, 'AA' AS park_code, timestamp_seconds(900 * slot) AS slot_at,
            double(wait) AS wait, DATE '1970-01-01' AS park_date
        FROM VALUES ('POSTED', 1, 10), ('ACTUAL', 1, 8), ('POSTED', 2, 20), ('POSTED', 3, NULL), ('ACTUAL', 3, 30),
            ('ESTIMATED', 1, 40), ('ACTUAL', 4, 50) AS given(wait_time_type, slot, wait)"""
    )
    paired_df = join_reference_waits(slots_df)
    paired_df.filter("guide <> 'PARK_POSTED'").explain()
    assert "Join" not in capsys.readouterr().out
    assert collect_sorted_tuples(
        paired_df, "guide_wait", "guide", "wait_time_type", "wait", "is_gap"
    ) == [
        (8, "ACTUAL", "POSTED", 10, False),
        (10, "POSTED", "ACTUAL", 8, False),
        (20, "POSTED", "ACTUAL", None, True),
        (30, "ACTUAL", "POSTED", None, False),
        (40, "ESTIMATED", "POSTED", 10, False),
        (50, "ACTUAL", "POSTED", None, True),
    ]
