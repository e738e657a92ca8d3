"""Table partitioning and bucketing, where the number of partitions scales with the size of each write.

A partition folder holds one *period* and one *bucket* of entities, sorted so that a scan for one entity can skip
the others.

* ``table_period`` is a month like ``202511``, a day like ``20251112`` for a high-volume day, or ``20251199`` for the
  rows of a month that are still *open*, meaning that they may change.
* ``table_bucket`` is ``n + hash % n``. The bucket count ``n`` is a power of two, chosen per period and write, and can
  be derived from the folder name. A small write creates one folder per period, and no write creates more than
  :data:`MAX_BUCKETS` per period.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuecast.functions.constants import map_lookup

PERIOD, BUCKET = "table_period", "table_bucket"
MAX_BUCKETS = 1024
# Once the bucket count reaches MAX_BUCKETS, a task writes up to this multiple of the target bucket size.
BUCKETS_PER_TASK = 8
# Weight column: the number of table rows that an input row will expand to.
STANDS_FOR = "stands_for"

_UNDATED, _OPEN_DAY = 0, 99


@dataclass(frozen=True, eq=False)
class TableLayout:
    """The partitioning, bucketing, sort order and file format of a table.

    Attributes:
        partition_by: Low-cardinality partition columns.
        dated_by: The date or ISO string column that determines the period. Strings that do not start with a date
            go to a shared default period.
        busy_day_rows: The minimum row count for a day to get its own period.
        is_open: Condition for rows that are expected to be overwritten, which are partitioned separately.
        bucket_of: The column that is hashed into buckets of up to roughly ``rows_per_bucket`` rows.
        order_by: Sort columns. A leading minus sign means descending.
        file_format: ``parquet`` or ``csv``.
        sizes: The row count per period for one write, as computed by :meth:`sized_for`.
    """

    partition_by: Sequence[str] = ()
    dated_by: str | None = None
    busy_day_rows: int | None = None
    is_open: Column | None = None
    bucket_of: str | None = None
    rows_per_bucket: int = 1_000_000
    order_by: Sequence[str] = ()
    file_format: str = "parquet"
    sizes: Mapping[int, int] | None = None

    @property
    def derived_columns(self) -> list[str]:
        """The partition columns that are not part of the table schema."""
        return [
            name
            for name, source in {PERIOD: self.dated_by, BUCKET: self.bucket_of}.items()
            if source
        ]

    @property
    def folder_columns(self) -> list[str]:
        """All partition columns, including the derived ones."""
        return [*self.partition_by, *self.derived_columns]

    def sized_for(self, df: DataFrame) -> TableLayout:
        """Return a layout sized for the row counts per period in ``df``, weighted by :data:`STANDS_FOR` if present."""
        if not (self.bucket_of or self.busy_day_rows):
            return self
        count_expr = F.sum(STANDS_FOR) if STANDS_FOR in df.columns else F.count("*")
        sizes = Counter()
        for period, n_rows in (
            df.groupBy(self._period(df, F.lit(True))).agg(count_expr).collect()
        ):
            is_low_volume_day = (
                self.busy_day_rows
                and n_rows < self.busy_day_rows
                and not is_open_period(period)
            )
            sizes[period // 100 if is_low_volume_day else period] += n_rows
        return replace(self, sizes=dict(sizes))

    def arrange(self, df: DataFrame, clustered: bool) -> DataFrame:
        """Add the partition columns, rebalance and sort. Skip the rebalance if ``df`` is already ``clustered``."""
        sort_columns = [
            F.desc(name[1:]) if name.startswith("-") else F.asc(name)
            for name in self.order_by
        ]
        if not self.folder_columns:
            return df.orderBy(*sort_columns) if sort_columns else df
        keyed_df = self._with_folder_columns(df)
        clustered_df = (
            keyed_df if clustered else keyed_df.hint("rebalance", *self.folder_columns)
        )
        return clustered_df.sortWithinPartitions(*self.folder_columns, *sort_columns)

    def cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns. Spark splits a partition across tasks if one entity skews it."""
        if not self.folder_columns:
            return df
        return (
            self._with_folder_columns(df)
            .hint("rebalance", *self.folder_columns)
            .drop(*self.derived_columns)
        )

    def cluster_packed(self, df: DataFrame) -> DataFrame:
        """Cluster packed rows, sizing tasks by :attr:`sizes` instead of bytes because each row expands to many."""
        tasks_per_period = {
            period: max(
                self._n_buckets(n_rows),
                _power_of_two_split_count(
                    n_rows, BUCKETS_PER_TASK * self.rows_per_bucket
                ),
            )
            for period, n_rows in (self.sizes or {_UNDATED: 1}).items()
        }
        task_offsets = dict(
            zip(
                tasks_per_period,
                itertools.accumulate(tasks_per_period.values(), initial=0),
            )
        )
        period = self._period(df)
        partition_id = map_lookup(period, task_offsets) + F.pmod(
            F.hash(self.bucket_of or F.lit(0)), map_lookup(period, tasks_per_period)
        )
        return df.repartitionById(
            sum(tasks_per_period.values()), F.zeroifnull(partition_id)
        )

    def folders_for(self, df: DataFrame) -> Callable[[Mapping[str, int]], bool]:
        """Return a partition pruning predicate that is true if a folder may contain a date and entity from ``df``.

        If ``df`` lacks one of the two columns, that column is not used for pruning. The data collected to the driver
        is bounded by the number of dates and :data:`MAX_BUCKETS`.
        """
        by_date = self.dated_by in df.columns
        by_entity = self.bucket_of in df.columns
        if not (by_date or by_entity):
            return lambda _: True
        day = self._day_number(df) if by_date else F.lit(_UNDATED)
        hash_slot = (
            F.pmod(F.hash(self.bucket_of), F.lit(MAX_BUCKETS))
            if by_entity
            else F.lit(0)
        )
        bucket_counts = [1 << power for power in range(MAX_BUCKETS.bit_length())]
        buckets_by_period = defaultdict(set)
        for day_number, hash_slots in (
            df.groupBy(day.alias("day")).agg(F.collect_set(hash_slot)).collect()
        ):
            buckets = {n + slot % n for slot in hash_slots for n in bucket_counts}
            for period in (
                day_number,
                day_number // 100,
                day_number // 100 * 100 + _OPEN_DAY,
            ):
                buckets_by_period[period] |= buckets

        def might_contain(folder: Mapping[str, int]) -> bool:
            buckets = buckets_by_period[folder[PERIOD] if by_date else _UNDATED]
            return folder[BUCKET] in buckets if by_entity else bool(buckets)

        return might_contain

    def _with_folder_columns(self, df: DataFrame) -> DataFrame:
        keyed_df = df.withColumn(PERIOD, self._period(df))
        if self.bucket_of:
            n_buckets = F.lit(1)
            bucket_counts = {
                period: self._n_buckets(n_rows) for period, n_rows in self.sizes.items()
            }
            for count in set(bucket_counts.values()) - {1}:
                periods = [
                    period for period in bucket_counts if bucket_counts[period] == count
                ]
                n_buckets = F.when(F.col(PERIOD).isin(periods), count).otherwise(
                    n_buckets
                )
            keyed_df = keyed_df.withColumn(
                BUCKET, n_buckets + F.pmod(F.hash(self.bucket_of), n_buckets)
            )
        return keyed_df if self.dated_by else keyed_df.drop(PERIOD)

    def _n_buckets(self, n_rows: int) -> int:
        return min(_power_of_two_split_count(n_rows, self.rows_per_bucket), MAX_BUCKETS)

    def _period(
        self, df: DataFrame, is_high_volume_day: Column | None = None
    ) -> Column:
        day = self._day_number(df)
        period = month = F.floor(day / 100).cast("int")
        if self.busy_day_rows:
            period = F.when(
                (
                    day.isin([*self.sizes])
                    if is_high_volume_day is None
                    else is_high_volume_day
                ),
                day,
            ).otherwise(month)
        return (
            period
            if self.is_open is None
            else F.when(self.is_open, month * 100 + _OPEN_DAY).otherwise(period)
        )

    def _day_number(self, df: DataFrame) -> Column:
        """Return the date as a ``yyyymmdd`` integer, with the day set to zero if the layout has no daily periods."""
        if not self.dated_by:
            return F.lit(_UNDATED)
        date = F.col(self.dated_by)
        if (self.dated_by, "date") not in df.dtypes:
            date_str = date.cast("string")
            date = F.when(
                date_str.rlike(r"\A\d{4}-\d\d"),
                F.substring(date_str, 1, 7).try_cast("date"),
            )
        day = F.day(date) if self.busy_day_rows else 0
        return F.coalesce(
            F.year(date) % 10_000 * 10_000 + F.month(date) * 100 + day, F.lit(_UNDATED)
        )


def parse_partition_values(folder: str) -> dict[str, int]:
    """Parse the version, and the period and bucket if present, from a partition folder path."""
    return {
        name: int(value)
        for name, value in re.findall(r"(?:\A|/)(table_\w+)=(-?\d+)", folder)
    }


def is_open_period(period: int) -> bool:
    """Return whether a period holds rows that are expected to be overwritten."""
    return period % 100 == _OPEN_DAY


def _power_of_two_split_count(n_rows: int, rows_per_split: int) -> int:
    """Return the smallest power-of-two number of splits that can hold ``n_rows`` rows."""
    return 1 << (max(n_rows - 1, 0) // rows_per_split).bit_length()
