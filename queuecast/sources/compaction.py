"""Select the partition folders of a table to compact.

A *segment* is the data that one write added to one period. Open periods are never selected, since they will be
overwritten anyway.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable

from queuecast.sources.layout import (
    BUCKET,
    PERIOD,
    parse_partition_values,
    is_open_period,
)

# The segments of one period: maps each write's version folder to its partition folders.
FoldersByWrite = dict[str, list[str]]


def select_fragmented_folders(folders: list[str], min_writes: int) -> list[str]:
    """Return all folders of the periods that have at least ``min_writes`` segments."""
    return [
        folder
        for segments in _find_fragmented_periods(folders, min_writes)
        for folder in itertools.chain(*segments.values())
    ]


def select_small_folders(
    folders: list[str], min_writes: int, get_size_bytes: Callable[[str], int]
) -> list[str]:
    """Select folders for size-tiered compaction.

    Like :func:`select_fragmented_folders`, but the largest segment is repeatedly excluded, from both the count and the
    result, while it is larger than all smaller segments combined.

    A row is therefore rewritten only when its segment at least doubles, and the excluded segments grow geometrically.
    Both write amplification and the number of segments per period are logarithmic in the period's size. Sizes are
    fetched only for periods modified by one of the last ``min_writes`` writes.
    """
    recent_versions = set(
        sorted({_get_version_folder(folder) for folder in folders})[-min_writes:]
    )
    selected = []
    for segments in _find_fragmented_periods(folders, min_writes):
        if recent_versions.isdisjoint(segments):
            continue
        sizes = {
            version: sum(map(get_size_bytes, set(map(_strip_bucket_suffix, paths))))
            for version, paths in segments.items()
        }
        versions = sorted(sizes, key=sizes.get)
        while versions and 2 * sizes[versions[-1]] > sum(map(sizes.get, versions)):
            versions.pop()
        if len(versions) >= min_writes:
            selected += itertools.chain(*map(segments.get, versions))
    return selected


def _find_fragmented_periods(
    folders: list[str], min_writes: int
) -> list[FoldersByWrite]:
    segments_by_period = defaultdict(lambda: defaultdict(list))
    for folder in folders:
        segments_by_period[parse_partition_values(folder).get(PERIOD, 0)][
            _get_version_folder(folder)
        ].append(folder)
    return [
        segments
        for period, segments in segments_by_period.items()
        if len(segments) >= min_writes and not is_open_period(period)
    ]


def _get_version_folder(folder: str) -> str:
    return folder.partition("/")[0]


def _strip_bucket_suffix(folder: str) -> str:
    return folder.partition(f"/{BUCKET}=")[0]
